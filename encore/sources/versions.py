"""Versioned table folders published together through a manifest.

Parquet has no transactions, so a job writes every new table version into a
folder of its own and then writes one manifest naming them all. Readers go
through the manifest, so they see either all of a job's tables or none, and
the input versions stay readable while the new ones are written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version string, table_name string, path string"


def new_version() -> str:
    """A version name of its own that sorts after those of earlier runs."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def publish(spark: SparkSession, root: str, version: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write each table as ``root/<table>/v=<version>``, then the manifest last."""
    paths = {}
    for name, df in tables.items():
        path = version_path(root, name, version)
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    manifest = spark.createDataFrame([(version, n, p) for n, p in paths.items()], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/_manifests/v={version}")
    return paths


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """A table as of the newest manifest (or of ``version``) under ``root``."""
    manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/_manifests/*")
    picked = manifests.where(F.col("table_name") == table)
    if version is not None:
        picked = picked.where(F.col("version") == version)
    # The manifest holds one row per table and version: tiny by construction.
    row = picked.orderBy(F.desc("version")).select("path").first()
    if row is None:
        raise FileNotFoundError(f"no published version of {table} under {root}")
    return spark.read.parquet(row.path)
