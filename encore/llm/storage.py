"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import run_dir


BROADCAST_ROWS = 2_000_000


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """A stored table of short keys, marked for broadcast up to ``BROADCAST_ROWS`` rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage, so a lost executor repeats no earlier stage, and it
    gives the planner the table's real size, on which it bases its joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, reduced to the columns that an operator reads."""
    table = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return table.select(*columns) if columns else table
