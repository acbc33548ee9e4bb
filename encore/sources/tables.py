"""Typed reads of the raw tables (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import prepare
from encore.sources.schemas import DDL, schema


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, table: str, strict: bool = False
) -> DataFrame:
    """Read ``table`` with its declared schema.

    With ``strict`` the stored schema must match the declared one exactly
    (names, order and types); otherwise a :class:`SchemaMismatch` is raised.
    Without it the declared schema is imposed on the scan, so a file missing a
    column reads that column as null.
    """
    prepare(spark)
    declared = schema(table)
    path = table_path(tables_dir, table)
    if strict:
        stored = spark.read.parquet(path).schema
        got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
        want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        if got != want:
            raise SchemaMismatch(f"{table}: stored {got} != declared {want}")
    return spark.read.schema(declared).parquet(path)


def read_tables(
    spark: SparkSession, tables_dir: str, *tables: str, strict: bool = False
) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t, strict=strict) for t in tables}


def known_tables() -> tuple[str, ...]:
    return tuple(DDL)
