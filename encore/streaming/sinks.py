"""Tables written batch by batch, of which only committed batches are read.

Every attempt at a batch writes folders of its own, and a commit naming the
attempt is written last. What an interrupted attempt left is never read, so a
restarted stream repeats the batch without anyone clearing up first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.session import path_exists


def new_attempt(batch_id: int) -> str:
    return f"batch-{batch_id}-{uuid.uuid4().hex}"


def write_attempt(df: DataFrame, root: str, table: str, attempt: str, *partition: str) -> DataFrame:
    """Write an attempt's rows of ``table`` and read them back."""
    path = f"{root}/{table}/attempt={attempt}"
    df.write.partitionBy(*partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str) -> None:
    """Make all tables that ``attempt`` wrote visible at once."""
    spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id").write.json(
        f"{root}/commits/attempt={attempt}"
    )


def _commits(spark: SparkSession, root: str) -> DataFrame:
    schema = "batch_id bigint, attempt string"
    if not path_exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{root}/commits")


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return not _commits(spark, root).where(f"batch_id = {batch_id}").isEmpty()


def last_committed(spark: SparkSession, root: str, batches: str) -> int | None:
    """The largest committed batch id that satisfies a condition on ``batch_id``."""
    return _commits(spark, root).where(batches).agg(F.max("batch_id")).first()[0]


def committed(
    spark: SparkSession, root: str, table: str, schema: str | StructType, batches: str = "true"
) -> DataFrame:
    """Rows of ``table`` from the committed batches, with their ``batch_id``.

    A condition on ``batch_id`` leaves out the folders of all other batches.
    """
    kind = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
    kind = kind.add("attempt", "string")
    path = f"{root}/{table}"
    rows = spark.read.schema(kind).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], kind)
    return rows.join(_commits(spark, root).where(batches), "attempt").drop("attempt")
