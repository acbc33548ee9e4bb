"""Orderings that stay distributed: global positions and per-group ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order_by: list[str | Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order_by`` order without funnelling rows into one task.

    Rows are range-partitioned and sorted on the order (so hot values spread
    over many tasks), tagged with their partition and index, and checkpointed
    to the shared folder so both uses below see the same partitioning. The
    per-partition counts form a table with one row per partition, whose
    running sum gives each partition's offset.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bound that does not grow with the data.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_idx", "_offset"
    )


def top_per_group(
    df: DataFrame, group: list[str], order_by: list[str], n: int, name: str = "rank"
) -> DataFrame:
    """First ``n`` rows per group with ``rank`` 1..n.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so each map task sends at most ``n`` rows per group and a hot
    group cannot overload one task.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
