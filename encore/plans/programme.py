"""The festival programme in time: clashes, expected crowds and personal programmes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.operators.intervals import moments_in_spans
from encore.plans.catalog import published
from encore.sources.tables import read_table

OPENING_HOURS = "operating_hours"


def timed_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sets that take up time: no opening hours, and an end after the start."""
    sets = published(read_table(spark, tables_dir, "schedules"))
    return sets.where((F.col("schedule_type") != OPENING_HOURS) & (F.col("ends_at") > F.col("starts_at"))).select(
        F.col("id").alias("schedule_id"), "venue_id", "starts_at", "ends_at"
    )


def schedule_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of overlapping sets at one venue, of one artist or in one user's saves.

    Of a pair, the set that starts later starts while the other is on; equal starts go by id.
    """
    sets = timed_sets(spark, tables_dir)
    times = sets.select("schedule_id", "starts_at", "ends_at")
    links = read_table(spark, tables_dir, "schedule_artists").distinct().join(times, "schedule_id")
    saves = read_table(spark, tables_dir, "user_schedules").select("user_id", "schedule_id").distinct()
    owned = [
        ("venue", "venue_id", sets),
        ("artist", "artist_id", links),
        ("user", "user_id", saves.join(times, "schedule_id")),
    ]
    rows = None
    for kind, owner, frame in owned:
        part = frame.where(F.col(owner).isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(owner).alias("owner_id"), "schedule_id", "starts_at", "ends_at"
        )
        rows = part if rows is None else rows.unionByName(part)
    earlier = rows.select(
        "kind", "owner_id", F.col("schedule_id").alias("first_id"), F.col("starts_at").alias("first_start"),
        F.col("ends_at").alias("first_end"),
    )
    later = rows.withColumnRenamed("schedule_id", "second_id")
    both = moments_in_spans(later, earlier, ["kind", "owner_id"], "starts_at", "first_start", "first_end")
    return both.where(
        (F.col("first_start") < F.col("starts_at")) | (F.col("first_id") < F.col("second_id"))
    ).select(
        "kind", "owner_id", "first_id", "second_id", F.col("starts_at").alias("overlap_start"),
        F.least("first_end", "ends_at").alias("overlap_end"),
    )


def venue_crowd_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sets are on, and how many users saved one of them, between any two changes at a venue."""
    sets = timed_sets(spark, tables_dir).where("venue_id is not null")
    cuts = sets.select("venue_id", F.explode(F.array("starts_at", "ends_at")).alias("from_ts")).distinct()
    in_time = Window.partitionBy("venue_id").orderBy("from_ts")
    stretches = cuts.withColumn("to_ts", F.lead("from_ts").over(in_time)).where("to_ts is not null")
    on = moments_in_spans(stretches, sets, ["venue_id"], "from_ts", "starts_at", "ends_at").select(
        "venue_id", "from_ts", "to_ts", "schedule_id"
    )
    saves = read_table(spark, tables_dir, "user_schedules").select("schedule_id", "user_id")
    return on.join(saves, "schedule_id", "left").groupBy("venue_id", "from_ts", "to_ts").agg(
        F.count_distinct("schedule_id").alias("sets"), F.count_distinct("user_id").alias("savers")
    )


PROGRAMME = "user_id string, schedule_id string, kept boolean, position int, clashes_with string"


def _choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each set that starts after the last kept one ended; rows come by user, in order of their ends."""
    user = last = free_from = None
    position = 0
    for batch in batches:
        rows = []
        for owner, schedule, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if owner != user:
                user, last, free_from, position = owner, None, start, 0
            if start >= free_from:
                last, free_from, position = schedule, end, position + 1
                rows.append((owner, schedule, True, position, None))
            else:
                rows.append((owner, schedule, False, None, last))
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.string(), pa.string(), pa.bool_(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["user_id", "schedule_id", "kept", "position", "clashes_with"]
        )


def personal_programmes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user, the most saved sets they can see without a clash.

    Taking the set that ends first whenever it fits leaves the most room for the
    rest, so no other choice is larger. The rows are read in that order as a stream, which
    holds one set per user in memory, however many they saved.
    """
    sets = timed_sets(spark, tables_dir).select("schedule_id", "starts_at", "ends_at")
    saves = read_table(spark, tables_dir, "user_schedules").select("user_id", "schedule_id").distinct()
    in_order = saves.join(sets, "schedule_id").repartition("user_id").sortWithinPartitions(
        "user_id", "ends_at", "schedule_id"
    )
    micros = [F.unix_micros(c).alias(c) for c in ("starts_at", "ends_at")]
    return in_order.select("user_id", "schedule_id", *micros).mapInArrow(_choose, PROGRAMME)
