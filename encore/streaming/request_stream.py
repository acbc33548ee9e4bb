"""Streaming request-log ingest and rate-limit detection.

Both read the raw log as it arrives (a folder of Parquet files) and accept rows
however late they are: a batch is compared with the stored rows of the days it
touches, so no row is dropped for its age and no state outgrows the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.web import client_ip
from encore.plans.logs import RATE_LIMIT_MAX, RATE_LIMIT_WINDOW, distinct_requests, enrich_requests
from encore.session import prepare, run_dir
from encore.sources.schemas import schema
from encore.sources.tables import read_table
from encore.streaming.sinks import commit, committed, is_committed, new_attempt, write_attempt

REQUESTS = (
    "request_id bigint, ts timestamp, method string, host string, path string, client_ip string, "
    "locale string, session_token string, user_id string, day date"
)
HITS = "client_ip string, window_start timestamp, window_end timestamp, request_id bigint, day date"
BREACHES = "client_ip string, window_start timestamp, window_end timestamp, requests bigint"
LATEST_ARRIVAL = dt.timedelta(days=2)


def table_source(tables_dir: str, table: str) -> str:
    """A stored table as a stream's source; as a pattern, it may be one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet*"


def run_batches(
    spark: SparkSession,
    table: str,
    source_dir: str,
    root: str,
    write: Callable[[DataFrame, str, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Hand every file available now to ``write(batch, attempt, batch_id)``, then stop.

    Each batch is committed once, after its last write. Run it again with the
    same folders after a stop or when more files have arrived.
    """
    prepare(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        if not is_committed(spark, root, batch_id):
            attempt = new_attempt(batch_id)
            write(batch, attempt, batch_id)
            commit(spark, root, batch_id, attempt)

    reader = spark.readStream.schema(schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _day(ts: Column | str) -> Column:
    """The day a row is stored under; rows without a time share the first one."""
    return F.coalesce(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def request_log_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    source_dir: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the request log as a stream and return the written table.

    ``source_dir`` is the folder the log files arrive in (default: the
    request_log table of ``tables_dir``). Repeated deliveries share their time,
    so a batch is only compared with the written rows of its own days.
    """
    root = (out_root or run_dir(spark, "request_log_stream_ingest")).rstrip("/")
    source = source_dir or table_source(tables_dir, "request_log")
    sessions = read_table(spark, tables_dir, "user_sessions")

    def write(batch: DataFrame, attempt: str, batch_id: int) -> None:
        days = batch.select(_day("ts").alias("day")).distinct()
        written = committed(spark, root, "requests", REQUESTS).join(days, "day", "left_semi")
        fresh = distinct_requests(batch).join(written.select("request_id"), "request_id", "left_anti")
        rows = enrich_requests(fresh, sessions).withColumn("day", _day("ts"))
        write_attempt(rows.hint("rebalance", "day"), root, "requests", attempt, "day")

    run_batches(spark, "request_log", source, root, write, max_files_per_trigger)
    return committed(spark, root, "requests", REQUESTS).drop("day", "batch_id")


def rate_limit_stream(
    spark: SparkSession,
    tables_dir: str,
    source_dir: str | None = None,
    out_root: str | None = None,
    max_requests: int = RATE_LIMIT_MAX,
    window: str = RATE_LIMIT_WINDOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rate-limit breaches from the request log read as a stream.

    Each batch recounts the windows that its rows fall into, over all stored
    requests. A window's count never falls, so its largest one is current. The returned
    table holds the current counts; ``final_breaches`` those that can no longer change.
    """
    root = (out_root or run_dir(spark, "rate_limit_stream")).rstrip("/")
    source = source_dir or table_source(tables_dir, "request_log")
    keys = ["client_ip", "window_start", "window_end"]

    def write(batch: DataFrame, attempt: str, batch_id: int) -> None:
        hits = (
            batch.select(client_ip("edge_ip", "forwarded_for").alias("client_ip"), F.window("ts", window), "request_id")
            .where(F.col("client_ip").isNotNull())
            .select("client_ip", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "request_id", _day("window.start").alias("day"))
        )
        added = write_attempt(hits.hint("rebalance", "day"), root, "hits", attempt, "day")
        earlier = committed(spark, root, "hits", HITS).drop("batch_id")
        earlier = earlier.join(added.select("day").distinct(), "day", "left_semi")
        touched = earlier.join(added.select(*keys).distinct(), keys, "left_semi").unionByName(added)
        counts = touched.groupBy(*keys).agg(F.count_distinct("request_id").alias("requests"))
        breaches = write_attempt(counts.where(F.col("requests") > max_requests), root, "breaches", attempt)
        newest = write_attempt(batch.agg(F.max("ts").alias("ts")), root, "clock", attempt)
        clock = committed(spark, root, "clock", "ts timestamp").select("ts").unionByName(newest)
        closed = clock.agg(F.max("ts")).first()[0]
        if closed is not None:
            current = _current(committed(spark, root, "breaches", BREACHES).drop("batch_id").unionByName(breaches))
            final = current.where(F.col("window_end") <= F.lit(closed - LATEST_ARRIVAL))
            told = committed(spark, root, "final", BREACHES).select(*keys, "requests")
            write_attempt(final.join(told, [*keys, "requests"], "left_anti"), root, "final", attempt)

    run_batches(spark, "request_log", source, root, write, max_files_per_trigger)
    return _current(committed(spark, root, "breaches", BREACHES))


def _current(breaches: DataFrame) -> DataFrame:
    """The latest count of every window that was reported."""
    return breaches.groupBy("client_ip", "window_start", "window_end").agg(F.max("requests").alias("requests"))


def final_breaches(spark: SparkSession, root: str) -> DataFrame:
    """What a stream below ``root`` reported as final: windows that ended two days before its newest request.

    Each is reported once, by the batch that closed it, with its ``batch_id``. Should a request
    come later still, the window is reported again with its new count.
    """
    return committed(spark, root, "final", BREACHES)
