"""Request-log jobs: ingest, locale and address resolution, traffic statistics.

The log arrives in arrival order with repeated deliveries (identical rows with
the same ``request_id``) and late rows. Row-level jobs keep one row per
``request_id``; statistics count distinct ``request_id`` values, which Spark
plans as partial aggregates before the shuffle, so a crawler holding a tenth
of the rows is pre-combined on the map side rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.origins import web_origin
from encore.functions.web import client_ip, resolve_locale, route_template, url_host, url_path, url_problem
from encore.operators.sessions import attach_session_user
from encore.session import run_dir
from encore.sources.tables import read_table

RATE_LIMIT_MAX = 20
RATE_LIMIT_WINDOW = "60 seconds"


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (repeated deliveries are identical rows)."""
    return log.dropDuplicates(["request_id"])


def with_client_ip(log: DataFrame) -> DataFrame:
    return log.withColumn("client_ip", client_ip("edge_ip", "forwarded_for"))


def enrich_requests(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """The typed, enriched request table of the ingest job (input already deduplicated)."""
    derived = log.select(
        "request_id",
        "ts",
        "method",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        client_ip("edge_ip", "forwarded_for").alias("client_ip"),
        resolve_locale("lang", "x_lang", "accept_language").alias("locale"),
        "session_token",
    )
    return attach_session_user(derived, sessions).select(
        "request_id", "ts", "method", "host", "path", "client_ip", "locale", "session_token", "user_id"
    )


def ingest_request_log(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the raw log strictly typed, drop repeats, derive fields, write and return the table.

    Rows whose URL cannot be split into host and path are also written to a
    quarantine folder with the reason; they stay in the table with null host
    and path.
    """
    root = (out_root or run_dir(spark, "ingest_request_log")).rstrip("/")
    log = distinct_requests(read_table(spark, tables_dir, "request_log", strict=True))
    sessions = read_table(spark, tables_dir, "user_sessions")
    log.withColumn("reason", url_problem("url")).where(F.col("reason").isNotNull()).write.mode(
        "errorifexists"
    ).parquet(f"{root}/quarantine")
    # Group rows by day before the partitioned write (adaptive execution splits
    # busy days and merges quiet ones), so files do not multiply as tasks x days.
    enriched = enrich_requests(log, sessions).withColumn("day", F.to_date("ts")).hint("rebalance", "day")
    enriched.write.mode("errorifexists").partitionBy("day").parquet(f"{root}/requests")
    return spark.read.parquet(f"{root}/requests").drop("day")


def request_locales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, locale`` for every logged request."""
    log = distinct_requests(read_table(spark, tables_dir, "request_log"))
    return log.select("request_id", resolve_locale("lang", "x_lang", "accept_language").alias("locale"))


def parse_allow_list(allow: str | None) -> list[str]:
    return [item.strip() for item in (allow or "").split(",") if item.strip()]


def client_ip_allowlist(spark: SparkSession, tables_dir: str, allow: str | None = "") -> DataFrame:
    """Client address of every request and whether the allow list admits it (empty admits all)."""
    items = parse_allow_list(allow)
    log = distinct_requests(read_table(spark, tables_dir, "request_log"))
    ip = client_ip("edge_ip", "forwarded_for")
    allowed = F.lit(True) if not items else F.coalesce(ip.isin(*items), F.lit(False))
    return log.select("request_id", ip.alias("client_ip"), allowed.alias("allowed"))


def trusted_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct origins of Origin headers with first-seen time and request count.

    Raw header values are few compared with requests, so the log is first
    aggregated per raw value (a request's copies are identical, so its id
    falls under one value) and only the distinct values are parsed; summing
    per origin then counts each request once.
    """
    log = read_table(spark, tables_dir, "request_log").where(F.col("origin").isNotNull())
    per_value = log.groupBy("origin").agg(
        F.min("ts").alias("first_seen"), F.count_distinct("request_id").alias("requests")
    )
    parsed = per_value.select(web_origin("origin").alias("origin"), "first_seen", "requests").where(
        F.col("origin").isNotNull()
    )
    return parsed.groupBy("origin").agg(
        F.min("first_seen").alias("first_seen"), F.sum("requests").cast("bigint").alias("requests")
    )


SAVE_PATH = "/api/users/me/schedules"


def client_visits(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """The log as visits: a client's requests with at most ``gap_minutes`` between neighbours.

    Requests are first joined into visits within each hour, so a crawler's many requests
    are spread over the hours; the few pieces per hour and client are then joined across them.
    """
    gap = gap_minutes * 60_000_000
    log = with_client_ip(distinct_requests(read_table(spark, tables_dir, "request_log"))).where("client_ip is not null")
    at = F.struct("ts", "request_id")
    saves = (F.col("method") == "POST") & (F.col("path") == SAVE_PATH)
    requests = log.withColumn("path", url_path("url")).select(
        "client_ip", F.date_trunc("hour", "ts").alias("hour"), F.col("ts").alias("start"), F.col("ts").alias("end"),
        F.lit(1).cast("long").alias("requests"), F.when(saves, 1).otherwise(0).cast("long").alias("saves"),
        F.struct(at.alias("at"), "path").alias("first"), F.struct(at.alias("at"), "path").alias("last"),
    )

    def joined(pieces: DataFrame, within: list[str]) -> DataFrame:
        """Pieces of equal ``within``, which don't overlap, joined where the gap between them is short."""
        in_time = Window.partitionBy(*within).orderBy("first.at")
        pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_time))
        opens = F.when(pause <= gap, 0).otherwise(1)
        numbered = pieces.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_time))
        return numbered.groupBy(*within, "visit").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("requests").alias("requests"),
            F.sum("saves").alias("saves"), F.min_by("first", "first.at").alias("first"), F.max_by("last", "last.at").alias("last"),
        )

    visits = joined(joined(requests, ["client_ip", "hour"]).drop("visit"), ["client_ip"])
    return visits.select(
        "client_ip", F.col("start").alias("visit_start"), F.col("end").alias("visit_end"), "requests",
        F.col("first.path").alias("first_path"), F.col("last.path").alias("last_path"), "saves",
    )


def request_session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signed-in user behind every request, or unauthorised."""
    log = distinct_requests(read_table(spark, tables_dir, "request_log")).select("request_id", "ts", "session_token")
    sessions = read_table(spark, tables_dir, "user_sessions")
    out = attach_session_user(log, sessions)
    return out.select("request_id", "ts", "user_id", F.col("user_id").isNotNull().alias("authorized"))


def rate_limit_counts(log: DataFrame, window: str = RATE_LIMIT_WINDOW) -> DataFrame:
    """Requests per client address and tumbling window (each ``request_id`` once)."""
    keyed = log.select(client_ip("edge_ip", "forwarded_for").alias("client_ip"), "ts", "request_id").where(
        F.col("client_ip").isNotNull()
    )
    return keyed.groupBy("client_ip", F.window("ts", window).alias("w")).agg(
        F.count_distinct("request_id").alias("requests")
    ).select("client_ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")


def rate_limit_windows(
    spark: SparkSession, tables_dir: str, max_requests: int = RATE_LIMIT_MAX, window: str = RATE_LIMIT_WINDOW
) -> DataFrame:
    """Client addresses with more than ``max_requests`` requests in a tumbling window."""
    log = read_table(spark, tables_dir, "request_log")
    return rate_limit_counts(log, window).where(F.col("requests") > max_requests)


def route_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct clients per UTC hour, method and route template."""
    log = read_table(spark, tables_dir, "request_log")
    keyed = log.select(
        F.date_trunc("hour", "ts").alias("hour"),
        "method",
        route_template(url_path("url")).alias("route"),
        "request_id",
        client_ip("edge_ip", "forwarded_for").alias("client_ip"),
    )
    return keyed.groupBy("hour", "method", "route").agg(
        F.count_distinct("request_id").alias("requests"), F.count_distinct("client_ip").alias("clients")
    )


def locale_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day and resolved locale, with the share of the day."""
    log = read_table(spark, tables_dir, "request_log")
    keyed = log.select(
        F.to_date("ts").alias("day"), resolve_locale("lang", "x_lang", "accept_language").alias("locale"), "request_id"
    )
    counts = keyed.groupBy("day", "locale").agg(F.count_distinct("request_id").alias("requests"))
    totals = counts.groupBy("day").agg(F.sum("requests").alias("_day_total"))
    # Days are few (one row per calendar day), so the totals join is a broadcast.
    out = counts.join(F.broadcast(totals), "day")
    return out.select("day", "locale", "requests", (F.col("requests") / F.col("_day_total")).alias("share"))


def user_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, first and last time per signed-in user and UTC day."""
    log = read_table(spark, tables_dir, "request_log").select("request_id", "ts", "session_token")
    sessions = read_table(spark, tables_dir, "user_sessions")
    attributed = attach_session_user(log.where(F.col("session_token").isNotNull()), sessions)
    signed_in = attributed.where(F.col("user_id").isNotNull())
    return signed_in.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.count_distinct("request_id").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per UTC day."""
    log = with_client_ip(read_table(spark, tables_dir, "request_log")).where(F.col("client_ip").isNotNull())
    return log.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("client_ip", rsd).alias("clients")
    )


def top_client_ips(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` client addresses with the most requests (heavy hitters).

    Counts are exact: a per-address count is pre-combined on the map side, so
    the heaviest address never concentrates raw rows in one task, and the
    final top-k is a distributed take-ordered.
    """
    log = with_client_ip(read_table(spark, tables_dir, "request_log")).where(F.col("client_ip").isNotNull())
    counts = log.groupBy("client_ip").agg(F.count_distinct("request_id").alias("requests"))
    return counts.orderBy(F.desc("requests"), "client_ip").limit(k)
