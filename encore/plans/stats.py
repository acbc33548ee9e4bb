"""Catalog and engagement statistics: coverage, save counts, programmes, lists.

Counts are aggregates with map-side partial combination, so the headline set
(saved far more often than any other) and the headliner (who plays far more
sets) are pre-combined per task before the shuffle. Per-group lists use
``row_number() <= n``, which Spark plans with a partial group limit before the
shuffle, and sorted id arrays are only built where the list is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.text import trim_ws
from encore.operators.documents import ENTITIES
from encore.operators.ordering import top_per_group
from encore.plans.catalog import START_LIMIT, published, start_window
from encore.plans.params import check_limit
from encore.sources.tables import read_table

COVERAGE_LOCALES = ("ko", "ja")


def translation_coverage(
    spark: SparkSession, tables_dir: str, locales: tuple[str, ...] = COVERAGE_LOCALES
) -> DataFrame:
    """Per entity, locale and text field: translated, blank, null and missing counts."""
    frames = []
    for dataset in ("artists", "venues", "schedules"):
        spec = ENTITIES[dataset]
        parents = published(read_table(spark, tables_dir, spec.table)).select("id").distinct()
        tr = read_table(spark, tables_dir, spec.translations).where(F.col("locale").isin(*locales))
        # One row per (parent, locale); a repeated row counts once (latest wins).
        best = tr.groupBy(spec.parent_key, "locale").agg(
            F.max_by(F.struct(*spec.text_fields), F.struct("updated_at", "id")).alias("t")
        )
        grid = parents.select("id", F.explode(F.array(*[F.lit(x) for x in locales])).alias("locale"))
        joined = grid.join(
            best, (grid["id"] == best[spec.parent_key]) & (grid["locale"] == best["locale"]), "left"
        ).select(grid["id"], grid["locale"], best["t"], best[spec.parent_key].isNotNull().alias("has_row"))
        for field in spec.text_fields:
            value = F.col(f"t.{field}")
            counted = joined.groupBy("locale").agg(
                F.count(F.lit(1)).alias("parents"),
                F.count_if(F.col("has_row") & (trim_ws(value) != "")).alias("translated"),
                F.count_if(F.col("has_row") & value.isNotNull() & (trim_ws(value) == "")).alias("blank"),
                F.count_if(F.col("has_row") & value.isNull()).alias("null_field"),
                F.count_if(~F.col("has_row")).alias("missing"),
            )
            # Every (entity, locale, field) appears, with zeros when nothing is published.
            wanted = spark.createDataFrame([(dataset, x, field) for x in locales], "entity string, locale string, field string")
            frames.append(wanted.join(counted, "locale", "left").fillna(0))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("entity", "locale", "field", "parents", "translated", "blank", "null_field", "missing")


def _published_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published(read_table(spark, tables_dir, "schedules")).select(F.col("id").alias("schedule_id"))


def ranked_by(df: DataFrame, value: str, key: str) -> DataFrame:
    """Rank rows 1.. by ``value`` descending, then ``key`` ascending (distributed sort)."""
    from encore.operators.ordering import global_position

    keyed = df.withColumn("_neg", -F.col(value))
    return global_position(keyed, ["_neg", key], "rank").drop("_neg").withColumn("rank", F.col("rank").cast("int"))


def schedule_save_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sets ranked by how many users saved them."""
    ids = _published_ids(spark, tables_dir)
    saves = read_table(spark, tables_dir, "user_schedules").groupBy("schedule_id").agg(
        F.count(F.lit(1)).alias("saves")
    )
    counted = ids.join(saves, "schedule_id", "left").select("schedule_id", F.coalesce("saves", F.lit(0)).alias("saves"))
    return ranked_by(counted, "saves", "schedule_id").select("schedule_id", "saves", "rank")


def artist_save_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published artists ranked by distinct users who saved a published set they play."""
    artists = published(read_table(spark, tables_dir, "artists")).select(F.col("id").alias("artist_id")).distinct()
    ids = _published_ids(spark, tables_dir)
    # Distinct savers per set first, so the line-up join multiplies savers, not raw saves.
    savers = read_table(spark, tables_dir, "user_schedules").join(ids, "schedule_id", "left_semi").select(
        "schedule_id", "user_id"
    ).distinct()
    links = read_table(spark, tables_dir, "schedule_artists").select("schedule_id", "artist_id").distinct()
    per_artist = links.join(savers, "schedule_id").groupBy("artist_id").agg(
        F.count_distinct("user_id").alias("savers")
    )
    counted = artists.join(per_artist, "artist_id", "left").select(
        "artist_id", F.coalesce("savers", F.lit(0)).alias("savers")
    )
    return ranked_by(counted, "savers", "artist_id").select("artist_id", "savers", "rank")


def venue_daily_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue and UTC day: sets starting, first and last start, distinct artists."""
    sets = published(read_table(spark, tables_dir, "schedules")).select(
        F.col("id").alias("schedule_id"), "venue_id", "starts_at", F.to_date("starts_at").alias("day")
    )
    days = sets.groupBy("venue_id", "day").agg(
        F.count(F.lit(1)).alias("sets"), F.min("starts_at").alias("first_start"), F.max("starts_at").alias("last_start")
    )
    links = read_table(spark, tables_dir, "schedule_artists")
    artists = sets.join(links, "schedule_id").groupBy("venue_id", "day").agg(
        F.count_distinct("artist_id").alias("artists")
    )
    out = days.join(artists, ["venue_id", "day"], "left")
    return out.select(
        "venue_id", "day", "sets", "first_start", "last_start", F.coalesce("artists", F.lit(0)).alias("artists")
    )


def save_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves per UTC creation day, distinct savers, and the top set's share of the day."""
    saves = read_table(spark, tables_dir, "user_schedules").withColumn("day", F.to_date("created_at"))
    per_set = saves.groupBy("day", "schedule_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_set.groupBy("day").agg(F.max("n").alias("top"), F.sum("n").alias("saves"))
    users = saves.groupBy("day").agg(F.count_distinct("user_id").alias("users"))
    out = top.join(users, "day")
    return out.select("day", "saves", "users", (F.col("top") / F.col("saves")).alias("top_share"))


def saves_per_user_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of saves per user (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    per_user = read_table(spark, tables_dir, "user_schedules").groupBy("user_id").agg(F.count(F.lit(1)).alias("s"))
    qs = F.percentile_approx("s", list(quantiles), accuracy)
    row = per_user.agg(qs.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("v").alias("saves"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.saves").cast("bigint").alias("saves")
    )


def schedules_with_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set with its venue's name, slug and publication, or nulls when missing."""
    sets = read_table(spark, tables_dir, "schedules").select(F.col("id").alias("schedule_id"), "venue_id")
    venues = read_table(spark, tables_dir, "venues").select(
        F.col("id").alias("_vid"),
        F.col("name").alias("venue_name"),
        F.col("slug").alias("venue_slug"),
        F.col("is_published").alias("venue_is_published"),
    ).dropDuplicates(["_vid"])
    out = sets.join(venues, sets["venue_id"] == venues["_vid"], "left")
    return out.select(
        "schedule_id", "venue_id", F.col("_vid").isNotNull().alias("venue_found"),
        "venue_name", "venue_slug", "venue_is_published",
    )


def schedule_savers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set with the sorted list of users who saved it and its length.

    The list is the result here, so a popular set's list is as long as its
    savers; duplicates are removed before the collect.
    """
    sets = read_table(spark, tables_dir, "schedules").select(F.col("id").alias("schedule_id")).distinct()
    savers = read_table(spark, tables_dir, "user_schedules").select("schedule_id", "user_id").distinct()
    lists = savers.groupBy("schedule_id").agg(F.array_sort(F.collect_list("user_id")).alias("saver_ids"))
    out = sets.join(lists, "schedule_id", "left").withColumn(
        "saver_ids", F.coalesce("saver_ids", F.array().cast("array<string>"))
    )
    return out.select("schedule_id", "saver_ids", F.size("saver_ids").cast("bigint").alias("savers"))


def artist_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every artist with the sorted list of sets they are linked to and its length."""
    artists = read_table(spark, tables_dir, "artists").select(F.col("id").alias("artist_id")).distinct()
    links = read_table(spark, tables_dir, "schedule_artists").select("artist_id", "schedule_id").distinct()
    lists = links.groupBy("artist_id").agg(F.array_sort(F.collect_list("schedule_id")).alias("schedule_ids"))
    out = artists.join(lists, "artist_id", "left").withColumn(
        "schedule_ids", F.coalesce("schedule_ids", F.array().cast("array<string>"))
    )
    return out.select("artist_id", "schedule_ids", F.size("schedule_ids").cast("bigint").alias("sets"))


def venue_schedule_lists(
    spark: SparkSession, tables_dir: str, n: int = START_LIMIT[2], start_from=None, start_to=None
) -> DataFrame:
    """Every venue's first ``n`` published sets by start, in one job."""
    check_limit(n, *START_LIMIT[:2], name="n")
    sets = start_window(published(read_table(spark, tables_dir, "schedules")), start_from, start_to)
    listed = top_per_group(
        sets.select("venue_id", F.col("id").alias("schedule_id"), "starts_at"),
        ["venue_id"],
        ["starts_at", "schedule_id"],
        n,
    )
    return listed.select("venue_id", "schedule_id", "starts_at", "rank")


def artist_schedule_lists(
    spark: SparkSession, tables_dir: str, n: int = START_LIMIT[2], start_from=None, start_to=None
) -> DataFrame:
    """Every artist's first ``n`` published sets by start, in one job."""
    check_limit(n, *START_LIMIT[:2], name="n")
    sets = start_window(published(read_table(spark, tables_dir, "schedules")), start_from, start_to).select(
        F.col("id").alias("schedule_id"), "starts_at"
    )
    links = read_table(spark, tables_dir, "schedule_artists").select("artist_id", "schedule_id").distinct()
    playing = links.join(sets, "schedule_id")
    listed = top_per_group(playing, ["artist_id"], ["starts_at", "schedule_id"], n)
    return listed.select("artist_id", "schedule_id", "starts_at", "rank")
