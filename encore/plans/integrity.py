"""Integrity jobs over the catalog and user tables: reports, cascades, loads.

Reports are plain DataFrames. Cascading deletes and the catalog ingest write
new table versions under a run folder and publish them together.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.integrity import (
    constraint_violations,
    duplicate_keys,
    foreign_keys_of,
    links_to,
    orphans,
    rejected_rows,
    row_key,
)
from encore.session import run_dir
from encore.sources.schemas import CATALOG_TABLES, CLEARED_ON_DELETE, TABLES, USER_TABLES, schema
from encore.sources.tables import read_table, read_tables
from encore.sources.versions import new_version, publish

CHECKED_TABLES = CATALOG_TABLES + USER_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NOT NULL and enum violation of the catalog and user tables."""
    return _union([constraint_violations(read_table(spark, tables_dir, t), TABLES[t]) for t in CHECKED_TABLES])


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary, unique or composite key value held by more than one row."""
    return _union([duplicate_keys(read_table(spark, tables_dir, t), TABLES[t]) for t in CHECKED_TABLES])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row whose reference points at no parent row."""
    tables = read_tables(spark, tables_dir, *CHECKED_TABLES)
    return _union(
        [orphans(tables[fk.child], tables[fk.parent], fk) for fk in foreign_keys_of(set(CHECKED_TABLES))]
    )


def _ids_frame(spark: SparkSession, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias("id")).distinct()
    return spark.createDataFrame([(i,) for i in ids], "id string").distinct()


def _removed(table: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), row_key(TABLES[table]).alias("row_key"))


def _publish_cascade(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], removed: dict[str, DataFrame]
) -> DataFrame:
    """Write the removed rows, then the kept tables, published together."""
    report = _union([_removed(t, r) for t, r in removed.items()]).distinct()
    report.write.mode("errorifexists").parquet(f"{root}/removed")
    gone = spark.read.parquet(f"{root}/removed")
    kept = {}
    for table, df in tables.items():
        keys = gone.where(F.col("table_name") == table).select(F.col("row_key").alias("_rk"))
        kept[table] = df.join(keys, row_key(TABLES[table]) == keys["_rk"], "left_anti")
    publish(spark, root, new_version(), kept)
    return gone


def cascade_delete_venues(spark: SparkSession, tables_dir: str, ids=None, out_root: str | None = None) -> DataFrame:
    """Delete venues with everything that depends on them; return the removed rows.

    Removed: the venues, their translations, their sets, the sets' translations,
    line-up links and saves, and the catalog links of both. Without ``ids`` the
    unpublished venues are deleted.
    """
    root = (out_root or run_dir(spark, "cascade_delete_venues")).rstrip("/")
    names = (
        "venues", "venue_translations", "schedules", "schedule_translations", "schedule_artists", "user_schedules",
        "catalog_links",
    )
    t = read_tables(spark, tables_dir, *names)
    requested = t["venues"].where(~F.col("is_published")).select("id") if ids is None else _ids_frame(spark, ids)
    venues = t["venues"].join(requested, "id", "left_semi")
    gone_venues = venues.select(F.col("id").alias("_vid")).distinct()
    venue_tr = t["venue_translations"].join(gone_venues, F.col("venue_id") == F.col("_vid"), "left_semi")
    schedules = t["schedules"].join(gone_venues, F.col("venue_id") == F.col("_vid"), "left_semi")
    gone_sets = schedules.select(F.col("id").alias("_sid")).distinct()
    removed = {
        "venues": venues,
        "venue_translations": venue_tr,
        "schedules": schedules,
        "schedule_translations": t["schedule_translations"].join(gone_sets, F.col("schedule_id") == F.col("_sid"), "left_semi"),
        "schedule_artists": t["schedule_artists"].join(gone_sets, F.col("schedule_id") == F.col("_sid"), "left_semi"),
        "user_schedules": t["user_schedules"].join(gone_sets, F.col("schedule_id") == F.col("_sid"), "left_semi"),
        "catalog_links": links_to(t["catalog_links"], "venues", gone_venues)
        .unionByName(links_to(t["catalog_links"], "schedules", gone_sets))
        .distinct(),
    }
    return _publish_cascade(spark, root, t, removed)


def delete_taxonomy(spark: SparkSession, tables_dir: str, ids=None, out_root: str | None = None) -> DataFrame:
    """Delete genres and categories; return the affected rows and what happened to them.

    Their links go with them. Their children stay and become roots: the parent
    reference is cleared, all else is kept. Without ``ids`` the unpublished ones are deleted.
    """
    root = (out_root or run_dir(spark, "delete_taxonomy")).rstrip("/")
    taxonomy, links = (read_table(spark, tables_dir, t) for t in ("taxonomy", "catalog_links"))
    requested = taxonomy.where(~F.col("is_published")).select("id") if ids is None else _ids_frame(spark, ids)
    gone = taxonomy.join(requested, "id", "left_semi").select("id").distinct()
    cut = links_to(links, "taxonomy", gone)
    rest = taxonomy.join(gone, "id", "left_anti").select(taxonomy.columns)
    (reference,) = (fk for fk in CLEARED_ON_DELETE if fk.child == "taxonomy")
    parents = gone.select(F.col("id").alias("_parent"), F.lit(True).alias("_cleared"))
    marked = rest.join(parents, F.col(reference.column) == F.col("_parent"), "left")
    link_key = F.concat_ws("|", "kind", "owner_id", "other_id")
    report = _union([
        gone.select(F.lit("taxonomy").alias("table_name"), F.col("id").alias("row_key"), F.lit("deleted").alias("change")),
        cut.select(F.lit("catalog_links").alias("table_name"), link_key.alias("row_key"), F.lit("deleted").alias("change")),
        marked.where("_cleared").select(
            F.lit("taxonomy").alias("table_name"), F.col("id").alias("row_key"), F.lit("parent_cleared").alias("change")
        ),
    ]).distinct()
    version = new_version()
    path = f"{root}/affected/v={version}"
    report.write.mode("errorifexists").parquet(path)
    affected = spark.read.parquet(path)
    cut_keys = affected.where("table_name = 'catalog_links'").select(F.col("row_key").alias("_key"))
    cleared = F.when(F.col("_cleared").isNull(), F.col(reference.column)).alias(reference.column)
    publish(spark, root, version, {
        "taxonomy": marked.select(*[cleared if c == reference.column else c for c in taxonomy.columns]),
        "catalog_links": links.join(cut_keys, link_key == F.col("_key"), "left_anti"),
    })
    return affected


def cascade_delete_artists(spark: SparkSession, tables_dir: str, ids=None, out_root: str | None = None) -> DataFrame:
    """Delete artists with their translations and line-up links; return the removed rows.

    Links and translations naming a deleted id go even when the artist row is
    missing; sets stay. Without ``ids`` the unpublished artists are deleted.
    """
    root = (out_root or run_dir(spark, "cascade_delete_artists")).rstrip("/")
    t = read_tables(spark, tables_dir, "artists", "artist_translations", "schedule_artists")
    requested = t["artists"].where(~F.col("is_published")).select("id") if ids is None else _ids_frame(spark, ids)
    gone = requested.select(F.col("id").alias("_aid"))
    removed = {
        "artists": t["artists"].join(requested, "id", "left_semi"),
        "artist_translations": t["artist_translations"].join(gone, F.col("artist_id") == F.col("_aid"), "left_semi"),
        "schedule_artists": t["schedule_artists"].join(gone, F.col("artist_id") == F.col("_aid"), "left_semi"),
    }
    return _publish_cascade(spark, root, t, removed)


def ingest_catalog_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the catalog tables strictly typed, quarantine bad rows, report counts.

    A row is rejected for a NOT NULL or enum problem, or when its primary key
    is held by several rows (then every copy goes). Orphans are kept.
    """
    root = (out_root or run_dir(spark, "ingest_catalog_tables")).rstrip("/")
    accepted = {}
    reports = []
    for table in CATALOG_TABLES:
        checked = rejected_rows(read_table(spark, tables_dir, table, strict=True), TABLES[table])
        path = f"{root}/checked/{table}"
        checked.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        written.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{root}/quarantine/{table}")
        accepted[table] = written.where(F.col("reason").isNull()).drop("reason")
        reports.append(
            written.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count("reason").alias("rows_rejected"),
            )
        )
    publish(spark, root, new_version(), accepted)
    report = _union(reports).withColumn("rows_written", F.col("rows_read") - F.col("rows_rejected"))
    report.write.mode("errorifexists").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# Declared defaults of set rows: columns omitted from an insert take these.
SCHEDULE_DEFAULTS = {
    "is_published": True,
    "schedule_type": "normal",
}


def apply_defaults(staging: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill columns absent from staged set rows with their declared defaults.

    ``id`` gets a new random UUID per row, timestamps ``now``, flags and the
    type their defaults, anything else null. Present columns keep their
    values, explicit nulls included.
    """
    now = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    columns = []
    for field in schema("schedules").fields:
        name = field.name
        if name in staging.columns:
            columns.append(F.col(name).cast(field.dataType).alias(name))
        elif name == "id":
            columns.append(F.expr("uuid()").alias(name))
        elif name in ("created_at", "updated_at"):
            columns.append(F.lit(now).cast(field.dataType).alias(name))
        elif name in SCHEDULE_DEFAULTS:
            columns.append(F.lit(SCHEDULE_DEFAULTS[name]).cast(field.dataType).alias(name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(name))
    return staging.select(*columns)


# Columns the user table gained after its first version, with the value old rows get.
USER_ADDED_COLUMNS = {
    "phone_number": None,
    "phone_number_verified": False,
}


def backfill_users(frames: list[DataFrame]) -> DataFrame:
    """User rows of any schema version brought to the current columns, in order.

    Each input is aligned on its own, so only rows written without a column
    get its default; running it again on its output changes nothing.
    """
    current = schema("app_users")
    aligned = []
    for df in frames:
        cols = []
        for field in current.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            elif field.name in USER_ADDED_COLUMNS:
                cols.append(F.lit(USER_ADDED_COLUMNS[field.name]).cast(field.dataType).alias(field.name))
            else:
                raise ValueError(f"user rows lack {field.name}, which has no default")
        aligned.append(df.select(*cols))
    return _union(aligned)


def schema_backfill(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read user files written under different schema versions and backfill them."""
    return backfill_users([spark.read.parquet(p) for p in paths])
