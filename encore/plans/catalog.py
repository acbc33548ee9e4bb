"""Catalog reads: list and fetch published artists, venues and sets as documents.

Each list job filters and orders on the base row and applies its limit before
any enrichment, so translations and line-ups are joined to at most ``k`` rows
(Spark plans the limit as a distributed top-k and broadcasts the page).
Fetch jobs take a batch of requested ids as a DataFrame and mark each found
or not; unpublished and missing rows are both "not found".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.text import DEFAULT_MEDIA_BASE, like_pattern
from encore.operators.documents import (
    ARTISTS,
    DEFAULT_LOCALES,
    SCHEDULES,
    VENUES,
    EntitySpec,
    build_documents,
)
from encore.plans.params import absent, check_limit, parse_instant, search_term
from encore.sources.tables import read_table

NAME_LIMIT = (1, 200, 50)
START_LIMIT = (1, 300, 100)


def published(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_published"))


def name_search(rows: DataFrame, q: str | None, column: str = "name") -> DataFrame:
    """Rows whose ``column`` contains ``q`` ignoring case; ``%`` and ``_`` in ``q`` are wildcards."""
    term = search_term(q)
    if term is None:
        return rows
    return rows.where(F.col(column).ilike(like_pattern(term)))


def ranked_page(rows: DataFrame, order_by: tuple[str, ...], k: int) -> DataFrame:
    """First ``k`` rows by ``order_by`` with ``rank`` 1..k (a distributed top-k)."""
    page = rows.orderBy(*order_by).limit(k)
    return page.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def start_window(rows: DataFrame, start_from=None, start_to=None, column: str = "starts_at") -> DataFrame:
    """``from <= starts_at <= to``; each bound optional, a date alone meaning midnight UTC."""
    lo = parse_instant(start_from, "from")
    hi = parse_instant(start_to, "to")
    if lo is not None:
        rows = rows.where(F.col(column) >= F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col(column) <= F.lit(hi))
    return rows


def _list_entity(
    spark: SparkSession,
    tables_dir: str,
    spec: EntitySpec,
    q: str | None,
    k: int,
    locales: tuple[str, ...],
    media_base: str,
) -> DataFrame:
    check_limit(k, *NAME_LIMIT[:2])
    rows = name_search(published(read_table(spark, tables_dir, spec.table)), q)
    page = ranked_page(rows, spec.order_by, k)
    translations = read_table(spark, tables_dir, spec.translations)
    return build_documents(page, translations, spec, locales=locales, media_base=media_base, extra=("rank",))


def list_artists(
    spark: SparkSession,
    tables_dir: str,
    q: str | None = None,
    k: int = NAME_LIMIT[2],
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """First ``k`` published artists by name (then id), optionally searched by name."""
    return _list_entity(spark, tables_dir, ARTISTS, q, k, locales, media_base)


def list_venues(
    spark: SparkSession,
    tables_dir: str,
    q: str | None = None,
    k: int = NAME_LIMIT[2],
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """First ``k`` published venues by name (then id), optionally searched by name."""
    return _list_entity(spark, tables_dir, VENUES, q, k, locales, media_base)


def filter_schedules(
    schedules: DataFrame,
    links: DataFrame,
    venue_id: str | None = None,
    artist_id: str | None = None,
    start_from=None,
    start_to=None,
) -> DataFrame:
    """Published sets matching the filters supplied; an empty string counts as absent."""
    rows = published(schedules)
    if not absent(venue_id):
        rows = rows.where(F.col("venue_id") == venue_id)
    rows = start_window(rows, start_from, start_to)
    if not absent(artist_id):
        playing = links.where(F.col("artist_id") == artist_id).select(F.col("schedule_id").alias("id"))
        rows = rows.join(playing, "id", "left_semi")
    return rows


def list_schedules(
    spark: SparkSession,
    tables_dir: str,
    venue_id: str | None = None,
    artist_id: str | None = None,
    start_from=None,
    start_to=None,
    k: int = START_LIMIT[2],
    locales: tuple[str, ...] = DEFAULT_LOCALES,
) -> DataFrame:
    """First ``k`` published sets by start (then id) with full line-ups and localised text."""
    check_limit(k, *START_LIMIT[:2])
    schedules = read_table(spark, tables_dir, "schedules")
    links = read_table(spark, tables_dir, "schedule_artists")
    rows = filter_schedules(schedules, links, venue_id, artist_id, start_from, start_to)
    page = ranked_page(rows, SCHEDULES.order_by, k)
    translations = read_table(spark, tables_dir, SCHEDULES.translations)
    return build_documents(page, translations, SCHEDULES, links, locales=locales, extra=("rank",))


def requested_ids(spark: SparkSession, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Distinct requested ids as a one-column DataFrame ``id``."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias("id")).distinct()
    return spark.createDataFrame([(i,) for i in ids], "id string").distinct()


def fetch_documents(
    requested: DataFrame,
    rows: DataFrame,
    translations: DataFrame,
    spec: EntitySpec,
    links: DataFrame | None = None,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """One row per requested id: the document when published, else nulls and ``found`` false."""
    hits = published(rows).join(requested, "id", "left_semi")
    docs = build_documents(hits, translations, spec, links, locales=locales, media_base=media_base)
    marked = docs.withColumn("found", F.lit(True))
    out = requested.join(marked, "id", "left")
    return out.select(*marked.columns[:-1], F.coalesce("found", F.lit(False)).alias("found"))


def _ids_or_all(spark: SparkSession, rows: DataFrame, ids) -> DataFrame:
    # Without an explicit batch, every id of the table is requested.
    return requested_ids(spark, rows.select("id") if ids is None else ids)


def get_artists(spark: SparkSession, tables_dir: str, ids=None, locales=DEFAULT_LOCALES,
                media_base: str = DEFAULT_MEDIA_BASE) -> DataFrame:
    """Artist documents for a batch of ids (a list or a one-column DataFrame)."""
    rows = read_table(spark, tables_dir, "artists")
    tr = read_table(spark, tables_dir, ARTISTS.translations)
    return fetch_documents(_ids_or_all(spark, rows, ids), rows, tr, ARTISTS, locales=locales, media_base=media_base)


def get_venues(spark: SparkSession, tables_dir: str, ids=None, locales=DEFAULT_LOCALES,
               media_base: str = DEFAULT_MEDIA_BASE) -> DataFrame:
    """Venue documents for a batch of ids (a list or a one-column DataFrame)."""
    rows = read_table(spark, tables_dir, "venues")
    tr = read_table(spark, tables_dir, VENUES.translations)
    return fetch_documents(_ids_or_all(spark, rows, ids), rows, tr, VENUES, locales=locales, media_base=media_base)


def get_schedules(spark: SparkSession, tables_dir: str, ids=None, locales=DEFAULT_LOCALES) -> DataFrame:
    """Set documents with line-ups for a batch of ids (a list or a one-column DataFrame)."""
    rows = read_table(spark, tables_dir, "schedules")
    tr = read_table(spark, tables_dir, SCHEDULES.translations)
    links = read_table(spark, tables_dir, "schedule_artists")
    return fetch_documents(_ids_or_all(spark, rows, ids), rows, tr, SCHEDULES, links, locales=locales)
