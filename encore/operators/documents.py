"""Localised catalog documents.

One builder serves artists, venues and sets. An :class:`EntitySpec` names the
text fields that move into per-locale columns, the media columns that become
absolute URLs, the translation table and the list order. Translations fall
back per field and only on null: an empty translation wins, ``en`` always comes
from the base row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import DEFAULT_MEDIA_BASE, media_url

BASE_LOCALE = "en"
DEFAULT_LOCALES = ("ko",)


@dataclass(frozen=True)
class EntitySpec:
    dataset: str
    table: str
    translations: str
    parent_key: str
    text_fields: tuple[str, ...]
    media_fields: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ("name", "id")
    lineup: bool = False

    def featured(self, field: str) -> str:
        return "featured_" + field


ARTISTS = EntitySpec("artists", "artists", "artist_translations", "artist_id", ("name", "bio"), ("image_url",))
VENUES = EntitySpec(
    "venues", "venues", "venue_translations", "venue_id", ("name", "description"), ("image_url", "logo_url")
)
SCHEDULES = EntitySpec(
    "schedules",
    "schedules",
    "schedule_translations",
    "schedule_id",
    ("title", "description"),
    (),
    ("starts_at", "id"),
    True,
)
ENTITIES = {s.dataset: s for s in (ARTISTS, VENUES, SCHEDULES)}


def translations_for(translations: DataFrame, spec: EntitySpec, locale: str) -> DataFrame:
    """One translation row per parent for ``locale``: ``_tr_parent`` plus a struct of fields.

    Should a parent carry several rows for the locale, the latest ``updated_at``
    (then the highest id) wins, so the join below never multiplies rows.
    """
    fields = F.struct(*[F.col(f) for f in spec.text_fields])
    return (
        translations.where(F.col("locale") == locale)
        .groupBy(F.col(spec.parent_key).alias("_tr_parent"))
        .agg(F.max_by(fields, F.struct("updated_at", "id")).alias("_tr"))
    )


def localize(
    rows: DataFrame,
    translations: DataFrame,
    spec: EntitySpec,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
) -> DataFrame:
    """Replace each text field by ``<field>_en`` and ``<field>_<locale>`` columns."""
    out = rows
    # Only the translations of the rows at hand: a small page broadcasts here.
    wanted = translations.join(
        rows.select(F.col("id").alias(spec.parent_key)), spec.parent_key, "left_semi"
    )
    for locale in locales:
        tr = translations_for(wanted, spec, locale).withColumnRenamed("_tr", f"_tr_{locale}")
        out = out.join(tr, out["id"] == tr["_tr_parent"], "left").drop("_tr_parent")
    localized = []
    for f in spec.text_fields:
        localized.append(F.col(f).alias(f"{f}_{BASE_LOCALE}"))
        for locale in locales:
            localized.append(F.coalesce(F.col(f"_tr_{locale}.{f}"), F.col(f)).alias(f"{f}_{locale}"))
    keep = [c for c in out.columns if c not in spec.text_fields and not c.startswith("_tr_")]
    return out.select(*keep, *localized)


def lineups(links: DataFrame) -> DataFrame:
    """``schedule_id`` and its sorted distinct ``artist_ids``."""
    return links.groupBy("schedule_id").agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))


def attach_lineups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``artist_ids`` (empty, never null) to schedule rows."""
    page_links = links.join(rows.select(F.col("id").alias("schedule_id")), "schedule_id", "left_semi")
    lu = lineups(page_links).withColumnRenamed("schedule_id", "_lu_id")
    return (
        rows.join(lu, rows["id"] == lu["_lu_id"], "left")
        .drop("_lu_id")
        .withColumn("artist_ids", F.coalesce("artist_ids", F.array().cast("array<string>")))
    )


def resolve_media(rows: DataFrame, spec: EntitySpec, media_base: str = DEFAULT_MEDIA_BASE) -> DataFrame:
    """Media columns as absolute URLs, plus their ``featured_*`` copies, after the other columns."""
    if not spec.media_fields:
        return rows
    others = [c for c in rows.columns if c not in spec.media_fields]
    resolved = [media_url(F.col(m), media_base).alias(m) for m in spec.media_fields]
    featured = [media_url(F.col(m), media_base).alias(spec.featured(m)) for m in spec.media_fields]
    return rows.select(*others, *resolved, *featured)


def document_columns(spec: EntitySpec, base_columns: list[str], locales: tuple[str, ...]) -> list[str]:
    """Column order of a document: plain columns, media, line-up, localised text."""
    plain = [c for c in base_columns if c not in spec.text_fields and c not in spec.media_fields]
    media = list(spec.media_fields) + [spec.featured(m) for m in spec.media_fields]
    lineup = ["artist_ids"] if spec.lineup else []
    text = [f"{f}_{loc}" for f in spec.text_fields for loc in (BASE_LOCALE, *locales)]
    return plain + media + lineup + text


def build_documents(
    rows: DataFrame,
    translations: DataFrame,
    spec: EntitySpec,
    links: DataFrame | None = None,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Documents for ``rows`` (already filtered and limited by the caller).

    ``extra`` names columns the caller added (such as ``rank``) that are kept
    at the end.
    """
    base_columns = [c for c in rows.columns if c not in extra]
    out = localize(rows, translations, spec, locales)
    if spec.lineup:
        out = attach_lineups(out, links)
    out = resolve_media(out, spec, media_base)
    return out.select(*document_columns(spec, base_columns, locales), *extra)
