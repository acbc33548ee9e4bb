"""The news feed as localised documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import DEFAULT_MEDIA_BASE, media_url
from encore.operators.documents import BASE_LOCALE, DEFAULT_LOCALES
from encore.operators.ordering import global_position
from encore.sources.tables import read_table

TEXT_FIELDS = ("title", "body", "link_label")


def _translation(locale: str) -> Column:
    """The item's entry for a locale; structs compare by their first field, the id."""
    return F.array_max(F.filter("translations", lambda t: t["locale"] == locale))


def feed_documents(
    spark: SparkSession,
    tables_dir: str,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """Every feed item, newest first, with its text per locale and absolute image URLs.

    An item carries its own translations. Of several entries for a locale the greatest id
    counts; a null field falls back to the base text, an empty one does not.
    """
    items = read_table(spark, tables_dir, "feed_items")
    entry = {locale: _translation(locale) for locale in locales}
    texts = []
    for name in TEXT_FIELDS:
        texts.append(F.col(name).alias(f"{name}_{BASE_LOCALE}"))
        texts += [F.coalesce(entry[locale][name], F.col(name)).alias(f"{name}_{locale}") for locale in locales]
    plain = [c for c in items.columns if c not in (*TEXT_FIELDS, "image_url", "translations")]
    images = [media_url("image_url", media_base).alias(name) for name in ("image_url", "featured_image_url")]
    return global_position(items.select(*plain, *images, *texts), [F.desc("published_at"), F.asc("id")])
