"""What can be done with a backup of the content export: restore tables, and find what changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from encore.functions.jsonfmt import camel, to_json_text
from encore.operators.documents import BASE_LOCALE, DEFAULT_LOCALES, ENTITIES, EntitySpec
from encore.plans.export import DATASETS, DEFAULT_PREFIX, MANIFEST, content_export, manifest_path, read_object
from encore.session import path_exists, prepare, run_dir
from encore.sources.schemas import schema
from encore.sources.versions import new_version, publish


class IncompleteBackup(ValueError):
    """A backup lacks its manifest, a dataset or some of its documents."""


def read_backup(spark: SparkSession, root: str, backup_id: str, prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """Per dataset the backup's documents as variants (``doc``), once the manifest vouches for them."""
    prepare(spark)
    path = manifest_path(root.rstrip("/"), prefix, backup_id)
    if not path_exists(spark, path):
        raise IncompleteBackup(f"backup {backup_id} has no manifest")
    manifest = spark.read.json(path, schema=MANIFEST).collect()  # one row per object key
    listed = {r.dataset: r for r in manifest if r.key.endswith(f"/backups/{backup_id}/{r.dataset}.json")}
    out = {}
    for dataset in DATASETS:
        if dataset not in listed or not path_exists(spark, f"{root.rstrip('/')}/{listed[dataset].key}"):
            raise IncompleteBackup(f"backup {backup_id} lacks {dataset}")
        texts = read_object(spark, root, listed[dataset].key)
        if texts.count() != listed[dataset].documents:
            raise IncompleteBackup(f"backup {backup_id} lacks some {dataset}")
        out[dataset] = texts.select(F.parse_json("doc").alias("doc"))
    return out


def _value(path: str, type_: str = "variant") -> Column:
    return F.variant_get("doc", f"$.{path}", type_)


def _typed(name: str, path: str, data_type) -> Column:
    """A document's value as a column of its declared type."""
    if name == "raw_content":
        value = F.to_json(_value(path))
        return F.when(value != "null", value).alias(name)
    if isinstance(data_type, TimestampType):
        return F.concat(_value(path, "string"), F.lit(":00")).cast(data_type).alias(name)
    return _value(path, data_type.simpleString()).alias(name)


def _entity_rows(docs: DataFrame, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    """The rows of an entity's table, typed and as JSON with the document's own values."""
    paths = {
        f.name: (f"localized.{BASE_LOCALE}.{camel(f.name)}" if f.name in spec.text_fields else camel(f.name), f.dataType)
        for f in schema(spec.table).fields
    }
    typed = docs.select(*[_typed(name, path, data_type) for name, (path, data_type) in paths.items()])
    content = to_json_text(F.struct(*[_value(path).alias(name) for name, (path, _) in paths.items()]))
    return typed, docs.select(F.lit(spec.table).alias("table_name"), _value("id", "string").alias("row_key"), content.alias("content"))


def _translation_rows(docs: DataFrame, spec: EntitySpec, locale: str) -> DataFrame:
    """Texts that differ from the base; those that equal it come from no translation and are null."""
    texts = {}
    for field in spec.text_fields:
        base, own = (_value(f"localized.{loc}.{camel(field)}", "string") for loc in (BASE_LOCALE, locale))
        texts[field] = F.when(~own.eqNullSafe(base), own)
    rows = docs.select(
        _value("id", "string").alias(spec.parent_key), F.lit(locale).alias("locale"),
        *[text.alias(field) for field, text in texts.items()], *[_typed(c, camel(c), TimestampType()) for c in ("created_at", "updated_at")],
    )
    return rows.where(F.coalesce(*spec.text_fields).isNotNull())


def restore_tables(
    spark: SparkSession,
    root: str,
    backup_id: str,
    out_root: str,
    prefix: str = DEFAULT_PREFIX,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
) -> DataFrame:
    """Rebuild the seven catalog tables from a backup and publish them together.

    Only the backup is read. Returns every restored row with its table, key and values as JSON.
    A translation gets a new id, made from its parent and locale, and its parent's times.
    """
    documents = read_backup(spark, root, backup_id, prefix)
    tables, shown = {}, []
    for dataset, docs in documents.items():
        spec = ENTITIES[dataset]
        tables[spec.table], rows = _entity_rows(docs, spec)
        shown.append(rows)
        translated = None
        for locale in locales:
            part = _translation_rows(docs, spec, locale)
            translated = part if translated is None else translated.unionByName(part)
        tables[spec.translations] = translated.withColumn("id", F.concat_ws("-", spec.parent_key, "locale")).select(
            *schema(spec.translations).names
        )
        content = to_json_text(F.struct(spec.parent_key, "locale", *spec.text_fields))
        shown.append(translated.select(
            F.lit(spec.translations).alias("table_name"), F.col(spec.parent_key).alias("row_key"), content.alias("content")
        ))
        if spec.lineup:
            links = docs.select(
                _value("id", "string").alias("schedule_id"), F.explode(_value("artistIds", "array<string>")).alias("artist_id")
            )
            tables["schedule_artists"] = links
            shown.append(links.select(
                F.lit("schedule_artists").alias("table_name"), F.concat_ws("|", "schedule_id", "artist_id").alias("row_key"),
                to_json_text(F.struct("schedule_id", "artist_id")).alias("content"),
            ))
    publish(spark, out_root, new_version(), tables)
    out = shown[0]
    for rows in shown[1:]:
        out = out.unionByName(rows)
    return out


def restore_catalog(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Back up the catalog and restore it from nothing but the backup."""
    root = (out_root or run_dir(spark, "restore_catalog")).rstrip("/")
    backup_id = content_export(spark, tables_dir, f"{root}/exports").first().backup_id
    return restore_tables(spark, f"{root}/exports", backup_id, f"{root}/restored")


def export_changes(
    spark: SparkSession, root: str, older: str, newer: str, out_root: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """What changed between two backups below ``root``: dataset, id, change and the fields that differ.

    Also writes the delta that a client needs to get from one to the other: the newer
    version of each added or changed document, and the ids of the removed ones.
    """
    before, after = (read_backup(spark, root, backup, prefix) for backup in (older, newer))
    out = None
    for dataset in DATASETS:
        spec = ENTITIES[dataset]
        names = [camel(f.name) for f in schema(spec.table).fields if f.name not in spec.text_fields]
        names += [camel(spec.featured(m)) for m in spec.media_fields] + ["artistIds"] * spec.lineup
        names += [f"localized.{loc}.{camel(f)}" for loc in (BASE_LOCALE, *DEFAULT_LOCALES) for f in spec.text_fields]

        def side(docs: DataFrame, name: str) -> DataFrame:
            # A variant keeps an object's keys in order, so equal values give equal texts.
            values = F.array(*[F.to_json(_value(path)) for path in sorted(names)])
            return docs.select(_value("id", "string").alias("id"), values.alias(name), F.to_json("doc").alias(f"{name}_doc"))

        both = side(before[dataset], "old").join(side(after[dataset], "new"), "id", "full")
        compared = F.arrays_zip(F.array(*[F.lit(n) for n in sorted(names)]).alias("name"), F.col("old"), F.col("new"))
        differing = F.transform(F.filter(compared, lambda c: ~c["old"].eqNullSafe(c["new"])), lambda c: c["name"])
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        fields = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
        rows = both.select(
            F.lit(dataset).alias("dataset"), "id", change.alias("change"), fields.alias("fields"), F.col("new_doc").alias("doc")
        ).where((F.col("change") != "changed") | (F.size("fields") > 0))
        out = rows if out is None else out.unionByName(rows)
    path = f"{out_root.rstrip('/')}/delta/v={new_version()}"
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).drop("doc")
