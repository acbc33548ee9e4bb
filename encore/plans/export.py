"""Snapshot, JSON documents and the versioned content export.

The snapshot is every published artist, venue and set as a localised document
(the list documents without limit). ``json_documents`` serialises each to one
JSON object with camelCase keys and a nested ``localized`` object.
``content_export`` writes each dataset to its backup keys, then to the latest and
dated aliases, and the manifest last.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, TimestampType

from encore.functions.jsonfmt import camel, timestamp_text, to_json_text
from encore.functions.text import DEFAULT_MEDIA_BASE
from encore.operators.documents import (
    ARTISTS,
    BASE_LOCALE,
    DEFAULT_LOCALES,
    ENTITIES,
    SCHEDULES,
    VENUES,
    EntitySpec,
    build_documents,
)
from encore.operators.ordering import global_position
from encore.plans.catalog import published
from encore.session import run_dir
from encore.sources.tables import read_table

DATASETS = ("artists", "venues", "schedules")
DEFAULT_PREFIX = "content-exports"


def snapshot_documents(
    spark: SparkSession,
    tables_dir: str,
    spec: EntitySpec,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """All published documents of one dataset (no limit, no order)."""
    rows = published(read_table(spark, tables_dir, spec.table))
    translations = read_table(spark, tables_dir, spec.translations)
    links = read_table(spark, tables_dir, "schedule_artists") if spec.lineup else None
    return build_documents(rows, translations, spec, links, locales=locales, media_base=media_base)


def document_json(docs: DataFrame, spec: EntitySpec, locales: tuple[str, ...]) -> DataFrame:
    """``id``, the order columns and ``doc``: the document as JSON object text."""
    text_cols = {f"{f}_{loc}" for f in spec.text_fields for loc in (BASE_LOCALE, *locales)}
    fields = []
    for field in docs.schema.fields:
        if field.name in text_cols:
            continue
        c = F.col(field.name)
        if field.name == "raw_content":
            c = F.try_parse_json(c)
        elif isinstance(field.dataType, TimestampType):
            c = timestamp_text(c)
        fields.append(c.alias(camel(field.name)))
    localized = F.struct(
        *[
            F.struct(*[F.col(f"{f}_{loc}").alias(camel(f)) for f in spec.text_fields]).alias(loc)
            for loc in (BASE_LOCALE, *locales)
        ]
    )
    doc = to_json_text(F.struct(*fields, localized.alias("localized")))
    return docs.select("id", *doc_order(spec), doc.alias("doc"))


def doc_order(spec: EntitySpec) -> list[str]:
    """List order columns of a document; text fields sort by their base value."""
    return [f"{c}_{BASE_LOCALE}" if c in spec.text_fields else c for c in spec.order_by if c != "id"]


def dataset_json(
    spark: SparkSession,
    tables_dir: str,
    dataset: str,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """``dataset, id, position, doc`` for one dataset, positioned in list order."""
    spec = ENTITIES[dataset]
    docs = document_json(snapshot_documents(spark, tables_dir, spec, locales, media_base), spec, locales)
    positioned = global_position(docs, [*doc_order(spec), "id"])
    return positioned.select(F.lit(dataset).alias("dataset"), "id", "position", "doc")


def json_documents(
    spark: SparkSession,
    tables_dir: str,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """Every published artist, venue and set as one JSON document row."""
    parts = [dataset_json(spark, tables_dir, d, locales, media_base) for d in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_prefix(prefix: str | None) -> str:
    """Prefix trimmed of white space and outer slashes; empty gives the default."""
    cleaned = (prefix or "").strip().strip("/")
    return cleaned or DEFAULT_PREFIX


def stamp(now: dt.datetime) -> tuple[str, str, str]:
    """``generated_at``, backup id and day of an export run at ``now``."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    now = now.astimezone(dt.timezone.utc)
    generated_at = now.strftime("%Y-%m-%dT%H:%M:%S.") + f"{now.microsecond // 1000:03d}Z"
    backup_id = generated_at.replace(":", "-").replace(".", "-")
    return generated_at, backup_id, backup_id[:10]


def object_keys(prefix: str, dataset: str, backup_id: str, day: str) -> list[str]:
    """The four keys of a dataset: backups first, then the latest and dated aliases."""
    return [
        f"{prefix}/backups/{backup_id}/{dataset}.json",
        f"{prefix}/backups/{backup_id}/{dataset}-{day}.json",
        f"{prefix}/{dataset}.json",
        f"{prefix}/{dataset}-{day}.json",
    ]


def object_path(root: str, key: str, backup_id: str) -> str:
    """The folder that holds an object's text.

    Backup keys are new folders on every run. Below the latest and dated aliases each run
    adds a version of its own, so nothing an earlier run wrote is deleted or
    overwritten; ``read_object`` resolves a key to its newest version.
    """
    if "/backups/" in key:
        return f"{root}/{key}"
    return f"{root}/{key}/v={backup_id}"


def read_object(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The documents of an object key, one JSON text (``doc``) per row; the newest version of an alias."""
    lines = spark.read.text(f"{root.rstrip('/')}/{key}")
    if "v" in lines.columns:
        newest = lines.agg(F.max(F.col("v").cast("string"))).first()[0]
        lines = lines.where(F.col("v").cast("string") == newest)
    documents = lines.where(~F.col("value").startswith(OPENING) & (F.col("value") != CLOSING))
    return documents.select(F.regexp_replace("value", r",\z", "").alias("doc"))


OPENING, CLOSING = '{"locales":', "]}"


def _object_lines(docs: DataFrame, dataset: str, count: int, locales: list[str]) -> DataFrame:
    """The lines of ``{"locales": [...], "<dataset>": [...]}`` with one document each, by position."""
    opening = f'{OPENING}{json.dumps(locales, separators=(",", ":"))},"{dataset}":['
    frame = docs.sparkSession.createDataFrame([(0, opening), (count + 1, CLOSING)], "position bigint, line string")
    comma = F.when(F.col("position") < count, ",").otherwise("")
    return docs.select("position", F.concat("doc", comma).alias("line")).unionByName(frame)


def content_export(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    prefix: str | None = DEFAULT_PREFIX,
    now: dt.datetime | None = None,
    locales: tuple[str, ...] = DEFAULT_LOCALES,
    media_base: str = DEFAULT_MEDIA_BASE,
) -> DataFrame:
    """Export published artists, venues and sets as JSON and return the manifest rows.

    Each object is a folder of text files. Read in the order of their names, they are one
    JSON object with the locales and the dataset's documents, one per line, in position
    order. The documents are built once and stored; each of the four keys is
    written from these rows in order. All three datasets are read from the same
    input tables. The manifest (keys, dataset, generation time, backup id, document
    count, locales) is written last; a backup without it is incomplete.
    """
    root = (out_root or run_dir(spark, "content_export")).rstrip("/")
    now = now or dt.datetime.now(dt.timezone.utc)
    generated_at, backup_id, day = stamp(now)
    p = export_prefix(prefix)
    built = run_dir(spark, "export_documents")
    manifest = []
    for dataset in DATASETS:
        dataset_json(spark, tables_dir, dataset, locales, media_base).write.parquet(f"{built}/{dataset}")
        docs = spark.read.parquet(f"{built}/{dataset}")
        count = docs.count()
        lines = _object_lines(docs, dataset, count, [BASE_LOCALE, *locales])
        for key in object_keys(p, dataset, backup_id, day):
            path = object_path(root, key, backup_id)
            lines.orderBy("position").select("line").write.mode("errorifexists").text(path)
            manifest.append((key, dataset, generated_at, backup_id, count, path))
    rows = spark.createDataFrame(manifest, f"{MANIFEST}, path string")
    path = manifest_path(root, p, backup_id)
    rows.withColumn("locales", F.array(*[F.lit(x) for x in (BASE_LOCALE, *locales)])).coalesce(1).write.mode(
        "errorifexists"
    ).json(path)
    return spark.read.json(path, schema=MANIFEST)


MANIFEST = "key string, dataset string, generated_at string, backup_id string, documents bigint"


def manifest_path(root: str, prefix: str, backup_id: str) -> str:
    return f"{root}/{prefix}/backups/{backup_id}/_manifest"
