"""The content export, and tables restored from it."""

import datetime as dt
import json
import os

import pytest

from encore.plans import backups, export
from encore.sources.schemas import CATALOG_TABLES
from encore.sources.versions import read_published
from tests.helpers import spark_rows


def text_of(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(f"{folder}/{f}", encoding="utf-8").read() for f in parts), len(parts)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_all_keys_hold_the_ordered_documents(spark, small, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files per object
    try:
        for day in (1, 2):
            rows = export.content_export(spark, small, str(tmp_path), now=dt.datetime(2026, 3, day)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 12
    wanted = {}
    for r in export.json_documents(spark, small).collect():
        wanted.setdefault(r.dataset, {})[r.position] = json.loads(r.doc)
    for r in rows:
        text, files = text_of(export.object_path(str(tmp_path), r.key, r.backup_id))
        docs = [wanted[r.dataset][i] for i in sorted(wanted[r.dataset])]
        assert json.loads(text) == {"locales": ["en", "ko"], r.dataset: docs} and r.documents == len(docs)
        assert files > 1 or len(docs) < 3
    latest = next(r.key for r in rows if r.key.endswith("/schedules.json") and "/backups/" not in r.key)
    assert export.read_object(spark, str(tmp_path), latest).count() == len(wanted["schedules"])


def test_restored_tables_export_the_same_documents(spark, small, tmp_path):
    restored = backups.restore_catalog(spark, small, str(tmp_path)).collect()
    for table in CATALOG_TABLES:
        rows = read_published(spark, str(tmp_path / "restored"), table)
        assert rows.count() == sum(r.table_name == table for r in restored)
        rows.write.parquet(str(tmp_path / "again" / f"{table}.parquet"))
    documents = [spark_rows(export.json_documents(spark, t)) for t in (small, str(tmp_path / "again"))]
    assert [[(*r[:3], json.loads(r[3])) for r in d] for d in documents][0] == [(*r[:3], json.loads(r[3])) for r in documents[1]]


def test_incomplete_backups_are_refused(spark, small, tmp_path):
    with pytest.raises(backups.IncompleteBackup):
        backups.restore_tables(spark, str(tmp_path), "2026-01-01", str(tmp_path / "out"))
