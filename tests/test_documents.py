"""Document shape, JSON rendering and the export layout."""

import datetime as dt
import json

from encore.plans import catalog, export


def test_flagship_columns_and_fallback(spark, sf001):
    df = catalog.list_schedules(spark, sf001)
    assert df.columns[-1] == "rank" and "artist_ids" in df.columns
    rows = df.collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, 101))
    assert all(r.artist_ids is not None for r in rows)


def test_json_documents_round_trip(spark, sf001):
    docs = export.json_documents(spark, sf001)
    rows = docs.where("dataset = 'schedules'").orderBy("position").limit(5).collect()
    for r in rows:
        d = json.loads(r.doc)
        assert set(d["localized"]) == {"en", "ko"}
        assert isinstance(d["artistIds"], list)
        assert d["startsAt"].endswith("+00")
    counts = {r.dataset: r.n for r in docs.groupBy("dataset").count().withColumnRenamed("count", "n").collect()}
    published = catalog.published(spark.read.parquet(f"{sf001}/artists.parquet")).count()
    assert counts["artists"] == published


def test_export_writes_twelve_keys(spark, sf001, tmp_path):
    now = dt.datetime(2026, 3, 27, 10, 0, tzinfo=dt.timezone.utc)
    out = export.content_export(spark, sf001, out_root=str(tmp_path / "x"), prefix=" /a/b/ ", now=now).collect()
    assert len(out) == 12
    assert {r.backup_id for r in out} == {"2026-03-27T10-00-00-000Z"}
    assert "a/b/backups/2026-03-27T10-00-00-000Z/artists-2026-03-27.json" in {r.key for r in out}
    later = export.content_export(spark, sf001, out_root=str(tmp_path / "x"), prefix="a/b",
                                  now=now + dt.timedelta(hours=1)).collect()
    assert len(later) == 12
