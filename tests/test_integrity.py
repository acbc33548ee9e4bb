"""Integrity properties: coverage counts add up, a cascade leaves no dangling rows."""

from pyspark.sql import functions as F

from encore.plans import integrity, stats
from encore.sources.versions import read_published
from tests.helpers import write_tables


def test_coverage_counts_add_up(spark, sf001):
    rows = stats.translation_coverage(spark, sf001).collect()
    assert len(rows) == 12
    assert all(r.parents == r.translated + r.blank + r.null_field + r.missing for r in rows)


def test_venue_cascade_leaves_no_dangling_rows(spark, sf001, tmp_path):
    root = str(tmp_path / "cascade")
    removed = integrity.cascade_delete_venues(spark, sf001, out_root=root)
    gone_venues = removed.where("table_name = 'venues'").select(F.col("row_key").alias("venue_id"))
    gone_sets = removed.where("table_name = 'schedules'").select(F.col("row_key").alias("schedule_id"))
    assert gone_venues.count() > 0
    schedules = read_published(spark, root, "schedules")
    assert schedules.join(gone_venues, "venue_id", "left_semi").count() == 0
    for table in ("schedule_translations", "schedule_artists", "user_schedules"):
        kept = read_published(spark, root, table)
        assert kept.join(gone_sets, "schedule_id", "left_semi").count() == 0
    assert read_published(spark, root, "venue_translations").join(gone_venues, "venue_id", "left_semi").count() == 0
    before = spark.read.parquet(f"{sf001}/schedules.parquet").count()
    assert schedules.count() + gone_sets.count() == before


def test_venue_cascade_takes_its_links(spark, sf001, tmp_path):
    removed = integrity.cascade_delete_venues(spark, sf001, out_root=str(tmp_path))
    gone = {t: {r.row_key for r in removed.where(F.col("table_name") == t).collect()} for t in ("venues", "schedules", "catalog_links")}
    links = spark.read.parquet(f"{sf001}/catalog_links.parquet").collect()

    def cut(link):
        return (
            link.kind in ("venue_point", "venue_artist", "venue_child") and link.owner_id in gone["venues"]
            or link.kind == "venue_child" and link.other_id in gone["venues"]
            or link.kind == "schedule_category" and link.owner_id in gone["schedules"]
        )

    keys = {f"{r.kind}|{r.owner_id}|{r.other_id}|{r.relation_type or ''}" for r in links if cut(r)}
    assert keys and gone["catalog_links"] == keys
    assert read_published(spark, str(tmp_path), "catalog_links").count() == sum(not cut(r) for r in links)


def test_deleted_terms_leave_roots(spark, tmp_path):
    # A made-up taxonomy: the children of "gone" become roots, their own children stay below them.
    term = dict(kind="genre", is_published=True)
    tables = write_tables(
        spark, tmp_path / "in",
        taxonomy=[
            dict(term, id="gone", is_published=False), dict(term, id="child", parent_id="gone"),
            dict(term, id="grandchild", parent_id="child"), dict(term, id="lost", parent_id="nowhere"),
            dict(term, id="also", parent_id="gone", is_published=False),
        ],
        catalog_links=[
            dict(kind="artist_genre", owner_id="a", other_id="gone"), dict(kind="artist_genre", owner_id="a", other_id="child"),
            dict(kind="schedule_category", owner_id="s", other_id="also"), dict(kind="artist_genre", owner_id="a", other_id="nowhere"),
            dict(kind="venue_artist", owner_id="gone", other_id="gone", relation_type="x"),
        ],
    )
    affected = integrity.delete_taxonomy(spark, tables, out_root=str(tmp_path / "out"))
    assert sorted(map(tuple, affected.collect())) == [
        ("catalog_links", "artist_genre|a|gone", "deleted"), ("catalog_links", "schedule_category|s|also", "deleted"),
        ("taxonomy", "also", "deleted"), ("taxonomy", "child", "parent_cleared"), ("taxonomy", "gone", "deleted"),
    ]
    kept = read_published(spark, str(tmp_path / "out"), "taxonomy").collect()
    assert {r.id: r.parent_id for r in kept} == {"child": None, "grandchild": "child", "lost": "nowhere"}
    assert read_published(spark, str(tmp_path / "out"), "catalog_links").count() == 3
    again = integrity.delete_taxonomy(spark, tables, ids=["child", "unknown"], out_root=str(tmp_path / "out"))
    assert {tuple(r) for r in again.collect()} == {
        ("catalog_links", "artist_genre|a|child", "deleted"), ("taxonomy", "child", "deleted"), ("taxonomy", "grandchild", "parent_cleared"),
    }
