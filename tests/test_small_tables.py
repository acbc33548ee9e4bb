"""Jobs on small made-up tables whose results can be written down."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.plans import catalog, integrity, logs, stats, users
from encore.sources.tables import SchemaMismatch
from encore.sources.versions import read_published
from tests.helpers import duckdb_rows, write_tables

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 7, 1, tzinfo=UTC)
TIMES = dict(created_at=NOW, updated_at=NOW)
FAR = dt.datetime(2027, 1, 1)


def entity(id_, **more):
    return dict(TIMES, id=id_, slug=id_, name=id_.upper(), is_published=True) | more


def timed_set(id_, **more):
    return entity(id_, title=id_, schedule_type="normal", venue_id="v", starts_at=NOW) | more


def translation(id_, parent, value, **more):
    return dict(TIMES, id=id_, locale="ko") | {parent: value} | more


def user(id_, **more):
    known = dict(email_verified=False, phone_number_verified=False, created_at=FAR, updated_at=FAR)
    return dict(known, id=id_, name=id_, email=f"{id_}@example.com") | more


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("catalog"),
        artists=[
            entity("a", bio="base", image_url="/x.png"), entity("b", is_published=False), entity("c", name=None),
            entity("d", slug="a"), entity("e"), entity("e", slug="e2"),
        ],
        artist_translations=[
            translation("t1", "artist_id", "a", name="가", bio=None), translation("t2", "artist_id", "a"),
            translation("t3", "artist_id", "b", locale=None),
        ],
        venues=[entity("v", logo_url="logo.png", description="D"), entity("w", name="A"), entity("x", is_published=False)],
        venue_translations=[translation("t1", "venue_id", "v", name="", description="설명")],
        schedules=[timed_set("s"), timed_set("t", schedule_type="Normal"), timed_set("u", is_published=False)],
        schedule_artists=[dict(schedule_id="s", artist_id=a) for a in ("b", "a", "gone")] + [dict(schedule_id="t", artist_id="b")],
        schedule_translations=[translation("t1", "schedule_id", "s", title="셋")],
        app_users=[user("p", phone_number="1"), user("q", phone_number="1", email="Q@x.org"), user("r", email="Q@x.org")],
        user_sessions=[dict(id="1", token="t", user_id="p", expires_at=FAR, created_at=FAR, updated_at=None)],
        user_schedules=[dict(user_id="p", schedule_id="s", created_at=NOW), dict(user_id="p", schedule_id="s", created_at=NOW)],
    )


def test_artists_by_id(spark, tables):
    rows = {r.id: r for r in catalog.get_artists(spark, tables, ids=["a", "a", "A", "b", "nobody"]).collect()}
    assert {i: r.found for i, r in rows.items()} == {"a": True, "A": False, "b": False, "nobody": False}
    a = rows["a"]
    assert (a.name_en, a.bio_en, a.bio_ko, a.image_url) == ("A", "base", "base", "https://media.example.com/x.png")
    assert a.featured_image_url == a.image_url and rows["b"].slug is None


def test_venues_by_id_and_by_name(spark, tables):
    rows = {r.id: r for r in catalog.get_venues(spark, tables).collect()}
    assert {i: r.found for i, r in rows.items()} == {"v": True, "w": True, "x": False}
    v = rows["v"]
    assert (v.name_ko, v.description_ko, v.logo_url) == ("", "설명", "https://media.example.com/logo.png")
    assert [(r.id, r.rank) for r in catalog.list_venues(spark, tables).collect()] == [("w", 1), ("v", 2)]
    assert [r.id for r in catalog.list_venues(spark, tables, q=" v ").collect()] == ["v"]
    assert [r.id for r in catalog.list_venues(spark, tables, k=1).collect()] == ["w"]


def test_sets_by_id(spark, tables):
    rows = {r.id: r for r in catalog.get_schedules(spark, tables, ids=["s", "t", "u"]).collect()}
    assert rows["s"].artist_ids == ["a", "b", "gone"] and rows["s"].title_ko == "셋"
    assert rows["t"].title_ko == "t" and not rows["u"].found


def test_row_constraints(spark, tables):
    found = {tuple(r) for r in integrity.check_row_constraints(spark, tables).collect()}
    assert found == {
        ("artists", "c", "name", "null"), ("artist_translations", "t3", "locale", "null"),
        ("schedules", "t", "schedule_type", "enum"), ("user_sessions", "1", "updated_at", "null"),
    }


def test_unique_keys(spark, tables):
    found = {tuple(r) for r in integrity.check_unique_keys(spark, tables).collect()}
    assert found == {
        ("artists", "id", "e", 2), ("artists", "slug", "a", 2), ("artist_translations", "artist_id,locale", "a|ko", 2),
        ("app_users", "email", "Q@x.org", 2), ("app_users", "phone_number", "1", 2),
        ("user_schedules", "user_id,schedule_id", "p|s", 2),
    }


def test_catalog_ingest_counts_and_quarantines(spark, tables, tmp_path):
    report = {r.table_name: tuple(r)[1:] for r in integrity.ingest_catalog_tables(spark, tables, str(tmp_path)).collect()}
    assert report["artists"] == (6, 3, 3) and report["schedules"] == (3, 1, 2) and report["venues"] == (3, 0, 3)
    kept = {r.id for r in read_published(spark, str(tmp_path), "artists").collect()}
    assert kept == {"a", "b", "d"}
    reasons = Counter(r.reason for r in spark.read.parquet(f"{tmp_path}/quarantine/artists").collect())
    assert reasons == {"constraint": 1, "duplicate_key": 2}


def test_ingest_refuses_another_schema(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/artists.parquet")
    with pytest.raises(SchemaMismatch):
        integrity.ingest_catalog_tables(spark, str(tmp_path), str(tmp_path / "out"))


def test_artist_cascade(spark, tables, tmp_path):
    removed = integrity.cascade_delete_artists(spark, tables, ids=["b", "gone"], out_root=str(tmp_path)).collect()
    assert {tuple(r) for r in removed} == {
        ("artists", "b"), ("artist_translations", "t3"), ("schedule_artists", "s|b"), ("schedule_artists", "s|gone"),
        ("schedule_artists", "t|b"),
    }
    assert [tuple(r) for r in read_published(spark, str(tmp_path), "schedule_artists").collect()] == [("s", "a")]


def test_defaults_fill_only_absent_columns(spark):
    staged = spark.createDataFrame([("x", None), ("x", None)], "title string, is_published boolean")
    rows = integrity.apply_defaults(staged, NOW).collect()
    assert len({r.id for r in rows}) == 2 and {len(r.id) for r in rows} == {36}
    assert {(r.title, r.is_published, r.schedule_type, r.venue_id) for r in rows} == {("x", None, "normal", None)}
    assert rows[0].created_at == rows[0].updated_at


def test_backfill_is_repeatable(spark):
    old = spark.createDataFrame([("p", "P")], "id string, name string")
    rest = {c: F.lit(None).cast("string") for c in ("email", "email_verified", "image", "created_at", "updated_at")}
    once = integrity.backfill_users([old.withColumns(rest)])
    assert (once.first().phone_number, once.first().phone_number_verified) == (None, False)
    assert integrity.backfill_users([once]).collect() == once.collect()
    with pytest.raises(ValueError):
        integrity.backfill_users([old])


def test_reminders_escape_names_and_skip_placeholders(spark, tmp_path):
    # Made-up users: one to remind, a phone sign-up, an erased and a verified one.
    tables = write_tables(spark, tmp_path / "in", app_users=[
        user("p", name="<P> & Co"), user("q", email="plus82@phone.example.local"),
        user("r", email="deleted+r@example.invalid"), user("s", email_verified=True),
    ])
    rows = users.render_notifications(spark, tables, "{name}: {email}", str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("p", "p@example.com", "&lt;P&gt; &amp; Co: p@example.com")]


def test_command_ingest_and_summary(spark, tmp_path):
    save = dict(ts=NOW, action="save", session_token="t", session_email="p@example.com", session_email_verified=True)
    tables = write_tables(
        spark, tmp_path / "in",
        commands=[
            dict(save, command_id=1, body='{"scheduleId":" s "}'), dict(save, command_id=1, body='{"scheduleId":" s "}'),
            dict(save, command_id=2, body="{"), dict(save, command_id=3, body='{"scheduleId":1}'),
            dict(save, command_id=4, session_token=None, body='{"scheduleId":"s"}'),
            dict(save, command_id=5, action="unsave", path_param=" s "), dict(save, command_id=6, action="erase"),
        ],
        schedules=[timed_set("s")], app_users=[user("p")],
        user_sessions=[dict(id="1", token="t", user_id="p", expires_at=FAR, created_at=FAR, updated_at=FAR)],
    )
    parsed = {r.command_id: (r.schedule_id, r.body_state) for r in users.ingest_command_log(spark, tables, str(tmp_path / "out")).collect()}
    assert parsed == {1: ("s", "ok"), 2: (None, "invalid_json"), 3: (None, "invalid_body"), 4: ("s", "ok"), 5: ("s", None), 6: (None, None)}
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 2
    summary = {(r.action, r.outcome): r.commands for r in users.command_outcome_summary(spark, tables).collect()}
    assert summary == {
        ("save", "saved"): 1, ("save", "invalid_json"): 1, ("save", "invalid_body"): 1, ("save", "unauthorized"): 1,
        ("unsave", "removed"): 1, ("erase", "deleted"): 1,
    }


def request(id_, minutes=0, **more):
    return dict(request_id=id_, ts=NOW + dt.timedelta(minutes=minutes), method="GET", url="https://a.example:443/api/artists?q=1") | more


def test_origins_and_ingest_of_requests(spark, tmp_path):
    tables = write_tables(
        spark, tmp_path / "in",
        request_log=[
            request(1, 5, origin="HTTPS://A.example:443", edge_ip=" 10.0.0.1 "), request(2, 1, origin=" https://a.example/x"),
            request(2, 1, origin=" https://a.example/x"), request(3, origin="null"), request(4, origin=" "), request(5, url="nowhere"),
        ],
        user_sessions=[],
    )
    origins = logs.trusted_origins(spark, tables).select("origin", F.unix_timestamp("first_seen"), "requests").collect()
    assert [tuple(r) for r in origins] == [("https://a.example", int(NOW.timestamp()) + 60, 2)]
    rows = {r.request_id: r for r in logs.ingest_request_log(spark, tables, str(tmp_path / "out")).collect()}
    assert len(rows) == 5 and (rows[1].host, rows[1].path, rows[1].client_ip, rows[1].locale) == ("a.example", "/api/artists", "10.0.0.1", "en")
    assert rows[5].host is None and spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_approximations_stay_within_their_bounds(spark, sf001):
    ip = "coalesce(nullif(trim(edge_ip), ''), nullif(trim(split_part(forwarded_for, ',', 1)), ''))"
    days = duckdb_rows(sf001, f"SELECT CAST(ts AS DATE), count(DISTINCT {ip}) FROM request_log GROUP BY 1")
    found = {r[0]: r[1] for r in logs.approx_distinct_clients_daily(spark, sf001).collect()}
    assert all(abs(found.get(day, 0) - n) <= max(1, 0.05 * n) for day, n in days)
    top = duckdb_rows(sf001, f"SELECT {ip} AS c, count(DISTINCT request_id) AS n FROM request_log WHERE {ip} IS NOT NULL GROUP BY 1")
    heavy = {r.client_ip: r.requests for r in logs.top_client_ips(spark, sf001).collect()}
    total = sum(n for _, n in top)
    assert all(c in heavy for c, n in top if n > total / 20) and all(abs(dict(top)[c] - n) <= total / 200 for c, n in heavy.items())
    sizes = sorted(n for _, n in duckdb_rows(sf001, "SELECT user_id, count(*) FROM user_schedules GROUP BY 1"))
    for r in stats.saves_per_user_quantiles(spark, sf001).collect():
        near = [s for i, s in enumerate(sizes, 1) if abs(i - r.q * len(sizes)) <= 0.01 * len(sizes) + 1]
        assert r.saves in near
