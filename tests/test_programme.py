"""Personal programmes against every possible choice of sets, and map features from made-up venues."""

import json
from itertools import combinations

from encore.plans import maps, programme
from tests.helpers import duckdb_rows, write_tables


def test_no_choice_without_clashes_is_larger(spark, sf001):
    rows = programme.personal_programmes(spark, sf001).collect()
    times = {
        s: (start, end)
        for s, start, end in duckdb_rows(sf001, "SELECT id, starts_at, ends_at FROM schedules WHERE ends_at IS NOT NULL")
    }
    saved = duckdb_rows(sf001, """SELECT DISTINCT user_id, schedule_id FROM user_schedules JOIN schedules s ON s.id = schedule_id
        WHERE is_published AND schedule_type <> 'operating_hours' AND ends_at > starts_at""")
    assert sorted((r.user_id, r.schedule_id) for r in rows) == sorted(saved)
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)

    def clash(a, b):
        return times[a][0] < times[b][1] and times[b][0] < times[a][1]

    tried = 0
    for mine in by_user.values():
        kept = sorted((r for r in mine if r.kept), key=lambda r: r.position)
        assert [r.position for r in kept] == list(range(1, len(kept) + 1))
        assert all(times[a.schedule_id][1] <= times[b.schedule_id][0] for a, b in zip(kept, kept[1:]))
        assert all(clash(r.schedule_id, r.clashes_with) for r in mine if not r.kept)
        if len(mine) <= 12 and len(kept) < len(mine):
            tried += 1
            larger = combinations([r.schedule_id for r in mine], len(kept) + 1)
            assert all(any(clash(a, b) for a, b in combinations(choice, 2)) for choice in larger)
    assert tried


def test_map_features(spark, tmp_path):
    # Made-up venues: an outline, an outline of two places, padded coordinates, bad ones, unpublished.
    venue = dict(slug="s", name="Hall", is_published=True)
    point = dict(kind="venue_point")
    tables = write_tables(
        spark, tmp_path,
        venues=[
            dict(venue, id="ring"), dict(venue, id="line", latitude=" 37.5\n", longitude="-127"),
            dict(venue, id="far", latitude="91", longitude="0"), dict(venue, id="text", latitude="1e3", longitude="2"),
            dict(venue, id="hidden", is_published=False),
        ],
        venue_translations=[
            dict(id="a", venue_id="ring", locale="ko", name="old"), dict(id="b", venue_id="ring", locale="ko", name=""),
            dict(id="c", venue_id="line", locale="ko"), dict(id="d", venue_id="line", locale="ja", name="x"),
        ],
        catalog_links=[
            dict(point, owner_id="ring", other_id="p2", point_order=2, latitude=1.0, longitude=5.0),
            dict(point, owner_id="ring", other_id="p1", point_order=1, latitude=1.0, longitude=2.0),
            dict(point, owner_id="ring", other_id="p3", point_order=2, latitude=3.0, longitude=4.0),
            dict(point, owner_id="ring", other_id="p4", point_order=3, latitude=99.0, longitude=4.0),
            dict(point, owner_id="line", other_id="p5", point_order=1, latitude=1.0, longitude=2.0),
            dict(point, owner_id="line", other_id="p6", point_order=2, latitude=1.0, longitude=3.0),
            dict(point, owner_id="line", other_id="p7", point_order=3, latitude=1.0, longitude=2.0),
        ],
    )
    found = {r.venue_id: (r.geometry_type, json.loads(r.feature)) for r in maps.venue_map_features(spark, tables).collect()}
    assert {v: t for v, (t, _) in found.items()} == {"ring": "Polygon", "line": "Point", "far": None, "text": None}
    assert found["ring"][1] == {
        "type": "Feature", "id": "ring",
        "geometry": {"type": "Polygon", "coordinates": [[[2, 1], [5, 1], [4, 3], [2, 1]]]},
        "properties": {"slug": "s", "nameEn": "Hall", "nameKo": ""},
    }
    assert found["line"][1]["geometry"] == {"type": "Point", "coordinates": [-127, 37.5]}
    assert found["line"][1]["properties"]["nameKo"] == "Hall" and found["far"][1]["geometry"] is None
