"""Answering all logged requests in one job equals answering a sample one by one."""

from encore.plans import catalog, requests


def test_artist_searches_match_single_requests(spark, sf001):
    answered = requests.answer_artist_search_requests(spark, sf001).where("status = 'ok'")
    sample = answered.orderBy("request_id").limit(400).collect()[::40]
    assert sample
    for r in sample:
        want = [x.id for x in catalog.list_artists(spark, sf001, q=r.q, k=r.k).orderBy("rank").collect()]
        assert r.artist_ids == want


def test_schedule_lists_match_single_requests(spark, sf001):
    answered = requests.answer_schedule_list_requests(spark, sf001).where("status = 'ok'")
    sample = answered.orderBy("request_id").limit(900).collect()[::60]
    assert sample
    for r in sample:
        want = catalog.list_schedules(
            spark, sf001, venue_id=r.venue_id, artist_id=r.artist_id, start_from=r.start_from,
            start_to=r.start_to, k=r.k,
        )
        assert r.schedule_ids == [x.id for x in want.orderBy("rank").collect()]


def test_malformed_escape_keeps_its_text(spark):
    urls = ["https://a.test/x?q=50%", "https://a.test/x?q=a%20b", "https://a.test/x?q=50%+off", "https://a.test/x"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(requests.query_param("url", "q")).collect()
    assert [r[0] for r in rows] == ["50%", "a b", "50% off", None]
