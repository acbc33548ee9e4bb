"""Column helpers against worked examples."""

import pytest
from pyspark.sql import functions as F

from encore.functions.contacts import is_e164, mask_email, mask_phone, phone_placeholder_email
from encore.functions.jsonfmt import camel
from encore.functions.origins import url_origin, web_origin
from encore.functions.text import escape_html, media_url, trim_ws
from encore.functions.web import client_ip, resolve_locale, route_template, url_host, url_path
from encore.plans.export import export_prefix, stamp

BASE = "https://media.example.com"


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_media_url(spark):
    got = one_column(spark, [None, "", "https://x/a", "/a", "a", "//a", "HTTP://x"], media_url)
    assert got == [None, None, "https://x/a", f"{BASE}/a", f"{BASE}/a", f"{BASE}//a", f"{BASE}/HTTP://x"]


def test_mask_email(spark):
    got = one_column(spark, ["alice@x.org", "ab@x.org", "@x.org", "abc", "abc@d@e", None], mask_email)
    assert got == ["al***@x.org", "a***@x.org", "****@x.org", "***", "ab***@d", None]


def test_mask_phone(spark):
    assert one_column(spark, ["1234", "12345", "+15555550123", None], mask_phone) == [
        "***", "1234***45", "+155***23", None,
    ]


def test_phone_rules(spark):
    assert one_column(spark, ["+905551112233", "05551112233", " +821012345678 ", None], is_e164) == [
        True, False, True, False,
    ]
    assert one_column(spark, ["+90 555 111 22 33"], phone_placeholder_email) == [
        "plus905551112233@phone.example.local"
    ]


def test_escape_html(spark):
    got = one_column(spark, ["1 < 2 && 4 > 3", 'a "b" c', "it's"], escape_html)
    assert got == ["1 &lt; 2 &amp;&amp; 4 &gt; 3", "a &quot;b&quot; c", "it&#39;s"]


def test_trim_is_unicode_aware(spark):
    assert one_column(spark, ["\t a b \n", "　x ", "   "], trim_ws) == ["a b", "x", ""]


def test_resolve_locale(spark):
    rows = [("KO", None, None), (None, None, "fr-CA;q=0.1,de"), (None, None, "zh-Hant,ko"), (" en ", "ja", None),
            ("kor", " EN-us ", None), (None, None, None)]
    df = spark.createDataFrame(rows, "lang string, x_lang string, accept_language string")
    got = [r[0] for r in df.select(resolve_locale()).collect()]
    assert got == ["ko", "fr-ca", "en", "en", "en-us", "en"]


def test_client_ip(spark):
    rows = [(" 203.0.113.10 ", "1.1.1.1"), ("", " 198.51.100.7 , 10.0.0.1"), (None, None), ("  ", "")]
    df = spark.createDataFrame(rows, "edge_ip string, forwarded_for string")
    assert [r[0] for r in df.select(client_ip()).collect()] == ["203.0.113.10", "198.51.100.7", None, None]


def test_web_origin(spark):
    values = ["https://tickets.example.net/day/2?x=1", "no url", "myapp://", "exp://127.0.0.1:8081/--/", "null",
              " https://partner.example.org ", "HTTPS://App.Example.com:443", "http://localhost:8081", None, ""]
    assert one_column(spark, values, web_origin) == [
        "https://tickets.example.net", None, "myapp://", "exp://127.0.0.1:8081", None,
        "https://partner.example.org", "https://app.example.com", "http://localhost:8081", None, None,
    ]


def test_url_parts_and_routes(spark):
    urls = ["https://API.example.com:443/api/artists/abc?q=1", "http://u@h.example:80/api/users/me/schedules/x#f",
            "not a url"]
    assert one_column(spark, urls, url_host) == ["api.example.com", "h.example", None]
    paths = one_column(spark, urls, url_path)
    assert paths == ["/api/artists/abc", "/api/users/me/schedules/x", None]
    assert one_column(spark, paths[:2], route_template) == ["/api/artists/:id", "/api/users/me/schedules/:id"]


def test_export_stamp_and_prefix():
    import datetime as dt

    generated, backup, day = stamp(dt.datetime(2026, 3, 27, 10, 0, tzinfo=dt.timezone.utc))
    assert (generated, backup, day) == ("2026-03-27T10:00:00.000Z", "2026-03-27T10-00-00-000Z", "2026-03-27")
    assert export_prefix("/a/b/") == "a/b"
    assert export_prefix("///") == "content-exports"
    assert export_prefix(None) == "content-exports"


def test_camel():
    assert [camel(c) for c in ("image_url", "artist_ids", "id", "featured_logo_url")] == [
        "imageUrl", "artistIds", "id", "featuredLogoUrl",
    ]


def test_web_origin_checks_hosts_and_ports_of_every_scheme(spark):
    values = ["exp://a b", "exp://a:99999", "exp://a:x", "exp://:80", "exp://a:8081/x", "exp://[::1]:1", "exp://"]
    assert one_column(spark, values, web_origin) == [None, None, None, None, "exp://a:8081", "exp://[::1]:1", "exp://"]


def test_origins_are_normalised():
    # Made-up URLs in unusual spellings.
    origins = {
        "http://0x7f.1": "http://127.0.0.1", "http://017700000001/": "http://127.0.0.1", "http://1.2.3.999": None,
        "http://09.1.1.1": None, "http://1.2.3.4.5": None, "http://münchen.de": "http://xn--mnchen-3ya.de",
        "http://ex%41mple.com": "http://example.com", "http://a%2fb.com": None, "ws://HOST:80": "ws://host",
        "wss://HOST:80/x": "wss://host:80", "http:host": "http://host", "https:\\\\a\\b": "https://a",
        "http://u:p@h:080?@x": "http://h", "http://[2001:DB8:0:0:1:0:0:1]:81": "http://[2001:db8::1:0:0:1]:81",
        "http://[::ffff:1.2.3.4]": "http://[::ffff:102:304]", "http://[::1": None, "http://[1::%25a]": None,
        "http://": None, "http://@/x": None, "file:///etc": "file://", "mailto:a@b": "mailto://", "X-Y://é H": None,
        "app://Host%41/é": "app://Host%41", "app://é": "app://%C3%A9", "1a://b": None, "http://１.２": "http://1.0.0.2",
    }
    assert {url: url_origin(url) for url in origins} == origins
