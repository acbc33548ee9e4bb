"""Request-log helpers: client address, locale, URL host/path, origins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import col_, trim_ws

DEFAULT_LOCALE = "en"
_LOCALE = r"^[a-z]{2}(-[a-z]{2})?\z"

# scheme "://" authority path ; the authority is everything up to / ? # or \.
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#\\]*)([^?#]*)"


def client_ip(edge_ip: Column | str = "edge_ip", forwarded_for: Column | str = "forwarded_for") -> Column:
    """The edge's client-IP header, else the first hop of X-Forwarded-For."""
    edge = trim_ws(edge_ip)
    first_hop = trim_ws(F.substring_index(col_(forwarded_for), ",", 1))
    return F.when(edge != "", edge).when(first_hop != "", first_hop)


def _locale_candidate(c: Column) -> Column:
    v = F.lower(trim_ws(c))
    return F.when(v.rlike(_LOCALE), v)


def resolve_locale(
    lang: Column | str = "lang",
    x_lang: Column | str = "x_lang",
    accept_language: Column | str = "accept_language",
    default: str = DEFAULT_LOCALE,
) -> Column:
    """First valid locale of ``lang``, ``x-lang`` and the first Accept-Language entry.

    Valid is ``xx`` or ``xx-yy`` in ASCII letters after trimming and
    lower-casing; weights (``;q=``) are ignored.
    """
    first_entry = F.substring_index(F.substring_index(col_(accept_language), ",", 1), ";", 1)
    return F.coalesce(
        _locale_candidate(col_(lang)),
        _locale_candidate(col_(x_lang)),
        _locale_candidate(first_entry),
        F.lit(default),
    )


def url_host(url: Column | str = "url") -> Column:
    """Host of an absolute URL, lower-cased, without user info or port; null if unparsable."""
    authority = F.regexp_extract(col_(url), _URL, 2)
    host = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(host, r":[0-9]*\z", "")
    return F.when(col_(url).rlike(_URL), F.lower(host))


def url_path(url: Column | str = "url") -> Column:
    """Path of an absolute URL (before ``?`` or ``#``, case kept); null if unparsable."""
    return F.when(col_(url).rlike(_URL), F.regexp_extract(col_(url), _URL, 3))


def url_problem(url: Column | str = "url") -> Column:
    """Why a logged URL cannot be split into host and path, or null."""
    u = col_(url)
    return (
        F.when(u.isNull(), F.lit("null_url"))
        .when(~u.rlike(_URL), F.lit("not_absolute_url"))
        .when(url_host(u) == "", F.lit("empty_host"))
    )


# Path prefixes whose following segment is a resource id.
ID_ROUTES = ("/api/artists/", "/api/venues/", "/api/schedules/", "/api/users/me/schedules/")


def route_template(path: Column | str) -> Column:
    """The path with the id segment after a resource prefix replaced by ``:id``."""
    p = col_(path)
    out = p
    # Longest prefix first, so /api/users/me/schedules/ wins over shorter ones.
    for prefix in sorted(ID_ROUTES, key=len, reverse=True):
        pattern = "^" + prefix.replace("/", r"\/") + r"[^/]+"
        out = F.when(p.rlike(pattern), F.regexp_replace(p, pattern, prefix + ":id")).otherwise(out)
    return out
