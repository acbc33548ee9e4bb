"""Answering every logged catalog request in one job.

The API log holds many artist searches and set-list requests. Instead of one
query per request, each job parses the requests once, answers every distinct
set of parameters once, and joins the answers, as arrays, back to the requests.

* Artist search: a name matches ``q`` when it contains it ignoring case
  (``%`` and ``_`` are wildcards). Names are indexed by their substrings of one
  to three characters (lower-cased); a term joins the names holding the first
  three characters of its first literal run, so the join is an equi-join
  and the exact match is checked on the candidates only. The first 200 per
  term are kept with a per-term limit applied before the shuffle.
* Set lists: sets are ranked within each filter group (all sets, a venue, an
  artist, or both) by day offsets plus their position within the day, so no
  group is ranked in one task. Ranks are cut into pages of 300, the longest
  answer there is; any answer lies within two neighbouring pages of its group.

Requests without any filter, the most common ones, are answered from one short
list that travels with the tasks, so they need no join.

Invalid requests (a limit out of range, a blank search term, an unparsable
instant) get status ``invalid`` and no ids, as the API answers them with an
error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.text import trim_ws
from encore.functions.web import url_path
from encore.operators.ordering import top_per_group
from encore.operators.sessions import own_key
from encore.plans.catalog import NAME_LIMIT, START_LIMIT, published
from encore.plans.logs import distinct_requests
from encore.session import run_dir
from encore.sources.tables import read_table

GRAM = 3
PAGE = START_LIMIT[1]


def query_param(url: Column | str, name: str) -> Column:
    """The first value of query parameter ``name``, URL-decoded; null when absent.

    A value with a malformed escape keeps its text, as browsers read it.
    """
    u = F.col(url) if isinstance(url, str) else url
    named = F.regexp_substr(u, F.lit(rf"[?&]{name}=[^&#]*"))
    raw = F.substr(named, F.lit(len(name) + 3))
    return F.coalesce(F.try_url_decode(raw), F.translate(raw, "+", " "))


def limit_param(raw: Column, default: int, high: int) -> Column:
    """The request's limit: default when absent, null (invalid) unless an integer in 1..high."""
    value = F.when(raw.rlike(r"^[0-9]{1,6}\z"), raw.cast("int"))
    return F.when(raw.isNull(), F.lit(default)).when((value >= 1) & (value <= high), value)


def _requests(spark: SparkSession, tables_dir: str, path: str, *params: str) -> DataFrame:
    """The distinct GET requests for ``path`` with the decoded query parameters as columns."""
    log = read_table(spark, tables_dir, "request_log")
    asked = distinct_requests(log.where((F.col("method") == "GET") & (url_path("url") == path)).select("request_id", "ts", "url"))
    return asked.select("request_id", "ts", *[query_param("url", p).alias(f"_{p}") for p in params])


def _parsed_once(requests: DataFrame, job: str) -> DataFrame:
    """Write the parsed requests, which several steps read, so that each URL is taken apart once."""
    path = run_dir(requests.sparkSession, job)
    requests.write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def _id_list(ids: list[str]) -> Column:
    return F.array(*[F.lit(i) for i in ids]).cast("array<string>")


# ----------------------------------------------------------------- artists


def _substrings(text: Column, starts: Column, size: int) -> Column:
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def _grams(lower_text: Column) -> Column:
    """All distinct substrings of a lower-cased text with at most ``GRAM`` characters, the empty one too."""
    n = F.length(lower_text)
    parts = [F.array(F.lit(""))]
    for size in range(1, GRAM + 1):
        starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1))
        parts.append(F.coalesce(_substrings(lower_text, starts, size), F.array()))
    return F.array_distinct(F.concat(*parts))


def _term_key(term: Column) -> Column:
    """First characters of the term's first literal run, lower-cased ('' for wildcards only)."""
    runs = F.array_compact(F.transform(F.split(F.lower(term), "[%_]"), lambda s: F.nullif(s, F.lit(""))))
    return F.coalesce(F.substring(F.try_element_at(runs, F.lit(1)), 1, GRAM), F.lit(""))


def answer_artist_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged ``GET /api/artists`` request with the artist ids it returns, in order."""
    reqs = _requests(spark, tables_dir, "/api/artists", "q", "limit")
    raw_q = F.col("_q")
    term = trim_ws(raw_q)
    k = limit_param(F.col("_limit"), NAME_LIMIT[2], NAME_LIMIT[1])
    parsed = reqs.select(
        "request_id", "ts", term.alias("q"), k.alias("k"),
        F.when(k.isNull() | (raw_q.isNotNull() & (term == "")), F.lit("invalid")).otherwise("ok").alias("status"),
    )
    parsed = _parsed_once(parsed, "artist_searches")
    artists = published(read_table(spark, tables_dir, "artists")).select("id", "name")
    top = NAME_LIMIT[1]
    first = _id_list([r.id for r in artists.orderBy("name", "id").limit(top).collect()])

    # Candidates through the n-gram key, exact match, top per term.
    terms = parsed.where((F.col("status") == "ok") & F.col("q").isNotNull()).select("q").distinct()
    indexed = artists.select("id", "name", F.explode(_grams(F.lower("name"))).alias("gram"))
    pattern = F.concat(F.lit("%"), F.replace(F.col("q"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    matched = terms.withColumn("gram", _term_key(F.col("q"))).join(indexed, "gram").where(F.ilike(F.col("name"), pattern))
    lists = top_per_group(matched, ["q"], ["name", "id"], top).groupBy(F.col("q").alias("_term")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "id"))).alias("_found")
    )
    joined = parsed.join(lists, own_key("q", "request_id") == F.col("_term"), "left")
    found = F.coalesce(F.transform("_found", lambda f: f["id"]), F.array().cast("array<string>"))
    ids = F.slice(F.when(F.col("q").isNull(), first).otherwise(found), F.lit(1), F.col("k"))
    return joined.select(*parsed.columns, F.when(F.col("status") == "ok", ids).alias("artist_ids"))


# --------------------------------------------------------------- schedules


def _instant_param(raw: Column) -> tuple[Column, Column]:
    """(value as timestamp or null, whether the given value is invalid)."""
    given = raw.isNotNull() & (raw != "")
    value = F.when(given, raw.try_cast("timestamp"))
    return value, given & value.isNull()


def _group_key(venue: Column, artist: Column) -> Column:
    return (
        F.when(venue.isNotNull() & artist.isNotNull(), F.concat(F.lit("va:"), venue, F.lit("|"), artist))
        .when(venue.isNotNull(), F.concat(F.lit("v:"), venue))
        .when(artist.isNotNull(), F.concat(F.lit("a:"), artist))
        .otherwise(F.lit("all"))
    )


def ranked_groups(sets: DataFrame, links: DataFrame, kinds: DataFrame) -> DataFrame:
    """``gkey, schedule_id, starts_at, rank``: sets ranked from 1 within each requested filter group."""
    s = sets.select(F.col("id").alias("schedule_id"), "venue_id", "starts_at")
    lineup = links.select("schedule_id", "artist_id").distinct().join(s, "schedule_id")
    members = (
        s.select(F.lit("all").alias("gkey"), "schedule_id", "starts_at")
        .unionByName(s.select(_group_key(F.col("venue_id"), F.lit(None)).alias("gkey"), "schedule_id", "starts_at"))
        .unionByName(lineup.select(_group_key(F.lit(None), F.col("artist_id")).alias("gkey"), "schedule_id", "starts_at"))
        .unionByName(lineup.select(_group_key(F.col("venue_id"), F.col("artist_id")).alias("gkey"), "schedule_id", "starts_at"))
    ).join(kinds, "gkey", "left_semi").withColumn("day", F.to_date("starts_at"))
    counts = members.groupBy("gkey", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("gkey").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.select("gkey", "day", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_day = F.row_number().over(Window.partitionBy("gkey", "day").orderBy("starts_at", "schedule_id"))
    ranked = members.withColumn("_pos", in_day).join(days.select("gkey", "day", "before"), ["gkey", "day"])
    return ranked.select("gkey", "schedule_id", "starts_at", (F.col("before") + F.col("_pos")).alias("rank"))


def _first_ranks(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """``gkey, start_from, first``: the rank of the group's first set at or after each wanted time.

    A group has few different start times, however many sets it has, so its times and the
    wanted ones are read together, latest first.
    """
    starts = ranked.groupBy("gkey", F.col("starts_at").alias("at")).agg(F.min("rank").alias("rank"))
    asked = wanted.where("start_from is not null").select("gkey", F.col("start_from").alias("at")).distinct()
    times = starts.withColumn("asked", F.lit(False)).unionByName(
        asked.withColumns({"rank": F.lit(None).cast("long"), "asked": F.lit(True)})
    )
    latest_first = Window.partitionBy("gkey").orderBy(F.desc("at"), F.asc("asked"))
    found = times.withColumn("first", F.last("rank", ignorenulls=True).over(latest_first))
    return found.where("asked").select("gkey", F.col("at").alias("start_from"), "first")


def answer_schedule_list_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged ``GET /api/schedules`` request with the set ids it returns, in order."""
    reqs = _requests(spark, tables_dir, "/api/schedules", "venueId", "artistId", "from", "to", "limit")
    venue, artist = (F.nullif(F.col(c), F.lit("")) for c in ("_venueId", "_artistId"))
    start_from, bad_from = _instant_param(F.col("_from"))
    start_to, bad_to = _instant_param(F.col("_to"))
    k = limit_param(F.col("_limit"), START_LIMIT[2], START_LIMIT[1])
    parsed = reqs.select(
        "request_id", "ts", venue.alias("venue_id"), artist.alias("artist_id"),
        start_from.alias("start_from"), start_to.alias("start_to"), k.alias("k"),
        F.when(k.isNull() | bad_from | bad_to, F.lit("invalid")).otherwise("ok").alias("status"),
    ).withColumn("gkey", _group_key(F.col("venue_id"), F.col("artist_id")))
    parsed = _parsed_once(parsed, "schedule_lists")
    sets = published(read_table(spark, tables_dir, "schedules"))
    first_page = sets.orderBy("starts_at", "id").limit(PAGE).select("id").collect()
    unfiltered = (F.col("gkey") == "all") & F.col("start_from").isNull() & F.col("start_to").isNull()

    params = ["gkey", "start_from", "start_to", "k"]
    wanted = parsed.where((F.col("status") == "ok") & ~unfiltered).select(*params).distinct()
    ranked = ranked_groups(sets, read_table(spark, tables_dir, "schedule_artists"), wanted.select("gkey").distinct())
    page = F.floor((F.col("rank") - 1) / PAGE)
    pages = ranked.groupBy("gkey", page.alias("page")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "schedule_id", "starts_at"))).alias("sets")
    )
    placed = wanted.join(_first_ranks(ranked, wanted), ["gkey", "start_from"], "left").withColumn(
        "rank", F.when(F.col("start_from").isNull(), F.lit(1)).otherwise(F.col("first"))
    ).where("rank is not null").withColumn("page", page)
    following = pages.select("gkey", (F.col("page") - 1).alias("page"), F.col("sets").alias("more"))
    both = placed.join(pages, ["gkey", "page"]).join(following, ["gkey", "page"], "left")
    from_rank = F.slice(
        F.concat("sets", F.coalesce("more", F.slice("sets", 1, 0))),
        ((F.col("rank") - 1) % PAGE + 1).cast("int"), F.col("k"),
    )
    in_time = F.filter(from_rank, lambda s: F.col("start_to").isNull() | (s["starts_at"] <= F.col("start_to")))
    answers = both.select(*params, F.transform(in_time, lambda s: s["schedule_id"]).alias("_found"))

    # The parameters as one text: unfiltered and invalid requests get a key of their own instead.
    key = F.to_json(F.struct(*params))
    keyed = parsed.withColumn("_params", F.when((F.col("status") == "ok") & ~unfiltered, key))
    joined = keyed.join(answers.select(key.alias("_answered"), "_found"), own_key("_params", "request_id") == F.col("_answered"), "left")
    ids = F.when(unfiltered, F.slice(_id_list([r.id for r in first_page]), F.lit(1), F.col("k"))).otherwise(
        F.coalesce("_found", F.array().cast("array<string>"))
    )
    return joined.select(
        *[c for c in parsed.columns if c != "gkey"], F.when(F.col("status") == "ok", ids).alias("schedule_ids")
    )
