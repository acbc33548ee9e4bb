"""Similar documents by shingle sets, joined through a token-group matrix.

Two documents link when the Jaccard similarity of their word shingles reaches a
threshold. Of each set only a prefix can decide: if shingles are ordered rare
first, two sets above the threshold share one of their first few.

* Documents are partitioned into groups of similar ones: of all documents that
  share a shingle, the one with the fewest rare shingles is the hub, and those
  that link with it form its group.
* The matrix holds, for each shingle, the groups whose union of prefixes contains
  it, with bounds on its members' sizes.
* A document is a query against every other group in the rows of its shingles.
  The bounds limit its overlap with any member; only groups that can reach the
  threshold are opened, and their members compared.

Comparing starts with a parity sketch: each bit tells whether an odd number of
a set's shingles falls on it. Sketches never differ in more bits than the sets do in
shingles, so most pairs are refused without their texts; the rest is compared exactly.

No link between different groups is lost, and links inside a group are not
spelled out, so thousands of near copies cost as many comparisons, not their square.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.codes import LOWER, texts, window_codes, word_codes
from encore.llm.components import components
from encore.llm.storage import broadcast_if_few, documents, stored
from encore.llm.worker import release
from encore.session import TEXT_CONF, prepare

SHINGLE_WORDS = 4
PERCENT = 85
COUNTER_BITS = 22
COUNTERS_A_ROW = 1024
LEAST_BITS = 512
TEXTS_AT_ONCE = 500


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted codes of the different shingles; a shorter text is one shingle."""
    words = word_codes(text.translate(LOWER))
    return np.unique(window_codes(words, min(size, len(words)))) if len(words) else words


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles on each of two to four places per shingle.

    The number of places is a power of two, so a sketch folds into one of half its
    size. Places are packed into longs.
    """
    bits = max(LEAST_BITS, 2 << len(shingles).bit_length())
    places = (shingles & np.uint64(bits - 1)).astype(np.intp)
    return np.packbits(np.bincount(places, minlength=bits).astype(np.uint8) & 1).view(np.int64)


def _differing_bits(one: Column, other: Column) -> Column:
    """In how many places two sketches differ, the larger one folded to the smaller one's size."""
    n = F.least(F.size(one), F.size(other))
    one, other = (
        F.when(
            F.size(s) > n, F.zip_with(F.slice(s, F.lit(1), n), F.slice(s, n + 1, n), lambda x, y: x.bitwiseXOR(y))
        ).otherwise(s)
        for s in (one, other)
    )
    return F.aggregate(
        F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )


def _counters(shingles: np.ndarray) -> np.ndarray:
    """Which of the ``2 ** COUNTER_BITS`` counters each shingle falls on."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.intp)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles on each counter stand in a text, over all texts.

    Shingles share counters, so the counts take the same memory for any number
    of texts. Most are small: they travel compressed, a few MB in all.
    """
    width = COUNTERS_A_ROW

    def counted(batches):
        release()
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for text in texts(batch["text"]):
                np.add.at(counts, _counters(shingle_set(text, size)), 1)
        if counts.any():
            starts = np.arange(0, len(counts), width, dtype=np.int32)
            rows = [zlib.compress(counts[at : at + width], 1) for at in starts]
            yield pa.RecordBatch.from_arrays([pa.array(starts), pa.array(rows, pa.binary())], ["start", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for row in table["counts"]:
            total += np.frombuffer(zlib.decompress(row.as_py()), np.int32)
        total = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
        return pa.table({"start": table["start"][:1], "counts": pa.array([zlib.compress(total, 1)], pa.binary())})

    parts = docs.select("text").mapInArrow(counted, "start int, counts binary")
    found = parts.groupBy("start").applyInArrow(added, "start int, counts binary").toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int32)
    for start, row in zip(found["start"].to_pylist(), found["counts"], strict=True):
        counts[start : start + width] = np.frombuffer(zlib.decompress(row.as_py()), np.int32)
    return counts


def frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Counts in logarithmic steps of 9 %, one byte each, since every task gets them all.

    They order shingles from rare to frequent, which saves comparisons; any
    order gives the same links.
    """
    parts = np.split(counts, len(counts) // COUNTERS_A_ROW)
    return np.concatenate([np.rint(8 * np.log2(1.0 + part)).astype(np.uint8) for part in parts])


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: doc_id, text_code, the set's code, size, sketch and rarest shingles."""
    ranks = frequency_ranks(shingle_counts(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def prefixed(batches):
        release()
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            set_codes, sizes, prefixes, sketches = [], [], [], []
            for text in texts(batch["text"]):
                own = shingle_set(text, size)
                n = len(own)
                if n:
                    set_codes.append(int(window_codes(own, n)[0].view(np.int64)))
                    # Of n shingles, at least percent * n are shared with any set it links with.
                    rare = np.argsort(ranks[_counters(own)], kind="stable")[: n + (-percent * n) // 100 + 1]
                    prefixes.append(own[rare].view(np.int64))
                else:
                    set_codes.append(None)
                    prefixes.append(np.zeros(0, np.int64))
                sizes.append(n)
                sketches.append(parity_sketch(own))
            if sizes:
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        batch["text_code"],
                        pa.array(set_codes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.ListArray.from_arrays(ends, np.concatenate(prefixes)),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_code", "set_code", "n_shingles", "prefix", "sketch"],
                )

    return docs.mapInArrow(
        prefixed,
        f"doc_id {kind}, text_code long, set_code long, n_shingles long, prefix array<long>, sketch array<long>",
    )


def _can_link(left_rest: Column, left_size: Column, right_rest: Column, right_size: Column, percent: int) -> Column:
    """Whether sets may still link if at most ``rest`` of each one's shingles are shared."""
    needed = (left_size + right_size) * percent
    return F.least(left_rest, right_rest) * (100 + percent) >= needed


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set codes whose texts link.

    ``sets`` has one row per set code with its sketch, size and the place of one
    of its texts in ``docs``.
    """
    one, other = (
        sets.select(F.col("set_code").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "sketch", "place")))
        for x in ("a", "b")
    )
    bits = _differing_bits(F.col("sketch_a"), F.col("sketch_b"))
    close = stored(
        pairs.join(one, "a")
        .join(other, "b")
        .where(bits * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
        .select("a", "b", "place_a", "place_b"),
        "close-pairs",
    )
    wanted = stored(
        close.select("a", "place_a").union(close.select("b", "place_b")).distinct().select("a", "place_a.*"),
        "close-places",
    )
    found = docs.join(broadcast_if_few(wanted), ["text_code", "id_code"])
    bodies = stored(found.dropDuplicates(["a"]).select("a", "text"), "close-texts")

    def compared(batches):
        last_text, last_set = None, None
        for batch in batches:
            keep = []
            for text, partner in zip(texts(batch["text_a"]), texts(batch["text_b"]), strict=True):
                if partner != last_text:
                    last_text, last_set = partner, shingle_set(partner, size)
                own = shingle_set(text, size)
                both = len(np.intersect1d(own, last_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(last_set) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = bodies.withColumnRenamed("text", "text_a")
    right = bodies.withColumnsRenamed({"a": "b", "text": "text_b"})
    return close.select("a", "b").join(left, "a").join(right, "b").mapInArrow(compared, "a long, b long")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each row's component of documents linked by similar shingle sets.

    ``docs`` has doc_id and text. Words are split at ASCII white space after A-Z
    are lower-cased; two sets link when 100 * shared >= percent * union. Returns
    doc_id, text_code (xxhash64 of the text), n_shingles and component_id, the
    smallest doc_id that links reach. A text without words has no shingles and
    is its own component; a null doc_id is smallest only among null ones. Rows
    that repeat are copies of one another and share their component.
    """
    prepare(docs.sparkSession, TEXT_CONF)
    docs = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("text_code"), F.xxhash64("doc_id").alias("id_code")
    )
    rows = stored(_prefixes(docs.where("text is not null"), size, percent), "shingle-prefixes")

    place = F.struct("text_code", F.xxhash64("doc_id").alias("id_code"))
    sets = stored(
        rows.where("set_code is not null")
        .select("set_code", F.col("n_shingles").alias("n"), place.alias("place"), "prefix", "sketch")
        .dropDuplicates(["set_code"]),
        "shingle-sets",
    )

    shingles = sets.select("set_code", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("shingle")
    # rest: how many shingles are left from this one on; none before it is shared.
    entries = stored(
        shingles.join(shared, "shingle").select(
            "shingle", "set_code", "n", (F.col("n") - F.col("at")).alias("rest")
        ),
        "shingle-entries",
    )

    hubs = entries.groupBy("shingle").agg(
        F.min(F.struct((F.col("n") - F.col("rest")).alias("at"), "set_code", "n", "rest")).alias("hub")
    )
    spokes = (
        entries.join(hubs, "shingle")
        .where(F.col("set_code") != F.col("hub.set_code"))
        .where(_can_link(F.col("rest"), F.col("n"), F.col("hub.rest"), F.col("hub.n"), percent))
        .select(F.col("set_code").alias("a"), F.col("hub.set_code").alias("b"))
        .distinct()
    )
    near = stored(_linked(spokes, sets, docs, size, percent), "hub-links")
    groups = components(near).withColumnsRenamed({"node": "set_code", "root": "group"})

    grouped = (
        entries.join(groups, "set_code", "left")
        .withColumn("group", F.coalesce("group", "set_code"))
        .select("shingle", "set_code", "group", "n", "rest")
    )
    matrix = grouped.groupBy("shingle", "group").agg(
        F.max("rest").alias("most_rest"), F.min("n").alias("least_n"), F.max("n").alias("most_n")
    )
    several = matrix.groupBy("shingle").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("shingle")
    grouped = stored(grouped.join(several, "shingle"), "open-entries")
    matrix = matrix.join(several, "shingle").withColumnRenamed("group", "other")
    queries = (
        grouped.join(matrix, "shingle")
        .where("group < other")
        .where(_can_link(F.col("rest"), F.col("n"), F.col("most_rest"), F.col("least_n"), percent))
        .select("shingle", F.col("set_code").alias("a"), "other", F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
    )
    members = grouped.select("shingle", F.col("group").alias("other"), F.col("set_code").alias("b"), "n", "rest")
    pairs = (
        queries.join(members, ["shingle", "other"])
        .where(_can_link(F.col("rest_a"), F.col("n_a"), F.col("rest"), F.col("n"), percent))
        .select("a", "b")
        .distinct()
    )
    links = near.union(_linked(pairs, sets, docs, size, percent))
    roots = components(links).withColumnRenamed("node", "set_code")

    classes = rows.where("set_code is not null").groupBy("set_code").agg(F.min("doc_id").alias("least"))
    rooted = classes.join(roots, "set_code", "left").withColumn("root", F.coalesce("root", "set_code"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("set_code", "component_id")
    found = rows.join(named, "set_code", "left").select(
        "doc_id", "text_code", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    without = docs.where("text is null").select(
        "doc_id", "text_code", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")
    )
    return found.unionByName(without)


def document_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of texts that share most 4-word shingles."""
    found = similar_documents(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id")
