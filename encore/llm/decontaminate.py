"""Benchmark items inside training documents.

An item is contained in a document when the document holds at least a given
share of the item's word shingles, wherever they stand. Items are partitioned by
size, and each partition keeps as many of an item's smallest shingle codes (its
MinHash sketch) as can't all be missing from a document that contains it: with
n shingles and containment t, at most n - ceil(t * n) are missing, so one more
suffices. A document that holds any sketch code is then compared exactly with
the item's shingles as text. No containing document is missed, and the length of
a document plays no part.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from encore.llm.codes import LOWER, texts, window_codes, word_codes
from encore.llm.storage import documents
from encore.session import TEXT_CONF, prepare

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_CHARS = 8_000_000
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_FILTER_BITS = 20


def normalised(text: bytes) -> bytes:
    """ASCII letters in lower case, ASCII punctuation removed."""
    return text.translate(LOWER, _PUNCTUATION)


def shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def sketch_size(n: int, containment: float) -> int:
    """How many codes of an item with ``n`` shingles a containing document can't all miss."""
    return n - math.ceil(containment * n - 1e-9) + 1


class ContainmentIndex:
    """Sketches of a block of items, partitioned by shingle length and item size."""

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.containment = containment
        self.items: list[tuple[int, set[tuple[bytes, ...]]]] = []
        found: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            clean = normalised((text or "").encode())
            length = min(size, len(clean.split()))
            if not length:
                continue
            at = len(self.items)
            self.items.append((item_id, shingles(clean, length)))
            codes = np.unique(window_codes(word_codes(clean), length))
            for code in codes[: sketch_size(len(codes), containment)].tolist():
                found[length][code].append(at)
        self.sketches = {}
        for length, owners in found.items():
            codes = np.array(sorted(owners), np.uint64)
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[codes >> np.uint64(64 - _FILTER_BITS)] = True
            self.sketches[length] = (maybe, codes, owners)

    def contained(self, text: bytes) -> list[tuple[int, float]]:
        """(item id, containment) of the items that ``text`` contains."""
        clean = normalised(text)
        words = word_codes(clean)
        hits = []
        for length, (maybe, codes, owners) in self.sketches.items():
            own = window_codes(words, length)
            own = own[maybe[own >> np.uint64(64 - _FILTER_BITS)]]
            own = np.intersect1d(own, codes)
            if len(own):
                there = shingles(clean, length)
                for at in {at for code in own.tolist() for at in owners[code]}:
                    item_id, wanted = self.items[at]
                    share = len(wanted & there) / len(wanted)
                    if share >= self.containment - 1e-9:
                        hits.append((item_id, share))
        return hits


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    size: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``item_ids``, the items (item_id, text) each row contains, and ``containment``.

    Keeps every row and column, replacing columns of those two names; item_ids
    is sorted and empty, and containment 0, where nothing is contained. Items
    are taken in blocks of about ``block_chars`` characters, each sent to the
    tasks and searched for in all documents, so any number of items works. Null
    or empty items and texts contain nothing and are contained nowhere; an item
    shorter than a shingle counts as one shingle; an item id that repeats is
    reported once.
    """
    prepare(docs.sparkSession, TEXT_CONF)
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    keep = [f for f in docs.schema.fields if f.name not in ("item_ids", "containment")]
    names = [f.name for f in keep]
    schema = StructType(keep).add("item_ids", ArrayType(LongType())).add("containment", DoubleType())
    out = docs.select(*names).withColumn("item_ids", F.array().cast("array<bigint>"))
    out = out.withColumn("containment", F.lit(0.0))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ContainmentIndex([tuple(r) for r in rows.collect()], size, containment)

        def searched(batches, index=index):
            for batch in batches:
                ids, shares = [], []
                before = zip(batch["item_ids"].to_pylist(), batch["containment"].to_pylist(), strict=True)
                for text, (old, share) in zip(texts(batch[text_col]), before, strict=True):
                    hits = index.contained(text)
                    ids.append(sorted({*old, *(item for item, _ in hits)}))
                    shares.append(max([share, *(s for _, s in hits)]))
                columns = [batch[name] for name in names]
                columns += [pa.array(ids, pa.list_(pa.int64())), pa.array(shares, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "item_ids", "containment"])

        out = out.mapInArrow(searched, schema)
    return out


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_items(docs, items).select(
        "doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids", "containment"
    )
