"""Ranked lexical search over posting lists cut into blocks of similar documents.

The documents' counts of the searched terms are stored first (the forward index),
with the corpus statistics taken from them. Each task then reads its share in
shards of bounded size. In a shard, every term's posting list is clustered by the
similarity of its documents, and each cluster, a block, keeps the maximum of every
coordinate over its documents. The dot product of an item with that summary is an
upper bound of the block's scores, so a block is opened only if the bound reaches
the item's k-th best score so far. No other rule skips a document.

Terms are numbered from the rarest to the most common. An item walks its lists in
this order: the rare ones fill its ranking, and a document met in a later list holds
none of the item's earlier terms, so bounds take in only this term and later ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.codes import texts
from encore.llm.storage import documents, stored
from encore.operators.ordering import top_per_group

# ASCII letters (folded to lower case) and digits stay, and so does every other character;
# the rest of ASCII separates terms.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

BLOCK_DOCS = 32
SHARD_CELLS = 1 << 22  # terms times documents of one shard
ITEM_TERMS = 4096  # different terms of the items searched together
ITEMS_TOGETHER = 1024
DIRECTIONS = 16


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


def item_groups(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The items with their term counts, in groups of bounded vocabulary, read one partition at a time."""
    group: list[tuple[int, Counter]] = []
    seen: set[bytes] = set()
    for row in items.toLocalIterator():
        counts = Counter(terms((row.text or "").encode()))
        if not counts:
            continue
        if group and (len(group) == ITEMS_TOGETHER or len(seen | counts.keys()) > ITEM_TERMS):
            yield group
            group, seen = [], set()
        group.append((row.item_id, counts))
        seen |= counts.keys()
    if group:
        yield group


def forward_index(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, its number of terms, and ids and counts of the terms that are in ``vocabulary``."""
    numbers = {term: i for i, term in enumerate(vocabulary)}

    def indexed(batches):
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in texts(batch["text"]):
                words = terms(text)
                sizes.append(len(words))
                held = Counter(filter(None.__ne__, map(numbers.get, words)))
                found.extend(held.keys())
                counts.extend(held.values())
                ends.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "n_terms", "term", "tf"],
            )

    schema = "doc_id bigint, n_terms bigint, term array<int>, tf array<int>"
    return docs.select("doc_id", "text").mapInArrow(indexed, schema)


class Ranking:
    """The ``k`` best (score, doc_id) of one item so far."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.zeros(0, np.int64)
        self.docs = np.zeros(0, np.int64)
        self.needed = 1  # a document below this score can't enter

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.needed
        if not good.any():
            return
        scores = np.concatenate([self.scores, scores[good]])
        docs = np.concatenate([self.docs, docs[good]])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[best], docs[best]
        if len(best) == self.k:
            self.needed = max(1, int(self.scores[-1]))


def similar_blocks(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the columns that puts similar ones together, and where each block starts in it.

    Every ``BLOCK_DOCS``-th column is a centre; each column joins the centre with
    the largest dot product.
    """
    n = sketches.shape[1]
    if n <= BLOCK_DOCS:
        return np.arange(n), np.zeros(1, np.int64)
    nearest = (sketches[:, ::BLOCK_DOCS].T @ sketches).argmax(axis=0)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_shard(
    impacts: np.ndarray, doc_ids: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], rankings: list[Ranking]
) -> None:
    """Add a shard's documents to the items' rankings.

    ``impacts`` holds terms by documents; a query has ascending term numbers and
    their weights. All scores are exact 64-bit integers.
    """
    n_terms, n_docs = impacts.shape
    highest = impacts.max(axis=1, initial=0).astype(np.int64)
    askers: list[list[tuple[int, int]]] = [[] for _ in range(n_terms)]
    for q, (held, weights) in enumerate(queries):
        # What this and all later lists can still add to a document.
        rest = np.cumsum((weights * highest[held])[::-1])[::-1]
        for i, (term, bound) in enumerate(zip(held.tolist(), rest.tolist())):
            if highest[term]:
                askers[term].append((q, i, bound))
    directions = np.random.default_rng(0).standard_normal((DIRECTIONS, n_terms), np.float32)
    sketches = directions @ impacts.astype(np.float32)
    sketches /= np.linalg.norm(sketches, axis=0) + 1e-9
    done = np.zeros((len(queries), n_docs), bool)
    for term, asking in enumerate(askers):
        asking = [(q, i) for q, i, bound in asking if bound >= rankings[q].needed]
        if not asking:
            continue
        members = np.flatnonzero(impacts[term])
        order, starts = similar_blocks(sketches[:, members])
        members = members[order]
        ends = np.append(starts[1:], len(members))
        wanted = np.unique(np.concatenate([queries[q][0][i:] for q, i in asking]))
        summaries = np.maximum.reduceat(impacts[np.ix_(wanted, members)], starts, axis=1)
        for q, i in asking:
            held, weights = queries[q]
            bounds = weights[i:] @ summaries[np.searchsorted(wanted, held[i:])].astype(np.int64)
            opened = bounds >= rankings[q].needed
            if not opened.any():
                continue
            docs = members[np.repeat(opened, ends - starts)]
            docs = docs[~done[q, docs]]
            done[q, docs] = True
            if len(docs):
                rankings[q].add(weights @ impacts[np.ix_(held, docs)].astype(np.int64), doc_ids[docs])


def _impacts(batch: pa.RecordBatch, n_terms: int, n: int, total: int) -> np.ndarray:
    """Terms by documents: each term's share of a document's score before it is weighted."""
    ends = batch["term"].offsets.to_numpy()
    at = np.repeat(np.arange(batch.num_rows), np.diff(ends))
    term = batch["term"].values.to_numpy()[ends[0] : ends[-1]]
    tf = batch["tf"].values.to_numpy()[ends[0] : ends[-1]].astype(np.int64)
    length = 100 - 25 + (25 * batch["n_terms"].to_numpy() * n) // total
    out = np.zeros((n_terms, batch.num_rows), np.int32)
    out[term, at] = (1_000_000_000 * tf) // (1000 * tf + 12 * length[at])
    return out


def _search_group(docs: DataFrame, group: list[tuple[int, Counter]], k: int) -> DataFrame:
    vocabulary = sorted(set().union(*(counts.keys() for _, counts in group)))
    index = stored(forward_index(docs, vocabulary), "forward_index")
    held = index.where("n_terms > 0").agg(F.count(F.lit(1)).alias("n"), F.sum("n_terms").alias("total")).first()
    n, total = held.n, held.total or 0
    frequency = np.zeros(len(vocabulary), np.int64)
    # One row per searched term.
    for row in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        frequency[row.term] = row["count"]
    rarest_first = np.argsort(frequency, kind="stable")
    number = np.empty_like(rarest_first)
    number[rarest_first] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency]
    place = {term: i for i, term in enumerate(vocabulary)}
    queries = []
    for _, counts in group:
        of_item = sorted((int(number[place[t]]), weight[place[t]] * c) for t, c in counts.items())
        queries.append(tuple(np.array(column, np.int64) for column in zip(*of_item)))
    shard_docs = max(1, SHARD_CELLS // len(vocabulary))

    def ranked(batches):
        rankings = [Ranking(k) for _ in queries]
        waiting: list[pa.RecordBatch] = []

        def search():
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()
            for at in range(0, rows[0].num_rows, shard_docs):
                part = rows[0].slice(at, shard_docs)
                impacts = _impacts(part, len(vocabulary), n, total)[rarest_first]
                search_shard(impacts, part["doc_id"].to_numpy(), queries, rankings)
            waiting.clear()

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= shard_docs:
                search()
        if waiting:
            search()
        item = np.repeat(np.arange(len(group)), [len(r.docs) for r in rankings])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.array([i for i, _ in group], np.int64)[item]),
                pa.array(item.astype(np.int32)),
                pa.array(np.concatenate([r.docs for r in rankings])),
                pa.array(np.concatenate([r.scores for r in rankings])),
            ],
            ["item_id", "item", "doc_id", "score"],
        )

    named = index.where("doc_id is not null and size(term) > 0")
    best = named.mapInArrow(ranked, "item_id bigint, item int, doc_id bigint, score bigint")
    # Two steps, so that the rankings of very many tasks don't meet in one.
    order = [F.desc("score"), F.asc("doc_id")]
    some = top_per_group(best.withColumn("part", F.pmod("doc_id", F.lit(64))), ["item", "part"], order, k)
    return top_per_group(some, ["item"], order, k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    ``docs`` has doc_id (an integer) and text, ``items`` item_id (an integer) and text;
    other columns are ignored. Equal scores rank by ascending doc_id, and only scores
    above 0 count. Null and empty texts hold no terms: such documents are never found,
    and such items have no rows. Documents without id count in the statistics but can't
    be named. Equal item rows count once; different texts under one item_id are ranked
    separately. Repeated document rows are ranked as separate documents.
    """
    spark = docs.sparkSession
    found = None
    for group in item_groups(items.select("item_id", "text").distinct()):
        ranked = stored(_search_group(docs, group, k), "ranked_documents")
        found = ranked if found is None else found.unionByName(ranked)
    return found or spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return search(documents(spark, tables_dir, "doc_id", "text"), items)
