import math
import random
import re
from collections import Counter

import numpy as np

from encore.llm import block_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    counted = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    held = [c for _, c in counted if c]
    n, total = len(held), sum(map(Counter.total, held))
    df = Counter(t for c in held for t in c)
    out = []
    for item, text in items:
        asked = TERM.findall((text or "").translate(UPPER))
        scores = []
        for doc, c in counted:
            m = 100 - 25 + (25 * c.total() * n) // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                for t in asked
                if c[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, items, k=20):
    found = block_search.search(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        k,
    )
    return sorted(map(tuple, found.collect()))


def made_up_docs(n, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "ünder", "日本", "été"]
    weights = [1 / (i + 1) for i in range(len(words))]
    return [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 3, 20, 90])))) for i in range(n)]


def test_rankings_equal_those_of_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(block_search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(block_search, "SHARD_CELLS", 64 * 70)
    docs = made_up_docs(700) + [(700, None), (701, ""), (702, "--- !"), (703, "W1 w1, w2"), (704, "w1 w1 w2"), (None, "w50")]
    items = [(1, "w1 W2 w30"), (2, "w50 w50 w3 nowhere"), (3, "Ünder 日本"), (4, None), (5, "w0"), (6, "absent"), (7, "été-w9")]
    assert ranked(spark, docs, items, 5) == plain_ranking(docs, items, 5)


def test_items_in_several_groups_are_all_answered(spark, monkeypatch):
    monkeypatch.setattr(block_search, "ITEMS_TOGETHER", 2)
    docs = made_up_docs(60, 2)
    items = [(i, f"w{i} w{i + 7}") for i in range(5)]
    assert ranked(spark, docs, items) == plain_ranking(docs, items, 20)


def test_blocks_below_the_bound_stay_closed():
    """A document is scored only if its block's bound reaches the ranking."""
    impacts = np.array([[0, 0, 9, 9], [1, 1, 0, 0]], np.int32)
    ranking = block_search.Ranking(1)
    query = (np.array([0, 1]), np.array([10, 1]))
    block_search.search_shard(impacts, np.arange(4), [query], [ranking])
    assert (ranking.scores.tolist(), ranking.docs.tolist()) == ([90], [2])


def test_empty_tables_and_ties(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
    # Equal rows of documents are two documents; equal items count once.
    assert [r[:3] for r in ranked(spark, [(9, "a b"), (3, "a b"), (3, "a b"), (4, "c")], [(1, "a"), (1, "a")])] == [
        (1, 1, 3), (1, 2, 3), (1, 3, 9),
    ]
