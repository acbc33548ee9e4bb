"""Components of similar documents, against comparing every pair."""

import random

import numpy as np

from encore.llm.components import components
from encore.llm.jaccard_groups import frequency_ranks, shingle_counts, similar_documents


def shingles(text, size=4):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, percent):
    sets = {doc: shingles(text) for doc, text in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(doc, len(s), find(doc)) for doc, s in sets.items()}


def test_components_equal_comparing_every_pair(spark):
    rng = random.Random(4)  # made-up words
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 5, 30, 60, 120]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(0, 3)]))
    texts += [texts[5].upper(), texts[5], "", None, "\n", "one", "One", "one two"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == brute(rows, 85)


def test_components_of_a_chain_a_ring_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 8), (8, 9), (9, 7)] + [(50, i) for i in range(20, 40)]
    got = {(r.node, r.root) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {(i, 100) for i in range(101, 141)} | {(8, 7), (9, 7)} | {(i, 20) for i in [*range(21, 40), 50]}
    assert got == wanted


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs).collect()} == {1}
    assert similar_documents(docs.where("false")).count() == 0


def test_shingles_of_every_text_are_counted(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(n)) for i, n in enumerate([1, 4, 50, 9000] * 5)]  # made-up words
    docs = spark.createDataFrame([(t,) for t in [*texts, "", None]], "text string").repartition(3)
    assert shingle_counts(docs, 4).sum() == sum(len(shingles(t)) for t in texts)
    assert shingle_counts(docs.where("false"), 4).sum() == 0


def test_ranks_take_a_byte_and_keep_the_order_of_counts():
    counts = np.zeros(1 << 12, np.int32)
    counts[:9] = [0, 1, 2, 3, 9, 100, 120, 10**6, 2**31 - 1]
    ranks = frequency_ranks(counts)
    assert ranks.nbytes == len(counts) and (np.diff(ranks[:9].astype(int)) > 0).all() and not ranks[9:].any()
