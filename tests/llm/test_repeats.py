"""Repeated passages, against versions that look at every window of every text."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from encore.llm import interleave, phrase_automata, repeats


def made_up_texts(seed, words=30):
    """Random words with shared passages, copies and texts that repeat themselves."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(words)]
    new = lambda n: [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]
    shared = [new(rng.randrange(8, 40)) for _ in range(4)]
    texts = []
    for i in range(60):
        parts = [new(rng.randrange(0, 30)), rng.choice(shared), new(rng.randrange(0, 9)), rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
        if i % 9 == 0:
            texts.append(texts[-1])
    return [*texts, "", None, " \t\n", "one", "same " * 50, "ab" * 300]


def brute_words(rows, size):
    first, docs = {}, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        docs.append((doc, words))
        for i in range(len(words) - size + 1):
            first.setdefault(tuple(words[i : i + size]), (doc, i))
    out = set()
    for doc, words in docs:
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i : i + size])] != (doc, i):
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.add((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def brute_bytes(rows, size):
    counts = {}
    for _, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            counts[data[i : i + size]] = counts.get(data[i : i + size], 0) + 1
    out = set()
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                gone.update(range(i, i + size))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out.add((doc, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("block", [400, 2_000_000])
def test_phrases_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = list(enumerate(made_up_texts(1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    cut = phrase_automata.drop_repeated_phrases(docs, size=6, gram=3)
    got = {(r.doc_id, r.n_units, r.n_removed, r.kept_sha256) for r in cut.collect()}
    assert got == brute_words(rows, 6)


@pytest.mark.parametrize("letters", [3, 50])
def test_blocks_may_have_more_words_than_letters(monkeypatch, letters):
    pieces = [(text or "").encode() for text in made_up_texts(3)]
    block = {"piece": pieces, "doc_id": range(len(pieces)), "start": [0] * len(pieces)}
    expected = sorted(phrase_automata.PhraseLocator(6)(block))
    monkeypatch.setattr(phrase_automata, "LETTERS", letters)
    assert expected and sorted(phrase_automata.PhraseLocator(6)(block)) == expected


def test_a_gram_in_many_surroundings_is_cut_again(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2_000)
    rng = random.Random(4)
    around = lambda: " ".join(rng.choice("abcdefgh") + str(rng.randrange(99)) for _ in range(9))
    rows = [(i, f"{around()} one common phrase {around()}") for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(0, 200, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_code", F.xxhash64("text"))
    # Every text's windows start under the key of the one gram that they share.
    text = F.encode("text", "UTF-8")
    pieces = docs.select(F.lit(7).cast("long").alias("key"), "doc_id", "text_code", F.lit(5).alias("start"),
                         F.lit(26).alias("end"), text.alias("piece"))
    found = repeats.split_large_keys(pieces, repeats.Windows(6, 3, words=True)).collect()
    size, keys = {}, {}
    for r in found:
        size.setdefault(r.key, {})[bytes(r.piece)] = len(r.piece)
        words = bytes(r.piece).split()
        assert words == dict(rows)[r.doc_id].encode().split()[r.start - 5 : r.end - 5]
        for i in range(len(words) - 5):
            keys.setdefault((r.doc_id, r.start + i), []).append((r.key, tuple(words[i : i + 6])))
    assert max(sum(s.values()) for s in size.values()) <= 2_000
    assert len(keys) == len(rows) * 16 and all(len(k) == 1 for k in keys.values())
    of_window = {}
    for ((key, window),) in keys.values():
        assert of_window.setdefault(window, key) == key


@pytest.mark.parametrize("shard, block", [(300, 2_000_000), (500_000, 2_000_000), (500_000, 3_000)])
def test_strings_equal_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(interleave, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    rows = list(enumerate(made_up_texts(2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    cut = interleave.drop_repeated_strings(docs, size=40, gram=8, step=10)
    got = {(r.doc_id, r.n_units, r.n_removed, r.n_spans, r.kept_sha256) for r in cut.collect()}
    assert got == brute_bytes(rows, 40)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"t{i}" for i in range(12))
    rows = [(1, text), (1, text), (None, text), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = phrase_automata.drop_repeated_phrases(docs, size=6, gram=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, 0), (1, 12), (1, 12), (2, 0)]
    cut = interleave.drop_repeated_strings(docs, size=20, gram=8, step=10).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut) == [(0, len(text))] + [(1, len(text))] * 2 + [(2, 0)]
    none = docs.where("false")
    assert phrase_automata.drop_repeated_phrases(none).count() == 0
    assert interleave.drop_repeated_strings(none).count() == 0
