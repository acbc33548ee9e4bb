import hashlib
import random
from collections import defaultdict

import numpy as np

from encore.llm import prefix_trie as trie


def plain_trie(turns, extra=()):
    """The same table from Python dictionaries; turn numbers don't repeat."""
    talks = {i: [] for i in extra}
    for conv, turn, role, text in sorted(
        (t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)
    ):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
            if d:
                children[tuple(said[: d - 1])].add(tuple(said[:d]))
        ends[tuple(said)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
            sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def built(spark, turns, extra=None):
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, node string")
    ids = None if extra is None else spark.createDataFrame([(i,) for i in extra], "conv_id bigint")
    return sorted(map(tuple, trie.prefix_trie(table, ids).collect()), key=repr)


def made_up_talks(n, seed=3):
    rng = random.Random(seed)
    return [
        (conv, turn, ("user", "assistant", None)[turn % 3], rng.choice(["hi", "é日", "", None, "why?"]), "x")
        for conv in range(n)
        for turn in range(rng.choice([1, 2, 4, 7]))
    ]


def test_equals_a_trie_of_dictionaries(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_TOGETHER_BITS", 2)
    turns = made_up_talks(120) + [(None, 0, "user", "lost", "x"), (7_000, None, "system", "first", "x"), (7_000, 0, "user", "hi", "x")]
    assert built(spark, turns, [9, 9_001, 9_002]) == plain_trie([t[:4] for t in turns], [9, 9_001, 9_002])


def test_conversations_longer_than_a_shard(spark, monkeypatch):
    """Shards of a few rows: long paths are cut and go on in the next shard."""
    monkeypatch.setattr(trie, "SHARD_STEPS", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        turns = [(conv, t, "user", f"{t if t < 12 else conv * t}", "") for conv in range(6) for t in range(10 + 3 * conv)]
        assert built(spark, turns) == plain_trie([t[:4] for t in turns])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert built(spark, []) == []
    assert [r[:5] for r in built(spark, [], [4])] == [(4, 0, None, 1, 0)]


def test_repeated_turns_and_role_boundaries(spark):
    # Equal rows are two turns; role and text are kept apart.
    rows = built(spark, [(1, 0, "a", "b", ""), (1, 0, "a", "b", ""), (2, 0, "ab", "", "")])
    assert [r[:2] for r in rows] == [(1, 0), (1, 1), (1, 2), (2, 1)]


def test_every_key_has_its_own_slot():
    keys = np.random.default_rng(5).integers(0, 1 << 63, (5_000, 2)).astype(np.uint64)
    keys[1:50, 0] = keys[0, 0]
    table = trie.SlotTable(keys)
    assert sorted(table.slots(keys).tolist()) == list(range(5_000))
    assert (table.slots(keys + np.uint64(1)) == -1).all()
