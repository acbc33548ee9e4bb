import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest

from encore.llm import packing
from encore.llm.bin_completion import complete_bins, fillings, lower_bound


def fewest_bins(sizes, capacity):
    """By trying every way to place the items."""

    @lru_cache(None)
    def best(left, room):
        if not left:
            return 0
        options = []
        for i, size in enumerate(left):
            if i and left[i - 1] == size:
                continue
            rest = left[:i] + left[i + 1 :]
            options.append(best(rest, room - size) if size <= room else 1 + best(rest, capacity - size))
        return min(options)

    return best(tuple(sorted(sizes)), 0)


def counted(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def check_patterns(patterns, counts, capacity):
    used = [0] * (capacity + 1)
    for bins, items in patterns:
        assert bins > 0 and sum(s * n for s, n in items) <= capacity
        for size, n in items:
            used[size] += bins * n
    assert used == counts


def test_fewest_bins_are_found():
    rng = random.Random(4)
    for _ in range(60):
        capacity = rng.choice([7, 10, 23])
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        counts = counted(sizes, capacity)
        patterns = complete_bins(counts, capacity)
        check_patterns(patterns, counts, capacity)
        assert lower_bound(counts, capacity) <= fewest_bins(sizes, capacity) == sum(p.bins for p in patterns)


def test_large_inputs_come_within_a_thousandth_of_the_lower_bound():
    rng = np.random.default_rng(6)
    for sizes in (rng.integers(1, 2049, 60_000), np.minimum(rng.lognormal(6, 1, 60_000).astype(int) + 1, 2048)):
        counts = counted(sizes, 2048)
        counts[700] += 30_000  # a third of all pieces have one length
        patterns = complete_bins(counts, 2048)
        check_patterns(patterns, counts, 2048)
        assert sum(p.bins for p in patterns) <= 1.001 * lower_bound(counts, 2048)


def test_fillings_are_undominated_and_best_first():
    assert list(fillings(counted([3, 4, 7], 10), 7)) == [((7, 1),)]
    # 6 may not be left out for 5; 4 + 2 gives way to 6.
    assert next(fillings(counted([5, 6, 4, 2], 10), 7)) == ((5, 1), (2, 1))
    assert list(fillings(counted([], 10), 5)) == [()]


TEXTS = [
    None, "", " ", "a", "two words", "  lead, and\n\ntrail \n", "tab\t\tx　日本語 のテキスト", "it's 12,5 é\x1c!\x85?",
    "end<|endoftext|> of <|endoftext|>", "nospace" * 900, "word " * 5_000, "\x00​ ᠎ x", "a\r\n b\x0bc\x0c",
]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_the_fast_encoder_gives_the_tokenizers_ids(plain):
    rng = random.Random(8)
    odd = "ab1 .'\n\t\r\x1c\x1f\x85\xa0 ​﻿日é🙂-s"
    made_up = ["".join(rng.choices(odd, k=rng.randint(1, 40))) for _ in range(3_000)]
    encoder = packing.byte_level_encoder(packing.read_tokenizer())
    for text in [t or "" for t in TEXTS] + made_up:
        ids = encoder.encode_to_numpy(text, allowed_special="all").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_lie_gapless_and_give_back_the_documents(spark, plain):
    docs = spark.createDataFrame([(i % 11, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, length string")
    capacity = 64
    pieces = packing.stored(packing.token_pieces(docs.repartition(3), packing.read_tokenizer(), capacity), "test_pieces")
    packed = packing.pack(pieces, capacity)
    rows = packed.collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert r.length == len(r.token_ids) and r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
    assert max(ends.values()) <= capacity and len(ends) == -(-sum(r.length for r in rows) // capacity)
    sequences = {r.sequence_id: r.token_ids for r in packing.sequences(packed).collect()}
    texts = [(i % 11, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in enumerate(TEXTS)]
    found = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.token_ids
        assert r.length == capacity or r.piece == 0
        found.setdefault(r.doc_id, []).extend(r.token_ids)
    unique = {i: ids for i, ids in texts if sum(j == i for j, _ in texts) == 1}
    assert {i: found[i] for i in unique} == unique


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    pieces = packing.stored(packing.token_pieces(docs, packing.read_tokenizer()), "test_pieces")
    assert packing.pack(pieces).collect() == []
