"""Removal of repeated byte strings by merging Burrows-Wheeler transforms.

The texts to compare are split into shards, and each shard's suffixes are sorted
by themselves. The shards' transforms are then merged without sorting suffixes
again: an interleave says from which shard each place of the merged order comes;
reading the transforms in that order and dealing their symbols out stably gives
the interleave that is right for one symbol more. Where neighbouring places part
in a round, their common prefix ends; places that are still together after the
last round are a repeated interval.

Symbols are blocks of ``STEP`` bytes rather than single bytes: the successor of
the block at byte x is the block at x + STEP. Every byte still starts a suffix,
and a string of 400 bytes takes 4 rounds in place of 400. Text in which some block
stands only once can't repeat and is left out before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from encore.llm.codes import BYTE_CODES, window_codes
from encore.llm.repeats import Windows, cut_repeats
from encore.llm.storage import documents

STRING_BYTES = 400
GRAM_BYTES = 32
STEP = 100
SHARD_BYTES = 500_000


def stable_order(ranks: np.ndarray) -> np.ndarray:
    """Stable sorting order of ranks below 2**32, by two passes of 16 bits."""
    order = np.argsort((ranks & 0xFFFF).astype(np.uint16), kind="stable")
    if len(ranks) and ranks.max() > 0xFFFF:
        order = order[np.argsort((ranks[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def sorted_suffixes(symbols: np.ndarray, follows: np.ndarray, rounds: int) -> np.ndarray:
    """A shard's suffixes in the order of their first ``rounds`` symbols."""
    columns, at = [], np.arange(len(symbols))
    for _ in range(rounds):
        columns.append(symbols[at])
        at = follows[at]
    order = np.arange(len(symbols))
    for column in reversed(columns):
        order = order[stable_order(column[order])]
    return order


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of the shards' suffixes and the interval of each merged place.

    Each transform lists the symbol before each of a shard's sorted suffixes.
    Two places have the same interval if their suffixes share ``rounds`` symbols.
    """
    interleave = np.repeat(np.arange(len(transforms)), [len(t) for t in transforms])
    interval = np.zeros(len(interleave), np.int64)
    read = np.empty(len(interleave), np.int64)
    symbols = np.concatenate(transforms)
    for _ in range(rounds):
        read[stable_order(interleave)] = symbols
        order = stable_order(read)
        interleave, symbol, old = interleave[order], read[order], interval[order]
        parts = np.append(False, (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1]))
        interval = np.cumsum(parts)
    return interleave, interval


class StringLocator:
    """Finds strings of ``size`` bytes that stand more than once in blocks of pieces."""

    def __init__(self, size: int, step: int):
        if size % step:
            raise ValueError("the string size must be a multiple of the step")
        self.size, self.step = size, step

    def __call__(self, block: dict[str, list]) -> Iterator[tuple[int, int, int]]:
        size, rounds = self.size, self.size // self.step
        data = np.frombuffer(b"".join(block["piece"]), np.uint8)
        lengths = np.array([len(p) for p in block["piece"]])
        base = np.cumsum(lengths) - lengths
        piece_of = np.repeat(np.arange(len(lengths)), lengths)
        codes = np.zeros(len(data), np.uint64)
        own = window_codes(BYTE_CODES[data], self.step)
        codes[: len(own)] = own
        _, symbols, counts = np.unique(codes, return_inverse=True, return_counts=True)

        whole = np.arange(len(data)) + size <= (base + lengths)[piece_of]
        hits = whole & (np.array(block["n"])[piece_of] > 1)
        shared, alive = counts[symbols] > 1, whole.copy()
        for i in range(rounds):
            alive[: len(data) - i * self.step] &= shared[i * self.step :]
        if (alive & ~hits).any():
            hits[self._repeated(symbols, alive, piece_of)] = True
        hits = np.flatnonzero(hits)
        if len(hits):
            first = np.append(True, (np.diff(hits) > 1) | (np.diff(piece_of[hits]) > 0))
            last = np.append(first[1:], True)
            for a, b in zip(hits[first].tolist(), hits[last].tolist(), strict=True):
                piece = int(piece_of[a])
                yield piece, a - int(base[piece]), b - int(base[piece]) + size

    def _repeated(self, symbols: np.ndarray, alive: np.ndarray, piece_of: np.ndarray) -> np.ndarray:
        """Of the places where a string may repeat, those where it does."""
        size, step, rounds = self.size, self.step, self.size // self.step
        # Stretches of text around these places, each with one place more for its end.
        at = np.flatnonzero(alive)
        new = np.append(True, (np.diff(at) > 1) | (np.diff(piece_of[at]) > 0))
        start, stop = at[new], at[np.append(new[1:], True)] + size
        lengths = stop - start + 1
        base = np.cumsum(lengths) - lengths
        stretch = np.repeat(np.arange(len(start)), lengths)
        offset = np.arange(lengths.sum()) - base[stretch]
        # Rank 0 marks places with less than a block left. They close the chain of
        # blocks at x, x + step, ... into a ring: one successor, one predecessor each.
        ends = offset + step >= lengths[stretch]
        ranks = np.where(ends, 0, symbols[np.minimum(start[stretch] + offset, len(symbols) - 1)] + 1)
        follows = np.where(ends, base[stretch] + offset % step, np.arange(len(offset)) + step)
        before = np.empty_like(follows)
        before[follows] = np.arange(len(follows))

        marks = np.append(base, len(offset))
        cuts = np.unique(np.append(marks[np.searchsorted(marks, np.arange(0, len(offset), SHARD_BYTES))], len(offset)))
        places, transforms = [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            places.append(sorted_suffixes(ranks[a:b], follows[a:b] - a, rounds) + a)
            transforms.append(ranks[before[places[-1]]])
        interleave, interval = merge_transforms(transforms, rounds)
        merged = np.empty(len(offset), np.int64)
        merged[stable_order(interleave)] = np.concatenate(places)

        inside = offset[merged] + size < lengths[stretch[merged]]
        merged, interval = merged[inside], interval[inside]
        merged = merged[np.bincount(interval)[interval] > 1]
        return start[stretch[merged]] + offset[merged]


def drop_repeated_strings(
    docs: DataFrame, size: int = STRING_BYTES, gram: int = GRAM_BYTES, step: int = STEP
) -> DataFrame:
    """Texts without any byte of a ``size``-byte string that stands more than once.

    ``docs`` has doc_id and text; every place of a repeated string goes, also the
    first, and overlapping ones count. Strings never span two rows; a repeated
    row repeats its text. Null texts count as empty. Returns doc_id, n_units
    (bytes), n_removed, n_spans, kept and kept_sha256 per row.
    """
    return cut_repeats(docs, Windows(size, gram, words=False), StringLocator(size, step), keep_first=False)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes after repeated strings are removed."""
    cut = drop_repeated_strings(documents(spark, tables_dir, "doc_id", "text"))
    return cut.select("doc_id", cut.n_units.alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
