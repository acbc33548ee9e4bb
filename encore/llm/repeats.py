"""Where long passages repeat, found through short grams.

A window is ``size`` consecutive units (words or bytes). Its key is the smallest
code among the grams inside it, so equal windows have equal keys wherever they
stand, and neighbouring windows mostly share theirs. Only windows whose key
stands in another place can repeat. Their text is cut out in pieces, one per run
of windows with one key; equal pieces are combined before the shuffle; and what
is left of one key, mostly a few different pieces, is compared in full by the
caller's ``locate``. Where one gram stands in so many surroundings that its
different pieces would burden a task, they are cut again, by grams in another order.

Grams that a sample of texts already shows to be frequent rank last, so that
windows at the edge of a very common passage are keyed by what is rare in them
and don't meet under one key. The sample only steers the work, never the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.codes import BYTE_CODES, mix, texts, window_codes, word_codes, word_spans
from encore.llm.storage import broadcast_if_few, stored

SAMPLE_TEXTS = 1_000
SAMPLE_CHARS = 20_000
FREQUENT = 10
LAST = np.uint64(1 << 63)
BLOCK_BYTES = 2_000_000
RECUTS = 4
PIECE = "key long, doc_id {id}, text_code long, start int, end int, piece binary"


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` words or bytes, keyed by grams of ``gram`` units."""

    size: int
    gram: int
    words: bool

    def grams(self, text: bytes) -> np.ndarray:
        units = word_codes(text) if self.words else BYTE_CODES[np.frombuffer(text, np.uint8)]
        return window_codes(units, self.gram) if len(units) >= self.size else np.zeros(0, np.uint64)

    def ranked(self, text: bytes, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gram codes, the frequent ones made largest, and each window's key."""
        codes = self.grams(text)
        if not len(codes):
            return codes, codes
        codes &= ~LAST
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
            codes[frequent[at] == codes] |= LAST
        return codes, sliding_minimum(codes, self.size - self.gram + 1)

    def keys(self, text: bytes, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different keys of a text, and whether each one's gram stands in it again."""
        codes, keys = self.ranked(text, frequent)
        if not len(codes):
            return codes, np.zeros(0, bool)
        width = self.size - self.gram + 1
        margin = np.full(width - 1, ~np.uint64(0))
        highest = ~sliding_minimum(np.concatenate([margin, ~keys, margin]), width)
        found, n = np.unique(codes[codes == highest], return_counts=True)
        return found, n > 1

    def runs(self, text: bytes, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, first window and number of windows of each run with one key."""
        return runs_of(self.ranked(text, frequent)[1])

    def reordered_runs(self, text: bytes, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same with keys that are smallest in another order of the grams, one for each level."""
        codes = mix(self.grams(text) ^ np.uint64(level))
        return runs_of(sliding_minimum(codes, self.size - self.gram + 1))


def runs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, start and length of each run of equal values."""
    first = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
    return keys[first], first, np.diff(np.append(first, len(keys)))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, doubling the span in each pass."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def frequent_grams(docs: DataFrame, windows: Windows) -> np.ndarray:
    """Gram codes in at least ``FREQUENT`` texts of a bounded sample."""
    total = docs.count()
    sample = docs.where(F.length("text") <= SAMPLE_CHARS)
    if total > SAMPLE_TEXTS:
        sample = sample.sample(min(1.0, 1.2 * SAMPLE_TEXTS / total), seed=5)
    rows = sample.select("text").limit(SAMPLE_TEXTS).collect()
    seen = [np.unique(windows.grams((r.text or "").encode()) & ~LAST) for r in rows]
    codes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
    return codes[n >= FREQUENT]


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def repeated_pieces(docs: DataFrame, windows: Windows) -> DataFrame:
    """Pieces (key, doc_id, text_code, start, end, piece) of windows that may repeat.

    ``docs`` has doc_id, text and text_code. ``start`` and ``end`` count units; the words
    of a piece are joined by one space.
    """
    frequent = frequent_grams(docs, windows)

    def keyed(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            codes = batch["text_code"].to_numpy()
            found = [windows.keys(text, frequent) for text in texts(batch["text"])]
            counts = [len(keys) for keys, _ in found]
            if sum(counts):
                yield pa.RecordBatch.from_arrays(
                    [
                        _signed(np.concatenate([k for k, _ in found])),
                        pa.array(np.repeat(codes, counts)),
                        pa.array(np.concatenate([a for _, a in found])),
                    ],
                    ["key", "text_code", "again"],
                )

    keys = stored(
        docs.select("text", "text_code").mapInArrow(keyed, "key long, text_code long, again boolean"),
        "repeat-keys",
    )
    # Copies of a text have its text_code; their windows repeat, too.
    copied = docs.groupBy("text_code").agg((F.count(F.lit(1)) > 1).alias("copied")).where("copied")
    repeated = (
        keys.groupBy("key")
        .agg(F.min("text_code").alias("a"), F.max("text_code").alias("b"), F.max("again").alias("again"))
        .where("a < b or again")
        .select("key")
    )
    wanted = stored(
        keys.join(repeated, "key")
        .groupBy("text_code")
        .agg(F.collect_set("key").alias("keys"))
        .join(copied, "text_code", "full"),
        "repeat-texts",
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for row, text in enumerate(texts(batch["text"])):
                keys, first, n = windows.runs(text, frequent)
                if not batch["copied"][row].as_py():
                    repeat = np.isin(keys, batch["keys"][row].values.to_numpy().view(np.uint64))
                    keys, first, n = keys[repeat], first[repeat], n[repeat]
                ends = first + n - 1 + windows.size
                parts = text.split() if windows.words else None
                for key, a, b in zip(keys.view(np.int64).tolist(), first.tolist(), ends.tolist(), strict=True):
                    piece = b" ".join(parts[a:b]) if parts else text[a:b]
                    for column, value in zip(out, (key, row, row, a, b, piece), strict=True):
                        column.append(value)
            if out[0]:
                rows = pa.array(out[1], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(out[0], pa.int64()),
                        batch["doc_id"].take(rows),
                        batch["text_code"].take(rows),
                        pa.array(out[3], pa.int32()),
                        pa.array(out[4], pa.int32()),
                        pa.array(out[5], pa.binary()),
                    ],
                    ["key", "doc_id", "text_code", "start", "end", "piece"],
                )

    # Texts without repeats are left out before the others are shuffled.
    some = docs.join(broadcast_if_few(wanted.select("text_code")), "text_code", "left_semi")
    chosen = some.join(wanted, "text_code").select("doc_id", "text_code", "text", "keys", "copied")
    return stored(chosen.mapInArrow(cut, PIECE.format(id=kind)), "repeat-pieces")


def split_large_keys(pieces: DataFrame, windows: Windows) -> DataFrame:
    """``pieces``, those of keys with over ``BLOCK_BYTES`` of different pieces cut again.

    Equal windows get equal new keys, made of the old one and the smallest gram in another order,
    so they still meet. What is large after ``RECUTS`` rounds stays as it is: one task compares it.
    """
    size, done = F.sum(F.length("piece")), []
    for level in range(1, RECUTS + 1):
        often = pieces.groupBy("key").agg(size.alias("size")).where(F.col("size") > BLOCK_BYTES)
        different = pieces.join(often, "key", "left_semi").select("key", "piece").distinct()
        large = different.groupBy("key").agg(size.alias("size")).where(F.col("size") > BLOCK_BYTES)
        large = stored(large.select("key"), "large-keys")
        if large.isEmpty():
            break

        def cut(batches: Iterator[pa.RecordBatch], level=level):
            for batch in batches:
                keys, rows, starts, ends, parts = [], [], [], [], []
                old = batch["key"].to_numpy().view(np.uint64)
                for row, piece in enumerate(batch["piece"].to_pylist()):
                    found, first, n = windows.reordered_runs(piece, level)
                    keys.append(mix(found ^ old[row]))
                    units = piece.split() if windows.words else piece
                    for a, b in zip(first.tolist(), (first + n - 1 + windows.size).tolist(), strict=True):
                        rows.append(row)
                        starts.append(a)
                        ends.append(b)
                        parts.append(b" ".join(units[a:b]) if windows.words else units[a:b])
                if rows:
                    taken = batch.take(pa.array(rows))
                    start = taken["start"].to_numpy()
                    columns = {
                        "key": _signed(np.concatenate(keys)),
                        "doc_id": taken["doc_id"],
                        "text_code": taken["text_code"],
                        "start": pa.array(start + np.array(starts, np.int32)),
                        "end": pa.array(start + np.array(ends, np.int32)),
                        "piece": pa.array(parts, pa.binary()),
                    }
                    yield pa.RecordBatch.from_pydict(columns)

        done.append(pieces.join(large, "key", "left_anti"))
        pieces = stored(pieces.join(large, "key", "left_semi").mapInArrow(cut, pieces.schema), "repeat-pieces")
    for part in done:
        pieces = pieces.unionByName(part)
    return pieces


def blocks_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Rows sorted by key, cut between keys into blocks of about ``BLOCK_BYTES``."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for row in zip(*columns, strict=True):
            if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                yield dict(zip(batch.schema.names, zip(*held, strict=True), strict=True))
                held, size = [], 0
            held.append(row)
            size += len(row[-1])
    if held:
        yield dict(zip(batch.schema.names, zip(*held, strict=True), strict=True))


def repeated_spans(
    docs: DataFrame, windows: Windows, locate: Callable[[dict[str, list]], Iterator[tuple[int, int, int]]], keep_first: bool
) -> DataFrame:
    """Unit spans [start, end) covered by repeated windows, as arrays per doc_id and text_code.

    With ``keep_first`` the first of equal windows, by doc_id and start, is not
    covered. ``locate`` gets blocks of different pieces with their first place
    and count, and yields (row, start, end) for what it finds in these places;
    the other places of a piece that occurs again are covered whole.
    """
    pieces = split_large_keys(repeated_pieces(docs, windows), windows)
    place = F.struct("doc_id", "start", "text_code")
    different = (
        pieces.groupBy("key", "piece")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("key", "first.doc_id", "first.text_code", "first.start", "n", "piece")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def located(batches: Iterator[pa.RecordBatch]):
        for block in blocks_of_keys(batches):
            found = list(locate(block))
            if found:
                rows, starts, ends = zip(*found, strict=True)
                base = [block["start"][r] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["doc_id"][r] for r in rows], to_arrow(kind)),
                        pa.array([block["text_code"][r] for r in rows], pa.int64()),
                        pa.array(np.add(base, starts), pa.int32()),
                        pa.array(np.add(base, ends), pa.int32()),
                    ],
                    ["doc_id", "text_code", "start", "end"],
                )

    near = different.mapInArrow(located, f"doc_id {kind}, text_code long, start int, end int")
    coded = pieces.select("key", F.xxhash64("piece").alias("code"), "doc_id", "text_code", "start", "end")
    again = (
        coded.groupBy("key", "code")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    rest = coded.join(again, ["key", "code"])
    if keep_first:
        rest = rest.where(F.struct("doc_id", "start") != F.col("first"))
    spans = near.unionByName(rest.select("doc_id", "text_code", "start", "end"))
    return spans.groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def to_arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def cut_repeats(docs: DataFrame, windows: Windows, locate, keep_first: bool) -> DataFrame:
    """Each row's text without its repeated windows.

    Returns doc_id, n_units, n_removed, n_spans, kept (binary) and kept_sha256.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    spans = repeated_spans(docs, windows, locate, keep_first)
    spans = stored(spans.withColumnsRenamed({"doc_id": "_id", "text_code": "_code"}), "repeat-spans")
    # Only texts that lose something are shuffled to their spans.
    cut_codes = broadcast_if_few(stored(spans.select(F.col("_code").alias("text_code")).distinct(), "cut-texts"))
    whole = docs.join(cut_codes, "text_code", "left_anti")
    joined = (
        docs.join(cut_codes, "text_code", "left_semi")
        .join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_code") == F.col("_code")), "left")
        .select("doc_id", "text", "spans")
        .unionByName(whole.select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")))
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = []
            for text, spans in zip(texts(batch["text"]), batch["spans"], strict=True):
                parts = text.split() if windows.words else text
                runs = []
                if spans.is_valid and len(spans.values):
                    start, end = (np.sort(spans.values.field(i).to_numpy()) for i in (0, 1))
                    apart = np.append(True, start[1:] > end[:-1])
                    runs = list(zip(start[apart].tolist(), end[np.append(apart[1:], True)].tolist(), strict=True))
                kept, at = [], 0
                for a, b in [*runs, (len(parts), len(parts))]:
                    kept.append(parts[at:a])
                    at = b
                whole = b" ".join([w for part in kept for w in part]) if windows.words else b"".join(kept)
                removed = sum(b - a for a, b in runs)
                rows.append((len(parts), removed, len(runs), whole, hashlib.sha256(whole).hexdigest()))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                names = ["doc_id", "n_units", "n_removed", "n_spans", "kept", "kept_sha256"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    return joined.mapInArrow(
        cut, f"doc_id {kind}, n_units long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
