"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length decides how sequences are filled, and there
are no more lengths than tokens in a sequence. So the driver plans on that small table
(see :mod:`encore.llm.bin_completion`), whatever the number of documents. The plan says
which run of equally long pieces goes where; every task looks its pieces up by their rank
among those of their length. Ranks come from counts per task, so no length, however
common, meets in one place.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.bin_completion import Pattern, complete_bins
from encore.llm.storage import documents, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
# Splits text into contractions, words, numbers, other signs and white space, as byte-level vocabularies do.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(1)
def byte_level_encoder(definition: bytes) -> tiktoken.Encoding:
    """An encoder that gives the ids of a byte-level tokenizer definition, several times as fast.

    It merges the pair with the smallest id first, so a definition is refused unless its
    ids follow the order of its merges, and unless it splits texts in the usual way.
    """
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    usual = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    if not usual or parts["normalizer"] or ids != sorted(ids):
        raise ValueError("only byte-level vocabularies in merge order, without a normaliser, are supported")
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def read_tokenizer(path: str | None = None) -> bytes:
    """A tokenizer definition; by default byte_bpe_50k.json in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


PIECES = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint, token_ids array<int>"
)


def token_pieces(
    docs: DataFrame, tokenizer: bytes, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = True
) -> DataFrame:
    """Every document's ids and a closing 0, cut into pieces of at most ``capacity`` tokens.

    Only longer documents are cut, from the end: the first piece takes what is left over.
    Null and empty texts give one piece with the closing 0. ``part`` and ``nth`` number
    equally long pieces within the task that made them. Without ``keep_ids`` the ids
    themselves are null and only their checksum is kept.
    """

    def cut(batches):
        encoder = byte_level_encoder(tokenizer)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # a few texts at a time bound the memory
                rows, kept = [], []
                for doc, text in zip(*(batch.slice(at, 500)[c] for c in ("doc_id", "text"))):
                    ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    begin, piece = 0, 0
                    while begin < len(ids):
                        end = len(ids) - (len(ids) - begin - 1) // capacity * capacity
                        length = end - begin
                        ids_here = ids[begin:end]
                        rows.append((doc.as_py(), piece, begin, length, zlib.crc32(ids_here), part, int(seen[length])))
                        kept.append(ids_here.astype(np.int32) if keep_ids else None)
                        seen[length] += 1
                        begin, piece = end, piece + 1
                columns = [*zip(*rows), kept]
                types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PIECE_NAMES)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


PIECE_NAMES = [column.split()[0] for column in PIECES.split(", ")]


class Places(NamedTuple):
    """Where runs of equally long pieces go; entries are sorted by length, then rank.

    The run's pieces fill bin after bin from ``bin`` on, ``each`` per bin, from ``offset`` on.
    """

    key: np.ndarray
    bin: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    RANK_BITS = 48

    @classmethod
    def of(cls, patterns: list[Pattern], capacity: int) -> Places:
        placed, runs = [0] * (capacity + 1), []
        for pattern, last in zip(patterns, accumulate(p.bins for p in patterns)):
            offset = 0
            for size, each in pattern.items:
                runs.append(((size << cls.RANK_BITS) + placed[size], last - pattern.bins, each, offset))
                placed[size] += pattern.bins * each
                offset += size * each
        return cls(*(np.array(column, np.int64) for column in zip(*sorted(runs))))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of the pieces with these lengths and ranks."""
        key = (length << self.RANK_BITS) + rank
        run = np.searchsorted(self.key, key, "right") - 1
        bins, within = np.divmod(key - self.key[run], self.each[run])
        return self.bin[run] + bins, self.offset[run] + within * length


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces``, as ``token_pieces`` gives them and stored, with sequence_id and offset.

    Columns part and nth are used up. Offsets are gapless from 0 in every sequence.
    """
    counted = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece_lengths")
    counts = [0] * (capacity + 1)
    for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per token
        counts[row.length] = row.n
    patterns = complete_bins(counts, capacity)
    if not patterns:
        return pieces.drop("part", "nth").withColumns(
            {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}
        )
    places = Places.of(patterns, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counted.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))
    out = [c for c in pieces.columns if c not in ("part", "nth")]

    def placed(batches):
        for batch in batches:
            bins, offsets = places.find(*(batch[c].to_numpy() for c in ("length", "rank")))
            columns = [*(batch[c] for c in out), pa.array(bins), pa.array(offsets)]
            yield pa.RecordBatch.from_arrays(columns, [*out, "sequence_id", "offset"])

    schema = pieces.select(out).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*out, "rank").mapInArrow(placed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and its token_ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    pieces = stored(token_pieces(docs, read_tokenizer(tokenizer_path), keep_ids=False), "token_pieces")
    return pack(pieces.drop("token_ids"))
