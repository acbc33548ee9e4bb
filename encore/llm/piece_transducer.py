"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The vocabulary is compiled into three parts: the normaliser (white space becomes
a visible mark, with one in front), a transducer with one arc per piece, and byte
arcs for characters that no piece covers. A text is composed with them on the
fly, and the only path of finite weight is its encoding.

In a merge-based vocabulary the piece weights alone don't give the merge result.
A path's state therefore remembers the last piece, and an arc is open only if
merging the two neighbours' characters gives exactly these two pieces; any other
arc weighs infinity. Exactly one path stays finite, and it is the merge result.

The composition is made deterministic while texts are read: a state holds all
pieces that the characters so far may have begun, each with the piece before it.
States and their arcs are remembered, so texts share the work for equal stretches.
They are numbers in tables of fixed size, where a newer entry may replace an older
one, which is then worked out again when it is needed.

No piece has a mark after another character, so a text splits before its marks
into segments that are encoded by themselves and remembered.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from encore.llm.storage import documents
from encore.llm.worker import kept
from encore.session import TEXT_CONF, prepare

MARK = "▁"
REMEMBERED = 100_000  # segments
STATES = 250_000
AGREEMENTS = 1 << 15  # pairs of pieces
SLOTS = 1_000_003
UNMERGED = math.inf
# Fields and values of the vocabulary file's format.
TRAINER_SPEC, MODEL_TYPE = 2, 3
UNIGRAM, MERGES = 1, 2
_SEGMENT = re.compile(f"{MARK}*[^{MARK}\n\r\t]+|{MARK}+|[\n\r\t]")


def _last_field(message: bytes, number: int, default: bytes | int) -> bytes | int:
    """The last value of a field in a serialized protocol buffer message."""
    at, found = 0, default

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            value: bytes | int = varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            value, at = message[at : at + size], at + size
        if tag >> 3 == number:
            found = value
    return found


def is_merge_based(model: bytes) -> bool:
    """Whether a serialized vocabulary was trained by merging pairs."""
    training = _last_field(model, TRAINER_SPEC, b"")
    return _last_field(training, MODEL_TYPE, UNIGRAM) == MERGES


class PieceTransducer:
    """Encoder and decoder for one merge-based vocabulary, from its serialized model."""

    def __init__(self, model: bytes):
        if not is_merge_based(model):
            raise ValueError("only merge-based vocabularies are supported")
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        if source.Normalize("ﬁ a ") != f"{MARK}ﬁ{MARK}a{MARK}":
            raise ValueError("only vocabularies with the identity normaliser are supported")
        self.cost: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.surface.append(b"")
            else:
                self.surface.append(piece.replace(MARK, " ").encode())
                self.ids[piece] = i
                self.cost[piece] = -source.get_score(i)
        self.agree = lru_cache(AGREEMENTS)(self._agree)
        self.tree: list[dict[str, int]] = [{}]  # each node's children by character
        self.piece_at = [""]
        for piece in self.ids:
            if len(piece) == 1 or self._merged(piece) == [piece]:
                self._plant(piece)
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        # Per state, packed: for every piece that may be under way, its node in the tree of
        # pieces and the node of the piece before it; and the piece that has just ended.
        self.begun: list[bytes] = []
        self.ended = array("i")
        self.numbers = array("i", [0]) * SLOTS  # states by what has begun
        self.arcs = array("q", [0]) * SLOTS  # a state and a character,
        self.heads = array("i", [0]) * SLOTS  # and the state that they lead to
        self._forget()
        self.segment = lru_cache(REMEMBERED)(self._segment)

    def _plant(self, piece: str) -> None:
        node = 0
        for char in piece:
            if char not in self.tree[node]:
                self.tree[node][char] = len(self.tree)
                self.tree.append({})
                self.piece_at.append("")
            node = self.tree[node][char]
        self.piece_at[node] = piece

    def _merged(self, text: str) -> list[str]:
        """Characters merged pairwise, cheapest pair first and leftmost of equals."""
        parts, cost = list(text), self.cost
        costs = [cost.get(a + b, UNMERGED) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) != UNMERGED:
            at = costs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del costs[at]
            for i in range(max(at - 1, 0), min(at + 1, len(costs))):
                costs[i] = cost.get(parts[i] + parts[i + 1], UNMERGED)
        return parts

    def _text(self, node: int) -> str:
        """The piece at a node; characters that no piece covers have numbers below 0."""
        return self.piece_at[node] if node >= 0 else chr(-1 - node)

    def _agree(self, left: int, right: int) -> bool:
        left, right = self._text(left), self._text(right)
        return self._merged(left + right) == [left, right]

    def _forget(self) -> None:
        """Drop all states but the first."""
        self.begun[:] = [array("i", [0, 0]).tobytes()]
        self.ended[:] = array("i", [0])
        for table in (self.numbers, self.arcs, self.heads):
            table[:] = array(table.typecode, [0]) * SLOTS

    def _follow(self, state: int, char: str) -> int:
        """The state that ``char`` leads to.

        The text up to any character has one encoding. So at most one of the begun
        pieces ends here and agrees with the piece before it; if none does, the
        character stands by itself.
        """
        ended = self.tree[0].get(char, 0)
        if not self.piece_at[ended]:
            ended = -1 - ord(char)
        still, begun = array("i"), array("i", self.begun[state])
        for node, last in zip(begun[::2], begun[1::2], strict=True):
            node = self.tree[node].get(char, 0)
            if len(self.piece_at[node]) > 1 and (not last or self.agree(last, node)):
                ended = node
            if self.tree[node] and node:
                still.extend((node, last))
        still.extend((0, ended))
        packed = still.tobytes()
        slot = hash(packed) % SLOTS
        if self.begun[self.numbers[slot]] != packed:
            self.numbers[slot] = len(self.begun)
            self.begun.append(packed)
            self.ended.append(ended)
        return self.numbers[slot]

    def _segment(self, text: str) -> bytes:
        """The packed ids of the path's pieces, read from its end."""
        if len(self.begun) >= STATES:
            self._forget()
        arcs, heads, state, path = self.arcs, self.heads, 0, []
        for char in text:
            arc = state << 21 | ord(char) + 1  # never 0, which marks a free slot
            slot = arc % SLOTS
            if arcs[slot] != arc:
                heads[slot], arcs[slot] = self._follow(state, char), arc
            state = heads[slot]
            path.append(state)
        packed, at = [], len(text)
        while at:
            piece = self._text(self.ended[path[at - 1]])
            packed.append(self.packed.get(piece) or array("i", [self.byte_ids[b] for b in piece.encode()]).tobytes())
            at -= len(piece)
        return b"".join(reversed(packed))

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        marked = MARK + text.replace(" ", MARK)
        return np.frombuffer(b"".join(map(self.segment, _SEGMENT.findall(marked))), np.int32)

    def decode(self, ids) -> str:
        """The text behind ``ids``, without the mark put in front of it."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; by default piece_bpe_32k.model in ``TOKENIZER_DIR``.

    The file is read where the job starts and travels with the tasks.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded_equal`` added.

    decoded_equal tells whether decoding the ids gives the text again, which
    fails only where the text holds the mark character itself, read back as a
    space. Null and empty texts have no ids. Columns of these names are replaced.
    """
    prepare(docs.sparkSession, TEXT_CONF)
    added = ("token_ids", "n_tokens", "decoded_equal")
    keep = [f for f in docs.schema.fields if f.name not in added]
    names = [f.name for f in keep]
    schema = StructType(keep).add("token_ids", ArrayType(IntegerType())).add("decoded_equal", "boolean")

    def encoded(batches):
        coder = kept(("pieces", model), lambda: PieceTransducer(model))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # a few texts at a time bound the memory
                part = batch.slice(at, 500)
                ids, equal = [], []
                for text in part[text_col]:
                    text = text.as_py() or ""
                    ids.append(coder.encode(text))
                    equal.append(coder.decode(ids[-1].tolist()) == text)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32))
                columns = [*(part[n] for n in names), tokens, pa.array(equal, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "token_ids", "decoded_equal"])

    return docs.mapInArrow(encoded, schema).withColumn("n_tokens", F.size("token_ids").cast("long"))


def tokenized_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to its text."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    encoded = encode_texts(docs, read_model(model_path))
    return encoded.select("doc_id", "n_tokens", "decoded_equal", "token_ids")
