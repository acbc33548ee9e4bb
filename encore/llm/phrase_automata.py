"""Removal of repeated word passages with Aho-Corasick automata.

Passages that recur are confirmed on their words, compiled into automata, one
for each block of keys, and every different piece of text that may hold them is
streamed through its automaton, which locates each occurrence. The earliest one
stays; words covered by a later one go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from encore.llm.repeats import Windows, cut_repeats
from encore.llm.storage import documents

PHRASE_WORDS = 20
GRAM_WORDS = 8


LETTERS = 0x110000 - 0x800 - 1  # code points without zero and the surrogates


def _letters(number: int, width: int) -> str:
    """A word's number as ``width`` letters."""
    out = ""
    for _ in range(width):
        number, digit = divmod(number, LETTERS)
        out += chr(digit + 1 if digit + 1 < 0xD800 else digit + 0x801)
    return out


class PhraseLocator:
    """Finds the later occurrences of phrases of ``size`` words in blocks of pieces."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, block: dict[str, list]) -> Iterator[tuple[int, int, int]]:
        size, numbers = self.size, {}
        pieces = [[numbers.setdefault(w, len(numbers)) for w in piece.split()] for piece in block["piece"]]
        width = 1
        while LETTERS**width < len(numbers):
            width += 1
        names = [_letters(n, width) for n in range(len(numbers))]
        coded = ["".join([names[n] for n in piece]) for piece in pieces]
        span = size * width
        counts = Counter(text[i : i + span] for text in coded for i in range(0, len(text) - span + 1, width))
        automaton = ahocorasick.Automaton()
        for phrase, n in counts.items():
            if n > 1:
                automaton.add_word(phrase, phrase)
        if not len(automaton):
            return
        automaton.make_automaton()
        found: dict[str, list[tuple]] = {}
        for row, text in enumerate(coded):
            doc, start = block["doc_id"][row], block["start"][row]
            for last, phrase in automaton.iter(text):
                at, between = divmod(last + 1 - span, width)
                if not between:
                    found.setdefault(phrase, []).append(((doc is not None, doc, start + at), row, at))
        for places in found.values():
            first = min(place for place, _, _ in places)
            for place, row, at in places:
                if place != first:
                    yield row, at, at + size


def drop_repeated_phrases(docs: DataFrame, size: int = PHRASE_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Texts without the words of passages that already stood earlier.

    ``docs`` has doc_id and text. A passage is ``size`` consecutive words; it
    stands earlier in a smaller doc_id (null is smallest), or before in the same
    text. Rows that repeat a doc_id and its text are one document in several
    copies and are cut alike. Null texts count as empty. Returns doc_id,
    n_units (words), n_removed, n_spans, kept and kept_sha256 per row.
    """
    return cut_repeats(docs, Windows(size, gram, words=True), PhraseLocator(size), keep_first=True)


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words after passages that stood earlier are removed."""
    cut = drop_repeated_phrases(documents(spark, tables_dir, "doc_id", "text"))
    return cut.select("doc_id", cut.n_units.alias("n_words"), "n_removed", "kept_sha256")
