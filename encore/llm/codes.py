"""Words and word groups of UTF-8 texts as 64-bit codes, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Its
code is a polynomial over its bytes modulo 2**64, taken from running sums, so a
text costs a fixed number of passes whatever its words' lengths. Equal words
have equal codes; callers that must be exact compare the text behind a code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits (a bijection)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of one odd number, kept and extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 2 * len(self.table)), self.base, np.uint64)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_BASE_INVERSE)


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of the spans [start, end) of a sequence of 64-bit values."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _UP.upto(n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN.upto(n + 1)[starts])


def window_codes(values: np.ndarray, size: int) -> np.ndarray:
    """Codes of all windows of ``size`` consecutive values, by start."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    starts = np.arange(n)
    return span_codes(values, starts, starts + size)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of ``text`` start and end."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~WHITE_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes) -> np.ndarray:
    """One code per word of ``text``, in order."""
    starts, ends = word_spans(text)
    return span_codes(BYTE_CODES[np.frombuffer(text, np.uint8)], starts, ends)


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The UTF-8 bytes of a string column's rows; null counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
