"""Words of many texts at once, as numpy arrays.

Words are runs of characters other than ASCII white space.  A column's texts lie
behind one another in memory, so the borders and hashes of all its words are found
with a few passes over the bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)  # odd, so that powers can be undone
INVERSE = U(pow(int(BASE), -1, 1 << 64))
#: Bytes handled at a time; a longer text is handled by itself.
AT_ONCE = 4 << 20


def mix(x: np.ndarray | np.uint64) -> np.ndarray:
    """Scrambles 64-bit values, one to one."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
        return x ^ (x >> U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U) * BASE)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U)
    out[0] = 1
    return np.multiply.accumulate(out)


def runs(values: np.ndarray) -> np.ndarray:
    """Where in an array a value differs from the one before it, the first place included."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for long arrays of hashes many times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[runs(values)]


class Words(NamedTuple):
    """Words of some neighbouring texts: text ``i`` (row ``row + i``) has words ``first[i]`` to ``first[i + 1]``;
    word ``j`` is ``data[start[j]:end[j]]`` and hashes to ``code[j]``.  Text ``i`` begins at ``data[border[i]]``."""

    row: int
    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    border: np.ndarray


def _words(row: int, data: np.ndarray, borders: np.ndarray) -> Words:
    n = len(data)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1] | False
    closes[:-1] &= blank[1:]
    inner = borders[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    opens[inner] = ~blank[inner]
    closes[inner - 1] = ~blank[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = 1 << max(12, (n + 1).bit_length())
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, dtype=U)
        np.cumsum(BYTE_CODES[data] * _powers(int(BASE), size)[:n], out=sums[1:])
        code = mix((sums[end] - sums[start]) * _powers(int(INVERSE), size)[start] + (end - start).astype(U))
    return Words(row, data, np.searchsorted(start, borders), start, end, code, borders)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of a column of texts (null: none), some rows at a time; ``lower`` makes A-Z small first."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    whole = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + AT_ONCE, side="right")) - 1)
        data = whole[offsets[row] : offsets[to]]
        if lower:
            data = data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        yield _words(row, data, offsets[row : to + 1] - offsets[row])
        row = to


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of one text, and for each text its first window."""
    counts = np.maximum(np.diff(words.first) - width + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
    out = np.zeros(len(at), dtype=U)
    with np.errstate(over="ignore"):
        for i in range(width):
            out = (out + words.code[at + i]) * BASE
    return mix(out), first
