"""Vectorised word and shingle hashes over Arrow string columns.

All functions work on whole Arrow batches with numpy, so that a task handles
tens of megabytes of text a second without a Python loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.arange(1, 257, dtype=np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the index of each row's first word.

    Words are runs of bytes other than space and the control characters 9 to
    13; a row's end also ends a word.
    """
    inside = ~_SEPARATORS[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the index of each row's first word.

    A word's hash is a difference of running polynomial sums, scaled back to
    the word's start; the base is odd, so it has an inverse modulo 2**64.
    """
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    out = np.empty(len(starts), np.uint64)
    powers, inverses = _powers(_CHUNK_BYTES)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, begin + _CHUNK_BYTES, "right")))
        stop = int(ends[last - 1])
        if stop - begin > len(powers):
            powers, inverses = _powers(stop - begin)
        sums = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum(_LETTERS[data[begin:stop]] * powers[: stop - begin], out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = mix((sums[e] - sums[s]) * inverses[s])
        first = last
    return out, rows


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    tables = []
    for base in (_BASE, inverse):
        table = np.full(length, base)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a row, and each row's first index.

    A row with fewer words has its whole sequence as one shingle; a row
    without words has none.
    """
    counts = np.diff(rows)
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.zeros(len(rows), np.int64)
    np.cumsum(per_row, out=at[1:])
    place = np.arange(at[-1]) - np.repeat(at[:-1], per_row) + np.repeat(rows[:-1], per_row)
    lengths = np.repeat(np.minimum(counts, width), per_row)
    out = lengths.astype(np.uint64)
    for k in range(width):
        more = lengths > k
        if more.all():
            out = mix(out * _BASE + words[place + k])
        else:
            out[more] = mix(out[more] * _BASE + words[place[more] + k])
    return out, at


def distinct_per_row(hashes: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Each row's distinct hashes in ascending order."""
    return [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(at) - 1)]
