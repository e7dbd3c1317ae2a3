"""Words of text columns, found and hashed for many rows at once.

A text column in Arrow is one run of UTF-8 bytes with row offsets.  Words are
cut out of that run with array operations, so no Python object is made for a
word.  Keys are 64-bit hashes of a word with A-Z taken as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; distinct values stay distinct."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(separators: bytes) -> np.ndarray:
    """A random value for each byte, 0 for separators; A-Z share those of a-z."""
    values = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


SPACED = _byte_values(WHITE_SPACE)


class Slice(NamedTuple):
    """Consecutive rows of a column: ``data[offsets[i]:offsets[i + 1]]`` holds row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """For each word its row in the slice, its byte range and its key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a row is never cut, a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1024), np.uint64(0xD1342543DE82EF95))
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def split_words(part: Slice, values: np.ndarray = SPACED) -> Words:
    """The words of a slice: the longest runs of bytes that have a value other than 0."""
    data, offsets = part.data, part.offsets
    weight = values[data]
    inside = weight != 0
    full = np.flatnonzero(np.diff(offsets))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = offsets[full], offsets[full + 1] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    place = np.arange(start[0], len(data))
    place -= np.repeat(start, np.diff(np.append(start, len(data))))
    weight = weight[start[0] :]
    # Separators after a word weigh nothing, so their places need no power of their own.
    place[weight == 0] = 0
    weight *= _powers(int((end - start).max()) + 1)[place]
    key = mix(np.add.reduceat(weight, start - start[0]))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, key)


def shingles(words: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of the distinct runs of ``size`` words in each row, in row order.

    A row with fewer words, but not none, has its whole sequence as its only run.
    """
    row, key = words.row, words.key
    count = np.bincount(row, minlength=rows)
    short = np.flatnonzero((count > 0) & (count < size))
    begin = np.cumsum(count) - count
    factors = _powers(size + 1)[1 : size + 1]
    n = max(0, len(key) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs += key[i : i + n] * factors[i]
    whole = row[:n] == row[size - 1 :][:n]
    out_row, out_key = row[:n][whole], mix(runs[whole])
    if len(short):
        some = [(key[begin[r] : begin[r] + count[r]] * factors[: count[r]]).sum(dtype=np.uint64) for r in short]
        out_row = np.concatenate([out_row, short])
        out_key = np.concatenate([out_key, mix(np.array(some, np.uint64) + count[short].astype(np.uint64))])
    order = np.lexsort((out_key, out_row))
    out_row, out_key = out_row[order], out_key[order]
    new = np.ones(len(out_key), bool)
    new[1:] = (out_key[1:] != out_key[:-1]) | (out_row[1:] != out_row[:-1])
    return out_row[new], out_key[new]


class KeyTable:
    """Positions of 64-bit keys in a sorted array, found for many keys at once."""

    def __init__(self, keys: np.ndarray, bits: int = 21):
        self.keys = keys if len(keys) else np.zeros(1, np.uint64)
        self.size = len(keys)
        self.mask = np.uint64((1 << bits) - 1)
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[(mix(self.keys) & self.mask).astype(np.int64)] = np.arange(len(self.keys))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, or -1."""
        if not self.size:
            return np.full(len(wanted), -1, np.int32)
        at = self.slots[(mix(wanted) & self.mask).astype(np.int64)]
        # A slot has room for one key; keys that another one displaced are searched for.
        rest = np.flatnonzero(self.keys[at] != wanted)
        found = np.minimum(np.searchsorted(self.keys, wanted[rest]), self.size - 1)
        at[rest] = np.where(self.keys[found] == wanted[rest], found, -1)
        return at
