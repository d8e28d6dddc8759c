"""Word, n-gram and span hashes of whole Arrow text columns.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  Everything works on the UTF-8
buffer of a column with numpy, so no Python object is made per word.

A hash is a polynomial over random 64-bit values, taken modulo 2**64 and then
mixed: equal word sequences always hash alike, and two different ones collide
with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once by the operators' tasks.
PIECE_BYTES = 4 << 20
#: Bytes of text under one prefix sum; longer words are hashed one by one.
_CHUNK = 1 << 18
_LONGEST = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES[_LOWER]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as many as were ever asked for."""

    def __init__(self, base: int) -> None:
        self.steps = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            for i, step in enumerate(self.steps):
                table = np.full(max(n, 2 * len(self.tables[i])), step, np.uint64)
                table[0] = 1
                self.tables[i] = np.multiply.accumulate(table)
        return [t[:n] for t in self.tables]


_BYTES, _WORDS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of a column: text i has those from ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray  # the column's bytes
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def hash_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash the bytes from each ``start``, which ascend, up to ``end``."""
    hashed = np.empty(len(start), np.uint64)
    values, stop = _LOWER_VALUES if lower else _VALUES, np.minimum(end, start + _LONGEST)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(data), _CHUNK)), len(start)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        low = start[i]
        up, down = _BYTES.upto(stop[j - 1] - low + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum(values[data[low : stop[j - 1]]] * up[:-1], out=sums[1:])
        hashed[i:j] = (sums[stop[i:j] - low] - sums[start[i:j] - low]) * down[start[i:j] - low]
    for i in np.flatnonzero(end - start > _LONGEST):
        word = data[start[i] : end[i]]
        hashed[i] = xxhash.xxh3_64_intdigest((_LOWER[word] if lower else word).tobytes())
    return mix(hashed)


def find_words(column: pa.Array, lower: bool = True, apart: bytes = b"") -> Words:
    """Find and hash the words of each text, with A-Z in lower case if ``lower``.

    A byte of ``apart`` that ends a word after an ASCII letter or digit is a word of its own.
    """
    data, at = text_bytes(column)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    if apart:
        last = np.flatnonzero(ends[1:]) + 1
        last = last[np.isin(data[last], np.frombuffer(apart, np.uint8)) & _ALPHANUMERIC[data[last - 1]] & ~begins[last]]
        begins[last] = ends[last - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, hash_bytes(data, start, end, lower), np.searchsorted(start, at))


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the word sequences from ``start`` up to ``end``, given the words' hashes."""
    up, down = _WORDS.upto(len(hashes) + 1)
    sums = np.zeros(len(up), np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``size`` words, sorted in each text, and where each text's begin.

    A text with fewer words has its whole sequence as its only run; one without words has none.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[text]
    hashed = spans(words.hash, start, np.minimum(start + size, words.first[text + 1]))
    first = np.searchsorted(text, np.arange(len(counts) + 1))
    for i, j in zip(first[:-1], first[1:]):
        hashed[i:j].sort()
    new = np.ones(len(text), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each has about ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
            part = ends // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for i, j in zip(cuts[:-1], cuts[1:]):
                yield batch.slice(i, j - i)
