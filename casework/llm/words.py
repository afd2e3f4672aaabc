"""Words of whole Arrow text columns as numpy arrays, and hashes of words and word sequences.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return (`[^\\x20\\x09-\\x0D]+` in UTF-8, where these bytes never occur inside a longer character). Hashes are
64-bit polynomial hashes over random coefficients, taken from running sums, so that a word or a sequence of any
length costs two lookups. Equal sequences always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
#: For steps that hold many numbers for each byte of text.
FINE_SLICE_BYTES = 250_000

_BASE, GRAM_BASE = 0x9E3779B97F4A7C15 | 5, 0xD1342543DE82EF95 | 5
_BYTE_VALUES = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER_OR_DIGIT = ~np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; kept between calls, but for those of very long texts."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 1 << 21:
            _powers[base] = have
    return have[:n]


class Spans:
    """Hashes of any spans of a sequence of 64-bit values, from one pass of running sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 2**64), len(values) + 1)

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair of positions."""
        return mix(self.raw(starts, ends))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair of positions."""
    return Spans(values, base).hashes(starts, ends)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def code_points(text: str) -> np.ndarray:
    """Characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class Words:
    """Words of a slice of texts: byte positions `starts`, `ends`; words of row i are first[i]:first[i + 1]."""

    def __init__(self, texts: pa.Array, lower: bool = False, split_punctuation: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~(_NO_LETTER_OR_DIGIT if split_punctuation else _SPACE)[self.data]
        n = len(inside)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:n]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:n]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash of each word."""
        return spans_hash(_BYTE_VALUES[self.data], self.starts, self.ends, _BASE)

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self, keep: np.ndarray) -> list[str]:
        """For each row, its words with `keep` set, joined by one space."""
        sizes = (self.ends - self.starts)[keep]
        stops = np.cumsum(sizes + 1)
        out = np.full(stops[-1] if len(stops) else 0, 32, dtype=np.uint8)
        letters = np.ones(len(out), dtype=bool)
        letters[stops - 1] = False
        out[letters] = self.data[self.inside][np.repeat(keep, self.ends - self.starts)]
        before = np.concatenate([[0], np.cumsum(keep)])[self.first]
        at = np.concatenate([[0], stops])[before]
        return [out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(at, at[1:], strict=False)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and the offsets of each (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each k consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(n)
    return spans_hash(words, starts, starts + k, GRAM_BASE)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column holds about `size` bytes in each piece; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(int(a), int(b - a))
