"""Counting quotient filters: compact, lossless counters of packed sequences of ids, built per shard and merged sorted.

A sequence of two ids packs into 64 bits, one of up to four into 128. An invertible permutation (a Feistel network) spreads
the packed values evenly. The top bits of a permuted value are its quotient, the number of its slot; all others are the
remainder, which is stored in full. So equal entries are equal sequences, never mere hash collisions, and the sequence can be
read back from slot and remainder. A filter holds its entries in order: how many each slot has, their remainders and their
counts. Merging filters is merging sorted lists. The slots are cut into ranges, and one task merges one range of all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casework.llm.words import mix

SLOT_BITS = 16
_FLUSH = 1 << 20
_ROUNDS = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)


def _turned(left: np.ndarray, right: np.ndarray, half_bits: int, rounds: tuple) -> tuple[np.ndarray, np.ndarray]:
    for constant in rounds:
        left, right = right, left ^ (mix(right + np.uint64(constant)) >> np.uint64(64 - half_bits))
    return left, right


def permuted(ids: np.ndarray) -> np.ndarray:
    """Permuted values of packed sequences (one row of ids each): one 64-bit column for two ids, two for three or four."""
    ids = ids.astype(np.uint64)
    if ids.shape[1] == 2:
        left, right = _turned(ids[:, 0], ids[:, 1], 32, _ROUNDS)
        return ((left << np.uint64(32)) | right)[:, None]
    last = ids[:, 3] if ids.shape[1] == 4 else np.uint64(0)
    return np.stack(_turned((ids[:, 0] << np.uint64(32)) | ids[:, 1], (ids[:, 2] << np.uint64(32)) | last, 64, _ROUNDS), axis=1)


def restored(values: np.ndarray, n: int) -> np.ndarray:
    """The sequences of n ids that `permuted` turned into these values."""
    low = np.uint64(0xFFFFFFFF)
    if n == 2:
        right, left = _turned(values[:, 0] & low, values[:, 0] >> np.uint64(32), 32, _ROUNDS[::-1])
        return np.stack([left, right], axis=1).astype(np.int64)
    right, left = _turned(values[:, 1], values[:, 0], 64, _ROUNDS[::-1])
    parts = [left >> np.uint64(32), left & low, right >> np.uint64(32), right & low]
    return np.stack(parts[:n], axis=1).astype(np.int64)


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sums of their counts."""
    order = np.argsort(values[:, 0], kind="stable") if values.shape[1] == 1 else np.lexsort((values[:, 1], values[:, 0]))
    values, counts = values[order], counts[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]).any(axis=1)
    return values[first], np.add.reduceat(counts, np.flatnonzero(first)) if len(values) else counts


def packed_filters(values: np.ndarray, counts: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    """The filter of distinct values in order, one row for each range of slots that has entries."""
    slot = (values[:, 0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    part = slot * n_ranges >> SLOT_BITS
    cuts = np.searchsorted(part, np.arange(n_ranges + 1))
    in_full = values.astype(">u8").view(np.uint8).reshape(len(values), -1)[:, SLOT_BITS // 8 :]
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[k], cuts[k + 1]
        slots, sizes = np.unique(slot[a:b], return_counts=True)
        rows.append((int(k), slots.astype("<u2").tobytes(), sizes.astype("<u4").tobytes(), in_full[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()))
    return pa.RecordBatch.from_pylist([dict(zip(_FILTER.names, row, strict=True)) for row in rows], schema=_FILTER)


_FILTER = pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("slots", "sizes", "remainders", "counts")]])


def unpacked_filter(slots: bytes, sizes: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The values and counts of one row of a filter."""
    times = np.frombuffer(counts, dtype="<u4").astype(np.int64)
    rest = np.frombuffer(remainders, dtype=np.uint8).reshape(len(times), -1)
    slot = np.repeat(np.frombuffer(slots, dtype="<u2"), np.frombuffer(sizes, dtype="<u4"))
    whole = np.concatenate([slot.astype(">u2").view(np.uint8).reshape(len(times), -1), rest], axis=1)
    return np.ascontiguousarray(whole).view(">u8").astype(np.uint64), times


def frequent_sequences(
    source: DataFrame, sequences_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], n: int, least: int, n_ranges: int
) -> DataFrame:
    """Sequences of n ids that `sequences_of` finds at least `least` times in all rows: columns key, ids and times.

    `key` is a hash of the sequence (`sequence_keys`). A task holds the distinct sequences of one of `n_ranges` ranges.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids in sequences_of(batches):
            held.append(permuted(ids))
            size += len(ids)
            if size >= _FLUSH:
                yield packed_filters(*summed(np.concatenate(held), np.ones(size, dtype=np.int64)), n_ranges)
                held, size = [], 0
        if size:
            yield packed_filters(*summed(np.concatenate(held), np.ones(size, dtype=np.int64)), n_ranges)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        sizes: dict[int, list[int]] = {}
        for batch in batches:
            for part, *filled in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                held.setdefault(part, []).append(unpacked_filter(*filled))
                waiting = sizes.setdefault(part, [0, 0])
                waiting[1] += len(held[part][-1][1])
                if waiting[1] > max(_FLUSH, waiting[0]):
                    held[part] = [_merged(held[part])]
                    sizes[part] = [len(held[part][0][1]), 0]
        for part in list(held):
            values, times = _merged(held.pop(part))
            often = times >= least
            ids = restored(values[often], n)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * n, ids.ravel())
            yield pa.record_batch([sequence_keys(ids).view(np.int64), lists, times[often]], ["key", "ids", "times"])

    filters = source.mapInArrow(shard, "part int, slots binary, sizes binary, remainders binary, counts binary")
    return filters.repartition(n_ranges, "part").mapInArrow(merge, "key bigint, ids array<bigint>, times bigint")


def _merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([values for values, _ in filters]), np.concatenate([times for _, times in filters]))


def sequence_keys(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of ids."""
    keys = np.zeros(len(ids), dtype=np.uint64)
    for column in range(ids.shape[1]):
        keys = mix(keys + ids[:, column].astype(np.uint64))
    return keys
