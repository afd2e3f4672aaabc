"""Count-min sketches built per partition and merged by Spark, reduced to "counted at least twice" bits.

Every partition counts its keys into `ROWS` rows of cells and sends only the cells it touched. The cells of one
stretch of the sketch meet in one task, which adds them up. A key's count is at most the smallest of its cells,
so a key whose cells all say "twice" may be repeated and any other key certainly is not. The merged bits take
ROWS * cells / 8 bytes, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casework.llm.words import mix

ROWS = 2
STRETCH = 1 << 20
_FLUSH = 2_000_000
_SEEDS = (0x243F6A8885A308D3, 0x13198A2E03707344)


def cells_of(keys: np.ndarray, row: int, cells: int) -> np.ndarray:
    """Cell of each 64-bit key in a row of the sketch."""
    return (mix(keys ^ np.uint64(_SEEDS[row])) % np.uint64(cells)).astype(np.int64)


def repeated_bits(
    source: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], cells: int
) -> np.ndarray:
    """Bits (ROWS x cells / 8) of the cells counted at least twice over the keys that `keys_of` finds in the rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for keys in keys_of(batches):
            held.append(keys)
            size += len(keys)
            if size >= _FLUSH:
                yield from _partial(held, cells)
                held, size = [], 0
        if size:
            yield from _partial(held, cells)

    stretches = -(-cells // STRETCH)
    partials = source.mapInArrow(count, "stretch int, touched binary")
    merged = partials.repartition("stretch").mapInArrow(_merge, "stretch int, bits binary")
    bits = np.zeros((ROWS * stretches, STRETCH // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row.stretch] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(ROWS, -1)


def marked_bits(keys: DataFrame, cells: int) -> np.ndarray:
    """Bits of the cells of the keys in the first column of `keys`."""
    return repeated_bits(keys, lambda batches: (np.repeat(b.column(0).to_numpy().view(np.uint64), 2) for b in batches), cells)


def maybe_repeated(keys: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    """Whether each key may have been counted twice; never false for a key that was."""
    found = np.ones(len(keys), dtype=bool)
    for row in range(ROWS):
        cell = cells_of(keys, row, cells)
        found &= (bits[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _partial(held: list[np.ndarray], cells: int) -> Iterator[pa.RecordBatch]:
    """Cells that the held keys touch, per stretch: offset * 2, plus 1 if touched more than once."""
    stretches = -(-cells // STRETCH)
    numbers, touched = [], []
    for row in range(ROWS):
        touching = np.concatenate([cells_of(keys, row, cells).astype(np.uint32) for keys in held])
        cell, times = np.unique(touching, return_counts=True)
        code = ((cell % STRETCH) * 2 + (times > 1)).astype(np.uint32)
        cuts = np.searchsorted(cell, np.arange(stretches + 1) * STRETCH)
        for k in np.flatnonzero(np.diff(cuts)):
            numbers.append(row * stretches + int(k))
            touched.append(code[cuts[k] : cuts[k + 1]].tobytes())
    yield pa.record_batch([pa.array(numbers, pa.int32()), pa.array(touched, pa.binary())], ["stretch", "touched"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, touched in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            code = np.frombuffer(touched.as_buffer(), dtype=np.uint32)
            seen = once.setdefault(number, np.zeros(STRETCH, dtype=bool))
            again = twice.setdefault(number, np.zeros(STRETCH, dtype=bool))
            cell = code >> 1
            again[cell] |= seen[cell] | (code & 1).astype(bool)
            seen[cell] = True
    for number, again in twice.items():
        bits = np.packbits(again).tobytes()
        yield pa.record_batch([pa.array([number], pa.int32()), pa.array([bits], pa.binary())], ["stretch", "bits"])
