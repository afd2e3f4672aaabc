"""Removal of passages that repeat word for word anywhere in a corpus.

Every window of `window` consecutive words that starts at two or more places is removed from all of them.

1. A window is represented by its anchor: the word sequence of ANCHOR words inside it whose hash is smallest.
   Equal windows have equal anchors, so an anchor occurs at least as often as any window that it stands for.
   Partitions count anchors in count-min sketches; the merged sketch overestimates each count and never
   underestimates it.
2. Only windows whose anchor may be repeated are grouped exactly. Consecutive windows with the same anchor
   form a stretch. A stretch that occurs twice repeats as a whole, and its copies collapse before the shuffle.
   The windows of the remaining stretches are compared one by one under the same anchor.
3. The covered words are cut out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from casework.llm.components import checkpointed
from casework.llm.sketch import marked_bits, maybe_repeated, repeated_bits
from casework.llm.words import GRAM_BASE, Words, gram_hashes, slices, spans_hash

ANCHOR = 8
CELLS = 1 << 27


def strip_repeated_passages(
    docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text", cells: int = CELLS
) -> DataFrame:
    """Each document with its repeated passages cut out.

    Returns one row per input row: the id, `n_words`, `n_removed`, `kept_text` (kept words joined by one space)
    and `spans` (removed word positions as start and end, flattened). Null and empty texts have no words. Rows
    that repeat an earlier row count as documents of their own, so their passages are repeated. Extra columns
    are not read. `cells` sizes the sketch (cells / 4 bytes in all): with fewer than about four cells for each
    hundred words, more windows pass to the exact comparison; the result is the same.
    """
    keyed = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("k1"),
        F.xxhash64(F.lit(1), text_column, id_column).alias("k2"),
    )
    context = docs.sparkSession.sparkContext
    texts = keyed.select("text")
    repeated = context.broadcast(repeated_bits(texts, lambda batches: _anchor_keys(batches, window), cells))

    counted = texts.mapInArrow(
        lambda batches: _contents(batches, window, repeated.value, cells, with_windows=False),
        "anchor long, stretch long, times int",
    )
    stretches = checkpointed(counted.groupBy("anchor", "stretch").agg(F.sum("times").alias("times")))
    open_anchors = stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("times").alias("fewest"))
    open_anchors = open_anchors.where("n > 1 and fewest = 1").select("anchor")
    compared = context.broadcast(marked_bits(open_anchors, cells))

    contents = texts.mapInArrow(
        lambda batches: _contents(batches, window, compared.value, cells, with_windows=True),
        "anchor long, stretch long, times int, windows array<long>",
    )
    compact = contents.groupBy("anchor", "stretch").agg(F.sum("times").alias("times"), F.first("windows").alias("windows"))
    compact = checkpointed(compact)
    compared.destroy()
    single = compact.select("anchor", "stretch", "times", F.posexplode("windows").alias("at", "window"))
    in_several = single.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    partly = (
        single.where("times = 1").join(in_several, ["anchor", "window"]).groupBy("anchor", "stretch")
    ).agg(F.collect_list("at").alias("at"))
    marked = (
        stretches.where("times > 1")
        .select("anchor", "stretch", F.lit(None).cast("array<int>").alias("at"))
        .unionByName(partly)
    )
    places = keyed.select("k1", "k2", "text").mapInArrow(
        lambda batches: _places(batches, window, repeated.value, cells),
        "anchor long, stretch long, k1 long, k2 long, start int, size int",
    )
    spans = F.when(F.col("at").isNull(), F.array(F.struct("start", "size"))).otherwise(
        F.transform("at", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("size")))
    )
    found = places.join(marked, ["anchor", "stretch"]).select("k1", "k2", spans.alias("spans"))
    found = found.groupBy("k1", "k2").agg(F.flatten(F.collect_list("spans")).alias("found"))
    schema = StructType(
        [
            StructField(id_column, docs.schema[id_column].dataType),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("kept_text", StringType()),
            StructField("spans", ArrayType(IntegerType())),
        ]
    )
    return (
        keyed.join(found, ["k1", "k2"], "left")
        .select("id", "text", F.col("found.start").alias("start"), F.col("found.size").alias("size"))
        .mapInArrow(lambda batches: _cut(batches, window, id_column), schema)
    )


def repeated_passage_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 35 words repeated anywhere in `documents`: words, words removed and a digest of what is kept."""
    stripped = strip_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"), window=35)
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _anchored(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: row, first window, number of windows, anchor hash; and word hashes."""
    words = Words(texts)
    hashes = words.hashes()
    count = len(hashes) - window + 1
    if count <= 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty.astype(np.uint64), hashes, words.first
    size = min(ANCHOR, window)
    grams = gram_hashes(hashes, size)
    at = _smallest(grams, window - size + 1)[:count]
    row = words.rows()[:count]
    starts = np.flatnonzero(np.arange(count) + window <= words.first[row + 1])
    at, row = at[starts], row[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(starts)))
    return row[heads], starts[heads], sizes, grams[at[heads]], hashes, words.first


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the first smallest value within each `span` consecutive values."""
    place, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        better = values[step:] < values[:-step]
        place = np.where(better, place[step:], place[:-step])
        values = np.where(better, values[step:], values[:-step])
        width += step
    return place


def _anchor_keys(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[np.ndarray]:
    for batch in slices(batches):
        yield _anchored(batch.column("text"), window)[3]


def _runs(batches: Iterator[pa.RecordBatch], window: int, bits: np.ndarray, cells: int) -> Iterator[tuple]:
    """Stretches whose anchor is marked: the slice, row, first window in the row and slice, windows, two hashes."""
    for batch in slices(batches):
        row, start, size, anchor, hashes, first = _anchored(batch.column("text"), window)
        keep = maybe_repeated(anchor, bits, cells)
        if keep.any():
            row, start, size, anchor = row[keep], start[keep], size[keep], anchor[keep]
            stretch = spans_hash(hashes, start, start + size + window - 1, GRAM_BASE)
            yield batch, row, start - first[row], start, size, anchor.view(np.int64), stretch.view(np.int64), hashes


def _places(batches: Iterator[pa.RecordBatch], window: int, bits: np.ndarray, cells: int) -> Iterator[pa.RecordBatch]:
    """Where each stretch stands."""
    names = ["anchor", "stretch", "k1", "k2", "start", "size"]
    for batch, row, inside, _, size, anchor, stretch, _ in _runs(batches, window, bits, cells):
        k1, k2 = (batch.column(k).to_numpy()[row] for k in ("k1", "k2"))
        yield pa.record_batch([anchor, stretch, k1, k2, inside.astype(np.int32), size.astype(np.int32)], names)


def _contents(
    batches: Iterator[pa.RecordBatch], window: int, bits: np.ndarray, cells: int, with_windows: bool
) -> Iterator[pa.RecordBatch]:
    """Distinct stretches of each slice, how often they stand there, and the hashes of their windows if wanted."""
    for _, _, _, start, size, anchor, stretch, hashes in _runs(batches, window, bits, cells):
        order = np.lexsort((stretch, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(stretch[order]) != 0)
        heads = np.flatnonzero(new)
        pick = order[heads]
        columns = [anchor[pick], stretch[pick], np.diff(np.append(heads, len(order))).astype(np.int32)]
        names = ["anchor", "stretch", "times"]
        if with_windows:
            offsets = np.concatenate([[0], np.cumsum(size[pick])])
            every = np.repeat(start[pick] - offsets[:-1], size[pick]) + np.arange(offsets[-1])
            windows = spans_hash(hashes, every, every + window, GRAM_BASE).view(np.int64)
            columns.append(pa.ListArray.from_arrays(offsets.astype(np.int32), windows))
            names.append("windows")
        yield pa.record_batch(columns, names)


def _cut(batches: Iterator[pa.RecordBatch], window: int, id_column: str) -> Iterator[pa.RecordBatch]:
    """Cut the windows [start, start + size + window - 1) out of each text."""
    for batch in slices(batches):
        words = Words(batch.column("text"))
        found = pc.fill_null(pc.list_value_length(batch.column("start")), 0).to_numpy(zero_copy_only=False)
        begin = batch.column("start").flatten().to_numpy() + np.repeat(words.first[:-1], found)
        change = np.zeros(len(words.starts) + 1, dtype=np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + batch.column("size").flatten().to_numpy() + window - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = []
        for a, b in zip(words.first, words.first[1:], strict=False):
            spans.append(np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).astype(np.int32))
        removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
        yield pa.record_batch(
            [
                batch.column("id"),
                pa.array(np.diff(words.first).astype(np.int64)),
                pa.array(np.diff(removed).astype(np.int64)),
                pa.array(words.joined(~gone), pa.string()),
                pa.array(spans, pa.list_(pa.int32())),
            ],
            [id_column, "n_words", "n_removed", "kept_text", "spans"],
        )
