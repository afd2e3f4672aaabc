"""Removal of lines that repeat, exactly or with one character changed, anywhere in a corpus.

Lines are compared in lower case with white space as single spaces. Two lines are near each other if one edit
(a character inserted, deleted or replaced) turns one into the other. In a short line one character may change the
meaning ("Chapter 1", "Chapter 2"), so short lines only repeat exactly.

1. An edit leaves the first or the second half of a line as it was. Partitions count the halves in count-min
   sketches; lines whose halves occur nowhere else are done.
2. The other lines meet by their text hash, where copies collapse, and again by their halves.
3. Lines that still share a half emit all variants with one character deleted, as hashed keys. Lines that differ in
   one place share the variant of that place; a shorter line equals a variant of the longer one. So every group of
   equal keys holds lines near to all others of it or to its one whole line, and its earliest line speaks for
   it. No pairs are formed within a group.
4. The edit distance to that earlier line is verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casework.llm.components import checkpointed
from casework.llm.sketch import maybe_repeated, repeated_bits
from casework.llm.words import FINE_SLICE_BYTES, GRAM_BASE, SLICE_BYTES, Spans, code_points, mix, powers, slices

CELLS = 1 << 26
_SECOND_BASE = 0xA0761D6478BD642F


def without_repeated_lines(docs: DataFrame, edit_chars: int = 20) -> DataFrame:
    """docs with repeated lines taken out of `text`, and `n_lines_removed`.

    Of equal or near lines the earliest stays (by doc_id, then line number). A line goes if any earlier line is equal
    or near to it, whether or not that one stays. Lines of fewer than `edit_chars` characters go only if they equal an
    earlier one, and stay if they hold no letter or digit, such as blank lines and brackets. Other columns are kept; a
    column `n_lines_removed` is replaced. Null texts stay null. Rows with the same doc_id and text are one document and
    get the same result. Lines of rows without a doc_id come before all others.
    """
    docs = docs.drop("n_lines_removed")
    columns = docs.columns
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    bits = repeated_bits(docs.select("text"), lambda batches: _keys_of_lines(batches, edit_chars), CELLS)
    marked = docs.sparkSession.sparkContext.broadcast(bits)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = checkpointed(
        keyed.select("doc_id", "_key", "text").mapInArrow(
            lambda batches: _open_lines(batches, edit_chars, marked.value),
            f"l1 long, l2 long, doc_id {id_type}, key long, line int, content string",
        )
    )
    marked.destroy()
    place = F.struct("doc_id", "key", "line")
    distinct = checkpointed(
        lines.groupBy("l1", "l2").agg(
            F.min(place).alias("place"), F.count("*").alias("times"), F.first("content", ignorenulls=True).alias("content")
        )
    )
    near = _near_earlier(distinct.where(F.length("content") >= edit_chars)).withColumn("near", F.lit(True))
    decided = (
        distinct.select("l1", "l2", "place", "times")
        .join(near, ["l1", "l2"], "left")
        .where("times > 1 or near")
        .select("l1", "l2", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    )
    gone = (
        lines.select("l1", "l2", "doc_id", "key", "line")
        .join(decided, ["l1", "l2"])
        .where(F.col("near") | ~place.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "key")
        .agg(F.collect_set("line").alias("_gone"))
        .select(F.col("doc_id").alias("_doc"), F.col("key").alias("_key"), "_gone")
    )
    joined = keyed.join(gone, (keyed["_key"] == gone["_key"]) & keyed["doc_id"].eqNullSafe(gone["_doc"]), "left")
    return joined.select(
        *[
            _without("text", "_gone").alias("text") if c == "text" else docs[c]
            for c in columns
        ],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_lines_removed"),
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text of `documents` without lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)


def _remaining(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers (null: all stay)."""
    changed, kept = gone.is_valid(), []
    for text, numbers in zip(texts.filter(changed), gone.filter(changed), strict=True):
        out = set(numbers.as_py())
        kept.append("\n".join(line for k, line in enumerate(text.as_py().split("\n")) if k not in out))
    return pc.replace_with_mask(texts, changed, pa.array(kept, texts.type))


#: Spark copies a deterministic function into every later filter on its result, and so would take the lines out twice.
_without = F.arrow_udf(_remaining, StringType()).asNondeterministic()


def _near_earlier(distinct: DataFrame) -> DataFrame:
    """Lines (l1, l2) with an earlier line one edit away."""
    halves = distinct.select("l1", "l2", "content").mapInArrow(_halves_of_lines, "half long, l1 long, l2 long")
    shared = halves.groupBy("half").agg(F.min("l1").alias("low"), F.max("l1").alias("high")).where("low <> high")
    open_lines = halves.join(shared.select("half"), "half").select("l1", "l2").distinct()
    variants = (
        distinct.join(open_lines, ["l1", "l2"])
        .select("l1", "l2", "content")
        .mapInArrow(_variants, "variant long, at int, l1 long, l2 long")
    )
    groups = variants.groupBy("variant").agg(F.min("l1").alias("low"), F.max("l1").alias("high")).where("low <> high")
    meeting = checkpointed(
        variants.join(groups.select("variant"), "variant").join(distinct.select("l1", "l2", "place"), ["l1", "l2"])
    )
    line = F.struct("place", "l1", "l2")
    replaced = meeting.where("at >= 0").groupBy("variant", "at").agg(F.min(line).alias("other"))
    whole = meeting.where("at < 0").groupBy("variant").agg(F.min(line).alias("other"))
    longer = meeting.where("at >= 0").groupBy("variant").agg(F.min(line).alias("other"))
    found = (
        meeting.join(replaced, ["variant", "at"])
        .unionByName(meeting.where("at >= 0").join(whole, "variant"))
        .unionByName(meeting.where("at < 0").join(longer, "variant"))
        .where("other.place < place")
        .select("l1", "l2", F.col("other.l1").alias("o1"), F.col("other.l2").alias("o2"))
        .distinct()
    )
    texts = distinct.select("l1", "l2", "content")
    others = texts.toDF("o1", "o2", "other")
    verified = found.join(texts, ["l1", "l2"]).join(others, ["o1", "o2"]).where(F.levenshtein("content", "other", 1) == 1)
    return verified.select("l1", "l2").distinct()


class _Lines:
    """Compared lines of texts: row, line number, content, and hashes."""

    def __init__(self, texts: list[str | None], edit_chars: int = 0):
        self.edit_chars = edit_chars
        self.row, self.line, self.content = [], [], []
        for row, text in enumerate(texts):
            for k, line in enumerate((text or "").split("\n")):
                content = " ".join(line.lower().split())
                if len(content) >= edit_chars or any(map(str.isalnum, content)):
                    self.row.append(row)
                    self.line.append(k)
                    self.content.append(content)
        self.sizes = np.array([len(c) for c in self.content], dtype=np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.values = _values("".join(self.content))
        self.spans = Spans(self.values, GRAM_BASE)

    def halves(self) -> np.ndarray:
        """For each line four keys: its halves, and the halves that it would share with a line longer by one."""
        keys = []
        for more in (0, 1):
            size = self.sizes + more
            tag = mix(size.astype(np.uint64))
            keys.append(self.spans.hashes(self.starts, self.starts + size // 2) + tag)
            keys.append(self.spans.hashes(self.ends - (size - size // 2), self.ends) - tag)
        return np.stack(keys, axis=1)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys that a line shares with all equal and near ones, and the line of each: halves, or a short line whole."""
        short = self.sizes < self.edit_chars
        long = np.flatnonzero(~short)
        whole = self.spans.hashes(self.starts[short], self.ends[short])
        return np.concatenate([self.halves()[long].ravel(), whole]), np.concatenate([np.repeat(long, 4), np.flatnonzero(short)])


def _values(text: str) -> np.ndarray:
    return mix(code_points(text).astype(np.uint64) + np.uint64(0x2545F4914F6CDD1D))


def _keys_of_lines(batches: Iterator[pa.RecordBatch], edit_chars: int) -> Iterator[np.ndarray]:
    for batch in slices(batches, size=FINE_SLICE_BYTES):
        yield _Lines(batch.column("text").to_pylist(), edit_chars).keys()[0]


def _open_lines(batches: Iterator[pa.RecordBatch], edit_chars: int, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lines whose keys may occur elsewhere; a megabyte of text or more gives the content of equal lines once."""
    told, size = np.zeros(0, dtype=np.int64), 0
    for batch in slices(batches, size=FINE_SLICE_BYTES):
        if size >= SLICE_BYTES:
            told, size = told[:0], 0
        size += batch.column("text").nbytes
        lines = _Lines(batch.column("text").to_pylist(), edit_chars)
        if not len(lines.sizes):
            continue
        keys, owner = lines.keys()
        at = np.unique(owner[maybe_repeated(keys, bits, CELLS)])
        l1 = lines.spans.hashes(lines.starts[at], lines.ends[at]).view(np.int64)
        l2 = Spans(lines.values, _SECOND_BASE).hashes(lines.starts[at], lines.ends[at]).view(np.int64)
        content = np.full(len(at), None, dtype=object)
        new, first = np.unique(l1, return_index=True)
        for k in first[~np.isin(new, told)]:
            content[k] = lines.content[at[k]]
        told = np.union1d(told, new)
        row = np.array(lines.row, dtype=np.int64)[at]
        yield pa.record_batch(
            [
                l1,
                l2,
                batch.column("doc_id").take(pa.array(row)),
                batch.column("_key").take(pa.array(row)),
                np.array(lines.line, dtype=np.int32)[at],
                pa.array(content, pa.string()),
            ],
            ["l1", "l2", "doc_id", "key", "line", "content"],
        )


def _halves_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "content", FINE_SLICE_BYTES):
        keys = _Lines(batch.column("content").to_pylist()).halves().view(np.int64)
        l1, l2 = (np.repeat(batch.column(c).to_numpy(), 4) for c in ("l1", "l2"))
        yield pa.record_batch([keys.ravel(), l1, l2], ["half", "l1", "l2"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line whole (at -1) and with the character at each place deleted."""
    for batch in slices(batches, "content", FINE_SLICE_BYTES):
        lines = _Lines(batch.column("content").to_pylist())
        owner = np.repeat(np.arange(len(lines.sizes)), lines.sizes)
        at = np.arange(len(owner))
        starts, ends = lines.starts[owner], lines.ends[owner]
        whole = lines.spans.raw(lines.starts, lines.ends)
        # The part after the deleted character moves one place to the front.
        behind = lines.spans.raw(at + 1, ends)
        left = lines.spans.raw(starts, at)
        deleted = left + behind * _power(at - starts)
        variant = mix(np.concatenate([whole, deleted])).view(np.int64)
        place = np.concatenate([np.full(len(whole), -1), at - starts]).astype(np.int32)
        owner = np.concatenate([np.arange(len(whole)), owner])
        l1, l2 = (batch.column(c).to_numpy()[owner] for c in ("l1", "l2"))
        yield pa.record_batch([variant, place, l1, l2], ["variant", "at", "l1", "l2"])


def _power(exponents: np.ndarray) -> np.ndarray:
    return powers(GRAM_BASE, int(exponents.max(initial=0)) + 1)[exponents]
