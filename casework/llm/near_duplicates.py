"""Near-duplicate documents by similarity of their word shingles.

1. Each text becomes the set of its distinct `shingle`-word sequences. Documents with equal sets form a class,
   and one set stands for all of them from here on.
2. A fast similarity sketch has BAND values for each band. In each round every shingle is thrown into one random bin and
   a bin keeps its smallest value of the first round that reached it; late rounds throw all shingles into one bin
   each, so no coordinate stays empty even for a single shingle. Two sets agree in a coordinate with a
   probability equal to their similarity.
3. Classes that agree in a whole band of BAND coordinates are candidates. There are as many bands as it takes for a
   pair at the similarity asked for to miss them all with a probability of at most MISSED: 24 at 0.85, 36 at 0.8.
4. Shingles that no other candidate has can't be shared. Counting them (in a count-min sketch, which never takes
   a shared shingle for an unshared one) bounds the similarity of any pair from above. Most members of a large
   group of loosely similar texts are settled by this bound alone.
5. The other candidates are confirmed on their full sets. In each bucket the members are first compared with one
   pivot; only members that are then still in different groups are compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from casework.llm.components import checkpointed, components, gathered
from casework.llm.sketch import maybe_repeated, repeated_bits
from casework.llm.words import FINE_SLICE_BYTES, GRAM_BASE, Words, mix, slices, spans_hash

BAND = 5
MISSED = 8e-7
CELLS = 1 << 25
BLOCK = 256
_ROW_BITS = 12


def near_duplicate_groups(
    docs: DataFrame, percent: int = 85, shingle: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of documents linked by 100 * shared shingles >= percent * all shingles of the two.

    Returns one row per input row: the id, `n_shingles`, `component_id` (smallest id reachable over links, itself
    included) and `kept` (whether the row's id is that id). Words are compared without regard to A-Z case. A text
    with fewer words than a shingle is one shingle; null, empty and blank texts have none and link with nothing.
    Rows that share an id are one document. A null id gets a null component unless its text links it, and is
    not kept. Extra columns are not read.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = named.schema["id"].dataType
    bands = band_count(percent)
    sketch_schema = StructType(
        [
            StructField("id", id_type),
            StructField("n", IntegerType()),
            StructField("k1", LongType()),
            StructField("k2", LongType()),
            StructField("bands", ArrayType(LongType())),
        ]
    )
    sketched = checkpointed(named.mapInArrow(lambda batches: _sketches(batches, shingle, bands), sketch_schema))
    classes = sketched.where("n > 0").groupBy("k1", "k2").agg(F.min("id").alias("rep"))
    standing = sketched.join(classes.select(F.col("rep").alias("id"), "k1", "k2"), ["id", "k1", "k2"])
    buckets = standing.select(F.col("id").alias("rep"), "n", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low <> high")
    members = gathered(buckets.join(shared.select("bucket"), "bucket"))
    set_schema = StructType([StructField("rep", id_type), StructField("shingles", ArrayType(LongType()))])
    sets = checkpointed(
        named.join(members.select(F.col("rep").alias("id")).distinct(), "id")
        .dropDuplicates(["id"])
        .mapInArrow(lambda batches: _sets(batches, shingle), set_schema)
    )
    members = _reachable(members, sets, percent)
    groups = _grouped(members, sets, standing.select(F.col("id").alias("rep"), "bands"), percent)

    same_set = sketched.join(classes, ["k1", "k2"], "left").select("id", "n", F.coalesce("rep", "id").alias("rep"))
    return (
        same_set.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").cast("long").alias("n_shingles"),
            F.coalesce("component", "rep").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))
    )


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` at a similarity of 0.85 on five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), percent=85, shingle=5)


def _reachable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members with `common`, the number of their shingles that others may have, if that can reach the similarity."""
    bits = repeated_bits(sets.select("shingles"), _set_values, CELLS)
    shared = sets.sparkSession.sparkContext.broadcast(bits)
    schema = StructType([sets.schema["rep"], StructField("common", IntegerType())])
    common = sets.mapInArrow(lambda batches: _common(batches, shared.value), schema)
    reachable = gathered(members.join(common, "rep").where(F.col("common") * 100 >= F.col("n") * percent))
    shared.destroy()
    return reachable


def _grouped(members: DataFrame, sets: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) of the links among members of the same bucket."""
    links = members.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    tested, groups = links, links.toDF("node", "component")
    for with_pivot in (True, False):
        grouped = members.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
            "bucket", "rep", "n", "common", F.coalesce("component", "rep").alias("component")
        )
        mixed = (
            grouped.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low <> high")
            .select("bucket")
        )
        open_members = grouped.join(mixed, "bucket")
        if not with_pivot:
            open_members = open_members.join(bands.dropDuplicates(["rep"]), "rep")
        other = open_members
        if with_pivot:
            first = F.min(F.struct("rep", "n", "common", "component"))
            other = other.groupBy("bucket").agg(first.alias("pivot")).select("bucket", "pivot.*")
        # Members that share several bands meet in the first of them only.
        earlier = F.array_position("bands", F.col("bucket")).cast("int") - 1
        met = F.lit(False) if with_pivot else F.arrays_overlap(F.slice("bands", 1, earlier), F.slice("bands_b", 1, earlier))
        other = other.select(
            *([] if with_pivot else [F.col("bands").alias("bands_b")]),
            "bucket",
            F.col("rep").alias("b"),
            F.col("n").alias("n_b"),
            F.col("common").alias("common_b"),
            F.col("component").alias("component_b"),
        )
        most = F.least("common", "common_b")
        pairs = (
            open_members.join(other, "bucket")
            .where("component <> component_b" if with_pivot else "rep > b and component <> component_b")
            .where(~met)
            .where(most * 100 >= (F.col("n") + F.col("n_b") - most) * percent)
            .select(F.greatest("rep", "b").alias("a"), F.least("rep", "b").alias("b"))
            .distinct()
            .join(tested, ["a", "b"], "left_anti")
        )
        pairs = gathered(pairs)
        if pairs.isEmpty():
            continue
        confirmed = _confirmed(pairs, sets, percent)
        tested = tested.unionByName(pairs)
        links = gathered(links.unionByName(confirmed))
        groups = components(links)
    return groups


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity.

    Documents are dealt into blocks of about BLOCK. The pairs between two blocks are compared together, so a set travels once
    for each block that it has partners in, not once for each partner.
    """
    blocks = sets.count() // BLOCK + 1
    dealt = pairs.withColumns({f"block_{side}": F.pmod(F.xxhash64(side), F.lit(blocks)).cast("int") for side in "ab"})
    ends = [dealt.select("block_a", "block_b", F.col(side).alias("rep")) for side in "ab"]
    needed = ends[0].unionByName(ends[1]).distinct().join(sets, "rep")
    needed = needed.select("block_a", "block_b", F.col("rep").alias("a"), F.lit(None).cast(pairs.schema["b"].dataType).alias("b"), "shingles")
    both = needed.unionByName(dealt.withColumn("shingles", F.lit(None).cast("array<bigint>")))
    return both.groupBy("block_a", "block_b").applyInArrow(
        lambda rows: _similar_pairs(rows, percent), StructType([pairs.schema["a"], pairs.schema["b"]])
    )


def _similar_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """Of the rows with both ends, those whose sets (in the rows with one end) reach the similarity."""
    paired = rows["b"].is_valid()
    held, pairs = rows.filter(pc.invert(paired)), rows.filter(paired).select(["a", "b"])
    values = held["shingles"].combine_chunks()
    ends = np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False))
    sets = dict(zip(held["a"].to_pylist(), np.split(values.flatten().to_numpy(), ends[:-1]), strict=True))
    similar = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        similar.append(shared * 100 >= (len(sets[a]) + len(sets[b]) - shared) * percent)
    return pairs.filter(pa.array(similar, pa.bool_()))


def _shingled(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple]:
    """Slices with the distinct shingles of each row in order, and where each row's begin."""
    for wide in slices(batches, size=FINE_SLICE_BYTES):
        for at in range(0, wide.num_rows, 1 << _ROW_BITS):
            batch = wide.slice(at, 1 << _ROW_BITS)
            words = Words(batch.column("text"), lower=True)
            hashes = words.hashes()
            row = words.rows()
            ends = np.minimum(np.arange(len(hashes)) + shingle, words.first[row + 1])
            starts = np.flatnonzero((ends - np.arange(len(hashes)) == shingle) | (np.arange(len(hashes)) == words.first[row]))
            values = spans_hash(hashes, starts, ends[starts], GRAM_BASE) >> np.uint64(_ROW_BITS)
            keyed = np.sort((row[starts].astype(np.uint64) << np.uint64(64 - _ROW_BITS)) | values)
            keyed = keyed[np.diff(keyed, prepend=~keyed[:1]) != 0]
            row = (keyed >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield batch, row, keyed & np.uint64((1 << (64 - _ROW_BITS)) - 1), first


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch, _, values, first in _shingled(batches, shingle):
        lists = pa.ListArray.from_arrays(first.astype(np.int32), values.view(np.int64))
        yield pa.record_batch([batch.column("id"), lists], ["rep", "shingles"])


def _set_values(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("shingles").flatten().to_numpy().view(np.uint64)


def _common(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False)
        shared = maybe_repeated(batch.column("shingles").flatten().to_numpy().view(np.uint64), bits, CELLS)
        total = np.concatenate([[0], np.cumsum(shared)])[np.concatenate([[0], np.cumsum(sizes)])]
        yield pa.record_batch([batch.column("rep"), np.diff(total).astype(np.int32)], ["rep", "common"])


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int, n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch, row, values, first in _shingled(batches, shingle):
        keys = []
        for seed in (11, 12):
            total = np.zeros(len(values) + 1, dtype=np.uint64)
            np.cumsum(mix(values + np.uint64(seed << 56)), out=total[1:])
            keys.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
        bands = band_keys(similarity_sketch(row, values, batch.num_rows, n_bands * BAND))
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * bands.shape[1]
        lists = pa.ListArray.from_arrays(offsets, bands.ravel().view(np.int64))
        yield pa.record_batch(
            [batch.column("id"), np.diff(first).astype(np.int32), *keys, lists], ["id", "n", "k1", "k2", "bands"]
        )


def band_count(percent: int) -> int:
    """Bands that a pair with this similarity misses altogether with a probability of at most MISSED."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** BAND)))


def similarity_sketch(row: np.ndarray, values: np.ndarray, n_rows: int, t: int) -> np.ndarray:
    """Sketch (n_rows x t) of each row's set of values; rows without values stay at the largest value."""
    seeds = mix(np.arange(1, 2 * t + 1, dtype=np.uint64))
    sketch = np.full(n_rows * t, np.iinfo(np.uint64).max, dtype=np.uint64)
    for turn in range(2 * t):
        if not len(row):
            break
        thrown = mix(values + seeds[turn])
        spot = (thrown % np.uint64(t)).astype(np.int64) if turn < t else turn - t
        np.minimum.at(sketch, row * t + spot, (np.uint64(turn) << np.uint64(48)) | (mix(thrown) >> np.uint64(16)))
        empty = (sketch.reshape(n_rows, t) == np.iinfo(np.uint64).max).any(axis=1)
        left = empty[row]
        if not left.all():
            row, values = row[left], values[left]
    return sketch.reshape(n_rows, t)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key for each band of BAND coordinates; equal bands have equal keys."""
    keys = np.zeros((len(sketch), sketch.shape[1] // BAND), dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys + sketch[:, k::BAND])
    return mix(keys + np.arange(keys.shape[1], dtype=np.uint64))
