"""Nearest vectors by inner product, found with a permutation index.

1. PIVOTS sampled vectors are the pivots. Every vector is represented by the order in which it sees them, nearest first.
2. Vectors are dealt into shards of bounded size. In a shard each pivot has an inverted file: the place that the pivot
   takes in every vector's order. Vectors are indexed without exception.
3. A query opens the files of its own nearest OPENED pivots and adds up, for each vector of the shard, how far the places
   lie apart (the footrule distance). The vectors with the smallest sums are compared in double precision.
4. The best of all shards are merged.

The inner product is no distance. So each vector gets one more component that gives all of them the same length, and the
query a zero there: then the nearest direction has the largest product. Queries come in blocks, and a task joins one block
with one shard, whatever the number of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.components import checkpointed

PIVOTS = 256
OPENED = 64
SHARE, AT_LEAST = 0.08, 200
SHARD_VALUES = 1 << 19
QUERY_VALUES = 1 << 17
_FILES_AT_ONCE = 2048


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest of `vectors` for each of `queries`, by largest inner product, ties to the smaller vec_id.

    Both tables have vec_id and embedding; other columns are not read. Returns query_id, rank (from 1), vec_id and score,
    the product of the original vectors. A row never finds its own vec_id. Rows without a vec_id, and vectors that are
    null, empty, zero or hold null or non-finite components, take no part; nor do vectors find those of another length.
    Of rows that share a vec_id, the one with the smallest vector counts. The index is approximate: a shard of S
    vectors compares AT_LEAST + SHARE * S of them exactly, and all that tie with the last of these.
    """
    known = _usable(vectors)
    e1, e2 = F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    # Of equal vectors only the first k + 1 can be among anyone's k nearest others.
    copy = F.row_number().over(Window.partitionBy("size", "e1", "e2").orderBy("vec_id"))
    known = known.withColumns({"e1": e1, "e2": e2}).withColumn("copy", copy).where(F.col("copy") <= k + 1)
    known = checkpointed(known.select("vec_id", "embedding", "size", "copy"))
    asked = checkpointed(_usable(queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = known.groupBy("size").agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest"))
    lengths = lengths.join(asked.groupBy("size").agg(F.count("*").alias("n_queries")), "size")
    tiles = lengths.select(
        "size",
        F.ceil(F.col("n") * F.col("size") / SHARD_VALUES).cast("int").alias("shards"),
        F.ceil(F.col("n_queries") * F.col("size") / QUERY_VALUES).cast("int").alias("blocks"),
    )
    spread = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id"))
    sampled = known.where("copy = 1").withColumn("spread", spread).where(F.col("spread") <= PIVOTS)
    pivots = _pivots(sampled.toLocalIterator(), {row["size"]: row["longest"] for row in lengths.toLocalIterator()})
    shared = known.sparkSession.sparkContext.broadcast(pivots)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own shard or block, once for every part of the other side."""
        rows = rows.join(F.broadcast(tiles), "size").withColumn(own[:-1], F.pmod(F.xxhash64("vec_id"), own).cast("int"))
        parts = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        return rows.select("vec_id", "embedding", "size", F.lit(own == "blocks").alias("asks"), own[:-1], parts)

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    tasks = dealt(known, "shards", "blocks").unionByName(dealt(asked, "blocks", "shards")).groupBy("size", "shard", "block")
    columns = f"query_id {id_type}, vec_id {id_type}, score double"
    found = tasks.applyInArrow(lambda rows: _nearest_in_shard(rows, shared.value, k), columns)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all `embeddings` for every row whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and size of the rows that take part, one for each vec_id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))


def _pivots(sampled: Iterator, longest: dict[int, float]) -> dict[int, tuple[np.ndarray, float]]:
    """The pivots of each vector length, and the length that all vectors get."""
    rows: dict[int, list] = {size: [] for size in longest}
    for row in sampled:
        if row["size"] in rows:
            rows[row["size"]].append(row["embedding"])
    return {size: (_lengthened(np.array(rows[size], dtype=np.float64), most), most) for size, most in longest.items()}


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component that brings each to this length."""
    missing = np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
    return np.concatenate([vectors, np.sqrt(missing)[:, None]], axis=1)


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["embedding"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def inverted_files(vectors: np.ndarray, pivots: np.ndarray, length: float) -> np.ndarray:
    """For each pivot, its place in every vector's order of pivots, nearest first (pivots x vectors)."""
    files = np.empty((len(pivots), len(vectors)), dtype=np.int16)
    places = np.arange(len(pivots), dtype=np.int16)[:, None]
    for at in range(0, len(vectors), _FILES_AT_ONCE):
        part = files[:, at : at + _FILES_AT_ONCE]
        order = np.argsort(-(pivots @ _lengthened(vectors[at : at + _FILES_AT_ONCE], length).T), axis=0, kind="stable")
        np.put_along_axis(part, order, np.broadcast_to(places, order.shape), axis=0)
    return files


def _nearest_in_shard(rows: pa.Table, pivots: dict[int, tuple[np.ndarray, float]], k: int) -> pa.Table:
    """The k nearest vectors of one shard for each query (`asks`) of one block."""
    shard, block = rows.filter(pc.invert(rows["asks"])), rows.filter(rows["asks"])
    queries, found, scores = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
    if len(shard) and len(block):
        vectors, asked = _matrix(shard), _matrix(block)
        corners, length = pivots[vectors.shape[1]]
        files = inverted_files(vectors, corners, length)
        nearest = np.argsort(-(asked @ corners[:, :-1].T), axis=1, kind="stable")[:, :OPENED]
        places = np.arange(nearest.shape[1], dtype=np.int16)[:, None]
        ids, own = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        compared = min(len(vectors), AT_LEAST + int(SHARE * len(vectors)))
        for i in range(len(asked)):
            footrule = np.abs(files[nearest[i]] - places).sum(axis=0, dtype=np.int32)
            close = np.flatnonzero(footrule <= np.partition(footrule, compared - 1)[compared - 1])
            close = close[ids[close] != own[i]]
            products = (vectors[close] * asked[i]).sum(axis=1)
            best = np.lexsort((ids[close], -products))[:k]
            queries.append(np.full(len(best), i))
            found.append(close[best])
            scores.append(products[best])
    sides = [side["vec_id"].take(pa.array(np.concatenate(at))) for side, at in ((block, queries), (shard, found))]
    return pa.table({"query_id": sides[0], "vec_id": sides[1], "score": np.concatenate(scores)})
