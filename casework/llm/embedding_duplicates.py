"""Near-duplicate embedding vectors by quantised tile products.

Vectors of one label are dealt into tiles and every pair of tiles is one task's work. A task quantises its vectors to
int8 and multiplies the tiles; the integers are exact in the floating-point product. The length of a vector's
quantisation error is known, so each product has a rigorous bound on how far the cosine can lie from it. Only pairs
that may reach the threshold are computed again in double precision. A task returns link counts and a spanning
forest, never the pairs. Equal vectors are one vector with a count until the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.components import checkpointed, components

TILE = 1024
_RECOMPUTED = 1 << 15


def linked_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least `threshold`.

    `vectors` has vec_id, embedding and label; other columns are not read. Returns one row per input row: vec_id,
    `n_links` (other vectors linked directly), `component_id` (smallest vec_id reachable, itself included) and
    `kept` (vec_id is that id). Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing; nor do vectors of different length. A repeated row is another vector.
    """
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding").withColumns(
        {
            "usable": F.coalesce(usable, F.lit(False)),
            "e1": F.xxhash64("embedding"),
            "e2": F.xxhash64(F.lit(1), "embedding"),
            "size": F.size("embedding"),
        }
    )
    same = ["label", "size", "e1", "e2"]
    distinct = (
        rows.where("usable")
        .groupBy(same)
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    distinct = checkpointed(distinct)
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("e1"), "tiles").cast("int"))
    pairs = dealt.select(
        "label", "size", "rep", "copies", "embedding", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    ).withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    linked = checkpointed(
        pairs.groupBy("label", "size", "low", "high").applyInArrow(
            lambda table: _tile_links(table, threshold), f"rep {id_type}, links long, root {id_type}"
        )
    )
    counts = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = (
        distinct.select(*same, "rep", "copies")
        .join(counts, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    lone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = rows.where("usable").join(known, same).select("vec_id", "n_links", "component_id")
    return found.unionByName(lone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of `embeddings` at a cosine of 0.98 within each label."""
    return linked_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), threshold=0.98)


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values of unit vectors, their scale, and the length of what quantisation lost."""
    scale = np.abs(units).max(axis=1) / 127
    values = np.rint(units / scale[:, None]).astype(np.int8)
    return values, scale, np.linalg.norm(units - values * scale[:, None], axis=1)


def candidate_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two arrays of unit vectors whose product may reach the threshold; misses none."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    exact = np.float32 if a.shape[1] * 127**2 < 2**24 else np.float64
    product = (qa.astype(exact) @ qb.astype(exact).T) * sa[:, None] * sb
    return np.nonzero(product + ea[:, None] * (1 + eb) + eb >= threshold - 1e-9)


def _tile_links(table: pa.Table, threshold: float) -> pa.Table:
    """Link counts and a spanning forest of the links between two tiles, or within one."""
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
    lengths = np.linalg.norm(vectors, axis=1)
    copies, tile = table["copies"].to_numpy(), table["tile"].to_numpy()
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    units = vectors / lengths[:, None]
    i, j = candidate_pairs(units[left], units[right], threshold)
    i, j = left[i], right[j]
    if low == high:
        i, j = i[i < j], j[i < j]
    real = np.zeros(len(i), dtype=bool)
    for k in range(0, len(i), _RECOMPUTED):
        a, b = i[k : k + _RECOMPUTED], j[k : k + _RECOMPUTED]
        real[k : k + _RECOMPUTED] = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (lengths[a] * lengths[b]) >= threshold
    i, j = i[real], j[real]
    links = np.bincount(i, copies[j], len(table)) + np.bincount(j, copies[i], len(table))
    root = np.arange(len(table))
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, i, root[j])
        np.minimum.at(lowest, j, root[i])
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    some = np.flatnonzero(links)
    ids = table["rep"].combine_chunks()
    return pa.table({"rep": ids.take(some), "links": links[some].astype(np.int64), "root": ids.take(root[some])})
