"""Nearest vectors against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from casework.llm import nearest_vectors as nv


def exact(vectors, queries, k):
    """{query: its k nearest other ids with their products}, by comparing all."""
    ids, matrix = list(vectors), np.array(list(vectors.values()), dtype=np.float64)
    out = {}
    for q in queries:
        products = matrix @ np.array(vectors[q], dtype=np.float64)
        out[q] = sorted((-p, i) for p, i in zip(products, ids, strict=True) if i != q)[:k]
    return out


@pytest.mark.parametrize("spread", [0.0, 0.3])
def test_recall_and_scores(spark, monkeypatch, spread):
    """Vectors without any structure, the hardest case, in many shards and blocks; with and without different lengths."""
    monkeypatch.setattr(nv, "SHARD_VALUES", 1 << 16)
    monkeypatch.setattr(nv, "QUERY_VALUES", 1 << 11)
    rng = np.random.default_rng(5)
    matrix = (rng.normal(size=(6000, 32)) * rng.lognormal(0, spread, 6000)[:, None]).astype(np.float32)
    vectors = {i: row.tolist() for i, row in enumerate(matrix)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    found = nv.nearest_vectors(table, table.where("vec_id % 60 = 0"), k=20).toPandas()
    want = exact(vectors, range(0, 6000, 60), 20)
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        pairs = list(zip(-rows["score"], rows["vec_id"], strict=True))
        assert pairs == sorted(pairs) and query not in set(rows["vec_id"]) and list(rows["rank"]) == list(range(1, 21))
        assert np.allclose(rows["score"], [np.dot(matrix[i].astype(float), matrix[query].astype(float)) for i in rows["vec_id"]])
        hits += len({i for _, i in want[query]} & set(rows["vec_id"]))
    assert hits / 2000 >= 0.95


def test_odd_vectors_ties_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 2.0]) for i in range(100, 160)]
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (None, [5.0, 5.0]), (7, [1.0, 2.0, 3.0])]
    rows = [*odd, *same, *same, (200, [3.0, 1.0]), (201, [-1.0, -1.0])]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "vec_id bigint, embedding array<double>, size int, copy int")
    found = nv.nearest_vectors(table, table, k=5).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    usable = {i: v for i, v in [*same, (200, [3.0, 1.0]), (201, [-1.0, -1.0])]}
    assert got == {q: [(i, -p) for p, i in best] for q, best in exact(usable, usable, 5).items()}


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nv.nearest_vectors(table, table).collect() == []
