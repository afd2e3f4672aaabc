"""Links between embedding vectors against all pairs in double precision. The vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from casework.llm.embedding_duplicates import candidate_pairs, linked_vectors


def test_links_equal_all_pairs(spark):
    chosen = np.random.default_rng(3)
    centres = chosen.normal(size=(12, 16))
    vectors = [centres[k % 12] + chosen.normal(size=16) * 0.12 for k in range(150)] + [centres[0]] * 5
    rows = [(k, np.float32(v).tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None, *[1.0] * 15], 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([min(group[k], *group[linked[k]]) if linked[k].any() else group[k] for k in range(len(rows))])
    expected = {k: (int(linked[k].sum()), int(group[k])) for k in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table).collect()} == expected
    assert linked.any()


def test_quantised_products_miss_no_pair():
    chosen = np.random.default_rng(5)
    a = chosen.normal(size=(200, 32))
    b = a + chosen.normal(size=a.shape) * 0.2
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found = set(zip(*candidate_pairs(a, b, 0.98), strict=True))
    assert found >= set(zip(*np.nonzero(a @ b.T >= 0.98), strict=True))
