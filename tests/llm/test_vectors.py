"""Vector operators against full comparisons."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from leadlens.llm.near_vectors import near_vectors, shard_links
from leadlens.llm.vector_search import largest_products

SCHEMA = "vec_id long, embedding array<float>, label int"
ODD = [
    (900, None, 1),
    (901, [], 1),
    (902, [0.0] * 16, 1),
    (903, [None] + [1.0] * 15, 1),
    (904, [float("nan")] * 16, 1),
    (905, [1.0] * 16, None),
    (906, [1.0, 2.0], 1),
]


def _vectors():
    draw = np.random.default_rng(2)
    centre, rows = draw.normal(size=(6, 16)), []
    for k in range(300):
        x = centre[k % 6] + draw.normal(size=16) * (0.1 if k % 5 else 2.0)
        rows.append((k, [float(v) for v in x.astype(np.float32)], k % 2))
    rows += [(300 + k, rows[7][1], 1) for k in range(5)]
    return rows


def test_links_equal_a_comparison_of_all_pairs(spark):
    rows = _vectors()
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    assert {k: found[k] for k in range(len(rows))} == {k: (int(linked[k].sum()), int(group[k])) for k in range(len(rows))}
    assert all(found[r[0]] == (0, r[0]) for r in ODD)
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_are_linked_beside_a_large_group():
    draw = np.random.default_rng(4)
    group = draw.normal(size=32) + 0.1 * draw.normal(size=(1365, 32))
    first = draw.normal(size=(1365, 32))
    x = np.concatenate([group, first, first + 0.1 * draw.normal(size=first.shape)])
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = {(int(p), int(q)) for a, b in shard_links(x, x, 0.93) for p, q in zip(a, b, strict=True) if 1365 <= p < 2730}
    near = np.einsum("ij,ij->i", x[1365:2730], x[2730:]) >= 0.93
    assert near.sum() > 1300 and all((k, k + 1365) in found for k in np.flatnonzero(near) + 1365)


def test_search_equals_all_products(spark):
    rows = _vectors()
    whole = np.floor(np.array([r[1] for r in rows], np.float64) * 1024).astype(int)
    frame = spark.createDataFrame(rows + ODD, SCHEMA)
    found = largest_products(frame, F.col("vec_id") % 10 == 0, k=7).collect()
    expected = []
    for query in range(0, len(rows), 10):
        scores = whole @ whole[query]
        best = sorted((-int(s), k) for k, s in enumerate(scores) if k != query)[:7]
        expected += [(query, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert largest_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
