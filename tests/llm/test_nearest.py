"""Exact search by inner product over blocks of vectors."""

from __future__ import annotations

import numpy as np

from shelfwise.llm import nearest


def _families(seed: int, families: int = 12, members: int = 150, size: int = 16) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(families, size))
    x = np.repeat(centres, members, axis=0) + rng.normal(size=(families * members, size)) * 0.05
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_far_blocks_never_meet_and_results_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 50)
    monkeypatch.setattr(nearest, "QUERIES", 3)
    monkeypatch.setattr(nearest, "SAMPLE", 600)
    x = _families(3)
    x[1000:1040] = x[1000]                              # equal vectors tie
    x[7] *= 40                                          # a long vector is near to many by inner product
    x[1200:1210] = 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")

    pairs = nearest.paired_blocks(table, 20, 5, 1024.0).select("ids", "q_ids").cache()
    met, blocks, asked = pairs.count(), pairs.select("ids").distinct().count(), pairs.select("q_ids").distinct().count()
    assert met < blocks * asked / 2

    whole = np.floor(1024 * x).astype(np.int64)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.top_inner_products(table, every=20, k=5).collect()}
    want = {}
    for q in range(0, len(x), 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, n): (i, scores[i]) for n, i in enumerate(order, 1)}
    assert got == want


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [1.0, 2.0]), (3, None)],
                                  "vec_id long, embedding array<double>")
    got = nearest.top_inner_products(table, every=2, k=10, scale=2.0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2, 20), (0, 2, 1, -6), (2, 1, 0, 20), (2, 2, 1, -6)]
    assert nearest.top_inner_products(table.where("vec_id = 3"), every=1).count() == 0


def test_least_scores_leave_the_query_out():
    x = np.array([[3.0, 0.0], [0.0, 2.0]])
    sample_ids, sample = np.array([1, 5, 6]), np.array([[9.0, 9.0], [1.0, 1.0], [2.0, 4.0]])
    assert nearest.least_scores(np.array([1, 2]), x, sample_ids, sample, 2).tolist() == [3.0, 8.0]
    assert nearest.least_scores(np.array([1, 2]), x, sample_ids, sample, 4).tolist() == [-np.inf, -np.inf]
