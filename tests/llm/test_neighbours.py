"""Nearest neighbours against exact search."""

from __future__ import annotations

import numpy as np

from martkit.llm import neighbours
from martkit.llm.neighbours import nearest_neighbours


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32)).astype(np.float32)
    points[100:160] = points[0]  # equal vectors: ties go to the smaller id
    df = spark.createDataFrame([(k, v.tolist(), "clash") for k, v in enumerate(points)], "vec_id long, embedding array<float>, score string")
    found: dict[int, list] = {}
    for r in nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits, exact = 0, points.astype(np.float64)
    assert len(found) == 60
    for q, rows in found.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(len(far)), far))[:10]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 11)) and all(far[v] == s for _, v, s in rows)
        hits += len(set(best) & {v for _, v, _ in rows})
    assert hits >= 0.9 * 600
    assert [v for _, v, _ in found[0]] == list(range(100, 110))


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (2, [0.0, 1.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(1, 1, 2), (2, 1, 1)]
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
