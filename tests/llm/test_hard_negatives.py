"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np

from martkit.llm import hard_negatives as mining


def brute_force(rows, asked):
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(np.float64)).astype(np.int64), label) for i, v, label in rows}
    want = []
    for a in asked:
        vector, label = whole[a]
        scores = sorted((-int(v @ vector), i) for i, (v, _) in whole.items() if i != a)
        for p, positive in [x for x in scores if whole[x[1]][1] == label][:5]:
            inside = [(-n, i) for n, i in scores if whole[i][1] != label and 30 * -p <= 100 * -n <= 90 * -p]
            want += [(a, positive, k, i, -p, n) for k, (n, i) in enumerate(inside[:10], 1)]
    return sorted(want)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "CHUNK_ROWS", 300)
    rng = np.random.default_rng(3)
    for size in (7, 64, 100):
        points = rng.normal(size=(900, size)).astype(np.float32) / np.sqrt(size)
        points[50:90] = points[0]  # equal vectors: ties go to the smaller id
        points[200:210] = 0
        rows = [(k, v.tolist(), int(rng.integers(0, 4)) if k else 1) for k, v in enumerate(points)]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
        got = sorted(tuple(r) for r in mining.hard_negatives(df, df.where("vec_id % 30 = 0")).collect())
        assert got == brute_force(rows, range(0, 900, 30))


def test_intervals_hold_every_score():
    rng = np.random.default_rng(4)
    rows = np.concatenate([rng.integers(-300, 300, (500, 70)), np.zeros((1, 70)), np.full((1, 70), 10**6)]).astype(np.int64)
    low, high = mining.intervals(rows[:40], *mining.encode(rows))
    scores = rows[:40] @ rows.T
    assert (low <= scores).all() and (scores <= high).all()
    # the codes tell more than the lengths of the vectors do
    lengths = np.linalg.norm(rows, axis=1)
    assert np.median((high - low) / (2 * np.outer(lengths[:40], lengths) + 1)) < 0.2


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.5, 0.0], 1), (3, [0.5, 0.0], 1), (3, [0.4, 0.0], 1), (4, None, 1), (5, [nan, 1.0], 1)]
    rows += [(6, [None, 1.0], 1), (7, [0.6, 0.0], None), (None, [0.6, 0.0], 1), (8, [1.0], 1), (9, [], 1), (1, [1.0, 0.0], 0)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    found = mining.hard_negatives(df, df.where("vec_id = 1"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 65536, 32768)]
    assert mining.hard_negatives(df.limit(0), df.limit(0)).count() == 0
    assert mining.hard_negatives(df, df.limit(0)).count() == 0
