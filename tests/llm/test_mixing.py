"""Source mixing: weights, budgets and whole passes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from martkit.llm.mixing import mix_sources, source_weights


def corpus(spark):
    """Made-up sources of 800, 80 and 40 documents, one of them without a name."""
    df = spark.range(920).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 800, "large").when(F.col("id") < 880, "small").alias("source"),
        F.expr("repeat('word ', 9)").alias("text"),
        F.lit("clash").alias("weight"),
    )
    return df


def test_repetition_limit(spark):
    rows = mix_sources(corpus(spark), max_repeats=3.0).select("row.doc_id", "source", "weight", "pass_no", "place").collect()
    drawn = Counter(r.source for r in rows)
    assert drawn["large"] == 800 and 118 <= drawn[None] <= 120
    assert 80 < drawn["small"] < 240
    weight = {r.source: r.weight for r in rows}
    assert math.isclose(sum(weight.values()), 1, rel_tol=1e-9)
    for source, n in drawn.items():
        assert abs(n / len(rows) - weight[source]) < 0.01
    passes = defaultdict(set)
    for r in rows:
        assert r.doc_id not in passes[r.source, r.pass_no] and 0 <= r.place <= 1
        passes[r.source, r.pass_no].add(r.doc_id)
    assert len(passes[None, 0]) == len(passes[None, 1]) == 40
    # any stretch of the mixture holds the sources by weight
    early = Counter(r.source for r in rows if r.place < 0.5)
    assert abs(early["small"] / sum(early.values()) - weight["small"]) < 0.05


def test_budget_and_entropy(spark):
    rows = mix_sources(corpus(spark), target_entropy=1.5, budget=2000).select("source", "weight").collect()
    weight = {r.source: r.weight for r in rows}
    assert abs(-sum(w * math.log2(w) for w in weight.values()) - 1.5) < 1e-3
    for source, n in Counter(r.source for r in rows).items():
        assert 0 <= weight[source] * 200 - n < 1.01


def test_exponent_of_unreachable_targets(spark):
    totals = spark.createDataFrame([("a", 100), ("b", 1)], "source string, tokens long")
    alike = {r.source: r.weight for r in source_weights(totals, max_repeats=1000.0).collect()}
    assert abs(alike["a"] - 0.5) < 1e-5
    as_is = {r.source: r.weight for r in source_weights(totals, target_entropy=0.0).collect()}
    assert abs(as_is["b"] - 1 / 101) < 1e-5


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", "s"), (1, "", "s"), (2, "long " * 200_000, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_sources(df, max_repeats=1.0)
    assert sorted(r[0] or 0 for r in drawn.select("row.doc_id").collect()) == [0, 1, 1, 2]
    assert mix_sources(df.limit(0)).count() == 0
