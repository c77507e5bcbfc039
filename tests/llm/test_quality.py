"""Ordinal quality classifier: accuracy on documents that it was not fitted on."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from martkit.llm import quality
from martkit.llm.quality import fit_ordinal, fit_rows, grade_documents

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ke") for b in ("lan", "mer", "nit", "por", "sul", "tav")]


def made_up_documents(count=1200):
    """Plain prose (grade 2), prose with one rude word (grade 1) and symbol noise (grade 0)."""
    rng = random.Random(1)
    docs = []
    for k in range(count):
        words, grade = rng.choices(WORDS, k=rng.choice([8, 40, 200])), rng.choice([2, 2, 1, 0])
        if grade == 1:
            words[rng.randrange(len(words))] = rng.choice(["nasty", "nastier"])
        if grade == 0:
            words = [w + rng.choice(["***", "$$$"]) for w in words]
        docs.append((k, " ".join(words), grade))
    return docs


def test_held_out_grades(spark):
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string, grade int")
    model = fit_ordinal(df, df.where("doc_id < 800"), 3)
    assert np.all(np.diff(model.thresholds) > 0)
    graded = grade_documents(df.where("doc_id >= 800"), model).collect()
    right = sum((r.row.grade >= 2) == (r.tails[1] >= 0.5) for r in graded)
    assert right >= 0.97 * len(graded) == 0.97 * 400
    means = [np.mean([r.expected_grade for r in graded if r.row.grade == g]) for g in range(3)]
    assert means[0] < means[1] < means[2]


def test_odd_rows(spark):
    docs = [(1, None, "a"), (2, "", "b"), (None, " \n", None), (4, "x" * 500_000, "d"), (4, "x" * 500_000, "d")]
    df = spark.createDataFrame(docs, "doc_id long, text string, tails string")
    model = fit_ordinal(df, spark.createDataFrame([(None, 1), (4, None), (9, 1)], "doc_id long, grade int"), 3)
    rows = {(r.row.doc_id, r.row.tails): r for r in grade_documents(df, model).collect()}
    assert len(rows) == 4
    assert [rows[k].expected_grade for k in ((1, "a"), (2, "b"), (None, None))] == [0, 0, 0]
    assert rows[4, "d"].expected_grade > 0
    assert grade_documents(df.limit(0), model).count() == 0


def test_fit_rows_finds_the_frequencies_without_features():
    grade = np.array([0] * 20 + [1] * 30 + [2] * 50)
    none = np.empty(0, np.int64)
    model = fit_rows(none, none, none.astype(float), grade, 3)
    assert np.allclose(model.tails(np.zeros(1))[0], [0.8, 0.5], atol=0.02)


def test_memory_does_not_follow_the_size_of_a_batch():
    rng = np.random.default_rng(1)
    # made-up texts of 17 MB in one batch
    texts = pa.array([" ".join(map(str, rng.integers(0, 50_000, 300))) for _ in range(10_000)])
    model = quality.OrdinalModel(np.ones(1 << quality.SLOT_BITS, np.float32), np.zeros(2))
    tracemalloc.start()
    try:
        assert len(quality._grades(texts, model)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 90 << 20
    finally:
        tracemalloc.stop()


def test_only_texts_and_grades_pass_through_python(spark, capsys):
    df = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    model = quality.OrdinalModel(np.ones(1 << quality.SLOT_BITS, np.float32), np.zeros(2))
    grade_documents(df, model).where("tails[1] >= 0.5").select("row.*").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython [grades(text#") == 1 and "MapInArrow" not in plan
