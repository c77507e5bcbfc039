"""Stages of the corpus pipeline on documents with columns of their own."""

from __future__ import annotations

import corpus_pipeline


def test_mixture_of_documents_that_have_a_place(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "a", k % 3) for k in range(20)], "doc_id long, text string, source string, Place int")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "Place", "place_"]
    assert {(r.doc_id, r.Place) for r in mixed.collect()} == {(k, k % 3) for k in range(20)}


def test_documents_that_hold_a_benchmark_item_go(spark, tmp_path):
    question = "Which river flows past the old mill and on to the northern harbour town?"
    items = [(1, f"{question} It is the Lorne."), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = f"Copied from a quiz. {question.upper()} it is the lorne, of course."
    rows = [(1, leaked, 1), (1, leaked, 2), (1, "the same id with a text of its own", 3), (None, leaked, 4), (2, None, 5), (2, None, 5), (3, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.item_id for r in kept.collect()) == [3, 5, 5, 6]
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path)).count() == 0
