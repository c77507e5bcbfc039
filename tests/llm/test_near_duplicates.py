"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import near_duplicates as near_duplicates_module
from martkit.llm.near_duplicates import near_duplicates


def brute_force(docs, size, percent):
    sets = []
    for _, text in docs:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        n = min(size, len(words))
        sets.append({tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set())
    top = list(range(len(docs)))

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                top[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(docs):
        smallest[root(i)] = min(key, smallest.get(root(i), key))
    return sorted((key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(docs))


def made_up_documents():
    """Random texts, copies with a few changed words, chains of copies, and odd rows."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    docs = []
    for _ in range(40):
        text = [rng.choice(words) for _ in range(rng.choice([30, 80, 300]))]
        docs.append(" ".join(text))
        for _ in range(rng.choice([0, 2, 6])):
            for _ in range(rng.choice([0, 1, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
            docs.append(" ".join(text))
    passage = " ".join(rng.choice(words) for _ in range(50))
    docs += [f"{passage} {' '.join(rng.choice(words) for _ in range(20))}" for _ in range(30)]
    docs += [None, "", " \n\t ", "one", "ONE", "one two", "Ünï ünï", "ünï ünï", "x" * 700_000, "x" * 700_000 + "y"]
    big = [rng.choice(words) for _ in range(4000)]
    for _ in range(12):
        big[rng.randrange(4000)] = rng.choice(words)
        docs.append(" ".join(big))
    docs += ["a b c d " * 30_000, "A B\nC\tD " * 30_000]
    return [(10_000 - k, text) for k, text in enumerate(docs)]


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 2_000_000), (5, 80, 10_000)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr("martkit.llm.near_duplicates.BLOCK_SHINGLES", block)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit("clash"))
    found = near_duplicates(df, shingle_words=size, percent=percent).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in found) == brute_force(docs, size, percent)
    assert all(r.kept == (r.id == r.component_id) for r in found)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "q r s"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True),
    ]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_a_group_is_kept(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (1, f"{text} more"), (2, text), (3, "alone"), (3, "alone"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()) == [1, 3, 4]
    unnamed = spark.createDataFrame([(None, text), (None, text), (None, f"{text} more")], "doc_id long, text string")
    assert corpus_pipeline.keep_one_copy(spark, unnamed, "").count() == 1


def test_shared_passage_makes_no_pairs(spark, monkeypatch):
    """Texts with a long common passage and an end of their own: more of them mean no more links."""
    found = []
    keep = near_duplicates_module.stored
    monkeypatch.setattr(near_duplicates_module, "stored", lambda df, name, *a: found.append((name, keep(df, name, *a))) or found[-1][1])
    passage = " ".join(f"w{k}" for k in range(70))
    for count in (50, 200):
        rows = [(n, f"{passage} {' '.join(f'own{n}x{k}' for k in range(30))}") for n in range(count)]
        groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
        assert groups.where("kept").count() == count
        assert sum(df.count() for name, df in found if name == "collisions") == 0
        found.clear()
