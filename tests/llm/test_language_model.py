"""Katz backoff against a plain dictionary version, and exact normalisation."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martkit.llm import language_model
from martkit.llm.language_model import discounts, score_documents
from martkit.session import shared_dir


def made_up_documents():
    """Words drawn by the word before them, so that pairs carry information."""
    rng, docs = random.Random(6), []
    for k in range(300):
        word, text = 0, []
        for _ in range(rng.choice([3, 30, 120])):
            word = (word * 7 + rng.choice([1, 1, 1, 2, 5, 11])) % 90 if rng.random() < 0.9 else rng.randrange(600)
            text.append(f"W{word}")
        docs.append((k, " ".join(text)))
    return [*docs, (1000, None), (1010, "never seen before"), (None, "w1 w2"), (1001, "w1 " * 100_000)]


def dictionary_model(train):
    """log10 of a word's probability after another one, from plain dictionaries."""
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["</s>", *t], t))
    keep, total = discounts(Counter(pairs.values())), sum(words.values())
    unknown = max(sum(n == 1 for n in words.values()), 1) / (total + 1)
    kept, uses, covered = Counter(), Counter(), Counter()

    def single(word):
        return (1 - unknown) * words[word] / total if word in words else unknown

    for (before, word), n in pairs.items():
        kept[before] += n * keep[min(n, 6)]
        uses[before] += n
        covered[before] += single(word)

    def chance(before, word):
        if before not in uses:
            return math.log10(single(word))
        size = uses[before] + (kept[before] >= uses[before])
        n = pairs[before, word]
        return math.log10(n * keep[min(n, 6)] / size if n else (1 - kept[before] / size) / (1 - covered[before]) * single(word))

    return chance


@pytest.mark.parametrize("common", [0, 8, 40, 1 << 20])
def test_scores_equal_a_dictionary_model(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 30)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit("clash"))
    found = score_documents(df, F.col("doc_id") % 10 == 0).collect()
    tokens = {k: [*(t or "").lower().split(), "</s>"] for k, t in docs}
    train = [t for k, t in tokens.items() if k is None or k % 10]
    words = Counter(w for t in train for w in t)
    total, known = sum(words.values()), len(words)
    by_id, chance = {r.id: r for r in found}, dictionary_model(train)
    assert len(found) == len(docs)
    for k, t in tokens.items():
        assert by_id[k].n_tokens == len(t) and by_id[k].train_tokens == total
        assert by_id[k].n_known == sum(w in words for w in t)
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (known + 1))) for w in t)
        assert math.isclose(by_id[k].base_score, base, rel_tol=1e-9)
        # rounding adds up over the tokens of a text
        assert math.isclose(by_id[k].score, sum(map(chance, ["</s>", *t], t)), rel_tol=1e-9, abs_tol=1e-10 * len(t))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_tables_that_are_read_no_more_are_removed(spark):
    runs = os.path.join(shared_dir(spark).removeprefix("file:"), "martkit-runs")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    scores = score_documents(spark.createDataFrame(made_up_documents(), "doc_id long, text string"), F.col("doc_id") % 10 == 0)
    assert {name.split("-")[0] for name in set(os.listdir(runs)) - before} == {"gains"}
    assert scores.count() == len(made_up_documents())


def test_pairs_of_rare_words_are_told_apart(spark):
    """However many words there are, a pair that was seen is likelier than one that was not."""
    many = [(k, " ".join(f"w{k}x{n} w{k}x{n}" for n in range(1000))) for k in range(1, 21)]
    docs = [*many, (30, "left right"), (31, "up down"), (40, "left right"), (41, "left down")]
    found = score_documents(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 40)
    score = {r.id: r.score for r in found.where("id >= 40").collect()}
    assert score[40] > score[41] + 1


def test_successors_sum_to_one(spark):
    rng = random.Random(3)
    docs = [(k, " ".join(rng.choices("abcdefghijklmnop", range(1, 17), k=20))) for k in range(60)] + [(61, "a a zz"), (62, "qq a")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("held_out", F.lit(False))
    words, _, (pairs, (gains, _)), _ = language_model.learn(df)
    keys, gain = np.arange(len(words.items)), dict(zip(pairs.tolist(), gains.tolist()))
    assert len(keys) == 19
    for before in keys:
        seen = [gain.get(p, 0.0) for p in language_model._pair_items(np.full(len(keys), before), keys).tolist()]
        chance = np.append(words.share(words.uses) * 10 ** np.array(seen), words.unknown) * 10 ** words.follow[before]
        assert math.isclose(chance.sum(), 1, rel_tol=1e-9)


def test_discounts_and_empty_table(spark):
    keep = discounts({1: 1000, 2: 400, 3: 220, 4: 140, 5: 100, 6: 70})
    assert keep[0] == keep[6] == 1 and all(0 < d < 1 for d in keep[1:6])
    assert list(discounts({1: 3})[1:4]) == [0.5, 0.75, 1 - 0.5 / 3]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(empty, F.lit(False)).count() == 0
    only_held_out = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_known for r in score_documents(only_held_out, F.lit(True)).collect()] == [0]


@pytest.mark.parametrize("step", ["pairs", "score"])
def test_memory_does_not_follow_the_size_of_a_batch(step):
    rng = np.random.default_rng(1)
    # made-up texts of 17 MB in one batch
    texts = [" ".join(map(str, rng.integers(0, 50_000, 300))) for _ in range(10_000)]
    batch = pa.table({"id": range(len(texts)), "text": texts, "held_out": [False] * len(texts)}).to_batches()[0]
    words = language_model.Words(pa.table({"item": pa.array([], pa.int64()), "uses": pa.array([], pa.int64())}), {1: 1})
    if step == "pairs":
        parts = language_model._count_pairs([batch], words)
    else:
        parts = language_model._score([batch], words, 0.5, np.array([-1]), np.zeros((2, 1)))
    tracemalloc.start()
    try:
        for _ in parts:
            pass
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("count", [1, 2, 1000, 70_000])
def test_places_of_keys(count):
    rng = np.random.default_rng(count)
    # pairs of a few frequent words lie close together
    keys = np.unique(np.concatenate([rng.integers(0, 9, count) << 30 | rng.integers(0, 1 << 20, count), rng.integers(-(2**63), 2**63 - 1, count)]))
    rng.shuffle(keys)
    held, others = keys[: -(-len(keys) // 2)], keys[-(-len(keys) // 2) :]
    held = held[np.argsort(language_model._spread(held))]
    places = language_model.Places(held)
    assert np.array_equal(places.find(held), np.arange(len(held)))
    assert np.all(places.find(others) == -1)
