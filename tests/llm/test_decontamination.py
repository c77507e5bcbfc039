"""Benchmark items planted in made-up documents, against a brute-force comparison."""

from __future__ import annotations

import random
import re

from martkit.llm import decontamination
from martkit.llm.decontamination import find_leaks, question_and_answer


def test_planted_items_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(k, f"{text(n)}?", f"{text(4)}.") for k, n in enumerate([9, 20, 40, 60, 150, 400] * 5)]
    items += [(90, None, "only an answer of seven words here"), (91, None, None), (92, "...", "")]
    docs = []
    for k in range(300):
        body = text(rng.choice([20, 300, 2000])).split()
        if k % 3 == 0:
            _, question, answer = items[k // 3 % 30]
            copied = f"{question} {answer}".upper() if k % 2 else f"{question}\n{answer}"
            body.insert(rng.randrange(len(body)), f"({copied})x." if k % 5 else copied)
        docs.append((k, " ".join(body)))
    docs += [(900, None), (901, ""), (902, "y" * 300_000), (903, "We know: only an answer, of seven words HERE")]

    def runs(text, n=5):
        w = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}

    want = set()
    for d, body in docs:
        there = runs(body) | runs(body, 4)
        for i, question, answer in items:
            parts = runs(question) | (runs(answer) or runs(answer, 4))
            if parts and len(parts & there) >= 0.8 * len(parts):
                want.add((d, i))
    assert len(want) >= 101
    df = spark.createDataFrame([(*r, "clash") for r in docs], "doc_id long, text string, item_id string")
    found = find_leaks(df, spark.createDataFrame(items, "item_id long, question string, answer string"))
    found = found.select("row.doc_id", "item_id", "score").collect()
    assert len(found) == len(want) and {(r.doc_id, r.item_id) for r in found} == want
    assert all(0.6 <= r.score <= 1.0001 for r in found)


def test_empty_tables_and_split(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is it? No. It is 4."), (2, "one"), (3, None)], "item_id long, text string")
    parts = {r.item_id: (r.question, r.answer) for r in question_and_answer(items).collect()}
    assert parts == {1: ("What is it? No. ", "It is 4."), 2: ("one", ""), 3: ("", "")}
    assert find_leaks(docs, question_and_answer(items.limit(0))).count() == 0
    assert find_leaks(docs.limit(0), question_and_answer(items)).count() == 0


def test_scores_do_not_depend_on_the_parts_of_the_index(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefgh" for b in range(90)]
    texts = [" ".join(rng.choices(words, k=rng.choice([40, 70, 130]))) for _ in range(40)]
    items = spark.createDataFrame([(f"i{k}", t, None) for k, t in enumerate([*texts, texts[0], ""])], "item_id string, question string, answer string")
    docs = spark.createDataFrame([(k, f"before {t[: len(t) * 9 // 10]} after") for k, t in enumerate(texts)], "doc_id long, text string")

    def found():
        return sorted((r.row.doc_id, r.item_id, r.score, r.question_overlap) for r in find_leaks(docs, items).collect())

    whole = found()
    assert len(whole) > 30 and {(0, "i0"), (0, "i40")} <= {r[:2] for r in whole}
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 2000)
    assert found() == whole
