"""Token counts equal the tokenizer's own on whole texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from martkit.llm import token_counts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_PIECES", 50)  # most pieces go through the join
    rng = random.Random(4)
    parts = ["the", " unbelievable", "Straße", " 漢字", "\n\n", "'s", " 2024", "<|endoftext|>", "...", "  ", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "na " * 100_000, texts[0]]
    rows = [(k if k < 403 else None, t, "clash") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    with open(TOKENIZER, encoding="utf-8") as file:
        found = token_counts.count_tokens(df, file.read()).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [(k or -1, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows]
    assert sorted((r.id or -1, r.n_bytes, r.n_tokens) for r in found) == sorted(want)


def test_empty_table(spark):
    with open(TOKENIZER, encoding="utf-8") as file:
        assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), file.read()).count() == 0
