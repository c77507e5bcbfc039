"""Chat formatting: what is read back equals the source, whatever the texts hold."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martkit.llm.chat import format_conversations, masked_text


def test_round_trip(spark):
    rng = random.Random(8)
    # made-up turns full of the template's own control strings
    parts = ["### ", "assistant", ": ", " </turn>\n", "</turn>", "\\", "\\/", "<\\/turn>", "\n", "é", "🙂", "$1", " ", ":", "\\ "]
    rows = [
        (c, t, rng.choice(["user", "assistant", "system", "a: b", "\\", ""]), "".join(rng.choices(parts, k=rng.randrange(9))), "clash")
        for c in range(300)
        for t in range(rng.randrange(1, 6))
    ]
    rows += [(900, None, None, None, None), (901, 1, "assistant", "", ""), (901, 1, "assistant", "", ""), (None, 0, "user", "plain", "")]
    rows += [(902, 0, "assistant", "long " * 100_000, "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in format_conversations(df).withColumn("learned", masked_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    source: dict = {}
    for conv, turn, role, text, _ in rows:
        source.setdefault(conv, []).append((turn if turn is not None else -1, role or "", text or ""))
    assert found.keys() == source.keys()
    for conv, turns in source.items():
        turns.sort()
        assert found[conv].identical and [(t.role, t.text) for t in found[conv].turns] == [t[1:] for t in turns]
        assert found[conv].learned == "".join(t[2] for t in turns if t[1] == "assistant")
    assert found[None].formatted == "### user: plain </turn>\n"
    assert format_conversations(df.limit(0)).count() == 0
