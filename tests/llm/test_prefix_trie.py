"""The prefix trie against one built from nested Python prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from martkit.llm.prefix_trie import prefix_trie


def plain_trie(chats):
    """The same rows, from a dictionary of all prefixes."""
    members: dict = {}
    for conv, turns in chats:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv, len(turns) == d))
    children: dict = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children.get(path, [])]
        own = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        totals[path] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    rows = []
    for path, held in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, ended in held if ended))
        parent = min(c for c, _ in members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(held)[0], len(path), parent, len(held), len(children.get(path, [])), *totals[path], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shards", ["1", "3", "17"])
def test_equals_plain_trie(spark, shards):
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bb", "é🙂", "user", "ccc " * 9]))
    long = tuple(turn() for _ in range(90))
    chats = [(c, tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 4])))) for c in range(400)]
    chats += [(c, long[: rng.choice([31, 32, 33, 64, 65, 90])] + tuple(turn() for _ in range(rng.choice([0, 0, 1])))) for c in range(400, 500)]
    chats += [(c, (("user", "hello"),)) for c in range(500, 800)]  # one conversation with a third of all rows
    df = spark.createDataFrame([(c, list(t), "clash") for c, t in chats], "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = sorted((tuple(r) for r in prefix_trie(df).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == plain_trie(chats)


def test_odd_rows(spark):
    # made-up conversations
    rows = [(1, None), (2, []), (3, [None]), (4, [(None, None)]), (4, [(None, None)]), (None, [("user", "x")]), (5, [("", ""), ("user", "long " * 100_000)])]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    found = sorted((tuple(r) for r in prefix_trie(df).collect()), key=str)
    assert found == plain_trie([(1, ()), (2, ()), (3, (("", ""),)), (4, (("", ""),)), (5, (("", ""), ("user", "long " * 100_000)))])
    assert prefix_trie(df.limit(0)).count() == 0
