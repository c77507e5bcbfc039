"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped to every task instead of shuffled.
MAX_BROADCAST_ROWS = 200_000


class DuplicateLookupKey(ValueError):
    """A lookup that must be unique on its key holds a key twice."""


def checked_lookup(
    lookup: DataFrame,
    keys: list[str],
    unique: bool = True,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``lookup`` marked for broadcast when it is provably small.

    One small job counts the rows (and distinct keys, when ``unique``). A lookup
    above ``max_rows`` is returned as is, so Spark shuffles it and adaptive
    execution chooses the join from real sizes. Duplicate keys raise, because they
    would multiply the rows they join to.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if unique:
        aggs.append(F.count_distinct(F.struct(*keys)).alias("k"))
    stats = lookup.agg(*aggs).first()
    if unique and stats["n"] != stats["k"]:
        raise DuplicateLookupKey(f"lookup key {keys} is not unique ({stats['n']} rows, {stats['k']} keys)")
    if stats["n"] <= max_rows:
        return F.broadcast(lookup)
    return lookup


def checked_lookups(
    specs: list[tuple[DataFrame, list[str]]], max_rows: int = MAX_BROADCAST_ROWS
) -> list[DataFrame]:
    """:func:`checked_lookup` for several unique lookups, counted together in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*keys)).alias("k")).select(
            F.lit(i).alias("i"), "n", "k"
        )
        for i, (df, keys) in enumerate(specs)
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    stats = {r.i: r for r in union.collect()}
    out = []
    for i, (df, keys) in enumerate(specs):
        n, k = stats[i].n, stats[i].k
        if n != k:
            raise DuplicateLookupKey(f"lookup key {keys} is not unique ({n} rows, {k} keys)")
        out.append(F.broadcast(df) if n <= max_rows else df)
    return out
