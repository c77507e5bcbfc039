"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every distinct shingle set is posted under each (coordinate, value) pair of its
signature. Two sets whose similarity reaches the threshold agree on at least
``least_matches`` coordinates, so they must meet among the rarest
``coordinates - least_matches + 1`` pairs of either set. Only those prefixes are
merged; the long posting lists of common passages are skipped. Sets with enough
collisions form clusters, in which links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.tables import components, small, stored
from martkit.llm.words import hashed_words, shingle_set

COORDINATES = 64
MISS_PROBABILITY = 1e-5
BLOCK_SHINGLES = 2_000_000
HUB_ORDERS = 8
# coordinates of which one byte is kept: not posted, but compared before a pair is passed on
CHECKS = 128

_multipliers = np.random.default_rng(7).integers(0, 2**31, 1024, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Matching coordinates that a pair at the threshold reaches but for MISS_PROBABILITY."""
    s, below = percent / 100, 0.0
    for m in range(coordinates + 1):
        below += comb(coordinates, m) * s**m * (1 - s) ** (coordinates - m)
        if below > MISS_PROBABILITY:
            return max(m, 1)
    return coordinates


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Minimum of every coordinate's permutation over a set of shingle hashes."""
    low = np.full(coordinates, 2**32 - 1, dtype=np.uint32)
    half = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(half), 4096):
        low = np.minimum(low, (half[k : k + 4096, None] * _multipliers[:coordinates]).min(axis=0))
    return low


def _describe(batches, shingle_words: int, coordinates: int):
    for batch in batches:
        keys, sizes, signatures, checks = [], [], [], []
        for _, words, firsts in hashed_words(batch.column("text")):
            for a, b in zip(firsts[:-1], firsts[1:]):
                shingles = shingle_set(words[a:b], shingle_words)
                sizes.append(len(shingles))
                keys.append(int((shingles * (shingles | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)))
                values = signature(shingles, coordinates + CHECKS)
                signatures.append(values[:coordinates].tobytes() if len(shingles) else None)
                checks.append(values[coordinates:].astype(np.uint8).tobytes() if len(shingles) else b"")
        values = np.frombuffer(b"".join(x for x in signatures if x), np.uint32).astype(np.int64)
        offsets = np.cumsum([0, *(coordinates * (x is not None) for x in signatures)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("row_key"),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                pa.ListArray.from_arrays(pa.array(offsets // coordinates * CHECKS), pa.array(np.frombuffer(b"".join(checks), np.int8))),
            ],
            ["id", "row_key", "n_shingles", "node", "signature", "checks"],
        )


def _confirm(key, cluster: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Sets of one cluster, or of two of its blocks, that links connect: each with one that stands for all."""
    _, low, high = (k.as_py() for k in key)
    cluster = cluster.combine_chunks()
    nodes, block = cluster.column("node").to_numpy(), cluster.column("block").to_numpy()
    texts = cluster.column("text").combine_chunks()
    sets = [shingle_set(words[a:b], shingle_words) for _, words, firsts in hashed_words(texts) for a, b in zip(firsts[:-1], firsts[1:])]
    order = np.argsort(block, kind="stable")
    nodes, block, sets = nodes[order], block[order], [sets[k] for k in order]
    sizes = np.array([len(x) for x in sets])
    begin = np.concatenate([[0], np.cumsum(sizes)])
    distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(distinct), dtype=bool)
    root = np.arange(len(nodes))
    for k in range(len(nodes) if low == high else int((block == low).sum())):
        first = k + 1 if low == high else int((block == low).sum())
        if first == len(nodes):
            break
        own = number[begin[k] : begin[k + 1]]
        held[own] = True
        both = np.add.reduceat(held[number[begin[first] :]], begin[first:-1] - begin[first], dtype=np.int64)
        held[own] = False
        for other in first + np.flatnonzero(100 * both >= percent * (sizes[k] + sizes[first:] - both)):
            if root[k] != root[other]:
                root[root == root[other]] = root[k]
    linked = root != np.arange(len(nodes))
    return pa.table({"a": nodes[root[linked]], "b": nodes[linked]})


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    coordinates: int = COORDINATES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: id, row_key (hash of id and text), n_shingles,
    component_id (smallest id reachable over links) and kept (of the rows with that id, the
    one with the smallest row_key).
    NULL and blank texts have no shingles and are linked with nothing. Rows equal in
    id and text share a component and cannot be told apart, so they are all kept or none; a NULL id is ignored as a smallest id unless the component has
    no other.
    """
    matches, alike = least_matches(percent, coordinates), _alike(percent, coordinates)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("id", "text"))
    id_type = rows.schema["id"].dataType.simpleString()
    described = stored(
        rows.mapInArrow(
            partial(_describe, shingle_words=shingle_words, coordinates=coordinates),
            f"id {id_type}, row_key long, n_shingles long, node long, signature array<long>, checks array<byte>",
        ),
        "signatures",
    )
    # equal sets become one node, so that copies never meet in the join
    nodes = stored(
        described.where("n_shingles > 0")
        .groupBy("node")
        .agg(*(F.min(c).alias(c) for c in ("row_key", "n_shingles")), *(F.first(c).alias(c) for c in ("signature", "checks"))),
        "shingle-sets",
    )
    postings = _postings(nodes, coordinates, coordinates - matches + 1)

    # clusters of sets with enough collisions: first every set against one other of each
    # posting list, a different one for each of a few orders, which joins large groups with
    # a number of pairs in proportion to their size; then all pairs of sets that are still apart
    order = F.xxhash64("node", F.pmod("pair", F.lit(HUB_ORDERS)))
    hubs = postings.groupBy("pair").agg(F.min_by("node", order).alias("hub"))
    met = postings.join(hubs, "pair").where("hub <> node").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    met = _collisions(met, nodes, alike)
    near = components(met)
    apart = postings.join(near, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = apart.groupBy("pair").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    held = nodes.select("node", F.col("n_shingles").alias("size"), F.expr("transform(signature, x -> int(x - 2147483648))").alias("signature"), "checks")
    apart = apart.join(mixed.select("pair"), "pair").join(held, "node")
    left, right = (apart.select("pair", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "prefix", "size", "signature", "checks"))) for x in "ab")
    # the conditions belong to the join, so that sets which only share a passage never leave it as a pair
    pairs = left.join(right, "pair").where(
        # each pair once, at the first posting that both prefixes hold
        "node_a < node_b and label_a <> label_b and pair = array_min(array_intersect(prefix_a, prefix_b)) "
        # sets that differ more in size than the threshold allows cannot reach it
        f"and 100 * least(size_a, size_b) >= {int(percent)} * greatest(size_a, size_b) "
        f"and {alike}"
    )
    met = stored(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "collisions")
    met = met.union(near.where("node <> label").select("label", "node"))
    labels = components(_confirmed_links(rows, nodes, components(met), shingle_words, percent))

    named = described.join(labels, "node", "left").withColumn(
        "label", F.when(F.col("n_shingles") > 0, F.coalesce("label", "node"))
    )
    smallest = named.where("label is not null").groupBy("label").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", F.col("row_key").alias("key"))).alias("smallest")
    )
    return named.join(smallest, "label", "left").select(
        "id",
        "row_key",
        "n_shingles",
        F.coalesce("smallest.id", "id").alias("component_id"),
        F.coalesce(F.col("row_key") == F.col("smallest.key"), F.lit(True)).alias("kept"),
    )


def _postings(nodes: DataFrame, coordinates: int, prefix: int) -> DataFrame:
    """(pair, node, prefix): the rarest coordinate-value pairs of each node, if shared with others."""
    posted = nodes.select("node", F.posexplode("signature").alias("k", "value")).select(
        "node", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("pair")
    )
    shared = posted.groupBy("pair").agg(F.count("*").alias("sets")).where("sets > 1")
    # pairs of a single set are the rarest: they fill the prefix first and can meet nothing
    rest = (
        posted.join(shared, "pair")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "pair"))).alias("pairs"))
        .withColumn("room", F.lit(prefix - coordinates) + F.size("pairs"))
        .where("room > 0")
        .select("node", F.expr("transform(slice(pairs, 1, room), x -> x.pair)").alias("prefix"))
    )
    return stored(rest.select(F.explode("prefix").alias("pair"), "node", "prefix"), "postings")


def _alike(percent: int, coordinates: int) -> str:
    """Condition that the signatures of sets a and b agree on enough coordinates."""
    posted, checked = (f"size(filter(zip_with({c}_a, {c}_b, (x, y) -> x = y), equal -> equal))" for c in ("signature", "checks"))
    return f"{posted} >= {least_matches(percent, coordinates)} and {posted} + {checked} >= {least_matches(percent, coordinates + CHECKS)}"


def _collisions(pairs: DataFrame, nodes: DataFrame, alike: str) -> DataFrame:
    """The pairs (a, b) whose signatures are alike."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("signature", "checks"))), side)
    return stored(pairs.where(alike).select("a", "b"), "collisions")


def _confirmed_links(rows: DataFrame, nodes: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all sets of a cluster whose full shingle sets reach the threshold.

    Clusters with more than BLOCK_SHINGLES are split into blocks, and every two blocks
    are compared in a task of their own.
    """
    clusters = stored(clusters.join(nodes.select("node", "row_key", "n_shingles"), "node"), "clusters")
    sizes = clusters.groupBy("label").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "label").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = rows.select("row_key", "text").join(small(placed), "row_key").dropDuplicates(["node"])
    compared = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "text"
    )
    confirm = partial(_confirm, shingle_words=shingle_words, percent=percent)
    return stored(compared.groupBy("label", "low", "high").applyInArrow(lambda key, cluster: confirm(key, cluster), "a long, b long"), "links")
