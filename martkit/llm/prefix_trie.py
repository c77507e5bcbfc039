"""The trie of conversation prefixes: what turns conversations share, and what sharing saves.

Conversations are dealt into shards by the order of their turns, so that those with a
common beginning are neighbours. A shard numbers its turns and sorts them as padded
matrices. Where the first difference from the row before lies tells at which depths a row
opens a node, and every depth is summed up in one pass. Only nodes on the path of a
shard's first or last row can reach into another shard. Their parts are added up
afterwards, and what the cut between two shards hid is put back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.tables import stored
from martkit.llm.words import mix

COLUMNS = 32
PIECE_IDS = 2_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# what only nodes at the edge of a shard and their children carry
EDGE = "key binary, parent_key binary, shard int, opens boolean, ended boolean, since long, along long, piece int, ids string"
NOTHING = hashlib.sha256(b"").hexdigest()


def _turn_numbers(turns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every 16-byte turn digest among the shard's turns, from 1, and the digests as two numbers."""
    digests = np.frombuffer(b"".join(turns.to_pylist()), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    new = np.ones(len(order), dtype=np.int64)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]).any(axis=1)
    numbers = np.empty(len(order), dtype=np.int64)
    numbers[order] = np.cumsum(new)
    return numbers, digests


def _padded(numbers: np.ndarray, begin: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
    """COLUMNS turns of every row from turn ``first`` on; 0 where a row has ended."""
    column = first + np.arange(COLUMNS)
    held = column < sizes[:, None]
    return np.where(held, numbers[np.where(held, begin[:, None] + column, 0)], 0)


def sort_rows(numbers: np.ndarray, begin: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order of rows by their turns, then by id; a row stands before those that continue it."""
    order = np.argsort(ids, kind="stable")
    for first in range((max(sizes.max(), 1) - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
        longer = sizes[order] > first
        rows = order[longer]
        turns = _padded(numbers, begin[rows], sizes[rows], first)
        order = np.concatenate([order[~longer], rows[np.lexsort(turns.T[::-1])]])
    return order


def shared_turns(numbers: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each sorted row has in common with the row before; -1 for the first row."""
    shared, same = np.zeros(len(sizes), dtype=np.int64), np.ones(len(sizes), dtype=bool)
    for first in range(0, sizes.max(), COLUMNS):
        rows = np.flatnonzero(sizes > first)
        turns = _padded(numbers, begin[rows], sizes[rows], first)
        changed = np.logical_or.accumulate(turns[1:] != turns[:-1], axis=1)
        equal = (~changed & (turns[1:] > 0)).sum(axis=1)
        going = same[rows[1:]] & (rows[1:] - 1 == rows[:-1])
        shared[rows[1:][going]] += equal[going]
        same[:] = False
        same[rows[1:][going & (equal == COLUMNS)]] = True
    shared[0] = -1
    return shared


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard; those on the path of its first or last row are parts of nodes."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    ids, shard = table.column("id").to_numpy(), table.column("shard")[0].as_py()
    path = table.column("path").combine_chunks()
    sizes = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    numbers, digests = _turn_numbers(path.flatten()) if sizes.any() else (np.zeros(1, np.int64), np.zeros((1, 2), np.uint64))
    points = np.concatenate([[0], np.cumsum(table.column("points").combine_chunks().flatten().to_numpy().astype(np.int64))])

    order = sort_rows(numbers, begin, sizes, ids)
    ids, begin, sizes = ids[order], begin[order], sizes[order]
    shared = shared_turns(numbers, begin, sizes)
    again = np.zeros(len(ids), dtype=bool)
    again[1:] = (ids[1:] == ids[:-1]) & (shared[1:] == sizes[1:]) & (sizes[1:] == sizes[:-1])
    ids, begin, sizes, shared = ids[~again], begin[~again], sizes[~again], shared[~again]

    last = len(ids) - 1
    # a node without children ends at the last of its rows, where the next row does not go on
    leaf = np.append(shared[1:], -1) < sizes
    key = np.zeros((len(ids), 2), dtype=np.uint64)
    above, above_edge, above_key = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool), key.copy()
    rows = np.arange(len(ids))
    for depth in range(sizes.max() + 1):
        rows = rows[sizes[rows] >= depth]
        if depth:
            key[rows] = mix(key[rows] * np.uint64(0x9E3779B97F4A7C55) + digests[begin[rows] + depth - 1] + np.uint64(depth))
        starts = np.flatnonzero(shared[rows] < depth)
        head, count = rows[starts], np.diff(np.append(starts, len(rows)))
        here, since = begin[rows], max(depth - 1, 0)
        saved = np.where(shared[rows] >= depth, points[here + np.maximum(shared[rows], 0)] - points[here + since], 0)
        conv = np.minimum.reduceat(ids[rows], starts)
        ending = np.add.reduceat((sizes[rows] == depth).astype(np.int64), starts)
        opens = head == 0
        edge = opens | ((np.arange(len(head)) == len(head) - 1) & (rows[-1] == last))

        hashes, pieces = [], []
        for node, (begins, ends) in enumerate(zip(starts, starts + ending)):
            if edge[node]:
                for piece in range(begins, ends, PIECE_IDS):
                    text = ",".join(map(str, ids[rows[piece : min(piece + PIECE_IDS, ends)]]))
                    pieces.append({"key": key[head[node]].tobytes(), "shard": shard, "piece": int(piece), "ids": text})
                hashes.append(None)
            else:
                hashes.append(hashlib.sha256(",".join(map(str, ids[rows[begins:ends]])).encode()).hexdigest() if ends > begins else NOTHING)
        nodes = {
            "conv_id": conv,
            "depth": np.full(len(head), depth),
            "parent_conv_id": pa.array(above[head], mask=above_edge[head] | (depth == 0)),
            "n_convs": count,
            "n_children": np.add.reduceat(((sizes[rows] > depth) & (shared[rows] <= depth)).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), starts),
            "saved_tokens": np.add.reduceat(saved, starts),
            "ends_sha256": pa.array(hashes, pa.string()),
            "key": pa.array([key[r].tobytes() if e else None for r, e in zip(head, edge)], pa.binary()),
            "parent_key": pa.array([above_key[r].tobytes() if e and depth else None for r, e in zip(head, above_edge[head])], pa.binary()),
            "shard": pa.array(np.full(len(head), shard, np.int32)),
            "opens": opens,
            "ended": edge & (rows[-1] == last) & (sizes[last] == depth) & (np.arange(len(head)) == len(head) - 1),
            "since": points[begin[head] + since] - points[begin[head]],
            "along": points[begin[head] + depth] - points[begin[head]],
            "piece": pa.nulls(len(head), pa.int32()),
            "ids": pa.nulls(len(head), pa.string()),
        }
        yield pa.RecordBatch.from_pydict(nodes)
        if pieces:
            yield pa.RecordBatch.from_pylist(pieces, schema=pa.schema([(n, pa.array(v).type) for n, v in nodes.items()]))
        above[rows], above_edge[rows], above_key[rows] = np.repeat(conv, count), np.repeat(edge, count), key[rows]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of every key's pieces, which arrive in order."""
    key, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if digest:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.hexdigest()]})
                key, digest = row["key"], hashlib.sha256()
                digest.update(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [digest.hexdigest()]})


def _whole_edges(parts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Nodes put together from their parts in several shards."""
    # a part that opens a shard may go on from the shard before; the deepest that does
    # tells how many turns the rows on both sides of the cut share
    earlier = Window.partitionBy("key").orderBy("shard")
    parts = parts.withColumn("before", F.lag("ended").over(earlier)).withColumn("goes_on", F.col("opens") & F.col("before").isNotNull())
    cuts = parts.where("goes_on").groupBy("shard").agg(
        F.max("depth").alias("shared"), F.max_by("along", "depth").alias("shared_along"), F.max_by("before", "depth").alias("continued")
    )
    going = F.col("goes_on")
    parts = parts.join(cuts, "shard", "left").withColumns({
        "n_children": F.col("n_children") - F.when(going & (F.col("depth") < F.col("shared")), 1).otherwise(0),
        "n_leaves": F.col("n_leaves") - F.when(going & F.col("continued"), 1).otherwise(0),
        "saved_tokens": F.col("saved_tokens") + F.when(going, F.col("shared_along") - F.col("since")).otherwise(0),
    })
    nodes = parts.groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("depth", "parent_key")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    ends = pieces.select("key", "shard", "piece", "ids").repartition("key").sortWithinPartitions("key", "shard", "piece")
    ends = ends.mapInArrow(_digests, "key binary, ends string")
    return nodes.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NOTHING))).drop("ends")


def prefix_trie(chats: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """Every distinct beginning of the conversations, as the nodes of a trie.

    ``chats`` holds one conversation per row, its turns an array of (role, text). Returns
    for every node: conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children below it, or itself), saved_tokens (code
    points of turns that need not be read again, from the node's last turn down) and
    ends_sha256 (digest of the ids of the conversations that end here).

    NULL turns, roles and texts count as empty; conversations without an id are left out. A
    conversation given twice with equal turns counts once. An empty table has no nodes.
    """
    turn = F.transform(turns_column, lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")))
    rows = chats.select(F.col(id_column).cast("long").alias("id"), F.coalesce(turn, F.array().cast("array<struct<role:string,text:string>>")).alias("turns"))
    paths = rows.where("id is not null").select(
        "id",
        # the role's length keeps role and text apart
        F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.length(t.role).cast("string"), F.lit(" "), t.role, t.text)))).alias("path"),
        F.transform("turns", lambda t: F.length(t.text)).alias("points"),
    )
    shards = paths.repartitionByRange("path", "id").withColumn("shard", F.spark_partition_id())
    found = stored(shards.mapInArrow(_shard, f"{NODE}, {EDGE}"), "trie")
    nodes = found.where("ids is null")
    edges = stored(_whole_edges(nodes.where("key is not null"), found.where("ids is not null")), "trie-edges")

    columns = [field.split()[0] for field in NODE.split(", ")]
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found_parent"))
    below = nodes.where("key is null and parent_key is not null").select(*columns, "parent_key")
    below = below.unionByName(edges.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent_key"))
    below = below.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("found_parent"))
    return nodes.where("key is null and parent_key is null").select(columns).unionByName(below.select(columns))
