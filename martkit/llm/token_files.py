"""Token-id files compressed by an adaptive context-mixing range coder.

A file is a run of segments; a segment holds whole documents, the frequencies of its
ids, and blocks of BLOCK_TOKENS ids. Every block starts from an empty model and carries
a checksum, so blocks can be read on their own. In a block, the last two ids and the
last one each predict the next id; how far either is trusted is learned from how often
it was right at the same confidence. An id that neither predicts is coded by its
frequency in the segment. All blocks of a segment are coded side by side, one id of
each at a time, as numpy arrays.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.files import new_folder, open_write, read_range
from martkit.llm.pretokens import piece_encoder, split_texts
from martkit.llm.tables import stored
from martkit.session import new_run_dir

BLOCK_TOKENS = 1024
SEGMENT_TOKENS = 3_000_000
TABLE_BITS = 10
_MAGIC = b"TOKSEG01"
_U = np.uint64
_TOP, _LEAST = _U(48), _U(1 << 40)
_MIX_BITS, _ID_BITS = 12, 20


class _Model:
    """What every block predicts next, from its own ids so far."""

    def __init__(self, lanes: int):
        # entries are id * 4 + confidence; an unseen context predicts an id that does not exist
        self.tables = [np.full(lanes << TABLE_BITS, (1 << 32) - 4, dtype=np.uint32) for _ in range(2)]
        self.row = np.arange(lanes, dtype=np.int64) << TABLE_BITS
        # how often a state was seen, and either id was right in it: 16 bits each, side by side
        self.counts = np.full(lanes * 16, 4 | 1 << 16 | 1 << 32, _U)
        self.last, self.before = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)

    def predict(self, lanes: int):
        """Ids predicted from two ids and from one, and the shares of 2**_MIX_BITS of being right."""
        last, shift = self.last[:lanes], np.uint32(32 - TABLE_BITS)
        one = (last * np.uint32(2654435769)) >> shift
        two = (last * np.uint32(2246822519) + self.before[:lanes] * np.uint32(3266489917)) >> shift
        self.at = (self.row[:lanes] + two, self.row[:lanes] + one)
        self.entries = [table.take(at) for table, at in zip(self.tables, self.at)]
        a, b = self.entries
        self.state = (self.row[:lanes] >> (TABLE_BITS - 4)) + (((a & np.uint32(3)) << np.uint32(2)) | (b & np.uint32(3)))
        self.count = self.counts.take(self.state)
        both = self.count.astype(np.uint32)
        seen, hits = both & np.uint32(0xFFFF), (both >> np.uint32(16), (self.count >> _U(32)).astype(np.uint32))
        first, second = (np.uint32(1) + x * np.uint32(4090) // seen for x in hits)
        return a >> np.uint32(2), b >> np.uint32(2), first, first + second

    def update(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        lanes = len(ids)
        self.counts[self.state] = self.count + _U(8) + (by_two * _U(8 << 16) + by_one * _U(8 << 32))
        fresh = ids << np.uint32(2)
        for table, at, entry in zip(self.tables, self.at, self.entries):
            # a right guess gains confidence up to 3, a wrong one loses it and then its place
            sure = entry & np.uint32(3)
            right = (entry ^ fresh) < 4
            table[at] = np.where(right, fresh + np.minimum(sure + np.uint32(1), np.uint32(3)), np.where(sure > 0, entry - np.uint32(1), fresh))
        self.before[:lanes] = self.last[:lanes]
        self.last[:lanes] = ids


def _id_shares(counts: np.ndarray) -> np.ndarray:
    """Cumulative shares of 2**_ID_BITS, at least 1 for every id that occurs."""
    total, room = int(counts.sum()), (1 << _ID_BITS) - int((counts > 0).sum())
    share = (counts > 0) + counts.astype(np.int64) * room // max(total, 1)
    return np.concatenate([[0], np.cumsum(share)]).astype(_U)


def _settle(low, span, lanes: int, emit) -> None:
    """Move out the leading 16 bits that can no longer change, until the range is wide again."""
    at = None
    while True:
        a, width = (low[:lanes], span[:lanes]) if at is None else (low[at], span[at])
        same = (a ^ (a + width)) >> _TOP == 0
        move = np.flatnonzero(same | (width < _LEAST))
        if not len(move):
            return
        a, width, same = a[move], width[move], same[move]
        # a narrow range across a border of the leading bits is cut off at the border
        width = np.where(same, width, (~a + _U(1)) & (_LEAST - _U(1)))
        at = move if at is None else at[move]
        emit(at, a >> _TOP)
        low[at], span[at] = a << _U(16), width << _U(16)


def _narrow(low, span, lanes: int, by_two, by_one, first, second) -> None:
    """Keep the part of every range that stands for what was right: two ids, one id or neither."""
    start = np.where(by_two, np.uint32(0), np.where(by_one, first, second)).astype(_U)
    end = np.where(by_two, first, np.where(by_one, second, np.uint32(1 << _MIX_BITS))).astype(_U)
    unit = span[:lanes] >> _U(_MIX_BITS)
    low[:lanes] += start * unit
    span[:lanes] = (end - start) * unit


def encode_blocks(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code ids in independent blocks of BLOCK_TOKENS."""
    lanes = -(-len(ids) // BLOCK_TOKENS)
    short = len(ids) - (lanes - 1) * BLOCK_TOKENS
    grid = np.zeros(lanes * BLOCK_TOKENS, np.uint32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK_TOKENS).T)
    model = _Model(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    room = 3 * BLOCK_TOKENS + 8
    out, begin_at = np.zeros(lanes * room, np.uint16), np.arange(lanes) * room
    end_at = begin_at.copy()

    def emit(at, words):
        here = end_at[at]
        out[here] = words
        end_at[at] = here + 1

    for step in range(min(BLOCK_TOKENS, len(ids))):
        n = lanes if step < short else lanes - 1
        now = grid[step, :n]
        two, one, *edges = model.predict(n)
        by_two = two == now
        by_one = (one == now) & ~by_two
        _narrow(low, span, n, by_two, by_one, *edges)
        rest = np.flatnonzero(~(by_two | by_one))
        coded = now[rest]
        unit, begin = span[rest] >> _U(_ID_BITS), shares[coded]
        low[rest] += begin * unit
        span[rest] = (shares[coded + np.uint32(1)] - begin) * unit
        _settle(low, span, n, emit)
        model.update(now, by_two, by_one)
    for _ in range(4):
        emit(np.arange(lanes), low >> _TOP)
        low <<= _U(16)
    return [out[a:b].tobytes() for a, b in zip(begin_at.tolist(), end_at.tolist())]


def decode_blocks(blocks: list[bytes], count: int, shares: np.ndarray) -> np.ndarray:
    """The ``count`` ids of consecutive blocks."""
    lanes = len(blocks)
    short = count - (lanes - 1) * BLOCK_TOKENS
    model = _Model(lanes)
    room = max(map(len, blocks)) // 2 + 8
    source, next_at = np.zeros(lanes * room, np.uint16), np.arange(lanes) * room
    for k, block in enumerate(blocks):
        source[k * room : k * room + len(block) // 2] = np.frombuffer(block, np.uint16)
    code, last_at = np.zeros(lanes, _U), next_at + room - 1
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    owner = np.zeros(1 << _ID_BITS, np.uint32)  # the id of every share; damaged blocks may point past the last
    owner[: int(shares[-1])] = np.repeat(np.arange(len(shares) - 1, dtype=np.uint32), np.diff(shares.astype(np.int64)))

    def take(at, _):
        here = next_at[at]
        code[at] = (code[at] << _U(16)) | source[here]
        next_at[at] = np.minimum(here + 1, last_at[at])  # damaged blocks may ask for more than there is

    for _ in range(4):
        take(np.arange(lanes), None)
    grid = np.zeros((min(BLOCK_TOKENS, count), lanes), np.uint32)
    for step in range(len(grid)):
        n = lanes if step < short else lanes - 1
        two, one, *edges = model.predict(n)
        value = (code[:n] - low[:n]) // np.maximum(span[:n] >> _U(_MIX_BITS), _U(1))
        by_two = value < edges[0]
        by_one = (value < edges[1]) & ~by_two
        _narrow(low, span, n, by_two, by_one, *edges)
        now = np.where(by_two, two, one)
        rest = np.flatnonzero(~(by_two | by_one))
        unit = np.maximum(span[rest] >> _U(_ID_BITS), _U(1))
        found = owner[np.minimum((code[rest] - low[rest]) // unit, _U((1 << _ID_BITS) - 1)).astype(np.int64)]
        begin = shares[found]
        low[rest] += begin * unit
        span[rest] = (shares[found + np.uint32(1)] - begin) * unit
        now[rest] = found
        _settle(low, span, n, take)
        model.update(now, by_two, by_one)
        grid[step, :n] = now
    return grid.T.ravel()[:count] if lanes > 1 else grid[:count, 0]


def pack_segment(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One self-contained segment of whole documents."""
    counts = np.bincount(ids, minlength=1)
    blocks = encode_blocks(ids, _id_shares(counts))
    sums = [zlib.crc32(ids[k : k + BLOCK_TOKENS].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK_TOKENS)]
    index = pa.BufferOutputStream()
    with pa.ipc.new_stream(index, pa.schema([("doc_id", doc_ids.type), ("n_tokens", pa.int64())])) as writer:
        writer.write_batch(pa.record_batch([doc_ids, pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"]))
    parts = [zlib.compress(index.getvalue().to_pybytes()), zlib.compress(counts.astype("<i8").tobytes())]
    parts.append(np.array([[len(b), c] for b, c in zip(blocks, sums)], "<u4").tobytes())
    head = struct.pack("<8sq3q", _MAGIC, len(ids), *map(len, parts))
    return b"".join([head, *parts, *blocks])


def unpack_segment(data: bytes) -> tuple[pa.Table, np.ndarray]:
    """Document index (doc_id, n_tokens) and all ids of a segment; a damaged one raises ValueError."""
    magic, count, *sizes = struct.unpack_from("<8sq3q", data)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    at, parts = struct.calcsize("<8sq3q"), []
    for size in sizes:
        parts.append(data[at : at + size])
        at += size
    index = pa.ipc.open_stream(zlib.decompress(parts[0])).read_all()
    shares = _id_shares(np.frombuffer(zlib.decompress(parts[1]), "<i8"))
    table, blocks = np.frombuffer(parts[2], "<u4").reshape(-1, 2), []
    for size in table[:, 0].tolist():
        blocks.append(data[at : at + size])
        at += size
    ids = decode_blocks(blocks, count, shares)
    for k, expected in enumerate(table[:, 1]):
        if zlib.crc32(ids[k * BLOCK_TOKENS : (k + 1) * BLOCK_TOKENS].astype("<u4").tobytes()) != expected:
            raise ValueError(f"checksum of block {k} differs")
    return index, ids


def _write(batches, folder: str, tokenizer_json: str, special: str, end_id: int):
    encoder, part = piece_encoder(tokenizer_json, special), TaskContext.get().partitionId()
    # a task that runs again writes a new file; only files in the returned rows count
    path, at, segment, rows = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok", 0, 0, []
    held, lengths, doc_ids, size = [], [], [], 0
    out = None

    def flush():
        nonlocal out, at, segment, held, lengths, doc_ids, size
        if not doc_ids:
            return
        ids = np.concatenate(held, dtype=np.uint32, casting="unsafe")
        held = []  # the texts' own arrays are not needed while the segment is coded
        packed = pack_segment(pa.concat_arrays(doc_ids), np.concatenate(lengths), ids)
        out = out or open_write(path)
        out.write(packed)
        rows.append((path, part, segment, at, len(packed), size))
        at, segment, held, lengths, doc_ids, size = at + len(packed), segment + 1, [], [], [], 0

    for batch in batches:
        for row, points, starts, ends, hashes, firsts in split_texts(batch.column("text"), special):
            ids, count = encoder.tokens(points, starts, ends, hashes)
            stops = np.concatenate([[0], np.cumsum(count)])[firsts]
            held.append(np.insert(ids, stops[1:], end_id))
            lengths.append(np.diff(stops) + 1)
            doc_ids.append(batch.column("doc_id").slice(row, len(firsts) - 1))
            size += len(held[-1])
            if size >= SEGMENT_TOKENS:
                flush()
    flush()
    if out:
        out.close()
    columns = zip(*rows) if rows else [()] * 6
    types = (pa.string(), *[pa.int64()] * 5)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "part", "segment", "offset", "size", "tokens"])


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    special: str = "<|endoftext|>",
    id_column: str = "doc_id",
    text_column: str = "text",
    order_column: str | None = None,
) -> DataFrame:
    """Encode whole texts and write them in ascending order of their ids, ``end_id`` after each.

    With an ``order_column`` they are written in its order, and by their ids where it is equal.

    Returns the segments: path, part, segment, offset, size in bytes, tokens, and start, the
    number of ids in all segments before. NULL texts are empty documents; NULL ids come
    first; rows with equal ids are ordered by their text.
    """
    folder = new_run_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.col(order_column or id_column).alias("order"))
    write = partial(_write, folder=new_folder(folder), tokenizer_json=tokenizer_json, special=special, end_id=end_id)
    segments = rows.repartitionByRange("order").sortWithinPartitions("order", "doc_id", "text").mapInArrow(
        write, "path string, part long, segment long, offset long, size long, tokens long"
    )
    segments = stored(segments, "token-segments")
    # one row per segment of millions of ids; per-file sums keep the running total short
    files = segments.groupBy("part").agg(F.sum("tokens").alias("all"))
    files = files.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    running = Window.partitionBy("part").orderBy("segment")
    return segments.join(files, "part").withColumn("start", F.col("before") + F.sum("tokens").over(running) - F.col("tokens")).drop("before")


def _read(batches):
    for batch in batches:
        for row in batch.to_pylist():
            index, ids = unpack_segment(read_range(row["path"], row["offset"], row["size"]))
            lengths = index.column("n_tokens").to_numpy()
            stops = np.cumsum(lengths)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(stops.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays(
                [index.column("doc_id").combine_chunks(), pa.array(row["start"] + stops - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_index(segments: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Decode all segments: doc_id, start, n_tokens and checksum of the ids of every document."""
    spread = segments.repartition(max(segments.count(), 1))  # a task per segment, whatever the size of these rows
    return spread.mapInArrow(_read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
