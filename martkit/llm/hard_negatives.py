"""Hard negatives by one-bit codes with error bounds.

A vector is rotated and cut to its signs. Stored beside these bits is the vector's
alignment: how far it reaches along the corner of the cube that they name. What remains
is coded in the same way under further rotations, and the length of the last remainder is
stored too. An anchor's product with the corners is counted with popcounts; by the
Cauchy-Schwarz inequality the remainder adds at most its length times the anchor's. That
gives every score an interval that surely holds it. Only rows whose interval reaches into
the best ones are scored exactly, in whole numbers, so no result is ever missed.

Vectors stay where they are stored. Every task reads the anchors in blocks from the
shared folder and passes on only its best rows for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.files import parquet_batches
from martkit.session import new_run_dir

SCALE = 256
LEVELS = 4
PLANES = 7
CHUNK_ROWS = 1 << 16
ANCHOR_ROWS = 16
CODED = "id long, label long, vector array<long>, code array<long>, alignment array<double>, rest double"


@cache
def _rotations(size: int) -> list[np.ndarray]:
    rng = np.random.default_rng(12)
    return [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(LEVELS)]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _padded(vectors: np.ndarray) -> np.ndarray:
    """Vectors with zeros up to a multiple of 64 components."""
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % 64)))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words, alignments and length of the remainder of every row, level by level."""
    rest = _padded(vectors)
    root, words, alignment = np.sqrt(rest.shape[1]), [], []
    for rotation in _rotations(rest.shape[1]):
        turned = rest @ rotation
        positive = turned >= 0
        words.append(np.packbits(positive, axis=1, bitorder="little").view(np.uint64))
        alignment.append(np.abs(turned).sum(axis=1) / root)
        rest = rest - (alignment[-1] / root)[:, None] * (np.where(positive, 1.0, -1.0) @ rotation.T)
    return np.concatenate(words, axis=1), np.stack(alignment, axis=1), np.linalg.norm(rest, axis=1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        vectors = np.floor(SCALE * _matrix(batch.column("vector"), np.float64)).astype(np.int64)
        code, alignment, rest = encode(vectors)
        lists = [pa.array(list(a), pa.list_(t)) for a, t in ((vectors, pa.int64()), (code.view(np.int64), pa.int64()), (alignment, pa.float64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), *lists, pa.array(rest)], ["id", "label", "vector", "code", "alignment", "rest"]
        )


def intervals(anchors: np.ndarray, code: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible product of every anchor with every coded row."""
    anchors = _padded(anchors)
    size, words = anchors.shape[1], anchors.shape[1] // 64
    middle = np.zeros((len(anchors), len(code)))
    length = np.linalg.norm(anchors, axis=1)[:, None]
    # the last term covers rounding in the rotations themselves
    reach = rest * length + 1e-9 * length * (alignment.sum(axis=1) + rest) + 1e-6
    for level, rotation in enumerate(_rotations(size)):
        turned = anchors @ rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
        parts = np.rint((turned - low) / step).astype(np.int64)
        held = code[:, level * words : (level + 1) * words]
        total = np.zeros(middle.shape, dtype=np.uint32)
        for plane in range(PLANES):
            bits = np.packbits((parts >> plane & 1).astype(bool), axis=1, bitorder="little").view(np.uint64)
            for word in range(words):
                total += np.bitwise_count(held[:, word] & bits[:, word, None]).astype(np.uint32) << np.uint32(plane)
        rounded = low + step * parts
        ones = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
        along = (2 * (low * ones + step * total) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(size)
        middle += alignment[:, level] * along
        reach += alignment[:, level] * np.linalg.norm(turned - rounded, axis=1, keepdims=True)
    return middle - reach, middle + reach


def _reaching(low: np.ndarray, high: np.ndarray, possible: np.ndarray, certain: np.ndarray, k: int) -> np.ndarray:
    """Possible rows that may belong to the k best, given rows that certainly qualify."""
    sure = low[certain]
    if len(sure) > k:
        possible = possible & (high >= np.partition(sure, -k)[-k])
    return np.flatnonzero(possible)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores, ties by smaller id; a repeated id counts once, with its best score."""
    order = np.lexsort((ids, ~scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


class _Rows:
    """Coded rows of one chunk."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids, self.labels, self.rest = (table.column(c).to_numpy() for c in ("id", "label", "rest"))
        self.vectors, self.code, self.alignment = (
            _matrix(table.column(c).combine_chunks(), t) for c, t in (("vector", np.int64), ("code", np.int64), ("alignment", np.float64))
        )
        self.code = self.code.view(np.uint64)
        self.first = np.zeros(len(self.ids), dtype=bool)
        self.first[np.unique(self.ids, return_index=True)[1]] = True


def _scan(batches: Iterator[pa.RecordBatch], folder: str, choose: Callable, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows that ``choose`` picks for every anchor, from each chunk of vectors."""

    def chunks():
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= CHUNK_ROWS:
                yield pa.Table.from_batches(held)
                held, count = [], 0
        if count:
            yield pa.Table.from_batches(held)

    for chunk in chunks():
        rows = _Rows(chunk)
        for block in parquet_batches(folder, ANCHOR_ROWS):
            vectors = _matrix(block.column("vector"), np.int64)
            lows, highs = intervals(vectors, rows.code, rows.alignment, rows.rest)
            found = [x for n, anchor in enumerate(block.drop_columns(["vector", "code"]).to_pylist()) for x in choose(rows, anchor, vectors[n], lows[n], highs[n])]
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _choose_positives(rows: _Rows, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    same = (rows.labels == anchor["label"]) & (rows.ids != anchor["id"])
    near = _reaching(low, high, same, same & rows.first, k)
    scores = rows.vectors[near] @ vector
    best = _best(rows.ids[near], scores, k)
    yield np.full(len(best), anchor["id"]), rows.ids[near][best], scores[best]


def _choose_negatives(rows: _Rows, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, band: tuple[int, int]):
    other = (rows.labels != anchor["label"]) & (rows.ids != anchor["id"])
    for positive in anchor["positives"]:
        least, most = (share * positive["score"] for share in band)
        possible = other & (100 * high >= least) & (100 * low <= most)
        certain = other & rows.first & (100 * low >= least) & (100 * high <= most)
        near = _reaching(low, high, possible, certain, k)
        scores = rows.vectors[near] @ vector
        inside = (100 * scores >= least) & (100 * scores <= most)
        near, scores = near[inside], scores[inside]
        best = _best(rows.ids[near], scores, k)
        yield (*(np.full(len(best), x) for x in (anchor["id"], positive["id"], positive["score"])), rows.ids[near][best], scores[best])


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives within a band below it.

    A score is the whole-number product of two vectors whose components were multiplied by
    256 and rounded down; it must fit a long. Positives are the rows of the anchor's label
    with the highest scores; negatives have another label and a score between ``band``
    percent of the positive's. Ties go to the smaller id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows take no part if their id, label or vector is NULL, if a component is NULL or not
    finite, or if the vector's length is not the one that most rows have. Rows under one id
    count once, with their best score, and never for an anchor of that id; of anchors under
    one id, the smallest is used. Empty tables give no rows.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(
            F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")
        )
        return rows.dropna().where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))

    def saved(df: DataFrame, name: str) -> tuple[DataFrame, str]:
        folder = new_run_dir(df.sparkSession, name)
        df.write.parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder), folder

    rows = usable(vectors)
    size = rows.where(F.size("vector") > 0).agg(F.mode(F.size("vector"), True)).first()[0] or 1
    coded, _ = saved(rows.where(F.size("vector") == size).mapInArrow(_encode, CODED), "codes")
    asked = usable(anchors).where(F.size("vector") == size).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    asked, folder = saved(asked.mapInArrow(_encode, CODED), "anchors")

    found = coded.mapInArrow(
        partial(_scan, folder=folder, choose=partial(_choose_positives, k=positives), names=["anchor", "id", "score"]), "anchor long, id long, score long"
    )
    # a repeated id may come from several tasks
    ranked = found.groupBy("anchor", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    pairs = ranked.withColumn("place", place).where(F.col("place") <= positives)
    pairs = pairs.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("id", "score"))).alias("positives"))
    _, folder = saved(asked.join(pairs, asked.id == pairs.anchor).drop("anchor"), "anchors-with-positives")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = coded.mapInArrow(
        partial(_scan, folder=folder, choose=partial(_choose_negatives, k=negatives, band=band), names=names), ", ".join(f"{n} long" for n in names)
    )
    found = found.groupBy(*names[:4]).agg(F.max("negative_score").alias("negative_score"))
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
