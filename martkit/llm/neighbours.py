"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred, rotated so that signs lose as little as possible, and cut to one
bit per dimension; several such rotations make a code. A code is split into bytes, each
with an index of its own. Two codes within a Hamming radius agree to within
``radius // bytes`` bits in at least one byte, so probing all near values of every byte
retrieves every code within the radius. Those are ranked by exact distance.

Vectors are dealt into blocks with an index each, and every block of queries visits
every block of vectors, so that only each visit's nearest rows are passed on.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.tables import stored

FIT_ROWS = 8_000
ROTATIONS = 4
BLOCK_ROWS = 20_000
REACH = 0.985

_bits = np.array([bin(k).count("1") for k in range(256)], dtype=np.uint8)


class Codes:
    """Rotations learned on a sample, and the radius that holds REACH of its true neighbours."""

    def __init__(self, sample: np.ndarray, k: int, rounds: int = 25):
        rng = np.random.default_rng(0)
        self.mean = sample.mean(axis=0) if len(sample) else 0.0
        centred, size = sample - self.mean, sample.shape[1]
        self.rotations = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for _ in range(rounds if len(sample) else 0):
                u, _, v = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
                rotation = (u @ v).T
            self.rotations.append(rotation)
        codes, asked = self.encode(sample), range(0, len(sample), max(1, len(sample) // 200))
        near = []
        for q in asked:
            far = ((sample - sample[q]) ** 2).sum(axis=1)
            far[q] = np.inf
            near.append(_bits[codes[np.argsort(far, kind="stable")[:k]] ^ codes[q]].sum(axis=1, dtype=np.int64))
        self.radius = int(np.quantile(np.concatenate(near), REACH)) if near else 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = np.concatenate([(vectors - self.mean) @ r > 0 for r in self.rotations], axis=1)
        return np.packbits(signs, axis=1)


def _search(key, vectors: pa.Table, queries: pa.Table, codes: Codes, k: int) -> pa.Table:
    ids, asked = (t.column("id").to_numpy() for t in (vectors, queries))
    order = np.argsort(ids, kind="stable")
    points, wanted = (np.array(t.column("vector").to_pylist(), np.float64).reshape(len(t), -1) for t in (vectors, queries))
    found: list[list] = [[], [], []]
    if len(ids) and len(asked):
        ids, points = ids[order], points[order]
        held, probes = codes.encode(points), codes.encode(wanted)
        # an index per byte: rows sorted by value, and where each value begins
        index = [np.argsort(column, kind="stable") for column in held.T]
        begins = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(held.T, index)]
        reach = codes.radius // held.shape[1]
        for q, code in enumerate(probes):
            met = np.zeros(len(ids), dtype=bool)
            for rows, begin, value in zip(index, begins, code):
                for near in np.flatnonzero(_bits[np.arange(256) ^ value] <= reach):
                    met[rows[begin[near] : begin[near + 1]]] = True
            met = np.flatnonzero(met & (ids != asked[q]))
            apart = _bits[held[met] ^ code].sum(axis=1, dtype=np.int64)
            inside = met[apart <= codes.radius]
            if len(inside) < k:  # widen the radius until there are k
                others = np.flatnonzero(ids != asked[q])
                apart = _bits[held[others] ^ code].sum(axis=1, dtype=np.int64)
                inside = others[apart <= np.sort(apart)[min(k, len(apart)) - 1]] if len(apart) else others
            far = np.sqrt(((points[inside] - wanted[q]) ** 2).sum(axis=1))
            best = np.argsort(far, kind="stable")[:k]
            for column, values in zip(found, (np.full(len(best), asked[q]), ids[inside[best]], far[best])):
                column.append(values)
    query, vec, far = (np.concatenate(c) if c else np.empty(0) for c in found)
    return pa.table({"query_id": pa.array(query.astype(np.int64)), "vec_id": pa.array(vec.astype(np.int64)), "score": pa.array(far.astype(float))})


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) without NULL ids, and without NULL, zero or not wholly finite vectors."""
    vectors = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank, vec_id, score (Euclidean).

    A query does not find its own id. Ties go to the smaller id; all vectors must have the
    dimension that most of a sample of FIT_ROWS have, others take no part. Rows repeated
    under one id count once.
    """
    usable = usable_vectors(vectors, id_column, vector_column)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toArrow().column("vector").to_pylist()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(v) for v in sample]
    size = max(sorted(set(lengths)), key=lengths.count)
    codes = Codes(np.array([v for v in sample if len(v) == size]), k)

    def blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        df = stored(df.where(F.size("vector") == size).dropDuplicates(["id"]), name)
        count = df.count() // BLOCK_ROWS + 1
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), count

    held, held_blocks = blocks(usable, "held")
    asked, asked_blocks = blocks(usable_vectors(queries, id_column, vector_column), "asked")
    held = held.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1))))
    asked = asked.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(held_blocks - 1))))
    search = partial(_search, codes=codes, k=k)
    visits = held.groupBy("held", "asked").cogroup(asked.groupBy("held", "asked"))
    found = visits.applyInArrow(lambda key, a, b: search(key, a, b), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
