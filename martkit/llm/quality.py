"""Quality classifier: ordinal regression of graded ratings on hashed text features.

One weight vector scores a text; ordered thresholds turn the score into the
probability of every grade (cumulative logit link). Selection uses the probability
that the grade reaches a wanted level, ranking uses the expected grade.

Features are the distinct words and word beginnings of the whole text, the shares of
word shapes (runs of upper case, lower case, digits and symbols) and the share of words
that repeat the one before, each hashed into a fixed number of slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.words import mix, span_hashes, text_slices, word_spans

SLOT_BITS = 18
MAX_FIT_ROWS = 8_000
LEAST_EVIDENCE = 5.0
SHAPE_WEIGHT = 4.0
BEGINNING_BYTES = 4

# upper case, lower case and all non-ASCII letters, digits; every other byte is its own class
_shape = np.arange(256, dtype=np.uint8)
_shape[65:91], _shape[97:123], _shape[128:], _shape[48:58] = 65, 97, 97, 48
_not_letter = ~np.isin(_shape, (65, 97))
_plain = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by slot and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... by row."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, slot, value) of texts, a slice of rows at a time."""

    def slots(rows, hashes):
        return (rows.astype(np.uint64) << np.uint64(SLOT_BITS)) | (hashes >> np.uint64(64 - SLOT_BITS))

    for first, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets, _not_letter)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        words = span_hashes(data, starts, ends)
        beginnings = mix(span_hashes(data, starts, np.minimum(ends, starts + BEGINNING_BYTES)) + np.uint64(2))
        held = np.unique(np.concatenate([slots(rows, words), slots(rows, beginnings)]))

        starts, ends, firsts = word_spans(data, offsets)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        words = span_hashes(data, starts, ends)
        again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1])) + 1
        # the shape of a word is its bytes' classes without repeats
        classes = _shape[data]
        new = np.ones(len(data), dtype=bool)
        new[1:] = classes[1:] != classes[:-1]
        new[starts] = True
        at = np.concatenate([[0], np.cumsum(new)])
        shapes = mix(span_hashes(classes[new], at[starts], at[ends], _plain) + np.uint64(1))
        shares, count = np.unique(
            np.concatenate([slots(rows, shapes), slots(rows[again], np.zeros(len(again), np.uint64))]), return_counts=True
        )
        keys = np.concatenate([held, shares])
        row = (keys >> np.uint64(SLOT_BITS)).astype(np.int64)
        share = SHAPE_WEIGHT * count / np.diff(firsts)[row[len(held) :]]
        values = np.concatenate([np.ones(len(held)), share]).astype(np.float32)
        yield first + row, (keys & np.uint64(2**SLOT_BITS - 1)).astype(np.int32), values


def _feature_rows(batches):
    for batch in batches:
        for row, slot, value in _features(batch.column("text")):
            order = np.argsort(row, kind="stable")
            row, slot, value = row[order], slot[order], value[order]
            present, begin = np.unique(row, return_index=True)
            offsets = pa.array(np.append(begin, len(row)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("grade").take(pa.array(present)),
                    pa.ListArray.from_arrays(offsets, pa.array(slot)),
                    pa.ListArray.from_arrays(offsets, pa.array(value)),
                ],
                ["grade", "slots", "amounts"],
            )


def fit_rows(row: np.ndarray, slot: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int, steps: int = 250, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam on all rows at once.

    Only slots whose correlation with reaching some grade is LEAST_EVIDENCE standard
    errors or more get a weight; the many rare words of long texts would drown them otherwise.
    """
    n = len(grade)
    size = np.sqrt(np.bincount(slot, value**2, minlength=2**SLOT_BITS) + 1e-12)
    evidence = np.zeros(2**SLOT_BITS)
    for k in range(1, grades):
        apart = (grade >= k) - np.mean(grade >= k)
        found = np.bincount(slot, value * apart[row], minlength=2**SLOT_BITS) / (size * max(apart.std(), 1e-12))
        evidence = np.maximum(evidence, np.abs(found))
    telling = evidence[slot] > LEAST_EVIDENCE
    row, slot, value = row[telling], slot[telling], value[telling]
    weights, gaps = np.zeros(2**SLOT_BITS), np.zeros(grades - 1)
    # thresholds start at the grades' own frequencies
    below = np.clip([np.mean(grade <= k) for k in range(grades - 1)], 1e-3, 1 - 1e-3)
    start = np.log(below / (1 - below))
    gaps[0], gaps[1:] = start[0], np.log(np.maximum(np.diff(start), 1e-2))
    moments = [[np.zeros_like(weights), np.zeros_like(weights)], [np.zeros_like(gaps), np.zeros_like(gaps)]]

    def thresholds():
        return np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))

    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[slot] * value, minlength=n)
        edge = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        high, low = sigmoid(edge[grade + 1] - score), sigmoid(edge[grade] - score)
        chance = np.maximum(high - low, 1e-12)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.bincount(slot, (d_high - d_low)[row] * value, minlength=len(weights)) / n + ridge * weights
        by_edge = np.array([(d_low[grade == k + 1].sum() - d_high[grade == k].sum()) / n for k in range(grades - 1)])
        after = np.cumsum(by_edge[::-1])[::-1]  # a gap moves its own threshold and all later ones
        change = np.concatenate([after[:1], after[1:] * np.exp(gaps[1:])])
        for at, gradient, (mean, square), rate in ((weights, slope, moments[0], 0.1), (gaps, change, moments[1], 0.05)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(weights.astype(np.float32), thresholds())


def fit_ordinal(
    docs: DataFrame, ratings: DataFrame, grades: int, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_FIT_ROWS
) -> OrdinalModel:
    """Fit on at most ``max_rows`` rated documents, chosen by the hash of their ids.

    ``ratings`` has the id column and ``grade`` from 0 to ``grades - 1``; rows with a NULL
    in either are left out. With no rated document every grade is equally likely.
    """
    chosen = (
        ratings.select(F.col(id_column).alias("id"), F.col("grade").cast("int").alias("grade"))
        .where(f"id is not null and grade between 0 and {grades - 1}")
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rated = texts.join(F.broadcast(chosen), "id").select("grade", "text")
    found = rated.mapInArrow(_feature_rows, "grade int, slots array<int>, amounts array<float>").toArrow()
    if not found.num_rows:
        return OrdinalModel(np.zeros(2**SLOT_BITS, np.float32), np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1)))
    slots, amounts = (found.column(c).combine_chunks() for c in ("slots", "amounts"))
    row = np.repeat(np.arange(found.num_rows), slots.value_lengths().to_numpy())
    grade = found.column("grade").to_numpy()
    return fit_rows(row, slots.flatten().to_numpy(), amounts.flatten().to_numpy(), grade, grades)


def _grades(texts: pa.Array, model: OrdinalModel) -> pa.Array:
    score, seen = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
    for row, slot, value in _features(texts):
        score += np.bincount(row, model.weights[slot] * value, minlength=len(texts))
        seen[row] = True
    tails = model.tails(score) * seen[:, None]
    tail_lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * tails.shape[1]), pa.array(tails.ravel()))
    return pa.StructArray.from_arrays([pa.array(tails.sum(axis=1)), tail_lists], ["expected_grade", "tails"])


def grade_documents(docs: DataFrame, model: OrdinalModel, text_column: str = "text") -> DataFrame:
    """One row per document: ``row`` (all its columns), expected_grade and tails.

    ``tails[k]`` is the probability that the grade is above k. Texts that are NULL or hold
    no word have grade 0 with certainty.
    """

    # only the texts go to Python, and only the grades come back
    @F.arrow_udf("expected_grade double, tails array<double>")
    def grades(texts: pa.Array) -> pa.Array:
        return _grades(texts, model)

    graded = docs.select(F.struct("*").alias("row"), grades(F.col(text_column).cast("string")).alias("grades"))
    return graded.select("row", "grades.expected_grade", "grades.tails")
