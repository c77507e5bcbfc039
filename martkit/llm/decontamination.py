"""Benchmark decontamination: find test items inside training documents.

Test items are cut into entries of at most ENTRY_WORDS words and indexed with BM25
weights, scaled so that an entry scores 1 against itself. Every document is read in
overlapping passages, each a query for all entries that score MIN_SCORE or more.

The search is block-max WAND on whole batches of passages. An entry that reaches the
score misses at most ``1 - MIN_SCORE`` of its weight, so its rarest words alone must
match by a known amount. Only the postings of those words are read: first the largest
weight per block of entries, summed by passage; then, in blocks that can still reach
the score, the entries themselves. What is retrieved is verified by the share of the
item's question and answer whose word runs occur in the document.

Large sets of items are searched in parts. Word weights come from the counts over all
items, so that scores do not depend on the parts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.llm.files import parquet_batches
from martkit.llm.tables import stored
from martkit.llm.words import shingle_set, span_hashes, text_slices, word_spans
from martkit.session import new_run_dir

ENTRY_WORDS = 64
BLOCK_ENTRIES = 8
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
SHINGLE_WORDS = 5
INDEX_BYTES = 16 << 20
K1, B = 1.2, 0.75

# words are runs of ASCII letters and digits and of all other non-ASCII bytes, so that
# punctuation glued to a copied passage does not hide it
_between = np.ones(256, dtype=bool)
for _a, _b in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _between[_a:_b] = False


def _words(column: pa.Array):
    for first, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets, _between)
        yield first, span_hashes(data, starts, ends), firsts


def _row_words(column: pa.Array) -> list[np.ndarray]:
    return [words[a:b] for _, words, firsts in _words(column) for a, b in zip(firsts[:-1], firsts[1:])]


def _entries(words: np.ndarray) -> list[np.ndarray]:
    return np.array_split(words, -(-len(words) // ENTRY_WORDS)) if len(words) else []


def _entry_words(batches):
    """Every distinct word of every entry; the first one of an entry carries the entry's length."""
    for batch in batches:
        parts, words, lengths = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        texts = zip(batch.column("part").to_pylist(), _row_words(batch.column("question")), _row_words(batch.column("answer")))
        for part, question, answer in texts:
            for entry in _entries(np.concatenate([question, answer])):
                words.append(np.unique(entry))
                parts.append(np.full(len(words[-1]), part))
                lengths.append(np.where(np.arange(len(words[-1])) == 0, len(entry), 0))
        columns = np.concatenate(parts), np.concatenate(words).view(np.int64), np.concatenate(lengths)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "word", "length"])


@dataclass
class WordCounts:
    """How many entries of the whole set hold a word, for the words of one part, and the set's size."""

    words: np.ndarray
    held: np.ndarray
    entries: int
    mean_length: float


@dataclass
class ItemIndex:
    """Inverted index of test items; postings are sorted by word."""

    item_ids: list
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    entry_item: np.ndarray
    entry_words: list[np.ndarray]
    entry_weights: list[np.ndarray]
    posting_words: np.ndarray
    posting_block: np.ndarray
    posting_weight: np.ndarray
    block_need: np.ndarray
    seen: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, counts_of: WordCounts, min_score: float) -> ItemIndex:
        questions, answers = (_row_words(items.column(c).combine_chunks()) for c in ("question", "answer"))
        entry_item, entry_words, lengths = [], [], []
        for k, words in enumerate(map(np.concatenate, zip(questions, answers))):
            for part in _entries(words):
                entry_item.append(k)
                entry_words.append(np.unique(part, return_counts=True))
                lengths.append(len(part))
        idf = np.log1p((counts_of.entries - counts_of.held + 0.5) / (counts_of.held + 0.5))
        weights, words, blocks, amounts = [], [], [], []
        need = np.full(-(-len(entry_words) // BLOCK_ENTRIES), np.inf)
        for k, (terms, counts) in enumerate(entry_words):
            norm = K1 * (1 - B + B * lengths[k] / counts_of.mean_length)
            weight = idf[np.searchsorted(counts_of.words, terms)] * counts * (K1 + 1) / (counts + norm)
            weight /= weight.sum()
            weights.append(weight)
            order = np.argsort(-weight, kind="stable")
            # the rarest words that hold all weight which may be missing and a third of the rest
            reach = np.cumsum(weight[order])
            taken = int(np.searchsorted(reach, 1 - min_score * 2 / 3)) + 1
            order = order[:taken]
            words.append(terms[order])
            amounts.append(weight[order])
            blocks.append(np.full(len(order), k // BLOCK_ENTRIES))
            need[k // BLOCK_ENTRIES] = min(need[k // BLOCK_ENTRIES], reach[len(order) - 1] - (1 - min_score))
        word, block, amount = (np.concatenate(x) if x else np.empty(0, t) for x, t in ((words, np.uint64), (blocks, np.int64), (amounts, float)))
        order = np.lexsort((-amount, block, word))
        word, block, amount = word[order], block[order], amount[order]
        largest = np.ones(len(word), dtype=bool)
        largest[1:] = (word[1:] != word[:-1]) | (block[1:] != block[:-1])
        seen = np.zeros(1 << 20, dtype=bool)
        seen[(word >> np.uint64(44)).astype(np.int64)] = True
        return cls(
            items.column("item_id").to_pylist(), questions, answers, np.array(entry_item, np.int64), [w for w, _ in entry_words], weights,
            word[largest], block[largest], amount[largest], need - 1e-9, seen,
        )

    def search(self, words: np.ndarray, firsts: np.ndarray, min_score: float) -> dict[tuple[int, int], float]:
        """(row, item) -> best score of a passage, for all entries that reach the score."""
        if not len(self.posting_words):
            return {}
        at = np.flatnonzero(self.seen[(words >> np.uint64(44)).astype(np.int64)])
        left, right = (np.searchsorted(self.posting_words, words[at], side) for side in ("left", "right"))
        at, left, count = at[right > left], left[right > left], (right - left)[right > left]
        row = np.searchsorted(firsts, at, "right") - 1
        posting = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        # passages start every ENTRY_WORDS words and are twice as long
        passage = (at - firsts[row]) // ENTRY_WORDS
        first_passage = np.concatenate([[0], np.cumsum(np.diff(firsts) // ENTRY_WORDS + 2)])
        passage = np.repeat(first_passage[row] + passage, count)
        blocks = len(self.block_need)
        key, inverse = np.unique((np.stack([passage, passage + 1], 1) * blocks + self.posting_block[posting][:, None]).ravel(), return_inverse=True)
        bound = np.bincount(inverse, np.repeat(self.posting_weight[posting], 2), minlength=len(key))
        best: dict[tuple[int, int], float] = {}
        for k in key[bound >= self.block_need[key % blocks]]:
            passage, block = divmod(int(k), blocks)
            row = int(np.searchsorted(first_passage, passage, "right")) - 1
            begin = firsts[row] + (passage - first_passage[row] - 1) * ENTRY_WORDS
            query = words[max(begin, firsts[row]) : min(begin + 2 * ENTRY_WORDS, firsts[row + 1])]
            for entry in range(block * BLOCK_ENTRIES, min((block + 1) * BLOCK_ENTRIES, len(self.entry_item))):
                score = float(self.entry_weights[entry][np.isin(self.entry_words[entry], query)].sum())
                if score >= min_score:
                    found = (row, int(self.entry_item[entry]))
                    best[found] = max(score, best.get(found, 0.0))
        return best

    def overlaps(self, item: int, words: np.ndarray) -> tuple[float, float, float]:
        """Share of the word runs of question, answer and both that occur in a text."""
        found = total = 0
        shares = []
        for part in (self.questions[item], self.answers[item]):
            runs = shingle_set(part, SHINGLE_WORDS)
            there = int(np.isin(runs, shingle_set(words, min(SHINGLE_WORDS, max(len(part), 1)))).sum()) if len(words) >= min(len(part), SHINGLE_WORDS) else 0
            shares.append(there / len(runs) if len(runs) else 0.0)
            found, total = found + there, total + len(runs)
        return (*shares, found / total if total else 0.0)


@lru_cache(maxsize=1)
def _load_index(folder: str, part: int, entries: int, mean_length: float, min_score: float) -> ItemIndex:
    """The index of one part, built by the worker that searches it and kept for its next task."""
    items, words = (pa.Table.from_batches(parquet_batches(f"{folder}/{name}/part={part}", 1 << 16)) for name in ("items", "words"))
    keys, held = words.column("key").to_numpy().view(np.uint64), words.column("held").to_numpy()
    order = np.argsort(keys)
    return ItemIndex.build(items, WordCounts(keys[order], held[order], entries, mean_length), min_score)


def _find(batches, load: Callable[[], ItemIndex], min_score: float, min_overlap: float, schema: pa.Schema):
    index = load()
    for batch in batches:
        found = []
        for first, words, firsts in _words(batch.column("text")):
            for (row, item), score in sorted(index.search(words, firsts, min_score).items()):
                question, answer, both = index.overlaps(item, words[firsts[row] : firsts[row + 1]])
                if both >= min_overlap:
                    found.append((first + row, index.item_ids[item], score, question, answer))
        rows, *columns = zip(*found) if found else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, schema.types))],
            ["row", *schema.names],
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """One row per document and test item that it contains.

    ``items`` has item_id, question and answer; either text may be NULL, and an item
    without words is found nowhere. Columns: ``row`` (all columns of the document),
    item_id, score, question_overlap, answer_overlap. Repeated rows are reported each.

    Items are stored in parts of about INDEX_BYTES of text, which tasks index where they
    search them; the documents are read once per part.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "benchmark-items")
    items = items.select("item_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("question", "answer")))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    part = F.pmod(F.monotonically_increasing_id(), F.lit(size // INDEX_BYTES + 1))
    items.withColumn("part", part).write.partitionBy("part").parquet(f"{folder}/items")
    stored_type = T.StructType([*items.schema, T.StructField("part", T.LongType())])
    words = spark.read.schema(stored_type).parquet(f"{folder}/items").mapInArrow(_entry_words, "part long, word long, length long")
    words = stored(words, "benchmark-words")
    entries, length = words.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("held"), F.collect_set("part").alias("parts"))
    held.select(F.col("word").alias("key"), "held", F.explode("parts").alias("part")).write.partitionBy("part").parquet(f"{folder}/words")

    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    id_field = items.schema["item_id"]
    schema = f"row {rows.schema['row'].dataType.simpleString()}, item_id {id_field.dataType.simpleString()}, score double, question_overlap double, answer_overlap double"
    id_type = spark.createDataFrame([], T.StructType([id_field])).toArrow().schema.field("item_id").type
    types = pa.schema([("item_id", id_type), *((c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap"))])
    found = spark.createDataFrame([], schema)
    for (part,) in words.select("part").distinct().orderBy("part").collect():
        load = partial(_load_index, folder, part, entries, length / entries, min_score)
        found = found.union(rows.mapInArrow(partial(_find, load=load, min_score=min_score, min_overlap=min_overlap, schema=types), schema))
    return found


def question_and_answer(items: DataFrame, text_column: str = "text") -> DataFrame:
    """Split item texts: the last sentence is the answer, what comes before the question."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    answer = F.regexp_extract(text, r"(?s)(?<=[.?!]\s{1,9})[^.?!]*[.?!]*\s*$", 0)
    question = text.substr(F.lit(1), F.length(text) - F.length(answer))
    return items.select("item_id", question.alias("question"), answer.alias("answer"))
