"""Word-pair language model with Katz backoff, counted and applied by joins.

Words are lower-cased; every text ends with an end token, which also stands before the
first word of a text. Every word has pair counts of its own. A pair seen in training
keeps its count but for a Good-Turing discount; the mass that the discounts free goes to
the unseen successors in proportion to their single-word probability, scaled so that all
successors of a word, the unknown word among them, sum to 1 exactly.

Every token is first scored as if its pair were unseen, or seen once in a training text,
and its word as unknown unless it is common. The stored tables then hold what other pairs
and words gain over that. The most used words and pairs are also held in memory, which
only saves looking them up in the tables.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.tables import stored_for_now
from martkit.llm.words import SLICE_BYTES, hashed_words, mix

COMMON_WORDS = 1 << 20
COMMON_PAIRS = 1 << 20
PART_BYTES = 1 << 20
DISCOUNTED = 5
END = np.uint64(1 << 63)
# items: words are negative longs, pairs of common words are below 2**61, documents
# begin at 2**61, and hashes of other pairs at 2**62
_WORD = np.uint64(1 << 63)
_DOCUMENT = 1 << 61
_PAIR = np.uint64(1 << 62)
GAINS = ["item", "uses", "gain", "trained"]
PAIR = ["before", "word", "uses", "asked"]


def _parts(batches):
    """Runs of rows of about PART_BYTES: the arrays made from their words take many times that."""
    for batch in batches:
        rows = max(batch.num_rows * PART_BYTES // max(batch.nbytes, 1), 1)
        for row in range(0, batch.num_rows, rows):
            yield batch.slice(row, rows)


def _items(column: pa.Array):
    """(first row, word items with an end after each text, index of each row's first item)."""
    # longer slices repeat fewer words
    for row, words, firsts in hashed_words(column, 4 * SLICE_BYTES):
        yield row, np.insert(words | _WORD, firsts[1:], END), firsts + np.arange(len(firsts))


def _spread(keys: np.ndarray) -> np.ndarray:
    """A different number for every key, whose leading bits are spread evenly."""
    return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


class Places:
    """Places of many 64-bit keys, which stand in the order of their :func:`_spread` numbers.

    A table by leading bits tells where to look; hardly any key is more than a step away
    from there, while a binary search would take twenty.
    """

    def __init__(self, keys: np.ndarray):
        bits = max(len(keys).bit_length() + 1, 2)
        self.shift = np.uint64(64 - bits)
        self.numbers = _spread(keys)
        counts = np.bincount((self.numbers >> self.shift).view(np.int64), minlength=1 << bits)
        self.begins = np.append(0, np.cumsum(counts)).astype(np.int32)
        # where a table entry is empty at the end; no number that is sought there equals it
        self.numbers = np.append(self.numbers, self.numbers[-1:])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        numbers = _spread(keys)
        slot = (numbers >> self.shift).view(np.int64)
        place, end = self.begins[slot], self.begins[slot + 1]
        found = self.numbers[place] == numbers
        left = np.flatnonzero(~found & (place + 1 < end))
        while len(left):
            place[left] += 1
            right = self.numbers[place[left]] == numbers[left]
            found[left] = right
            left = left[~right & (place[left] + 1 < end[left])]
        return np.where(found, place, -1).astype(np.int64)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal keys stand together, and where each distinct key begins in it."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def discounts(by_count: dict[int, int]) -> np.ndarray:
    """Share of a count that remains, for counts 0 to DISCOUNTED + 1 (and all above)."""
    n = [by_count.get(c, 0) for c in range(DISCOUNTED + 2)]
    keep = np.ones(DISCOUNTED + 2)
    tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / max(n[1], 1)
    for c in range(1, DISCOUNTED + 1):
        turing = (c + 1) * n[c + 1] / (c * n[c]) if n[c] else 1.0
        share = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        # too few pairs for Good-Turing: take half a count instead
        keep[c] = share if 0 < share < 1 else 1 - 0.5 / c
    return keep


def _least_common(by_count: dict[int, int], limit: int) -> int:
    """The smallest count that at most ``limit`` entries reach."""
    edge = max(by_count, default=0) + 1
    for count in sorted(by_count, reverse=True):
        limit -= by_count[count]
        if limit < 0:
            break
        edge = count
    return edge


class Words:
    """Single-word probabilities, and the common words with their counts.

    A common word's key is its place here; any other word's key is its item.
    """

    def __init__(self, common: pa.Table, by_count: dict[int, int]):
        items, uses = (common.column(c).to_numpy() for c in ("item", "uses"))
        order = np.argsort(_spread(items))
        self.items, self.uses = items.view(np.uint64)[order], uses[order]
        self.total, self.distinct = sum(c * n for c, n in by_count.items()), sum(by_count.values())
        # the unknown word gets the share of words seen once
        self.unknown = min(max(by_count.get(1, 0), 1) / (self.total + 1), 0.5) if self.total else 1.0
        self.totals, self.follow = np.ones(len(items)), np.zeros(len(items))

    @cached_property
    def places(self) -> Places:
        return Places(self.items)

    def slot_bits(self) -> int:
        """Bits of a pair's slot: a slot has about a million pairs at most, and there are 1,024 at least."""
        return max(10, (self.total >> 20).bit_length())

    def look_up(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of word items, and which of them are common."""
        if not len(self.items):
            return items.view(np.int64), np.zeros(len(items), bool)
        place = self.places.find(items)
        common = place >= 0
        return np.where(common, place, items.view(np.int64)), common

    def base(self, uses: np.ndarray) -> np.ndarray:
        """log10 of additively smoothed single-word probabilities."""
        return np.log10((uses + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def share(self, uses: np.ndarray) -> np.ndarray:
        """Probability of words by their counts; 0 is the unknown word."""
        return np.where(uses > 0, (1 - self.unknown) * uses / max(self.total, 1), self.unknown)

    def of(self, keys: np.ndarray, known: np.ndarray, others: pa.Array) -> np.ndarray:
        """Values of words: of common ones from ``known``, of others as joined to them."""
        values = others.fill_null(0).to_numpy(zero_copy_only=False)
        return np.where(keys >= 0, known[np.maximum(keys, 0)], values) if len(known) else values


def _before(keys: np.ndarray, firsts: np.ndarray, end: np.int64) -> np.ndarray:
    """Key of the word before each; the end token stands before a text's first word."""
    before = np.empty_like(keys)
    before[1:] = keys[:-1]
    before[firsts[:-1]] = end
    return before


def _pair_items(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    hashed = mix(mix(before.view(np.uint64)) + word.view(np.uint64)) >> np.uint64(2) | _PAIR
    return np.where((before >= 0) & (word >= 0), before << 30 | word, hashed.view(np.int64))


def _count_words(batches):
    for batch in batches:
        for _, items, _ in _items(batch.column("text")):
            item, uses = np.unique(items, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(item.view(np.int64)), pa.array(uses)], ["item", "uses"])


def _count_pairs(batches, words: Words):
    """Pairs of each part with their counts: a row per slot, which is told by a hash of the pair."""
    bits = words.slot_bits()
    end = words.look_up(np.array([END]))[0][0]
    for batch in _parts(batches):
        held_out = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        for row, items, firsts in _items(batch.column("text")):
            word = words.look_up(items)[0]
            before = _before(word, firsts, end)
            # in the order of hashes, the pairs of a slot stand together
            hashed = mix(_pair_items(before, word).view(np.uint64))
            order, begin = _runs(hashed)
            first = order[begin]
            slot, start = np.unique(hashed[first] >> np.uint64(64 - bits), return_index=True)
            offsets = pa.array(np.append(start, len(first)).astype(np.int32))
            held = np.repeat(held_out[row : row + len(firsts) - 1], np.diff(firsts))
            uses, asked = (np.add.reduceat(x[order], begin, dtype=np.int64) for x in (~held, held))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (before[first], word[first], uses, np.minimum(asked, 1))]
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), *lists], ["slot", *PAIR])


def _sum_pairs(slot: pa.Table) -> pa.Table:
    """The pairs of a slot that occur in training texts, each once."""
    before, word, uses, asked = (pc.list_flatten(slot.column(c)).to_numpy() for c in PAIR)
    order, begin = _runs(_pair_items(before, word))
    first = order[begin]
    uses, asked = (np.add.reduceat(x[order], begin) for x in (uses, asked))
    seen = uses > 0
    return pa.table([x[seen] for x in (before[first], word[first], uses, np.minimum(asked, 1))], PAIR)


def _sum_contexts(batches, words: Words, keep: np.ndarray):
    for batch in batches:
        before, word, uses = (batch.column(c).to_numpy() for c in ("before", "word", "uses"))
        share = words.share(words.of(word, words.uses, batch.column("word_uses")))
        keys, place = np.unique(before, return_inverse=True)
        sums = [np.bincount(place, x, len(keys)) for x in (uses * keep[np.minimum(uses, DISCOUNTED + 1)], share)]
        total = np.bincount(place, uses, len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, total, *sums)], ["word", "uses", "kept", "covered"])


def _pair_gains(batches, words: Words, keep: np.ndarray):
    """What pairs gain over unseen ones, and over pairs seen once: (item, uses, gain, trained), without uses."""
    for batch in batches:
        before, word, uses = (batch.column(c).to_numpy() for c in ("before", "word", "uses"))
        share = words.share(words.of(word, words.uses, batch.column("word_uses")))
        kept = uses * keep[np.minimum(uses, DISCOUNTED + 1)]
        gain = np.log10(kept / words.of(before, words.totals, batch.column("before_total")) / share) - words.of(before, words.follow, batch.column("before_follow"))
        yield pa.RecordBatch.from_arrays([pa.array(_pair_items(before, word)), pa.nulls(len(uses), pa.int64()), pa.array(gain), pa.array(np.log10(kept / keep[1]))], GAINS)


def _score(batches, words: Words, once: float, common_pairs: np.ndarray, common_gains: np.ndarray):
    end = words.look_up(np.array([END]))[0][0]
    places = Places(common_pairs)
    # what a common word adds as a word and as the one before the next; the last entry is the unknown word
    base = np.append(words.base(words.uses), words.base(np.zeros(1)))
    own = np.append(np.log10(words.share(words.uses)) + words.follow, np.log10(words.unknown))
    own = np.stack([own, np.log10(once) - np.append(np.log10(words.totals), 0)])
    for batch in _parts(batches):
        rows, trained = len(batch.column("text")), ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        sums, rest = np.zeros((4, rows)), []
        for row, items, firsts in _items(batch.column("text")):
            keys, common = words.look_up(items)
            pairs, place = _pair_items(_before(keys, firsts, end), keys), np.where(common, keys, -1)
            at = places.find(pairs)
            found = at >= 0
            kind = np.repeat(trained[row : row + len(firsts) - 1], np.diff(firsts)).astype(np.int64)
            score = own[kind, place] + np.where(found, common_gains[kind, at], 0)
            for k, values in enumerate((np.ones(len(items)), common, base[place], score)):
                sums[k, row : row + len(firsts) - 1] = np.add.reduceat(values.astype(float), firsts[:-1])
            owner = np.repeat(np.arange(len(firsts) - 1) + row, np.diff(firsts))
            rest += [(owner[~common], keys[~common]), (owner[~found], pairs[~found])]
        owner, item = (np.concatenate(x) if x else np.empty(0, np.int64) for x in zip(*rest)) if rest else (np.empty(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        offsets = pa.array(np.searchsorted(owner[order], np.arange(rows + 1)).astype(np.int32))
        figures = pa.StructArray.from_arrays(
            [batch.column("id"), batch.column("held_out"), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])],
            ["id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )
        yield pa.RecordBatch.from_arrays([figures, pa.ListArray.from_arrays(offsets, pa.array(item[order]))], ["figures", "rest"])


def _stored_alone(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Store a table and drop the shuffle files it was made from: (the table, what removes it)."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return stored_for_now(df, name)
    finally:
        conf.set(key, before)


def _with_words(function, shared: Broadcast, **settings):
    """``function`` for tasks, which read its words from a broadcast variable: one copy serves all steps."""
    return lambda batches: function(batches, words=shared.value, **settings)


def _by_count(table: DataFrame) -> dict[int, int]:
    return {r["uses"]: r["count"] for r in table.groupBy("uses").count().collect()}


def learn(rows: DataFrame) -> tuple[Words, float, tuple[np.ndarray, np.ndarray], DataFrame]:
    """The model of texts (text, held_out): common words, what is kept of a pair seen once,
    common pairs with their gains, and the table.

    The table has the gains of the pairs and words that are not held in memory (item, uses,
    gain in texts held out, gain in training texts); uses is NULL for pairs. Pairs seen once
    are left out if no held-out text has them: for their training text they gain nothing.
    """
    training = rows.where("not held_out").select("text")
    single, remove_words = _stored_alone(training.mapInArrow(_count_words, "item long, uses long").groupBy("item").agg(F.sum("uses").alias("uses")), "words")
    by_count = _by_count(single)
    edge = _least_common(by_count, COMMON_WORDS)
    words = Words(single.where(F.col("uses") >= edge).toArrow(), by_count)
    others = single.where(F.col("uses") < edge).select(F.col("item").alias("word"), F.col("uses").alias("word_uses"))

    counted = copy.copy(words)
    counted.totals = counted.follow = None  # not known yet
    shared = rows.sparkSession.sparkContext.broadcast(counted)
    pairs = rows.select("text", "held_out").mapInArrow(_with_words(_count_pairs, shared), "slot int, before array<long>, word array<long>, uses array<long>, asked array<long>")
    pairs = pairs.groupBy("slot").applyInArrow(_sum_pairs, "before long, word long, uses long, asked long")
    pairs, remove_pairs = _stored_alone(pairs.sortWithinPartitions("before", "word"), "pairs")
    by_count = _by_count(pairs)
    keep = discounts(by_count)

    # only pairs with a word that is not in memory are joined to the tables of words
    sized = pairs.where("word >= 0").withColumn("word_uses", F.lit(None).cast("long")).unionByName(pairs.where("word < 0").join(others, "word"))
    contexts = sized.mapInArrow(_with_words(_sum_contexts, shared, keep=keep), "word long, uses long, kept double, covered double")
    contexts = contexts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("uses", "kept", "covered")))
    # counts without any discount still leave one count to the unseen
    contexts = contexts.withColumn("total", F.when(F.col("kept") < F.col("uses"), F.col("uses")).otherwise(F.col("uses") + 1).cast("double"))
    contexts, remove_contexts = _stored_alone(contexts.select("word", "uses", "total", F.log10((1 - F.col("kept") / F.col("total")) / (1 - F.col("covered"))).alias("follow")), "contexts")
    common = contexts.where("word >= 0").toArrow()
    shared.destroy()
    place = common.column("word").to_numpy()
    words.totals[place], words.follow[place] = (common.column(c).to_numpy() for c in ("total", "follow"))

    others = contexts.where("word < 0")
    after = others.select("word", F.col("uses").alias("word_uses"))
    ahead = others.select(F.col("word").alias("before"), F.col("total").alias("before_total"), F.col("follow").alias("before_follow"))
    none = {"word_uses": F.lit(None).cast("long"), "before_total": F.lit(None).cast("double"), "before_follow": F.lit(None).cast("double")}
    shared = rows.sparkSession.sparkContext.broadcast(words)
    gains = _with_words(_pair_gains, shared, keep=keep)
    result = "item long, uses long, gain double, trained double"
    edge = _least_common(by_count, COMMON_PAIRS)
    inner = pairs.where("before >= 0 and word >= 0").withColumns(none)
    often = inner.where(F.col("uses") >= edge).mapInArrow(gains, result).toArrow()
    item, *both = (often.column(c).to_numpy() for c in ("item", "gain", "trained"))
    order = np.argsort(_spread(item))
    often = (item[order], np.stack(both)[:, order]) if len(item) else (np.array([-1]), np.zeros((2, 1)))

    pairs, inner = (x.where("uses > 1 or asked > 0") for x in (pairs, inner))
    one = pairs.where("before >= 0 and word < 0").join(after, "word").withColumns({k: none[k] for k in ("before_total", "before_follow")})
    two = pairs.where("before < 0").join(ahead, "before")
    two = two.where("word >= 0").withColumn("word_uses", none["word_uses"]).unionByName(two.where("word < 0").join(after, "word"))
    table = inner.where(F.col("uses") < edge).unionByName(one).unionByName(two).mapInArrow(gains, result)
    share = F.col("uses") * float((1 - words.unknown) / max(words.total, 1))
    gained = F.log10(share) + F.col("follow") - float(np.log10(words.unknown))
    table, _ = _stored_alone(table.union(others.select("word", "uses", gained, -F.log10("total"))), "gains")
    shared.destroy()
    for remove in (remove_words, remove_pairs, remove_contexts):
        remove()
    return words, float(keep[1]), often, table


def score_documents(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from documents that are not ``held_out`` (a boolean column) and score all.

    One row per document: id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (additive smoothing of single words) and score, both log10 of
    the whole text's probability. NULL and blank texts are one end token. Repeated rows and
    NULL ids are scored each. Without training texts only the unknown word has probability.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("string").alias("text"))
    words, once, (pairs, gains), table = learn(rows)
    figures = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = rows.mapInArrow(
        partial(_score, words=words, once=once, common_pairs=pairs, common_gains=gains), f"figures struct<{figures.replace(' ', ':').replace(',:', ',')}>, rest array<long>"
    ).withColumn("number", F.monotonically_increasing_id())
    # an item of its own stands for the document itself and carries its figures
    own = F.col("number") + F.lit(_DOCUMENT)
    items = scored.select("number", "figures", F.col("figures.held_out").alias("unseen"), F.explode(F.concat(F.array(own), "rest")).alias("item"))
    items = items.withColumn("figures", F.when(F.col("item") == own, F.col("figures")))
    gain = F.when(F.col("unseen"), F.col("gain")).otherwise(F.col("trained"))
    base = F.log10((F.col("uses") + 0.1) / 0.1)  # over a word that was never seen
    # single columns instead of the struct, and a table that is hashed: the items need no sorting
    own_figures = [F.max(f"figures.{c}").alias(c) for c in scored.schema["figures"].dataType.names]
    total = items.join(table.hint("shuffle_hash"), "item", "left").groupBy("number").agg(
        *own_figures, F.count("uses").alias("known"), *(F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in (("base", base), ("gain", gain)))
    )
    return total.select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("base")).alias("base_score"), (F.col("score") + F.col("gain")).alias("score"),
    )
