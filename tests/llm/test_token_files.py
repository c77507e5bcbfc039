"""Token files: exact round trips, and ids equal to the tokenizer's on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.llm import token_files
from martkit.llm.tables import stored
from martkit.llm.token_files import pack_segment, read_token_index, unpack_segment, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts full of white space, quotes, scripts and control strings."""
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "'s", "'re", "'ll", "'", "''", "x", "don't", "l'll", "12", "½", "é", "漢字", "🙂", "!?", "'d ", "\u200d", "_", "<|endoftext|>", "<|", "\r\n", "'ve've", "١٢"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    return [*texts, "", None, " ", "'", "'s", "a" * 5000, "word " * 60_000, "<|endoftext|>", "x  <|endoftext|> y"]


def test_ids_equal_the_tokenizers(spark, monkeypatch):
    texts = odd_texts()
    rows = [(len(texts) - k, t, "clash") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string")
    with open(TOKENIZER, encoding="utf-8") as file:
        segments = write_token_files(df, file.read(), end_id=0)
    found = {r.doc_id: r for r in read_token_index(segments).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(found) == len(texts)
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == expected, repr(text)[:200]
        start += len(ids)


@pytest.mark.parametrize("size", [1, 1023, 1024, 1025, 4097, 30_000])
def test_segment_round_trip_and_damage(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, size), 60_000).astype(np.uint32)
    ids[size // 3 : size // 2] = np.resize(ids[:50], size // 2 - size // 3)
    packed = pack_segment(pa.array([7, None]), np.array([size - 1, 1]), ids)
    index, back = unpack_segment(packed)
    assert np.array_equal(back, ids) and index.to_pydict() == {"doc_id": [7, None], "n_tokens": [size - 1, 1]}
    assert size < 30_000 or len(packed) < 2 * size
    with pytest.raises(ValueError):
        unpack_segment(packed[:-12] + bytes(255 - b for b in packed[-12:-6]) + packed[-6:] if size > 1 else b"x" + packed[1:])


def test_a_block_of_one_id_keeps_its_counts_apart():
    ids = np.full(3000, 50_000, np.uint32)
    packed = pack_segment(pa.array([1]), np.array([3000]), ids)
    assert np.array_equal(unpack_segment(packed)[1], ids) and len(packed) < 1000
    model = token_files._Model(1)
    for _ in range(token_files.BLOCK_TOKENS):
        model.predict(1)
        model.update(ids[:1], np.array([True]), np.array([False]))
    counts = model.counts[model.state[0]]
    # seen 4 times and right once before the first id
    assert int(counts) & 0xFFFF == (int(counts) >> 16 & 0xFFFF) + 3 > 8000 and int(counts) >> 32 == 1


def test_token_files_keep_the_order_of_the_mixture(spark):
    docs = spark.createDataFrame([(k, f"text {k}", "small" if k % 10 == 0 else "large") for k in range(300)], "doc_id long, text string, source string")
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "mixture")
    found = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in mixed.orderBy("place", "doc_id").collect()]
    assert len(found) > 300 and [r.doc_id for r in found] != sorted(r.doc_id for r in found)


def test_empty_table(spark):
    with open(TOKENIZER, encoding="utf-8") as file:
        segments = write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), end_id=0)
    assert read_token_index(segments).count() == 0
