"""Exact token counts without token ids: every distinct pre-token is counted once.

A document's count is the sum over its pre-tokens of frequency times the pre-token's
own count. The most used pre-tokens are looked up where the document is read; the rest
go through a join with the table of all distinct pre-tokens.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.pretokens import piece_encoder, piece_text, split_texts
from martkit.llm.tables import stored
from martkit.llm.words import SLICE_BYTES

SPECIAL = "<|endoftext|>"
COMMON_PIECES = 1 << 17


def _distinct(batches, special: str):
    for batch in batches:
        # longer slices repeat fewer pieces
        for _, points, starts, ends, hashes, _ in split_texts(batch.column("text"), special, 4 * SLICE_BYTES):
            distinct, first, uses = np.unique(hashes, return_index=True, return_counts=True)
            texts = [piece_text(points, starts[k], ends[k]) for k in first]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(texts, pa.string()), pa.array(uses)], ["piece", "text", "uses"])


def _count(batches, tokenizer_json: str, special: str):
    encoder = piece_encoder(tokenizer_json, special)
    for batch in batches:
        counts = [len(x) for x in encoder.encode(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("piece"), batch.column("uses"), pa.array(counts, pa.int64())], ["piece", "uses", "tokens"])


def _frequencies(batches, special: str, pieces: np.ndarray, tokens: np.ndarray):
    for batch in batches:
        column = batch.column("text")
        known, rest = np.zeros(len(column), np.int64), []
        for row, _, _, _, hashes, firsts in split_texts(column, special):
            place = np.minimum(np.searchsorted(pieces, hashes), len(pieces) - 1)
            common = pieces[place] == hashes
            sums = np.concatenate([[0], np.cumsum(np.where(common, tokens[place], 0))])
            known[row : row + len(firsts) - 1] = np.diff(sums[firsts])
            owner = (np.searchsorted(firsts, np.flatnonzero(~common), "right") - 1 + row).astype(np.int64)
            keys, uses = np.unique(np.stack([owner, hashes[~common].view(np.int64)]), axis=1, return_counts=True) if len(owner) else (np.empty((2, 0), np.int64), owner)
            rest.append(np.stack([*keys, uses]))
        owner, piece, uses = np.concatenate(rest, axis=1) if rest else np.empty((3, 0), np.int64)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32))
        pairs = pa.StructArray.from_arrays([pa.array(piece), pa.array(uses)], ["piece", "uses"])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(known), pa.ListArray.from_arrays(offsets, pairs)], ["row", "known", "rest"])


def count_tokens(docs: DataFrame, tokenizer_json: str, special: str = SPECIAL, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_bytes (UTF-8) and n_tokens of the whole text.

    NULL texts are empty and have no tokens; an occurrence of the ``special`` string is one
    token, as the tokenizer reads it. Repeated rows and NULL ids are counted each.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    ).select(F.struct("id", F.octet_length("text").cast("long").alias("n_bytes")).alias("row"), "text")
    pieces = rows.select("text").mapInArrow(partial(_distinct, special=special), "piece long, text string, uses long")
    pieces = pieces.groupBy("piece", "text").agg(F.sum("uses").alias("uses"))
    counted = pieces.mapInArrow(partial(_count, tokenizer_json=tokenizer_json, special=special), "piece long, uses long, tokens long")
    counted = stored(counted, "pre-tokens")
    common = counted.orderBy(F.desc("uses"), "piece").limit(COMMON_PIECES).select("piece", "tokens").toArrow()
    piece, tokens = (common.column(c).to_numpy() for c in ("piece", "tokens"))
    order = np.argsort(piece.view(np.uint64))
    piece, tokens = (np.append(x[order], 0) if not len(x) else x[order] for x in (piece.view(np.uint64), tokens))
    found = rows.mapInArrow(
        partial(_frequencies, special=special, pieces=piece, tokens=tokens),
        f"row {rows.schema['row'].dataType.simpleString()}, known long, rest array<struct<piece:bigint,uses:bigint>>",
    )
    # the number is stored with the row, so that it stays the same for both uses below
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "piece-frequencies")
    rest = found.select("number", F.inline("rest")).join(counted.select("piece", "tokens"), "piece")
    rest = rest.groupBy("number").agg(F.sum(F.col("uses") * F.col("tokens")).alias("more"))
    return found.select("number", "row", "known").join(rest, "number", "left").select(
        "row.id", "row.n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    )
