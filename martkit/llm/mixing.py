"""Temperature mixing of document sources.

A source's weight is its share of all tokens raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is bisected to the flattest mixture
that keeps a repetition limit, or to the one that reaches a target entropy. Every
source is then read in whole passes, each a random permutation of blocks of
documents, and one last pass that stops where the source's token budget is used up.

Everything is DataFrame functions. Documents are never shuffled: whether a document
belongs to a pass follows from its own hash and one row of figures for its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.tables import stored

BLOCK_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def source_weights(
    totals: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """Weight and number of passes of every source: (source, tokens, weight, passes).

    ``totals`` has one row per source and its tokens (1 or more). Without a ``budget`` of
    tokens the mixture is as long as it takes to read every source once. The exponent is
    the smallest whose most repeated source is read at most ``max_repeats`` times; with
    ``target_entropy`` (in bits) the largest whose weights have that entropy.
    """
    everything = Window.partitionBy("exponent")

    def weighted(exponents: list[float]) -> DataFrame:
        sized = totals.withColumn("exponent", F.explode(F.lit(exponents)))
        sized = sized.withColumn("mass", F.pow(F.col("tokens") / F.max("tokens").over(everything), "exponent"))
        sized = sized.withColumn("weight", F.col("mass") / F.sum("mass").over(everything))
        length = F.lit(budget) if budget is not None else F.max(F.col("tokens") / F.col("weight")).over(everything)
        return sized.withColumn("passes", F.col("weight") * length / F.col("tokens"))

    entropy, repeats = F.sum(-F.col("weight") * F.log2("weight")), F.max("passes")
    # both tests hold for a range of exponents that ends at the wanted one
    above = entropy >= target_entropy if target_entropy is not None else repeats > max_repeats * (1 + 1e-9)
    low, high = 0.0, 1.0
    for _ in range(4):  # each step cuts the interval into 64 parts
        step = (high - low) / 64
        grid = [low + k * step for k in range(1, 65)]
        last = weighted(grid).groupBy("exponent").agg(above.alias("above")).where("above").agg(F.max("exponent")).first()[0]
        low, high = (low, low + step) if last is None else (last, min(last + step, 1.0))
    exponent = low if target_entropy is not None else high
    chosen = weighted([exponent])
    return chosen.select("source", "tokens", "weight", "passes")


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixture, one row per document and pass.

    Columns: ``row`` (all columns of the document), source, weight, pass_no, block and
    place, the position in the mixture from 0 to 1. Reading in the order of place gives
    every source its weight all along. A document's tokens are its words and one end, so
    that blank and NULL texts count too; a NULL source is a source of its own. Repeated
    rows are drawn together.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source_column).alias("source"),
        (F.regexp_count(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit(_WORD)) + 1).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind)).alias("key"),
    )
    sizes = stored(rows.select("source", "tokens", "key"), "document-sizes")
    totals = stored(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    weights = stored(source_weights(totals, max_repeats, target_entropy, budget), "source-weights")
    weights = weights.withColumn("whole", F.floor(F.col("passes") + 1e-9)).withColumn(
        "rest", F.greatest(F.lit(0.0), (F.col("passes") - F.col("whole")) * F.col("tokens"))
    )
    cuts = stored(_last_pass_cuts(sizes, weights), "source-cuts")

    plan = weights.drop("tokens").withColumnRenamed("source", "of")
    plan = plan.join(cuts, plan.of.eqNullSafe(cuts.cut_source), "left").drop("cut_source")
    count = F.col("whole") + F.when(_order("key", "whole") <= F.col("cut"), 1).otherwise(0)
    drawn = (
        rows.join(plan, rows.source.eqNullSafe(plan.of))
        .withColumn("count", count.cast("int"))
        .where("count > 0")
        .withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    )
    order = _order("key", "pass_no")
    within = (order.cast("double") / 2.0**64 + 0.5) * F.when(F.col("pass_no") < F.col("whole"), 1.0).otherwise(
        F.col("passes") - F.col("whole")
    )
    return drawn.select("row", "source", "weight", "pass_no", _block(order).alias("block"), ((F.col("pass_no") + within) / F.col("passes")).alias("place"))


def _order(key: str, pass_no: str):
    """Place of a document in the permutation of one pass: blocks first, then documents."""
    return F.xxhash64(key, F.col(pass_no).cast("long"))


def _block(order):
    return F.shiftright(order, 64 - BLOCK_BITS)


def _last_pass_cuts(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Last place of every source's unfinished pass: whole blocks, then documents of one block."""
    last = weights.where("rest >= 1").select(F.col("source").alias("cut_source"), "whole", "rest")
    placed = sizes.join(last, sizes.source.eqNullSafe(last.cut_source)).select(
        "cut_source", "rest", "tokens", _order("key", "whole").alias("cut")
    )
    placed = placed.withColumn("block", _block(F.col("cut")))
    blocks = placed.groupBy("cut_source", "rest", "block").agg(F.sum("tokens").alias("size"))
    running = Window.partitionBy("cut_source").orderBy("block")
    blocks = blocks.withColumn("before", F.sum("size").over(running) - F.col("size"))
    edge = blocks.where("before <= rest and before + size > rest").select(
        F.col("cut_source").alias("edge_source"), F.col("block").alias("edge_block"), "before"
    )
    inside = placed.join(edge, placed.cut_source.eqNullSafe(edge.edge_source) & (placed.block == edge.edge_block))
    running = Window.partitionBy("cut_source").orderBy("cut").rangeBetween(Window.unboundedPreceding, 0)
    fits = inside.withColumn("used", F.col("before") + F.sum("tokens").over(running)).where("used <= rest")
    # where not even the first document of the edge block fits, the pass ends before that block
    start = edge.select("edge_source", F.shiftleft(F.col("edge_block").cast("long"), 64 - BLOCK_BITS).alias("cut"))
    return fits.select("cut_source", "cut").union(start).groupBy("cut_source").agg(F.max("cut").alias("cut"))
