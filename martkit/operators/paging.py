"""Walking paged listings that were fetched page by page.

A listing is ``(project_id, endpoint, parent_id)``; its pages are requests with
``page_no`` 1, 2, ... resolved to a ``result``. The walk is expressed as windows
over the stored pages instead of a loop:

* an item is *new* unless an earlier item of the listing (by page, then position)
  had the same non-NULL id; items without an id are always new;
* the walk stops at the first page that is failed or absent (the listing then
  yields nothing), empty, without a new item, or shorter than its page size (that
  page is kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTING = ["project_id", "endpoint", "parent_id"]
DEFAULT_PAGE_SIZE = 100


def join_listing(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the listing key with NULL parents matching each other."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in LISTING], *[c for c in right.columns if c not in LISTING])
    cond = None
    for c in LISTING:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in LISTING])


def page_items(result: Column, list_key: str) -> Column:
    """Items of a page: ``result`` if it is an array, else its ``list_key`` member if
    that is an array, else none."""
    return F.coalesce(
        F.try_variant_get(result, "$", "array<variant>"),
        F.try_variant_get(result, f"$.{list_key}", "array<variant>"),
    )


def walk_listings(listings: DataFrame, pages: DataFrame, list_key: str) -> tuple[DataFrame, DataFrame]:
    """Walk every listing in ``listings`` over its resolved ``pages``.

    ``listings`` holds the listing key columns; ``pages`` the resolved requests
    (:func:`martkit.sources.api.resolve_requests`) of the same endpoint. Returns
    ``(items, stats)``: the kept items (listing key, ``page_no``, ``pos``, ``item``
    variant) and one stats row per listing (``pages_read``, ``items_kept``,
    ``complete``).
    """
    exploded = pages.select(
        *LISTING,
        "page_no",
        F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
        "ok",
        F.posexplode_outer(page_items(F.col("result"), list_key)).alias("pos", "item"),
    )
    with_id = exploded.withColumn("_id", F.try_variant_get(F.col("item"), "$.id", "bigint"))
    # Only items with an id need the first-occurrence window; items without one are
    # always new, and keeping them out of the window keeps a listing full of id-less
    # items from landing in a single window group.
    first_w = Window.partitionBy(*LISTING, "_id").orderBy("page_no", "pos")
    identified = with_id.where(F.col("_id").isNotNull()).withColumn("_new", F.row_number().over(first_w) == 1)
    anonymous = with_id.where(F.col("_id").isNull()).withColumn("_new", F.col("item").isNotNull())
    items = identified.unionByName(anonymous)
    per_page = items.groupBy(*LISTING, "page_no").agg(
        F.first("page_size").alias("page_size"),
        F.bool_and("ok").alias("ok"),
        F.count("item").alias("n_items"),
        F.count(F.when(F.col("_new"), 1)).alias("n_new"),
    )
    # a response without a page number belongs to no step of the walk
    walked = join_listing(listings.select(*LISTING).distinct(), per_page.where(F.col("page_no").isNotNull()), "left")
    w = Window.partitionBy(*LISTING).orderBy("page_no")
    ranked = walked.withColumn("rn", F.when(F.col("page_no").isNotNull(), F.row_number().over(w)))
    absent = F.col("rn").isNotNull() & (F.col("page_no") != F.col("rn"))
    failed = ~F.col("ok")
    stops = (F.col("n_items") == 0) | (F.col("n_new") == 0) | (F.col("n_items") < F.col("page_size"))
    kind = (
        F.when(F.col("rn").isNull(), F.lit(None))
        .when(absent, F.lit("absent"))
        .when(failed, F.lit("failed"))
        .when(stops, F.lit("stop"))
    )
    upto = Window.partitionBy(*LISTING).orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    terminal = ranked.withColumn("kind", kind).withColumn("_new_so_far", F.sum("n_new").over(upto))
    per_listing = terminal.groupBy(*LISTING).agg(
        F.min(F.when(F.col("kind").isNotNull(), F.struct("rn", "kind", "page_no", "_new_so_far"))).alias("t"),
        F.max("rn").alias("max_rn"),
    )
    complete = F.coalesce(F.col("t.kind") == "stop", F.lit(False))
    outcome = per_listing.select(
        *LISTING,
        F.coalesce(F.col("t.rn"), F.coalesce(F.col("max_rn"), F.lit(0)) + 1).cast("int").alias("pages_read"),
        F.when(complete, F.col("t._new_so_far")).otherwise(F.lit(0)).cast("long").alias("items_kept"),
        complete.alias("complete"),
        F.when(complete, F.col("t.page_no")).alias("last_page"),
    )
    kept = join_listing(
        items.where(F.col("_new")), outcome.where("complete").select(*LISTING, "last_page"), "inner"
    ).where(F.col("page_no") <= F.col("last_page"))
    kept_items = kept.select(*LISTING, "page_no", "pos", "item")
    stats = outcome.select(*LISTING, "pages_read", "items_kept", "complete")
    return kept_items, stats
