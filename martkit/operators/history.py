"""History keeping: type-2 versions, fingerprint change logs and latest-row selection.

Both history operators work on a *union* of the stored state (current versions or
latest logged rows) and any number of new source days, ranked per key in one
window. That gives the same rows as applying the days one by one, with one shuffle
on the key instead of one join per day, and it makes re-applying a day a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL_TIMESTAMP = "1900-01-01 00:00:00"
SENTINEL_DATE = "1900-01-01"


def sentinel(data_type: T.DataType) -> Column:
    """The value a NULL is compared as: '' for text, 1900-01-01 for times, false for
    booleans and -1 for numbers."""
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(SENTINEL_TIMESTAMP).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.lit(SENTINEL_DATE).cast("date")
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    if isinstance(data_type, T.NumericType):
        return F.lit(-1).cast(data_type)
    raise TypeError(f"no comparison sentinel for {data_type}")


def comparable(df: DataFrame, cols: Sequence[str], strict: bool = False) -> Column:
    """One struct of ``cols`` in which NULL is replaced by its type's sentinel.

    Two rows are unchanged exactly when these structs are equal. With ``strict``
    NULL stays NULL and the comparison is null-safe instead.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    if strict:
        return F.struct(*[F.col(c) for c in cols])
    return F.struct(*[F.coalesce(F.col(c), sentinel(types[c])).alias(c) for c in cols])


def row_changed(old: Column, new: Column) -> Column:
    """True when two :func:`comparable` structs differ (NULL-safe)."""
    return ~old.eqNullSafe(new)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are all present; empty strings pass."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (put descending columns for "newest").

    Spark plans this as a window group limit, so only the top row per key survives
    the sort in each partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_row_per_key(df: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Collapse exact repeats and fail the job when a key still has two rows.

    The check rides on the key column itself, so it cannot be pruned away and costs
    no extra job.
    """
    distinct = df.distinct()
    w = Window.partitionBy(*keys)
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(w))
    first = keys[0]
    guarded = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"{what}: key repeated with different values: "), F.col(first).cast("string"))),
    ).otherwise(F.col(first))
    return counted.withColumn(first, guarded.cast(df.schema[first].dataType)).drop("_n")


def _not_before_stored(rows: DataFrame, part: list[Column]) -> DataFrame:
    """Leave out source rows of days before the key's newest stored row.

    Those days are part of the stored state already, so applying one again must not
    compare its values with what came later.
    """
    in_order = Window.partitionBy(*part).orderBy("_origin", "load_date")
    stored_day = F.first(F.when(F.col("_origin") == 0, F.col("load_date"))).over(in_order)
    return (
        rows.withColumn("_stored_day", stored_day)
        .where((F.col("_origin") == 0) | F.col("_stored_day").isNull() | (F.col("load_date") >= F.col("_stored_day")))
        .drop("_stored_day")
    )


def _partition_key(df: DataFrame, keys: list[str], is_union: bool) -> list[Column]:
    """Window partitioning for a key, safe over a union of two inputs.

    When both inputs of a union are already hash-partitioned on the key, Spark
    may take the union as partitioned too and skip the exchange; on this Spark
    version that can split one key over two partitions. Partitioning a union on
    a struct of the keys forces one exchange that brings every key together.
    """
    if is_union:
        return [F.struct(*[F.col(k) for k in keys])]
    return [F.col(k) for k in keys]


def scd2_merge(
    history: DataFrame | None,
    sources: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    day_col: str = "load_date",
    strict: bool = False,
    together: str | None = None,
) -> DataFrame:
    """Apply one or more source days to a type-2 history and return the next history.

    ``history`` has the key, tracked, ``is_current`` and ``load_date`` columns (or is
    ``None`` for an empty history). ``sources`` holds at most one row per key and
    day, the day in ``day_col``. Days are applied in ascending order: a key without
    a current version gains one; a current version whose tracked values differ
    (NULL compared as its type's sentinel, see :func:`comparable`) is expired and a
    new current version is added; otherwise nothing happens. Keys missing from a
    day stay current and nothing is deleted. Versions keep the source values. Days
    before a key's current version are taken as applied, so applying any day again
    changes nothing.

    ``together`` names a column of both inputs that depends on the key alone. The rows are
    then brought together by it, and so are those of the result, which keeps the column.
    """
    keys, tracked = list(keys), list(tracked)
    value_cols = keys + tracked + ([together] if together else [])
    src = sources.select(*value_cols, F.col(day_col).cast("date").alias("load_date"), F.lit(1).alias("_origin"))
    if history is None:
        union = src
        expired = None
    else:
        current = history.where(F.col("is_current")).select(*value_cols, "load_date", F.lit(0).alias("_origin"))
        union = current.unionByName(src)
        expired = history.where(~F.col("is_current")).select(*value_cols, "is_current", "load_date")

    if together:
        union, part = union.repartition(F.col(together)), [F.col(together), *(F.col(k) for k in keys)]
    else:
        part = _partition_key(union, keys, history is not None)
    if history is not None:
        union = _not_before_stored(union, part)
    ordered = Window.partitionBy(*part).orderBy("_origin", "load_date")
    marked = union.withColumn("_cmp", comparable(union, tracked, strict)).withColumn(
        "_prev", F.lag("_cmp").over(ordered)
    )
    versions = marked.where(
        (F.col("_origin") == 0) | F.col("_prev").isNull() | row_changed(F.col("_prev"), F.col("_cmp"))
    )
    latest = Window.partitionBy(*part).orderBy(F.col("_origin").desc(), F.col("load_date").desc())
    flagged = versions.withColumn("is_current", F.row_number().over(latest) == 1).select(
        *value_cols, "is_current", "load_date"
    )
    return flagged if expired is None else expired.unionByName(flagged)


def capture_changes(
    log: DataFrame | None,
    sources: DataFrame,
    keys: Sequence[str],
    fingerprint: Column,
    day_col: str = "load_date",
) -> DataFrame:
    """Rows to append to a change log: keys not yet logged, or whose fingerprint
    differs from that of the key's latest logged row.

    ``sources`` may hold several days (one row per key and day), applied in
    ascending order; ``log`` rows carry ``load_date``. Days before a key's latest
    logged row are taken as applied. Returns only the new rows.
    """
    keys = list(keys)
    cols = [c for c in sources.columns if c != day_col]
    src = sources.select(*cols, F.col(day_col).cast("date").alias("load_date")).withColumn("_origin", F.lit(1))
    src = src.withColumn("_fp", fingerprint)
    if log is None:
        union = src
    else:
        newest = latest_per_key(log, keys, [F.col("load_date").desc()])
        union = newest.select(*cols, "load_date").withColumn("_origin", F.lit(0)).withColumn("_fp", fingerprint)
        union = union.unionByName(src)
    part = _partition_key(union, keys, log is not None)
    if log is not None:
        union = _not_before_stored(union, part)
    w = Window.partitionBy(*part).orderBy("_origin", "load_date")
    prev = F.lag("_fp").over(w)
    marked = union.withColumn("_prev", prev)
    return marked.where(
        (F.col("_origin") == 1) & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_fp")))
    ).select(*cols, "load_date")
