"""Type-2 histories as catalog tables in two parts: expired and current versions.

Current versions lie in buckets of their keys, one partition each, and a run writes only
the buckets in which a version changed. Versions that it expires go to a partition named
after the day that expired them; no other expired version is read or written again.

New partitions are written to a fresh folder before the table is pointed at them, so a
write that fails changes nothing and running readers finish on the old files. The expired
versions are published first: should a run end between the two, applying its day again
completes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.history import scd2_merge, sentinel
from martkit.session import new_run_dir

BUCKETS = 16
BUCKETS_PROPERTY = "history.buckets"
# keys of a bucket are merged in so many groups, each by one task
SLOTS = 4
# technical columns beside the versions' own; the slot is not stored
DIGEST, PART, SLOT = "row_digest", "part", "_slot"


def _digest(df: DataFrame, tracked: Sequence[str]) -> Column:
    """Fingerprint in which NULL equals its type's sentinel.

    JSON leaves NULLs out, so a column added later does not change the fingerprint of
    rows that have no value in it.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.sha2(F.to_json(F.struct(*(F.nullif(F.col(c), sentinel(types[c])).cast("string").alias(c) for c in tracked))), 256)


def _value_columns(stored: DataFrame) -> list[str]:
    return [c for c in stored.columns if c not in ("is_current", "load_date", DIGEST, PART)]


def is_history(spark: SparkSession, table: str) -> bool:
    """Whether a catalog table was made by :func:`merge_history`."""
    return any(row["key"] == BUCKETS_PROPERTY for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions of a stored history: its columns, then is_current and load_date."""
    stored = spark.table(table)
    return stored.select(*_value_columns(stored), "is_current", "load_date")


def _changing(stored: DataFrame, sources: DataFrame, keys: list[str], tracked: list[str]) -> DataFrame:
    """The source rows of keys that are new or have a change, written out as they are read twice.

    Of the stored versions only keys, days and fingerprints are compared.
    """
    held = stored.where("is_current").select(*(F.col(k).alias(f"held_{k}") for k in keys), F.col("load_date").alias("since"), F.col(DIGEST).alias("held"))
    compared = sources.withColumn(DIGEST, _digest(sources, tracked)).join(held, [F.col(k) == F.col(f"held_{k}") for k in keys], "left")
    changed = F.expr(f"held is null or (load_date >= since and {DIGEST} <> held)")
    # a later day may bring back the stored values, so all days of the key count
    compared = compared.withColumn("changing", F.max(changed).over(Window.partitionBy(*keys)))
    path = new_run_dir(stored.sparkSession, "history-changes")
    compared.where("changing").select(*keys, *tracked, "load_date").write.parquet(path)
    return stored.sparkSession.read.schema(sources.select(*keys, *tracked, "load_date").schema).parquet(path)


def _publish(spark: SparkSession, table: str, versions: DataFrame) -> None:
    """Write partitions to a fresh folder and point the table at them, expired versions first."""
    path = new_run_dir(spark, table)
    # fingerprints and texts are most of a version, and every day writes the current ones again
    versions.write.partitionBy("is_current", PART).parquet(path, compression="zstd")
    written = spark.read.schema(versions.schema).parquet(path).select("is_current", PART).distinct().orderBy("is_current", PART)
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = []
    for is_current, part in written.collect():
        folder = f"is_current={str(is_current).lower()}/{PART}={part}"
        partition, location = f"PARTITION (is_current = {is_current}, {PART} = '{part}')", f"LOCATION '{path}/{folder}'"
        if folder in known:
            if added:
                spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
                added = []
            spark.sql(f"ALTER TABLE {table} {partition} SET {location}")
        else:
            added.append(f"{partition} {location}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    spark.catalog.refreshTable(table)


def merge_history(
    spark: SparkSession, table: str, sources: DataFrame, keys: Sequence[str], tracked: Sequence[str], buckets: int = BUCKETS
) -> DataFrame:
    """Apply source days to the type-2 history stored as the catalog table ``table``.

    The table is created by the first call, with ``buckets`` partitions of current
    versions: choose as many as make a bucket a few hundred megabytes. Columns added to it
    since are tracked too; a source without them leaves them NULL. See
    :func:`~martkit.operators.history.scd2_merge` for the rules. Returns all versions.
    """
    keys, tracked = list(keys), list(tracked)
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
        buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('{BUCKETS_PROPERTY}')").first()["value"])
        for field in stored.schema:
            if field.name in _value_columns(stored) and field.name not in keys + tracked:
                tracked.append(field.name)
                if field.name not in sources.columns:
                    sources = sources.withColumn(field.name, F.lit(None).cast(field.dataType))
    else:
        stored = None
        fields = {f.name: f.dataType.simpleString() for f in sources.schema}
        columns = ", ".join(f"`{c}` {fields[c]}" for c in keys + tracked)
        spark.sql(
            f"CREATE TABLE {table} ({columns}, load_date date, {DIGEST} string, is_current boolean, {PART} string) USING parquet "
            f"PARTITIONED BY (is_current, {PART}) TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}') LOCATION '{new_run_dir(spark, table)}'"
        )

    slot = F.pmod(F.xxhash64(*keys), F.lit(buckets * SLOTS))
    history, earlier = None, None
    if stored is not None:
        sources = _changing(stored, sources, keys, tracked)
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("string")
        found = sources.groupBy().agg(F.collect_set(bucket), F.collect_set(F.col("load_date").cast("string"))).first()
        if not found[0]:
            return read_history(spark, table)
        # with a constant flag Spark sees that no expired version follows, and keeps the rows where the merge has brought them
        history = stored.where(F.col(PART).isin(found[0]) & F.col("is_current")).withColumns({SLOT: slot, "is_current": F.lit(True)})
        # of a day that was applied before in part, what it expired then is kept
        earlier = stored.where(~F.col("is_current") & F.col(PART).isin(found[1]))

    versions = scd2_merge(history, sources.withColumn(SLOT, slot), keys, tracked, together=SLOT)
    next_day = F.lead("load_date").over(Window.partitionBy(SLOT, *keys).orderBy("load_date"))
    part = F.when(F.col("is_current"), F.pmod(SLOT, F.lit(buckets)).cast("string")).otherwise(next_day.cast("string"))
    versions = versions.withColumn(DIGEST, _digest(versions, tracked)).withColumn(PART, part)
    order = [*keys, *tracked, "load_date", DIGEST, "is_current", PART]
    versions = versions.select(order)
    if earlier is not None and not earlier.isEmpty():
        versions = versions.unionByName(earlier.select(order).join(versions.where("not is_current"), [*keys, "load_date"], "left_anti").select(order))
    _publish(spark, table, versions)
    return read_history(spark, table)
