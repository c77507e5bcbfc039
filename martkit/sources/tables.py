"""Table readers and writers.

A target is either a catalog table name (no ``/`` in it) or a storage path. Writers
return nothing; readers return lazy DataFrames, so Spark prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import new_run_dir
from martkit.sources.histories import is_history, read_history


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole table, by catalog name or by path."""
    if _is_path(target):
        return spark.read.format(fmt).load(target)
    return spark.table(target)


def _writer(df: DataFrame, mode: str, fmt: str, partition_by: Iterable[str] | None):
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def overwrite_table(
    df: DataFrame, target: str, fmt: str = "parquet", partition_by: Iterable[str] | None = None
) -> None:
    """Replace a table's rows (and, for a path, its schema)."""
    writer = _writer(df, "overwrite", fmt, partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def append_table(
    df: DataFrame, target: str, fmt: str = "parquet", partition_by: Iterable[str] | None = None
) -> None:
    """Append rows without de-duplicating; catalog appends match columns by name."""
    writer = _writer(df, "append", fmt, partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def replace_partition(df: DataFrame, target: str, values: dict[str, str]) -> None:
    """Make ``df`` the rows of one partition of ``target``, which may not exist yet.

    ``values`` names the partition. Other partitions stay as they are, and a repeated run
    leaves the table as it was.
    """
    spark = df.sparkSession
    if _is_path(target):
        valued = df.withColumns({name: F.lit(value) for name, value in values.items()})
        valued.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*values).parquet(target)
        return
    if not spark.catalog.tableExists(target):
        empty = df.limit(0).withColumns({name: F.lit(value) for name, value in values.items()})
        empty.write.partitionBy(*values).saveAsTable(target)
    partition = ", ".join(f"{name} = '{value}'" for name, value in values.items())
    columns = [c for c in spark.table(target).columns if c not in values]
    spark.sql(f"INSERT OVERWRITE TABLE {target} PARTITION ({partition}) SELECT * FROM {{rows}}", rows=df.select(*columns))


def replace_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace both rows and schema at a storage path."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def publish_with_log(
    df: DataFrame,
    current: str,
    log: str,
    fmt: str = "parquet",
    log_partitions: dict[str, Column] | None = None,
) -> DataFrame:
    """Overwrite ``current`` with ``df`` and append the very same rows to ``log``.

    ``df`` is evaluated once: the log is fed from the table just written, so both
    copies carry identical values (for example one load stamp). ``log_partitions``
    adds derived partition columns to the log only (for example the load day), so
    readers of one load prune the rest.
    """
    overwrite_table(df, current, fmt)
    written = scan_table(df.sparkSession, current, fmt)
    logged = written.withColumns(log_partitions) if log_partitions else written
    append_table(logged, log, fmt, list(log_partitions) if log_partitions else None)
    return written


def new_table_name(job: str) -> str:
    """A catalog name no other run uses, for jobs that are given no table."""
    return f"{job}_{uuid.uuid4().hex}"


def switch_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` to a fresh folder, then point the catalog table ``table`` at it.

    ``df`` may read the table it replaces: its old folder is left as it is, so a write
    that fails changes nothing and running readers finish on the old rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, table)
    df.write.parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.schema(spark.table(table).schema).parquet(path)


def export_lookup(df: DataFrame, cols: list[str], path: str) -> DataFrame:
    """Publish the distinct ``cols`` rows as header-first CSV, replacing the last export.

    Every part file starts with the header, so any CSV reader with ``header=true``
    reads the folder back. NULL stays NULL, an empty string stays empty, and
    leading or trailing spaces are kept.
    """
    rows = df.select(*cols).distinct()
    (
        rows.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(path)
    )
    return read_lookup_export(df.sparkSession, path, rows.schema)


def read_lookup_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`export_lookup`.

    An unquoted empty field is NULL and a quoted one the empty string; the NULL
    marker is set to a control character so that the empty string is not taken for it.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def add_columns(spark: SparkSession, table: str, fields: dict[str, str]) -> DataFrame:
    """Add nullable columns to a catalog table without rewriting its files.

    Existing rows read the new columns as NULL. Returns the rows with the new columns last; of
    a history those of :func:`~martkit.sources.histories.read_history`.
    """
    spec = ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    spark.catalog.refreshTable(table)
    rows = read_history(spark, table) if is_history(spark, table) else spark.table(table)
    return rows.select(*(c for c in rows.columns if c not in fields), *fields)


def row_counts(named_frames: dict[str, DataFrame]) -> DataFrame:
    """One ``(name, row_count)`` row per frame, in the given order."""
    parts = [
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(position).alias("position"), "row_count"
        )
        for position, (name, frame) in enumerate(named_frames.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("position").drop("position")
