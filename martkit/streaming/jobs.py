"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream. Spark's file sink stages what has arrived,
every row once, in micro-batches of any size; then the run applies the rows it staged. It
writes only what these change, to a partition named by its number, and the current table is
made from all of them. A run that ended before it was recorded is applied again under the
same number, with what has arrived since, so a restart gives the same table.
``trigger(availableNow=True)`` processes what has arrived and stops; call the job again, with
the same ``state_dir``, whenever more has arrived. No stream calls back into the process that
started it, which would have to listen on a port for that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.history import latest_per_key
from martkit.plans import delivery, incidents, testing
from martkit.plans.sheets import rows_table, work_list
from martkit.session import new_run_dir
from martkit.sources.histories import merge_history
from martkit.sources.tables import input_table, new_table_name


def _stream(spark: SparkSession, source: tuple[str, str], max_files: int | None) -> DataFrame:
    """A file stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    folder, pattern = source
    reader = spark.readStream.schema(spark.read.option("pathGlobFilter", pattern).parquet(folder).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def table_files(data_dir: str, name: str) -> tuple[str, str]:
    """The stream source of an input table stored as ``<data_dir>/<name>.parquet``.

    The table may be one file or a folder of part files. A stream takes a plain path for
    a folder, so the path is given as a glob, which finds both.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}", "*"


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _folders(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else new_run_dir(spark, job)


def stage_arrivals(rows: DataFrame, root: str, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Stage what has arrived in the stream ``rows``: (all rows staged so far, number of this run).

    The column ``batch`` is the number of the run that a row is applied by.
    """
    spark = rows.sparkSession
    try:
        batch = spark.read.schema("batch long").parquet(f"{root}/applied").agg(F.max("batch")).first()[0] + 1
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        batch = 0
    staging = rows.withColumn("batch", F.lit(batch).cast("long")).writeStream.format("parquet")
    _run(staging.partitionBy("batch", *partition_by or []).option("path", f"{root}/staged"), f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/staged", rows.schema), batch


def write_batch(rows: DataFrame, root: str, name: str, batch: int) -> None:
    """Write what a run changed, replacing an earlier attempt, and record the run as applied."""
    rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch}")
    rows.sparkSession.range(batch, batch + 1, 1, 1).toDF("batch").write.mode("append").parquet(f"{root}/applied")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all runs with their number, ``batch``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(root)


def newest_batch(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the rows that the newest run wrote for it."""
    newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_batch"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch") == F.col("_batch"))
    return rows.join(newest, same, "left_semi").drop("batch")


# ---------------------------------------------------------------------------
# Newest row per incident, late rows included
# ---------------------------------------------------------------------------

def latest_order() -> list:
    """Newest first: greatest extract day, then greatest update time."""
    return [F.col("extract_date").desc(), F.col("updated_on").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in incidents.TRACKED
    ]


def stream_incident_latest(
    spark: SparkSession, source: tuple[str, str], state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Upsert the newest extracted row of every incident from a stream of extract files.

    What a run staged is reduced to its newest row per number; the greatest
    (extract_date, updated_on) over all runs wins, however late a row arrives.
    """
    root = _folders(spark, "incident-latest-stream", state_dir)
    rows = _stream(spark, source, max_files).where(F.col(incidents.KEY).isNotNull()).select(*incidents.ALL_COLUMNS)
    staged, batch = stage_arrivals(rows, root)
    arrived = staged.where(F.col("batch") == batch).drop("batch")
    write_batch(latest_per_key(arrived, [incidents.KEY], latest_order()), root, "changes", batch)
    changes = read_batches(spark, f"{root}/changes", rows.schema).drop("batch")
    return latest_per_key(changes, [incidents.KEY], latest_order())


def incident_latest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table of the newest row per incident, maintained from a stream."""
    out = stream_incident_latest(spark, table_files(data_dir, "incident_extract"))
    return out.select(*incidents.ALL_COLUMNS)


# ---------------------------------------------------------------------------
# Type-2 incident history from a stream of extracts
# ---------------------------------------------------------------------------


def stream_incident_history(
    spark: SparkSession,
    source: tuple[str, str],
    state_dir: str | None = None,
    max_files: int | None = None,
    ends: bool = True,
    table: str | None = None,
) -> DataFrame:
    """Maintain the type-2 incident history ``table`` from extract rows arriving in day order.

    Spark's file sink stages every row once, by extract day. A day is complete once a
    later day's rows have arrived, or when the stream ends (``ends``; pass False when
    the run only stops and more rows of the last day may follow). Complete days after
    the newest version of the history are merged in one pass. Where the catalog has no
    such table, it is built from all staged days.
    """
    root = _folders(spark, "incident-history-stream", state_dir)
    table = table or new_table_name("incident_history")
    stream = _stream(spark, source, max_files)
    staging = stream.writeStream.format("parquet").partitionBy("extract_date").option("path", f"{root}/staged")
    _run(staging, f"{root}/_checkpoint")

    ready = spark.read.schema(stream.schema).parquet(f"{root}/staged")
    if not ends:
        ready = ready.where(F.col("extract_date") < F.lit(incidents.latest_day(ready)))
    if spark.catalog.tableExists(table):
        applied = spark.table(table).agg(F.max("load_date")).first()[0]
        if applied is not None:
            ready = ready.where(F.col("extract_date") > F.lit(applied))
    return merge_history(spark, table, incidents.history_sources(ready), [incidents.KEY], incidents.TRACKED)


def incident_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 incident history maintained from extracts arriving as a stream."""
    out = stream_incident_history(spark, table_files(data_dir, "incident_extract"))
    return out.select(*incidents.INCIDENT_COLUMNS, "is_current", "load_date")


# ---------------------------------------------------------------------------
# Project order value from a stream of order lines
# ---------------------------------------------------------------------------


def stream_order_values(
    spark: SparkSession,
    source: tuple[str, str],
    projects: DataFrame,
    exchange_rate: DataFrame,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep per-project order aggregates current while order lines stream in.

    Repeated copies of an order line are dropped by the state store (keyed by
    order id). A run rates the lines that are new against the static rate lookup and
    writes their sum and maxima per project; those of all runs are combined, and values
    converted, when read.
    """
    root = _folders(spark, "order-value-stream", state_dir)
    lines = _stream(spark, source, max_files).select("order_id", "Project_ID", "Project_Order_Net_Value")
    staged, batch = stage_arrivals(lines.dropDuplicates(["order_id"]), root)
    parsed = staged.where(F.col("batch") == batch).select(
        "order_id",
        F.col("Project_ID").alias("line_project_id"),
        delivery.money.parse_money(F.col("Project_Order_Net_Value")).alias("m"),
    ).select("order_id", "line_project_id", "m.amount", F.col("m.currency").alias("currency_code"))
    aggregates = delivery.line_aggregates(delivery.rated_lines(parsed, exchange_rate))
    write_batch(aggregates, root, "changes", batch)
    changes = read_batches(spark, f"{root}/changes", aggregates.schema)
    per_project = changes.groupBy("line_project_id").agg(
        F.sum("curr_net_value").alias("curr_net_value"),
        *(F.max(c).alias(c) for c in ("line_rate", "line_unit", "currency_code", "has_lines")),
    )
    return delivery.finish_order_values(projects, per_project)


def project_order_value_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's converted order value, kept current from streamed order lines."""
    projects = input_table(spark, data_dir, "project")
    rates = input_table(spark, data_dir, "exchange_rate")
    return stream_order_values(spark, table_files(data_dir, "project_order"), projects, rates)


# ---------------------------------------------------------------------------
# Test-execution fact from a stream of API responses
# ---------------------------------------------------------------------------


def stream_test_execution(
    spark: SparkSession,
    source: tuple[str, str],
    projects: DataFrame,
    state_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Build the test-execution fact from API responses arriving as a stream.

    Responses are staged by run and project. A run crawls only the projects that it has new
    responses of, over all their staged responses, and their rows take the place of earlier
    ones in the fact. A listing yields rows only once its stop rule is reached, so rows
    published mid-stream are final, and when the stream ends the fact equals the batch crawl
    over the same responses.
    """
    root = _folders(spark, "test-execution-stream", state_dir)
    stream = _stream(spark, source, max_files)
    staged, batch = stage_arrivals(stream, root, ["project_id"])
    touched = staged.where(F.col("batch") == batch).select("project_id").distinct()
    responses = staged.drop("batch").join(touched, "project_id", "left_semi")
    # stored levels keep the plan small, and with it the memory of the process that plans it
    fresh = testing.Crawl(responses, projects.join(touched, "project_id", "left_semi"), materialize=True).fact
    write_batch(fresh, root, "fact", batch)
    return newest_batch(read_batches(spark, f"{root}/fact", fresh.schema), "project_id")


def test_execution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-execution fact built from streamed API responses."""
    projects = work_list(rows_table(spark, data_dir))
    return stream_test_execution(spark, table_files(data_dir, "api_page"), projects)
