"""The daily refresh of all reporting tables.

One run replaces the snapshots and the delivery table, adds the delivery rows to the log
and merges the day into the incident history, always on the same named tables. Every step
can be repeated: a run that failed half-way is simply started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import delivery, incidents, service
from martkit.session import new_run_dir
from martkit.sources.histories import read_history
from martkit.sources.tables import input_table, new_table_name, overwrite_table, replace_partition, scan_table


@dataclass(frozen=True)
class ReportingTables:
    """Where the tables are kept: catalog names or, but for the history, storage paths."""

    problem_snapshot: str = "problem_snapshot"
    incident_snapshot: str = "incident_snapshot"
    project_delivery: str = "project_delivery"
    project_delivery_log: str = "project_delivery_log"
    incident_history: str = "incident_history"

    @classmethod
    def new(cls, spark: SparkSession) -> ReportingTables:
        """Tables that no other run uses."""
        folder = new_run_dir(spark, "reporting")
        names = ("problem_snapshot", "incident_snapshot", "project_delivery", "project_delivery_log")
        return cls(*(f"{folder}/{name}" for name in names), new_table_name("incident_history"))


def refresh_tables(spark: SparkSession, data_dir: str, tables: ReportingTables, as_of: dt.datetime) -> None:
    """Run the refresh of one day; extracts of later days are left out.

    A load has a partition of its own in the delivery log, named by its day and time, so a
    repeated run replaces what it wrote before instead of adding it again.
    """
    day = as_of.date()
    service.problem_snapshot_refresh(spark, data_dir, tables.problem_snapshot)
    incidents.incident_snapshot_refresh(spark, data_dir, day, tables.incident_snapshot, until=day)
    inputs = (input_table(spark, data_dir, name) for name in delivery.MART_INPUTS)
    overwrite_table(delivery.delivery_rows(*inputs, as_of=as_of), tables.project_delivery)
    load = {"load_day": day.isoformat(), "load_time": as_of.strftime("%H-%M-%S")}
    replace_partition(scan_table(spark, tables.project_delivery), tables.project_delivery_log, load)
    incidents.incident_history_refresh(spark, data_dir, tables.incident_history, day)


def load_counts(spark: SparkSession, tables: ReportingTables) -> DataFrame:
    """Stored rows per table and load day; the day is NULL for the problem snapshot."""
    loaded = F.to_date("load_timestamp")
    days = {
        "problem_snapshot": (scan_table(spark, tables.problem_snapshot), F.lit(None).cast("date")),
        "incident_snapshot": (scan_table(spark, tables.incident_snapshot), F.col("load_date")),
        "project_delivery": (scan_table(spark, tables.project_delivery), loaded),
        "project_delivery_log": (scan_table(spark, tables.project_delivery_log), loaded),
        "incident_history": (read_history(spark, tables.incident_history), F.col("load_date")),
    }
    counts = [
        rows.select(F.lit(name).alias("table_name"), day.alias("load_day")).groupBy("table_name", "load_day").agg(F.count("*").alias("row_count"))
        for name, (rows, day) in days.items()
    ]
    return reduce(DataFrame.union, counts)


def reporting_tables_refresh(spark: SparkSession, data_dir: str, tables: ReportingTables | None = None) -> DataFrame:
    """Run the refresh once for every extract day, in order, each at 08:00, and count what is stored."""
    days = incidents.stored_days(incidents.extract_table(spark, data_dir))
    if not days:
        return spark.createDataFrame([], "table_name string, load_day date, row_count long")
    tables = tables or ReportingTables.new(spark)
    for day in days:
        refresh_tables(spark, data_dir, tables, dt.datetime.combine(day, dt.time(8)))
    return load_counts(spark, tables)
