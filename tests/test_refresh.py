"""The daily refresh over several days, on the same named tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import rows_as_tuples
from martkit.plans import delivery, incidents, refresh
from martkit.sources.histories import read_history
from martkit.sources.tables import scan_table


@pytest.mark.parametrize("in_catalog", [False, True])
def test_refresh_day_after_day(spark, tiny_dir, in_catalog):
    if in_catalog:
        mark = uuid.uuid4().hex
        tables = refresh.ReportingTables(*(f"{name}_{mark}" for name in ("problems", "incidents", "delivery", "delivery_log", "history")))
    else:
        tables = refresh.ReportingTables.new(spark)
    extract = incidents.extract_table(spark, tiny_dir)
    days = incidents.stored_days(extract)
    try:
        counts = refresh.reporting_tables_refresh(spark, tiny_dir, tables)
        stored = rows_as_tuples(counts)
        found = {(name, day): rows for name, day, rows in stored}
        problems = spark.read.parquet(f"{tiny_dir}/problem.parquet").count()
        live = extract.where(F.col("extract_date") == F.lit(days[-1])).count()
        projects = delivery.project_delivery_refresh(spark, tiny_dir).count()
        history = incidents.full_history(spark, tiny_dir)
        want = {("problem_snapshot", None): problems, ("incident_snapshot", days[-1]): live, ("project_delivery", days[-1]): projects}
        want |= {("project_delivery_log", day): projects for day in days}
        want |= {("incident_history", day): rows for day, rows in history.groupBy("load_date").count().collect()}
        assert found == want
        assert rows_as_tuples(read_history(spark, tables.incident_history)) == rows_as_tuples(history)
        stamps = scan_table(spark, tables.project_delivery_log).select(F.date_format("load_timestamp", "HH:mm")).distinct().collect()
        assert [r[0] for r in stamps] == ["08:00"]

        # the last run again, as after a failure: nothing is added
        refresh.refresh_tables(spark, tiny_dir, tables, dt.datetime.combine(days[-1], dt.time(8)))
        assert rows_as_tuples(refresh.load_counts(spark, tables)) == stored
    finally:
        if in_catalog:
            for name in vars(tables).values():
                spark.sql(f"DROP TABLE IF EXISTS {name}")
