"""Plan checks: no Python evaluation or cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from martkit.plans import delivery, incidents, service, sheets, testing

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


JOBS = {
    "mart": lambda s, d: delivery.delivery_rows(*delivery._inputs(s, d, *delivery.MART_INPUTS)),
    "order_value": delivery.project_order_value,
    "history": lambda s, d: incidents.history_from_extracts(incidents.extract_table(s, d)),
    "change_flags": incidents.incident_change_flags,
    "service_activity": service.account_service_activity,
    "hypercare_incidents": service.hypercare_incident_counts,
    "mapping": lambda s, d: sheets.mapping_rows(sheets.rows_table(s, d)),
    "thresholds": lambda s, d: sheets.threshold_rows(sheets.rows_table(s, d)),
    "fact": lambda s, d: testing.crawl_from(s, d).fact,
    "case_details": lambda s, d: testing.crawl_from(s, d).case_details,
}


@pytest.mark.parametrize("name", list(JOBS))
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for word in FORBIDDEN:
        assert word not in text, word


def test_mart_filters_reach_the_scans(spark, small_dir):
    text = plan_text(JOBS["mart"](spark, small_dir))
    assert "PushedFilters: [In(Practice_Name, [HCIS,RI])" in text
    assert "StringEndsWith(Region_ID_Chain,RGN00000EUROPE01,RGN0000000ROOT01)" in text
    assert "EqualTo(StageName,Order Booked)" in text
    assert "PushedFilters: [In(solid_complexity_level, [Advanced,Integrated])" in text


def test_history_shuffles_once(spark, small_dir):
    text = plan_text(JOBS["history"](spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(delivery.project_order_value(spark, small_dir))
    assert "ReadSchema: struct<order_id:string,Project_ID:string,Project_Order_Net_Value:string>" in text
    assert "created_date" not in text


def test_log_day_filter_prunes_partitions(spark, small_dir):
    log = delivery.build_delivery_log(spark, small_dir, delivery.LOG_RUNS)
    text = plan_text(delivery.loaded_on(log, "load_timestamp", "2026-12-02", delivery.LOG_DAY))
    assert "PartitionFilters: [isnotnull(load_day" in text
    got = delivery.loaded_on(log, "load_timestamp", "2026-12-02", delivery.LOG_DAY).select("load_timestamp").distinct().collect()
    assert [r[0].day for r in got] == [2]
