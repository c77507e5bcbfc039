"""Jobs against their DuckDB reference SQL over the same input tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest

from martkit.plans import delivery, incidents, service, sheets

CASES = {
    "order_amount_parse": (delivery.order_amount_parse, delivery.ORDER_AMOUNT_PARSE_SQL),
    "project_order_value": (delivery.project_order_value, delivery.ORDER_VALUE_SQL),
    "project_order_value_per_line": (delivery.project_order_value_per_line, delivery.ORDER_VALUE_PER_LINE_SQL),
    "project_scope_filter": (delivery.project_scope_filter, delivery.SCOPE_FILTER_SQL),
    "region_subtree_members": (delivery.region_subtree_members, delivery.REGION_SUBTREE_SQL),
    "milestone_status_board": (delivery.milestone_status_board, delivery.MILESTONE_BOARD_SQL),
    "project_lead_times": (delivery.project_lead_times, delivery.LEAD_TIMES_SQL),
    "hypercare_projects": (delivery.hypercare_projects, delivery.HYPERCARE_SQL),
    "project_country_region": (delivery.project_country_region, delivery.COUNTRY_REGION_SQL),
    "project_status_labels": (delivery.project_status_labels, delivery.STATUS_LABELS_SQL),
    "rate_lookup_check": (delivery.rate_lookup_check, delivery.RATE_LOOKUP_CHECK_SQL),
    "order_currency_issues": (delivery.order_currency_issues, delivery.ORDER_CURRENCY_ISSUES_SQL),
    "incident_snapshot_refresh": (incidents.incident_snapshot_refresh, incidents.INCIDENT_SNAPSHOT_SQL),
    "incident_history_refresh": (incidents.incident_history_refresh, incidents.INCIDENT_HISTORY_SQL),
    "incident_current_versions": (incidents.incident_current_versions, incidents.INCIDENT_CURRENT_VERSIONS_SQL),
    "incident_version_counts": (incidents.incident_version_counts, incidents.INCIDENT_VERSION_COUNTS_SQL),
    "incident_reopen_events": (incidents.incident_reopen_events, incidents.INCIDENT_REOPEN_EVENTS_SQL),
    "incident_latest_per_key": (incidents.incident_latest_per_key, incidents.INCIDENT_LATEST_PER_KEY_SQL),
    "incident_first_seen": (incidents.incident_first_seen, incidents.INCIDENT_FIRST_SEEN_SQL),
    "incident_top_companies": (incidents.incident_top_companies, incidents.INCIDENT_TOP_COMPANIES_SQL),
    "incident_resolution_by_company": (
        incidents.incident_resolution_by_company,
        incidents.INCIDENT_RESOLUTION_BY_COMPANY_SQL,
    ),
    "incident_row_hash": (incidents.incident_row_hash, incidents.INCIDENT_ROW_HASH_SQL),
    "problem_snapshot_refresh": (service.problem_snapshot_refresh, service.PROBLEM_SNAPSHOT_SQL),
    "problem_backlog_by_priority": (service.problem_backlog_by_priority, service.PROBLEM_BACKLOG_SQL),
    "account_lookup_export": (service.account_lookup_export, service.ACCOUNT_LOOKUP_SQL),
    "sheet_width_check": (sheets.sheet_width_check, sheets.SHEET_WIDTH_SQL),
    "workbook_sheet_rows": (sheets.workbook_sheet_rows, sheets.WORKBOOK_SHEET_ROWS_SQL),
    "crawl_work_list": (sheets.crawl_work_list, sheets.CRAWL_WORK_LIST_SQL),
    "incident_backlog_trend": (incidents.incident_backlog_trend, incidents.INCIDENT_BACKLOG_TREND_SQL),
    "milestone_slippage_summary": (delivery.milestone_slippage_summary, delivery.MILESTONE_SLIPPAGE_SQL),
    "incident_change_capture": (incidents.incident_change_capture, incidents.INCIDENT_CHANGE_CAPTURE_SQL),
    "project_delivery_refresh": (delivery.project_delivery_refresh, delivery.PROJECT_DELIVERY_SQL),
    "delivery_log_loaded_on": (delivery.delivery_log_loaded_on, delivery.DELIVERY_LOG_LOADED_ON_SQL),
    "delivery_log_latest_per_day": (delivery.delivery_log_latest_per_day, delivery.DELIVERY_LOG_LATEST_PER_DAY_SQL),
    "project_delivery_trend": (delivery.project_delivery_trend, delivery.PROJECT_DELIVERY_TREND_SQL),
    "unmapped_delivery_projects": (sheets.unmapped_delivery_projects, sheets.UNMAPPED_DELIVERY_PROJECTS_SQL),
    "account_mapping_load": (sheets.account_mapping_load, sheets.ACCOUNT_MAPPING_LOAD_SQL),
    "kpi_threshold_load": (sheets.kpi_threshold_load, sheets.KPI_THRESHOLD_LOAD_SQL),
    "mapping_distinct_rows": (sheets.mapping_distinct_rows, sheets.MAPPING_DISTINCT_ROWS_SQL),
    "account_mapping_latest": (sheets.account_mapping_latest, sheets.ACCOUNT_MAPPING_LATEST_SQL),
    "kpi_thresholds_latest": (sheets.kpi_thresholds_latest, sheets.KPI_THRESHOLDS_LATEST_SQL),
    "threshold_cell_coercion": (sheets.threshold_cell_coercion, sheets.THRESHOLD_CELL_COERCION_SQL),
    "delivery_region_summary": (delivery.delivery_region_summary, delivery.DELIVERY_REGION_SUMMARY_SQL),
    "incident_history_as_of": (incidents.incident_history_as_of, incidents.INCIDENT_HISTORY_AS_OF_SQL),
    "incident_change_flags": (incidents.incident_change_flags, incidents.INCIDENT_CHANGE_FLAGS_SQL),
    "incident_daily_change_counts": (
        incidents.incident_daily_change_counts,
        incidents.INCIDENT_DAILY_CHANGE_COUNTS_SQL,
    ),
    "incident_duplicate_quarantine": (
        incidents.incident_duplicate_quarantine,
        incidents.INCIDENT_DUPLICATE_QUARANTINE_SQL,
    ),
    "account_service_activity": (service.account_service_activity, service.ACCOUNT_SERVICE_ACTIVITY_SQL),
    "hypercare_incident_counts": (service.hypercare_incident_counts, service.HYPERCARE_INCIDENT_COUNTS_SQL),
}


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is not None, str(type(v)), v) for v in row)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = sorted((tuple(normalize(v) for v in r) for r in job(spark, folder).collect()), key=sort_key)
    con = duck(folder)
    want = sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)
    assert len(got) == len(want)
    assert got == want


def test_dates_are_dates(spark, small_dir):
    row = delivery.milestone_status_board(spark, small_dir).where("actual_date is not null").first()
    assert isinstance(row.actual_date, dt.date)


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_distinct_companies_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = dict(
        duck(folder).execute(
            "SELECT extract_date, COUNT(DISTINCT company) FROM incident_extract GROUP BY extract_date"
        ).fetchall()
    )
    for r in incidents.incident_company_distinct_approx(spark, folder).collect():
        assert abs(r.companies - exact[r.extract_date]) <= 0.05 * exact[r.extract_date]


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
def test_resolution_quantiles_within_rank_bounds(spark, data_root, folder_name):
    import math

    folder = f"{data_root}/{folder_name}"
    rows = duck(folder).execute(
        "SELECT priority, (epoch_us(resolved_on_timestamp) - epoch_us(opened_on_timestamp)) / 3600000000.0 "
        "FROM problem WHERE opened_on_timestamp IS NOT NULL AND resolved_on_timestamp IS NOT NULL "
        "AND resolved_on_timestamp >= opened_on_timestamp"
    ).fetchall()
    groups = {}
    for priority, hours in rows:
        groups.setdefault(priority, []).append(hours)

    def nearest_rank(values, q):
        values = sorted(values)
        return values[max(0, min(len(values) - 1, math.ceil(q * len(values)) - 1))]

    for r in service.problem_resolution_quantiles(spark, folder).collect():
        values = groups[r.priority]
        assert r.resolved == len(values)
        for q, got in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            low, high = nearest_rank(values, q - 0.001), nearest_rank(values, q + 0.001)
            assert low - 1e-9 <= got <= high + 1e-9
