"""Reports across delivery, service desk and tests, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from martkit.plans import delivery, overview, service, sheets, testing


def test_accounts_are_suggested_by_name(spark):
    projects = spark.createDataFrame(
        [("p1", "  ACME  Klinik"), ("p2", "Straße"), ("p3", None), ("p4", "  "), ("p5", "Café")],
        "project_id string, customer string",
    )
    accounts = spark.createDataFrame(
        [("a", "Acme Klinik"), ("a", "ACME KLINIK "), ("a", "Acme Klinik"), ("b", "acme\tklinik"),
         ("c", "STRASSE"), ("d", None), ("e", " "), ("f", "Cafe")],
        "system_id string, account_name string",
    )
    got = sorted(tuple(r) for r in overview.suggest_accounts(projects, accounts).collect() if r.project_id == "p1")
    assert got == [("p1", "a", "ACME KLINIK ", 2), ("p1", "b", "acme\tklinik", 2)]
    rest = overview.suggest_accounts(projects, accounts).where("project_id <> 'p1'").collect()
    assert sorted(tuple(r) for r in rest) == [(p, None, None, 0) for p in ("p2", "p3", "p4", "p5")]


def test_case_coverage_takes_the_latest_execution(spark):
    cases = spark.createDataFrame(
        [(1, 10, "login"), (1, 11, "logout"), (1, None, "no id"), (2, 10, "other project"), (1, 12, "undated")],
        "project_id long, id long, name string",
    )
    contents = spark.createDataFrame(
        [
            (1, 5, 100, '{"id": 10}', "2026-01-02T00:00:00Z", "Failed"),
            (1, 5, 101, '{"id": 10}', "2026-01-03T00:00:00Z", "Passed"),
            (1, 6, 102, '{"id": 10}', "2026-01-03T00:00:00Z", None),
            (1, 6, 103, '{"id": 10}', "soon", "Blocked"),
            (1, 6, 104, "[10]", "2026-01-09T00:00:00Z", "Failed"),
            (1, 6, 105, None, "2026-01-09T00:00:00Z", "Failed"),
            (1, 7, 106, '{"id": 12}', None, "Failed"),
            (1, 7, 107, '{"id": 12}', None, "Passed"),
        ],
        "project_id long, testrun_id long, id long, test_case string, execution_date string, result_text string",
    )
    got = {(r.project_id, r.testcase_id): tuple(r)[3:] for r in overview.case_coverage(cases, contents).collect()}
    assert got == {
        (1, 10): (4, 2, dt.datetime(2026, 1, 3), None),
        (1, 11): (0, 0, None, None),
        (1, 12): (2, 1, None, "Passed"),
        (2, 10): (0, 0, None, None),
    }


def test_overview_matches_its_parts(spark, small_dir):
    got = overview.delivery_service_overview(spark, small_dir).collect()
    values = {r.project_id: r.net_value for r in delivery.project_order_value(spark, small_dir).collect()}
    mapped = {r.psa_project_id: r for r in sheets.account_mapping_latest(spark, small_dir).collect()}
    activity = {r.system_id: r for r in service.account_service_activity(spark, small_dir).collect()}
    fact = [(r.project_id, r.execution_result) for r in testing.crawl_from(spark, small_dir).fact.collect()]
    assert len(got) == delivery.project_scope_filter(spark, small_dir).count()
    for r in got:
        link, counts = mapped.get(r.project_id), activity.get(r.snow_account_id)
        assert r.net_value == values[r.project_id]
        assert (r.snow_account_id, r.test_project_id) == ((link.snow_account_id, link.test_project_id) if link else (None, None))
        assert (r.problems, r.open_problems, r.incidents) == (tuple(counts)[1:] if counts else (None, None, None))
        results = [x for p, x in fact if p == r.test_project_id]
        want = (None, None) if r.test_project_id is None else (len(results), results.count("Failed"))
        assert (r.test_items, r.failed_items) == want


def test_one_log_day_is_read_from_its_partition(spark, tiny_dir):
    day = delivery.delivery_log_partitioned_read(spark, tiny_dir)
    assert day.columns == [*delivery.DELIVERY_COLUMNS, "load_day"]
    assert {r.load_day for r in day.select("load_day").distinct().collect()} == {dt.date(2026, 12, 2)}
    assert {path.split("load_day=")[1][:10] for path in (r[0] for r in day.select("_metadata.file_path").collect())} == {"2026-12-02"}
