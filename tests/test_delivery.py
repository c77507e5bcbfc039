"""Order values, scope and milestone rules of the delivery mart on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions import milestones as ms
from martkit.functions import money
from martkit.operators.lookups import DuplicateLookupKey
from martkit.plans import delivery

RATES = [("EUR", Decimal("1"), None), ("USD", Decimal("0.9"), 1), ("GBP", Decimal("1.15"), None), ("JPY", Decimal("0.62"), 100)]
RATE_SCHEMA = "ISOCode string, EUR decimal(18,6), QuotationPer int"
ORDER_SCHEMA = "order_id string, Project_ID string, Project_Order_Net_Value string"

# Project -> order lines, expected max-rate value, expected per-line value.
CASES = {
    "half_up": (["100.00*EUR", "50.50*EUR"], 151, 151),
    "plain": (["100*USD"], 90, 90),
    "per_hundred": (["10000*JPY"], 62, 62),
    "no_code": (["100"], 100, 100),
    "unknown_code": (["100*XXX"], None, None),
    "empty_code": (["100*"], None, None),
    "max_ignores_null_rate": (["100*USD", "100*XXX"], 180, None),
    "mixed": (["100*USD", "10000*JPY"], 91, 152),
    "bad_amount": (["abc*EUR"], None, None),
    "no_lines": ([], None, None),
}


@pytest.fixture(scope="module")
def values(spark):
    projects = spark.createDataFrame([(p,) for p in CASES], "project_id string")
    lines = []
    for p, (values_, _, _) in CASES.items():
        for i, v in enumerate(values_):
            lines.append((f"{p}-{i}", p, v))
    # a repeated copy of one order row counts once
    lines.append(("plain-0", "plain", "100*USD"))
    # a line of an unknown project is ignored
    lines.append(("orphan-0", "nobody", "5*EUR"))
    orders = spark.createDataFrame(lines, ORDER_SCHEMA)
    rates = spark.createDataFrame(RATES, RATE_SCHEMA)
    by_max = {r.project_id: r for r in delivery.order_values(projects, orders, rates).collect()}
    by_line = {r.project_id: r for r in delivery.order_values_per_line(projects, orders, rates).collect()}
    return by_max, by_line


@pytest.mark.parametrize("project", list(CASES))
def test_max_rate_rule(values, project):
    by_max, _ = values
    expected = CASES[project][1]
    got = by_max[project].net_value
    assert (got is None and expected is None) or got == Decimal(expected)


@pytest.mark.parametrize("project", list(CASES))
def test_per_line_rule(values, project):
    _, by_line = values
    expected = CASES[project][2]
    got = by_line[project].net_value
    assert (got is None and expected is None) or got == Decimal(expected)


def test_no_lines_defaults(values):
    by_max, by_line = values
    row = by_max["no_lines"]
    assert (row.curr_net_value, row.rate, row.unit, row.currency_code) == (None, Decimal("1.000000"), 1, None)
    assert by_line["no_lines"].line_count == 0


def test_currency_code_is_greatest_matched(values):
    by_max, _ = values
    assert by_max["mixed"].currency_code == "USD"
    assert by_max["unknown_code"].currency_code is None
    assert by_max["plain"].curr_net_value == Decimal("100.00")


def test_parse_money(spark):
    rows = [("1234.50*USD",), ("1234.50",), ("1234.50*",), ("n/a*EUR",), ("1,234.50*USD",), ("5*usd*x",), (None,), (" 7.25 *GBP",)]
    df = spark.createDataFrame(rows, "v string").select(money.parse_money(F.col("v")).alias("m"))
    got = [(r.m.amount, r.m.currency) for r in df.collect()]
    assert got == [
        (Decimal("1234.50"), "USD"),
        (Decimal("1234.50"), None),
        (Decimal("1234.50"), ""),
        (None, "EUR"),
        (None, "USD"),
        (Decimal("5.00"), "usd*x"),
        (None, None),
        (Decimal("7.25"), "GBP"),
    ]


def test_duplicate_rate_code_is_an_error(spark):
    projects = spark.createDataFrame([("p",)], "project_id string")
    orders = spark.createDataFrame([("o", "p", "1*USD")], ORDER_SCHEMA)
    rates = spark.createDataFrame(RATES + [("USD", Decimal("2"), 1)], RATE_SCHEMA)
    with pytest.raises(DuplicateLookupKey):
        delivery.order_values(projects, orders, rates).collect()


def test_milestone_status(spark):
    d = dt.date
    rows = [
        (None, d(2024, 1, 1), "Not Started"),
        (None, None, "Not Started"),
        (d(2024, 1, 1), d(2024, 1, 1), "On Time"),
        (d(2024, 1, 1), None, "Not Planned"),
        (d(2024, 1, 2), d(2024, 1, 1), "Delayed"),
    ]
    df = spark.createDataFrame(rows, "actual date, planned date, want string")
    got = df.select(ms.milestone_status(F.col("actual"), F.col("planned")).alias("s"), "want").collect()
    assert [r.s for r in got] == [r.want for r in got]


def test_same_day_times_are_on_time(spark):
    rows = [(dt.datetime(2024, 5, 1, 23, 0), dt.datetime(2024, 5, 1, 8, 0))]
    df = spark.createDataFrame(rows, "actual timestamp, planned timestamp")
    got = df.select(ms.milestone_status(ms.as_date(F.col("actual")), ms.as_date(F.col("planned")))).first()[0]
    assert got == "On Time"


def test_hypercare_bounds(spark):
    today = dt.date(2026, 12, 1)
    y, t, tm = today - dt.timedelta(days=1), today, today + dt.timedelta(days=1)
    rows = [(y, None, "Yes"), (y, tm, "Yes"), (t, None, "No"), (None, None, "No"), (y, t, "No")]
    df = spark.createDataFrame(rows, "gld date, tts date, want string")
    got = df.select(ms.in_hypercare(F.col("gld"), F.col("tts"), F.lit(today)).alias("h"), "want").collect()
    assert [r.h for r in got] == [r.want for r in got]


def test_labels(spark):
    rows = [("N1", "Name"), (None, "Name"), ("N1", None), (None, None)]
    df = spark.createDataFrame(rows, "n string, m string")
    got = [r[0] for r in df.select(ms.display_label(F.col("n"), F.col("m"))).collect()]
    assert got == ["N1, Name", "Name", "N1", ""]
    sow = spark.createDataFrame([(ms.SOW_APPROVED,), (ms.SOW_APPROVED.lower(),), (None,)], "s string")
    assert [r[0] for r in sow.select(ms.approval_status(F.col("s"))).collect()] == ["On Target", "Off Target", "Missing"]
    countries = spark.createDataFrame([("Germany",), (" Germany",), ("germany",), ("Réunion",), (None,)], "c string")
    got = [r[0] for r in countries.select(ms.map_category(F.col("c"))).collect()]
    assert got == ["Central Europe", None, None, "South Europe", None]


def test_delivery_table_shape_and_single_stamp(spark, small_dir):
    out = delivery.project_delivery_refresh(spark, small_dir)
    assert out.columns == delivery.DELIVERY_COLUMNS
    assert len(out.columns) == 55
    rows = out.collect()
    ids = [r.Project_ID for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r.load_timestamp for r in rows} == {delivery.DEFAULT_AS_OF}
    assert all(r.isActive for r in rows)


def test_scope_is_exact(spark, small_dir):
    scoped = delivery.project_scope_filter(spark, small_dir).collect()
    for r in scoped:
        assert r.practice_name in ("RI", "HCIS")
        assert r.region_chain.endswith(delivery.DEFAULT_SCOPE.region_suffix)
        assert r.stage_name == "Order Booked"
        assert r.complexity in ("Advanced", "Integrated")


def test_log_has_one_copy_per_run(spark, small_dir):
    log = delivery.build_delivery_log(spark, small_dir, delivery.LOG_RUNS)
    current = delivery.project_delivery_refresh(spark, small_dir).count()
    per_run = {r[0]: r[1] for r in log.groupBy("load_timestamp").count().collect()}
    assert set(per_run) == set(delivery.LOG_RUNS)
    assert set(per_run.values()) == {current}


def brute_rollup(parents: dict, values: dict):
    out = {}
    paths = {}
    for p in parents:
        path, cur = [p], p
        cyclic = False
        while True:
            nxt = parents.get(cur)
            if nxt is None or nxt not in parents:
                break
            if nxt in path:
                cyclic = True
                break
            path.append(nxt)
            cur = nxt
        if cyclic:
            seen, cur = [p], p
            while parents.get(cur) in parents and parents[cur] not in seen:
                cur = parents[cur]
                seen.append(cur)
            paths[p] = seen
            out[p] = [None, None]
        else:
            paths[p] = path
            out[p] = [path[-1], len(path) - 1]
    for p in parents:
        total = None
        for d in parents:
            if p in paths[d] and values.get(d) is not None:
                total = (total or 0) + values[d]
        out[p].append(total)
    return out


def test_parent_rollup_with_cycles(spark):
    from martkit.operators.hierarchy import resolve_roots, subtree_totals

    parents = {"a": None, "b": "a", "c": "b", "d": "b", "e": "zz", "s": "s", "x": "y", "y": "z", "z": "y", "w": "x"}
    values = {"a": 1, "b": 2, "c": 4, "d": None, "e": 16, "s": 32, "x": 64, "y": 128, "z": 256, "w": 512}
    nodes = spark.createDataFrame(list(parents.items()), "id string, parent string")
    vals = spark.createDataFrame([(k, Decimal(v) if v is not None else None) for k, v in values.items()], "id string, value decimal(10,0)")
    resolved = resolve_roots(nodes)
    totals = {r.id: r.total for r in subtree_totals(resolved, vals).collect()}
    got = {r.id: [r.root, r.depth, totals.get(r.id)] for r in resolved.collect()}
    want = brute_rollup(parents, values)
    assert {k: [v[0], v[1], None if v[2] is None else int(v[2])] for k, v in got.items()} == want


def test_parent_rollup_on_projects(spark, data_root):
    rows = delivery.project_parent_rollup(spark, f"{data_root}/sf0.1").collect()
    projects = spark.read.parquet(f"{data_root}/sf0.1/project.parquet").select("project_id", "parent_project_id").collect()
    parents = {r.project_id: r.parent_project_id for r in projects}
    values = {r.project_id: (int(r.net_value) if r.net_value is not None else None) for r in delivery.project_order_value(spark, f"{data_root}/sf0.1").collect()}
    want = brute_rollup(parents, values)
    got = {r.project_id: [r.root_project_id, r.depth, None if r.subtree_net_value is None else int(r.subtree_net_value)] for r in rows}
    assert got == want
