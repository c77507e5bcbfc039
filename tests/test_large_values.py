"""Amounts, cells and listings of any size are read without loss."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions.money import convert_to_whole, line_value
from martkit.functions.numbers import cell_int
from martkit.plans.delivery import order_values
from martkit.session import shared_dir


def test_large_order_lines_keep_their_value(spark):
    rows = [("1000000000000", 1000, "0.058"), ("100", 1, "1"), ("9999999999999999.99", 1, "0.000001"), ("-0.5", 1, "1"), ("1", 0, "1"), (None, 1, "1")]
    df = spark.createDataFrame(rows, "a string, u int, r string").select(F.col("a").cast("decimal(18,2)").alias("a"), "u", F.col("r").cast("decimal(18,6)").alias("r"))
    found = df.select(line_value(F.col("a"), F.col("u"), F.col("r")), convert_to_whole(F.col("a"), F.col("u"), F.col("r"))).collect()
    assert [r[0] for r in found] == [Decimal("58000000"), Decimal(100), Decimal("9999999999.99999999"), Decimal("-0.5"), None, None]
    assert [r[1] for r in found] == [58_000_000, 100, None, -1, None, None]


def test_tiny_fractions_are_rejected(spark):
    cells = {"1e-20": "reject", "3.00000000000000000000001": "reject", "1200e-2": "ok", "1.5e1": "ok", "0e-30": "ok", " 4.0 ": "ok", "1e99999999999": "reject", "n/a": "null", "5.": "ok", "0.95": "reject"}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.outcome for r in df.select("c", cell_int(F.col("c")).outcome.alias("outcome")).collect()} == cells


class _Cluster:
    """Stands in for a session on a cluster that names no shared folder."""

    class conf:
        get = staticmethod(lambda key, default=None: default)

    class sparkContext:
        master = "yarn"
        getCheckpointDir = staticmethod(lambda: None)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Cluster())


def test_order_totals_beyond_a_single_line(spark):
    rows = [("100000000000000000.00", 1, "1"), ("100000000000000000.01", 100, "0.000001"), ("-12345678901234567890123456.78", 1_000_000, "0.000001"), ("99999999999999999999999999.99", 1, "999999999999.999999")]
    df = spark.createDataFrame(rows, "a string, u int, r string").select(F.col("a").cast("decimal(28,2)").alias("a"), "u", F.col("r").cast("decimal(18,6)").alias("r"))
    assert [r[0] for r in df.select(convert_to_whole(F.col("a"), F.col("u"), F.col("r"))).collect()] == [None, 1_000_000_000, None, None]


def test_two_order_lines_that_exceed_one_amount(spark):
    projects = spark.createDataFrame([("p",), ("q",)], "project_id string")
    orders = spark.createDataFrame([(f"o{k}", "p", "9000000000000000*EUR", None) for k in range(20)] + [("x", "q", "7*EUR", None)], "order_id string, Project_ID string, Project_Order_Net_Value string, created_date timestamp_ntz")
    rates = spark.createDataFrame([("USD", 0.9, 1)], "ISOCode string, EUR double, QuotationPer int").withColumn("EUR", F.col("EUR").cast("decimal(18,6)"))
    found = {r.project_id: (r.curr_net_value, r.net_value) for r in order_values(projects, orders, rates).collect()}
    assert found == {"p": (Decimal(180_000_000_000_000_000), None), "q": (Decimal(7), 7)}
