"""Writers: exact round trips of the lookup export, the log and added columns."""

from __future__ import annotations

from conftest import rows_as_tuples
from martkit.plans import incidents
from martkit.sources.tables import add_columns, export_lookup, new_table_name, publish_with_log, scan_table


def test_lookup_export_round_trip(spark, tmp_path):
    # account names made up for the test, with the awkward characters real names can hold
    rows = [
        ("id1", "Acme"), ("id1", "Acme"), ("id1", "ACME"), ("id1", "Acme "), ("id2", None), ("id3", ""),
        ("id4", ' quoted "name", with comma '), ("id5", "line\nbreak"), ("id6", "Ünïcødé"), (None, "no id"),
    ]
    df = spark.createDataFrame(rows, "system_id string, account_name string")
    target = str(tmp_path / "export")
    back = export_lookup(df, ["system_id", "account_name"], target)
    assert rows_as_tuples(back) == sorted(set(rows), key=lambda t: tuple((v is not None, v) for v in t))
    # a second export replaces the first completely
    back = export_lookup(df.limit(0), ["system_id", "account_name"], target)
    assert back.count() == 0
    with open(next(p for p in (tmp_path / "export").iterdir() if p.name.startswith("part-"))) as f:
        assert f.readline().strip() == "system_id,account_name" or f.readline() == ""


def test_publish_with_log_appends_the_same_rows(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    current, log = str(tmp_path / "current"), str(tmp_path / "log")
    publish_with_log(df, current, log)
    publish_with_log(df.where("k = 1"), current, log)
    assert rows_as_tuples(scan_table(spark, current)) == [(1, "a")]
    assert rows_as_tuples(scan_table(spark, log)) == [(1, "a"), (1, "a"), (2, "b")]


def test_added_column_reads_null_without_rewrite(spark, small_dir):
    table = new_table_name("incident_history")
    history = incidents.incident_history_refresh(spark, small_dir, table)
    before = rows_as_tuples(history)
    files = sorted(history.inputFiles())
    widened = add_columns(spark, table, {"assignment_group": "string"})
    assert widened.columns[-1] == "assignment_group"
    assert widened.where("assignment_group is not null").count() == 0
    assert rows_as_tuples(widened.drop("assignment_group")) == before
    assert sorted(spark.table(table).inputFiles()) == files
