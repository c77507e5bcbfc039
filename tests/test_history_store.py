"""A type-2 history stored as a catalog table: day by day, day again, failed and widened."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import rows_as_tuples
from martkit.operators.history import capture_changes
from martkit.plans import incidents as inc
from martkit.plans import testing
from martkit.sources.histories import merge_history, read_history
from martkit.sources.tables import add_columns, scan_table


@pytest.fixture
def table(spark):
    name = f"history_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge(spark, table, rows):
    return merge_history(spark, table, inc.history_sources(rows), [inc.KEY], inc.TRACKED)


def test_day_by_day_equals_bulk_and_any_day_again_changes_nothing(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    days = sorted(r[0] for r in extract.select("extract_date").distinct().collect() if r[0])
    for day in days:
        stored = inc.incident_history_refresh(spark, tiny_dir, table, day)
    want = rows_as_tuples(inc.full_history(spark, tiny_dir))
    assert rows_as_tuples(stored) == want
    for day in [*days, None]:
        inc.incident_history_refresh(spark, tiny_dir, table, day)
        assert rows_as_tuples(read_history(spark, table)) == want


def part_folders(spark, table):
    """Folder of every partition of a stored history."""
    files = spark.table(table).select("is_current", "part", F.col("_metadata.file_path").alias("file"))
    return {(r.is_current, r.part): r.file.rsplit("/", 1)[0] for r in files.distinct().collect()}


def test_one_change_rewrites_one_bucket(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    day = inc.latest_day(extract)
    merge(spark, table, extract)
    before, versions = part_folders(spark, table), read_history(spark, table).count()
    later = extract.where(F.col("extract_date") == F.lit(day)).withColumn("extract_date", F.date_add("extract_date", 1))
    number = later.agg(F.max(inc.KEY)).first()[0]
    # the time differs by a microsecond only
    moved = F.coalesce(F.col("opened_on_timestamp"), F.lit("2026-01-01").cast("timestamp_ntz")) + F.expr("interval 1 microsecond")
    later = later.withColumn("opened_on_timestamp", F.when(F.col(inc.KEY) == number, moved).otherwise(F.col("opened_on_timestamp")))
    for _ in range(2):  # the second run changes nothing
        merge(spark, table, later)
        after = part_folders(spark, table)
        assert read_history(spark, table).count() == versions + 1
        changed = {part for part in after if after[part] != before.get(part)}
        assert len({p for p in changed if p[0]}) == 1 and len({p for p in changed if not p[0]}) == 1 and before.keys() <= after.keys()


def test_day_completed_after_an_end_between_both_parts(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    days = inc.stored_days(extract)
    merge(spark, table, extract.where(F.col("extract_date") < F.lit(days[-1])))
    current = {part: folder for part, folder in part_folders(spark, table).items() if part[0]}
    merge(spark, table, extract)
    want = rows_as_tuples(read_history(spark, table))
    # as if the last run had published the expired versions only
    for (_, part), folder in current.items():
        spark.sql(f"ALTER TABLE {table} PARTITION (is_current = true, part = '{part}') SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    assert rows_as_tuples(read_history(spark, table)) != want
    merge(spark, table, extract.where(F.col("extract_date") == F.lit(days[-1])))
    assert rows_as_tuples(read_history(spark, table)) == want


def test_column_added_later(spark, tiny_dir, table):
    full = inc.full_history(spark, tiny_dir)
    first = inc.first_day(inc.extract_table(spark, tiny_dir))
    assert rows_as_tuples(inc.incident_history_column_upgrade(spark, tiny_dir, first)) == rows_as_tuples(full)
    rows = [(7, "a", None), (8, "a", False), (9, "a", True)]
    days = [spark.createDataFrame([(*r, day) for r in rows], "k int, v string, flag boolean, load_date string") for day in ("2026-01-01", "2026-01-02")]
    days = [d.withColumn("load_date", F.to_date("load_date")) for d in days]
    merge_history(spark, table, days[0].drop("flag"), ["k"], ["v"])
    add_columns(spark, table, {"flag": "boolean"})
    got = merge_history(spark, table, days[1], ["k"], ["v", "flag"]).select("k", "flag", "is_current", F.day("load_date"))
    assert rows_as_tuples(got) == [(7, None, True, 1), (8, None, True, 1), (9, None, False, 1), (9, True, True, 2)]


def test_a_run_reads_its_source_once(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    days = inc.stored_days(extract)
    merge(spark, table, extract.where(F.col("extract_date") == F.lit(days[0])))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    later = extract.where(F.col("extract_date") == F.lit(days[1]))
    merge(spark, table, later.mapInArrow(counted, later.schema))
    assert read.value == later.count()


def test_versions_are_stored_compactly(spark, tiny_dir, table):
    stored = merge(spark, table, inc.extract_table(spark, tiny_dir))
    assert stored.count() and all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


def test_a_value_that_comes_back_is_a_version(spark, table):
    days = [spark.createDataFrame([(1, value, day)], "k int, v string, day string").select("k", "v", F.to_date("day").alias("load_date")) for value, day in (("a", "2026-01-01"), ("b", "2026-01-02"), ("a", "2026-01-03"))]
    merge_history(spark, table, days[0], ["k"], ["v"])
    got = merge_history(spark, table, days[1].union(days[2]), ["k"], ["v"]).select("v", "is_current", F.day("load_date"))
    assert rows_as_tuples(got) == [("a", False, 1), ("a", True, 3), ("b", False, 2)]


def test_change_log_ignores_days_it_holds(spark, tiny_dir, table):
    want = rows_as_tuples(inc.incident_change_capture(spark, tiny_dir, table))
    assert rows_as_tuples(inc.incident_change_capture(spark, tiny_dir, table)) == want
    first = inc.extract_table(spark, tiny_dir)
    first = first.where(F.col("extract_date") == F.lit(inc.first_day(first)))
    again = capture_changes(spark.table(table), inc.history_sources(first), [inc.KEY], inc.fingerprint())
    assert again.count() == 0


def test_failed_merge_leaves_the_history(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    before = rows_as_tuples(merge(spark, table, extract))
    broken = extract.withColumn("company", F.raise_error(F.lit("unreadable row")).cast("string"))
    with pytest.raises(Exception, match="unreadable row"):
        merge(spark, table, broken)
    assert rows_as_tuples(read_history(spark, table)) == before


def test_refresh_after_a_column_was_added(spark, tiny_dir, table):
    extract = inc.extract_table(spark, tiny_dir)
    last = inc.latest_day(extract)
    merge(spark, table, extract)
    add_columns(spark, table, {"assignment_group": "string"})
    later = extract.where(F.col("extract_date") == F.lit(last)).withColumn("extract_date", F.date_add("extract_date", 1))
    unchanged = spark.table(table).count()
    assert merge(spark, table, later).count() == unchanged
    merged = merge(spark, table, later.withColumn("assignment_group", F.lit("network")))
    numbers = later.where(F.col(inc.KEY).isNotNull()).select(inc.KEY).distinct().count()
    assert merged.where("is_current and assignment_group = 'network'").count() == numbers
    assert merged.count() == unchanged + numbers


def test_execution_history_rerun(spark, tiny_dir, table):
    first = rows_as_tuples(testing.test_execution_history_refresh(spark, tiny_dir, "2026-12-01", table))
    for day in ["2026-12-01", "2026-12-02", "2026-11-30"]:
        assert rows_as_tuples(testing.test_execution_history_refresh(spark, tiny_dir, day, table)) == first


def test_second_run_on_one_target(spark, tiny_dir, tmp_path):
    from martkit.plans import service, sheets

    mapping, problems = str(tmp_path / "mapping"), str(tmp_path / "problems")
    once = sheets.account_mapping_load(spark, tiny_dir, mapping).count()
    assert sheets.account_mapping_load(spark, tiny_dir, mapping).count() == 2 * once
    service.problem_snapshot_refresh(spark, tiny_dir, problems)
    assert service.problem_snapshot_refresh(spark, tiny_dir, problems).count() == scan_table(spark, f"{tiny_dir}/problem.parquet").count()
