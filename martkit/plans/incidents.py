"""Incident snapshot, type-2 history, change capture and incident reports.

``incident_extract`` holds daily full extracts. A *day source* is a day's rows with
a non-NULL number, one per number: the row with the greatest ``updated_on`` (exact
repeats count once). Every history job starts from the day sources.

Plan shape at scale: the extract is hash-partitioned once on ``incident_number``;
de-duplication within a day and the ranking of a number's days then run in the
same partitions, so building the whole history from all days costs one shuffle.
No job repartitions by hand: every exchange is planned by Spark from the window
and join keys, which keeps adaptive partition coalescing consistent.
Reports per company aggregate partially on the map side, so a company that raises
a large share of the incidents is pre-counted in every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.hashing import row_hash
from martkit.operators.history import capture_changes, comparable, latest_per_key, scd2_merge
from martkit.operators.lookups import checked_lookup
from martkit.session import new_run_dir
from martkit.sources.histories import merge_history, read_history
from martkit.sources.tables import (
    add_columns,
    append_table,
    input_table,
    new_table_name,
    overwrite_table,
    scan_table,
    switch_table,
)

KEY = "incident_number"
TRACKED = [
    "close_notes",
    "priority",
    "contact_type",
    "company",
    "opened_on_timestamp",
    "resolved_on_timestamp",
    "is_active",
]
INCIDENT_COLUMNS = [KEY] + TRACKED
# Columns of the change-capture fingerprint, in hashing order (is_active is not part of it).
FINGERPRINT_COLUMNS = [
    "close_notes",
    "priority",
    "contact_type",
    "opened_on_timestamp",
    "resolved_on_timestamp",
    "company",
]
ALL_COLUMNS = INCIDENT_COLUMNS + ["extract_date", "updated_on"]


def extract_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_table(spark, data_dir, "incident_extract")


def ranked_day_rows(extract: DataFrame) -> DataFrame:
    """Rows with a number, ranked within (number, day): rank 1 is the day-source row."""
    keyed = extract.where(F.col(KEY).isNotNull())
    order = [F.col("updated_on").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in TRACKED]
    w = Window.partitionBy(KEY, "extract_date").orderBy(*order)
    return keyed.withColumn("_rank", F.row_number().over(w))


def day_sources(extract: DataFrame) -> DataFrame:
    """One row per number and day: the newest row of that day.

    The window is partitioned on the number alone (ordered by day, then newest
    first) and keeps the first row of each day, so the windows that later rank a
    number's days run in the same partitions: one shuffle for all history work.
    """
    keyed = extract.where(F.col(KEY).isNotNull())
    order = [F.col("extract_date"), F.col("updated_on").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in TRACKED
    ]
    w = Window.partitionBy(KEY).orderBy(*order)
    previous_day = F.lag("extract_date").over(w)
    return keyed.where(F.col("extract_date").isNotNull()).withColumn("_prev_row_day", previous_day).where(
        F.col("_prev_row_day").isNull() | (F.col("_prev_row_day") != F.col("extract_date"))
    ).drop("_prev_row_day")


def quarantined_rows(extract: DataFrame) -> DataFrame:
    """Rows that may not enter the history, with the reason.

    ``null_key`` for a missing number; otherwise every row but the kept one of its
    number and day: ``repeat`` when identical to the kept row, else ``superseded``.
    """
    ranked = ranked_day_rows(extract)
    w = Window.partitionBy(KEY, "extract_date").orderBy("_rank")
    whole = F.struct(*[F.col(c) for c in ALL_COLUMNS])
    with_kept = ranked.withColumn("_kept", F.first(whole).over(w))
    dupes = with_kept.where(F.col("_rank") > 1).select(
        KEY,
        "extract_date",
        "updated_on",
        F.when(whole.eqNullSafe(F.col("_kept")), F.lit("repeat")).otherwise(F.lit("superseded")).alias("reason"),
    )
    missing = extract.where(F.col(KEY).isNull()).select(KEY, "extract_date", "updated_on", F.lit("null_key").alias("reason"))
    return missing.unionByName(dupes)


def latest_day(extract: DataFrame) -> dt.date | None:
    """The greatest extract day (one scalar; the filter using it reaches the scan)."""
    return extract.agg(F.max("extract_date")).first()[0]


def first_day(extract: DataFrame) -> dt.date | None:
    return extract.agg(F.min("extract_date")).first()[0]


def latest_day_source(extract: DataFrame) -> DataFrame:
    day = latest_day(extract)
    return day_sources(extract.where(F.col("extract_date") == F.lit(day)))


def history_from_extracts(extract: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Apply every extract day, in date order, to ``history`` (empty when None)."""
    sources = day_sources(extract).select(*INCIDENT_COLUMNS, F.col("extract_date").alias("load_date"))
    return scd2_merge(history, sources, [KEY], TRACKED)


def apply_extract_day(history: DataFrame, extract: DataFrame, day: dt.date | str) -> DataFrame:
    """Apply one extract day to a stored history; applying it again changes nothing."""
    rows = extract.where(F.col("extract_date") == F.lit(day).cast("date"))
    return history_from_extracts(rows, history)


def full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all extracts as a lazy frame, so reports move only their columns."""
    return history_from_extracts(extract_table(spark, data_dir))


def fingerprint() -> Column:
    return row_hash(FINGERPRINT_COLUMNS)


def previous_present(sources: DataFrame) -> DataFrame:
    """Day sources with the number's previous present day and its comparable values."""
    w = Window.partitionBy(KEY).orderBy("extract_date")
    return (
        sources.withColumn("_cmp", comparable(sources, TRACKED))
        .withColumn("_prev_day", F.lag("extract_date").over(w))
        .withColumn("_prev_cmp", F.lag("_cmp").over(w))
    )


def extract_days(extract: DataFrame) -> DataFrame:
    """The distinct extract days with the day before each (one row per day)."""
    days = extract.select("extract_date").distinct()
    w = Window.orderBy("extract_date")
    return days.withColumn("previous_day", F.lag("extract_date").over(w))


# ---------------------------------------------------------------------------
# Jobs of (spark, data_dir)
# ---------------------------------------------------------------------------


def incident_snapshot_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, target: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Replace the current incident table with the latest extract, stamped with the load date.

    With ``until``, extracts of later days are left out.
    """
    extract = extract_table(spark, data_dir)
    if until is not None:
        extract = extract.where(F.col("extract_date") <= F.lit(until))
    day = latest_day(extract)
    load_date = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    rows = extract.where(F.col("extract_date") == F.lit(day)).select(
        *INCIDENT_COLUMNS, load_date.alias("load_date")
    )
    target = target or f"{new_run_dir(spark, 'incident-snapshot')}/incident_snapshot"
    overwrite_table(rows, target)
    return scan_table(spark, target)


def history_sources(extract: DataFrame) -> DataFrame:
    """The day sources of ``extract`` in the columns of the history."""
    added = [c for c in extract.columns if c not in ALL_COLUMNS]
    return day_sources(extract).select(*INCIDENT_COLUMNS, *added, F.col("extract_date").alias("load_date"))


def incident_history_refresh(
    spark: SparkSession, data_dir: str, table: str | None = None, day: dt.date | None = None
) -> DataFrame:
    """Apply the extract days in date order to the type-2 history ``table``.

    ``table`` is a catalog table, created when missing. All days are merged in one
    pass, or ``day`` alone; applying a day again changes nothing.
    """
    extract = extract_table(spark, data_dir)
    if day is not None:
        extract = extract.where(F.col("extract_date") == F.lit(day))
    history = merge_history(spark, table or new_table_name("incident_history"), history_sources(extract), [KEY], TRACKED)
    return history.select(*INCIDENT_COLUMNS, "is_current", "load_date")


def incident_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every incident."""
    history = full_history(spark, data_dir)
    return history.where("is_current").select(*INCIDENT_COLUMNS, "load_date")


def history_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The incident table as it stood on ``day``: the newest version loaded by then."""
    known = history.where(F.col("load_date") <= F.lit(day).cast("date"))
    return latest_per_key(known, [KEY], [F.col("load_date").desc()]).select(*INCIDENT_COLUMNS, "load_date")


def incident_history_as_of(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Reconstruct the incident table of a past day (by default the day before the last)."""
    history = full_history(spark, data_dir)
    if day is None:
        last = latest_day(extract_table(spark, data_dir))
        day = last - dt.timedelta(days=1) if last else dt.date(1900, 1, 1)
    return history_as_of(history, day)


def incident_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions per incident with the first and last load dates."""
    history = full_history(spark, data_dir)
    return history.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )


def incident_reopen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions going from resolved to unresolved."""
    history = full_history(spark, data_dir)
    w = Window.partitionBy(KEY).orderBy("load_date")
    prev = F.lag("resolved_on_timestamp").over(w)
    return (
        history.withColumn("previous_resolved", prev)
        .withColumn("_has_prev", F.lag(F.lit(True)).over(w))
        .where(
            F.col("_has_prev")
            & F.col("previous_resolved").isNotNull()
            & F.col("resolved_on_timestamp").isNull()
        )
        .select(KEY, F.col("load_date").alias("reopened_on"), "previous_resolved")
    )


def incident_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tracked columns changed for numbers present on two consecutive days."""
    extract = extract_table(spark, data_dir)
    marked = previous_present(day_sources(extract))
    days = checked_lookup(extract_days(extract), ["extract_date"])
    pairs = marked.join(days, "extract_date").where(F.col("_prev_day") == F.col("previous_day"))
    names = F.array(
        *[F.when(F.col(f"_cmp.{c}") != F.col(f"_prev_cmp.{c}"), F.lit(c)) for c in TRACKED]
    )
    changed = F.filter(names, lambda x: x.isNotNull())
    return pairs.select(KEY, "extract_date", changed.alias("changed_columns")).select(
        KEY, "extract_date", (F.size("changed_columns") > 0).alias("changed"), "changed_columns"
    )


def incident_daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day after the first: new, changed, unchanged and absent incidents."""
    extract = extract_table(spark, data_dir)
    marked = previous_present(day_sources(extract))
    status = (
        F.when(F.col("_prev_day").isNull(), F.lit("new"))
        .when(~F.col("_prev_cmp").eqNullSafe(F.col("_cmp")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    per_day = marked.groupBy("extract_date").agg(
        F.count(F.when(status == "new", 1)).alias("new"),
        F.count(F.when(status == "changed", 1)).alias("changed"),
        F.count(F.when(status == "unchanged", 1)).alias("unchanged"),
    )
    w = Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1)
    days = extract_days(extract).join(per_day, "extract_date", "left").na.fill(0, ["new", "changed", "unchanged"])
    with_seen = days.withColumn("_seen_before", F.coalesce(F.sum("new").over(w), F.lit(0)))
    return with_seen.where(F.col("previous_day").isNotNull()).select(
        "extract_date",
        F.col("new").cast("long"),
        F.col("changed").cast("long"),
        F.col("unchanged").cast("long"),
        (F.col("_seen_before") - F.col("changed") - F.col("unchanged")).cast("long").alias("absent"),
    )


def incident_change_capture(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append to the change log ``table`` whenever a number is new or its fingerprint changes."""
    extract = extract_table(spark, data_dir)
    sources = day_sources(extract).select(*INCIDENT_COLUMNS, F.col("extract_date").alias("load_date"))
    if table and spark.catalog.tableExists(table):
        append_table(capture_changes(spark.table(table), sources, [KEY], fingerprint()), table)
        return spark.table(table)
    return switch_table(capture_changes(None, sources, [KEY], fingerprint()), table or new_table_name("incident_change_log"))


def incident_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change-capture fingerprint of every extracted row."""
    extract = extract_table(spark, data_dir)
    return extract.select(KEY, "extract_date", fingerprint().alias("row_hash"))


def incident_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest extracted row of every incident number."""
    extract = extract_table(spark, data_dir).where(F.col(KEY).isNotNull())
    order = [F.col("extract_date").desc(), F.col("updated_on").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in TRACKED
    ]
    return latest_per_key(extract, [KEY], order).select(*ALL_COLUMNS)


def incident_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each number first appeared, and whether that was after the first extract."""
    extract = extract_table(spark, data_dir)
    start = first_day(extract)
    seen = extract.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("extract_date").alias("first_seen"))
    return seen.withColumn("new_on_day", F.col("first_seen") > F.lit(start))


def incident_duplicate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows set aside before the history: missing numbers, repeats, superseded rows."""
    extract = extract_table(spark, data_dir)
    target = f"{new_run_dir(spark, 'incident-quarantine')}/incident_quarantine"
    overwrite_table(quarantined_rows(extract), target)
    return scan_table(spark, target)


def history_add_column(
    spark: SparkSession,
    data_dir: str,
    column: str = "assignment_group",
    sql_type: str = "string",
    table: str | None = None,
) -> DataFrame:
    """Add a nullable tracked column to the stored incident history ``table``, in place."""
    table = table or new_table_name("incident_history")
    if not spark.catalog.tableExists(table):
        incident_history_refresh(spark, data_dir, table)
    add_columns(spark, table, {column: sql_type})
    return read_history(spark, table).select(*INCIDENT_COLUMNS, "is_current", "load_date", column)


def stored_days(extract: DataFrame) -> list[dt.date]:
    """The extract days in order, one small value each."""
    days = extract.where(F.col("extract_date").isNotNull()).select("extract_date").distinct()
    return [row[0] for row in days.orderBy("extract_date").collect()]


def incident_history_compaction(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Keep the history day by day: one run per extract day, each on what the last one stored.

    A run adds the versions it expires to the expired part of the table and replaces only
    the buckets of current versions in which something changed.
    """
    table = table or new_table_name("incident_history")
    for day in stored_days(extract_table(spark, data_dir)):
        incident_history_refresh(spark, data_dir, table, day)
    return read_history(spark, table).select(*INCIDENT_COLUMNS, "is_current", "load_date")


def incident_history_column_upgrade(
    spark: SparkSession, data_dir: str, upgrade_day: dt.date = dt.date(2026, 12, 4), table: str | None = None
) -> DataFrame:
    """Keep the history without ``is_active`` until ``upgrade_day``, then add and track it.

    Versions from before that day have no value in it. An incident that is active then gets
    a new version; one that is not keeps its old one, because NULL counts as false.
    """
    table, column = table or new_table_name("incident_history"), "is_active"
    extract = extract_table(spark, data_dir)
    earlier = [c for c in TRACKED if c != column]
    days = stored_days(extract)
    for day in days:
        sources = history_sources(extract.where(F.col("extract_date") == F.lit(day)))
        if day < upgrade_day:
            merge_history(spark, table, sources.drop(column), [KEY], earlier)
            continue
        if spark.catalog.tableExists(table) and column not in spark.table(table).columns:
            add_columns(spark, table, {column: "boolean"})
        merge_history(spark, table, sources, [KEY], TRACKED)
    if not days:
        return full_history(spark, data_dir)
    history = read_history(spark, table)
    if column not in history.columns:
        history = history.withColumn(column, F.lit(None).cast("boolean"))
    return history.select(*INCIDENT_COLUMNS, "is_current", "load_date")


def incident_top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most incidents in the latest extract."""
    source = latest_day_source(extract_table(spark, data_dir))
    counts = source.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    top = counts.orderBy(F.col("incidents").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("incidents").desc(), F.col("company").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company", "incidents")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def incident_resolution_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean resolution hours of resolved incidents per company, latest extract."""
    source = latest_day_source(extract_table(spark, data_dir))
    resolved = source.where(
        F.col("opened_on_timestamp").isNotNull()
        & F.col("resolved_on_timestamp").isNotNull()
        & (F.col("resolved_on_timestamp") >= F.col("opened_on_timestamp"))
    )
    return resolved.groupBy("company").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.avg(hours_between(F.col("opened_on_timestamp"), F.col("resolved_on_timestamp"))).alias("mean_hours"),
    )


def incident_company_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies per extract day (HyperLogLog, about 1% error)."""
    extract = extract_table(spark, data_dir)
    return extract.groupBy("extract_date").agg(
        F.approx_count_distinct("company", 0.01).cast("double").alias("companies")
    )


def incident_backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incidents per extract day and priority: the backlog curve of the service desk.

    A day's source (one row per number) counts an incident as open while it has no
    resolution time; ``active`` counts those flagged active. NULL priority is its own
    group.
    """
    sources = day_sources(extract_table(spark, data_dir))
    return sources.groupBy("extract_date", "priority").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("resolved_on_timestamp").isNull(), 1)).alias("open_incidents"),
        F.count(F.when(F.col("is_active"), 1)).alias("active"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw input tables
# ---------------------------------------------------------------------------

_DAY_SOURCES_SQL = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY incident_number, extract_date
            ORDER BY updated_on DESC NULLS LAST, close_notes NULLS FIRST, priority NULLS FIRST,
                     contact_type NULLS FIRST, company NULLS FIRST, opened_on_timestamp NULLS FIRST,
                     resolved_on_timestamp NULLS FIRST, is_active NULLS FIRST) AS rn
        FROM incident_extract WHERE incident_number IS NOT NULL)
    WHERE rn = 1
"""

_COMPARABLE_SQL = """
    (COALESCE(close_notes, ''), COALESCE(priority, ''), COALESCE(contact_type, ''), COALESCE(company, ''),
     COALESCE(opened_on_timestamp, TIMESTAMP '1900-01-01 00:00:00'),
     COALESCE(resolved_on_timestamp, TIMESTAMP '1900-01-01 00:00:00'), COALESCE(is_active, false))
"""

INCIDENT_HISTORY_SQL = f"""
WITH src AS (SELECT *, {_COMPARABLE_SQL} AS cmp FROM ({_DAY_SOURCES_SQL})),
marked AS (
    SELECT *, lag(cmp) OVER (PARTITION BY incident_number ORDER BY extract_date) AS prev FROM src
), versions AS (
    SELECT * FROM marked WHERE prev IS NULL OR prev <> cmp
)
SELECT incident_number, close_notes, priority, contact_type, company, opened_on_timestamp,
       resolved_on_timestamp, is_active,
       row_number() OVER (PARTITION BY incident_number ORDER BY extract_date DESC) = 1 AS is_current,
       extract_date AS load_date
FROM versions
"""

INCIDENT_CURRENT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (is_current) FROM ({INCIDENT_HISTORY_SQL}) WHERE is_current
"""

INCIDENT_VERSION_COUNTS_SQL = f"""
SELECT incident_number, CAST(COUNT(*) AS BIGINT) AS versions, MIN(load_date) AS first_load, MAX(load_date) AS last_load
FROM ({INCIDENT_HISTORY_SQL}) GROUP BY incident_number
"""

INCIDENT_REOPEN_EVENTS_SQL = f"""
SELECT incident_number, load_date AS reopened_on, prev_resolved AS previous_resolved FROM (
    SELECT *, lag(resolved_on_timestamp) OVER w AS prev_resolved, lag(load_date) OVER w AS prev_load
    FROM ({INCIDENT_HISTORY_SQL}) WINDOW w AS (PARTITION BY incident_number ORDER BY load_date))
WHERE prev_load IS NOT NULL AND prev_resolved IS NOT NULL AND resolved_on_timestamp IS NULL
"""

INCIDENT_LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT incident_number, close_notes, priority, contact_type, company, opened_on_timestamp,
           resolved_on_timestamp, is_active, extract_date, updated_on,
           row_number() OVER (PARTITION BY incident_number
                              ORDER BY extract_date DESC, updated_on DESC NULLS LAST, close_notes NULLS FIRST,
                                       priority NULLS FIRST, contact_type NULLS FIRST, company NULLS FIRST,
                                       opened_on_timestamp NULLS FIRST, resolved_on_timestamp NULLS FIRST,
                                       is_active NULLS FIRST) AS rn
    FROM incident_extract WHERE incident_number IS NOT NULL)
WHERE rn = 1
"""

INCIDENT_FIRST_SEEN_SQL = """
SELECT incident_number, MIN(extract_date) AS first_seen,
       MIN(extract_date) > (SELECT MIN(extract_date) FROM incident_extract) AS new_on_day
FROM incident_extract WHERE incident_number IS NOT NULL GROUP BY incident_number
"""

_LATEST_SOURCE_SQL = f"""
    SELECT * FROM ({_DAY_SOURCES_SQL}) WHERE extract_date = (SELECT MAX(extract_date) FROM incident_extract)
"""

INCIDENT_TOP_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY incidents DESC, company) AS INTEGER) AS rank, company, incidents FROM (
    SELECT company, CAST(COUNT(*) AS BIGINT) AS incidents FROM ({_LATEST_SOURCE_SQL})
    WHERE company IS NOT NULL GROUP BY company ORDER BY incidents DESC, company LIMIT 10)
"""

INCIDENT_RESOLUTION_BY_COMPANY_SQL = f"""
SELECT company, CAST(COUNT(*) AS BIGINT) AS resolved,
       AVG(epoch_us(resolved_on_timestamp) - epoch_us(opened_on_timestamp)) / 3600000000.0 AS mean_hours
FROM ({_LATEST_SOURCE_SQL})
WHERE opened_on_timestamp IS NOT NULL AND resolved_on_timestamp IS NOT NULL
  AND resolved_on_timestamp >= opened_on_timestamp
GROUP BY company
"""

_TS_TEXT_SQL = """
    CASE WHEN {c} IS NULL THEN NULL ELSE strftime({c}, '%Y-%m-%d %H:%M:%S')
      || CASE WHEN epoch_us({c}) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(((epoch_us({c}) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0') END
    END
"""

INCIDENT_ROW_HASH_SQL = f"""
SELECT incident_number, extract_date,
       md5(concat_ws('||', close_notes, priority, contact_type, {_TS_TEXT_SQL.format(c="opened_on_timestamp")},
                     {_TS_TEXT_SQL.format(c="resolved_on_timestamp")}, company)) AS row_hash
FROM incident_extract
"""

INCIDENT_SNAPSHOT_SQL = """
SELECT incident_number, close_notes, priority, contact_type, company, opened_on_timestamp,
       resolved_on_timestamp, is_active, current_date AS load_date
FROM incident_extract WHERE extract_date = (SELECT MAX(extract_date) FROM incident_extract)
"""

INCIDENT_BACKLOG_TREND_SQL = f"""
SELECT extract_date, priority, CAST(COUNT(*) AS BIGINT) AS incidents,
       CAST(COUNT(*) FILTER (WHERE resolved_on_timestamp IS NULL) AS BIGINT) AS open_incidents,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active
FROM ({_DAY_SOURCES_SQL}) GROUP BY extract_date, priority
"""

INCIDENT_CHANGE_CAPTURE_SQL = f"""
WITH src AS (
    SELECT *, md5(concat_ws('||', close_notes, priority, contact_type,
                            {_TS_TEXT_SQL.format(c="opened_on_timestamp")},
                            {_TS_TEXT_SQL.format(c="resolved_on_timestamp")}, company)) AS fp
    FROM ({_DAY_SOURCES_SQL})
), marked AS (
    SELECT *, lag(fp) OVER (PARTITION BY incident_number ORDER BY extract_date) AS prev FROM src
)
SELECT incident_number, close_notes, priority, contact_type, company, opened_on_timestamp,
       resolved_on_timestamp, is_active, extract_date AS load_date
FROM marked WHERE prev IS NULL OR prev <> fp
"""

INCIDENT_DUPLICATE_QUARANTINE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY incident_number, extract_date
        ORDER BY updated_on DESC NULLS LAST, close_notes NULLS FIRST, priority NULLS FIRST,
                 contact_type NULLS FIRST, company NULLS FIRST, opened_on_timestamp NULLS FIRST,
                 resolved_on_timestamp NULLS FIRST, is_active NULLS FIRST) AS rn
    FROM incident_extract WHERE incident_number IS NOT NULL
), kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT incident_number, extract_date, updated_on, 'null_key' AS reason FROM incident_extract
WHERE incident_number IS NULL
UNION ALL
SELECT r.incident_number, r.extract_date, r.updated_on,
       CASE WHEN r.close_notes IS NOT DISTINCT FROM k.close_notes AND r.priority IS NOT DISTINCT FROM k.priority
             AND r.contact_type IS NOT DISTINCT FROM k.contact_type AND r.company IS NOT DISTINCT FROM k.company
             AND r.opened_on_timestamp IS NOT DISTINCT FROM k.opened_on_timestamp
             AND r.resolved_on_timestamp IS NOT DISTINCT FROM k.resolved_on_timestamp
             AND r.is_active IS NOT DISTINCT FROM k.is_active AND r.updated_on IS NOT DISTINCT FROM k.updated_on
            THEN 'repeat' ELSE 'superseded' END AS reason
FROM ranked r JOIN kept k ON r.incident_number = k.incident_number AND r.extract_date = k.extract_date
WHERE r.rn > 1
"""

INCIDENT_HISTORY_AS_OF_SQL = f"""
SELECT * EXCLUDE (is_current, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_number ORDER BY load_date DESC) AS rn
    FROM ({INCIDENT_HISTORY_SQL})
    WHERE load_date <= (SELECT MAX(extract_date) FROM incident_extract) - INTERVAL 1 DAY)
WHERE rn = 1
"""

INCIDENT_CHANGE_FLAGS_SQL = f"""
WITH days AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_day
    FROM (SELECT DISTINCT extract_date FROM incident_extract)
), src AS (
    SELECT *, lag(extract_date) OVER w AS prev_day,
           lag(close_notes) OVER w AS p_close_notes, lag(priority) OVER w AS p_priority,
           lag(contact_type) OVER w AS p_contact_type, lag(company) OVER w AS p_company,
           lag(opened_on_timestamp) OVER w AS p_opened, lag(resolved_on_timestamp) OVER w AS p_resolved,
           lag(is_active) OVER w AS p_active
    FROM ({_DAY_SOURCES_SQL}) WINDOW w AS (PARTITION BY incident_number ORDER BY extract_date)
), flags AS (
    SELECT s.incident_number, s.extract_date,
           list_filter([
               CASE WHEN COALESCE(close_notes, '') <> COALESCE(p_close_notes, '') THEN 'close_notes' END,
               CASE WHEN COALESCE(priority, '') <> COALESCE(p_priority, '') THEN 'priority' END,
               CASE WHEN COALESCE(contact_type, '') <> COALESCE(p_contact_type, '') THEN 'contact_type' END,
               CASE WHEN COALESCE(company, '') <> COALESCE(p_company, '') THEN 'company' END,
               CASE WHEN COALESCE(opened_on_timestamp, TIMESTAMP '1900-01-01') <> COALESCE(p_opened, TIMESTAMP '1900-01-01')
                    THEN 'opened_on_timestamp' END,
               CASE WHEN COALESCE(resolved_on_timestamp, TIMESTAMP '1900-01-01') <> COALESCE(p_resolved, TIMESTAMP '1900-01-01')
                    THEN 'resolved_on_timestamp' END,
               CASE WHEN COALESCE(is_active, false) <> COALESCE(p_active, false) THEN 'is_active' END
           ], lambda x: x IS NOT NULL) AS changed_columns
    FROM src s JOIN days d ON s.extract_date = d.extract_date
    WHERE s.prev_day IS NOT NULL AND s.prev_day = d.previous_day
)
SELECT incident_number, extract_date, len(changed_columns) > 0 AS changed, changed_columns FROM flags
"""

INCIDENT_DAILY_CHANGE_COUNTS_SQL = f"""
WITH src AS (SELECT *, {_COMPARABLE_SQL} AS cmp FROM ({_DAY_SOURCES_SQL})),
m AS (
    SELECT extract_date, cmp, lag(extract_date) OVER w AS prev_day, lag(cmp) OVER w AS prev
    FROM src WINDOW w AS (PARTITION BY incident_number ORDER BY extract_date)
), per_day AS (
    SELECT extract_date, COUNT(*) FILTER (WHERE prev_day IS NULL) AS new,
           COUNT(*) FILTER (WHERE prev_day IS NOT NULL AND prev <> cmp) AS changed,
           COUNT(*) FILTER (WHERE prev_day IS NOT NULL AND prev = cmp) AS unchanged
    FROM m GROUP BY extract_date
), days AS (
    SELECT d.extract_date, COALESCE(p.new, 0) AS new, COALESCE(p.changed, 0) AS changed,
           COALESCE(p.unchanged, 0) AS unchanged
    FROM (SELECT DISTINCT extract_date FROM incident_extract) d LEFT JOIN per_day p ON p.extract_date = d.extract_date
), c AS (
    SELECT *, COALESCE(SUM(new) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS seen_before,
           row_number() OVER (ORDER BY extract_date) AS rn
    FROM days
)
SELECT extract_date, CAST(new AS BIGINT) AS new, CAST(changed AS BIGINT) AS changed,
       CAST(unchanged AS BIGINT) AS unchanged, CAST(seen_before - changed - unchanged AS BIGINT) AS absent
FROM c WHERE rn > 1
"""
