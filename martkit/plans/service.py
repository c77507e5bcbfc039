"""Service-desk jobs: the problem snapshot, problem reports, the account lookup export
and reports that tie accounts and projects to incidents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import milestones as ms
from martkit.plans.delivery import DEFAULT_AS_OF, hypercare_flags
from martkit.plans.incidents import extract_table, hours_between, latest_day_source
from martkit.session import new_run_dir
from martkit.sources.tables import export_lookup, input_table, overwrite_table, scan_table

PROBLEM_COLUMNS = [
    "problem_number",
    "company_id",
    "priority",
    "opened_on_timestamp",
    "resolved_on_timestamp",
    "closed_on_timestamp",
]
HIGH_PRIORITIES = {"p1_incidents": "1 - Critical", "p2_incidents": "2 - High"}
# Declared schema of the problem table as the service desk exports it.
PROBLEM_SCHEMA = (
    "problem_number string, company_id string, priority string, opened_on_timestamp timestamp_ntz, "
    "resolved_on_timestamp timestamp_ntz, closed_on_timestamp timestamp_ntz, short_description string"
)


def read_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """The problem table read with its declared schema (no schema inference)."""
    return spark.read.schema(PROBLEM_SCHEMA).parquet(f"{data_dir.rstrip('/')}/problem.parquet")


def problem_snapshot_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Replace the problem snapshot ``target`` with the six reporting columns of every problem."""
    problems = read_problems(spark, data_dir).select(*PROBLEM_COLUMNS)
    target = target or f"{new_run_dir(spark, 'problem-snapshot')}/problem_snapshot"
    overwrite_table(problems, target)
    return scan_table(spark, target)


def open_problems(problem: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Problems open at ``as_of``; a resolution before the opening counts as resolved then."""
    at = F.lit(str(as_of)).cast(problem.schema["opened_on_timestamp"].dataType)
    resolved = F.greatest(F.col("resolved_on_timestamp"), F.col("opened_on_timestamp"))
    return problem.where(
        (F.col("opened_on_timestamp") <= at) & (F.col("resolved_on_timestamp").isNull() | (resolved > at))
    )


def problem_backlog_by_priority(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Open problems per priority at a moment, with the oldest opening."""
    problem = input_table(spark, data_dir, "problem")
    return open_problems(problem, as_of).groupBy("priority").agg(
        F.count(F.lit(1)).alias("open_problems"),
        F.min("opened_on_timestamp").alias("oldest_opened"),
    )


def problem_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile resolution hours per priority (rank error 1e-4)."""
    problem = input_table(spark, data_dir, "problem")
    resolved = problem.where(
        F.col("opened_on_timestamp").isNotNull()
        & F.col("resolved_on_timestamp").isNotNull()
        & (F.col("resolved_on_timestamp") >= F.col("opened_on_timestamp"))
    ).withColumn("hours", hours_between(F.col("opened_on_timestamp"), F.col("resolved_on_timestamp")))
    q = F.percentile_approx("hours", [0.5, 0.9], 10_000)
    return resolved.groupBy("priority").agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q")).select(
        "priority", "resolved", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours")
    )


def account_lookup_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Export distinct (system_id, account_name) pairs as header-first CSV and read it back."""
    accounts = input_table(spark, data_dir, "customer_account")
    target = target or f"{new_run_dir(spark, 'account-lookup')}/account_lookup"
    return export_lookup(accounts, ["system_id", "account_name"], target)


def account_service_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service account: its problems, open problems and current incidents.

    Incidents are counted per company first (one row per company), then matched
    to the account's names, so a company with a large share of the incidents never
    meets the accounts as individual rows.
    """
    accounts = input_table(spark, data_dir, "customer_account")
    problem = input_table(spark, data_dir, "problem")
    ids = accounts.select("system_id").distinct()
    problems = problem.groupBy(F.col("company_id").alias("system_id")).agg(
        F.count(F.lit(1)).alias("problems"),
        F.count(F.when(F.col("resolved_on_timestamp").isNull(), 1)).alias("open_problems"),
    )
    per_company = (
        latest_day_source(extract_table(spark, data_dir))
        .where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    names = accounts.where(F.col("account_name").isNotNull()).select("system_id", "account_name").distinct()
    incidents = (
        names.join(per_company, names["account_name"] == per_company["company"], "inner")
        .groupBy("system_id")
        .agg(F.sum("incidents").alias("incidents"))
    )
    return (
        ids.join(problems, "system_id", "left")
        .join(incidents, "system_id", "left")
        .select(
            "system_id",
            F.coalesce("problems", F.lit(0)).cast("long").alias("problems"),
            F.coalesce("open_problems", F.lit(0)).cast("long").alias("open_problems"),
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        )
    )


def hypercare_incident_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()
) -> DataFrame:
    """High-priority incidents of each hypercare project's customer since its go-live.

    Incidents are first counted per company, opening day and priority; projects then
    pick up the days between their go-live and ``as_of``. No incident row is ever
    paired with a project row.
    """
    project = input_table(spark, data_dir, "project")
    day = F.lit(as_of).cast("date")
    flags = hypercare_flags(project, as_of).where(F.col("is_in_hypercare") == "Yes")
    projects = flags.join(
        project.select("project_id", "opportunity_account_name", ms.as_date(F.col("actual_gld_date")).alias("gld")),
        "project_id",
    )
    source = latest_day_source(extract_table(spark, data_dir))
    daily = (
        source.where(F.col("priority").isin(list(HIGH_PRIORITIES.values())) & F.col("company").isNotNull())
        .withColumn("opened_day", F.to_date("opened_on_timestamp"))
        .where(F.col("opened_day") <= day)
        .groupBy("company", "opened_day")
        .agg(
            *[
                F.count(F.when(F.col("priority") == p, 1)).alias(name)
                for name, p in HIGH_PRIORITIES.items()
            ]
        )
    )
    matched = projects.join(
        daily,
        (projects["opportunity_account_name"] == daily["company"]) & (daily["opened_day"] >= projects["gld"]),
        "left",
    )
    return matched.groupBy("project_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in HIGH_PRIORITIES]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw input tables
# ---------------------------------------------------------------------------

PROBLEM_SNAPSHOT_SQL = """
SELECT problem_number, company_id, priority, opened_on_timestamp, resolved_on_timestamp, closed_on_timestamp
FROM problem
"""

PROBLEM_BACKLOG_SQL = """
SELECT priority, CAST(COUNT(*) AS BIGINT) AS open_problems, MIN(opened_on_timestamp) AS oldest_opened
FROM problem
WHERE opened_on_timestamp <= TIMESTAMP '2026-12-01 08:00:00'
  AND (resolved_on_timestamp IS NULL OR greatest(resolved_on_timestamp, opened_on_timestamp) > TIMESTAMP '2026-12-01 08:00:00')
GROUP BY priority
"""

ACCOUNT_LOOKUP_SQL = """
SELECT DISTINCT system_id, account_name FROM customer_account
"""

ACCOUNT_SERVICE_ACTIVITY_SQL = """
WITH src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY incident_number, extract_date
                                     ORDER BY updated_on DESC NULLS LAST) AS rn
        FROM incident_extract
        WHERE incident_number IS NOT NULL AND extract_date = (SELECT MAX(extract_date) FROM incident_extract))
    WHERE rn = 1
), names AS (SELECT DISTINCT system_id, account_name FROM customer_account WHERE account_name IS NOT NULL),
inc AS (SELECT n.system_id, COUNT(*) AS incidents FROM names n JOIN src s ON s.company = n.account_name GROUP BY n.system_id),
prob AS (SELECT company_id, COUNT(*) AS problems, COUNT(*) FILTER (WHERE resolved_on_timestamp IS NULL) AS open_problems
         FROM problem GROUP BY company_id)
SELECT a.system_id, CAST(COALESCE(p.problems, 0) AS BIGINT) AS problems,
       CAST(COALESCE(p.open_problems, 0) AS BIGINT) AS open_problems,
       CAST(COALESCE(i.incidents, 0) AS BIGINT) AS incidents
FROM (SELECT DISTINCT system_id FROM customer_account) a
LEFT JOIN prob p ON p.company_id = a.system_id
LEFT JOIN inc i ON i.system_id = a.system_id
"""

HYPERCARE_INCIDENT_COUNTS_SQL = """
WITH src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY incident_number, extract_date
                                     ORDER BY updated_on DESC NULLS LAST) AS rn
        FROM incident_extract
        WHERE incident_number IS NOT NULL AND extract_date = (SELECT MAX(extract_date) FROM incident_extract))
    WHERE rn = 1
), hc AS (
    SELECT project_id, opportunity_account_name AS account, CAST(actual_gld_date AS DATE) AS gld FROM project
    WHERE CAST(actual_gld_date AS DATE) < DATE '2026-12-01'
      AND (actual_tts_date IS NULL OR CAST(actual_tts_date AS DATE) > DATE '2026-12-01')
)
SELECT hc.project_id,
       CAST(COUNT(s.incident_number) FILTER (WHERE s.priority = '1 - Critical') AS BIGINT) AS p1_incidents,
       CAST(COUNT(s.incident_number) FILTER (WHERE s.priority = '2 - High') AS BIGINT) AS p2_incidents
FROM hc LEFT JOIN src s ON s.company = hc.account
     AND CAST(s.opened_on_timestamp AS DATE) BETWEEN hc.gld AND DATE '2026-12-01'
GROUP BY hc.project_id
"""
