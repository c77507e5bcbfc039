"""The KPI scorecard: what the delivery, incident and test data measure, against the loaded thresholds.

A measure is an entry (kpi, value, measured_on, goal). ``kpi`` is the name of its
threshold column, ``measured_on`` the number of rows behind the value, and ``goal``
tells whether the threshold is a minimum (``at least``) or a maximum (``at most``).
Billable utilisation, net promoter score and HTD rework have thresholds, but no table
holds hours booked, survey answers or configuration changes, so they are not measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import delivery, incidents, service, sheets, testing

HIGH_VALUE = 100_000
SOON_DAYS = 30
LONG_HYPERCARE_DAYS = 90
AT_LEAST, AT_MOST = "at least", "at most"


def _share(part: Column, of: Column) -> tuple[Column, Column]:
    """Percentage of the rows in ``of`` that are also in ``part``; NULL without such rows."""
    rows = F.count_if(of)
    return F.try_divide(F.count_if(of & part) * F.lit(100.0), rows), rows


def _number(of: Column) -> tuple[Column, Column]:
    return F.count_if(of), F.count(F.lit(1))


def _mean(value: Column) -> tuple[Column, Column]:
    return F.avg(value), F.count(value)


def _largest(value: Column) -> tuple[Column, Column]:
    return F.max(value), F.count(value)


def _measure(rows: DataFrame, measures: dict[str, tuple[str, tuple[Column, Column]]]) -> DataFrame:
    """One row per measure, all of them from a single aggregation of ``rows``."""
    entries = [
        F.struct(F.lit(kpi).alias("kpi"), value.cast("double").alias("value"), count.alias("measured_on"), F.lit(goal).alias("goal"))
        for kpi, (goal, (value, count)) in measures.items()
    ]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _due(milestone: str) -> Column:
    """The latest forecast of a milestone, or its planned day where there is none."""
    return F.coalesce(f"Project_Latest_{milestone}_Date", f"Project_{milestone}_Planned_Date")


def _soon(milestone: str, day: Column) -> Column:
    """Milestones that are still open and due within SOON_DAYS."""
    return F.col(f"Project_{milestone}_Actual_Date").isNull() & _due(milestone).between(day, F.date_add(day, SOON_DAYS))


def delivery_measures(projects: DataFrame, day: dt.date) -> DataFrame:
    """Measures of the delivery table on ``day``.

    A milestone is complete when it was reached, out of those due by the day. A project
    is ready for HTD when its planning milestone (PLA) was reached. UAT is at risk when it
    is still open although overdue, or planned no earlier than the go-live.
    """
    today = F.lit(day).cast("date")

    def complete(milestone: str) -> tuple[Column, Column]:
        return _share(F.col(f"Project_{milestone}_Actual_Date") <= today, _due(milestone) <= today)

    planned = F.col("Project_PLA_Actual_Date") <= today
    uat_open = F.col("Project_UAT_Actual_Date").isNull()
    live = F.col("Project_GLD_Actual_Date") <= today
    return _measure(
        projects,
        {
            "high_risk_projects": (AT_MOST, _number(F.col("Project_Status") == "Red")),
            "sow": (AT_LEAST, _share(F.col("SOW_Status") == "On Target", F.lit(True))),
            "high_value_projects_dasb": (AT_LEAST, _number(F.col("Net_Value") >= HIGH_VALUE)),
            "htd_lead_time": (AT_MOST, _mean(F.col("HTD_Lead_Time"))),
            "htd_completion": (AT_LEAST, complete("HTD")),
            "htd_readiness": (AT_LEAST, _share(planned, _soon("HTD", today))),
            "htd_not_ready": (AT_MOST, _number(_soon("HTD", today) & ~F.coalesce(planned, F.lit(False)))),
            "uat_completion": (AT_LEAST, complete("UAT")),
            "uat_at_risk": (AT_MOST, _number(uat_open & ((_due("UAT") < today) | (F.col("UAT_Risk") <= 0)))),
            "go_live_success_ratio": (AT_LEAST, _share(F.col("GLD_Status") == "On Time", live)),
            "tts_lead_time": (AT_MOST, _mean(F.col("TTS_Lead_Time"))),
            "tts_completion": (AT_LEAST, complete("TTS")),
            "extended_hypercare_cases": (
                AT_MOST,
                _number((F.col("Is_In_Hypercare") == "Yes") & (F.date_diff(today, "Project_GLD_Actual_Date") > LONG_HYPERCARE_DAYS)),
            ),
        },
    )


def go_live_measures(projects: DataFrame, incident: DataFrame, day: dt.date) -> DataFrame:
    """Most active high-priority incidents of any customer with a go-live due soon."""
    customers = projects.where(_soon("GLD", F.lit(day).cast("date"))).select(F.col("Project_Account_Name").alias("company")).distinct()
    counts = incident.where("is_active").groupBy("company").agg(
        *(F.count_if(F.col("priority") == priority).alias(name) for name, priority in service.HIGH_PRIORITIES.items())
    )
    tickets = customers.where("company is not null").join(counts, "company", "left").na.fill(0)
    return _measure(tickets, {f"gld_ticket_threshold_{p}": (AT_MOST, _largest(F.col(f"{p}_incidents"))) for p in ("p1", "p2")})


def hypercare_measures(projects: DataFrame, counts: DataFrame) -> DataFrame:
    """High-priority incidents per project in hypercare; ``counts`` has one row per such project."""
    in_scope = counts.join(projects.select(F.col("Project_ID").alias("project_id")), "project_id", "left_semi")
    return _measure(in_scope, {f"hypercare_incident_{p}": (AT_MOST, _mean(F.col(f"{p}_incidents"))) for p in ("p1", "p2")})


def test_measures(contents: DataFrame) -> DataFrame:
    """Share of executed test items that passed, and of named items that were executed again."""
    items = contents.groupBy("project_id", "name").agg(
        F.count(F.lit(1)).alias("executions"), F.count_if(F.col("result_text") == "Passed").alias("passed")
    )
    executions = F.sum("executions")
    rate = F.try_divide(F.sum("passed") * F.lit(100.0), executions), F.coalesce(executions, F.lit(0))
    again = _share(F.col("executions") > 1, F.col("name").isNotNull())
    return _measure(items, {"uat_pass_rate": (AT_LEAST, rate), "uat_rework": (AT_MOST, again)})


def compare_with_thresholds(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join measures by name with the threshold columns of the row in force.

    A KPI whose threshold is NULL is left out. ``met`` is NULL where nothing was measured.
    """
    limits = thresholds.select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("kpi"), F.col(c).alias("threshold")) for c in sheets.THRESHOLD_COLUMNS)))
    ).where("threshold is not null")
    met = F.when(F.col("goal") == AT_LEAST, F.col("value") >= F.col("threshold")).otherwise(F.col("value") <= F.col("threshold"))
    return measures.join(limits, "kpi").select("kpi", "value", "measured_on", "goal", "threshold", met.alias("met"))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every KPI that has a threshold in force and can be measured, and whether it is met."""
    day = delivery.DEFAULT_AS_OF.date()
    projects = delivery.project_delivery_refresh(spark, data_dir)
    incident = incidents.latest_day_source(incidents.extract_table(spark, data_dir))
    measures = (
        delivery_measures(projects, day)
        .union(go_live_measures(projects, incident, day))
        .union(hypercare_measures(projects, service.hypercare_incident_counts(spark, data_dir, day)))
        .union(test_measures(testing.crawl_from(spark, data_dir).contents))
    )
    return compare_with_thresholds(measures, sheets.kpi_thresholds_latest(spark, data_dir))
