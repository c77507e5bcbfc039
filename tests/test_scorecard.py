"""The KPI scorecard on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from martkit.plans import scorecard, sheets

DAY = dt.date(2026, 6, 30)
PROJECT = (
    "Project_ID string, Project_Status string, SOW_Status string, Net_Value int, HTD_Lead_Time int, TTS_Lead_Time int, "
    "UAT_Risk int, GLD_Status string, Is_In_Hypercare string, Project_Account_Name string"
)
MILESTONES = [f"Project_{m}_Date" for k in ("PLA", "HTD", "UAT", "GLD", "TTS") for m in (f"Latest_{k}", f"{k}_Planned", f"{k}_Actual")]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2026-{text}")


def projects(spark, *rows: dict):
    schema = PROJECT + "".join(f", {c} date" for c in MILESTONES)
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema)


def found(measures) -> dict:
    return {r.kpi: (r.value, r.measured_on) for r in measures.collect()}


@pytest.fixture(scope="module")
def portfolio(spark):
    return projects(
        spark,
        # live for 100 days, on time, all milestones but the hand-over reached
        dict(Project_ID="a", Project_Status="Red", SOW_Status="On Target", Net_Value=100_000, HTD_Lead_Time=10, GLD_Status="On Time",
             Is_In_Hypercare="Yes", Project_HTD_Planned_Date=day("01-10"), Project_HTD_Actual_Date=day("01-10"),
             Project_UAT_Planned_Date=day("02-10"), Project_UAT_Actual_Date=day("02-20"), Project_GLD_Actual_Date=day("03-22"),
             Project_TTS_Planned_Date=day("06-30"), Project_Account_Name="Acme"),
        # HTD due soon with planning done; UAT planned after the go-live, which is due soon
        dict(Project_ID="b", Project_Status="Green", SOW_Status="Missing", Net_Value=99_999, HTD_Lead_Time=-5, UAT_Risk=-1, GLD_Status="Not Started",
             Is_In_Hypercare="No", Project_PLA_Actual_Date=day("06-01"), Project_HTD_Planned_Date=day("05-01"), Project_Latest_HTD_Date=day("07-30"),
             Project_UAT_Planned_Date=day("08-01"), Project_GLD_Planned_Date=day("07-15"), Project_Account_Name="Acme"),
        # HTD due soon without planning; overdue UAT; live late and handed over
        dict(Project_ID="c", SOW_Status="Off Target", GLD_Status="Delayed", TTS_Lead_Time=4, Is_In_Hypercare="No",
             Project_HTD_Planned_Date=day("06-30"), Project_UAT_Planned_Date=day("06-29"), Project_GLD_Actual_Date=day("06-01"),
             Project_TTS_Planned_Date=day("06-05"), Project_TTS_Actual_Date=day("06-05")),
        dict(Project_ID="d"),
    )


def test_delivery_measures(portfolio):
    assert found(scorecard.delivery_measures(portfolio, DAY)) == {
        "high_risk_projects": (1, 4),
        "sow": (25, 4),
        "high_value_projects_dasb": (1, 4),
        "htd_lead_time": (2.5, 2),
        "htd_completion": (50, 2),
        "htd_readiness": (50, 2),
        "htd_not_ready": (1, 4),
        "uat_completion": (50, 2),
        "uat_at_risk": (2, 4),
        "go_live_success_ratio": (50, 2),
        "tts_lead_time": (4, 1),
        "tts_completion": (50, 2),
        "extended_hypercare_cases": (1, 4),
    }


def test_incidents_of_customers_about_to_go_live(spark, portfolio):
    rows = [("Acme", "1 - Critical", True)] * 3 + [("Acme", "1 - Critical", False), ("Acme", "2 - High", None), ("Other", "2 - High", True), (None, "2 - High", True)]
    incident = spark.createDataFrame(rows, "company string, priority string, is_active boolean")
    assert found(scorecard.go_live_measures(portfolio, incident, DAY)) == {"gld_ticket_threshold_p1": (3, 1), "gld_ticket_threshold_p2": (0, 1)}


def test_hypercare_incidents_of_projects_in_the_table(spark, portfolio):
    counts = spark.createDataFrame([("a", 3, 0), ("b", 0, 1), ("elsewhere", 90, 90)], "project_id string, p1_incidents long, p2_incidents long")
    assert found(scorecard.hypercare_measures(portfolio, counts)) == {"hypercare_incident_p1": (1.5, 2), "hypercare_incident_p2": (0.5, 2)}


def test_executed_items(spark):
    rows = [(1, "login", "Failed"), (1, "login", "Passed"), (2, "login", "Passed"), (1, None, None), (1, None, "passed")]
    contents = spark.createDataFrame(rows, "project_id long, name string, result_text string")
    assert found(scorecard.test_measures(contents)) == {"uat_pass_rate": (40, 5), "uat_rework": (50, 2)}


def test_empty_tables_measure_nothing(spark, portfolio):
    measured = found(scorecard.delivery_measures(portfolio.limit(0), DAY))
    assert measured["sow"] == (None, 0) and measured["high_risk_projects"] == (0, 0)
    contents = spark.createDataFrame([], "project_id long, name string, result_text string")
    assert found(scorecard.test_measures(contents)) == {"uat_pass_rate": (None, 0), "uat_rework": (None, 0)}


def test_thresholds_are_minimum_or_maximum(spark):
    measures = spark.createDataFrame(
        [("sow", 80.0, 5, "at least"), ("nps", 79.9, 5, "at least"), ("uat_rework", 80.0, 5, "at most"), ("htd_rework", 80.1, 5, "at most"),
         ("uat_pass_rate", None, 0, "at least"), ("tts_completion", 1.0, 1, "at least")],
        "kpi string, value double, measured_on long, goal string",
    )
    limits = {c: None if c == "tts_completion" else 80 for c in sheets.THRESHOLD_COLUMNS}
    thresholds = spark.createDataFrame([tuple(limits.values())], ", ".join(f"{c} int" for c in limits))
    met = {r.kpi: r.met for r in scorecard.compare_with_thresholds(measures, thresholds).collect()}
    assert met == {"sow": True, "nps": False, "uat_rework": True, "htd_rework": False, "uat_pass_rate": None}
    assert scorecard.compare_with_thresholds(measures, thresholds.limit(0)).count() == 0


def test_scorecard_covers_every_measured_threshold(spark, tiny_dir):
    (limits,) = sheets.kpi_thresholds_latest(spark, tiny_dir).collect()
    not_measured = {"billable_utilization", "nps", "htd_rework"}
    rows = scorecard.kpi_scorecard(spark, tiny_dir).collect()
    assert {r.kpi: r.threshold for r in rows} == {
        c: limits[c] for c in sheets.THRESHOLD_COLUMNS if c not in not_measured and limits[c] is not None
    }
    assert all((r.met is None) == (r.value is None) for r in rows)
