"""Project delivery mart: order values in the base currency, scope, milestone KPIs.

The flagship job, :func:`project_delivery_refresh`, rebuilds one 55-column row per
in-scope project and appends the same rows to a snapshot log. The other jobs in
this module expose its building blocks as reports of their own.

Plan shape at scale: order lines are de-duplicated and aggregated to one row per
project *before* they meet the project table (partial aggregation on the map side,
so a project holding a large share of the lines is pre-summed per task); the
currency, practice and region lookups are size-checked and broadcast; project and
opportunity meet in one shuffle join on the opportunity id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import milestones as ms
from martkit.functions import money
from martkit.operators.hierarchy import resolve_roots, subtree_totals
from martkit.operators.lookups import checked_lookup, checked_lookups
from martkit.session import new_run_dir
from martkit.sources.tables import input_table, publish_with_log, scan_table

# Load stamp used when a job is run without one.
DEFAULT_AS_OF = dt.datetime(2026, 12, 1, 8, 0, 0)
# Load stamps of the three refreshes that make up the example delivery log.
LOG_RUNS = [
    dt.datetime(2026, 12, 1, 8, 0, 0),
    dt.datetime(2026, 12, 2, 8, 0, 0),
    dt.datetime(2026, 12, 4, 23, 30, 0),
]
LOG_EXTRA_RUN = dt.datetime(2026, 12, 1, 17, 0, 0)
DEFAULT_LOG_DAY = dt.date(2026, 12, 1)


@dataclass(frozen=True)
class Scope:
    """Which projects the delivery dashboard covers. Every test is exact text."""

    practices: tuple[str, ...] = ("RI", "HCIS")
    region_suffix: str = "RGN00000EUROPE01,RGN0000000ROOT01"
    stage: str = "Order Booked"
    complexities: tuple[str, ...] = ("Advanced", "Integrated")


DEFAULT_SCOPE = Scope()


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp")  # as text, read in the session's time zone


# ---------------------------------------------------------------------------
# Order lines and their value
# ---------------------------------------------------------------------------


def order_lines(project_order: DataFrame) -> DataFrame:
    """Distinct order lines with the packed value parsed into amount and currency.

    Repeated rows of one order id are copies, so they collapse to one line. The
    project key is renamed ``line_project_id`` because Spark resolves names without
    regard to case, so ``Project_ID`` would clash with the project table's key.
    """
    return (
        project_order.select("order_id", "Project_ID", "Project_Order_Net_Value")
        .distinct()
        .select(
            "order_id",
            "Project_ID",
            money.parse_money(F.col("Project_Order_Net_Value")).alias("money"),
        )
        .select(
            "order_id",
            F.col("Project_ID").alias("line_project_id"),
            "money.amount",
            F.col("money.currency").alias("currency_code"),
        )
    )


def rated_lines(lines: DataFrame, exchange_rate: DataFrame) -> DataFrame:
    """Attach rate, unit and the matched currency code to every order line."""
    rates = checked_lookup(
        exchange_rate.select(
            F.col("ISOCode").alias("rate_code"),
            F.col("EUR").alias("rate_eur"),
            F.col("QuotationPer").alias("rate_per"),
        ),
        ["rate_code"],
    )
    joined = lines.join(rates, lines["currency_code"] == rates["rate_code"], "left")
    return joined.select(
        "order_id",
        "line_project_id",
        "amount",
        "currency_code",
        F.col("rate_code").alias("matched_code"),
        money.line_rate(F.col("currency_code"), F.col("rate_eur")).alias("rate"),
        money.line_unit(F.col("rate_per")).alias("unit"),
    )


def line_aggregates(rated: DataFrame) -> DataFrame:
    """Per project: summed amount and the independent maxima of rate, unit and code."""
    return rated.groupBy("line_project_id").agg(
        F.sum("amount").alias("curr_net_value"),
        F.max("rate").alias("line_rate"),
        F.max("unit").alias("line_unit"),
        F.max("matched_code").alias("currency_code"),
        F.lit(True).alias("has_lines"),
    )


def value_columns() -> dict[str, Column]:
    """Order-value columns of a project joined (left) to its line aggregates."""
    rate = F.when(F.col("has_lines").isNull(), F.lit(1).cast(money.RATE_TYPE)).otherwise(F.col("line_rate"))
    unit = F.when(F.col("has_lines").isNull(), F.lit(1)).otherwise(F.col("line_unit"))
    curr = F.col("curr_net_value").cast("decimal(28,2)")
    return {
        "curr_net_value": curr,
        "currency_code": F.col("currency_code"),
        "rate": rate.cast(money.RATE_TYPE),
        "unit": unit.cast("int"),
        "net_value": money.convert_to_whole(curr, unit, rate),
    }


def finish_order_values(projects: DataFrame, per_project: DataFrame) -> DataFrame:
    """Join per-project line aggregates to every project and convert the total."""
    joined = projects.select("project_id").join(
        per_project, F.col("project_id") == F.col("line_project_id"), "left"
    )
    return joined.select("project_id", *[c.alias(n) for n, c in value_columns().items()])


def order_values(projects: DataFrame, project_order: DataFrame, exchange_rate: DataFrame) -> DataFrame:
    """One row per project: summed amount and its conversion by the max-rate rule.

    Amounts of all lines are summed across currencies and converted once, with the
    greatest rate and the greatest unit found among the lines (taken independently,
    NULL ignored). Projects without lines get rate 1, unit 1 and a NULL value.
    """
    per_project = line_aggregates(rated_lines(order_lines(project_order), exchange_rate))
    return finish_order_values(projects, per_project)


def order_values_per_line(
    projects: DataFrame, project_order: DataFrame, exchange_rate: DataFrame
) -> DataFrame:
    """One row per project, converting every line before summing.

    Only lines with an amount count. The value is NULL when no line counts or any
    counted line has no rate.
    """
    lines = rated_lines(order_lines(project_order), exchange_rate).where(F.col("amount").isNotNull())
    per_project = lines.groupBy("line_project_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(money.line_value(F.col("amount"), F.col("unit"), F.col("rate"))).alias("total"),
        F.max(F.col("rate").isNull().cast("int")).alias("unrated"),
    )
    joined = projects.select("project_id").join(
        per_project, F.col("project_id") == F.col("line_project_id"), "left"
    )
    value = F.when(F.col("unrated") == 0, money.round_whole(F.col("total")))
    return joined.select(
        "project_id",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        value.alias("net_value"),
    )


# ---------------------------------------------------------------------------
# Scope
# ---------------------------------------------------------------------------


def subtree_regions(region_hierarchy: DataFrame, suffix: str) -> DataFrame:
    """Regions whose stored ancestor chain ends with ``suffix`` (plain text)."""
    return region_hierarchy.where(F.col("Region_ID_Chain").endswith(F.lit(suffix)))


def scoped_projects(
    project: DataFrame,
    opportunity: DataFrame,
    region_hierarchy: DataFrame,
    practice: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Projects kept by the dashboard scope, with the tested lookup values attached.

    Every test rejects NULL, so a project with an unmatched lookup drops out; the
    joins are therefore inner joins against pre-filtered lookups.
    """
    practices, regions = checked_lookups(
        [
            (
                practice.where(F.col("Practice_Name").isin(list(scope.practices))).select(
                    F.col("practice_id").alias("lk_practice_id"), "Practice_Name"
                ),
                ["lk_practice_id"],
            ),
            (
                subtree_regions(region_hierarchy, scope.region_suffix).select(
                    F.col("region_id").alias("lk_region_id"), "Region_ID_Chain"
                ),
                ["lk_region_id"],
            ),
        ]
    )
    booked = opportunity.where(F.col("StageName") == F.lit(scope.stage)).select(
        "OpportunityID", "StageName", "Expected_Order_Date"
    )
    kept = project.where(F.col("solid_complexity_level").isin(list(scope.complexities)))
    return (
        kept.join(practices, kept["practice_id"] == practices["lk_practice_id"], "inner")
        .join(regions, kept["region_id"] == regions["lk_region_id"], "inner")
        .join(booked, kept["opportunity_id"] == booked["OpportunityID"], "inner")
        .drop("lk_practice_id", "lk_region_id")
    )


# ---------------------------------------------------------------------------
# The delivery table
# ---------------------------------------------------------------------------

DELIVERY_COLUMNS = [
    "Project_ID", "Project_Name", "Project_Site_ID", "Project_Status", "Project_Stage",
    "Project_Number", "Project_Record_Type", "Project_SOW_Final_Available", "Region_Name",
    "Project_Country", "Project_Milestone", "Project_HTD_Planned_Date", "Project_Latest_HTD_Date",
    "Project_UAT_Planned_Date", "Project_Latest_UAT_Date", "Project_GLD_Planned_Date",
    "Project_Latest_GLD_Date", "Project_TTS_Planned_Date", "Project_Latest_TTS_Date", "Net_Value",
    "Project_HTD_Actual_Date", "Project_GLD_Actual_Date", "Project_TTS_Actual_Date",
    "Contact_Manager", "SOW_Status", "Project_Planned_Hours", "Expected_Order_Date",
    "OpportunityStageName", "OpportunityId", "Project_UAT_Actual_Date", "HTD_Status",
    "UAT_Status", "GLD_Status", "TTS_Status", "HTD_Lead_Time", "TTS_Lead_Time",
    "Project_Is_Active", "Is_In_Hypercare", "Project_PLA_Actual_Date", "Project_PLA_Planned_Date",
    "Project_Latest_PLA_Date", "Project_End_Date", "Project_Start_Date", "Project_Parent_Project",
    "Not_Milestone_Relevant", "Project_Account_Name", "curr_Net_Value", "Currency_Code",
    "Project_Region", "UAT_Risk", "load_timestamp", "isActive", "Project",
    "Project_Status_Notes", "Domain",
]


STAMPED_COLUMNS = ("Is_In_Hypercare", "load_timestamp")


def delivery_rows(
    project: DataFrame,
    opportunity: DataFrame,
    region_hierarchy: DataFrame,
    practice: DataFrame,
    project_order: DataFrame,
    exchange_rate: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """One 55-column delivery row per in-scope project.

    Naming follows the dashboard: ``site_name`` becomes ``Project_Site_ID`` and
    ``is_milestone_relevant`` becomes ``Not_Milestone_Relevant`` unchanged (it is not
    negated). Dates are calendar dates of the source timestamps.
    """
    base = delivery_base(project, opportunity, region_hierarchy, practice, project_order, exchange_rate, scope)
    return stamp_delivery(base, as_of)


def stamp_delivery(base: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Add the columns that depend on the load moment and order all 55 columns."""
    as_of_ts = _ts(as_of)
    stamped = base.withColumns(
        {
            "Is_In_Hypercare": ms.in_hypercare(
                F.col("Project_GLD_Actual_Date"), F.col("Project_TTS_Actual_Date"), F.to_date(as_of_ts)
            ),
            "load_timestamp": as_of_ts,
        }
    )
    return stamped.select(*DELIVERY_COLUMNS)


def delivery_base(
    project: DataFrame,
    opportunity: DataFrame,
    region_hierarchy: DataFrame,
    practice: DataFrame,
    project_order: DataFrame,
    exchange_rate: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """The delivery columns that do not depend on the load moment."""
    in_scope = scoped_projects(project, opportunity, region_hierarchy, practice, scope)
    per_project = line_aggregates(rated_lines(order_lines(project_order), exchange_rate))
    joined = in_scope.join(per_project, in_scope["project_id"] == per_project["line_project_id"], "left")
    value = value_columns()
    p = joined.select(
        *[c for c in in_scope.columns if c != "currency_code"],
        *[value[n].alias(n) for n in ("curr_net_value", "currency_code", "net_value")],
    )

    def d(m: str, kind: str) -> Column:
        return ms.as_date(F.col(f"{kind}_{m.lower()}_date"))

    cols: dict[str, Column] = {
        "Project_ID": F.col("project_id"),
        "Project_Name": F.col("project_name"),
        "Project_Site_ID": F.col("site_name"),
        "Project_Status": ms.fill_missing(F.col("project_status")),
        "Project_Stage": F.col("stage"),
        "Project_Number": F.col("project_number"),
        "Project_Record_Type": F.col("project_record_type"),
        "Project_SOW_Final_Available": F.col("sow_final_available"),
        "Region_Name": F.col("region_name"),
        "Project_Country": F.col("country_name"),
        "Project_Milestone": ms.fill_missing(F.col("project_milestone")),
        "Net_Value": F.col("net_value"),
        "Contact_Manager": F.col("project_manager_name"),
        "SOW_Status": ms.approval_status(F.col("sow_final_available")),
        "Project_Planned_Hours": money.round_whole(F.col("planned_hours")),
        "Expected_Order_Date": ms.as_date(F.col("Expected_Order_Date")),
        "OpportunityStageName": F.col("StageName"),
        "OpportunityId": F.col("OpportunityID"),
        "HTD_Lead_Time": ms.lead_days(d("HTD", "actual"), ms.as_date(F.col("Expected_Order_Date"))),
        "TTS_Lead_Time": ms.lead_days(d("TTS", "actual"), d("GLD", "actual")),
        "Project_Is_Active": F.col("is_active"),
        "Project_End_Date": ms.as_date(F.col("end_date")),
        "Project_Start_Date": ms.as_date(F.col("start_date")),
        "Project_Parent_Project": F.col("parent_project_id"),
        "Not_Milestone_Relevant": F.col("is_milestone_relevant"),
        "Project_Account_Name": F.col("opportunity_account_name"),
        "curr_Net_Value": F.col("curr_net_value"),
        "Currency_Code": F.col("currency_code"),
        "Project_Region": ms.map_category(F.col("country_name")),
        "UAT_Risk": ms.lead_days(d("GLD", "planned"), d("UAT", "planned")),
        "isActive": F.lit(True),
        "Project": ms.display_label(F.col("project_number"), F.col("project_name")),
        "Project_Status_Notes": F.col("project_status_notes"),
        "Domain": F.col("domain"),
    }
    for m in ms.MILESTONES:
        cols[f"Project_{m}_Planned_Date"] = d(m, "planned")
        cols[f"Project_Latest_{m}_Date"] = d(m, "latest")
        cols[f"Project_{m}_Actual_Date"] = d(m, "actual")
    for m in ms.STATUS_MILESTONES:
        cols[f"{m}_Status"] = ms.milestone_status(d(m, "actual"), d(m, "planned"))
    return p.select(*[cols[name].alias(name) for name in DELIVERY_COLUMNS if name not in STAMPED_COLUMNS])


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [input_table(spark, data_dir, name) for name in names]


MART_INPUTS = ("project", "opportunity", "region_hierarchy", "practice", "project_order", "exchange_rate")


LOG_DAY = "load_day"


def log_partitions() -> dict[str, Column]:
    """The delivery log is partitioned by the calendar day of its load stamp."""
    return {LOG_DAY: F.to_date(F.col("load_timestamp"))}


def refresh_delivery(
    spark: SparkSession,
    data_dir: str,
    current: str,
    log: str,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Overwrite the current delivery table and append the same rows to its log."""
    rows = delivery_rows(*_inputs(spark, data_dir, *MART_INPUTS), as_of=as_of, scope=scope)
    return publish_with_log(rows, current, log, log_partitions=log_partitions())


def build_delivery_log(spark: SparkSession, data_dir: str, runs: list[dt.datetime]) -> DataFrame:
    """Run the delivery refresh once per load stamp, appending each run to one log.

    Only the hypercare flag and the stamp depend on the load moment, so the rest of
    the mart is computed once and kept in executor storage for all runs.
    """
    run_dir = new_run_dir(spark, "delivery")
    log = f"{run_dir}/project_delivery_log"
    base = delivery_base(*_inputs(spark, data_dir, *MART_INPUTS)).persist()
    try:
        for i, as_of in enumerate(runs):
            publish_with_log(
                stamp_delivery(base, as_of), f"{run_dir}/project_delivery_{i}", log, log_partitions=log_partitions()
            )
    finally:
        base.unpersist()
    return scan_table(spark, log)


# ---------------------------------------------------------------------------
# Jobs of (spark, data_dir)
# ---------------------------------------------------------------------------


def project_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the delivery table for in-scope projects and log the same rows."""
    run_dir = new_run_dir(spark, "delivery")
    return refresh_delivery(
        spark, data_dir, f"{run_dir}/project_delivery", f"{run_dir}/project_delivery_log"
    )


def project_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's order total in whole euros by the max-rate rule."""
    project, orders, rates = _inputs(spark, data_dir, "project", "project_order", "exchange_rate")
    return order_values(project, orders, rates)


def project_order_value_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's order total converted line by line."""
    project, orders, rates = _inputs(spark, data_dir, "project", "project_order", "exchange_rate")
    return order_values_per_line(project, orders, rates)


def order_amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with its packed value split into amount and currency code."""
    (orders,) = _inputs(spark, data_dir, "project_order")
    parsed = money.parse_money(F.col("Project_Order_Net_Value"))
    return orders.select(
        "order_id", "Project_ID", parsed.amount.alias("amount"), parsed.currency.alias("currency_code")
    )


def project_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projects the dashboard covers, with the four values they were tested on."""
    project, opportunity, region, practice = _inputs(
        spark, data_dir, "project", "opportunity", "region_hierarchy", "practice"
    )
    return scoped_projects(project, opportunity, region, practice).select(
        "project_id",
        F.col("Practice_Name").alias("practice_name"),
        F.col("Region_ID_Chain").alias("region_chain"),
        F.col("StageName").alias("stage_name"),
        F.col("solid_complexity_level").alias("complexity"),
    )


def region_subtree_members(
    spark: SparkSession, data_dir: str, suffix: str = DEFAULT_SCOPE.region_suffix
) -> DataFrame:
    """Regions below (and including) the region the suffix starts with."""
    (region,) = _inputs(spark, data_dir, "region_hierarchy")
    return subtree_regions(region, suffix).select("region_id", "region_name")


def milestone_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per project and milestone with its status label."""
    (project,) = _inputs(spark, data_dir, "project")
    entries = [
        F.struct(
            F.lit(m).alias("milestone"),
            ms.as_date(F.col(f"planned_{m.lower()}_date")).alias("planned_date"),
            ms.as_date(F.col(f"actual_{m.lower()}_date")).alias("actual_date"),
        )
        for m in ms.STATUS_MILESTONES
    ]
    board = project.select("project_id", F.inline(F.array(*entries)))
    return board.withColumn("status", ms.milestone_status(F.col("actual_date"), F.col("planned_date")))


def project_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed day counts between milestones and the expected order date."""
    project, opportunity = _inputs(spark, data_dir, "project", "opportunity")
    opp = opportunity.select("OpportunityID", "Expected_Order_Date")
    p = project.join(opp, project["opportunity_id"] == opp["OpportunityID"], "left")
    return p.select(
        "project_id",
        ms.lead_days(ms.as_date(F.col("actual_htd_date")), ms.as_date(F.col("Expected_Order_Date"))).alias(
            "htd_lead_time"
        ),
        ms.lead_days(ms.as_date(F.col("actual_tts_date")), ms.as_date(F.col("actual_gld_date"))).alias(
            "tts_lead_time"
        ),
        ms.lead_days(ms.as_date(F.col("planned_gld_date")), ms.as_date(F.col("planned_uat_date"))).alias(
            "uat_risk"
        ),
    )


def hypercare_flags(project: DataFrame, as_of_day: dt.date | str) -> DataFrame:
    day = F.lit(as_of_day).cast("date")
    return project.select(
        "project_id",
        ms.in_hypercare(
            ms.as_date(F.col("actual_gld_date")), ms.as_date(F.col("actual_tts_date")), day
        ).alias("is_in_hypercare"),
    )


def hypercare_projects(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()
) -> DataFrame:
    """Projects live but not yet handed over to support on the given day."""
    (project,) = _inputs(spark, data_dir, "project")
    return hypercare_flags(project, as_of)


def project_country_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's country grouped into Central, North or South Europe."""
    (project,) = _inputs(spark, data_dir, "project")
    return project.select(
        "project_id", "country_name", ms.map_category(F.col("country_name")).alias("project_region")
    )


def project_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label, filled status and milestone, and statement-of-work status."""
    (project,) = _inputs(spark, data_dir, "project")
    return project.select(
        "project_id",
        ms.display_label(F.col("project_number"), F.col("project_name")).alias("project_label"),
        ms.fill_missing(F.col("project_status")).alias("project_status"),
        ms.fill_missing(F.col("project_milestone")).alias("project_milestone"),
        ms.approval_status(F.col("sow_final_available")).alias("sow_status"),
    )


def loaded_on(df: DataFrame, stamp_col: str, day: dt.date | str, partition_col: str | None = None) -> DataFrame:
    """Rows whose load stamp falls on ``day`` (calendar date).

    With ``partition_col`` (a column holding that date, by which the table is
    partitioned) the filter also prunes the other days' files.
    """
    want = F.lit(day).cast("date")
    rows = df.where(F.col(partition_col) == want) if partition_col else df
    return rows.where(F.to_date(F.col(stamp_col)) == want)


def delivery_log_loaded_on(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_LOG_DAY
) -> DataFrame:
    """Delivery-log rows written on one day, from a log of three refreshes."""
    log = build_delivery_log(spark, data_dir, LOG_RUNS)
    return loaded_on(log, "load_timestamp", day, LOG_DAY).select(
        "Project_ID", "load_timestamp", "Is_In_Hypercare", "Net_Value"
    )


def delivery_log_partitioned_read(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2026, 12, 2)
) -> DataFrame:
    """All columns of one load day of the log; other days' partitions are not read."""
    return loaded_on(build_delivery_log(spark, data_dir, LOG_RUNS), "load_timestamp", day, LOG_DAY)


def delivery_log_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the last log row per project and load day, when a day holds several loads."""
    log = build_delivery_log(spark, data_dir, LOG_RUNS + [LOG_EXTRA_RUN])
    day = F.to_date("load_timestamp")
    w = Window.partitionBy("Project_ID", "load_day").orderBy(F.col("load_timestamp").desc())
    return (
        log.select("Project_ID", day.alias("load_day"), "load_timestamp", "Is_In_Hypercare", "Net_Value")
        .withColumn("rn", F.row_number().over(w))
        .where("rn = 1")
        .drop("rn")
    )


def project_delivery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects and value per load and hypercare state across the delivery log."""
    log = build_delivery_log(spark, data_dir, LOG_RUNS)
    return log.groupBy("load_timestamp", "Is_In_Hypercare").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("Net_Value").cast("decimal(38,0)").alias("net_value_total"),
    )


def delivery_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per European region group: projects, value, delayed hand-overs, hypercare."""
    rows = delivery_rows(*_inputs(spark, data_dir, *MART_INPUTS), as_of=DEFAULT_AS_OF)
    return rows.groupBy("Project_Region").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("Net_Value").cast("decimal(38,0)").alias("net_value_total"),
        F.count(F.when(F.col("HTD_Status") == "Delayed", 1)).alias("htd_delayed"),
        F.count(F.when(F.col("Is_In_Hypercare") == "Yes", 1)).alias("in_hypercare"),
    )


def rate_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency codes used by order lines against the rows the rate lookup holds."""
    orders, rates = _inputs(spark, data_dir, "project_order", "exchange_rate")
    used = (
        order_lines(orders)
        .where(F.col("currency_code").isNotNull())
        .groupBy("currency_code")
        .agg(F.count(F.lit(1)).alias("order_lines"))
    )
    held = rates.groupBy(F.col("ISOCode").alias("currency_code")).agg(F.count(F.lit(1)).alias("rate_rows"))
    return used.join(held, "currency_code", "full").select(
        "currency_code",
        F.coalesce("order_lines", F.lit(0)).cast("long").alias("order_lines"),
        F.coalesce("rate_rows", F.lit(0)).cast("long").alias("rate_rows"),
    )


def order_currency_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project with lines: lines that cannot be valued and the codes in use.

    Order lines are already one row per order id, so plain counts are distinct counts.
    """
    orders, rates = _inputs(spark, data_dir, "project_order", "exchange_rate")
    lines = rated_lines(order_lines(orders), rates).where(F.col("line_project_id").isNotNull())
    return lines.groupBy(F.col("line_project_id").alias("Project_ID")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unparsed_amounts"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("unrated_lines"),
        F.array_sort(F.collect_set("currency_code")).alias("codes"),
    )


def parent_rollup(project: DataFrame, project_order: DataFrame, exchange_rate: DataFrame) -> DataFrame:
    """Top ancestor, depth and rolled-up order value of every project."""
    resolved = resolve_roots(project, "project_id", "parent_project_id")
    values = order_values(project, project_order, exchange_rate).select(
        F.col("project_id").alias("id"), F.col("net_value").alias("value")
    )
    totals = subtree_totals(resolved, values)
    return resolved.join(totals, "id", "left").select(
        F.col("id").alias("project_id"),
        F.col("root").alias("root_project_id"),
        "depth",
        F.col("total").cast("decimal(38,0)").alias("subtree_net_value"),
    )


def project_parent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each project's top ancestor and the converted order value of its whole subtree."""
    project, orders, rates = _inputs(spark, data_dir, "project", "project_order", "exchange_rate")
    return parent_rollup(project, orders, rates)


def milestone_slippage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per milestone: how many projects reached it, how many late, and the mean slip.

    Slip is the signed day count from the planned to the actual calendar date, over
    projects with both dates; ``late`` counts slips above zero.
    """
    (project,) = _inputs(spark, data_dir, "project")
    entries = [
        F.struct(
            F.lit(m).alias("milestone"),
            ms.lead_days(ms.as_date(F.col(f"actual_{m.lower()}_date")), ms.as_date(F.col(f"planned_{m.lower()}_date"))).alias("slip"),
        )
        for m in ms.MILESTONES
    ]
    slips = project.select(F.inline(F.array(*entries))).where(F.col("slip").isNotNull())
    return slips.groupBy("milestone").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(F.when(F.col("slip") > 0, 1)).alias("late"),
        F.avg("slip").alias("mean_slip_days"),
        F.max("slip").alias("max_slip_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw input tables
# ---------------------------------------------------------------------------

_PARSED_LINES_SQL = """
    SELECT order_id, Project_ID AS pid,
           TRY_CAST(trim(CASE WHEN strpos(v, '*') > 0 THEN substr(v, 1, strpos(v, '*') - 1) ELSE v END)
                    AS DECIMAL(18,2)) AS amount,
           CASE WHEN strpos(v, '*') > 0 THEN substr(v, strpos(v, '*') + 1) END AS code
    FROM (SELECT DISTINCT order_id, Project_ID, Project_Order_Net_Value AS v FROM project_order)
"""

_RATED_LINES_SQL = f"""
    SELECT l.*, r.ISOCode AS matched,
           CASE WHEN l.code IS NULL OR l.code = 'EUR' THEN CAST(1 AS DECIMAL(18,6)) ELSE r.EUR END AS rate,
           COALESCE(r.QuotationPer, 1) AS unit
    FROM ({_PARSED_LINES_SQL}) l LEFT JOIN exchange_rate r ON r.ISOCode = l.code
"""

# Whole euros of amount * rate / unit, rounded half away from zero, in exact integer arithmetic.
_WHOLE_SQL = """
    CASE WHEN {amount} IS NULL OR {rate} IS NULL OR {unit} IS NULL THEN NULL ELSE
      TRY_CAST(sign(CAST({amount} * 100 AS HUGEINT) * CAST({rate} * 1000000 AS HUGEINT))
           * ((abs(CAST({amount} * 100 AS HUGEINT) * CAST({rate} * 1000000 AS HUGEINT)) * 2
               + CAST({unit} AS HUGEINT) * 100000000)
              // (CAST({unit} AS HUGEINT) * 200000000)) AS DECIMAL(10,0)) END
"""

ORDER_AMOUNT_PARSE_SQL = """
SELECT order_id, Project_ID,
       TRY_CAST(trim(CASE WHEN strpos(Project_Order_Net_Value, '*') > 0
                          THEN substr(Project_Order_Net_Value, 1, strpos(Project_Order_Net_Value, '*') - 1)
                          ELSE Project_Order_Net_Value END) AS DECIMAL(18,2)) AS amount,
       CASE WHEN strpos(Project_Order_Net_Value, '*') > 0
            THEN substr(Project_Order_Net_Value, strpos(Project_Order_Net_Value, '*') + 1) END AS currency_code
FROM project_order
"""

ORDER_VALUE_SQL = f"""
WITH agg AS (
    SELECT pid, SUM(amount) AS s, MAX(rate) AS rate, MAX(unit) AS unit, MAX(matched) AS code
    FROM ({_RATED_LINES_SQL}) GROUP BY pid
), v AS (
    SELECT p.project_id, CAST(a.s AS DECIMAL(28,2)) AS curr_net_value, a.code AS currency_code,
           CAST(CASE WHEN a.pid IS NULL THEN 1 ELSE a.rate END AS DECIMAL(18,6)) AS rate,
           CAST(CASE WHEN a.pid IS NULL THEN 1 ELSE a.unit END AS INTEGER) AS unit
    FROM project p LEFT JOIN agg a ON a.pid = p.project_id
)
SELECT project_id, curr_net_value, currency_code, rate, unit,
       {_WHOLE_SQL.format(amount="curr_net_value", rate="rate", unit="unit")} AS net_value
FROM v
"""

ORDER_VALUE_PER_LINE_SQL = f"""
WITH lines AS (
    SELECT pid, rate, unit, CAST(amount * 100 AS HUGEINT) * CAST(rate * 1000000 AS HUGEINT) AS num
    FROM ({_RATED_LINES_SQL}) WHERE amount IS NOT NULL
), agg AS (
    SELECT pid, COUNT(*) AS line_count, MAX(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS unrated,
           -- every unit divides the common denominator 10^8 * lcm of units; units are 1 or powers of ten
           SUM(num * (1000000 // unit)) AS scaled
    FROM lines GROUP BY pid
)
SELECT p.project_id, CAST(COALESCE(a.line_count, 0) AS BIGINT) AS line_count,
       CASE WHEN a.unrated = 0 THEN
         TRY_CAST(sign(a.scaled) * ((abs(a.scaled) * 2 + CAST(100000000000000 AS HUGEINT))
                                   // CAST(200000000000000 AS HUGEINT)) AS DECIMAL(10,0)) END AS net_value
FROM project p LEFT JOIN agg a ON a.pid = p.project_id
"""

SCOPE_FILTER_SQL = """
SELECT p.project_id, pr.Practice_Name AS practice_name, r.Region_ID_Chain AS region_chain,
       o.StageName AS stage_name, p.solid_complexity_level AS complexity
FROM project p
JOIN opportunity o ON p.opportunity_id = o.OpportunityID
JOIN region_hierarchy r ON p.region_id = r.region_id
JOIN practice pr ON p.practice_id = pr.practice_id
WHERE pr.Practice_Name IN ('RI', 'HCIS')
  AND suffix(r.Region_ID_Chain, 'RGN00000EUROPE01,RGN0000000ROOT01')
  AND o.StageName = 'Order Booked'
  AND p.solid_complexity_level IN ('Advanced', 'Integrated')
"""

REGION_SUBTREE_SQL = """
SELECT region_id, region_name FROM region_hierarchy
WHERE suffix(Region_ID_Chain, 'RGN00000EUROPE01,RGN0000000ROOT01')
"""

MILESTONE_BOARD_SQL = """
WITH m AS (
    SELECT project_id, 'HTD' AS milestone, CAST(planned_htd_date AS DATE) AS planned_date, CAST(actual_htd_date AS DATE) AS actual_date FROM project
    UNION ALL SELECT project_id, 'UAT', CAST(planned_uat_date AS DATE), CAST(actual_uat_date AS DATE) FROM project
    UNION ALL SELECT project_id, 'GLD', CAST(planned_gld_date AS DATE), CAST(actual_gld_date AS DATE) FROM project
    UNION ALL SELECT project_id, 'TTS', CAST(planned_tts_date AS DATE), CAST(actual_tts_date AS DATE) FROM project
)
SELECT project_id, milestone, planned_date, actual_date,
       CASE WHEN actual_date IS NULL THEN 'Not Started'
            WHEN actual_date <= planned_date THEN 'On Time'
            WHEN planned_date IS NULL THEN 'Not Planned'
            ELSE 'Delayed' END AS status
FROM m
"""

LEAD_TIMES_SQL = """
SELECT p.project_id,
       CAST(CAST(p.actual_htd_date AS DATE) - CAST(o.Expected_Order_Date AS DATE) AS INTEGER) AS htd_lead_time,
       CAST(CAST(p.actual_tts_date AS DATE) - CAST(p.actual_gld_date AS DATE) AS INTEGER) AS tts_lead_time,
       CAST(CAST(p.planned_gld_date AS DATE) - CAST(p.planned_uat_date AS DATE) AS INTEGER) AS uat_risk
FROM project p LEFT JOIN opportunity o ON p.opportunity_id = o.OpportunityID
"""

HYPERCARE_SQL = """
SELECT project_id,
       CASE WHEN CAST(actual_gld_date AS DATE) < DATE '2026-12-01'
             AND (actual_tts_date IS NULL OR CAST(actual_tts_date AS DATE) > DATE '2026-12-01')
            THEN 'Yes' ELSE 'No' END AS is_in_hypercare
FROM project
"""

COUNTRY_REGION_SQL = """
SELECT project_id, country_name,
       CASE WHEN country_name IN ('Germany', 'Austria', 'Switzerland', 'Netherlands', 'Belgium') THEN 'Central Europe'
            WHEN country_name IN ('Jersey', 'United Kingdom', 'Ireland', 'Gibraltar', 'Finland', 'Sweden', 'Norway',
                                  'Iceland', 'Denmark') THEN 'North Europe'
            WHEN country_name IN ('Portugal', 'Andorra', 'Spain', 'France', 'Réunion', 'Holy See (Vatican City State)',
                                  'Italy', 'Cyprus', 'Israel', 'Greece') THEN 'South Europe' END AS project_region
FROM project
"""

STATUS_LABELS_SQL = """
SELECT project_id, concat_ws(', ', project_number, project_name) AS project_label,
       COALESCE(project_status, 'Missing') AS project_status,
       COALESCE(project_milestone, 'Missing') AS project_milestone,
       CASE WHEN sow_final_available IS NULL THEN 'Missing'
            WHEN sow_final_available = 'Available, and approved by Customer' THEN 'On Target'
            ELSE 'Off Target' END AS sow_status
FROM project
"""

RATE_LOOKUP_CHECK_SQL = f"""
WITH used AS (SELECT code, COUNT(*) AS n FROM ({_PARSED_LINES_SQL}) WHERE code IS NOT NULL GROUP BY code),
held AS (SELECT ISOCode AS code, COUNT(*) AS n FROM exchange_rate GROUP BY ISOCode)
SELECT COALESCE(u.code, h.code) AS currency_code, CAST(COALESCE(u.n, 0) AS BIGINT) AS order_lines,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS rate_rows
FROM used u FULL OUTER JOIN held h ON u.code = h.code
"""

ORDER_CURRENCY_ISSUES_SQL = f"""
SELECT pid AS Project_ID, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS unparsed_amounts,
       CAST(COUNT(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS unrated_lines,
       COALESCE(list_sort(list_distinct(list(code) FILTER (WHERE code IS NOT NULL))), CAST([] AS VARCHAR[])) AS codes
FROM ({_RATED_LINES_SQL}) WHERE pid IS NOT NULL GROUP BY pid
"""

MILESTONE_SLIPPAGE_SQL = """
WITH s AS (
    SELECT 'PLA' AS milestone, CAST(actual_pla_date AS DATE) - CAST(planned_pla_date AS DATE) AS slip FROM project
    UNION ALL SELECT 'HTD', CAST(actual_htd_date AS DATE) - CAST(planned_htd_date AS DATE) FROM project
    UNION ALL SELECT 'UAT', CAST(actual_uat_date AS DATE) - CAST(planned_uat_date AS DATE) FROM project
    UNION ALL SELECT 'GLD', CAST(actual_gld_date AS DATE) - CAST(planned_gld_date AS DATE) FROM project
    UNION ALL SELECT 'TTS', CAST(actual_tts_date AS DATE) - CAST(planned_tts_date AS DATE) FROM project
)
SELECT milestone, CAST(COUNT(*) AS BIGINT) AS projects, CAST(COUNT(*) FILTER (WHERE slip > 0) AS BIGINT) AS late,
       AVG(slip) AS mean_slip_days, CAST(MAX(slip) AS INTEGER) AS max_slip_days
FROM s WHERE slip IS NOT NULL GROUP BY milestone
"""

_DATE_SQL = "CAST({c} AS DATE)"


def _delivery_sql(as_of: str = "2026-12-01 08:00:00") -> str:
    """The delivery table as DuckDB SQL for a load stamp ``as_of`` ('YYYY-MM-DD HH:MM:SS')."""
    day = as_of[:10]
    def d(m: str, kind: str) -> str:
        return _DATE_SQL.format(c=f"p.{kind}_{m.lower()}_date")

    def status(m: str) -> str:
        a, p = d(m, "actual"), d(m, "planned")
        return (
            f"CASE WHEN {a} IS NULL THEN 'Not Started' WHEN {a} <= {p} THEN 'On Time' "
            f"WHEN {p} IS NULL THEN 'Not Planned' ELSE 'Delayed' END"
        )

    cols = {
        "Project_ID": "p.project_id", "Project_Name": "p.project_name", "Project_Site_ID": "p.site_name",
        "Project_Status": "COALESCE(p.project_status, 'Missing')", "Project_Stage": "p.stage",
        "Project_Number": "p.project_number", "Project_Record_Type": "p.project_record_type",
        "Project_SOW_Final_Available": "p.sow_final_available", "Region_Name": "p.region_name",
        "Project_Country": "p.country_name", "Project_Milestone": "COALESCE(p.project_milestone, 'Missing')",
        "Net_Value": _WHOLE_SQL.format(amount="v.s", rate="COALESCE(v.rate, CASE WHEN v.pid IS NULL THEN 1 END)",
                                       unit="COALESCE(v.unit, CASE WHEN v.pid IS NULL THEN 1 END)"),
        "Contact_Manager": "p.project_manager_name",
        "SOW_Status": "CASE WHEN p.sow_final_available IS NULL THEN 'Missing' "
                      "WHEN p.sow_final_available = 'Available, and approved by Customer' THEN 'On Target' "
                      "ELSE 'Off Target' END",
        "Project_Planned_Hours": "TRY_CAST(ROUND(p.planned_hours, 0) AS DECIMAL(10,0))",
        "Expected_Order_Date": "CAST(o.Expected_Order_Date AS DATE)", "OpportunityStageName": "o.StageName",
        "OpportunityId": "o.OpportunityID",
        "HTD_Lead_Time": f"CAST({d('HTD', 'actual')} - CAST(o.Expected_Order_Date AS DATE) AS INTEGER)",
        "TTS_Lead_Time": f"CAST({d('TTS', 'actual')} - {d('GLD', 'actual')} AS INTEGER)",
        "Project_Is_Active": "p.is_active",
        "Is_In_Hypercare": f"CASE WHEN {d('GLD', 'actual')} < DATE '{day}' AND ({d('TTS', 'actual')} IS NULL "
                           f"OR {d('TTS', 'actual')} > DATE '{day}') THEN 'Yes' ELSE 'No' END",
        "Project_End_Date": "CAST(p.end_date AS DATE)", "Project_Start_Date": "CAST(p.start_date AS DATE)",
        "Project_Parent_Project": "p.parent_project_id", "Not_Milestone_Relevant": "p.is_milestone_relevant",
        "Project_Account_Name": "p.opportunity_account_name", "curr_Net_Value": "CAST(v.s AS DECIMAL(28,2))",
        "Currency_Code": "v.code",
        "Project_Region": "CASE WHEN p.country_name IN ('Germany', 'Austria', 'Switzerland', 'Netherlands', 'Belgium') "
                          "THEN 'Central Europe' WHEN p.country_name IN ('Jersey', 'United Kingdom', 'Ireland', "
                          "'Gibraltar', 'Finland', 'Sweden', 'Norway', 'Iceland', 'Denmark') THEN 'North Europe' "
                          "WHEN p.country_name IN ('Portugal', 'Andorra', 'Spain', 'France', 'Réunion', "
                          "'Holy See (Vatican City State)', 'Italy', 'Cyprus', 'Israel', 'Greece') THEN 'South Europe' END",
        "UAT_Risk": f"CAST({d('GLD', 'planned')} - {d('UAT', 'planned')} AS INTEGER)",
        "load_timestamp": f"TIMESTAMP '{as_of}'", "isActive": "true",
        "Project": "concat_ws(', ', p.project_number, p.project_name)",
        "Project_Status_Notes": "p.project_status_notes", "Domain": "p.domain",
    }
    for m in ("PLA", "HTD", "UAT", "GLD", "TTS"):
        cols[f"Project_{m}_Planned_Date"] = d(m, "planned")
        cols[f"Project_Latest_{m}_Date"] = d(m, "latest")
        cols[f"Project_{m}_Actual_Date"] = d(m, "actual")
    for m in ("HTD", "UAT", "GLD", "TTS"):
        cols[f"{m}_Status"] = status(m)
    select = ",\n       ".join(f"{cols[name]} AS {name}" for name in DELIVERY_COLUMNS)
    return f"""
WITH v AS (
    SELECT pid, SUM(amount) AS s, MAX(rate) AS rate, MAX(unit) AS unit, MAX(matched) AS code
    FROM ({_RATED_LINES_SQL}) GROUP BY pid
)
SELECT {select}
FROM project p
JOIN opportunity o ON p.opportunity_id = o.OpportunityID
JOIN region_hierarchy r ON p.region_id = r.region_id
JOIN practice pr ON p.practice_id = pr.practice_id
LEFT JOIN v ON v.pid = p.project_id
WHERE pr.Practice_Name IN ('RI', 'HCIS')
  AND suffix(r.Region_ID_Chain, 'RGN00000EUROPE01,RGN0000000ROOT01')
  AND o.StageName = 'Order Booked'
  AND p.solid_complexity_level IN ('Advanced', 'Integrated')
"""


PROJECT_DELIVERY_SQL = _delivery_sql()

DELIVERY_REGION_SUMMARY_SQL = f"""
SELECT Project_Region, CAST(COUNT(*) AS BIGINT) AS projects, CAST(SUM(Net_Value) AS DECIMAL(38,0)) AS net_value_total,
       CAST(COUNT(*) FILTER (WHERE HTD_Status = 'Delayed') AS BIGINT) AS htd_delayed,
       CAST(COUNT(*) FILTER (WHERE Is_In_Hypercare = 'Yes') AS BIGINT) AS in_hypercare
FROM ({PROJECT_DELIVERY_SQL}) GROUP BY Project_Region
"""


def _log_sql(runs: list) -> str:
    return " UNION ALL ".join(f"({_delivery_sql(r.strftime('%Y-%m-%d %H:%M:%S'))})" for r in runs)


DELIVERY_LOG_LOADED_ON_SQL = f"""
SELECT Project_ID, load_timestamp, Is_In_Hypercare, Net_Value FROM ({_log_sql(LOG_RUNS)})
WHERE CAST(load_timestamp AS DATE) = DATE '{DEFAULT_LOG_DAY.isoformat()}'
"""

DELIVERY_LOG_LATEST_PER_DAY_SQL = f"""
SELECT Project_ID, load_day, load_timestamp, Is_In_Hypercare, Net_Value FROM (
    SELECT Project_ID, CAST(load_timestamp AS DATE) AS load_day, load_timestamp, Is_In_Hypercare, Net_Value,
           row_number() OVER (PARTITION BY Project_ID, CAST(load_timestamp AS DATE) ORDER BY load_timestamp DESC) AS rn
    FROM ({_log_sql(LOG_RUNS + [LOG_EXTRA_RUN])}))
WHERE rn = 1
"""

PROJECT_DELIVERY_TREND_SQL = f"""
SELECT load_timestamp, Is_In_Hypercare, CAST(COUNT(*) AS BIGINT) AS projects,
       CAST(SUM(Net_Value) AS DECIMAL(38,0)) AS net_value_total
FROM ({_log_sql(LOG_RUNS)}) GROUP BY load_timestamp, Is_In_Hypercare
"""
