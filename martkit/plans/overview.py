"""Reports that join the delivery dashboard with the service desk and the test crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans import delivery, service, sheets, testing
from martkit.sources.tables import input_table


def delivery_service_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard project with its value, its customer's problems and incidents, and its test results.

    Accounts and test projects are summed up before they meet the projects, so
    projects that share one each show its full counts.
    """
    mapping = sheets.account_mapping_latest(spark, data_dir).select(
        F.col("psa_project_id").alias("project_id"), "snow_account_id", "test_project_id"
    )
    activity = service.account_service_activity(spark, data_dir).withColumnRenamed("system_id", "snow_account_id")
    tests = testing.crawl_from(spark, data_dir).fact.groupBy(F.col("project_id").alias("test_project_id")).agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("execution_result") == "Failed").alias("failed")
    )

    def tested(count: str) -> Column:
        return F.when(F.col("test_project_id").isNotNull(), F.coalesce(count, F.lit(0).cast("long")))

    return (
        delivery.project_scope_filter(spark, data_dir)
        .select("project_id")
        .join(delivery.project_order_value(spark, data_dir).select("project_id", "net_value"), "project_id", "left")
        .join(mapping, "project_id", "left")
        .join(activity, "snow_account_id", "left")
        .join(tests, "test_project_id", "left")
        .select(
            "project_id", "net_value", "snow_account_id", "test_project_id", "problems", "open_problems", "incidents",
            tested("items").alias("test_items"), tested("failed").alias("failed_items"),
        )
    )


def comparable_name(name: Column) -> Column:
    """A customer name in lower case with single spaces; NULL when blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def suggest_accounts(projects: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts (system_id, account_name) whose name equals a project's customer name.

    ``projects`` has project_id and customer. Case and white space do not matter. A
    project without a match has one row with NULLs and 0 candidates.
    """
    named = accounts.select("system_id", "account_name", comparable_name(F.col("account_name")).alias("name"))
    named = named.where("name is not null").groupBy("name", "system_id").agg(F.min("account_name").alias("account_name"))
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"))
    return (
        projects.select("project_id", comparable_name(F.col("customer")).alias("name"))
        .join(counts, "name", "left")
        .join(named, "name", "left")
        .select("project_id", "system_id", "account_name", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"))
    )


def account_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service accounts to consider for dashboard projects that no mapping sheet links to one."""
    customers = input_table(spark, data_dir, "project").select(
        "project_id", F.col("opportunity_account_name").alias("customer")
    )
    unlinked = sheets.unmapped_delivery_projects(spark, data_dir).where(F.size("account_ids") == 0)
    return suggest_accounts(
        customers.join(unlinked.select("project_id"), "project_id"), input_table(spark, data_dir, "customer_account")
    )


def case_coverage(cases: DataFrame, contents: DataFrame) -> DataFrame:
    """Executions, runs and the latest result of every listed test case, never executed ones included.

    An executed item belongs to the case whose id its ``test_case`` object holds. The
    latest execution has the greatest date, then the greatest id.
    """
    executed = contents.select(
        "project_id",
        F.try_variant_get(F.try_parse_json("test_case"), "$.id", "bigint").alias("testcase_id"),
        "testrun_id",
        F.struct(F.try_to_timestamp("execution_date").alias("at"), "id", "result_text").alias("execution"),
    ).where("testcase_id is not null")
    per_case = executed.groupBy("project_id", "testcase_id").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("testrun_id").alias("runs"),
        F.max("execution").alias("last"),
    )
    listed = cases.where("id is not null").select("project_id", F.col("id").alias("testcase_id"), "name")
    return listed.join(per_case, ["project_id", "testcase_id"], "left").select(
        "project_id",
        "testcase_id",
        "name",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("executions", "runs")),
        F.col("last.at").alias("last_execution"),
        F.col("last.result_text").alias("last_result"),
    )


def test_case_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every listed test case was executed, and with what latest result."""
    crawl = testing.crawl_from(spark, data_dir)
    return case_coverage(crawl.cases, crawl.contents)
