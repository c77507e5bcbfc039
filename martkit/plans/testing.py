"""Test-management crawl: probes, paged listings, case details and the test-execution fact.

The crawl is replayed from stored API responses (``api_page``), one Spark job per
level instead of one HTTP call at a time: probe the listed projects, walk the
run and case listings of the found ones, walk the content listing of every run,
fetch case details, and join runs to their content items. Every level is a
DataFrame carrying its parent keys, so only the levels a report asks for are
computed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.history import scd2_merge, one_row_per_key
from martkit.operators.paging import walk_listings
from martkit.plans.sheets import rows_table, work_list
from martkit.session import new_run_dir
from martkit.sources.api import REQUEST_KEY, Schedule, fetch_listings, fetch_requests, json_text, probe_status, resolve_requests
from martkit.sources.histories import merge_history
from martkit.sources.tables import input_table, new_table_name, replace_path, row_counts, scan_table

FACT_COLUMNS = [
    "project_id",
    "custom_id",
    "test_run_id",
    "test_suite_name",
    "type",
    "test_run_content_id",
    "test_suite_id",
    "test_run_name",
    "execution_result",
]
FACT_KEY = "test_run_content_id"
FACT_TRACKED = [c for c in FACT_COLUMNS if c != FACT_KEY]


def _field(item: Column, key: str, kind: str) -> Column:
    if kind == "json":
        return json_text(F.try_variant_get(item, f"$.{key}", "variant"))
    return F.try_variant_get(item, f"$.{key}", kind)


def snake(name: str) -> str:
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out)


# JSON keys of each entity with the type they are read as.
RUN_FIELDS = [
    ("id", "bigint"), ("customId", "bigint"), ("type", "string"), ("createdBy", "string"),
    ("createdByUserId", "bigint"), ("archived", "boolean"), ("createdDate", "string"),
    ("changedDate", "string"),
]
CONTENT_FIELDS = [
    ("id", "bigint"), ("name", "string"), ("type", "string"), ("testSuiteId", "bigint"),
    ("testSuiteName", "string"), ("executedBy", "string"), ("executedByUserId", "bigint"),
    ("executionDate", "string"), ("result", "bigint"), ("resultText", "string"),
    ("preConditions", "string"), ("testCase", "json"), ("links", "json"),
]
CASE_FIELDS = [
    ("id", "bigint"), ("customId", "bigint"), ("name", "string"), ("type", "string"),
    ("createdBy", "string"), ("createdByUserId", "bigint"), ("archived", "boolean"),
    ("createdDate", "string"), ("changedDate", "string"), ("testSuiteId", "bigint"),
    ("testSuiteName", "string"),
]
DETAIL_FIELDS = [
    ("id", "bigint"), ("customId", "bigint"), ("name", "string"), ("type", "string"),
    ("createdBy", "string"), ("createdByUserId", "bigint"), ("archived", "boolean"),
    ("createdDate", "string"), ("changedDate", "string"), ("preConditions", "string"),
    ("description", "string"), ("expectedResult", "string"), ("testSteps", "json"),
    ("testSuiteId", "bigint"), ("testSuiteName", "string"), ("priority", "string"),
    ("status", "string"), ("links", "json"), ("tags", "json"),
]


def flatten(items: DataFrame, fields: list[tuple[str, str]], keep: list[Column]) -> DataFrame:
    """Typed snake-case columns of each item; absent keys give NULL."""
    return items.select(*keep, *[_field(F.col("item"), k, t).alias(snake(k)) for k, t in fields])


@dataclass
class Crawl:
    """The levels of one crawl over stored responses.

    ``pages`` is the stored response table and ``projects`` the work list
    (``project_id``). Levels are lazy DataFrames, built once per crawl object; with
    ``materialize`` the small levels read more than once (the probes and the run
    listing) are written to the shared folder when first used. Their pages are a
    small share of all responses, so by default Spark simply reads them again.
    """

    pages: DataFrame
    projects: DataFrame
    materialize: bool = False

    def __post_init__(self):
        self._memo: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            if self.materialize:
                path = f"{new_run_dir(df.sparkSession, 'crawl-level')}/{name}"
                df.write.mode("overwrite").parquet(path)
                df = df.sparkSession.read.parquet(path)
            self._memo[name] = df
        return self._memo[name]

    def resolved(self, endpoint: str) -> DataFrame:
        return resolve_requests(self.pages.where(F.col("endpoint") == F.lit(endpoint)))

    @property
    def probes(self) -> DataFrame:
        return self._once("probes", lambda: probe_status(self.projects, self.pages))

    @property
    def found(self) -> DataFrame:
        return self.probes.where(F.col("status") == "found").select("project_id")

    def _project_listings(self, endpoint: str) -> DataFrame:
        return self.found.select(
            "project_id", F.lit(endpoint).alias("endpoint"), F.lit(None).cast("bigint").alias("parent_id")
        )

    def _walk(self, listings: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
        return walk_listings(listings, self.resolved(endpoint), endpoint)

    def run_walk(self) -> tuple[DataFrame, DataFrame]:
        return self._walk(self._project_listings("testruns"), "testruns")

    @property
    def runs(self) -> DataFrame:
        def build() -> DataFrame:
            items, _ = self.run_walk()
            return flatten(items, RUN_FIELDS, [F.col("project_id")])

        return self._once("runs", build)

    def content_walk(self) -> tuple[DataFrame, DataFrame]:
        listings = self.runs.where(F.col("id").isNotNull()).select(
            "project_id", F.lit("contents").alias("endpoint"), F.col("id").alias("parent_id")
        )
        return self._walk(listings, "contents")

    @property
    def contents(self) -> DataFrame:
        items, _ = self.content_walk()
        return flatten(items, CONTENT_FIELDS, [F.col("project_id"), F.col("parent_id").alias("testrun_id")])

    def case_walk(self) -> tuple[DataFrame, DataFrame]:
        return self._walk(self._project_listings("testcases"), "testcases")

    @property
    def cases(self) -> DataFrame:
        items, _ = self.case_walk()
        return flatten(items, CASE_FIELDS, [F.col("project_id")])

    @property
    def case_details(self) -> DataFrame:
        """One row per listed case: its detail, or an error row when the fetch failed."""
        cases = self.cases.select(F.col("project_id"), F.col("id").alias("testcase_id"))
        details = self.resolved("testcase").select(
            F.col("project_id").alias("d_project_id"), F.col("parent_id").alias("d_case_id"), "ok", "result", "error"
        )
        joined = cases.join(
            details,
            (cases["project_id"] == details["d_project_id"]) & (cases["testcase_id"] == details["d_case_id"]),
            "left",
        )
        fetch_error = (
            F.when(F.col("testcase_id").isNull(), F.lit("test case has no id"))
            .when(F.col("d_case_id").isNull(), F.lit("no stored response for the test case"))
            .when(~F.col("ok"), F.coalesce(F.col("error"), F.lit("fetch failed")))
        )
        row = joined.withColumn("fetch_error", fetch_error).withColumn(
            "item", F.when(F.col("fetch_error").isNull(), F.col("result"))
        )
        return row.select(
            "project_id",
            "testcase_id",
            *[_field(F.col("item"), k, t).alias(snake(k)) for k, t in DETAIL_FIELDS],
            "fetch_error",
        )

    def listing_stats(self) -> DataFrame:
        parts = [self.run_walk()[1], self.content_walk()[1], self.case_walk()[1]]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @property
    def fact(self) -> DataFrame:
        """One row per kept content item of each run, joined on project and run id."""
        return fact_from(self.runs, self.contents)


def fact_from(runs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join runs to their content items on project and run id (NULL ids never match)."""
    runs = runs.where(F.col("id").isNotNull()).select(
        F.col("project_id").alias("r_project_id"), F.col("id").alias("r_id"), F.col("custom_id").alias("r_custom_id")
    )
    joined = contents.join(
        runs,
        (contents["project_id"] == runs["r_project_id"]) & (contents["testrun_id"] == runs["r_id"]),
        "inner",
    )
    return joined.select(
        F.col("project_id").cast("bigint").alias("project_id"),
        F.col("r_custom_id").alias("custom_id"),
        F.col("r_id").alias("test_run_id"),
        F.col("test_suite_name"),
        F.col("type"),
        F.col("id").alias("test_run_content_id"),
        F.col("test_suite_id"),
        F.col("name").alias("test_run_name"),
        F.col("result_text").alias("execution_result"),
    )


def live_crawl(spark: SparkSession, projects: DataFrame, transport, state_dir: str, schedule: Schedule | None = None) -> Crawl:
    """Crawl the service itself and return the crawl over the responses it got.

    Levels are fetched in order (probes, run listings, content listings of every
    run, case listings, case details), each by tasks on the executors, and each
    level's responses are written to ``state_dir`` before the next level reads
    them, so no request is sent twice by a re-evaluation. ``schedule`` spaces the calls
    of the whole crawl; a level begins one gap after the last call of the one before.
    """
    schedule = schedule or Schedule()
    last_call = schedule.start - schedule.gap
    state_dir = state_dir.rstrip("/")

    def slots(**changes) -> Schedule:
        return replace(schedule, start=max(schedule.clock.now(), last_call + schedule.gap), **changes)

    def level(name: str, df: DataFrame) -> DataFrame:
        nonlocal last_call
        path = f"{state_dir}/{name}"
        called = F.timestamp_micros((F.col("called_at") * 1_000_000).cast("long"))
        df.withColumn("response_id", F.monotonically_increasing_id()).withColumn("fetched_at", called).write.mode("overwrite").parquet(path)
        pages = spark.read.parquet(path)
        last_call = max(last_call, pages.agg(F.max("called_at")).first()[0] or last_call)
        return pages

    def listings(df: DataFrame, endpoint: str, parent: Column) -> DataFrame:
        return df.select("project_id", F.lit(endpoint).alias("endpoint"), parent.cast("bigint").alias("parent_id"))

    none = F.lit(None)
    probe_requests = projects.select(
        "project_id", F.lit("project").alias("endpoint"), none.alias("parent_id"), none.alias("page_no"), none.alias("page_size")
    )
    pages = level("probe_pages", fetch_requests(probe_requests, transport, slots(attempts=1)))
    found = probe_status(projects, pages).where(F.col("status") == "found")
    run_pages = level("run_pages", fetch_listings(listings(found, "testruns", none), transport, "testruns", schedule=slots()))
    runs = Crawl(run_pages.unionByName(pages), projects).runs.where(F.col("id").isNotNull())
    content_pages = level(
        "content_pages", fetch_listings(listings(runs, "contents", F.col("id")), transport, "contents", schedule=slots())
    )
    case_pages = level("case_pages", fetch_listings(listings(found, "testcases", none), transport, "testcases", schedule=slots()))
    cases = Crawl(case_pages.unionByName(pages), projects).cases.where(F.col("id").isNotNull())
    detail_requests = cases.select(
        "project_id", F.lit("testcase").alias("endpoint"), F.col("id").alias("parent_id"), none.alias("page_no"), none.alias("page_size")
    )
    detail_pages = level("detail_pages", fetch_requests(detail_requests, transport, schedule=slots()))
    everything = pages
    for part in (run_pages, content_pages, case_pages, detail_pages):
        everything = everything.unionByName(part)
    return Crawl(everything, projects)


def request_outcomes(crawl: Crawl) -> DataFrame:
    """One row per request of a live crawl: its number of calls and whether it succeeded."""
    answered = resolve_requests(crawl.pages.where(F.col("endpoint") != "project"))
    probes = crawl.probes.select(
        "project_id", F.lit("project").alias("endpoint"), F.lit(None).cast("long").alias("parent_id"), F.lit(None).cast("int").alias("page_no"),
        F.lit(1).alias("calls"), (F.col("status") == "found").alias("ok"),
    )
    return probes.unionByName(answered.select(*REQUEST_KEY, F.col("attempts_used").cast("int").alias("calls"), "ok"))


def require_same_rows(found: DataFrame, expected: DataFrame, what: str) -> None:
    """Stop unless both frames hold the same rows, each equally often."""
    columns = [F.col(c) for c in expected.columns]
    sides = found.select(*columns, F.lit(1).alias("side")).union(expected.select(*columns, F.lit(-1).alias("side")))
    different = sides.groupBy(*expected.columns).agg(F.sum("side").alias("more")).where("more <> 0").take(3)
    if different:
        raise RuntimeError(f"{what}: rows differ, such as {different}")


def crawl_from(spark: SparkSession, data_dir: str) -> Crawl:
    pages = input_table(spark, data_dir, "api_page")
    return Crawl(pages, work_list(rows_table(spark, data_dir)))


class EmptyResult(RuntimeError):
    """A crawl produced no rows, so it may not replace the published table."""


def publish_fact(fact: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Replace rows and schema at ``path`` with ``fact`` unless it is empty.

    The fact is written to a staging folder first, so it is computed once and the
    emptiness check reads the staged rows; an empty result leaves the published
    table as it was.
    """
    spark = fact.sparkSession
    staging = f"{new_run_dir(spark, 'test-execution-staging')}/test_execution"
    replace_path(fact, staging)
    staged = scan_table(spark, staging)
    if staged.isEmpty():
        return staged, False
    replace_path(staged, path)
    return scan_table(spark, path), True


# ---------------------------------------------------------------------------
# Jobs of (spark, data_dir)
# ---------------------------------------------------------------------------


def api_response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored request resolved to its first successful attempt, envelope unwrapped."""
    pages = input_table(spark, data_dir, "api_page").where(F.col("endpoint") != "project")
    resolved = resolve_requests(pages)
    return resolved.select(
        "project_id", "endpoint", "parent_id", "page_no", "ok", "attempts_used",
        json_text(F.col("result")).alias("result"), "error",
    )


def api_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per endpoint that succeeded first time, after retries, or failed."""
    unwrapped = resolve_requests(input_table(spark, data_dir, "api_page").where(F.col("endpoint") != "project"))
    return unwrapped.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("ok") & (F.col("attempts_used") == 1), 1)).alias("first_try"),
        F.count(F.when(F.col("ok") & (F.col("attempts_used") > 1), 1)).alias("retried_ok"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
    )


def project_probe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed API project classified found, missing or error from its probe."""
    return crawl_from(spark, data_dir).probes


def project_availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects per availability status with their sorted ids."""
    probes = crawl_from(spark, data_dir).probes
    return probes.groupBy("status").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.array_sort(F.collect_set("project_id")).alias("project_ids"),
    )


def test_run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per run listed by a found project."""
    return crawl_from(spark, data_dir).runs


def run_content_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per executed item listed for a run."""
    return crawl_from(spark, data_dir).contents


def test_case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per test case listed by a found project."""
    return crawl_from(spark, data_dir).cases


def test_case_detail_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail of every listed case, failures kept as error rows."""
    return crawl_from(spark, data_dir).case_details


def crawl_listing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages read, items kept and completeness per listing walked."""
    return crawl_from(spark, data_dir).listing_stats()


def test_execution_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Crawl and publish the test-execution fact, refusing an empty result."""
    fact = crawl_from(spark, data_dir).fact
    target = target or f"{new_run_dir(spark, 'test-execution')}/test_execution"
    published, _ = publish_fact(fact, target)
    return published


def test_execution_publish_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of a crawl result and whether it was allowed to replace the fact."""
    fact = crawl_from(spark, data_dir).fact
    target = f"{new_run_dir(spark, 'test-execution')}/test_execution"
    staged, published = publish_fact(fact, target)
    return staged.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(published).alias("published")
    )


def test_execution_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in a fixed order."""
    fact = test_execution_refresh(spark, data_dir)
    order = ["project_id", "test_run_id", "test_run_content_id"] + [
        c for c in FACT_COLUMNS if c not in ("project_id", "test_run_id", "test_run_content_id")
    ]
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def fact_source(fact: DataFrame, as_of) -> DataFrame:
    """The fact as a history source: NULL keys dropped, exact repeats once, a key
    repeated with different values fails the job."""
    source = one_row_per_key(fact.where(F.col(FACT_KEY).isNotNull()).select(*FACT_COLUMNS), [FACT_KEY], "test execution")
    return source.withColumn("load_date", F.lit(as_of).cast("date"))


def fact_history(fact: DataFrame, history: DataFrame | None, as_of) -> DataFrame:
    """Apply a fact to the type-2 fact history (key ``test_run_content_id``)."""
    return scd2_merge(history, fact_source(fact, as_of), [FACT_KEY], FACT_TRACKED).select(
        *FACT_COLUMNS, "is_current", "load_date"
    )


def test_execution_history_refresh(spark: SparkSession, data_dir: str, as_of=None, table: str | None = None) -> DataFrame:
    """Merge the fact into its type-2 history, the catalog table ``table``."""
    import datetime as dt

    source = fact_source(test_execution_refresh(spark, data_dir), as_of or dt.date.today())
    history = merge_history(spark, table or new_table_name("test_execution_history"), source, [FACT_KEY], FACT_TRACKED)
    return history.select(*FACT_COLUMNS, "is_current", "load_date")


def test_execution_latest_run_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored result of every executed item name within each project."""
    from martkit.operators.history import latest_per_key

    contents = crawl_from(spark, data_dir).contents.where(F.col("name").isNotNull())
    when = F.try_to_timestamp(F.col("execution_date"))
    order = [when.desc_nulls_last(), F.col("id").desc_nulls_last()]
    return latest_per_key(contents, ["project_id", "name"], order).select(
        "project_id", "name", "id", "testrun_id", "execution_date", "result_text"
    )


def test_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per project, suite and result text, with their share of the suite."""
    from pyspark.sql import Window

    fact = test_execution_refresh(spark, data_dir)
    counts = fact.groupBy("project_id", "test_suite_name", "execution_result").agg(
        F.count(F.lit(1)).alias("items")
    )
    suite = Window.partitionBy("project_id", "test_suite_name")
    return counts.withColumn("share", F.col("items") / F.sum("items").over(suite))


def utc_day(instant: Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def test_execution_by_executor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items executed per person and day, with failures."""
    contents = crawl_from(spark, data_dir).contents
    day = utc_day(F.try_to_timestamp(F.col("execution_date")))
    return contents.groupBy("executed_by", day.alias("execution_day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("result_text") == "Failed", 1)).alias("failed"),
    )


def flaky_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that both passed and failed within one project."""
    contents = crawl_from(spark, data_dir).contents.where(F.col("name").isNotNull())
    per_name = contents.groupBy("project_id", "name").agg(
        F.count(F.when(F.col("result_text") == "Passed", 1)).alias("passed"),
        F.count(F.when(F.col("result_text") == "Failed", 1)).alias("failed"),
        F.count_distinct("testrun_id").alias("runs"),
    )
    return per_name.where((F.col("passed") > 0) & (F.col("failed") > 0))


def test_case_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct test cases per project and tag from the fetched details."""
    details = crawl_from(spark, data_dir).case_details.where(F.col("fetch_error").isNull())
    tags = F.try_variant_get(F.try_parse_json(F.col("tags")), "$", "array<string>")
    exploded = details.select("project_id", "testcase_id", F.explode(tags).alias("tag"))
    return exploded.groupBy("project_id", "tag").agg(F.count_distinct("testcase_id").alias("cases"))


def refresh_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table one refresh produces."""
    from martkit.plans.incidents import history_from_extracts, extract_table, latest_day
    from martkit.plans.service import PROBLEM_COLUMNS

    crawl = crawl_from(spark, data_dir)
    extract = extract_table(spark, data_dir)
    day = latest_day(extract)
    frames = {
        "problem_snapshot": input_table(spark, data_dir, "problem").select(*PROBLEM_COLUMNS),
        "incident_snapshot": extract.where(F.col("extract_date") == F.lit(day)),
        "incident_history": history_from_extracts(extract),
        "test_runs": crawl.runs,
        "run_contents": crawl.contents,
        "test_cases": crawl.cases,
        "case_details": crawl.case_details,
        "test_execution": crawl.fact,
    }
    return row_counts(frames)
