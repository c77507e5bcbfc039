"""A test-management crawl that can be stopped at any point and started again.

Every step writes to a folder of its own and counts once a row naming that folder is in
the progress table: the run listing, then content listings some runs at a time, then the
fact. A restart takes up the listings that no recorded step holds, however the earlier
run had divided them, so no listing is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.paging import walk_listings
from martkit.plans import testing
from martkit.session import new_run_dir

PROGRESS_SCHEMA = "step string, folder string"
LISTING = ["project_id", "parent_id"]
DEFAULT_BUCKETS = 4


class Interrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a crawl stopped between two steps."""


def _recorded(spark: SparkSession, state: str, step: str) -> list[str]:
    """Folders of the finished writes of one step."""
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state}/_progress").where(F.col("step") == step).collect()
    except AnalysisException:  # nothing recorded yet
        return []
    return [r.folder for r in rows]


def resumable_crawl(
    spark: SparkSession,
    data_dir: str,
    state: str,
    buckets: int = DEFAULT_BUCKETS,
    stop_after: int | None = None,
) -> DataFrame:
    """Run (or resume) the crawl recorded under ``state`` and return the published fact.

    The open content listings are read in ``buckets`` steps. ``stop_after`` stops the run
    with :class:`Interrupted` after that many steps. An empty fact is returned but not
    published.
    """
    state = state.rstrip("/")
    crawl = testing.crawl_from(spark, data_dir)
    performed = 0

    def write(step: str, **frames: DataFrame) -> str:
        nonlocal performed
        if performed == stop_after:
            raise Interrupted(f"stopped before {step}")
        performed += 1
        folder = f"{state}/{step}-{uuid.uuid4().hex}"
        for name, frame in frames.items():
            frame.write.parquet(f"{folder}/{name}")
        return folder

    def record(step: str, folder: str) -> None:
        spark.createDataFrame([(step, folder)], PROGRESS_SCHEMA).write.mode("append").parquet(f"{state}/_progress")

    published = _recorded(spark, state, "fact")
    if published:
        return spark.read.parquet(f"{published[0]}/rows")

    if not _recorded(spark, state, "runs"):
        record("runs", write("runs", rows=crawl.runs))
    runs = spark.read.parquet(f"{_recorded(spark, state, 'runs')[0]}/rows")

    wanted = runs.where(F.col("id").isNotNull()).select("project_id", F.col("id").alias("parent_id")).distinct()
    finished = _recorded(spark, state, "contents")
    if finished:
        wanted = wanted.join(spark.read.parquet(*[f"{folder}/listings" for folder in finished]), LISTING, "left_anti")
    for bucket in range(buckets):
        listings = wanted.where(F.pmod(F.hash(*LISTING), F.lit(buckets)) == bucket)
        if listings.isEmpty():
            continue
        pages = crawl.pages.join(listings, LISTING, "left_semi")
        resolved = testing.Crawl(pages, crawl.projects).resolved("contents")
        items, _ = walk_listings(listings.withColumn("endpoint", F.lit("contents")), resolved, "contents")
        rows = testing.flatten(
            items, testing.CONTENT_FIELDS, [F.col("project_id"), F.col("parent_id").alias("testrun_id")]
        )
        record("contents", write("contents", listings=listings, rows=rows))

    finished = _recorded(spark, state, "contents")
    contents = (
        spark.read.parquet(*[f"{folder}/rows" for folder in finished])
        if finished
        else spark.createDataFrame([], crawl.contents.schema)
    )
    folder = write("fact", rows=testing.fact_from(runs, contents))
    fact = spark.read.parquet(f"{folder}/rows")
    if not fact.isEmpty():
        record("fact", folder)
    return fact


def test_crawl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test-execution fact from a crawl that records its progress per step."""
    return resumable_crawl(spark, data_dir, new_run_dir(spark, "test-crawl"))
