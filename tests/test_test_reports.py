"""Reports over the crawled test executions, compared with plain Python counts."""

from __future__ import annotations

from collections import Counter

from martkit.plans import testing


def test_items_per_executor_and_day(spark, tiny_dir):
    contents = testing.run_content_listing(spark, tiny_dir).collect()
    # execution dates are ISO-8601 texts in UTC, so their first ten characters are the day
    items = Counter((r.executed_by, r.execution_date and r.execution_date[:10]) for r in contents)
    failed = Counter((r.executed_by, r.execution_date and r.execution_date[:10]) for r in contents if r.result_text == "Failed")
    got = {
        (r.executed_by, r.execution_day and str(r.execution_day)): (r["items"], r.failed)
        for r in testing.test_execution_by_executor(spark, tiny_dir).collect()
    }
    assert got == {key: (n, failed[key]) for key, n in items.items()}
    assert sum(failed.values()) > 0


def test_results_per_suite_with_shares(spark, tiny_dir):
    fact = testing.crawl_from(spark, tiny_dir).fact.collect()
    counts = Counter((r.project_id, r.test_suite_name, r.execution_result) for r in fact)
    suites = Counter((r.project_id, r.test_suite_name) for r in fact)
    got = testing.test_result_summary(spark, tiny_dir).collect()
    assert {tuple(r)[:3]: r["items"] for r in got} == counts
    assert all(abs(r.share - r["items"] / suites[tuple(r)[:2]]) < 1e-12 for r in got)
