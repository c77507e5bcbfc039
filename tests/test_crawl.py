"""The stored-response crawl against a plain-Python walk of the same responses."""

from __future__ import annotations

import json

import pytest

from conftest import rows_as_tuples
from martkit.plans import testing

PAGE_SCHEMA = (
    "response_id long, project_id long, endpoint string, parent_id long, page_no int, page_size int, "
    "attempt int, http_status int, body string, fetched_at timestamp"
)


def envelope(items, shape="list", key="testruns", ok=True):
    """A made-up service answer for the tests."""
    result = items if shape == "list" else {key: items, "totalCount": 99}
    return json.dumps({"isSuccess": ok, "message": "", "result": result})


# ---------------------------------------------------------------------------
# plain-Python reading of the rules
# ---------------------------------------------------------------------------


def py_attempt_ok(status, body):
    if status != 200 or body is None:
        return False, None
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    if isinstance(doc, dict) and doc.get("isSuccess") is True and "result" in doc:
        return True, doc["result"]
    return False, None


def py_resolve(rows):
    by = {}
    for r in rows:
        if r["attempt"] is None or not 1 <= r["attempt"] <= 3:
            continue
        key = (r["project_id"], r["endpoint"], r["parent_id"], r["page_no"])
        by.setdefault(key, []).append(r)
    out = {}
    for key, attempts in by.items():
        result = (False, None, None)
        for r in sorted(attempts, key=lambda a: a["attempt"]):
            ok, res = py_attempt_ok(r["http_status"], r["body"])
            if ok:
                result = (True, res, r["page_size"])
                break
        else:
            result = (False, None, max((a["page_size"] or 0) for a in attempts) or None)
        out[key] = result
    return out


def py_items(result, list_key):
    if isinstance(result, list):
        return result
    if isinstance(result, dict) and isinstance(result.get(list_key), list):
        return result[list_key]
    return []


def py_walk(resolved, project_id, endpoint, parent_id, list_key):
    """Returns (kept items or None when failed, pages_read)."""
    page, seen, kept = 1, set(), []
    while True:
        got = resolved.get((project_id, endpoint, parent_id, page))
        if got is None or not got[0]:
            return None, page
        items = py_items(got[1], list_key)
        size = got[2] or 100
        if not items:
            return kept, page
        new = []
        for it in items:
            ident = it.get("id") if isinstance(it, dict) else None
            if ident is None:
                new.append(it)
            elif ident not in seen:
                seen.add(ident)
                new.append(it)
        if not new:
            return kept, page
        kept.extend(new)
        if len(items) < size:
            return kept, page
        page += 1


def py_probe_found(rows, project_id):
    probes = [r for r in rows if r["endpoint"] == "project" and r["attempt"] == 1 and r["project_id"] == project_id]
    if not probes:
        return False
    r = min(probes, key=lambda p: p["response_id"])
    if r["http_status"] != 200 or r["body"] is None:
        return False
    try:
        doc = json.loads(r["body"])
    except ValueError:
        return False
    flag = doc.get("isSuccess") if isinstance(doc, dict) else None
    return flag is None or flag is True


def py_fact(rows, projects):
    resolved = py_resolve(rows)
    fact = []
    for p in projects:
        if not py_probe_found(rows, p):
            continue
        runs, _ = py_walk(resolved, p, "testruns", None, "testruns")
        for run in runs or []:
            run_id = run.get("id")
            if run_id is None:
                continue
            contents, _ = py_walk(resolved, p, "contents", run_id, "contents")
            for c in contents or []:
                fact.append(
                    (
                        p, run.get("customId"), run_id, c.get("testSuiteName"), c.get("type"), c.get("id"),
                        c.get("testSuiteId"), c.get("name"), c.get("resultText"),
                    )
                )
    return sorted(fact, key=lambda t: tuple((v is not None, v) for v in t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_matches_python_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    crawl = testing.crawl_from(spark, data_dir)
    rows = [r.asDict() for r in crawl.pages.collect()]
    projects = [r.project_id for r in crawl.projects.collect()]
    assert rows_as_tuples(crawl.fact) == py_fact(rows, projects)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_stats_match_python_walk(spark, data_root, folder):
    crawl = testing.crawl_from(spark, f"{data_root}/{folder}")
    rows = [r.asDict() for r in crawl.pages.collect()]
    resolved = py_resolve(rows)
    for s in crawl.listing_stats().collect():
        kept, pages = py_walk(resolved, s.project_id, s.endpoint, s.parent_id, s.endpoint)
        assert s.pages_read == pages
        assert s.complete == (kept is not None)
        assert s.items_kept == (len(kept) if kept is not None else 0)


def _pages(spark, spec, page_size=2):
    """spec: list of (page_no, attempt, status, body)."""
    rows = [
        (i, 1, "testruns", None, page, page_size, attempt, status, body, None)
        for i, (page, attempt, status, body) in enumerate(spec)
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def ids(*values):
    return [{"id": v, "name": f"n{v}"} for v in values]


# Probe answers made up for the tests (statuses, bodies and messages are invented).
PROBE_CASES = [
    (200, '{"isSuccess":true,"result":{}}', "found"),
    (200, '{"result":{}}', "found"),
    (200, '{"isSuccess":false,"message":"Project not found"}', "missing"),
    (200, '{"isSuccess":false,"message":"quota exceeded"}', "error"),
    (200, '{"isSuccess":false}', "error"),
    (200, "<html>", "error"),
    (404, "", "missing"),
    (401, '{"exception":{"message":"Project was not found or you do not have access"}}', "missing"),
    (401, "token expired", "error"),
    (403, '{"error":"forbidden"}', "error"),
    (500, "oops", "error"),
    (None, None, "error"),
]


def test_probe_decisions(spark):
    rows = [
        (i, 100 + i, "project", None, None, None, 1, status, body, None) for i, (status, body, _) in enumerate(PROBE_CASES)
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    work = spark.createDataFrame([(100 + i,) for i in range(len(PROBE_CASES) + 1)], "project_id long")
    crawl = testing.Crawl(pages, work)
    got = {r.project_id: (r.status, r.reason) for r in crawl.probes.collect()}
    for i, (_, _, want) in enumerate(PROBE_CASES):
        assert got[100 + i][0] == want, (i, got[100 + i])
        assert got[100 + i][1]
    assert got[100 + len(PROBE_CASES)][0] == "error"
    assert got[107][1] == "Project was not found or you do not have access"


def test_empty_result_is_not_published(spark, tmp_path):
    good = spark.createDataFrame([(1, 2, 3, "s", "t", 4, 5, "n", "Passed")], ", ".join(
        f"{c} {'bigint' if c in ('project_id','custom_id','test_run_id','test_run_content_id','test_suite_id') else 'string'}"
        for c in testing.FACT_COLUMNS
    ))
    target = str(tmp_path / "fact")
    published, ok = testing.publish_fact(good, target)
    assert ok and published.count() == 1
    _, ok = testing.publish_fact(good.limit(0), target)
    assert not ok
    assert spark.read.parquet(target).count() == 1


def test_fact_history_rejects_conflicting_keys(spark):
    schema = ", ".join(
        f"{c} {'bigint' if c in ('project_id','custom_id','test_run_id','test_run_content_id','test_suite_id') else 'string'}"
        for c in testing.FACT_COLUMNS
    )
    fact = spark.createDataFrame(
        [(1, 2, 3, "s", "t", 4, 5, "n", "Passed"), (1, 2, 3, "s", "t", 4, 5, "n", "Passed"), (1, 2, 3, "s", "t", None, 5, "n", "x")],
        schema,
    )
    history = testing.fact_history(fact, None, "2026-12-01")
    assert history.count() == 1
    bad = fact.unionByName(spark.createDataFrame([(1, 2, 3, "s", "t", 4, 5, "n", "Failed")], schema))
    with pytest.raises(Exception):
        testing.fact_history(bad, None, "2026-12-01").collect()


def replay_transport(rows):
    """Answers requests from stored responses; a response that was never stored is a timeout."""
    stored = {}
    for r in rows:
        key = (r["project_id"], r["endpoint"], r["parent_id"], r["page_no"], r["attempt"])
        stored.setdefault(key, (r["http_status"], r["body"]))

    def transport(request):
        key = (request["project_id"], request["endpoint"], request["parent_id"], request["page_no"], request["attempt"])
        return stored.get(key, (None, None))

    return transport


def test_differing_rows_stop_the_job(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k int, v string")
    testing.require_same_rows(rows.repartition(3), rows, "rows")
    with pytest.raises(RuntimeError, match="rows differ"):
        testing.require_same_rows(rows.distinct(), rows, "rows")
