"""Properties of the history merge and the listing walk on generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_as_tuples
from martkit.operators.history import scd2_merge

DAYS = [dt.date(2026, 12, d) for d in range(1, 5)]
SOURCE_SCHEMA = "k string, v string, n long, load_date date"
PROPS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

source_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "A"]),
        st.sampled_from([None, "", "x", "y"]),
        st.sampled_from([None, -1, 0, 5]),
        st.sampled_from(DAYS),
    ),
    max_size=14,
    unique_by=lambda r: (r[0], r[3]),
)


def brute(rows):
    history = []
    for day in DAYS:
        for k, v, n, d in sorted(r for r in rows if r[3] == day):
            cur = [h for h in history if h[0] == k and h[3]]
            cmp = ("" if v is None else v, -1 if n is None else n)
            if cur and ("" if cur[0][1] is None else cur[0][1], -1 if cur[0][2] is None else cur[0][2]) == cmp:
                continue
            for h in cur:
                h[3] = False
            history.append([k, v, n, True, d])
    return sorted((tuple(h) for h in history), key=lambda t: tuple((x is not None, x) for x in t))


@PROPS
@given(rows=source_rows)
def test_merge_matches_day_by_day_rules(spark, rows):
    src = spark.createDataFrame(rows, SOURCE_SCHEMA)
    history = scd2_merge(None, src, ["k"], ["v", "n"])
    assert rows_as_tuples(history) == brute(rows)
    # one current row per key, never a lost key
    current = [r for r in history.collect() if r.is_current]
    assert sorted(r.k for r in current) == sorted({r[0] for r in rows})
    # applying the last day again changes nothing
    if rows:
        last = max(r[3] for r in rows)
        again = scd2_merge(history, src.where(F.col("load_date") == F.lit(last)), ["k"], ["v", "n"])
        assert rows_as_tuples(again) == rows_as_tuples(history)


PAGE_SCHEMA = (
    "response_id long, project_id long, endpoint string, parent_id long, page_no int, page_size int, "
    "attempt int, http_status int, body string, fetched_at timestamp"
)


def stored_listing(ids, size):
    pages = [ids[i : i + size] for i in range(0, len(ids), size)] or [[]]
    if len(ids) % size == 0 and ids:
        pages.append([])
    return [
        (i, 1, "testcases", None, p + 1, size, 1, 200,
         json.dumps({"isSuccess": True, "result": {"testcases": [{"id": x} for x in page]}}), None)
        for i, (p, page) in enumerate(zip(range(len(pages)), pages))
    ]
