"""Type-2 history and change capture against a brute-force day-by-day replay."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from conftest import rows_as_tuples
from martkit.operators.history import capture_changes, scd2_merge
from martkit.plans import incidents as inc

SCHEMA = (
    "incident_number string, extract_date date, close_notes string, priority string, contact_type string, "
    "company string, opened_on_timestamp timestamp, resolved_on_timestamp timestamp, is_active boolean, "
    "updated_on timestamp"
)
D1, D2, D3 = dt.date(2026, 12, 1), dt.date(2026, 12, 2), dt.date(2026, 12, 3)
T0 = dt.datetime(2026, 11, 1, 9, 0)
T1 = dt.datetime(2026, 11, 2, 9, 0)
EARLY, LATE = dt.datetime(2026, 12, 1, 1, 0), dt.datetime(2026, 12, 1, 2, 0)


def row(number, day, notes="n", priority="3 - Moderate", resolved=None, active=True, updated=EARLY, company="Acme"):
    return (number, day, notes, priority, "email", company, T0, resolved, active, updated)


def extract_rows():
    """Incident extract rows made up for the tests."""
    return [
        # unchanged across days
        row("INC1", D1), row("INC1", D2), row("INC1", D3),
        # priority change on day 2
        row("INC2", D1), row("INC2", D2, priority="1 - Critical"), row("INC2", D3, priority="1 - Critical"),
        # NULL notes turning into empty text: no change for the history
        row("INC3", D1, notes=None), row("INC3", D2, notes=""), row("INC3", D3, notes=None),
        # resolved then reopened
        row("INC4", D1), row("INC4", D2, resolved=T1), row("INC4", D3),
        # vanishes on day 2, comes back changed on day 3
        row("INC5", D1), row("INC5", D3, active=False),
        # new on day 3
        row("INC6", D3),
        # exact repeat and an older, different row of the same day
        row("INC7", D1), row("INC7", D1), row("INC7", D1, priority="4 - Low", updated=dt.datetime(2026, 11, 30)),
        # case matters for numbers
        row("inc7", D1),
        # NULL numbers never enter
        row(None, D1), row(None, D2),
        # same-day newer row wins
        row("INC8", D2, priority="2 - High", updated=EARLY), row("INC8", D2, priority="4 - Low", updated=LATE),
    ]


TRACKED = inc.TRACKED
SENTINEL = {"str": "", "ts": dt.datetime(1900, 1, 1), "bool": False}


def comparable(r):
    out = []
    for c in TRACKED:
        v = r[c]
        if v is None:
            v = SENTINEL["bool"] if c == "is_active" else SENTINEL["ts"] if c.endswith("timestamp") else SENTINEL["str"]
        out.append(v)
    return tuple(out)


def day_sources_py(rows):
    by = {}
    for r in rows:
        if r["incident_number"] is None:
            continue
        k = (r["incident_number"], r["extract_date"])
        if k not in by or (r["updated_on"] or dt.datetime.min) > (by[k]["updated_on"] or dt.datetime.min):
            by[k] = r
    return by


def brute_history(rows):
    """Apply days in order, one key at a time, exactly as the rules read."""
    sources = day_sources_py(rows)
    history = []
    for day in sorted({d for _, d in sources}):
        for (number, d), r in sorted(sources.items(), key=lambda x: x[0][0]):
            if d != day:
                continue
            current = [h for h in history if h["incident_number"] == number and h["is_current"]]
            if current and comparable(current[0]) == comparable(r):
                continue
            for h in current:
                h["is_current"] = False
            history.append({**{c: r[c] for c in inc.INCIDENT_COLUMNS}, "is_current": True, "load_date": day})
    cols = inc.INCIDENT_COLUMNS + ["is_current", "load_date"]
    return sorted((tuple(h[c] for c in cols) for h in history), key=lambda t: tuple((v is not None, v) for v in t))


@pytest.fixture(scope="module")
def extract(spark):
    return spark.createDataFrame(extract_rows(), SCHEMA)


def test_bulk_history_matches_brute_force(spark, extract):
    got = rows_as_tuples(inc.history_from_extracts(extract))
    want = brute_history([r.asDict() for r in extract.collect()])
    assert got == want


def test_day_by_day_equals_bulk(spark, extract):
    history = None
    for day in (D1, D2, D3):
        day_rows = extract.where(F.col("extract_date") == F.lit(day))
        history = inc.history_from_extracts(day_rows, history)
    assert rows_as_tuples(history) == rows_as_tuples(inc.history_from_extracts(extract))


def test_reapplying_a_day_changes_nothing(spark, extract):
    history = inc.history_from_extracts(extract)
    again = inc.apply_extract_day(history, extract, D3)
    assert rows_as_tuples(again) == rows_as_tuples(history)


def test_one_current_row_per_number(spark, extract):
    history = inc.history_from_extracts(extract)
    per_key = history.groupBy("incident_number").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert {r.n for r in per_key.collect()} == {1}
    numbers = {r[0] for r in history.select("incident_number").distinct().collect()}
    assert "inc7" in numbers and "INC7" in numbers and None not in numbers


def test_expected_versions(spark, extract):
    history = inc.history_from_extracts(extract)
    versions = {r[0]: r[1] for r in history.groupBy("incident_number").count().collect()}
    assert versions["INC1"] == 1
    assert versions["INC2"] == 2
    assert versions["INC3"] == 1
    assert versions["INC4"] == 3
    assert versions["INC5"] == 2
    current8 = history.where("incident_number = 'INC8'").first()
    assert current8.priority == "4 - Low"


def test_real_extracts_day_by_day(spark, small_dir):
    extract = inc.extract_table(spark, small_dir)
    days = sorted(r[0] for r in extract.select("extract_date").distinct().collect())
    history = None
    for day in days:
        history = inc.history_from_extracts(extract.where(F.col("extract_date") == F.lit(day)), history).checkpoint()
    assert rows_as_tuples(history) == rows_as_tuples(inc.history_from_extracts(extract))


def fingerprint_py(r):
    parts = []
    for c in inc.FINGERPRINT_COLUMNS:
        v = r[c]
        if v is None:
            continue
        if isinstance(v, dt.datetime):
            text = v.strftime("%Y-%m-%d %H:%M:%S")
            if v.microsecond:
                text += ("." + f"{v.microsecond:06d}").rstrip("0")
            v = text
        parts.append(str(v))
    return hashlib.md5("||".join(parts).encode("utf-8")).hexdigest()


def test_row_hash_matches_python(spark):
    rows = [
        ("INC1", D1, "notes ü", "1 - Critical", "email", "Acme", dt.datetime(2026, 1, 2, 3, 4, 5, 120000), None, True, EARLY),
        ("INC2", D1, None, None, None, None, None, None, None, EARLY),
        ("INC3", D1, "", "p", "c", "x", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3, 0, 0, 0, 1), False, EARLY),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(inc.fingerprint()).collect()]
    assert got == [fingerprint_py(dict(zip(df.columns, r))) for r in rows]
    assert got[1] == hashlib.md5(b"").hexdigest()


def test_change_capture_matches_brute_force(spark, extract):
    sources = inc.day_sources(extract).select(*inc.INCIDENT_COLUMNS, F.col("extract_date").alias("load_date"))
    got = rows_as_tuples(capture_changes(None, sources, [inc.KEY], inc.fingerprint()))
    latest = {}
    want = []
    for (number, day), r in sorted(day_sources_py([r.asDict() for r in extract.collect()]).items(), key=lambda x: (x[0][1], x[0][0])):
        fp = fingerprint_py(r)
        if latest.get(number) != fp:
            want.append(tuple(r[c] for c in inc.INCIDENT_COLUMNS) + (day,))
            latest[number] = fp
    assert got == sorted(want, key=lambda t: tuple((v is not None, v) for v in t))


def test_change_capture_incremental_equals_bulk(spark, extract):
    sources = inc.day_sources(extract).select(*inc.INCIDENT_COLUMNS, F.col("extract_date").alias("load_date"))
    log = capture_changes(None, sources.where(F.col("load_date") == F.lit(D1)), [inc.KEY], inc.fingerprint())
    more = capture_changes(log, sources.where(F.col("load_date") > F.lit(D1)), [inc.KEY], inc.fingerprint())
    bulk = capture_changes(None, sources, [inc.KEY], inc.fingerprint())
    assert rows_as_tuples(log.unionByName(more)) == rows_as_tuples(bulk)


def test_quarantine_reasons(spark, extract):
    got = sorted(
        (r.incident_number or "", str(r.extract_date), r.reason) for r in inc.quarantined_rows(extract).collect()
    )
    assert got == sorted(
        [
            ("", str(D1), "null_key"),
            ("", str(D2), "null_key"),
            ("INC7", str(D1), "repeat"),
            ("INC7", str(D1), "superseded"),
            ("INC8", str(D2), "superseded"),
        ]
    )
    kept = inc.day_sources(extract).count()
    assert kept + len(got) == extract.count()


def test_strict_mode_sees_null_to_empty(spark):
    history = spark.createDataFrame([("k", None, True, D1)], "k string, v string, is_current boolean, load_date date")
    source = spark.createDataFrame([("k", "", D2)], "k string, v string, load_date date")
    assert scd2_merge(history, source, ["k"], ["v"]).count() == 1
    assert scd2_merge(history, source, ["k"], ["v"], strict=True).count() == 2


def test_daily_counts_match_versions_added(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        counts = {r.extract_date: r for r in inc.incident_daily_change_counts(spark, data_dir).collect()}
        history = inc.history_from_extracts(inc.extract_table(spark, data_dir))
        added = {r.load_date: r[1] for r in history.groupBy("load_date").count().collect()}
        assert counts
        for day, r in counts.items():
            assert r.new + r.changed == added.get(day, 0)
            assert min(r.new, r.changed, r.unchanged, r.absent) >= 0


def test_as_of_laws(spark, small_dir):
    history = inc.history_from_extracts(inc.extract_table(spark, small_dir))
    last = inc.latest_day(inc.extract_table(spark, small_dir))
    current = history.where("is_current").select(*inc.INCIDENT_COLUMNS, "load_date")
    assert rows_as_tuples(inc.history_as_of(history, last)) == rows_as_tuples(current)
    assert inc.history_as_of(history, dt.date(2000, 1, 1)).count() == 0


def test_change_flags_agree_with_history(spark, small_dir):
    flags = inc.incident_change_flags(spark, small_dir)
    history = inc.history_from_extracts(inc.extract_table(spark, small_dir))
    changed = {(r.incident_number, r.extract_date) for r in flags.where("changed").collect()}
    versions = {(r.incident_number, r.load_date) for r in history.collect()}
    # a change seen between consecutive days always starts a new version that day
    assert changed <= versions
