"""Streaming jobs against their batch counterparts, over inputs split into many files."""

from __future__ import annotations

import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from conftest import rows_as_tuples
from martkit.plans import delivery, incidents, testing
from martkit.plans.sheets import rows_table, work_list
from martkit.sources.tables import input_table
from martkit.streaming import jobs


def write_chunks(table, folder, name, chunks, start=0):
    """Write arrow ``chunks`` (lists of row indices) as files with increasing times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(chunks, start=start):
        path = os.path.join(folder, f"{name}-{i:04d}.parquet")
        pq.write_table(table.take(rows), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder, f"{name}-*.parquet"


def split(n, parts, seed=7):
    idx = list(range(n))
    random.Random(seed).shuffle(idx)
    return [idx[i::parts] for i in range(parts)]


@pytest.fixture
def folder_dir(tiny_dir, tmp_path):
    """The tables of ``tiny_dir``, the streamed ones as folders of two part files."""
    for file in os.listdir(tiny_dir):
        if file in ("incident_extract.parquet", "project_order.parquet", "api_page.parquet"):
            table = pq.read_table(f"{tiny_dir}/{file}")
            middle = table.num_rows // 2
            write_chunks(table, str(tmp_path / "tables" / file), "part", [list(range(middle)), list(range(middle, table.num_rows))])
        else:
            os.makedirs(tmp_path / "tables", exist_ok=True)
            os.symlink(f"{tiny_dir}/{file}", tmp_path / "tables" / file)
    return str(tmp_path / "tables")


def test_history_stream_reads_a_table_stored_as_a_folder(spark, folder_dir):
    got = rows_as_tuples(jobs.incident_history_stream(spark, folder_dir))
    assert got and got == rows_as_tuples(incidents.incident_history_refresh(spark, folder_dir))


def test_latest_stream_reads_a_table_stored_as_a_folder(spark, folder_dir):
    got = rows_as_tuples(jobs.incident_latest_stream(spark, folder_dir))
    assert got and got == rows_as_tuples(incidents.incident_latest_per_key(spark, folder_dir))


def test_order_stream_reads_a_table_stored_as_a_folder(spark, folder_dir):
    got = rows_as_tuples(jobs.project_order_value_stream(spark, folder_dir))
    assert got and got == rows_as_tuples(delivery.project_order_value(spark, folder_dir))


def test_execution_stream_reads_a_table_stored_as_a_folder(spark, folder_dir):
    got = rows_as_tuples(jobs.test_execution_stream(spark, folder_dir))
    assert got and got == rows_as_tuples(testing.test_execution_refresh(spark, folder_dir))


@pytest.fixture
def no_listening(monkeypatch):
    """A host on which the process that starts a stream may not listen on a port."""

    def refuse(gateway):
        raise PermissionError("may not listen on a port")

    monkeypatch.setattr("pyspark.java_gateway.ensure_callback_server_started", refuse)


@pytest.mark.parametrize(
    "job, batch_job",
    [
        (jobs.incident_latest_stream, incidents.incident_latest_per_key),
        (jobs.project_order_value_stream, delivery.project_order_value),
        (jobs.test_execution_stream, testing.test_execution_refresh),
    ],
)
def test_stream_needs_no_port_of_its_own(spark, tiny_dir, no_listening, job, batch_job):
    got = rows_as_tuples(job(spark, tiny_dir))
    assert got and got == rows_as_tuples(batch_job(spark, tiny_dir))


def test_order_stream_adds_up_over_runs(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/project_order.parquet")
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    chunks = split(table.num_rows, 3)
    static = input_table(spark, small_dir, "project"), input_table(spark, small_dir, "exchange_rate")
    for i, chunk in enumerate([*chunks, chunks[0]]):
        source = write_chunks(table, folder, "project_order", [chunk], start=i)
        got = jobs.stream_order_values(spark, source, *static, state_dir=state)
    assert rows_as_tuples(got) == rows_as_tuples(delivery.project_order_value(spark, small_dir))


def test_latest_stream_with_late_rows(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/incident_extract.parquet")
    # newest days first: older rows arrive late and must not win
    order = sorted(range(table.num_rows), key=lambda i: table["extract_date"][i].as_py() or 0, reverse=True)
    chunks = [order[i : i + 1500] for i in range(0, len(order), 1500)]
    source = write_chunks(table, str(tmp_path / "in"), "incident_extract", chunks)
    state = str(tmp_path / "state")
    got = jobs.stream_incident_latest(spark, source, state_dir=state, max_files=1)
    want = incidents.incident_latest_per_key(spark, small_dir)
    assert rows_as_tuples(got.select(*incidents.ALL_COLUMNS)) == rows_as_tuples(want)


def test_latest_stream_restart(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/incident_extract.parquet")
    chunks = split(table.num_rows, 4)
    folder = str(tmp_path / "in")
    state = str(tmp_path / "state")
    source = write_chunks(table, folder, "incident_extract", chunks[:2])
    jobs.stream_incident_latest(spark, source, state_dir=state, max_files=1)
    write_chunks(table, folder, "incident_extract", chunks[2:], start=2)
    got = jobs.stream_incident_latest(spark, source, state_dir=state, max_files=1)
    want = incidents.incident_latest_per_key(spark, small_dir)
    assert rows_as_tuples(got.select(*incidents.ALL_COLUMNS)) == rows_as_tuples(want)


def day_chunks(table):
    days = sorted({d for d in table["extract_date"].to_pylist() if d is not None})
    chunks = []
    for day in days:
        idx = pc.indices_nonzero(pc.equal(table["extract_date"], day)).to_pylist()
        random.Random(3).shuffle(idx)
        half = len(idx) // 2
        chunks += [idx[:half], idx[half:]]
    return chunks


def test_history_stream_matches_batch_and_restarts(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/incident_extract.parquet")
    chunks = day_chunks(table)
    folder = str(tmp_path / "in")
    state = str(tmp_path / "state")
    source = write_chunks(table, folder, "incident_extract", chunks[:5])
    jobs.stream_incident_history(spark, source, state_dir=state, max_files=1, ends=False)
    write_chunks(table, folder, "incident_extract", chunks[5:], start=5)
    got = jobs.stream_incident_history(spark, source, state_dir=state, max_files=2)
    want = incidents.history_from_extracts(incidents.extract_table(spark, small_dir))
    assert rows_as_tuples(got) == rows_as_tuples(want)


def forget_last_commit(state):
    """Leave the checkpoint as a stop between writing a batch and recording it would."""
    folder = os.path.join(state, "_checkpoint", "commits")
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    os.remove(os.path.join(folder, str(last)))
    crc = os.path.join(folder, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.mark.parametrize(
    "name, job, batch_job",
    [
        ("incident_extract", jobs.stream_incident_latest, incidents.incident_latest_per_key),
        ("incident_extract", jobs.stream_incident_history, incidents.incident_history_refresh),
        ("project_order", jobs.stream_order_values, delivery.project_order_value),
        ("api_page", jobs.stream_test_execution, testing.test_execution_refresh),
    ],
)
def test_restart_after_an_unrecorded_batch(spark, tiny_dir, tmp_path, name, job, batch_job):
    table = pq.read_table(f"{tiny_dir}/{name}.parquet")
    rows = list(range(table.num_rows))
    if name == "incident_extract":
        rows.sort(key=lambda i: str(table["extract_date"][i].as_py()))
    size = len(rows) // 3 + 1
    source = write_chunks(table, str(tmp_path / "in"), name, [rows[i : i + size] for i in range(0, len(rows), size)])
    static = {
        "project_order": lambda: [input_table(spark, tiny_dir, "project"), input_table(spark, tiny_dir, "exchange_rate")],
        "api_page": lambda: [work_list(rows_table(spark, tiny_dir))],
    }.get(name, list)()
    state = str(tmp_path / "state")
    job(spark, source, *static, state_dir=state, max_files=1)
    forget_last_commit(state)
    got = job(spark, source, *static, state_dir=state, max_files=1)
    want = batch_job(spark, tiny_dir)
    assert rows_as_tuples(got.select(*want.columns)) == rows_as_tuples(want)


def test_order_value_stream_counts_copies_once(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/project_order.parquet")
    chunks = split(table.num_rows, 3)
    # copies of the same order rows arrive again in a later file
    chunks.append(chunks[0][: len(chunks[0]) // 2])
    source = write_chunks(table, str(tmp_path / "in"), "project_order", chunks)
    projects = input_table(spark, small_dir, "project")
    rates = input_table(spark, small_dir, "exchange_rate")
    got = jobs.stream_order_values(spark, source, projects, rates, state_dir=str(tmp_path / "state"), max_files=1)
    assert rows_as_tuples(got) == rows_as_tuples(delivery.project_order_value(spark, small_dir))


def test_test_execution_stream(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/api_page.parquet")
    order = sorted(range(table.num_rows), key=lambda i: table["fetched_at"][i].as_py())
    chunks = [order[i : i + 40] for i in range(0, len(order), 40)]
    source = write_chunks(table, str(tmp_path / "in"), "api_page", chunks)
    projects = work_list(rows_table(spark, small_dir))
    got = jobs.stream_test_execution(spark, source, projects, state_dir=str(tmp_path / "state"), max_files=1)
    assert rows_as_tuples(got) == rows_as_tuples(testing.crawl_from(spark, small_dir).fact)


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3, 5])
def test_crawl_resume_equals_uninterrupted(spark, small_dir, tmp_path, stop_after):
    from martkit.plans import crawl_resume

    state = str(tmp_path / "state")
    with pytest.raises(crawl_resume.Interrupted):
        crawl_resume.resumable_crawl(spark, small_dir, state, stop_after=stop_after)
    # keep stopping after at most two new steps until the crawl finishes
    for _ in range(10):
        try:
            got = crawl_resume.resumable_crawl(spark, small_dir, state, stop_after=2)
            break
        except crawl_resume.Interrupted:
            continue
    want = testing.crawl_from(spark, small_dir).fact
    assert rows_as_tuples(got) == rows_as_tuples(want)
    again = crawl_resume.resumable_crawl(spark, small_dir, state)
    assert rows_as_tuples(again) == rows_as_tuples(want)


def test_crawl_resumed_with_other_buckets(spark, small_dir, tmp_path):
    from martkit.plans import crawl_resume

    state = str(tmp_path / "state")
    with pytest.raises(crawl_resume.Interrupted):
        crawl_resume.resumable_crawl(spark, small_dir, state, buckets=4, stop_after=3)
    got = crawl_resume.resumable_crawl(spark, small_dir, state, buckets=3)
    assert rows_as_tuples(got) == rows_as_tuples(testing.crawl_from(spark, small_dir).fact)


def test_empty_crawl_restarted(spark, tiny_dir, tmp_path):
    from martkit.plans import crawl_resume

    data, state = tmp_path / "data", str(tmp_path / "state")
    data.mkdir()
    pq.write_table(pq.read_table(f"{tiny_dir}/api_page.parquet").slice(0, 0), data / "api_page.parquet")
    pq.write_table(pq.read_table(f"{tiny_dir}/workbook_row.parquet"), data / "workbook_row.parquet")
    for _ in range(2):
        assert crawl_resume.resumable_crawl(spark, str(data), state).count() == 0


def test_execution_stream_resolves_run_listings_once(spark, tiny_dir, monkeypatch):
    """The fact is joined from stored run listings, so its plan does not repeat the steps before."""
    crawls, crawl = [], testing.Crawl
    monkeypatch.setattr(testing, "Crawl", lambda *args, **settings: crawls.append(crawl(*args, **settings)) or crawls[-1])
    jobs.test_execution_stream(spark, tiny_dir)
    assert len(crawls) == 1
    files = crawls[0].runs.inputFiles()
    assert files and not any("/staged/" in file for file in files)


def test_test_execution_stream_restart(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/api_page.parquet")
    order = sorted(range(table.num_rows), key=lambda i: table["fetched_at"][i].as_py())
    chunks = [order[i : i + 30] for i in range(0, len(order), 30)]
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    projects = work_list(rows_table(spark, small_dir))
    source = write_chunks(table, folder, "api_page", chunks[:3])
    jobs.stream_test_execution(spark, source, projects, state_dir=state, max_files=1)
    write_chunks(table, folder, "api_page", chunks[3:], start=3)
    got = jobs.stream_test_execution(spark, source, projects, state_dir=state, max_files=2)
    assert rows_as_tuples(got) == rows_as_tuples(testing.crawl_from(spark, small_dir).fact)
