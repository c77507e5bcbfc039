"""WARC archives: exact round trips and look-ups through the two-level index."""

from __future__ import annotations

import base64
import hashlib

from martkit.llm import warc


def test_round_trip_and_look_up(spark):
    rows = [(k, f"http://h{k % 9}.example.org/p/{k % 40}?q=é", f"<p>{k % 23}</p>\r\n\r\n🙂", "clash") for k in range(200)]
    rows += [(300, None, None, ""), (301, "", "", ""), (302, "http://[bad", "x" * 300_000, ""), (303, "a\r\nb", "once", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    directory = warc.write_archives(df, block_captures=7)
    largest: dict[str, int] = {}
    for page, _, html, _ in rows:
        largest[html or ""] = max(page, largest.get(html or "", -1))
    want = []
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        top = largest[html or ""]
        want.append((page, len(payload), digest, "response" if top == page else "revisit", None if top == page else top))
    assert sorted(map(tuple, warc.read_archives(directory).collect())) == want
    blocks = sorted((r.asDict() for r in directory.collect()), key=lambda r: r["first_key"])
    assert len(blocks) > 20
    for page, url, html, _ in rows[:200:17]:
        found = {int(f["X-Page-ID"]): payload for f, payload in warc.look_up(blocks, url)}
        assert set(found) == {p for p, u, _, _ in rows if u == url} and found[page] in (b"", html.encode())
    assert warc.look_up(blocks, "http://nowhere.example.org/") == []
    assert warc.url_key("http://www.a.org/x?y") == "org,a,www)/x?y"


def test_records_are_fetched_by_url(spark):
    rows = [(k, f"http://h{k % 9}.example.org/{'same' if k % 3 else k}", f"page {k}") for k in range(300)] + [(400, None, "no address")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    directory = warc.write_archives(df, block_captures=7)
    sought = [rows[0][1], rows[1][1], rows[1][1], None, "http://nowhere.example.org/"]
    found = warc.fetch_records(directory, spark.createDataFrame([(u,) for u in sought], "url string"))
    assert sorted(r.page_id for r in found.collect()) == [p for p, url, _ in rows if url in sought]
    every = warc.fetch_records(directory, df)
    assert sorted(map(str, every.collect())) == sorted(map(str, warc.read_archives(directory).collect()))


def test_payloads_of_a_repeated_id_are_all_kept(spark):
    rows = [(1, "http://a.org/", "copied"), (1, "http://a.org/", "once"), (1, "http://a.org/", "twice"), (2, "http://b.org/", "copied"), (3, "http://c.org/", "twice")]
    found = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()
    digest = {html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode() for _, _, html in rows}
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in found) == sorted(
        [(1, digest["copied"], 2), (1, digest["once"], 0), (1, digest["twice"], 3), (2, digest["copied"], 0), (3, digest["twice"], 0)]
    )


def test_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(empty)).count() == 0
