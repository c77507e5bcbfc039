"""WARC archives of web pages with a two-level capture index.

Every page is a gzip member of its own, so that one record can be read by its byte
range. The index lists all captures by the reversed host name and path of their URL. It
is sorted, cut into compressed blocks, and a sparse directory names the first key of
every block: a capture is found by a binary search in the directory, one range read of
a block, and one range read of the archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.files import new_folder, open_write, read_range
from martkit.llm.tables import small, stored
from martkit.session import new_run_dir

BLOCK_CAPTURES = 500
CAPTURE = "key string, page_id long, url string, path string, offset long, size long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Reversed host, then path and query: ``http://www.a.org/x?y`` is ``org,a,www)/x?y``."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:  # not a valid URL: kept under its own text
        return url or ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def record_bytes(page: dict, date: str) -> bytes:
    """One response or revisit record as a gzip member."""
    payload = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = page["refers_to"] is not None
    target = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {page['page_id']}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['refers_to']))}>",
            f"X-Refers-To-Page: {page['refers_to']}",
        ]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record; a payload that fails its digest raises ValueError."""
    raw = zlib.decompress(member, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}" or len(payload) != int(fields["X-Payload-Length"]):
            raise ValueError(f"damaged payload of page {fields['X-Page-ID']}")
    return fields, payload


def _write_archive(batches, folder: str, date: str):
    path, at, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None  # a task that runs again writes a new file
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            member = record_bytes(page, date)
            out = out or open_write(path)
            out.write(member)
            rows.append({"key": url_key(page["url"]), "page_id": page["page_id"], "url": page["url"], "path": path, "offset": at, "size": len(member)})
            at += len(member)
        names = ["key", "page_id", "url", "path", "offset", "size"]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)
    if out:
        out.close()


def _write_index(batches, folder: str, block_captures: int):
    path, at, held, out = f"{folder}/{uuid.uuid4().hex}.cdx", 0, [], None
    directory: list[tuple] = []

    def flush():
        nonlocal at, held, out
        block = zlib.compress("".join(json.dumps(list(r.values())) + "\n" for r in held).encode())
        out = out or open_write(path)
        out.write(block)
        directory.append((held[0]["key"], path, at, len(block)))
        at, held = at + len(block), []

    for batch in batches:
        for row in batch.to_pylist():
            held.append(row)
            if len(held) >= block_captures:
                flush()
    if held:
        flush()
    if out:
        out.close()
    columns = zip(*directory) if directory else [()] * 4
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["first_key", "path", "offset", "size"])


def write_archives(pages: DataFrame, date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Archive pages (page_id, url, html) and return the directory of their capture index.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is
    written in full and the others refer to it. A NULL html is an empty payload. Repeated
    rows of one id are all written in full unless a larger id has their payload. Directory
    columns: first_key, path, offset, size; one row per ``block_captures`` captures.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("html")))
    digests = stored(pages.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1"), "digests")
    full = digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(full, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()
    revisits = stored(revisits, "revisits")
    folder = new_folder(new_run_dir(pages.sparkSession, "warc"))
    # one id may stand for several payloads, of which only some have copies
    captures = pages.join(small(revisits), ["page_id", "sha1"], "left").drop("sha1").mapInArrow(partial(_write_archive, folder=folder, date=date), CAPTURE)
    captures = stored(captures, "captures")
    index = captures.repartitionByRange("key").sortWithinPartitions("key", "page_id")
    return stored(index.mapInArrow(partial(_write_index, folder=folder, block_captures=block_captures), "first_key string, path string, offset long, size long"), "directory")


def _block(entry) -> list[list]:
    lines = zlib.decompress(read_range(entry["path"], entry["offset"], entry["size"])).decode()
    return [json.loads(line) for line in lines.split("\n")[:-1]]


def look_up(directory: list[dict], url: str) -> list[tuple[dict[str, str], bytes]]:
    """All captures of a URL, given directory rows sorted by first_key."""
    key, firsts = url_key(url), [entry["first_key"] for entry in directory]
    found = []
    # captures of one key may begin in the block before the first that starts with it
    for entry in directory[max(bisect_left(firsts, key) - 1, 0) : bisect_right(firsts, key)]:
        lines = _block(entry)
        keys = [line[0] for line in lines]
        for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
            found.append(parse_record(read_range(*line[3:])))
    return found


def _find_blocks(batches, directory: list[dict]):
    firsts = [entry["first_key"] for entry in directory]
    for batch in batches:
        for key in {url_key(url) for url in batch.column("url").to_pylist()}:
            entries = directory[max(bisect_left(firsts, key) - 1, 0) : bisect_right(firsts, key)]
            columns = [[key] * len(entries), *([e[c] for e in entries] for c in ("path", "offset", "size"))]
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "path", "offset", "size"])


def fetch_records(directory: DataFrame, urls: DataFrame) -> DataFrame:
    """One row per record of the URLs in column ``url``, however often a URL is listed.

    Tasks search the directory, which is sparse enough to be held by each, for the blocks
    that may list a URL. Every such block is then read once, for all URLs sought in it.
    """
    # blocks that begin with the same key follow each other in one file
    entries = directory.toArrow().sort_by([("first_key", "ascending"), ("offset", "ascending")]).to_pylist()
    sought = urls.select(F.col("url").cast("string").alias("url")).distinct()
    sought = sought.mapInArrow(partial(_find_blocks, directory=entries), "key string, path string, offset long, size long")
    blocks = stored(sought.groupBy("path", "offset", "size").agg(F.collect_set("key").alias("keys")), "blocks")
    return blocks.repartition(max(len(entries), 1)).mapInArrow(_read, RECORD)  # a task per index block


def _read(batches):
    for batch in batches:
        for entry in batch.to_pylist():
            lines = _block(entry)
            if "keys" in entry:
                starts, keys = [line[0] for line in lines], sorted(entry["keys"])
                lines = [line for key in keys for line in lines[bisect_left(starts, key) : bisect_right(starts, key)]]
            records = [parse_record(read_range(*line[3:]))[0] for line in lines]
            refers = [r.get("X-Refers-To-Page") for r in records]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None if r["X-Page-ID"] == "None" else int(r["X-Page-ID"]) for r in records], pa.int64()),
                    pa.array([int(r["X-Payload-Length"]) for r in records], pa.int64()),
                    pa.array([r["WARC-Payload-Digest"].removeprefix("sha1:") for r in records], pa.string()),
                    pa.array([r["WARC-Type"] for r in records], pa.string()),
                    pa.array([int(r) if r else None for r in refers], pa.int64()),
                ],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
            )


def read_archives(directory: DataFrame) -> DataFrame:
    """One row per record, read from the archives by way of the index."""
    return directory.repartition(max(directory.count(), 1)).mapInArrow(_read, RECORD)  # a task per index block
