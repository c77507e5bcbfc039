"""Byte files in the shared folder, written and read by executor tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def _open(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop's names for two stores that Arrow knows under another one
    for hadoop, arrow in (("s3a://", "s3://"), ("file:/", "file:///")):
        if path.startswith(hadoop):
            path = arrow + path[len(hadoop) :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_folder(path: str) -> str:
    """Create a folder and return its path."""
    store, inner = _open(path)
    store.create_dir(inner, recursive=True)
    return path


def open_write(path: str):
    store, inner = _open(path)
    return store.open_output_stream(inner, compression=None)  # names do not choose a codec


def read_range(path: str, offset: int, size: int) -> bytes:
    store, inner = _open(path)
    with store.open_input_file(inner) as file:
        return file.read_at(size, offset)


def parquet_batches(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all Parquet files of a folder, in batches of at most ``rows``."""
    store, inner = _open(folder)
    for file in sorted(store.get_file_info(fs.FileSelector(inner)), key=lambda f: f.path):
        if file.base_name.endswith(".parquet"):
            with store.open_input_file(file.path) as source:
                yield from pq.ParquetFile(source).iter_batches(rows)
