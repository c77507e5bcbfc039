"""Vectorised word splitting and hashing of whole Arrow text columns.

A word is a maximal run of bytes other than the space and tab to carriage return;
A-Z are lower-cased first. Words and shingles are represented by 64-bit hashes, so
that a text of any length costs a few numpy passes and no Python object per word.
Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# the arrays made from a slice take up to a hundred times its size, and a worker keeps what it once took
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 19

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_is_space = np.zeros(256, dtype=bool)
_is_space[[32, *range(9, 14)]] = True
_byte_value = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_lower]
_factor = 0x9E3779B97F4A7C15 | 3
_inverse = pow(_factor, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the life of the worker."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, _BLOCK + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= _BLOCK + 1:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows holding about max_bytes; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _is_space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (rows + 1 entries).

    ``between`` tells for each of the 256 byte values whether it separates words.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _byte_value) -> np.ndarray:
    """Hash of the bytes of every span; spans are sorted and do not overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _BLOCK, "right")), first + 1)
        begin, end = starts[first:last] - base, ends[first:last] - base
        size = int(end[-1])
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[base : base + size]] * _power_table(_factor, size)[:size], out=sums[1:])
        hashes[first:last] = (sums[end] - sums[begin]) * _power_table(_inverse, size)[begin]
        first = last
    return mix(hashes + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, index of each row's first word) for slices of a text column."""
    for row, data, offsets in text_slices(column, max_bytes):
        starts, ends, firsts = word_spans(data, offsets)
        yield row, span_hashes(data, starts, ends), firsts


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C55) + words[k : k + count]
    return np.unique(mix(total + np.uint64(size)))
