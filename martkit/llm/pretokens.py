"""Byte-level BPE tokens of whole text columns, with every distinct pre-token encoded once.

The tokenizer splits a text into pre-tokens (an optional space and a run of letters,
digits or symbols; contractions; white space) and encodes each on its own. Splitting is
done here on arrays of code points, so that only distinct pieces reach the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from martkit.llm.words import SLICE_BYTES, span_hashes, text_slices

LETTER, NUMBER, SYMBOL, SPACE = 1, 2, 3, 0
MAX_KEPT_PIECES = 1_500_000

# byte-level BPE writes printable Latin-1 bytes as themselves and the others from U+0100 on
_printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
_byte_letters = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - _printable))}
_letters = np.array([_byte_letters.get(b, b) for b in range(256)], np.uint32)

_tables: dict[str, np.ndarray] = {}


def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point."""
    if not _tables:
        classes = np.full(0x110000, SYMBOL, dtype=np.uint8)
        points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)]).astype(np.uint32)
        every = points.tobytes().decode("utf-32-le")
        for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
            for run in regex.finditer(pattern, every):
                classes[points[run.start() : run.end()]] = value
        _tables["classes"] = classes
        _tables["values"] = np.random.default_rng(11).integers(1, 2**63, 0x110000, dtype=np.uint64)
    return _tables["classes"], _tables["values"]


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first code point of every pre-token; texts begin at ``offsets[:-1]``."""
    if not len(points):
        return np.empty(0, np.int64)
    kind = _code_points()[0][points]
    first = np.zeros(len(points) + 1, dtype=bool)
    first[offsets] = True
    change = first.copy()
    change[1:-1] |= kind[1:] != kind[:-1]
    start = change[:-1].copy()
    # the last white space before a word is a piece of its own, and a blank joins the word
    before = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
    start[before] = True
    start[before[points[before] == 32] + 1] = False
    # 's 't 'm 'd 're 've 'll after anything but a blank
    quote = np.flatnonzero((points == 39) & start & change[1:])
    quote = quote[(quote + 1 < len(points)) & ~first[np.minimum(quote + 1, len(points))]]
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = padded[quote + 1], padded[quote + 2]
    pair = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
    pair &= ~first[np.minimum(quote + 2, len(points))]
    single = np.isin(one, [100, 109, 115, 116])
    start[quote[single | pair] + 1] = False
    after = np.concatenate([quote[single] + 2, quote[pair] + 3])
    after = after[after < len(points)]
    start[after] = True
    return np.flatnonzero(start)


def split_texts(column: pa.Array, special: str, max_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Slices of a text column cut into pre-tokens.

    Yields (first row, points, piece starts, piece ends, hashes, index of each row's first
    piece). An occurrence of the ``special`` string is one piece with hash 0.
    """
    values = _code_points()[1]
    for row, data, offsets in text_slices(column, max_bytes):
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        found = np.array([m.start() for m in regex.finditer(regex.escape(special), text)] if special in text else [], np.int64)
        # not where one text ends and the next begins
        found = found[np.searchsorted(at, found, "right") == np.searchsorted(at, found + len(special) - 1, "right")]
        starts = piece_starts(points, np.unique(np.concatenate([at, found, found + len(special)])))
        if len(found):
            owner = np.searchsorted(found, starts, "right") - 1
            inside = (owner >= 0) & (starts > found[owner]) & (starts < found[owner] + len(special))
            starts = starts[~inside]
        ends = np.append(starts[1:], len(points))
        hashes = span_hashes(points, starts, ends, values) | np.uint64(1) if len(starts) else np.empty(0, np.uint64)
        hashes[np.searchsorted(starts, found)] = 0
        yield row, points, starts, ends, hashes, np.searchsorted(starts, at)


def piece_text(points: np.ndarray, start: int, end: int) -> str:
    return points[start:end].tobytes().decode("utf-32-le")


class PieceEncoder:
    """Token ids of pre-tokens, each encoded by the tokenizer when first seen."""

    def __init__(self, tokenizer_json: str, special: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.special = Tokenizer.from_str(tokenizer_json), special
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(1, np.uint64)
        self.places = np.zeros(1, np.int64)
        self.ids = np.array([self.tokenizer.token_to_id(self.special) or 0], np.uint32)
        self.lengths = np.ones(1, np.int64)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pre-tokens; the tokenizer's model reads bytes as letters."""
        letters = (None if p == self.special else p.encode().decode("latin-1").translate(_byte_letters) for p in pieces)
        return [[int(self.ids[0])] if word is None else [token.id for token in self.model.tokenize(word)] for word in letters]

    def encode_spans(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list]:
        """Tokens of pre-tokens given as spans of code points, none of them the special string."""
        stops = np.cumsum(ends - starts)
        joined = points[np.repeat(ends - stops, ends - starts) + np.arange(stops[-1])]
        data = np.frombuffer(joined.tobytes().decode("utf-32-le").encode(), np.uint8)
        letters = _letters[data].tobytes().decode("utf-32-le")
        edges = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))[np.append(0, stops)].tolist()
        return [self.model.tokenize(letters[a:b]) for a, b in zip(edges, edges[1:])]

    def tokens(self, points, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each piece."""
        if len(self.hashes) > MAX_KEPT_PIECES:
            self.forget()
        distinct, number = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        new = np.flatnonzero(self.hashes[place] != distinct)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[number] = np.arange(len(hashes))  # any occurrence will do
            found = self.encode_spans(points, starts[first[new]], ends[first[new]])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            places = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, np.fromiter((token.id for piece in found for token in piece), np.uint32, int(lengths.sum()))])
            at = np.searchsorted(self.hashes, distinct[new])
            self.hashes, self.places, self.lengths = (
                np.insert(old, at, more) for old, more in ((self.hashes, distinct[new]), (self.places, places), (self.lengths, lengths))
            )
            place = np.searchsorted(self.hashes, distinct)
        count, begin = self.lengths[place][number], self.places[place][number]
        total = np.cumsum(count)
        return self.ids[np.repeat(begin - total + count, count) + np.arange(total[-1] if len(total) else 0)], count


_encoders: dict[tuple[str, str], PieceEncoder] = {}


def piece_encoder(tokenizer_json: str, special: str) -> PieceEncoder:
    """The worker's own encoder, which keeps its pieces from task to task."""
    if (tokenizer_json, special) not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json, special] = PieceEncoder(tokenizer_json, special)
    return _encoders[tokenizer_json, special]
