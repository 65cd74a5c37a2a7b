"""Word hashes of whole Arrow text columns, computed by numpy on the raw UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every word gets a 64-bit polynomial hash; sequences
of words get Rabin-Karp hashes over these. All arithmetic is modulo 2^64, where
an odd base has an inverse, so any span's hash is a difference of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_NOT_ALNUM = np.ones(256, bool)
_NOT_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i for i below n (at least), kept for the next call."""
    if base not in _tables or len(_tables[base][0]) < n:
        size = max(n, PIECE_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _tables[base] = both[0], both[1]
    return _tables[base]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about SLICE_BYTES of text each.

    Yields (rows, bytes, offsets): row i's text is bytes[offsets[i]:offsets[i + 1]];
    a null text is empty. A single longer text stays whole.
    """
    text = batch.column(column)
    wide = pa.types.is_large_string(text.type)
    _, index, data = text.buffers()
    at = np.frombuffer(index, np.int64 if wide else np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64) \
        if index is not None and index.size else np.zeros(len(text) + 1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(text))
        yield batch.slice(first, last - first), raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, alnum_only: bool = False,
                places: bool = False) -> tuple[np.ndarray, ...]:
    """(hash of every word, index of each row's first word and the total); with places also each word's first byte.

    fold_case treats A-Z as a-z; alnum_only also ends words at ASCII punctuation.
    Long inputs are hashed piecewise, cut between words, so memory stays bounded.
    """
    gaps = _NOT_ALNUM if alnum_only else _SPACES
    values = _FOLDED if fold_case else _EXACT
    edges = np.unique(offsets)
    hashes, begins, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):
            end = _cut(data, gaps, edges, at, end)
        piece = data[at:end]
        gap = gaps[piece]
        inner = edges[np.searchsorted(edges, at, "right"):np.searchsorted(edges, end)] - at
        before, after = np.ones(len(piece), bool), np.ones(len(piece), bool)
        before[1:], after[:-1] = gap[:-1], gap[1:]
        before[inner], after[inner - 1] = True, True
        first, last = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
        power, inverse = _powers(_BYTE_BASE, len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * power[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first]))
        begins.append(first + at)
        at = end
    starts = np.concatenate([np.zeros(0, np.int64), *begins])
    found = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.searchsorted(starts, offsets)
    return (*found, starts) if places else found


def _cut(data: np.ndarray, gaps: np.ndarray, edges: np.ndarray, at: int, end: int) -> int:
    """The last place between two words in (at, end], or the first one after end."""
    row = int(edges[np.searchsorted(edges, end, "right") - 1])
    found = np.flatnonzero(gaps[data[max(at, row):end]])
    if len(found):
        return max(at, row) + int(found[-1]) + 1
    if row > at:
        return row
    stop = int(edges[np.searchsorted(edges, end)])
    while end < stop:
        found = np.flatnonzero(gaps[data[end:min(end + PIECE_BYTES, stop)]])
        if len(found):
            return end + int(found[0]) + 1
        end = min(end + PIECE_BYTES, stop)
    return stop


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of `size` consecutive words (row borders are the caller's)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(_WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1])


def within_rows(first: np.ndarray, size: int) -> np.ndarray:
    """Whether the window at each word stays in its row; first: as word_hashes returns it."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return (room >= size)[:max(0, total - size + 1)]


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ascending array."""
    at = np.searchsorted(ordered, values)
    return at < np.searchsorted(ordered, values, "right")
