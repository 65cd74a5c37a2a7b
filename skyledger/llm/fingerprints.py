"""Fingerprints that tell how much of two texts is equal, from prefix polynomial hashes.

The hash of a text's first i bytes is the sum of byte * base^place, modulo a prime. Two
such values give the hash of any span, so spans of different texts can be compared
without the texts, and a binary search finds how far two texts agree from given places.

A fingerprint keeps the prefix hashes at about 32 places. Most are chosen by the hash of
the few bytes before them, so equal passages are cut at equal places, wherever they lie.
The others are evenly spaced, for texts that repeat themselves.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from skyledger.llm.words import mix

_FIELDS = ((2**31 - 1, 1_234_567_891), (2**31 - 19, 987_654_323))  # prime, base
_PIECE = 1 << 18
_CONTEXT = 16
_CUTS = 20
_RECORD = Struct("<4I")
_CHOICE = 0x9E3779B97F4A7C15


def _powers(base: int, prime: int) -> np.ndarray:
    """base^i below a prime, or below 2^64 where the prime is 0."""
    found = np.ones(1, np.uint64)
    while len(found) <= _PIECE + _CONTEXT:
        raised = found * np.uint64(pow(base, len(found), prime or 1 << 64))
        found = np.append(found, raised % np.uint64(prime) if prime else raised)
    return found


_POWERS = [_powers(base, prime) for prime, base in _FIELDS]
_CHOOSING, _UNDOING = _powers(_CHOICE, 0), _powers(pow(_CHOICE, -1, 1 << 64), 0)


class Prefixes(NamedTuple):
    """Hashes of a text's beginnings: sums[k][i] is that of the first places[i] bytes in field k."""

    places: Sequence[int]
    sums: tuple[Sequence[int], Sequence[int]]


def _running(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of value * power before each place; no piece is long enough to overflow."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return sums


def prefixes(text: bytes) -> Prefixes:
    """The hashes of all beginnings of a text."""
    sums: tuple[list[int], list[int]] = ([0], [0])
    values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    for low in range(0, len(text), _PIECE):
        for k, (prime, base) in enumerate(_FIELDS):
            raised = _running(values[low:low + _PIECE], _POWERS[k])[1:] % np.uint64(prime) * np.uint64(pow(base, low, prime))
            sums[k].extend(((raised + np.uint64(sums[k][-1])) % np.uint64(prime)).tolist())
    return Prefixes(list(range(len(text) + 1)), sums)


def same_span(a: Prefixes, i: int, b: Prefixes, j: int, steps: int) -> bool:
    """Whether the bytes of a from its i-th place over `steps` places equal those of b from its j-th."""
    if a.places[i + steps] - a.places[i] != b.places[j + steps] - b.places[j]:
        return False
    return all((a.sums[k][i + steps] - a.sums[k][i]) * pow(base, b.places[j], prime) % prime
               == (b.sums[k][j + steps] - b.sums[k][j]) * pow(base, a.places[i], prime) % prime
               for k, (prime, base) in enumerate(_FIELDS))


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """Over how many places a and b agree from the i-th place of a and the j-th of b, by binary search."""
    low, high = 0, min(len(a.places) - i, len(b.places) - j) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if same_span(a, i, b, j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def _lowest(ranks: np.ndarray) -> np.ndarray:
    """Where the smallest distinct ranks, up to _CUTS, first occur."""
    near = np.flatnonzero(ranks < min(4 * _CUTS / max(len(ranks), 1), 1) * (2**32 - 1))
    distinct, first = np.unique(ranks[near], return_index=True)
    if len(distinct) < _CUTS:
        return np.unique(ranks, return_index=True)[1][:_CUTS]
    return near[first[:_CUTS]]


def _step(length: int) -> int:
    """Distance of evenly spaced places: a power of two that fits 8 to 16 times."""
    return 1 << max(0, (length - 1).bit_length() - 4)


def text_fingerprint(text: bytes) -> str:
    """The fingerprint of one text, in base64; long texts are hashed piece by piece.

    It lists rank, place and two prefix hashes of each cut: evenly spaced ones (rank 0),
    chosen ones by place, and the end.
    """
    length, step, sums = len(text), _step(len(text)), [0, 0]
    even, chosen = [np.zeros((0, 4), np.uint32)], np.zeros((0, 4), np.uint32)
    for at in range(0, length, _PIECE):
        low, end = max(0, at - _CONTEXT), min(length, at + _PIECE)
        values = np.frombuffer(text[low:end], np.uint8).astype(np.uint64) + np.uint64(1)
        choosing = _running(values, _CHOOSING)
        spans = choosing[1:].copy()
        spans[_CONTEXT:] = (choosing[_CONTEXT + 1:] - choosing[1:-_CONTEXT]) * _UNDOING[1:max(1, len(values) - _CONTEXT + 1)]
        spans = spans[at - low:len(values) - (end == length)]
        ranks = (mix(spans) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        found = _lowest(ranks)
        spaced = np.arange(-(-(at + 1) // step) * step, min(end + 1, length), step)
        cuts = np.zeros((len(spaced) + len(found), 4), np.uint32)
        cuts[len(spaced):, 0] = ranks[found]
        cuts[:, 1] = np.concatenate([spaced, found + at + 1])
        for k, (prime, base) in enumerate(_FIELDS):
            running = _running(values, _POWERS[k])
            here = (running[np.append(cuts[:, 1].astype(np.int64) - low, end - low)] - running[at - low]) % np.uint64(prime)
            here = (here * np.uint64(pow(base, low, prime)) + np.uint64(sums[k])) % np.uint64(prime)
            cuts[:, 2 + k], sums[k] = here[:-1], int(here[-1])
        even.append(cuts[:len(spaced)])
        chosen = np.concatenate([chosen, cuts[len(spaced):]])
        chosen = chosen[_lowest(chosen[:, 0])]
    chosen = chosen[chosen[:, 1].argsort()]
    return base64.b64encode(np.concatenate([*even, chosen, np.array([(0, length, *sums)], np.uint32)]).astype("<u4").tobytes()).decode()


def _shared(left: list[tuple[int, ...]], right: list[tuple[int, ...]]) -> int:
    """Bytes in spans that both texts have; each list has (name, place, hashes) of its cuts, from start to end."""
    (names, *a), (others, *b) = zip(*left), zip(*right)
    x, y = Prefixes(a[0], (a[1], a[2])), Prefixes(b[0], (b[1], b[2]))
    where = {name: j for j, name in enumerate(others[:-1])}
    i = found = 0
    while i < len(names) - 1:
        j = where.get(names[i])
        steps = common_extension(x, i, y, j) if j is not None and same_span(x, i, y, j, 1) else 0
        found += x.places[i + steps] - x.places[i]
        i += max(steps, 1)
    return found


def text_likeness(a: str, b: str) -> float:
    """Share of the longer text that lies in passages of both, from 0 to 1, by their fingerprints.

    Passages may be moved. What lies between an edit and the next cut counts as changed.
    Evenly spaced cuts are compared apart from chosen ones; the larger share counts.
    """
    if a == b:
        return 1.0
    both = [list(_RECORD.iter_unpack(base64.b64decode(x))) for x in (a, b)]
    # only cuts that either text would have are comparable
    limit = min(max(x[0] for x in cuts) if sum(x[0] > 0 for x in cuts) == _CUTS else 1 << 32 for cuts in both)
    step = max(_step(cuts[-1][1]) for cuts in both)
    start, ends = (0, 0, 0, 0), [(1 << 32, *cuts[-1][1:]) for cuts in both]
    chosen = [[start, *(x for x in cuts if 0 < x[0] <= limit), end] for cuts, end in zip(both, ends)]
    even = [[start, *((x[1], *x[1:]) for x in cuts[:-1] if not x[0] and x[1] % step == 0), end] for cuts, end in zip(both, ends)]
    return max(_shared(*chosen), _shared(*even)) / max(end[1] for end in ends)


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text column; equal texts have equal ones, and null counts as empty."""
    return pa.array([text_fingerprint((x.as_py() or "").encode()) for x in text], pa.string())


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How much of two texts is equal, from their fingerprints; see text_likeness."""
    return pa.array([text_likeness(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())
