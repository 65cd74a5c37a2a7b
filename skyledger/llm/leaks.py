"""Find documents that contain benchmark items, even with their passages reordered.

Greedy string tiling: the longest word sequence that a document and an item
share is marked on both sides, again and again, until none of `min_words` is
left. The share of the item's words under such tiles does not depend on their
order. Documents are compared only with items they share a seed of min_words
words with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import among, slices, window_hashes, within_rows, word_hashes

_BLOCK_BYTES = 16 << 20
_MATCHES = "doc_id bigint, item_id bigint, item_words int, covered int, coverage double, tiles int"


def _free_windows(free: np.ndarray, size: int) -> np.ndarray:
    """Where windows of `size` words start that hold no marked word."""
    marked = np.append(0, np.cumsum(~free))
    return np.flatnonzero(marked[size:] == marked[:-size])


def tile(text: np.ndarray, item: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in text, start in item, length), longest first; ties go to the earliest start.

    Each round finds the longest unmarked common sequence by comparing Karp-Rabin
    window hashes, halving the range of lengths that can still match.
    """
    text_free, item_free = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles, longest = [], min(len(text), len(item))

    def common(size: int) -> tuple[int, int] | None:
        a, b = _free_windows(text_free, size), _free_windows(item_free, size)
        if not len(a) or not len(b):
            return None
        left, right = window_hashes(text, size)[a], window_hashes(item, size)[b]
        hit = np.flatnonzero(among(left, np.sort(right)))
        return (int(a[hit[0]]), int(b[np.flatnonzero(right == left[hit[0]])[0]])) if len(hit) else None

    while longest >= min_words and (found := common(min_words)):
        low, high = min_words, longest
        while low < high:
            middle = (low + high + 1) // 2
            if better := common(middle):
                low, found = middle, better
            else:
                high = middle - 1
        tiles.append((*found, low))
        text_free[found[0]:found[0] + low] = item_free[found[1]:found[1] + low] = False
        longest = low
    return tiles


def _matcher(ids: list[int], items: list[np.ndarray], min_words: int, min_coverage: float):
    sizes = [min(min_words, len(x)) for x in items]
    seeds = {}
    for size in sorted(set(sizes) - {0}):
        found = [(window_hashes(x, size), i) for i, x in enumerate(items) if sizes[i] == size]
        hashes, owner = np.concatenate([h for h, _ in found]), np.concatenate([np.full(len(h), i) for h, i in found])
        order = np.argsort(hashes, kind="stable")
        seeds[size] = hashes[order], owner[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, first = word_hashes(data, offsets, fold_case=True, alnum_only=True)
                pairs = set()
                for size, (hashes, owner) in seeds.items():
                    here = window_hashes(words, size)
                    hit = np.flatnonzero(among(here, hashes) & within_rows(first, size))
                    row = np.searchsorted(first, hit, "right") - 1
                    low, high = (np.searchsorted(hashes, here[hit], side) for side in ("left", "right"))
                    for r, a, b in set(zip(row.tolist(), low.tolist(), high.tolist())):
                        pairs.update((r, int(i)) for i in owner[a:b])
                found = []
                for r, i in sorted(pairs):
                    tiles = tile(words[first[r]:first[r + 1]], items[i], sizes[i])
                    covered = sum(t[2] for t in tiles)
                    if covered >= min_coverage * len(items[i]):
                        found.append((r, ids[i], len(items[i]), covered, covered / len(items[i]), len(tiles)))
                if found:
                    r, item, size, covered, share, tiles = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(r)), pa.array(item, pa.int64()), pa.array(size, pa.int32()),
                         pa.array(covered, pa.int32()), pa.array(share), pa.array(tiles, pa.int32())],
                        ["doc_id", "item_id", "item_words", "covered", "coverage", "tiles"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) it contains.

    Returns doc_id, item_id, item_words, covered, coverage and tiles, for items
    whose words are covered to min_coverage or more. Words are compared without
    case and punctuation; an item shorter than min_words must occur as a whole.
    Null and empty texts match nothing. The benchmark is sent to the tasks in
    blocks of at most 16 MB of text, with one pass over the documents for each, whose
    matches are stored before the next block is read.
    """
    sized = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna().distinct()
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (_BLOCK_BYTES // 2) + 1
    found = None
    for block in range(blocks):
        part = sized.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        ids, items = [], []
        for batch in part.to_batches():
            for rows, data, offsets in slices(batch):
                words, first = word_hashes(data, offsets, fold_case=True, alnum_only=True)
                ids += rows.column("item_id").to_pylist()
                items += np.split(words, first[1:-1])
        hits = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            _matcher(ids, items, min_words, min_coverage), _MATCHES)
        if blocks > 1:
            hits = hits.checkpoint()
        found = hits if found is None else found.unionByName(hits)
    return found
