"""Remove passages that occur more than once in a corpus.

Every window of `size` consecutive words is hashed (Rabin-Karp) and counted in
Spark; words covered by a window that occurs anywhere else are removed.

The shuffle stays near 8 bytes a window: neighbouring windows travel together,
keyed by the smallest hash of the half-length windows inside them. That anchor
depends on the words alone, so equal windows always meet. Windows repeated
within one task's slice of rows are settled there and sent on once, so a
passage held by a large share of all documents does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.words import mix, slices, within_rows, window_hashes, word_hashes

_RUN = 32
_RUNS = "anchor bigint, doc_id bigint, start int, settled boolean, length int, hashes array<bigint>"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _runs(size: int):
    """Windows of each row as runs that share an anchor; see _RUNS."""
    half = size // 2 + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                words, first = word_hashes(data, offsets)
                valid = within_rows(first, size)
                at = np.flatnonzero(valid)
                if not len(at):
                    continue
                hashes = window_hashes(words, size)[at]
                anchors = _sliding_min(window_hashes(words, half), size - half + 1)[at]
                row = np.searchsorted(first, at, "right") - 1
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                same = np.zeros(len(at) + 1, bool)
                same[1:-1] = ranked[1:] == ranked[:-1]
                settled, sent = np.zeros(len(at), bool), np.ones(len(at), bool)
                settled[order] = same[1:] | same[:-1]
                sent[order] = ~same[:-1]
                cut = np.ones(len(at) + 1, bool)
                cut[1:-1] = (anchors[1:] != anchors[:-1]) | (np.diff(at) > 1) | (np.diff(row) > 0) \
                    | (settled[1:] != settled[:-1]) | (sent[1:] != sent[:-1])
                edge = np.flatnonzero(cut)
                places = np.arange(len(at)) - np.repeat(edge[:-1], np.diff(edge))
                cut[:-1] |= places % _RUN == 0
                edge = np.flatnonzero(cut)
                begin, length = edge[:-1], np.diff(edge)
                ids = rows.column("doc_id")
                start = at[begin] - first[row[begin]]
                spread = mix(hashes[begin] + start.astype(np.uint64) + row[begin].astype(np.uint64))
                keys = np.where(sent[begin], anchors[begin], spread)
                kept = np.concatenate([[0], np.cumsum(np.where(sent[begin], length, 0))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys.view(np.int64)), ids.take(pa.array(row[begin])), pa.array(start.astype(np.int32)),
                    pa.array(settled[begin]), pa.array(length.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), pa.array(hashes[sent].view(np.int64))),
                ], ["anchor", "doc_id", "start", "settled", "length", "hashes"])

    return run


def repeated_windows(docs: DataFrame, size: int = 35) -> DataFrame:
    """Where windows of `size` words start that occur more than once.

    docs needs doc_id and text. Returns doc_id, start (word index from 0) and
    windows: bit i is set if the window at start + i is repeated. Texts that are
    null or shorter than a window have no rows.
    """
    runs = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_runs(size), _RUNS).repartition("anchor")
    windows = runs.select("anchor", "doc_id", "start", "settled", "length", F.posexplode_outer("hashes").alias("place", "hash"))
    times = F.sum(F.when(F.col("settled"), 2).otherwise(1)).over(Window.partitionBy("hash", "anchor"))
    whole = F.expr("shiftrightunsigned(-1L, 64 - length)")
    return (windows.withColumn("times", times).filter("settled or times > 1")
            .withColumn("bit", F.when(F.col("settled"), whole).otherwise(F.expr("shiftleft(1L, place)")))
            .groupBy("anchor", "doc_id", "start").agg(F.bit_or("bit").alias("windows"))
            .select("doc_id", "start", "windows"))


def _without_repeats(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in slices(batch):
                counts, kept_texts, removed = [], [], []
                for text, found in zip(rows.column("text"), rows.column("found")):
                    words = (text.as_py() or "").encode().split()
                    keep = np.ones(len(words), bool)
                    if found.is_valid and len(found.values):
                        start, bits = (found.values.field(k).to_numpy() for k in ("start", "windows"))
                        which, place = np.nonzero((bits[:, None] >> np.arange(_RUN)) & 1)
                        at = start[which] + place
                        change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
                        keep = np.cumsum(change)[:len(words)] == 0
                    counts.append(len(words))
                    removed.append(len(words) - int(keep.sum()))
                    kept_texts.append(b" ".join(words if removed[-1] == 0 else [words[i] for i in np.flatnonzero(keep)]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept_texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Each document without the words that repeated windows cover.

    docs needs doc_id (unique) and text; other columns are ignored. Returns
    doc_id, n_words, n_removed and text: the kept words joined by one space.
    A null or empty text has no words and becomes empty. Windows are judged on
    the given texts, so every copy of a passage goes, the first one too; overlapping
    repeats merge into maximal intervals.
    """
    found = (repeated_windows(docs, size).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "windows")).alias("found")))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(found, "doc_id", "left")
    return texts.mapInArrow(_without_repeats(size), "doc_id bigint, n_words bigint, n_removed bigint, text string")
