"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings, which inflected forms share.
Beside a weight for each term, the model learns a vector for each, whose
products weigh pairs of terms: an insult near the mention of a group can count
for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import mix, slices, word_hashes

_BUCKETS = 1 << 20
_STEMS = (3, 4, 5, 6, 8)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term) of every word and word beginning; repeats included."""
    words, first, starts = word_hashes(data, offsets, fold_case=True, alnum_only=True, places=True)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    padded = np.concatenate([data | np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8), np.zeros(8, np.uint8)])
    found, stem = [words], np.zeros(len(starts), np.uint64)
    for place in range(max(_STEMS)):
        stem = stem * np.uint64(257) + padded[starts + place] + np.uint64(1)
        if place + 1 in _STEMS:
            found.append(mix(stem + np.uint64(place)))
    terms = (np.concatenate(found) & np.uint64(_BUCKETS - 1)).astype(np.int64)
    return np.tile(row, len(found)), terms


def _distinct(row: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(row * _BUCKETS + terms)
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return both // _BUCKETS, both % _BUCKETS


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = np.zeros((2, _BUCKETS), np.int64)
    for batch in batches:
        for rows, data, offsets in slices(batch):
            row, terms = _distinct(*_terms(data, offsets))
            texts += np.bincount(terms, minlength=_BUCKETS)
            toxic += np.bincount(terms[np.array(rows.column("toxic").to_pylist(), bool)[row]], minlength=_BUCKETS)
    seen = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(texts[seen]), pa.array(toxic[seen])], ["term", "texts", "toxic"])


def _chosen_terms(lookup: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                row, terms = _terms(data, offsets)
                places = lookup[terms]
                row, places = _distinct(row[places >= 0], places[places >= 0])
                ends = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), pa.array(places))], ["toxic", "places"])

    return run


def _raw_scores(x: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic curve, and each text's sum of term vectors. x: 0/1, a row per text."""
    sums = x @ model["vectors"]
    return model["base"] + x @ model["weights"] + (sums**2 - x @ model["vectors"]**2).sum(1) / 2, sums


def _fit(x: np.ndarray, y: np.ndarray, factors: int, steps: int = 150, rate: float = 0.03, decay: float = 1e-4) -> dict:
    """Logistic loss by Adam, over all rows in each step."""
    model = {"base": np.float32(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))), "weights": np.zeros(x.shape[1], np.float32),
             "vectors": np.random.default_rng(1).normal(0, 0.02, (x.shape[1], factors)).astype(np.float32)}
    mean, spread = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        raw, sums = _raw_scores(x, model)
        wrong = ((1 / (1 + np.exp(-raw.clip(-30, 30))) - y) / len(y)).astype(np.float32)
        pull = x.T @ wrong
        slopes = {"base": wrong.sum(), "weights": pull + decay * model["weights"],
                  "vectors": x.T @ (wrong[:, None] * sums) + (decay - pull[:, None]) * model["vectors"]}
        for k, g in slopes.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            model[k] = (model[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, terms: int = 1024, factors: int = 4) -> dict:
    """Fit the model on (doc_id, text) joined with (doc_id, toxic).

    Learns from at most sample_rows labelled documents, chosen by a hash of
    doc_id, and the `terms` terms that tell the classes apart best. A doc_id
    labelled twice counts as toxic if any label says so; null labels and texts
    are left out. Without any toxic row every text scores near 0.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = (texts.mapInArrow(_term_counts, "term bigint, texts bigint, toxic bigint")
              .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))
    total = texts.agg(F.count("*").alias("texts"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    expected = F.col("texts") * (total.toxic / max(1, total.texts))
    best = (counts.filter("texts >= 3").withColumn("gain", (F.col("toxic") - expected)**2 / (expected + 0.5))
            .orderBy(F.desc("gain"), "term").limit(terms).collect())
    lookup = np.full(_BUCKETS, -1, np.int16)
    lookup[[r.term for r in best]] = np.arange(len(best))
    rows = texts.mapInArrow(_chosen_terms(lookup), "toxic int, places array<bigint>").toArrow()
    x = np.zeros((rows.num_rows, max(1, len(best))), np.float32)
    places = rows.column("places").combine_chunks()
    x[np.repeat(np.arange(len(x)), places.value_lengths().to_numpy(zero_copy_only=False).astype(int)), places.flatten().to_numpy()] = 1
    y = rows.column("toxic").to_numpy().astype(np.float32)
    return _fit(x if len(x) else np.zeros((1, x.shape[1]), np.float32), y if len(y) else np.zeros(1, np.float32), factors) | {"lookup": lookup}


def base_rate(model: dict) -> float:
    """The score of a text without known terms."""
    return float(1 / (1 + np.exp(-np.float64(model["base"]))))


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Add toxicity (0 to 1, higher: likelier toxic) to documents with a text; other columns stay.

    The whole text counts. A null or empty text, or one without known terms, gets
    the model's base rate.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                row, terms = _terms(data, offsets)
                places = model["lookup"][terms]
                row, places = _distinct(row[places >= 0], places[places >= 0].astype(np.int64))
                x = np.zeros((rows.num_rows, len(model["weights"])), np.float32)
                x[row, places] = 1
                raw = _raw_scores(x, model)[0].astype(float)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-raw.clip(-500, 500))))],
                                                 [*rows.schema.names, "toxicity"])

    kept = docs.drop("toxicity")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, toxicity double")
