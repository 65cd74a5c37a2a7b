"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the
product of its letters' vectors, each rotated by its position; a text's vector
is the sum over its trigrams, and a language's prototype the sum over its
texts. A text gets the language whose prototype has the largest cosine with it,
after the part that all prototypes share is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import slices

DIMENSIONS = 512
_GRAMS = 4096


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for everything else."""
    found = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            found[code] = ord(low) if len(low) == 1 else code
    return found


@lru_cache(maxsize=4096)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def text_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One vector per text; all zeros if it has no letters. Words are framed by spaces."""
    n = len(offsets) - 1
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letters()[codes]
    row = np.repeat(np.arange(n, dtype=np.int32), np.diff(starts))
    keep = letters > 0
    keep[1:] |= (letters[:-1] > 0) & (row[1:] == row[:-1])
    letters, row = letters[keep], row[keep]
    change = row[1:] != row[:-1]
    at = np.flatnonzero(np.append(True, change)[:len(row)])
    ends = np.flatnonzero(np.append(change, True)[:len(row)] & (letters > 0))
    frames, owner = np.append(ends + 1, at), np.append(row[ends], row[at])
    letters, row = np.insert(letters, frames, 0), np.insert(row, frames, owner)
    alphabet = np.flatnonzero(np.bincount(letters, minlength=1))
    size = len(alphabet)
    rank = np.zeros(0x110000, np.int64 if size > 1000 else np.int32)
    rank[alphabet] = np.arange(size)
    ids = rank[letters]
    grams = (ids[:-2] * size + ids[1:-1]) * size + ids[2:]
    inside = row[2:] == row[:-2]
    grams, row = grams[inside], row[2:][inside]
    if size <= 100:
        seen = np.flatnonzero(np.bincount(grams, minlength=1))
        rank = np.zeros(size**3, np.int32)
        rank[seen] = np.arange(len(seen))
        grams = rank[grams]
    else:
        seen, grams = np.unique(grams, return_inverse=True)
    vectors = np.array([_letter_vector(int(x)) for x in alphabet]).reshape(-1, DIMENSIONS)
    total = np.zeros((n, DIMENSIONS), np.float32)
    cuts = np.searchsorted(row, np.arange(0, n + 256, 256, dtype=row.dtype))
    for low in range(0, len(seen), _GRAMS):
        part = seen[low:low + _GRAMS]
        bound = (np.roll(vectors, 2, 1)[part // size**2] * np.roll(vectors, 1, 1)[part // size % size]
                 * vectors[part % size]).astype(np.float32)
        here = (grams >= low) & (grams < low + _GRAMS) if len(seen) > _GRAMS else slice(None)
        for top, a, b in zip(range(0, n, 256), cuts, cuts[1:]):
            mine = grams[a:b][here[a:b]] if len(seen) > _GRAMS else grams[a:b]
            rows = row[a:b][here[a:b]] if len(seen) > _GRAMS else row[a:b]
            height = min(256, n - top)
            counts = np.bincount((rows - top) * len(part) + mine - low, minlength=height * len(part))
            total[top:top + height] += counts.reshape(height, len(part)).astype(np.float32) @ bound
    return total


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, data, offsets in slices(batch):
            vectors = text_vectors(data, offsets)
            lang = np.array(rows.column("lang").to_pylist(), object)
            for name in set(lang):
                sums[name] = sums.get(name, 0) + vectors[lang == name].sum(0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
        ["lang", "vector"])


def learn_languages(labelled: DataFrame, sample_rows: int = 15_000) -> dict[str, list[float]]:
    """A prototype vector for each lang among the rows of (text, lang) that have both.

    Learns from about sample_rows rows of each language, chosen by a hash of the text, and
    from all rows of a language that has fewer. One vector per partition and language
    leaves the tasks; the driver gets one per language.
    """
    rows = labelled.select("text", F.col("lang").cast("string")).dropna()
    shares = rows.groupBy("lang").agg((F.lit(sample_rows) / F.count("*") * 1_000_000).alias("share"))
    rows = rows.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("text", "lang")
    parts = rows.mapInArrow(_bundled, "lang string, vector array<double>")
    sums = (parts.select("lang", F.posexplode("vector").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")))
    return {r.lang: [x.value for x in r.vector] for r in sums.orderBy("lang").collect()}


def detect_language(docs: DataFrame, prototypes: dict[str, list[float]]) -> DataFrame:
    """The language of each text among those of the prototypes.

    docs needs text; its other columns are kept. Adds lang_pred and score (cosine
    with the prototype, 0 to 1). A text that is null or has no letters gets `und`
    and 0, as does every text if there are no prototypes. Ties go to the first name.
    """
    names = sorted(prototypes)
    unit = np.array([prototypes[x] for x in names]).reshape(-1, DIMENSIONS)
    unit = unit / np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-9)
    shared = unit.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS)
    own = (unit - shared).astype(np.float32)
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
    labels = np.array([*names, "und"], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                vectors = text_vectors(data, offsets)
                length = np.linalg.norm(vectors, axis=1, keepdims=True)
                vectors = vectors / np.maximum(length, 1e-9) - shared.astype(np.float32)
                near = vectors @ own.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
                empty = length[:, 0] == 0 if names else np.ones(len(vectors), bool)
                best = np.where(empty, len(names), near.argmax(1) if names else 0)
                score = np.where(empty, 0, near.max(1) if names else 0).clip(0, 1)
                kept = rows.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(labels[best], pa.string()), pa.array(score.astype(float))],
                    [*kept.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, ", ".join(filter(None, [schema, "lang_pred string, score double"])))
