"""Compress vectors to one code per part, with codebooks learned by integer k-means.

Distances are looked up instead of computed: for each dimension, every distinct value of
a batch gets one row with its squared differences to all codebook entries. A part's
distances to all entries are then the sum of the rows that its values name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS = 2048


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a usable vector, its components as floor(scale * x)."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return vectors.filter(usable).select(
        F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"), "label")


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    found = values.flatten().to_numpy(zero_copy_only=False)
    if len(found) != len(values) * width or set(values.value_lengths().to_pylist()) - {width}:
        raise ValueError(f"all vectors need {width} components")
    return found.reshape(-1, width)


def nearest_entries(part: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of each row's nearest codebook entry, squared distance); the lower index wins a tie."""
    widest = int(max(part.max(), book.max())) - int(min(part.min(), book.min()))
    bound = widest * widest * part.shape[1]
    number = np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object
    distances = np.zeros((len(part), len(book)), number)
    for values, entries in zip(part.T, book.T):
        dictionary, codes = np.unique(values, return_inverse=True)
        differences = dictionary[:, None].astype(number) - entries[None].astype(number)
        distances += np.take(differences * differences, codes, 0)
    nearest = distances.argmin(1)
    return nearest, np.take_along_axis(distances, nearest[:, None], 1)[:, 0]


def _slices(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    parts, _, width = books.shape
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(at, _ROWS)
            yield rows, _matrix(rows.column("values"), parts * width).reshape(-1, parts, width)


def _sums(books: np.ndarray):
    """Count and component sums of the parts nearest to each entry, for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for _, values in _slices(batches, books):
            for k in range(parts):
                nearest, _ = nearest_entries(values[:, k], books[k])
                counts[k] += np.bincount(nearest, minlength=entries)
                np.add.at(sums[k], nearest, values[:, k])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *(pa.array(x) for x in sums[part, entry].T)],
            ["part", "entry", "held", *(f"sum_{i}" for i in range(width))])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray | None:
    """Codebooks as an integer array (part, entry, component), or None without usable vectors.

    vectors needs vec_id, embedding and label. The entries start as the parts of the vectors
    with the smallest vec_id; each round replaces them by the floored means of the parts
    nearest to them. An entry that no part is nearest to stays. Only codebooks and their sums
    reach the driver. Vectors must have the same length, divisible by `parts`.
    """
    numbers = _whole_numbers(vectors, scale)
    first = [row["values"] for row in numbers.orderBy("vec_id").limit(entries).collect()]
    if not first:
        return None
    if len(first[0]) % parts or len({len(x) for x in first}) > 1:
        raise ValueError(f"vectors need the same length, divisible by {parts}")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    sums = [f"sum_{i}" for i in range(books.shape[2])]
    for _ in range(rounds):
        found = (numbers.select("values").mapInArrow(_sums(books), ", ".join(f"{c} bigint" for c in ("part", "entry", "held", *sums)))
                 .groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("held", *sums))).toPandas())
        books[found["part"], found["entry"]] = found[sums].to_numpy() // found[["held"]].to_numpy()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """vec_id, label, codes (the nearest entry of each part, one byte each) and error.

    error is the squared distance between a vector's integers and the entries of its codes.
    Vectors that are null or hold null, infinite or undefined components are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches, books):
            found = [nearest_entries(values[:, k], book) for k, book in enumerate(books)]
            codes = np.stack([x for x, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array([x.tobytes() for x in codes], pa.binary()),
                 pa.array(sum(x.astype(np.int64) for _, x in found))], ["vec_id", "label", "codes", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return _whole_numbers(vectors, scale).mapInArrow(run, f"vec_id bigint, label {label}, codes binary, error bigint")


def decode_vectors(codes: np.ndarray, books: np.ndarray, scale: int = 1024) -> np.ndarray:
    """Approximate vectors for rows of codes: the middle of each component's step."""
    return (books[np.arange(len(books)), codes].reshape(len(codes), -1) + 0.5) / scale
