"""Nearest vectors by collision counting.

Vectors are scaled to length one and projected on as many random perpendicular
directions as they have components; each projection is kept as a sorted array.
A query counts how often a vector falls into the window centred on the query's
own projection. Windows widen until enough vectors collide often enough; those
are compared exactly. Each block of vectors is such an index, so every query
searches every block, and the best of all blocks win.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 8192
_QUERIES = 512


@lru_cache(maxsize=8)
def _directions(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0] * np.sqrt(size)


def colliding(vectors: np.ndarray, queries: np.ndarray, share: float, least: int) -> Iterator[np.ndarray]:
    """For each query, indexes of the vectors to compare: at least `share` of all and `least`.

    A vector collides if 70 % of the projections hold it in their window.
    """
    directions = _directions(vectors.shape[1])
    places = vectors @ directions
    order = np.argsort(places, axis=0)
    ranked = np.take_along_axis(places, order, 0).T.copy()
    order = order.T.astype(np.int32)
    wanted = min(len(vectors), max(least, int(share * len(vectors))))
    for centre in queries @ directions:
        width = 1.0
        while True:
            held = [rows[np.searchsorted(line, c - width):np.searchsorted(line, c + width, "right")]
                    for line, rows, c in zip(ranked, order, centre)]
            found = np.flatnonzero(np.bincount(np.concatenate(held), minlength=len(vectors)) >= 0.7 * len(centre))
            if len(found) >= wanted:
                yield found
                break
            width *= 1.2


def _matrix(block: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    found = block[row].values
    values = found.field("vector")
    return found.field("vec_id").to_numpy(), values.flatten().to_numpy().reshape(len(found), -1)


def _search(k: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors = _matrix(batch.column("vectors"), row)
                asked, queries = _matrix(batch.column("queries"), row)
                if vectors.shape[1] != queries.shape[1]:
                    continue
                unit, wanted = (x / np.linalg.norm(x / abs(x).max(1, keepdims=True), axis=1, keepdims=True)
                                / abs(x).max(1, keepdims=True) for x in (vectors, queries))
                found = []
                for query_id, query, near in zip(asked.tolist(), wanted, colliding(unit, wanted, share, k + 1)):
                    near = near[ids[near] != query_id]
                    score = unit[near] @ query
                    best = np.lexsort((ids[near], -score))[:k]
                    found += zip([query_id] * len(best), ids[near][best].tolist(), score[best].tolist())
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "vec_id", "score"])

    return run


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    count = vectors.count() // size + 1
    return (vectors.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias(name)).select(name))


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5, share: float = 0.15) -> DataFrame:
    """The k rows with the largest cosine to each query row, the query itself left out.

    vectors needs vec_id (unique) and embedding (array of numbers); is_query is a
    condition on its rows. Returns query_id, rank (from 1), vec_id and score (the
    cosine in double precision), ties in order of vec_id. Vectors that are null, all
    zero, or hold null or non-finite components take no part; vectors of different
    lengths are never compared. `share` of each block is compared exactly at least.
    """
    usable = (vectors.withColumn("vector", F.col("embedding").cast("array<double>"))
              .filter("""exists(vector, x -> x != 0) and not exists(vector, x -> x is null)
                         and not exists(vector, x -> isnan(x) or abs(x) = double('infinity'))"""))
    blocks = _blocks(usable.select("vec_id", "vector"), _BLOCK, "vectors").checkpoint()
    queries = _blocks(usable.filter(is_query).select("vec_id", "vector"), _QUERIES, "queries").checkpoint()
    found = (blocks.repartition(max(1, blocks.sparkSession.sparkContext.defaultParallelism)).crossJoin(queries)
             .mapInArrow(_search(k, share), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
