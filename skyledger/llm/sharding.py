"""Deal rows into shards in a uniformly random order, with exact shard sizes.

Blocks of rows are dealt by a communication matrix: entry (block, shard) says
how many of the block's rows go to the shard. Drawing it from the multivariate
hypergeometric distribution gives what one global shuffle would give, so each
block can be permuted by itself, its rows sent off, and each shard permuted
again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_NUMPY_LIMIT = 10**9
_BLOCK_ROWS = 1_000_000


def taken(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n rows drawn from good + bad without replacement are good.

    Beyond numpy's limit every row is first taken with the same chance; then as many
    random rows go back, or come in, as are too many or missing. That leaves any set of
    n rows equally likely.
    """
    if good + bad < _NUMPY_LIMIT:
        return int(draw.hypergeometric(good, bad, n))
    if n < 32:
        found = 0
        for i in range(n):
            found += int(draw.integers(good + bad - i)) < good - found
        return found
    share = n / (good + bad)
    a, b = int(draw.binomial(good, share)), int(draw.binomial(bad, share))
    if a + b >= n:
        return a - taken(draw, a, b, a + b - n)
    return a + taken(draw, good - a, bad - b, n - a - b)


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by at most one."""
    draw = np.random.default_rng(seed)
    total = sum(rows)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent, others = [], sum(left)
        for room in left:
            others -= room
            sent.append(taken(draw, room, others, n - sum(sent)))
        left = [room - k for room, k in zip(left, sent)]
        matrix.append(sent)
    return matrix


def _numbered(rows: DataFrame, seed: int, *within: str) -> DataFrame:
    """Add turn: a random permutation of each group, from 0."""
    order = Window.partitionBy(*within).orderBy(F.xxhash64(F.lit(seed), "row"), "row")
    return rows.withColumn("turn", F.row_number().over(order) - 1)


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    Shard sizes differ by at most one row. The same rows, seed and counts give the
    same result, however Spark splits the input; null values and repeated rows are
    dealt like any other, and an empty table stays empty. Columns must be sortable;
    a shard or slot column of the input is replaced. There is a block for each million
    rows, and 1024 at least. Only the number of rows in each block and the matrix pass
    through the driver.
    """
    blocks = blocks or max(1024, rows.count() // _BLOCK_ROWS)
    whole = rows.select(F.struct(*[c for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("row"))
    dealt = whole.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(blocks)).cast("int"))
    sizes = {r.block: r["count"] for r in dealt.groupBy("block").count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    bounds = F.from_json(F.lit(json.dumps([np.cumsum(x).tolist() for x in matrix])), "array<array<bigint>>")
    sent = (_numbered(dealt, seed + 1, "block")
            .withColumn("shard", F.size(F.filter(F.element_at(bounds, F.col("block") + 1), lambda end: end <= F.col("turn"))))
            .select("row", "shard")
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 2), "row"), F.lit(max(1, blocks // shards))).cast("int")))
    before = F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sent.groupBy("shard", "block").count().select("shard", "block", before.alias("start"))
    return (_numbered(sent, seed + 3, "shard", "block").join(F.broadcast(starts), ["shard", "block"])
            .select("row.*", "shard", (F.col("start") + F.col("turn")).alias("slot")))
