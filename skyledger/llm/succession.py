"""Look at the next row of a large table without sorting it in one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, value: str) -> DataFrame:
    """`key`, `value` and next_value: the value of the row with the next larger key.

    The last row takes the value of the first, a single row its own. Rows with equal
    keys follow each other by value; rows without a key are left out.

    Keys are cut into ranges of about equal size, eight for each shuffle partition.
    Each range is sorted on its own and also gets the first row of the range after it.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(value).alias("value")).filter("key is not null")
    ranges = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted(set(rows.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    infinity = float("inf")
    cut = Bucketizer(splits=[-infinity, *(borders or [0.0]), infinity], inputCol="key", outputCol="range").transform(rows)
    first = sorted(tuple(x) for x in cut.groupBy("range").agg(F.min("key")).collect())
    before = [(row[1], first[i - 1][0]) for i, row in enumerate(first)]
    guests = rows.sparkSession.createDataFrame(before, "key bigint, guest double")
    placed = cut.join(F.broadcast(guests), "key", "left").select(
        "key", "value", F.posexplode(F.array_compact(F.array("range", "guest"))).alias("guest", "range"))
    following = F.lead("value").over(Window.partitionBy("range").orderBy("guest", "key", "value"))
    return (placed.select("key", "value", "guest", following.alias("next_value")).filter("guest = 0")
            .select(F.col("key").alias(key), F.col("value").alias(value), "next_value"))
