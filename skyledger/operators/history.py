"""Readings on one UTC time line, and how the service resolves each query over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.dedup import keep_lowest_id
from skyledger.operators.places import query_key
from skyledger.schemas import DEDUP_KEY, PLACE_KEY


def observations_utc(raw: DataFrame) -> DataFrame:
    """Deduplicated readings with the instant they were taken and the delay until stored.

    A local time that occurs twice means the earlier instant; one skipped by a clock
    change is read with the offset before the change.  An unknown zone, or a missing
    zone or time, gives NULL.  The session time zone must be UTC.
    """
    jvm = raw.sparkSession.sparkContext._jvm
    zones = jvm.java.lang.String.join(",", jvm.java.time.ZoneId.getAvailableZoneIds()).split(",")
    kept = keep_lowest_id(raw.select("id", *DEDUP_KEY, "timezone_id", "created_at"))
    observed = F.when(F.col("timezone_id").isin(zones), F.to_utc_timestamp("observation_timestamp", F.col("timezone_id")))
    timed = kept.withColumn("observed_at", observed)
    delay = F.unix_micros(F.col("created_at").cast("timestamp")) - F.unix_micros("observed_at")
    return timed.select(*DEDUP_KEY, "timezone_id", "observed_at", (delay / 1e6).alias("delay_seconds"))


def _merge_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Joins neighbouring rows of the same place, numbered from 1 inside each group."""
    in_order = Window.partitionBy(*within).orderBy("first")
    place = F.struct(*PLACE_KEY)
    starts = runs.withColumn("starts", F.when(F.lag(place).over(in_order).eqNullSafe(place), 0).otherwise(1))
    return starts.withColumn("run", F.sum("starts").over(in_order)).groupBy(*within, "run", *PLACE_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("responses").alias("responses"))


def query_place_history(flat: DataFrame) -> DataFrame:
    """Runs of consecutive responses to one query that name the same place.

    ``flat`` holds flattened responses with response_id, query, fetched_at and
    landed_at.  Redeliveries count once, as first landed; responses without a place
    name are left out.  Runs are found per day first and then joined across days, so
    a popular query is not one large group.
    """
    delivery = F.min(F.struct("landed_at", "fetched_at", "query", *PLACE_KEY)).alias("d")
    once = flat.where(F.col("location_name").isNotNull()).groupBy("response_id").agg(delivery)
    moment = F.struct("d.fetched_at", "response_id")
    single = once.select(query_key(F.col("d.query")).alias("query_key"), F.to_date("d.fetched_at").alias("day"),
                         *[F.col(f"d.{c}").alias(c) for c in PLACE_KEY],
                         moment.alias("first"), moment.alias("last"), F.lit(1).cast("bigint").alias("responses"))
    runs = _merge_runs(_merge_runs(single, "query_key", "day").drop("run"), "query_key")
    return runs.select("query_key", "run", *PLACE_KEY, F.col("first.fetched_at").alias("first_fetched_at"),
                       F.col("last.fetched_at").alias("last_fetched_at"), "responses")
