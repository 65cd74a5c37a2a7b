"""Approximate and robust statistics over staged readings.

The approximate reports use Spark's mergeable sketches (HLL, Greenwald-Khanna
quantiles, frequent items), which aggregate partially on
each executor, so memory per group stays fixed however large a group gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.quality import description_terms
from skyledger.schemas import PLACE_KEY


def approx_distinct_places_per_day(staged: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct place names per observation date.

    Uses the HLL sketch aggregate, which keeps exact hashes while a group is
    small and switches to 2^``lg_config_k`` registers (about 0.8% relative
    error at 14) as it grows.
    """
    rows = staged.where(F.col("location_name").isNotNull()
                        & F.col("observation_timestamp").isNotNull())
    sketch = F.hll_sketch_agg("location_name", lg_config_k)
    return rows.groupBy(F.to_date("observation_timestamp").alias("obs_date")).agg(
        F.hll_sketch_estimate(sketch).alias("places"))


def approx_pm25_quantiles(corrected: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of PM2.5 per country."""
    rows = corrected.where(F.col("air_quality_pm2_5").isNotNull())
    q = F.percentile_approx("air_quality_pm2_5", [0.5, 0.9, 0.99], accuracy).alias("_q")
    out = rows.groupBy("location_country").agg(F.count(F.lit(1)).alias("n"), q)
    return out.select("location_country", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_terms(staged: DataFrame, k: int = 20, max_tracked: int = 10_000,
                     min_share: float = 0.0075) -> DataFrame:
    """Frequent condition phrases from a frequent-items sketch, without counting every phrase.

    The sketch's error is a small fraction of all occurrences (about
    3.5 / ``max_tracked``); terms whose estimate is below ``min_share`` of all
    occurrences are left out, and at most ``k`` terms are returned.
    """
    terms = description_terms(staged)
    agg = terms.agg(F.expr(f"approx_top_k(term, {k}, {max_tracked})").alias("_top"),
                    F.count(F.lit(1)).alias("_total"))
    items = agg.select(F.explode("_top").alias("_t"), "_total")
    return (items.select(F.col("_t.item").alias("term"),
                         F.col("_t.count").cast("bigint").alias("occurrences"), "_total")
            .where(F.col("occurrences") >= F.col("_total") * F.lit(min_share))
            .drop("_total"))


def sigma_clipped_temperature(staged: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Per place: mean temperature after repeated ``sigmas``-sigma clipping.

    Readings are reduced once to counts per place and temperature.  What a place
    keeps is always one range of temperatures, so only its two ends travel from
    round to round.  Rounds stop when no place drops anything; a place whose
    readings are all equal keeps them.
    """
    values = (staged.where(F.col("temperature_c").isNotNull())
              .groupBy(*PLACE_KEY, F.col("temperature_c").alias("x")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    state = values.groupBy(*PLACE_KEY).agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.sum("n").alias("start"),
        F.sum("n").alias("kept"), F.lit(0).alias("rounds"))
    while True:
        place = state.select(*[F.col(c).alias(f"_g_{c}") for c in PLACE_KEY], "low", "high", "start",
                             F.col("kept").alias("before"), "rounds")
        same = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in PLACE_KEY]
        off = F.col("x") - F.col("low")
        sums = (values.join(place, same).where(F.col("x").between(F.col("low"), F.col("high")))
                .groupBy(*PLACE_KEY, "low", "high", "start", "before", "rounds")
                .agg(F.sum("n").alias("kept"), (F.sum(F.col("n") * off) / F.sum("n")).alias("_mean"),
                     (F.sum(F.col("n") * off * off) / F.sum("n")).alias("_square"),
                     F.min("x").alias("_least"), F.max("x").alias("_most")))
        reach = F.lit(sigmas) * F.sqrt(F.greatest(F.col("_square") - F.col("_mean") * F.col("_mean"), F.lit(0.0)))
        mean, equal = F.col("low") + F.col("_mean"), F.col("_least") == F.col("_most")
        state = sums.select(
            *PLACE_KEY, F.when(equal, F.col("_least")).otherwise(mean).alias("clipped_mean"),
            F.when(equal, F.col("_least")).otherwise(F.greatest("low", mean - reach)).alias("low"),
            F.when(equal, F.col("_most")).otherwise(F.least("high", mean + reach)).alias("high"),
            "start", "kept", (F.col("rounds") + (F.col("kept") < F.col("before")).cast("int")).alias("rounds"),
            ((F.col("_least") < mean - reach) | (F.col("_most") > mean + reach)).alias("_open")).checkpoint()
        if state.where(F.col("_open") & (F.col("low") < F.col("high"))).isEmpty():
            return state.select(*PLACE_KEY, "clipped_mean", "kept", (F.col("start") - F.col("kept")).alias("removed"), "rounds")
