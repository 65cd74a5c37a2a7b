"""Per-place summaries over deduplicated, corrected observations.

All aggregates here are grouped hash aggregates: Spark computes them partially
before the shuffle, so a place with a large share of the rows costs one partial
row per map task.  The rank-based reports filter on ``rank() <= k``, which Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aggregates import last_observed, record_count, round_mean
from skyledger.functions.correction import corrected_country, corrected_region
from skyledger.schemas import MEAN_MEASURES, PLACE_KEY


EXACT_SUM = "decimal(38,12)"


def correct_default(staged: DataFrame) -> DataFrame:
    """Applies the default Delhi correction to country and region, side by side."""
    return staged.withColumns({
        "location_country": corrected_country(),
        "location_region": corrected_region(),
    })


def lowest_rule_per_name(rules: DataFrame) -> DataFrame:
    """One rule per name: the one with the lowest rule_id."""
    best = F.min(F.struct("rule_id", "country", "region")).alias("_r")
    return rules.groupBy("location_name").agg(best).select(
        F.col("location_name").alias("_rule_name"),
        F.col("_r.country").alias("_rule_country"),
        F.col("_r.region").alias("_rule_region"))


def correct_with_rules(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Applies the rules table: per name its lowest-id rule, matched on the exact name.

    Spark picks the join from the measured size of the rules, and adaptive
    execution splits skewed names.
    """
    best = lowest_rule_per_name(rules)
    joined = staged.join(best, staged["location_name"] == best["_rule_name"], "left")
    name, country, region = (F.col(c) for c in PLACE_KEY)
    fixed = joined.withColumns({
        "location_country": corrected_country(name, country, F.col("_rule_name"),
                                              F.col("_rule_country")),
        "location_region": corrected_region(name, country, region, F.col("_rule_name"),
                                            F.col("_rule_country"), F.col("_rule_region")),
    })
    return fixed.drop("_rule_name", "_rule_country", "_rule_region")


def summarize_locations(corrected: DataFrame) -> DataFrame:
    """The mart: rounded means of 15 measures, last observation and row count per place."""
    aggs = [round_mean(F.avg(m)).alias(f"avg_{m}") for m in MEAN_MEASURES]
    aggs += [last_observed().alias("last_observed_at"), record_count().alias("record_count")]
    return corrected.groupBy(*PLACE_KEY).agg(*aggs)


def place_totals(corrected: DataFrame, *by: str) -> DataFrame:
    """Sums and counts from which ``merge_totals`` makes the mart; decimals, so that they add up exactly."""
    return corrected.groupBy(*PLACE_KEY, *by).agg(
        *[F.sum(F.col(m).try_cast(EXACT_SUM)).cast(EXACT_SUM).alias(f"sum_{m}") for m in MEAN_MEASURES],
        *[F.count(m).alias(f"count_{m}") for m in MEAN_MEASURES],
        last_observed().alias("last_observed_at"), record_count().alias("record_count"))


def merge_totals(totals: DataFrame) -> DataFrame:
    """The mart from totals of parts of the rows."""
    means = [round_mean(F.sum(f"sum_{m}").cast("double") / F.nullif(F.sum(f"count_{m}"), F.lit(0))).alias(f"avg_{m}")
             for m in MEAN_MEASURES]
    return totals.groupBy(*PLACE_KEY).agg(
        *means, F.max("last_observed_at").alias("last_observed_at"), F.sum("record_count").alias("record_count"))


def location_summary(staged: DataFrame) -> DataFrame:
    return summarize_locations(correct_default(staged))


def corrected_locations(staged: DataFrame) -> DataFrame:
    """How the default correction relabels each distinct staged place."""
    places = staged.groupBy(*PLACE_KEY).agg(record_count().alias("rows"))
    cc, cr = corrected_country(), corrected_region()
    changed = (~cc.eqNullSafe(F.col("location_country"))
               | ~cr.eqNullSafe(F.col("location_region")))
    return places.select(*PLACE_KEY, cc.alias("corrected_country"),
                         cr.alias("corrected_region"), changed.alias("changed"), "rows")


def daily_location_summary(corrected: DataFrame) -> DataFrame:
    """Per place and observation date: rounded means, temperature extremes, row count."""
    obs_date = F.to_date("observation_timestamp").alias("obs_date")
    return corrected.groupBy(*PLACE_KEY, obs_date).agg(
        round_mean(F.avg("temperature_c")).alias("avg_temperature_c"),
        round_mean(F.avg("humidity_pct")).alias("avg_humidity_pct"),
        round_mean(F.avg("air_quality_pm2_5")).alias("avg_air_quality_pm2_5"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        record_count().alias("record_count"))


def monthly_country_summary(corrected: DataFrame) -> DataFrame:
    """Per country and calendar month: places, rows, mean temperature and PM2.5, peak PM10."""
    rows = corrected.where(F.col("observation_timestamp").isNotNull())
    month = F.trunc(F.to_date("observation_timestamp"), "month").alias("month")
    return rows.groupBy("location_country", month).agg(
        F.count_distinct(F.struct("location_name", "location_region")).alias("places"),
        record_count().alias("record_count"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("air_quality_pm2_5").alias("avg_pm2_5"),
        F.max("air_quality_pm10").alias("max_pm10"))


def summary_rollup(corrected: DataFrame) -> DataFrame:
    """Region, country and overall totals in one result (a ROLLUP)."""
    out = corrected.rollup("location_country", "location_region").agg(
        F.grouping_id().alias("_gid"),
        record_count().alias("record_count"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.count_distinct("location_name").alias("places"))
    level = (F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 1, "country")
             .otherwise("all"))
    return out.select(level.alias("level"), "location_country", "location_region",
                      "record_count", "avg_temperature_c", "places")


def latest_observation_per_location(corrected: DataFrame) -> DataFrame:
    """The most recent reading of every corrected place with a known time."""
    rows = corrected.where(F.col("observation_timestamp").isNotNull())
    carried = ["temperature_c", "humidity_pct", "weather_description",
               "air_quality_pm2_5", "air_quality_us_epa_index"]
    # Times are distinct within a place, so the newest row is unique; the
    # group limit runs on each map task before the shuffle.
    w = Window.partitionBy(*PLACE_KEY).orderBy(F.col("observation_timestamp").desc())
    newest = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return newest.select(*PLACE_KEY, "observation_timestamp", *carried)


def hottest_per_country(corrected: DataFrame, top: int = 10) -> DataFrame:
    """Readings ranked in the top ``top`` temperatures of their country, ties included."""
    rows = corrected.where(F.col("location_country").isNotNull()
                           & F.col("temperature_c").isNotNull())
    w = Window.partitionBy("location_country").orderBy(F.col("temperature_c").desc())
    ranked = rows.select("location_country", "location_name", "location_region",
                         "observation_timestamp", "temperature_c",
                         F.rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top)


def rank_locations_by_pm25(mart: DataFrame) -> DataFrame:
    """Dense rank of each country's places by their rounded mean PM2.5, highest first.

    A dense rank depends only on the distinct values, so the window runs over
    distinct (country, mean) pairs, bounded by the range of two-decimal means
    rather than by the number of places in a country, and the ranks are
    joined back to the places.
    """
    rows = mart.where(F.col("location_country").isNotNull()
                      & F.col("avg_air_quality_pm2_5").isNotNull())
    values = rows.select("location_country", "avg_air_quality_pm2_5").distinct()
    w = Window.partitionBy("location_country").orderBy(F.col("avg_air_quality_pm2_5").desc())
    ranks = values.select("location_country", "avg_air_quality_pm2_5",
                          F.dense_rank().over(w).alias("pm25_rank"))
    return rows.join(ranks, ["location_country", "avg_air_quality_pm2_5"]).select(
        *PLACE_KEY, "avg_air_quality_pm2_5", "pm25_rank")


def epa_index_distribution(corrected: DataFrame) -> DataFrame:
    """Count and within-country share of each US EPA index value, NULL included."""
    counts = corrected.groupBy("location_country", "air_quality_us_epa_index").agg(
        record_count().alias("rows"))
    w = Window.partitionBy("location_country")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def pm25_daily_exceedance(corrected: DataFrame, limit: float = 35.0) -> DataFrame:
    """Place-days whose mean PM2.5 is strictly above ``limit``."""
    obs_date = F.to_date("observation_timestamp").alias("obs_date")
    daily = corrected.groupBy(*PLACE_KEY, obs_date).agg(
        F.avg("air_quality_pm2_5").alias("mean_pm2_5"),
        F.count("air_quality_pm2_5").alias("readings"))
    return daily.where(F.col("mean_pm2_5") > F.lit(limit))


def hourly_temperature_profile(staged: DataFrame) -> DataFrame:
    """Mean temperature by local hour of day for each place name."""
    rows = staged.where(F.col("location_name").isNotNull()
                        & F.col("observation_timestamp").isNotNull()
                        & F.col("temperature_c").isNotNull())
    hour = F.hour("observation_timestamp").alias("local_hour")
    return rows.groupBy("location_name", hour).agg(
        F.avg("temperature_c").alias("mean_temperature_c"),
        record_count().alias("readings"))
