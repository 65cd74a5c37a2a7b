"""Learned and statistical scores over staged readings.

Training and scoring run on Spark ML and DataFrame aggregates; no data is
collected to the driver.  Per-place histories are reduced to one row per
place and day before any window is applied, so windows stay bounded by the
calendar, not by the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import PLACE_KEY

POLLUTANTS = ("air_quality_co", "air_quality_no2", "air_quality_o3", "air_quality_so2",
              "air_quality_pm2_5", "air_quality_pm10")


def _ntz(at: dt.datetime) -> F.Column:
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def predict_epa_index(staged: DataFrame, split_at: dt.datetime, max_depth: int = 8) -> DataFrame:
    """Learns the US EPA index from the six pollutants on readings before ``split_at``
    and predicts it for the later ones (actual is never used for prediction).

    A decision tree fits the index's breakpoint structure: it is a step
    function of the particle concentrations.
    """
    usable = staged.where(F.col("observation_timestamp").isNotNull()
                          & F.col("air_quality_us_epa_index").isNotNull())
    for c in POLLUTANTS:
        usable = usable.where(F.col(c).isNotNull())
    train = usable.where(F.col("observation_timestamp") < _ntz(split_at)).withColumn(
        "label", (F.col("air_quality_us_epa_index") - 1).cast("double"))
    test = usable.where(F.col("observation_timestamp") >= _ntz(split_at))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(POLLUTANTS), outputCol="features"),
        DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                               seed=7),
    ]).fit(train)
    # The features are the six pollutants only; the actual index rides along
    # for the report and is never an input to the model.
    scored = model.transform(test)
    predicted = F.least(F.greatest((F.col("prediction") + 1).cast("int"), F.lit(1)), F.lit(6))
    return scored.select("location_name", "observation_timestamp",
                         F.col("air_quality_us_epa_index").alias("actual"),
                         predicted.alias("predicted"))


def daily_means(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("location_name").isNotNull()
                        & F.col("observation_timestamp").isNotNull()
                        & F.col("temperature_c").isNotNull())
    return rows.groupBy(*PLACE_KEY, F.to_date("observation_timestamp").alias("obs_date")).agg(
        F.avg("temperature_c").alias("day_mean"))


def forecast_next_day_temperature(staged: DataFrame, start: dt.date,
                                  history_days: int = 28) -> DataFrame:
    """Forecasts each place's daily mean temperature from its own earlier days.

    The forecast is the mean of the place's day means over the previous
    ``history_days`` calendar days: day-to-day values scatter widely around a
    slowly moving level, so averaging beats repeating yesterday.  Output rows
    are dates on or after ``start`` that have a day mean and one the day before.
    """
    daily = daily_means(staged)
    w_days = (Window.partitionBy(*PLACE_KEY).orderBy(F.unix_date("obs_date"))
              .rangeBetween(-history_days, -1))
    w_prev = Window.partitionBy(*PLACE_KEY).orderBy(F.unix_date("obs_date")).rangeBetween(-1, -1)
    scored = daily.select(*PLACE_KEY, "obs_date", F.col("day_mean").alias("actual"),
                          F.avg("day_mean").over(w_days).alias("forecast"),
                          F.count("day_mean").over(w_prev).alias("_has_prev"))
    return scored.where((F.col("obs_date") >= F.lit(start)) & (F.col("_has_prev") > 0)).drop(
        "_has_prev")


def reading_anomaly_scores(staged: DataFrame, threshold: float = 3.0) -> DataFrame:
    """How unusual each reading is for its place and calendar month.

    Per (place, month) the mean and standard deviation of temperature,
    humidity and PM2.5 are computed with a grouped aggregate; a reading's score
    is its largest absolute z-score over the three.  ``flagged`` marks scores
    above ``threshold``.
    """
    rows = staged.where(F.col("observation_timestamp").isNotNull()).withColumn(
        "_month", F.month("observation_timestamp"))
    measures = ("temperature_c", "humidity_pct", "air_quality_pm2_5")
    stats = rows.groupBy(*PLACE_KEY, "_month").agg(
        *[F.avg(m).alias(f"_m_{m}") for m in measures],
        *[F.stddev_pop(m).alias(f"_s_{m}") for m in measures])
    keys = (*PLACE_KEY, "_month")
    stats = stats.select(*[F.col(c).alias(f"_g_{c}") for c in keys],
                         *[f"_{p}_{m}" for m in measures for p in ("m", "s")])
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in keys]
    joined = rows.join(stats, cond)
    zs = [F.when(F.col(f"_s_{m}") > 0,
                 F.abs(F.col(m) - F.col(f"_m_{m}")) / F.col(f"_s_{m}")) for m in measures]
    score = F.coalesce(F.greatest(*zs), F.lit(0.0))
    return joined.select(*PLACE_KEY, "observation_timestamp", *measures,
                         score.alias("anomaly_score"),
                         (score > F.lit(threshold)).alias("flagged"))
