"""What was known of a place's fine particles at each midnight, beside what the next day brought.

Figures of a day must not change when rows arrive later, or forecasts would be judged with
hindsight. A reading therefore counts only on the days on which it was stored already and
was the lowest id of its key so far (see ``mart_history.survivors``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.mart_history import survivors
from skyledger.schemas import PLACE_KEY


def pm25_forecast_inputs(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per place and day: the mean of the last ``days`` days and of the day itself, as known
    at its end, and the next day's mean over the rows that staging keeps.

    Readings are added up by place and day before they are spread over the days they count for.
    """
    day, known_from, replaced = F.to_date("observation_timestamp"), F.to_date("valid_from"), F.to_date("valid_to")
    rows = survivors(raw.where("observation_timestamp IS NOT NULL")).where("air_quality_pm2_5 IS NOT NULL")
    # valid_from and valid_to are midnights that end a day, hence the day before each.
    sums = rows.groupBy(*PLACE_KEY, day.alias("day"), F.date_sub(known_from, 1).alias("first"),
                        F.date_sub(replaced, 2).alias("last")).agg(
        F.sum("air_quality_pm2_5").alias("total"), F.count("*").alias("readings"))
    spread = sums.withColumn("obs_date", F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", days - 1))))

    on = F.col("obs_date")
    known = (on >= F.col("day")) & (on >= F.col("first")) & (F.col("last").isNull() | (on <= F.col("last")))
    today, tomorrow = known & (on == F.col("day")), (on < F.col("day")) & F.col("last").isNull()

    def mean(which: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(which, F.col("total"))), F.sum(F.when(which, F.col("readings"))))

    return spread.where(known | tomorrow).groupBy(*PLACE_KEY, "obs_date").agg(
        F.sum(F.when(known, F.col("readings"))).alias(f"readings_{days}d"), mean(known).alias(f"pm2_5_{days}d"),
        mean(today).alias("pm2_5_1d"), mean(tomorrow).alias("target_pm2_5")).where(
        f"readings_{days}d > 0 AND target_pm2_5 IS NOT NULL")
