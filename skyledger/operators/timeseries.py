"""Per-place time series over staged readings.

A place's readings can be a large share of the data, so no window here is
partitioned by the place alone.  Two facts keep every group bounded:

* within one place (name fixed) staged times are distinct and cut to the
  minute, so a (place, day) holds at most 1,440 readings;
* a per-place table with one row per *day* grows with the calendar, not with
  the number of readings.

Work inside a day runs in (place, day) windows; work across days runs on
per-day summaries.  Gaps, runs and fills are then stitched at day boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import PLACE_KEY

_TS = "observation_timestamp"


def _timed(staged: DataFrame) -> DataFrame:
    return staged.where(F.col(_TS).isNotNull())


def _seconds(col: str = _TS) -> F.Column:
    """Seconds since 1970 (with microseconds) of a wall-clock TIMESTAMP_NTZ column,
    independent of any zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(col)) / F.lit(1_000_000.0)


def observation_gaps(staged: DataFrame, min_hours: float = 36.0) -> DataFrame:
    """Consecutive readings of a place more than ``min_hours`` apart.

    Consecutive pairs inside a day come from a (place, day) window; pairs that
    cross midnight join the last reading of one observed day to the first of
    the next, from a per-place table with one row per day.
    """
    rows = _timed(staged).withColumn("_day", F.to_date(_TS))
    within_day = Window.partitionBy(*PLACE_KEY, "_day").orderBy(_TS)
    inner = rows.select(*PLACE_KEY, F.lag(_TS).over(within_day).alias("gap_start"),
                        F.col(_TS).alias("gap_end"))
    days = rows.groupBy(*PLACE_KEY, "_day").agg(F.min(_TS).alias("_first"),
                                                F.max(_TS).alias("_last"))
    across = days.select(*PLACE_KEY,
                         F.lag("_last").over(Window.partitionBy(*PLACE_KEY).orderBy("_day"))
                         .alias("gap_start"), F.col("_first").alias("gap_end"))
    pairs = inner.unionByName(across) if min_hours < 24 else across
    hours = (_seconds("gap_end") - _seconds("gap_start")) / 3600.0
    return (pairs.where(F.col("gap_start").isNotNull())
            .withColumn("gap_hours", hours.cast("double"))
            .where(F.col("gap_hours") > F.lit(min_hours)))


def missed_days(staged: DataFrame) -> DataFrame:
    """Calendar days without a reading between a place's first and last reading."""
    days = _timed(staged).select(*PLACE_KEY, F.to_date(_TS).alias("_day")).distinct()
    w = Window.partitionBy(*PLACE_KEY).orderBy("_day")
    steps = days.select(*PLACE_KEY, F.lag("_day").over(w).alias("_prev"), "_day")
    holes = steps.where(F.datediff("_day", "_prev") > 1)
    missing = F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("_day", 1)))
    return holes.select(*PLACE_KEY, missing.alias("missing_date"))


def rolling_temperature(staged: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean temperature per place and its trailing ``days``-day mean and count."""
    rows = _timed(staged).where(F.col("temperature_c").isNotNull())
    daily = rows.groupBy(*PLACE_KEY, F.to_date(_TS).alias("obs_date")).agg(
        F.sum("temperature_c").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*PLACE_KEY).orderBy(F.unix_date("obs_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        *PLACE_KEY, "obs_date",
        (F.col("_sum") / F.col("_n")).alias("day_mean"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("mean_7d"),
        F.sum("_n").over(w).alias("readings_7d"))


def fill_missing_pm25(staged: DataFrame, max_hours: int = 24) -> DataFrame:
    """PM2.5 per reading, a missing value taken from the place's latest earlier
    reading within ``max_hours`` hours.

    Each (place, day) group also receives the previous day's non-NULL readings
    as context rows, which is enough for any look-back of at most 24 hours.
    """
    if max_hours > 24:
        raise ValueError("look-back is limited to 24 hours")
    rows = _timed(staged).select(*PLACE_KEY, _TS, "air_quality_pm2_5")
    own = rows.select("*", F.to_date(_TS).alias("_day"), F.lit(False).alias("_ctx"))
    ctx = rows.where(F.col("air_quality_pm2_5").isNotNull()).select(
        "*", F.date_add(F.to_date(_TS), 1).alias("_day"), F.lit(True).alias("_ctx"))
    both = own.unionByName(ctx).withColumn("_sec", _seconds())
    w = (Window.partitionBy(*PLACE_KEY, "_day").orderBy("_sec")
         .rangeBetween(-max_hours * 3600, 0))
    prior = F.last("air_quality_pm2_5", ignorenulls=True).over(w)
    filled = both.select("*", prior.alias("_prior")).where(~F.col("_ctx"))
    has = F.col("air_quality_pm2_5").isNotNull()
    return filled.select(
        *PLACE_KEY, _TS,
        F.when(has, F.col("air_quality_pm2_5")).otherwise(F.col("_prior")).alias("pm2_5"),
        (~has & F.col("_prior").isNotNull()).alias("filled"))


def pollution_episodes(staged: DataFrame, min_index: int = 4) -> DataFrame:
    """Maximal runs of consecutive readings with US EPA index >= ``min_index``.

    Runs are found inside each (place, day); runs touching a day's edge are then
    chained across consecutive observed days on a per-place table that holds at
    most two runs per day.
    """
    rows = _timed(staged).select(*PLACE_KEY, _TS, "air_quality_us_epa_index",
                                 "air_quality_pm2_5", F.to_date(_TS).alias("_day"))
    bad = F.coalesce(F.col("air_quality_us_epa_index") >= min_index, F.lit(False))
    wd = Window.partitionBy(*PLACE_KEY, "_day").orderBy(_TS)
    flagged = rows.withColumn("_bad", bad).withColumns({
        "_prev_bad": F.coalesce(F.lag("_bad").over(wd), F.lit(False)),
        "_is_first": F.row_number().over(wd) == 1,
        "_is_last": F.lead(_TS).over(wd).isNull(),
    })
    starts = (F.col("_bad") & ~F.col("_prev_bad")).cast("int")
    runs_in_day = flagged.withColumn(
        "_run", F.sum(starts).over(wd.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs_in_day.where(F.col("_bad")).groupBy(*PLACE_KEY, "_day", "_run").agg(
        F.min(_TS).alias("start_ts"), F.max(_TS).alias("end_ts"),
        F.count(F.lit(1)).alias("readings"), F.max("air_quality_pm2_5").alias("max_pm2_5"),
        F.max(F.col("_is_first").cast("int")).alias("_at_start"),
        F.max(F.col("_is_last").cast("int")).alias("_at_end"))

    # Per place and observed day: does the day end on a bad reading?
    day_edges = flagged.where(F.col("_is_last")).select(*PLACE_KEY, "_day",
                                                        F.col("_bad").alias("_ends_bad"))
    wp = Window.partitionBy(*PLACE_KEY).orderBy("_day")
    prev_day = day_edges.select(*PLACE_KEY, "_day",
                                F.lag("_ends_bad").over(wp).alias("_prev_day_ends_bad"))

    edge = runs.where((F.col("_at_start") == 1) | (F.col("_at_end") == 1))
    inner = runs.where((F.col("_at_start") == 0) & (F.col("_at_end") == 0))
    edge = edge.join(prev_day, [*[edge[c].eqNullSafe(prev_day[c]) for c in PLACE_KEY],
                                edge["_day"] == prev_day["_day"]], "left") \
        .select(*[edge[c] for c in edge.columns], prev_day["_prev_day_ends_bad"])
    continues = (F.col("_at_start") == 1) & F.coalesce(F.col("_prev_day_ends_bad"), F.lit(False))
    we = Window.partitionBy(*PLACE_KEY).orderBy("start_ts")
    chained = edge.withColumn(
        "_chain", F.sum((~continues).cast("int")).over(we.rowsBetween(Window.unboundedPreceding, 0)))
    merged = chained.groupBy(*PLACE_KEY, "_chain").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"), F.max("max_pm2_5").alias("max_pm2_5"))
    cols = [*PLACE_KEY, "start_ts", "end_ts", "readings", "max_pm2_5"]
    return inner.select(*cols).unionByName(merged.select(*cols))


def late_arrivals(raw: DataFrame, min_hours: float = 48.0) -> DataFrame:
    """Raw rows stored more than ``min_hours`` after their observation time (wall clock)."""
    delay = (_seconds("created_at") - _seconds()) / 3600.0
    return (raw.where(F.col(_TS).isNotNull())
            .select("id", "location_name", _TS, "created_at", delay.cast("double").alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(min_hours)))
