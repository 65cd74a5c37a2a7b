"""Every daily version of the per-location mart, computed in one pass over the raw history.

A raw row survives deduplication from the refresh after it was stored until the first
refresh that also sees a row of the same key with a lower id. A place's version on a day
is therefore the running total of what its survivors add and what replaced rows take
away. Totals are decimals, so adding and taking away leaves no rounding behind.

Nothing is computed day by day: a key sends at most one row a day to its window, and a
place one row of totals a day, however many rows they hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.aggregates import round_mean
from skyledger.operators import dedup, summary
from skyledger.schemas import DEDUP_KEY, MEAN_MEASURES, PLACE_KEY, RAW_SCHEMA
from skyledger.sources.tables import AppendTable

_DAY = "interval 1 day"


def refresh_after(stored_at: str) -> F.Column:
    """The first midnight later than a storage time."""
    return (F.date_trunc("day", F.col(stored_at)) + F.expr(_DAY)).cast("timestamp_ntz")


def survivors(raw: DataFrame) -> DataFrame:
    """Rows that some refresh keeps, under staging names, with the refreshes that do:
    from ``valid_from`` until before ``valid_to`` (NULL: still kept)."""
    stored = raw.select(*RAW_SCHEMA.names).withColumn("valid_from", refresh_after("created_at"))
    of_day = dedup.keep_lowest_id(stored, (*DEDUP_KEY, "valid_from"))
    lower_ids = Window.partitionBy(*DEDUP_KEY).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    kept = of_day.withColumn("valid_to", F.min("valid_from").over(lower_ids))
    return dedup.rename_measures(kept.where("valid_to IS NULL OR valid_to > valid_from"))


def location_summary_history(raw: DataFrame) -> DataFrame:
    """``published_at`` and the mart as a refresh at that midnight publishes it, for every
    midnight from the one after the first stored row to the one after the last."""
    rows = summary.correct_default(survivors(raw))
    measures = [F.col(m).try_cast(summary.EXACT_SUM).alias(m) for m in MEAN_MEASURES]
    # A row that a later refresh replaces has a line for each refresh that keeps it, and one for the refresh that
    # takes it away: its time counts only while it is kept.
    lines = rows.select(*PLACE_KEY, "valid_from", "valid_to", "observation_timestamp", *measures,
                        F.explode_outer(F.sequence("valid_from", F.coalesce("valid_to", "valid_from"), F.expr(_DAY))).alias("at"))
    lines = lines.withColumns({
        "sign": F.when(F.col("at").eqNullSafe(F.col("valid_from")), 1).when(F.col("at") == F.col("valid_to"), -1).otherwise(0),
        "latest": F.when(F.col("valid_to").isNull(), F.col("observation_timestamp")),
        "replaced_latest": F.when(F.col("at") < F.col("valid_to"), F.col("observation_timestamp"))})
    totals = [F.sum(F.col("sign") * F.col(m)).cast(summary.EXACT_SUM).alias(f"sum_{m}") for m in MEAN_MEASURES]
    counts = [F.sum(F.when(F.col(m).isNotNull(), F.col("sign"))).alias(f"count_{m}") for m in MEAN_MEASURES]
    changes = lines.groupBy(*PLACE_KEY, "at").agg(*totals, *counts, F.sum("sign").alias("record_count"),
                                                  F.max("latest").alias("latest"), F.max("replaced_latest").alias("replaced_latest"))

    in_order = Window.partitionBy(*PLACE_KEY).orderBy("at")
    running = [F.sum(c).over(in_order).alias(c) for c in changes.columns if c.startswith(("sum_", "count_")) or c == "record_count"]
    last = raw.agg(F.max(refresh_after("created_at"))).scalar()
    states = changes.select(*PLACE_KEY, "at", "replaced_latest", *running, F.max("latest").over(in_order).alias("latest"),
                            (F.lead("at").over(in_order) - F.expr(_DAY)).alias("until")).where("record_count > 0")
    # The means hold until the next change of the place, so they are made before the days between are filled in.
    means = [round_mean(F.col(f"sum_{m}").cast("double") / F.nullif(F.col(f"count_{m}"), F.lit(0))).alias(f"avg_{m}") for m in MEAN_MEASURES]
    marts = states.select("at", "until", *PLACE_KEY, *means, F.greatest("latest", "replaced_latest").alias("last_observed_at"), "record_count")
    versions = marts.withColumn("published_at", F.explode(F.sequence("at", F.coalesce("until", last), F.expr(_DAY))))
    return versions.select("published_at", *[c for c in marts.columns if c not in ("at", "until")])


def publish_history(raw: DataFrame, history: AppendTable) -> int:
    """Adds the versions that ``history`` lacks, in one batch; returns the rows added.

    Stored versions never change: a run adds only midnights after the last one stored,
    and publishing the same midnight again adds nothing.
    """
    spark = raw.sparkSession
    history.ensure(spark)
    stored: dt.datetime | None = history.read(spark).agg(F.max("published_at")).first()[0]
    newest: dt.datetime | None = raw.agg(F.max(refresh_after("created_at"))).first()[0]
    if newest is None or (stored is not None and stored >= newest):
        return 0
    versions = location_summary_history(raw)
    if stored is not None:
        versions = versions.where(F.col("published_at") > F.lit(stored).cast("timestamp_ntz"))
    return history.write_batch(versions, f"until-{newest:%Y-%m-%d}")
