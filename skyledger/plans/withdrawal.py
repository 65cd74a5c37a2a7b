"""Taking a faulty ingest period back out of the raw history, staging and the mart.

The raw history is kept by month of storage, so a withdrawal rewrites only the months it
touches; staging and mart are published anew, as by every refresh. The rows leave the raw
history last: a run that broke off is simply started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import dedup, summary
from skyledger.schemas import DEDUP_KEY, PLACE_KEY, RAW_SCHEMA
from skyledger.sources.tables import DayTable, publish_table, read_published


def _month() -> F.Column:
    return F.trunc("created_at", "month")


def changed_survivors(raw: DataFrame, leaves: F.Column) -> DataFrame:
    """Rows that staging loses or gains when the rows with ``leaves`` go.

    Per key only the lowest leaving and the lowest staying id matter; staging changes
    where the leaving one is lower.
    """
    lowest = dedup.keep_lowest_id(raw.withColumn("_leaves", leaves), (*DEDUP_KEY, "_leaves"))
    first_leaves = F.first("_leaves").over(Window.partitionBy(*DEDUP_KEY).orderBy("id"))
    return lowest.withColumn("_changed", first_leaves).where("_changed").select(*RAW_SCHEMA.names)


@dataclass(frozen=True)
class WithdrawableHistory:
    """A raw history by month of storage, the rows taken out of it, and the tables made from it."""

    root: str

    @property
    def raw(self) -> DayTable:
        return DayTable(f"{self.root}/observations_raw", RAW_SCHEMA)

    @property
    def withdrawn(self) -> DayTable:
        return DayTable(f"{self.root}/observations_withdrawn", RAW_SCHEMA)

    def store(self, raw: DataFrame) -> None:
        self.raw.replace_days(raw, _month())

    def publish(self, raw: DataFrame) -> None:
        """Rebuilds ``observations_staged`` and ``location_summary``."""
        publish_table(dedup.stage(raw), self.root, "observations_staged")
        publish_table(summary.location_summary(read_published(raw.sparkSession, self.root, "observations_staged")),
                      self.root, "location_summary")

    def withdraw(self, spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Withdraws the rows stored from ``start`` until before ``end``.

        Returns the mart groups whose surviving rows changed, with their row count and mean
        temperature before and after; a group that the mart lacks counts 0 rows.
        """
        limits = [F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz") for at in (start, end)]
        leaves = (F.col("created_at") >= limits[0]) & (F.col("created_at") < limits[1])
        months = [m for m in self.raw.folders(spark) if f"{start:%Y-%m-01}" <= m <= f"{end:%Y-%m-%d}"]
        before, touched = self.raw.read(spark), self.raw.read(spark, months)

        aside = self.withdrawn.read(spark, months).unionByName(touched.where(leaves)).dropDuplicates(["id"])
        self.withdrawn.replace_days(aside, _month(), months)
        self.publish(before.where(~leaves))
        self.raw.replace_days(touched.where(~leaves), _month(), months)

        changed = summary.correct_default(changed_survivors(before, leaves)).select(*PLACE_KEY).distinct()
        with_before = _beside(changed, summary.location_summary(dedup.stage(before)), "before")
        return _beside(with_before, read_published(spark, self.root, "location_summary"), "after").select(
            *PLACE_KEY, "record_count_before", "record_count_after", "avg_temperature_c_before", "avg_temperature_c_after")


def _beside(groups: DataFrame, mart: DataFrame, when: str) -> DataFrame:
    """Adds a mart's row count and mean temperature to its groups."""
    figures = mart.select(*[F.col(c).alias(f"_{c}") for c in PLACE_KEY], F.col("record_count").alias("_rows"),
                          F.col("avg_temperature_c").alias(f"avg_temperature_c_{when}"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE_KEY]
    return (groups.join(figures, same, "left").withColumn(f"record_count_{when}", F.coalesce("_rows", F.lit(0)))
            .drop("_rows", *[f"_{c}" for c in PLACE_KEY]))
