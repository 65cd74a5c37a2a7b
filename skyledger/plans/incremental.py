"""Incremental maintenance of staging and the mart: merge new raw rows instead of rebuilding.

Both tables are kept by observation day, since newly stored rows touch few days. A merge
reads and rewrites only the days of the new rows; all other files stay. Readers see a
merge as a whole or not at all (see ``DayTable``).

Staging keeps the raw id of each stored row (``_source_id``), so that a newly stored row
with a lower id can replace it, as a full rebuild would. The mart keeps, for each day,
the sums and counts of every place, and adds them up when it is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.parsing import ingest_date
from skyledger.operators import dedup, summary
from skyledger.schemas import MEAN_MEASURES, PLACE_KEY, RAW_SCHEMA, STAGING_SCHEMA
from skyledger.sources.tables import DayTable, day_name

_STORED_SCHEMA = T.StructType([*STAGING_SCHEMA, T.StructField("_source_id", T.LongType())])
_TOTALS_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in PLACE_KEY], T.StructField("day", T.DateType()),
    *[T.StructField(f"sum_{m}", T.DecimalType(38, 12)) for m in MEAN_MEASURES],
    *[T.StructField(f"count_{m}", T.LongType()) for m in MEAN_MEASURES],
    T.StructField("last_observed_at", T.TimestampNTZType()), T.StructField("record_count", T.LongType())])


def _stored(raw: DataFrame) -> DataFrame:
    """The staged form of raw rows, with their id."""
    return dedup.rename_measures(raw.select(*RAW_SCHEMA.names)).withColumn(
        "created_at", ingest_date(F.col("created_at"))).withColumnRenamed("id", "_source_id")


@dataclass(frozen=True)
class MaintainedStaging:
    """The staging table with the raw id of each row, one folder per observation day."""

    path: str

    @property
    def table(self) -> DayTable:
        return DayTable(self.path, _STORED_SCHEMA)

    def build(self, raw: DataFrame) -> None:
        self.table.replace_days(_stored(dedup.keep_lowest_id(raw)), F.col("observation_timestamp"))

    def read(self, spark: SparkSession, days: list[str] | None = None) -> DataFrame:
        """The staging rows as a full rebuild would publish them."""
        return self.table.read(spark, days).select(*STAGING_SCHEMA.names)

    def merge(self, spark: SparkSession, new_raw: DataFrame) -> list[str]:
        """Merges newly stored raw rows; returns the days rewritten."""
        day = day_name(F.col("observation_timestamp"))
        days = [row[0] for row in new_raw.select(day).distinct().collect()]
        if days:
            both = self.table.read(spark, days).unionByName(_stored(new_raw)).withColumnRenamed("_source_id", "id")
            merged = dedup.keep_lowest_id(both).withColumnRenamed("id", "_source_id")
            self.table.replace_days(merged, F.col("observation_timestamp"), days)
        return days


@dataclass(frozen=True)
class MaintainedMart:
    """Per-place totals of each observation day, from which the mart is read."""

    path: str

    @property
    def table(self) -> DayTable:
        return DayTable(self.path, _TOTALS_SCHEMA)

    def build(self, staged: DataFrame) -> None:
        self._replace(staged, None)

    def merge(self, spark: SparkSession, staging: MaintainedStaging, days: list[str]) -> None:
        """Brings the totals of the given days in line with staging."""
        if days:
            self._replace(staging.read(spark, days), days)

    def _replace(self, staged: DataFrame, days: list[str] | None) -> None:
        rows = summary.correct_default(staged).withColumn("day", F.to_date("observation_timestamp"))
        self.table.replace_days(summary.place_totals(rows, "day"), F.col("day"), days)

    def read(self, spark: SparkSession) -> DataFrame:
        return summary.merge_totals(self.table.read(spark))
