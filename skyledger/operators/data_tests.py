"""Tests of table contents: which rows break which expectation.

A table is read once for all its tests. Only rows that break one are multiplied, once
for each test they break.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ColumnTest(NamedTuple):
    """An expectation of one column; ``broken`` is the SQL condition of rows that break it."""

    column: str
    name: str
    broken: str


def not_null(column: str) -> ColumnTest:
    return ColumnTest(column, "not_null", f"{column} IS NULL")


def in_range(column: str, low: float, high: float) -> ColumnTest:
    """Limits included. NULL passes; NaN is above every number and fails."""
    return ColumnTest(column, "in_range", f"{column} NOT BETWEEN {low} AND {high}")


STAGING_TESTS = (
    *map(not_null, ("location_name", "location_country", "observation_timestamp", "temperature_c")),
    in_range("latitude", -90, 90), in_range("longitude", -180, 180), in_range("humidity_pct", 0, 100),
    in_range("air_quality_us_epa_index", 1, 6), in_range("air_quality_gb_defra_index", 1, 10),
    ColumnTest("location_name", "known_place", "location_name IS NOT NULL AND listed_name IS NULL"))

MART_TESTS = tuple(map(not_null, ("location_name", "location_country", "last_observed_at")))


def with_listed_name(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds ``listed_name``: the row's name if some listed place has exactly that name, else NULL."""
    listed = locations.select(F.col("location_name").alias("listed_name")).distinct()
    return staged.join(listed, F.col("location_name") == F.col("listed_name"), "left")


def failing_rows(table: DataFrame, tests: tuple[ColumnTest, ...]) -> DataFrame:
    """Rows that break a test, in full, with the ``column_name`` and ``test`` they break."""
    broken = [F.when(F.expr(t.broken), F.struct(F.lit(t.column).alias("column_name"), F.lit(t.name).alias("test")))
              for t in tests]
    return (table.select("*", F.explode(F.array_compact(F.array(*broken))).alias("_broken"))
            .select(*table.columns, "_broken.*"))


def count_failures(failing: DataFrame, table_name: str, tests: tuple[ColumnTest, ...]) -> DataFrame:
    """One row per test, also of those that no row breaks."""
    all_tests = failing.sparkSession.createDataFrame([(table_name, t.column, t.name) for t in tests],
                                                     "table_name string, column_name string, test string")
    counts = failing.groupBy("column_name", "test").agg(F.count("*").alias("failures"))
    return (all_tests.join(counts, ["column_name", "test"], "left").na.fill(0, ["failures"])
            .select("table_name", "column_name", "test", "failures", (F.col("failures") == 0).alias("passed")))
