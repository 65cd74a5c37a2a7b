"""Streaming jobs over landing files equal their batch counterparts."""

from __future__ import annotations

import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.operators.summary import correct_default, location_summary, \
    pm25_daily_exceedance
from skyledger.plans import jobs, reports
from skyledger.schemas import DATA_COLUMNS, QUARANTINE_SCHEMA, RAW_SCHEMA
from skyledger.sources import payloads
from skyledger.sources.tables import AppendTable


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The small folder's deliveries written as landing files, a few days per file."""
    landing = str(tmp_path_factory.mktemp("landing"))
    rows = reports.api_responses(spark, sf0001).withColumn(
        "_slice", F.floor(F.datediff(F.to_date("landed_at"), F.lit("2025-01-01")) / 30))
    for s in sorted(r[0] for r in rows.select("_slice").distinct().collect()):
        rows.where(F.col("_slice") == s).drop("_slice").coalesce(1).write.parquet(
            f"{landing}/slice={int(s):04d}")
    return landing


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _first_deliveries(spark, sf0001):
    from pyspark.sql import Window
    flat = payloads.flatten_payloads(reports.api_responses(spark, sf0001),
                                     keep=("response_id", "landed_at"))
    w = Window.partitionBy("location_name", "observation_timestamp") \
        .orderBy("landed_at", "response_id")
    return flat.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select("response_id", *DATA_COLUMNS)


def test_quarantine_and_append_split_every_delivery(spark, sf0001, scratch_dir):
    raw = AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA)
    rejects = AppendTable(f"{scratch_dir}/q", QUARANTINE_SCHEMA)
    responses = reports.api_responses(spark, sf0001)
    result = jobs.ingest(spark, responses, raw, rejects, batch_key="one")
    assert result.appended + result.rejected == responses.count()


def _latest(spark, *readings):
    """Changed rows of the newest-reading table: (name, day of March)."""
    rows = spark.createDataFrame(readings, "location_name string, day int")
    time = F.make_timestamp_ntz(F.lit(2025), F.lit(3), "day", F.lit(0), F.lit(0), F.lit(0))
    return rows.select("location_name", F.lit("X").alias("location_country"), F.lit(None).cast("string").alias("location_region"),
                       F.struct(time.alias("observation_timestamp"), F.lit(0).alias("landed_at"), F.lit(1).alias("response_id"),
                                F.lit(1.0).alias("current_temperature_celsius"), F.lit(2.0).alias("air_quality_pm2_5")).alias("_latest"))
