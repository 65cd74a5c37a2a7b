"""Hand-worked raw -> staging -> mart case, and the empty table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from skyledger.operators import dedup, summary
from skyledger.schemas import MART_SCHEMA, RAW_SCHEMA, READINGS_SCHEMA, STAGING_SCHEMA

STORED = dt.datetime(2025, 1, 17, 23, 59, 59)


def _raw(spark, rows):
    full = []
    for r in rows:
        rid, name, country, region, ts, temp, hum = r
        values = {c: None for c in RAW_SCHEMA.names}
        values.update(id=rid, location_name=name, location_country=country,
                      location_region=region, observation_timestamp=ts,
                      current_temperature_celsius=temp, humidity_percentage=hum,
                      created_at=STORED)
        full.append(tuple(values[c] for c in RAW_SCHEMA.names))
    return spark.createDataFrame(full, RAW_SCHEMA)


def t(day, hour, minute):
    return dt.datetime(2025, 1, day, hour, minute)


GOLDEN = [
    (1, "Delhi", "India", "Delhi", t(15, 10, 0), 20.0, 40),
    (2, "Delhi", "India", "Delhi", t(15, 10, 0), 99.0, 99),
    (3, "Delhi", "India", "Delhi", t(16, 10, 0), 21.0, None),
    (4, "Delhi", "Canada", "Ontario", t(15, 10, 0), -9.0, 80),
    (5, "Delhi", "Canada", "Ontario", t(15, 0, 30), -5.0, 70),
    (6, "Delhi", "USA", "New York", t(16, 0, 30), -2.0, 75),
    (7, "Delhi", None, "Ontario", t(17, 0, 30), 1.005, 50),
    (8, "delhi", "Canada", "Ontario", t(15, 10, 0), -1.005, 10),
    (9, None, None, None, None, None, None),
    (10, None, None, None, None, None, None),
]


def test_staging_keeps_lowest_id_per_name_and_minute(spark):
    staged = dedup.staged_with_id(_raw(spark, GOLDEN))
    assert sorted(r["id"] for r in staged.select("id").collect()) == [1, 3, 5, 6, 7, 8, 9]
    assert {r["created_at"] for r in staged.collect()} == {dt.date(2025, 1, 17)}


def test_mart_golden_values(spark):
    mart = summary.location_summary(dedup.stage(_raw(spark, GOLDEN)))
    got = {(r["location_name"], r["location_country"], r["location_region"]):
           (r["avg_temperature_c"], r["avg_humidity_pct"], r["last_observed_at"], r["record_count"])
           for r in mart.collect()}
    assert got == {
        ("Delhi", "India", "Delhi"): (Decimal("20.50"), Decimal("40.00"), t(16, 10, 0), 2),
        ("Delhi", "India", "New Delhi"): (Decimal("-3.50"), Decimal("72.50"), t(16, 0, 30), 2),
        ("Delhi", None, "Ontario"): (Decimal("1.01"), Decimal("50.00"), t(17, 0, 30), 1),
        ("delhi", "Canada", "Ontario"): (Decimal("-1.01"), Decimal("10.00"), t(15, 10, 0), 1),
        (None, None, None): (None, None, None, 1),
    }
    other = [c for c in mart.columns if c.startswith("avg_")
             and c not in ("avg_temperature_c", "avg_humidity_pct")]
    assert mart.where(F.coalesce(*[F.col(c) for c in other]).isNotNull()).count() == 0


def test_readings_keep_every_row(spark):
    readings = dedup.readings(_raw(spark, GOLDEN))
    assert readings.count() == 10
    assert [(f.name, f.dataType) for f in readings.schema] == \
        [(f.name, f.dataType) for f in READINGS_SCHEMA]


def test_empty_raw_gives_empty_tables_with_schemas(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    staged = dedup.stage(empty)
    mart = summary.location_summary(staged)
    assert staged.count() == 0 and mart.count() == 0
    assert [(f.name, f.dataType) for f in staged.schema] == \
        [(f.name, f.dataType) for f in STAGING_SCHEMA]
    assert [(f.name, f.dataType) for f in mart.schema] == [(f.name, f.dataType) for f in MART_SCHEMA]


def test_rounding_follows_decimal_text_of_mean(spark):
    from skyledger.functions.aggregates import round_mean
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(round_mean(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), None]


def test_pm25_ranks_equal_a_brute_force_dense_rank(spark):
    # made-up mart rows: ties within a country, a NULL country and a NULL mean
    rows = [("a", "X", "r", Decimal("40.10")), ("b", "X", "r", Decimal("12.00")),
            ("c", "X", None, Decimal("40.10")), ("d", "X", "r", Decimal("3.50")),
            ("e", "Y", "s", Decimal("12.00")), ("f", None, "t", Decimal("99.00")),
            ("g", "Y", "s", None), ("h", "Y", "u", Decimal("7.25"))]
    mart = spark.createDataFrame(
        rows, "location_name string, location_country string, location_region string, "
              "avg_air_quality_pm2_5 decimal(38,2)")
    want = set()
    for name, country, region, value in rows:
        if country is None or value is None:
            continue
        higher = {v for _, c, _, v in rows if c == country and v is not None and v > value}
        want.add((name, country, region, value, len(higher) + 1))
    got = {tuple(r) for r in summary.rank_locations_by_pm25(mart).collect()}
    assert got == want
