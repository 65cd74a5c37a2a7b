"""Per-place time series on small made-up readings, including day boundaries."""

from __future__ import annotations

import datetime as dt

from skyledger.operators import timeseries

SCHEMA = ("location_name string, location_country string, location_region string, "
          "observation_timestamp timestamp_ntz, air_quality_us_epa_index int, "
          "air_quality_pm2_5 double, temperature_c double")


def ts(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def readings(spark, rows):
    return spark.createDataFrame(
        [("P", "C", None, t, idx, pm, 10.0) for t, idx, pm in rows], SCHEMA)


def test_episode_runs_across_midnight_and_days(spark):
    rows = [(ts(1, 20), 2, 1.0), (ts(1, 22), 4, 50.0), (ts(1, 23, 59), 5, 80.0),
            (ts(2, 0, 1), 4, 60.0), (ts(2, 12), 6, 90.0), (ts(2, 23), 4, None),
            (ts(4, 1), 4, 10.0), (ts(4, 2), 3, 5.0), (ts(4, 3), 4, 7.0), (ts(4, 4), None, 1.0),
            (ts(4, 5), 5, None)]
    got = sorted((r["start_ts"], r["end_ts"], r["readings"], r["max_pm2_5"])
                 for r in timeseries.pollution_episodes(readings(spark, rows)).collect())
    assert got == [(ts(1, 22), ts(4, 1), 6, 90.0), (ts(4, 3), ts(4, 3), 1, 7.0),
                   (ts(4, 5), ts(4, 5), 1, None)]


def test_fill_looks_back_24_hours_across_days(spark):
    rows = [(ts(1, 10), 1, 5.0), (ts(2, 9, 59), 1, None), (ts(2, 10, 1), 1, None),
            (ts(2, 11), 1, 7.0), (ts(3, 10, 59), 1, None)]
    got = sorted((r["observation_timestamp"], r["pm2_5"], r["filled"])
                 for r in timeseries.fill_missing_pm25(readings(spark, rows)).collect())
    assert got == [(ts(1, 10), 5.0, False), (ts(2, 9, 59), 5.0, True),
                   (ts(2, 10, 1), None, False), (ts(2, 11), 7.0, False),
                   (ts(3, 10, 59), 7.0, True)]


def test_gaps_and_missing_days(spark):
    rows = [(ts(1, 10), 1, 1.0), (ts(2, 23), 1, 1.0), (ts(5, 0), 1, 1.0)]
    df = readings(spark, rows)
    gaps = sorted((r["gap_start"], r["gap_end"], r["gap_hours"])
                  for r in timeseries.observation_gaps(df).collect())
    assert gaps == [(ts(1, 10), ts(2, 23), 37.0), (ts(2, 23), ts(5, 0), 49.0)]
    missing = sorted(r["missing_date"] for r in timeseries.missed_days(df).collect())
    assert missing == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]


def test_short_gaps_inside_and_across_days(spark):
    rows = [(ts(1, 10), 1, 1.0), (ts(1, 13), 1, 1.0), (ts(1, 23), 1, 1.0), (ts(2, 2), 1, 1.0)]
    gaps = sorted((r["gap_start"], r["gap_end"], r["gap_hours"])
                  for r in timeseries.observation_gaps(readings(spark, rows), 2.5).collect())
    assert gaps == [(ts(1, 10), ts(1, 13), 3.0), (ts(1, 13), ts(1, 23), 10.0),
                    (ts(1, 23), ts(2, 2), 3.0)]
