"""Versions of the mart against a full recomputation for each midnight. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from skyledger.operators import mart_history
from skyledger.plans import reports, reports_sql
from skyledger.schemas import DATA_FIELDS, MART_HISTORY_SCHEMA, RAW_SCHEMA
from skyledger.sources.tables import AppendTable

from helpers import assert_same_rows, duck, norm, rows_of


def made_up_history(spark, n: int = 400):
    """Few keys, ids in random order of storage, and places that change within a key."""
    draw = random.Random(8)
    ids, rows = draw.sample(range(10_000), n), []
    for i in ids:
        values = {"location_name": draw.choice(["Delhi", "Pune", None]), "location_country": draw.choice(["India", "Nepal", None]),
                  "observation_timestamp": draw.choice([None, *(dt.datetime(2025, 1, d, 9) for d in range(1, 9))])}
        for f in DATA_FIELDS:
            if f.dtype in ("double", "int") and draw.random() < 0.9:
                values[f.raw] = draw.randint(-50, 50) if f.dtype == "int" else draw.randint(1, 9999) / 1000
        stored = dt.datetime(2025, 2, 1) + dt.timedelta(hours=6 * draw.randint(0, 60))
        rows.append((i, *(values.get(f.raw) for f in DATA_FIELDS), stored))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_every_version_equals_a_rebuild(spark, scratch_dir):
    raw = made_up_history(spark)
    raw.coalesce(1).write.parquet(f"{scratch_dir}/observations_raw.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW observations_raw AS FROM read_parquet('{scratch_dir}/observations_raw.parquet/*.parquet')")
    want = [tuple(norm(v) for v in row) for row in con.sql(reports_sql.MART_HISTORY_SQL).fetchall()]
    got = mart_history.location_summary_history(raw)
    assert got.schema.names == MART_HISTORY_SCHEMA.names
    assert_same_rows(rows_of(got), want)


def test_given_history(spark, sf0001):
    want = [tuple(norm(v) for v in row) for row in duck(sf0001).sql(reports_sql.MART_HISTORY_SQL).fetchall()]
    assert_same_rows(rows_of(mart_history.location_summary_history(reports.raw_history(spark, sf0001))), want)


def test_stored_versions_never_change(spark, scratch_dir):
    raw = made_up_history(spark)
    history = AppendTable(f"{scratch_dir}/history", MART_HISTORY_SCHEMA)
    early = raw.where("created_at < timestamp_ntz'2025-02-08 00:00:00'")
    first = mart_history.publish_history(early, history)
    before = rows_of(history.read(spark))
    assert first == len(before) and mart_history.publish_history(early, history) == 0
    added = mart_history.publish_history(raw, history)
    after = rows_of(history.read(spark))
    assert added > 0 and len(after) == first + added and set(before) <= set(after)
    assert_same_rows(after, rows_of(mart_history.location_summary_history(raw)))
    assert mart_history.publish_history(raw.limit(0), history) == 0


def test_survivors_are_found_once_and_versions_join_nothing(spark, sf0001):
    plan = mart_history.location_summary_history(reports.raw_history(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("WindowGroupLimit") == 1
    assert "Join" not in plan


def test_rows_without_a_storage_time_count_in_every_version(spark):
    def row(i, minute, stored):
        values = {"location_name": "Pune", "observation_timestamp": dt.datetime(2025, 1, 1, 9, minute), "current_temperature_celsius": float(i)}
        return (i, *(values.get(f.raw) for f in DATA_FIELDS), stored)
    raw = spark.createDataFrame([row(1, 1, None), row(4, 2, dt.datetime(2025, 2, 1, 5)), row(2, 2, dt.datetime(2025, 2, 3, 5))], RAW_SCHEMA)
    got = mart_history.location_summary_history(raw).select("published_at", "avg_temperature_c", "record_count").collect()
    assert sorted((r[0].day, float(r[1]), r[2]) for r in got) == [(2, 2.5, 2), (3, 2.5, 2), (4, 1.5, 2)]
