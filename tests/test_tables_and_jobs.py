"""Writing jobs: atomic publishing, idempotent batches, all-or-nothing ingest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from skyledger.plans import jobs, reports
from skyledger.plans.incremental import MaintainedMart, MaintainedStaging
from skyledger.schemas import API_RESPONSES_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, \
    RUN_LOG_SCHEMA
from skyledger.sources.tables import AppendTable, expire_versions, publish_if_missing, publish_table, \
    read_published


def test_failed_rebuild_leaves_previous_table_readable(spark, scratch_dir):
    good = spark.range(5).withColumnRenamed("id", "x")
    publish_table(good, scratch_dir, "t")
    failing = spark.range(5).select(
        F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("boom"))).alias("x"))
    with pytest.raises(Exception):
        publish_table(failing, scratch_dir, "t")
    assert sorted(r["x"] for r in read_published(spark, scratch_dir, "t").collect()) == \
        [0, 1, 2, 3, 4]
    publish_table(spark.range(2).withColumnRenamed("id", "x"), scratch_dir, "t")
    assert read_published(spark, scratch_dir, "t").count() == 2


def test_snapshot_is_created_once_and_replaced_only_on_refresh(spark, scratch_dir):
    first = publish_if_missing(spark.range(3), scratch_dir, "r")
    assert publish_if_missing(spark.range(7), scratch_dir, "r") == first
    assert read_published(spark, scratch_dir, "r").count() == 3
    publish_if_missing(spark.range(7), scratch_dir, "r", refresh=True)
    assert read_published(spark, scratch_dir, "r").count() == 7


def test_outdated_versions_go_and_the_current_one_stays(spark, scratch_dir):
    versions = [publish_table(spark.range(n), scratch_dir, "t").version for n in (1, 2, 3)]
    assert expire_versions(spark, scratch_dir, "t", keep=5) == []
    assert expire_versions(spark, scratch_dir, "t", keep=2) == versions[:1]
    assert expire_versions(spark, scratch_dir, "t", keep=1) == versions[1:2]
    assert expire_versions(spark, scratch_dir, "t", keep=1) == []
    assert os.listdir(f"{scratch_dir}/t/data") == [f"v={versions[2]}"]
    assert read_published(spark, scratch_dir, "t").count() == 3
    with pytest.raises(ValueError):
        expire_versions(spark, scratch_dir, "t", keep=0)


def test_versions_of_other_runs_are_not_deleted(spark, scratch_dir, monkeypatch):
    for n in (1, 2):
        publish_table(spark.range(n), scratch_dir, "t")
    monkeypatch.setattr("skyledger.sources.tables._published_here", set())
    assert expire_versions(spark, scratch_dir, "t") == []
    assert len(os.listdir(f"{scratch_dir}/t/data")) == 2


def test_ids_are_dense_over_empty_partitions(spark):
    rows = spark.range(0, 100, 1, 10).where("id < 15 or id >= 70").withColumnRenamed("id", "x")
    got = sorted((r["id"], r["x"]) for r in jobs.assign_ids(rows, 7).collect())
    assert got == list(enumerate([*range(15), *range(70, 100)], 7))


def test_rewriting_a_batch_replaces_it(spark, scratch_dir):
    table = AppendTable(f"{scratch_dir}/a", RAW_SCHEMA)
    raw = spark.createDataFrame([(1,) + (None,) * 24], RAW_SCHEMA)
    table.write_batch(raw, "b1")
    table.write_batch(raw, "b1")
    table.write_batch(raw.withColumn("id", F.lit(2).cast("long")), "b2")
    assert sorted(r["id"] for r in table.read(spark).collect()) == [1, 2]


def _responses(spark, bodies):
    at = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "q", 200, at, at, b) for i, b in enumerate(bodies)],
                                 API_RESPONSES_SCHEMA)


def test_ingest_appends_good_rows_with_new_ids_and_rejects_the_rest(spark, sf001, scratch_dir):
    # made-up bodies: one loadable, one cut off, one error body
    body = json.dumps({"location": {"name": "A", "localtime": "2025-1-2 3:04"},
                       "current": {"temperature": "1.5"}})
    responses = _responses(spark, [body, body[:-3], json.dumps({"error": {"code": 1}}), body])
    raw = AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA, (f"{sf001}/observations_raw.parquet",))
    rejects = AppendTable(f"{scratch_dir}/rejects", QUARANTINE_SCHEMA)
    before = reports.raw_history(spark, sf001).agg(F.max("id")).first()[0]
    result = jobs.ingest(spark, responses, raw, rejects, batch_key="k1")
    rows = result.appended_rows.collect()
    assert result.appended == 3 and len(rows) == 3 and result.rejected == 1
    assert len({r["id"] for r in rows}) == 3 and min(r["id"] for r in rows) > before
    assert raw.read(spark).count() == reports.raw_history(spark, sf001).count() + 3
    # a replay of the same batch replaces it instead of adding rows
    jobs.ingest(spark, responses, raw, rejects, batch_key="k1")
    assert raw.read(spark).count() == reports.raw_history(spark, sf001).count() + 3


def test_refresh_all_reports_each_step(spark, sf0001, scratch_dir):
    raw = AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA, (f"{sf0001}/observations_raw.parquet",))
    report = jobs.refresh_all(spark, reports.api_responses(spark, sf0001), raw,
                              f"{scratch_dir}/tables")
    got = {r["step"]: (r["status"], r["rows"]) for r in report.collect()}
    staged = read_published(spark, f"{scratch_dir}/tables", "observations_staged")
    mart = read_published(spark, f"{scratch_dir}/tables", "location_summary")
    assert got["ingest"][0] == "ok" and got["ingest"][1] == \
        reports.flatten_payloads(spark, sf0001).count()
    assert got["staging"] == ("ok", staged.count())
    assert got["mart"] == ("ok", mart.count())
    assert mart.agg(F.sum("record_count")).first()[0] == staged.count()


def test_run_log_keeps_every_run(spark, sf0001, scratch_dir):
    raw = AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA, (f"{sf0001}/observations_raw.parquet",))
    log = AppendTable(f"{scratch_dir}/run_log", RUN_LOG_SCHEMA)
    responses = reports.api_responses(spark, sf0001)
    for _ in range(2):
        jobs.refresh_and_log(spark, responses, raw, f"{scratch_dir}/tables", log)
    rows = log.read(spark).orderBy("run_id", "step").collect()
    assert len(rows) == 6 and len({r["run_id"] for r in rows}) == 2
    assert all(r["status"] == "ok" and r["seconds"] >= 0 for r in rows)
    # the second run appends the same deliveries again; staging still keeps one per key
    by_run = [{r["step"]: r["rows"] for r in rows if r["run_id"] == run}
              for run in sorted({r["run_id"] for r in rows})]
    assert by_run[0]["ingest"] == by_run[1]["ingest"]
    assert by_run[0]["staging"] == by_run[1]["staging"]
    assert rows[0]["started_at"] <= rows[-1]["started_at"]


def test_failed_step_skips_the_rest(spark, scratch_dir):
    broken = AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA, (f"{scratch_dir}/missing.parquet",))
    report = jobs.refresh_all(spark, _responses(spark, ["{}"]), broken, f"{scratch_dir}/t")
    assert [(r["step"], r["status"]) for r in report.collect()] == \
        [("ingest", "failed"), ("staging", "skipped"), ("mart", "skipped")]


def test_incremental_merges_equal_a_rebuild(spark, sf001, scratch_dir):
    raw = reports.raw_history(spark, sf001)
    cut = F.lit("2025-07-01 00:00:00").cast("timestamp_ntz")
    staging = MaintainedStaging(f"{scratch_dir}/staging")
    mart = MaintainedMart(f"{scratch_dir}/mart")
    staging.build(raw.where(F.col("created_at") < cut))
    mart.build(staging.read(spark))
    changed = staging.merge(spark, raw.where(F.col("created_at") >= cut))
    mart.merge(spark, staging, changed)
    full_staged = reports.staged(spark, sf001)
    full_mart = reports.location_summary(spark, sf001)
    got_s, got_m = staging.read(spark), mart.read(spark).select(*full_mart.columns)
    assert got_s.exceptAll(full_staged).count() == 0 and full_staged.exceptAll(got_s).count() == 0
    assert got_m.exceptAll(full_mart).count() == 0 and full_mart.exceptAll(got_m).count() == 0


def _raw_row(rid, name, country, ts):
    values = {c: None for c in RAW_SCHEMA.names}
    values.update(id=rid, location_name=name, location_country=country,
                  observation_timestamp=ts, current_temperature_celsius=float(rid),
                  created_at=dt.datetime(2025, 8, 1))
    return tuple(values[c] for c in RAW_SCHEMA.names)


def test_mart_merge_deletes_a_place_left_without_rows(spark, scratch_dir):
    t = dt.datetime(2025, 3, 1, 12, 0)
    staging = MaintainedStaging(f"{scratch_dir}/s")
    mart = MaintainedMart(f"{scratch_dir}/m")
    staging.build(spark.createDataFrame([_raw_row(10, "A", "X", t)], RAW_SCHEMA))
    mart.build(staging.read(spark))
    # a later-stored row with a lower id takes over the key, in another country
    changed = staging.merge(spark, spark.createDataFrame([_raw_row(5, "A", "Y", t)], RAW_SCHEMA))
    mart.merge(spark, staging, changed)
    got = {(r["location_name"], r["location_country"]): r["record_count"]
           for r in mart.read(spark).collect()}
    assert got == {("A", "Y"): 1}


def test_one_days_merge_rewrites_only_that_day(spark, scratch_dir, monkeypatch):
    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(scratch_dir) for name in names if name.endswith(".parquet")}

    rows = [_raw_row(10 * d + h, name, "X", dt.datetime(2025, 3, d, h)) for d in range(1, 9) for h in range(3) for name in "AB"]
    rows += [_raw_row(900, "A", None, None)]
    staging, mart = MaintainedStaging(f"{scratch_dir}/s"), MaintainedMart(f"{scratch_dir}/m")
    staging.build(spark.createDataFrame(rows, RAW_SCHEMA))
    mart.build(staging.read(spark))
    before, days = files(), staging.table.folders(spark)
    new = spark.createDataFrame([_raw_row(5, "A", "Y", dt.datetime(2025, 3, 4, 1)), _raw_row(950, "C", "X", dt.datetime(2025, 3, 4, 9))], RAW_SCHEMA)
    changed = staging.merge(spark, new)
    mart.merge(spark, staging, changed)
    assert changed == ["2025-03-04"]
    assert before <= files() and all("_day=2025-03-04" in name for name in files() - before)
    assert {d for d, path in staging.table.folders(spark).items() if path != days[d]} == {"2025-03-04"}
    counts = {(r.location_name, r.location_country): r.record_count for r in mart.read(spark).collect()}
    assert counts == {("A", "X"): 23, ("B", "X"): 24, ("A", "Y"): 1, ("C", "X"): 1, ("A", None): 1}

    # a merge that fails before its last step changes nothing for readers
    stored = sorted(map(str, staging.read(spark).collect()))
    monkeypatch.setattr("skyledger.sources.tables._write_marker", lambda *args: (_ for _ in ()).throw(OSError("made up")))
    with pytest.raises(OSError):
        staging.merge(spark, new.withColumn("id", F.lit(1).cast("bigint")))
    assert sorted(map(str, staging.read(spark).collect())) == stored
