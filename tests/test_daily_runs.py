"""Daily runs, schema growth and catalog names. All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.plans import jobs, reports
from skyledger.schemas import API_RESPONSES_SCHEMA, DAILY_RUN_SCHEMA, OPTIONAL_COLUMNS, RAW_SCHEMA, STAGING_SCHEMA
from skyledger.sources.catalog import register_table
from skyledger.sources.payloads import validate_responses
from skyledger.sources.tables import AppendTable

from helpers import rows_of


def landed(spark, *answers):
    """Responses as (landed at, body) with ids from 1."""
    rows = [(i, "q", 200, at, at, body if isinstance(body, (str, type(None))) else json.dumps(body))
            for i, (at, body) in enumerate(((dt.datetime.fromisoformat(at + "+00:00"), body) for at, body in answers), 1)]
    return spark.createDataFrame(rows, API_RESPONSES_SCHEMA)


def place(name, **current):
    return {"location": {"name": name}, "current": current}


@pytest.fixture()
def tables(scratch_dir):
    return AppendTable(f"{scratch_dir}/raw", RAW_SCHEMA), AppendTable(f"{scratch_dir}/log", DAILY_RUN_SCHEMA)


def test_one_bad_response_keeps_its_day_out(spark, tables):
    raw, log = tables
    answers = landed(spark, ("2025-03-02T23:59:59.9", place("late")), ("2025-03-01T00:00", place("first")),
                     ("2025-03-03T08:00", place("good")), ("2025-03-03T09:00", "{"), ("2025-03-03T10:00", None),
                     ("2025-03-04T01:00", place("after")), ("2025-03-04T01:00", place("after")))
    runs = {r.run_date.day: r for r in jobs.ingest_daily_runs(spark, answers, raw, log).collect()}
    assert {d: (r.status, r.responses, r.appended, r.rejected) for d, r in runs.items()} == {
        1: ("ok", 1, 1, 0), 2: ("ok", 1, 1, 0), 3: ("failed", 3, 0, 2), 4: ("ok", 2, 2, 0)}
    assert runs[3].error == "response 4: body is not one complete JSON object" and runs[4].error is None
    stored = [(r.id, r.location_name) for r in raw.read(spark).orderBy("id").collect()]
    assert stored == [(1, "first"), (2, "late"), (3, "after"), (4, "after")]

    # a later call tries no logged day again and leaves unfinished days alone
    more = answers.unionByName(landed(spark, ("2025-03-05T01:00", place("next")), ("2025-03-06T01:00", place("today"))))
    log_rows = jobs.ingest_daily_runs(spark, more, raw, log, before=dt.date(2025, 3, 6))
    assert log_rows.count() == 5
    assert [r.location_name for r in raw.read(spark).orderBy("id").collect()] == ["first", "late", "after", "after", "next"]


def test_a_call_that_did_not_log_can_be_repeated(spark, tables, scratch_dir):
    raw, log = tables
    answers = landed(spark, ("2025-03-01T00:00", place("a")), ("2025-03-02T00:00", place("b")))
    jobs.ingest_daily_runs(spark, answers, raw, AppendTable(f"{scratch_dir}/lost_log", DAILY_RUN_SCHEMA))
    jobs.ingest_daily_runs(spark, answers, raw, log)
    assert sorted(r.location_name for r in raw.read(spark).collect()) == ["a", "b"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_of_the_given_responses(spark, tables, data_root, folder):
    raw, log = tables
    answers = reports.api_responses(spark, str(data_root / folder))
    runs = jobs.ingest_daily_runs(spark, answers, raw, log).collect()
    assert sum(r.responses for r in runs) == answers.count()
    assert sum(r.appended for r in runs) == raw.read(spark).count()
    assert sum(r.rejected for r in runs) == validate_responses(answers).count()
    assert all((r.status == "ok") == (r.rejected == 0) == (r.error is None) and r.appended == (r.responses if r.rejected == 0 else 0) for r in runs)


def test_raw_table_grows_without_rewriting(spark, tables):
    raw, _ = tables
    jobs.ingest(spark, landed(spark, ("2025-03-01T00:00", place("old", wind_dir="N"))), raw)
    files = {os.path.join(folder, name) for folder, _, names in os.walk(raw.location) for name in names}
    times = {name: os.path.getmtime(name) for name in files}
    odd = [dict(wind_degree=90, wind_dir="ESE", cloudcover="75.5", feelslike=-3), dict(wind_degree="", wind_dir="", cloudcover="high", feelslike=None),
           dict(wind_degree="nan", cloudcover="1e999"), {}]
    answers = landed(spark, *[("2025-03-02T00:00", place(str(i), **x)) for i, x in enumerate(odd)], ("2025-03-02T00:00", "no body"))
    wider = jobs.extend_and_ingest(spark, answers, raw)
    assert wider.read(spark).columns == [*RAW_SCHEMA.names, *OPTIONAL_COLUMNS.names]
    got = {r.location_name: tuple(r[c] for c in OPTIONAL_COLUMNS.names) for r in wider.read(spark).collect()}
    assert got == {"old": (None,) * 4, "0": (90.0, "ESE", 75.5, -3.0), "1": (None, "", None, None), "2": (None,) * 4, "3": (None,) * 4}
    assert all(os.path.getmtime(name) == at for name, at in times.items())

    # later jobs find the wider table; readers of the old columns are not disturbed
    assert raw.with_stored_schema(spark).schema == wider.schema == raw.add_columns(spark, *OPTIONAL_COLUMNS).schema
    assert raw.read(spark).columns == RAW_SCHEMA.names
    with pytest.raises(ValueError):
        raw.add_columns(spark, T.StructField("wind_dir", T.LongType()))


def test_names_follow_each_refresh(spark, tables, scratch_dir):
    raw, _ = tables
    jobs.ingest(spark, landed(spark, ("2025-03-01T00:00", place("a"))), raw)
    known = {t.name for t in spark.catalog.listTables()}
    for name, count in (("b", 2), ("b", 3)):
        jobs.ingest(spark, landed(spark, ("2025-03-01T00:00", place(name))), raw)
        names = jobs.refresh_named_tables(spark, raw.location, f"{scratch_dir}/tables")
        assert [spark.table(x).count() for x in names] == [count, 2, 2]
        assert spark.table(names[1]).columns == STAGING_SCHEMA.names
    assert {t.name for t in spark.catalog.listTables()} <= known | set(names)
    wider = raw.add_columns(spark, *OPTIONAL_COLUMNS)
    register_table(spark, names[0], raw.location, wider.schema)
    assert spark.table(names[0]).columns == wider.schema.names
    spark.range(1).createOrReplaceTempView("a_view")
    with pytest.raises(ValueError):
        register_table(spark, "a_view", raw.location, RAW_SCHEMA)
