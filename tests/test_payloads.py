"""Validation and flattening of service bodies, one change to a base body per case.

All bodies here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from skyledger.schemas import API_RESPONSES_SCHEMA, DATA_COLUMNS
from skyledger.sources import payloads

# A made-up body in the service's shape.
BASE = {"location": {"name": "Pune", "country": "India", "region": "Maharashtra",
                     "lat": "18.533", "lon": "73.867", "timezone_id": "Asia/Kolkata",
                     "localtime": "2025-01-15 14:30"},
        "current": {"temperature": 27, "weather_descriptions": ["Haze", "Light Rain"],
                    "humidity": 60, "wind_speed": 9, "pressure": 1012, "precip": 0,
                    "visibility": 6, "uv_index": 5,
                    "air_quality": {"co": "410.5", "no2": "12.25", "o3": "88", "so2": "7.5",
                                    "pm2_5": "35.75", "pm10": "60.1",
                                    "us-epa-index": "2", "gb-defra-index": "3"}}}

BASE_ROW = ("Pune", "India", "Maharashtra", 18.533, 73.867, "Asia/Kolkata",
            dt.datetime(2025, 1, 15, 14, 30), 27.0, "Haze, Light Rain", 60, 9.0, 1012.0, 0.0,
            6.0, 5, 410.5, 12.25, 88.0, 7.5, 35.75, 60.1, 2, 3)

LANDED = dt.datetime(2025, 1, 16, tzinfo=dt.timezone.utc)


def changed(path: str, value, delete: bool = False) -> str:
    body = copy.deepcopy(BASE)
    *parents, last = path.split(".")
    node = body
    for p in parents:
        node = node[p]
    if delete:
        del node[last]
    else:
        node[last] = value
    return json.dumps(body)


def run(spark, bodies: list[str | None], status: int = 200):
    rows = [(i, "q", status, LANDED, LANDED, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, API_RESPONSES_SCHEMA)
    good, bad = payloads.split_responses(df)
    return ({r["response_id"]: tuple(r[c] for c in DATA_COLUMNS) for r in good.collect()},
            {r["response_id"]: r["reason"] for r in bad.collect()})


def one(spark, body, status=200):
    good, bad = run(spark, [body], status)
    return good.get(0), bad.get(0)


def replace(row, **values):
    out = list(row)
    for k, v in values.items():
        out[DATA_COLUMNS.index(k)] = v
    return tuple(out)


def test_base_body_flattens_to_23_values(spark):
    row, reason = one(spark, json.dumps(BASE))
    assert reason is None and row == BASE_ROW


@pytest.mark.parametrize("path,value,expect", [
    ("extra_key", {"a": 1}, {}),
    ("location.lat", "", {"latitude": None}),
    ("location.lat", "0", {"latitude": 0.0}),
    ("location.lat", 0, {"latitude": 0.0}),
    ("current.temperature", 0, {"current_temperature_celsius": 0.0}),
    ("location.localtime", "", {"observation_timestamp": None}),
    ("location.localtime", "2025-1-5 9:05",
     {"observation_timestamp": dt.datetime(2025, 1, 5, 9, 5)}),
    ("current.weather_descriptions", [], {"weather_description": None}),
    ("current.weather_descriptions", [""], {"weather_description": ""}),
    ("current.humidity", 60.6, {"humidity_percentage": 61}),
    ("current.humidity", 60.5, {"humidity_percentage": 61}),
    ("current.air_quality.us-epa-index", 2.6, {"air_quality_us_epa_index": 2}),
    ("current.air_quality.us-epa-index", "2.6", {"air_quality_us_epa_index": 2}),
])
def test_accepted_changes(spark, path, value, expect):
    row, reason = one(spark, changed(path, value))
    assert reason is None
    assert row == replace(BASE_ROW, **expect)


def test_missing_and_null_objects_give_nulls(spark):
    aq = [c for c in DATA_COLUMNS if c.startswith("air_quality")]
    for body in (changed("current.air_quality", None, delete=True),
                 changed("current.air_quality", None)):
        row, reason = one(spark, body)
        assert reason is None
        assert row == replace(BASE_ROW, **{c: None for c in aq})
    row, reason = one(spark, changed("location.localtime", None, delete=True))
    assert reason is None and row[DATA_COLUMNS.index("observation_timestamp")] is None


def test_error_body_gives_all_nulls(spark):
    # a made-up error body with a success status
    row, reason = one(spark, json.dumps({"error": {"code": 1}}))
    assert reason is None and row == (None,) * 23


@pytest.mark.parametrize("body", [
    changed("current.temperature", ""),
    changed("current.temperature", "warm"),
    changed("current.temperature", "nan"),
    changed("current.temperature", "Infinity"),
    changed("current.temperature", "1e999"),
    changed("location.lat", "-1e999"),
    changed("location.localtime", "2025-01-15 24:00"),
    changed("location.localtime", "2025-01-15 14:30:00"),
    changed("location.localtime", "2025-02-30 10:00"),
    changed("current.weather_descriptions", ["Fog", None]),
    changed("current.weather_descriptions", "Fog"),
    changed("location.name", "x" * 101),
    changed("location.timezone_id", "z" * 101),
    json.dumps(BASE)[:-20],
    json.dumps(BASE) + " trailing",
    json.dumps(BASE) + " " + json.dumps(BASE),
    json.dumps(BASE) + ", " + json.dumps(BASE),
    json.dumps(BASE) + " junk}",
    changed("current.temperature", "1.5d"),
    changed("location.localtime", "2025-1-5 9:05\n"),
    "[1, 2]",
    None,
])
def test_rejected_changes(spark, body):
    row, reason = one(spark, body)
    assert row is None and reason


def test_failed_status_is_rejected(spark):
    row, reason = one(spark, json.dumps(BASE), status=429)
    assert row is None and "status" in reason


def test_name_of_100_letters_is_kept(spark):
    row, reason = one(spark, changed("location.name", "é" * 100))
    assert reason is None and row[0] == "é" * 100


def test_every_row_is_either_loaded_or_rejected(spark, sf001):
    from skyledger.plans import reports
    responses = reports.api_responses(spark, sf001)
    good = reports.flatten_payloads(spark, sf001)
    bad = reports.validate_responses(spark, sf001)
    assert good.count() + bad.count() == responses.count()
    both = good.select("response_id").intersect(bad.select("response_id"))
    # a redelivered response is identical, so it lands on the same side every time
    assert both.count() == 0


def test_round_trip_is_lossless(spark, sf001):
    from skyledger.operators.dedup import stage
    from skyledger.plans import jobs, reports
    from skyledger.schemas import STAGING_RENAMES
    staged = stage(reports.raw_history(spark, sf001))
    back = jobs.payload_roundtrip(staged)
    expected = staged.withColumnsRenamed({v: k for k, v in STAGING_RENAMES.items()}) \
        .select(*DATA_COLUMNS)
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_a_body_is_parsed_once_and_each_number_read_once(spark, sf0001):
    from skyledger.plans import reports
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = reports.flatten_payloads(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("parseJson(") == 1
    assert plan.count("RLIKE(_t_current_temperature_celsius") == 1
    assert plan.count("RLIKE(_t_observation_timestamp") == 1


def test_planning_a_round_trip_runs_nothing(spark, sf0001):
    from skyledger.plans import runs
    spark.sparkContext.setJobGroup("planning", "build the round trip only")
    try:
        runs.payload_roundtrip(spark, sf0001)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_white_space_around_a_body_is_ignored(spark):
    row, reason = one(spark, "\t" + json.dumps(BASE) + "\r\n")
    assert reason is None and row == BASE_ROW


@pytest.mark.parametrize("tail", [
    '],"z":[{"b":2}', '],"end":1} and more', ',1],[', ',{}', '],"body":[{}', ' {}', '}', ',', ']', '\n// end'])
def test_text_beyond_the_object_is_rejected(spark, tail):
    for body in ('{"location":{"name":"X"}}', json.dumps(BASE)):
        assert one(spark, body + tail) == (None, "body is not one complete JSON object")
        assert one(spark, " \t\r\n" + body + " \n")[1] is None
