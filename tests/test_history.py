"""UTC time line and query history on small hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timezone

from skyledger.operators import history


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_local_times_become_instants(spark):
    cases = {  # zone, local time, instant; the two clock changes are in Berlin
        "ahead": ("Etc/GMT-5", "2025-01-01 12:00:00", "2025-01-01 07:00:00"),
        "twice": ("Europe/Berlin", "2025-10-26 02:30:00", "2025-10-26 00:30:00"),
        "skipped": ("Europe/Berlin", "2025-03-30 02:30:00", "2025-03-30 01:30:00"),
        "unknown": ("Mars/Base", "2025-01-01 12:00:00", None),
        "no zone": (None, "2025-01-01 12:00:00", None),
        "no time": ("UTC", None, None),
    }
    rows = [(i, name, local and datetime.fromisoformat(local), zone, datetime(2025, 12, 1))
            for i, (name, (zone, local, _)) in enumerate(cases.items())]
    raw = spark.createDataFrame(rows, "id long, location_name string, observation_timestamp timestamp_ntz, "
                                      "timezone_id string, created_at timestamp_ntz")
    got = {r["location_name"]: (r["seen"], r["delay_seconds"]) for r in
           history.observations_utc(raw).selectExpr("*", "cast(observed_at as string) seen").collect()}
    stored = _utc("2025-12-01 00:00:00")
    assert got == {name: (want, want and (stored - _utc(want)).total_seconds())
                   for name, (_, _, want) in cases.items()}


def test_runs_of_places_per_query(spark):
    # response, query, day and hour fetched, landed hour, place (made up for this test)
    rows = [(1, "Springfield", "01 10", 1, "A"), (2, " springfield ", "01 11", 1, "A"), (3, "SPRINGFIELD", "02 09", 1, "A"),
            (4, "springfield", "02 10", 1, "B"), (5, "springfield", "03 10", 1, "A"), (5, "springfield", "03 10", 2, "C"),
            (6, "springfield", "03 11", 1, None), (7, "springfield", "03 12", 1, "A"), (8, None, "01 10", 1, "A")]
    flat = spark.createDataFrame(
        [(i, q, _utc(f"2025-01-{at}:00:00"), _utc(f"2025-02-01 {h:02d}:00:00"), p, None, "r") for i, q, at, h, p in rows],
        "response_id long, query string, fetched_at timestamp, landed_at timestamp, location_name string, "
        "location_country string, location_region string")
    found = history.query_place_history(flat).selectExpr(
        "query_key", "run", "location_name", "date_format(first_fetched_at, 'dd HH')", "date_format(last_fetched_at, 'dd HH')", "responses")
    assert {tuple(r) for r in found.collect()} == {
        ("springfield", 1, "A", "01 10", "02 09", 3), ("springfield", 2, "B", "02 10", "02 10", 1),
        ("springfield", 3, "A", "03 10", "03 12", 2), (None, 1, "A", "01 10", "01 10", 1)}
