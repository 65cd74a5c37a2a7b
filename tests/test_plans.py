"""Physical plans: stay in the JVM, never window over the whole table, limit before shuffling."""

from __future__ import annotations

import re

import pytest
from skyledger.plans import reports

BATCH_REPORTS = [
    "stage_observations", "location_summary", "location_summary_with_rules", "rank_duplicates",
    "dropped_duplicates", "duplicate_conflicts", "cross_country_collisions",
    "corrected_locations", "daily_location_summary", "monthly_country_summary",
    "summary_rollup", "latest_observation_per_location", "hottest_observations_top10",
    "rank_locations_by_pm25", "epa_index_distribution", "pm25_daily_exceedance",
    "hourly_temperature_profile", "observation_gaps", "missed_daily_observations",
    "rolling_7day_temperature", "fill_missing_pm25", "pollution_episodes", "late_arrivals",
    "profile_raw_columns", "ingest_volume_by_day", "coordinate_drift", "timezone_conflicts",
    "reconcile_raw_staging_mart", "description_term_counts", "replayed_responses",
    "response_status_summary", "error_body_report", "payload_unknown_keys",
    "validate_responses", "flatten_payloads", "plan_fetch_batch", "locations_never_observed",
    "unknown_observed_locations", "nearby_locations", "approx_distinct_locations_per_day",
    "approx_pm25_quantiles", "approx_top_descriptions", "forecast_next_day_temperature",
    "landing_delays",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> int:
    """Window specs whose first element is an ordering or the frame: no partitioning."""
    count = 0
    for match in re.finditer(r"windowspecdefinition\(", plan):
        rest, depth, first = plan[match.end():], 0, ""
        for ch in rest:
            if ch == "(":
                depth += 1
            elif ch == ")":
                if depth == 0:
                    break
                depth -= 1
            elif ch == "," and depth == 0:
                break
            first += ch
        first = first.strip()
        if first.startswith("specifiedwindowframe") or " ASC NULLS" in first \
                or " DESC NULLS" in first:
            count += 1
    return count


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_report_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, sf0001, name):
    plan = plan_of(getattr(reports, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert unpartitioned_windows(plan) == 0, f"unpartitioned window in {name}"


def test_window_check_tells_partitioned_from_whole_table(spark):
    df = spark.range(3).selectExpr("id", "row_number() over (partition by id % 2 order by id) r")
    assert unpartitioned_windows(plan_of(df)) == 0
    whole = spark.range(3).selectExpr("id", "row_number() over (order by id) r")
    assert unpartitioned_windows(plan_of(whole)) > 0


def _limit_before_exchange(plan: str) -> bool:
    lines = plan.split("\n")
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # In the printed tree a child is printed below its parent.
    return any(p > e for p in partial for e in exchange)


def test_staging_limits_each_key_before_the_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _limit_before_exchange(plan_of(reports.stage_observations(spark, sf0001)))
        assert _limit_before_exchange(plan_of(reports.hottest_observations_top10(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_mart_aggregates_partially_before_the_shuffle(spark, sf0001):
    plan = plan_of(reports.location_summary(spark, sf0001))
    assert "partial_avg" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.rank_duplicates(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<id:bigint,location_name:string,"
                                "observation_timestamp:timestamp_ntz>" for s in schemas)


def test_pm25_rank_windows_over_distinct_country_values(spark, sf0001):
    # the dense rank's input is one row per (country, mean), not one per place
    plan = reports.rank_locations_by_pm25(spark, sf0001)._jdf.queryExecution() \
        .optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "dense_rank(" in line)
    below = plan[at + 1].strip()
    assert re.match(r"\+- Aggregate \[location_country#\d+, avg_air_quality_pm2_5#\d+\], ",
                    below), below
