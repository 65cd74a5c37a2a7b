"""Each batch report equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from skyledger.plans import reports, runs
from skyledger.plans import reports_sql as sql

from helpers import assert_matches_sql, duck

CASES = {
    "stage_observations": (reports.stage_observations, sql.STAGED_OBSERVATIONS_SQL),
    "location_summary": (reports.location_summary, sql.LOCATION_MEANS_SQL),
    "location_summary_with_rules": (reports.location_summary_with_rules,
                                    sql.LOCATION_MEANS_WITH_RULES_SQL),
    "rank_duplicates": (reports.rank_duplicates, sql.DUPLICATE_RANKS_SQL),
    "dropped_duplicates": (reports.dropped_duplicates, sql.DROPPED_DUPLICATES_SQL),
    "duplicate_conflicts": (reports.duplicate_conflicts, sql.DUPLICATE_CONFLICTS_SQL),
    "cross_country_collisions": (reports.cross_country_collisions,
                                 sql.CROSS_COUNTRY_COLLISIONS_SQL),
    "corrected_locations": (reports.corrected_locations, sql.CORRECTED_PLACES_SQL),
    "daily_location_summary": (reports.daily_location_summary, sql.DAILY_PLACE_SUMMARY_SQL),
    "monthly_country_summary": (reports.monthly_country_summary,
                                sql.MONTHLY_COUNTRY_SUMMARY_SQL),
    "summary_rollup": (reports.summary_rollup, sql.ROLLUP_TOTALS_SQL),
    "latest_observation_per_location": (reports.latest_observation_per_location,
                                        sql.LATEST_PER_PLACE_SQL),
    "hottest_observations_top10": (reports.hottest_observations_top10, sql.HOTTEST_TOP10_SQL),
    "rank_locations_by_pm25": (reports.rank_locations_by_pm25, sql.PM25_PLACE_RANKS_SQL),
    "epa_index_distribution": (reports.epa_index_distribution, sql.EPA_INDEX_SHARES_SQL),
    "pm25_daily_exceedance": (reports.pm25_daily_exceedance, sql.PM25_EXCEEDANCE_DAYS_SQL),
    "hourly_temperature_profile": (reports.hourly_temperature_profile, sql.HOURLY_PROFILE_SQL),
    "observation_gaps": (reports.observation_gaps, sql.OBSERVATION_GAPS_SQL),
    "missed_daily_observations": (reports.missed_daily_observations, sql.MISSED_DAYS_SQL),
    "rolling_7day_temperature": (reports.rolling_7day_temperature, sql.ROLLING_TEMPERATURE_SQL),
    "fill_missing_pm25": (reports.fill_missing_pm25, sql.FILLED_PM25_SQL),
    "pollution_episodes": (reports.pollution_episodes, sql.POLLUTION_EPISODES_SQL),
    "late_arrivals": (reports.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "profile_raw_columns": (reports.profile_raw_columns, sql.PROFILE_COLUMNS_SQL),
    "ingest_volume_by_day": (reports.ingest_volume_by_day, sql.INGEST_VOLUME_SQL),
    "coordinate_drift": (reports.coordinate_drift, sql.COORDINATE_DRIFT_SQL),
    "timezone_conflicts": (reports.timezone_conflicts, sql.TIMEZONE_CONFLICTS_SQL),
    "reconcile_raw_staging_mart": (reports.reconcile_raw_staging_mart,
                                   sql.ROW_COUNT_RECONCILIATION_SQL),
    "description_term_counts": (reports.description_term_counts, sql.TERM_COUNTS_SQL),
    "replayed_responses": (reports.replayed_responses, sql.REPLAYED_RESPONSES_SQL),
    "response_status_summary": (reports.response_status_summary, sql.STATUS_PER_DAY_SQL),
    "plan_fetch_batch": (reports.plan_fetch_batch, sql.FETCH_PLAN_SQL),
    "locations_never_observed": (reports.locations_never_observed, sql.NEVER_OBSERVED_SQL),
    "unknown_observed_locations": (reports.unknown_observed_locations, sql.UNKNOWN_PLACES_SQL),
    "nearby_locations": (reports.nearby_locations, sql.NEARBY_PAIRS_SQL),
    "link_readings_to_locations": (reports.link_readings_to_locations, sql.LINKED_READINGS_SQL),
    "station_bias_vs_neighbours": (reports.station_bias_vs_neighbours, sql.STATION_BIAS_SQL),
    "payload_roundtrip": (runs.payload_roundtrip, sql.ROUNDTRIP_SQL),
    "validate_responses": (reports.validate_responses, sql.REJECTED_RESPONSES_SQL),
    "flatten_payloads": (reports.flatten_payloads, sql.FLATTENED_PAYLOADS_SQL),
    "quarantine_invalid_responses": (runs.quarantine_invalid_responses,
                                     sql.QUARANTINED_RESPONSES_SQL),
    "error_body_report": (reports.error_body_report, sql.ERROR_BODIES_PER_DAY_SQL),
    "landing_delays": (reports.landing_delays, sql.LANDING_DELAYS_SQL),
    "payload_unknown_keys": (reports.payload_unknown_keys, sql.UNKNOWN_BODY_KEYS_SQL),
    "snapshot_readings": (runs.snapshot_readings, sql.READINGS_SQL),
    "publish_table_atomically": (runs.publish_table_atomically,
                                 sql.PUBLISHED_STAGING_COUNT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_its_sql(spark, folder, con, name):
    fn, query = CASES[name]
    assert_matches_sql(fn(spark, folder), con, query)
