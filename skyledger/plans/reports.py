"""Batch reports over the stored tables, one function per report.

Each function takes a SparkSession and the folder holding the tables
(``observations_raw``, ``api_responses``, ``locations``, ``location_fixes`` as
Parquet) and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import dedup, estimates, forecast_inputs, history, models, places, quality, regional_events, summary, timeseries
from skyledger.schemas import API_RESPONSES_SCHEMA, RAW_SCHEMA
from skyledger.sources import payloads
from skyledger.sources.tables import scan_table


def raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "observations_raw", RAW_SCHEMA)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "api_responses", API_RESPONSES_SCHEMA)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "locations")


def location_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "location_fixes")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.stage(raw_history(spark, data_dir))


def corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.correct_default(staged(spark, data_dir))


# --- staging and mart -------------------------------------------------------

def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (place name, local minute): the lowest-id raw row, renamed."""
    return staged(spark, data_dir)


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected place: rounded means, last observation time, row count."""
    return summary.location_summary(staged(spark, data_dir))


def location_summary_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """As location_summary, with corrections taken from the rules table."""
    fixed = summary.correct_with_rules(staged(spark, data_dir), location_fixes(spark, data_dir))
    return summary.summarize_locations(fixed)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row under staging names, duplicates kept (legacy readings)."""
    return dedup.readings(raw_history(spark, data_dir))


def rank_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.rank_duplicates(raw_history(spark, data_dir))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dropped_duplicates(raw_history(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_conflicts(raw_history(spark, data_dir))


def cross_country_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.cross_country_collisions(raw_history(spark, data_dir))


def corrected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.corrected_locations(staged(spark, data_dir))


def daily_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.daily_location_summary(corrected(spark, data_dir))


def monthly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.monthly_country_summary(corrected(spark, data_dir))


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summary_rollup(corrected(spark, data_dir))


def latest_observation_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.latest_observation_per_location(corrected(spark, data_dir))


def hottest_observations_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.hottest_per_country(corrected(spark, data_dir), top=10)


def rank_locations_by_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.rank_locations_by_pm25(location_summary(spark, data_dir))


def epa_index_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.epa_index_distribution(corrected(spark, data_dir))


def pm25_daily_exceedance(spark: SparkSession, data_dir: str, limit: float = 35.0) -> DataFrame:
    return summary.pm25_daily_exceedance(corrected(spark, data_dir), limit)


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.hourly_temperature_profile(staged(spark, data_dir))


# --- time series per place ----------------------------------------------------

def observation_gaps(spark: SparkSession, data_dir: str, min_hours: float = 36.0) -> DataFrame:
    return timeseries.observation_gaps(staged(spark, data_dir), min_hours)


def missed_daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.missed_days(staged(spark, data_dir))


def rolling_7day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_temperature(staged(spark, data_dir), days=7)


def fill_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.fill_missing_pm25(staged(spark, data_dir), max_hours=24)


def pollution_episodes(spark: SparkSession, data_dir: str, min_index: int = 4) -> DataFrame:
    return timeseries.pollution_episodes(staged(spark, data_dir), min_index)


def late_arrivals(spark: SparkSession, data_dir: str, min_hours: float = 48.0) -> DataFrame:
    return timeseries.late_arrivals(raw_history(spark, data_dir), min_hours)


# --- data quality -------------------------------------------------------------

def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_columns(raw_history(spark, data_dir))


def ingest_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_volume_by_day(raw_history(spark, data_dir))


def coordinate_drift(spark: SparkSession, data_dir: str, max_degrees: float = 0.01) -> DataFrame:
    return quality.coordinate_drift(raw_history(spark, data_dir), max_degrees)


def timezone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.timezone_conflicts(raw_history(spark, data_dir))


def reconcile_raw_staging_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_history(spark, data_dir)
    return quality.reconcile(raw, dedup.stage(raw))


def description_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_term_counts(staged(spark, data_dir))


def replayed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.replayed_responses(api_responses(spark, data_dir))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.response_status_summary(api_responses(spark, data_dir))


def landing_delays(spark: SparkSession, data_dir: str, late_minutes: float = 60.0) -> DataFrame:
    return quality.landing_delays(api_responses(spark, data_dir), late_minutes)


def error_body_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.error_body_report(api_responses(spark, data_dir))


def payload_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    found = payloads.unknown_keys(api_responses(spark, data_dir))
    return found.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries"),
                                     F.min("landed_at").alias("first_landed_at"))


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.validate_responses(api_responses(spark, data_dir))


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.flatten_payloads(api_responses(spark, data_dir))


# --- location list ------------------------------------------------------------

def plan_fetch_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.plan_fetch_batch(locations(spark, data_dir))


def thin_fetch_list(spark: SparkSession, data_dir: str, radius_km: float = 25.0) -> DataFrame:
    """One fetched place per neighbourhood, and the source of every active place."""
    return places.thin_fetch_list(locations(spark, data_dir), radius_km)


def locations_never_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.locations_never_observed(locations(spark, data_dir), raw_history(spark, data_dir))


def unknown_observed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.unknown_observed_locations(raw_history(spark, data_dir), locations(spark, data_dir))


def nearby_locations(spark: SparkSession, data_dir: str, max_km: float = 10.0) -> DataFrame:
    return places.nearby_locations(locations(spark, data_dir), max_km)


def merge_duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.merge_duplicate_locations(locations(spark, data_dir), max_km=1.0)


def location_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.kmeans_locations(spark, locations(spark, data_dir), k=8)


def link_readings_to_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed location that each raw reading belongs to, by distance or else by name."""
    return places.link_readings(raw_history(spark, data_dir), locations(spark, data_dir), max_km=10.0)


def observations_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated readings on one UTC time line, with the delay until each was stored."""
    return history.observations_utc(raw_history(spark, data_dir))


def query_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which place the service resolved each query to, run by run."""
    return history.query_place_history(payloads.flatten_payloads(
        api_responses(spark, data_dir), keep=("response_id", "query", "fetched_at", "landed_at")))


# --- estimates and models -------------------------------------------------------

SPLIT_AT = dt.datetime(2025, 10, 1)


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_places_per_day(staged(spark, data_dir))


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_pm25_quantiles(corrected(spark, data_dir))


def approx_top_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_terms(staged(spark, data_dir), k=20)


def sigma_clipped_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sigma_clipped_temperature(staged(spark, data_dir), sigmas=3.0)


def predict_epa_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.predict_epa_index(staged(spark, data_dir), SPLIT_AT)


def forecast_next_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_next_day_temperature(staged(spark, data_dir), SPLIT_AT.date())


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reading_anomaly_scores(staged(spark, data_dir))


def station_bias_vs_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's mean daily temperature against the sites within 100 km."""
    return places.station_bias(staged(spark, data_dir))


def pm25_forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine particles as known at the end of each day, beside the next day's mean."""
    return forecast_inputs.pm25_forecast_inputs(raw_history(spark, data_dir))


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polluted days of sites within 100 km of each other, joined into events."""
    return regional_events.regional_pollution_events(staged(spark, data_dir))
