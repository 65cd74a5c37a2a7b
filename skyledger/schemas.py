"""Column lists and table schemas of the observation pipeline.

One field list drives everything: the raw table's DDL, payload flattening,
the staging renames and the per-location means.  A raw row is one stored
service response; staging keeps one row per (place name, local minute); the
mart keeps one row per corrected place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    raw: str          # column name in the raw table
    staged: str       # column name in staging and readings
    dtype: str        # Spark SQL type
    path: str | None  # JSON path inside a service body, None if generated
    kind: str         # text, coordinate, time, measure, description, rounded, index

    @property
    def label(self) -> str:
        """The JSON path as dotted keys, e.g. 'current.air_quality.us-epa-index'."""
        return self.path[2:].replace('["', ".").replace('"]', "")


# The 23 data columns of a raw row, in table order, with the JSON path each is
# read from and the staging name it is published under.
DATA_FIELDS: tuple[Field, ...] = (
    Field("location_name", "location_name", "string", "$.location.name", "text"),
    Field("location_country", "location_country", "string", "$.location.country", "text"),
    Field("location_region", "location_region", "string", "$.location.region", "text"),
    Field("latitude", "latitude", "double", "$.location.lat", "coordinate"),
    Field("longitude", "longitude", "double", "$.location.lon", "coordinate"),
    Field("timezone_id", "timezone_id", "string", "$.location.timezone_id", "text"),
    Field("observation_timestamp", "observation_timestamp", "timestamp_ntz",
          "$.location.localtime", "time"),
    Field("current_temperature_celsius", "temperature_c", "double",
          "$.current.temperature", "measure"),
    Field("weather_description", "weather_description", "string",
          "$.current.weather_descriptions", "description"),
    Field("humidity_percentage", "humidity_pct", "int", "$.current.humidity", "rounded"),
    Field("wind_speed_kmh", "wind_speed_kmh", "double", "$.current.wind_speed", "measure"),
    Field("pressure_mb", "pressure_mb", "double", "$.current.pressure", "measure"),
    Field("precipitation_mm", "precip_mm", "double", "$.current.precip", "measure"),
    Field("visibility_km", "visibility_km", "double", "$.current.visibility", "measure"),
    Field("uv_index", "uv_index", "int", "$.current.uv_index", "rounded"),
    Field("air_quality_co", "air_quality_co", "double", "$.current.air_quality.co", "measure"),
    Field("air_quality_no2", "air_quality_no2", "double", "$.current.air_quality.no2", "measure"),
    Field("air_quality_o3", "air_quality_o3", "double", "$.current.air_quality.o3", "measure"),
    Field("air_quality_so2", "air_quality_so2", "double", "$.current.air_quality.so2", "measure"),
    Field("air_quality_pm2_5", "air_quality_pm2_5", "double",
          "$.current.air_quality.pm2_5", "measure"),
    Field("air_quality_pm10", "air_quality_pm10", "double",
          "$.current.air_quality.pm10", "measure"),
    Field("air_quality_us_epa_index", "air_quality_us_epa_index", "int",
          '$.current.air_quality["us-epa-index"]', "index"),
    Field("air_quality_gb_defra_index", "air_quality_gb_defra_index", "int",
          '$.current.air_quality["gb-defra-index"]', "index"),
)

# Fields the service sends beside those: the raw table can be extended by them.
OPTIONAL_FIELDS: tuple[Field, ...] = (
    Field("wind_degree", "wind_degree", "double", "$.current.wind_degree", "measure"),
    Field("wind_dir", "wind_dir", "string", "$.current.wind_dir", "text"),
    Field("cloudcover", "cloudcover", "double", "$.current.cloudcover", "measure"),
    Field("feelslike", "feelslike", "double", "$.current.feelslike", "measure"),
)

DATA_COLUMNS: tuple[str, ...] = tuple(f.raw for f in DATA_FIELDS)

# Raw columns renamed on the way to staging and readings.
STAGING_RENAMES: dict[str, str] = {f.raw: f.staged for f in DATA_FIELDS if f.raw != f.staged}

# Text columns whose stored width is limited to 100 characters.
BOUNDED_TEXT_COLUMNS: tuple[str, ...] = (
    "location_name", "location_country", "location_region", "timezone_id")
MAX_TEXT_LENGTH = 100

# Deduplication key of staging: place name and local minute, nothing else.
DEDUP_KEY: tuple[str, str] = ("location_name", "observation_timestamp")
# Place key of the mart and most reports.
PLACE_KEY: tuple[str, str, str] = ("location_name", "location_country", "location_region")

# Staged measures averaged by the mart, in mart column order.
MEAN_MEASURES: tuple[str, ...] = (
    "temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_mb", "precip_mm",
    "visibility_km", "uv_index", "air_quality_co", "air_quality_no2", "air_quality_o3",
    "air_quality_so2", "air_quality_pm2_5", "air_quality_pm10", "air_quality_us_epa_index",
    "air_quality_gb_defra_index",
)

# The default location correction: 'Delhi' reported outside India is relabelled.
DEFAULT_FIX_NAME = "Delhi"
DEFAULT_FIX_COUNTRY = "India"
DEFAULT_FIX_REGION = "New Delhi"


_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
          "bigint": T.LongType(), "timestamp_ntz": T.TimestampNTZType(),
          "timestamp": T.TimestampType(), "date": T.DateType(),
          "decimal(38,2)": T.DecimalType(38, 2)}


def _struct(cols: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in cols])


RAW_SCHEMA = _struct(
    [("id", "bigint")] + [(f.raw, f.dtype) for f in DATA_FIELDS]
    + [("created_at", "timestamp_ntz")])
OPTIONAL_COLUMNS = _struct([(f.raw, f.dtype) for f in OPTIONAL_FIELDS])
STAGING_SCHEMA = _struct([(f.staged, f.dtype) for f in DATA_FIELDS] + [("created_at", "date")])
READINGS_SCHEMA = _struct(
    [(f.staged, f.dtype) for f in DATA_FIELDS] + [("created_at", "timestamp_ntz")])
MART_SCHEMA = _struct(
    [(c, "string") for c in PLACE_KEY]
    + [(f"avg_{m}", "decimal(38,2)") for m in MEAN_MEASURES]
    + [("last_observed_at", "timestamp_ntz"), ("record_count", "bigint")])

# All versions of the mart, each under the time of the refresh that published it.
MART_HISTORY_SCHEMA = T.StructType([T.StructField("published_at", T.TimestampNTZType(), True), *MART_SCHEMA])

API_RESPONSES_SCHEMA = _struct([
    ("response_id", "bigint"), ("query", "string"), ("status_code", "int"),
    ("fetched_at", "timestamp"), ("landed_at", "timestamp"), ("payload", "string")])

# Responses set aside by the ingest, with the reason they could not be loaded.
QUARANTINE_SCHEMA = _struct([
    ("response_id", "bigint"), ("landed_at", "timestamp"), ("status_code", "int"),
    ("payload", "string"), ("reason", "string")])

# One row per step of a logged refresh run.
RUN_LOG_SCHEMA = _struct([
    ("run_id", "string"), ("started_at", "timestamp"), ("step", "string"),
    ("status", "string"), ("rows", "bigint"), ("seconds", "double")])

# One row per daily ingest run: loaded as a whole, or refused with the reason.
DAILY_RUN_SCHEMA = _struct([
    ("run_date", "date"), ("status", "string"), ("responses", "bigint"),
    ("appended", "bigint"), ("rejected", "bigint"), ("error", "string")])

# Keys the ingest reads from a body, per object; everything else is drift.
KNOWN_PAYLOAD_KEYS: dict[str, tuple[str, ...]] = {
    "": ("location", "current"),
    "location": ("name", "country", "region", "lat", "lon", "timezone_id", "localtime"),
    "current": ("temperature", "weather_descriptions", "humidity", "wind_speed", "pressure",
                "precip", "visibility", "uv_index", "air_quality"),
    "current.air_quality": ("co", "no2", "o3", "so2", "pm2_5", "pm10",
                            "us-epa-index", "gb-defra-index"),
}

