"""SQL statements of what the batch reports return, written for DuckDB.

Each constant states what a report in ``reports.py`` returns, in plain SQL
over views named ``observations_raw``, ``api_responses``, ``locations`` and
``location_fixes``.  Tests run both and compare.
"""

# Staging: per (name, local minute) the lowest-id raw row, under staging names.
STAGED_ROWS_CTE = """
staged AS (
  SELECT location_name, location_country, location_region, latitude, longitude, timezone_id,
         observation_timestamp, current_temperature_celsius AS temperature_c,
         weather_description, humidity_percentage AS humidity_pct, wind_speed_kmh, pressure_mb,
         precipitation_mm AS precip_mm, visibility_km, uv_index, air_quality_co,
         air_quality_no2, air_quality_o3, air_quality_so2, air_quality_pm2_5, air_quality_pm10,
         air_quality_us_epa_index, air_quality_gb_defra_index,
         CAST(created_at AS DATE) AS created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY location_name, observation_timestamp
                                     ORDER BY id) AS rn
        FROM observations_raw)
  WHERE rn = 1
)"""

# Staged rows with the default Delhi correction applied.
CORRECTED_ROWS_CTE = STAGED_ROWS_CTE + """,
corrected AS (
  SELECT * REPLACE (
    CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
         THEN 'India' ELSE location_country END AS location_country,
    CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
         THEN 'New Delhi' ELSE location_region END AS location_region)
  FROM staged
)"""


def _rounded(expr: str) -> str:
    return (f"CAST(round(try_cast(printf('%.15g', {expr}) AS DECIMAL(38,18)), 2) "
            f"AS DECIMAL(38,2))")


_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_mb", "precip_mm",
             "visibility_km", "uv_index", "air_quality_co", "air_quality_no2",
             "air_quality_o3", "air_quality_so2", "air_quality_pm2_5", "air_quality_pm10",
             "air_quality_us_epa_index", "air_quality_gb_defra_index")

MART_SELECT = ("SELECT location_name, location_country, location_region, "
               + ", ".join(f"{_rounded(f'avg({m})')} AS avg_{m}" for m in _MEASURES)
               + ", max(observation_timestamp) AS last_observed_at, count(*) AS record_count ")

STAGED_OBSERVATIONS_SQL = "WITH " + STAGED_ROWS_CTE + " SELECT * FROM staged"

LOCATION_MEANS_SQL = ("WITH " + CORRECTED_ROWS_CTE + " " + MART_SELECT
                      + "FROM corrected GROUP BY ALL")

LOCATION_MEANS_WITH_RULES_SQL = "WITH " + STAGED_ROWS_CTE + """,
rules AS (
  SELECT location_name AS rule_name, (array_agg(country ORDER BY rule_id))[1] AS rule_country,
         (array_agg(region ORDER BY rule_id))[1] AS rule_region
  FROM location_fixes GROUP BY location_name
),
corrected AS (
  SELECT s.* REPLACE (
    CASE WHEN r.rule_name IS NOT NULL AND s.location_country IS NOT NULL
              AND s.location_country <> r.rule_country
         THEN r.rule_country ELSE s.location_country END AS location_country,
    CASE WHEN r.rule_name IS NOT NULL AND s.location_country IS NOT NULL
              AND s.location_country <> r.rule_country
         THEN r.rule_region ELSE s.location_region END AS location_region)
  FROM staged s LEFT JOIN rules r ON s.location_name = r.rule_name
) """ + MART_SELECT + "FROM corrected GROUP BY ALL"

READINGS_SQL = """
SELECT location_name, location_country, location_region, latitude, longitude, timezone_id,
       observation_timestamp, current_temperature_celsius AS temperature_c,
       weather_description, humidity_percentage AS humidity_pct, wind_speed_kmh, pressure_mb,
       precipitation_mm AS precip_mm, visibility_km, uv_index, air_quality_co,
       air_quality_no2, air_quality_o3, air_quality_so2, air_quality_pm2_5, air_quality_pm10,
       air_quality_us_epa_index, air_quality_gb_defra_index, created_at
FROM observations_raw"""

DUPLICATE_RANKS_SQL = """
SELECT id, location_name, observation_timestamp,
       CAST(row_number() OVER (PARTITION BY location_name, observation_timestamp
                               ORDER BY id) AS INTEGER) AS row_num
FROM observations_raw"""

DROPPED_DUPLICATES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER w AS rn, min(id) OVER w AS kept_id
  FROM observations_raw
  WINDOW w AS (PARTITION BY location_name, observation_timestamp)
) WHERE id <> kept_id"""

DUPLICATE_CONFLICTS_SQL = """
SELECT location_name, observation_timestamp, count(*) AS rows,
       count(DISTINCT (location_country, location_region, latitude, longitude, timezone_id,
             current_temperature_celsius, weather_description, humidity_percentage,
             wind_speed_kmh, pressure_mb, precipitation_mm, visibility_km, uv_index,
             air_quality_co, air_quality_no2, air_quality_o3, air_quality_so2,
             air_quality_pm2_5, air_quality_pm10, air_quality_us_epa_index,
             air_quality_gb_defra_index)) AS variants,
       min(id) AS kept_id
FROM observations_raw GROUP BY ALL HAVING count(*) >= 2 AND variants > 1"""

CROSS_COUNTRY_COLLISIONS_SQL = """
SELECT location_name, observation_timestamp,
       count(DISTINCT coalesce(location_country, chr(0) || 'null')) AS countries,
       count(*) AS rows, (array_agg(location_country ORDER BY id))[1] AS kept_country
FROM observations_raw
WHERE location_name IS NOT NULL AND observation_timestamp IS NOT NULL
GROUP BY ALL HAVING countries >= 2"""

CORRECTED_PLACES_SQL = "WITH " + STAGED_ROWS_CTE + """
SELECT location_name, location_country, location_region,
       CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
            THEN 'India' ELSE location_country END AS corrected_country,
       CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
            THEN 'New Delhi' ELSE location_region END AS corrected_region,
       (corrected_country IS DISTINCT FROM location_country
        OR corrected_region IS DISTINCT FROM location_region) AS changed,
       count(*) AS rows
FROM staged GROUP BY ALL"""

DAILY_PLACE_SUMMARY_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT location_name, location_country, location_region,
       CAST(observation_timestamp AS DATE) AS obs_date,
       """ + _rounded("avg(temperature_c)") + """ AS avg_temperature_c,
       """ + _rounded("avg(humidity_pct)") + """ AS avg_humidity_pct,
       """ + _rounded("avg(air_quality_pm2_5)") + """ AS avg_air_quality_pm2_5,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       count(*) AS record_count
FROM corrected GROUP BY ALL"""

MONTHLY_COUNTRY_SUMMARY_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT location_country, CAST(date_trunc('month', observation_timestamp) AS DATE) AS month,
       count(DISTINCT (location_name, location_region)) AS places, count(*) AS record_count,
       avg(temperature_c) AS avg_temperature_c, avg(air_quality_pm2_5) AS avg_pm2_5,
       max(air_quality_pm10) AS max_pm10
FROM corrected WHERE observation_timestamp IS NOT NULL GROUP BY ALL"""

ROLLUP_TOTALS_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT CASE grouping(location_country, location_region) WHEN 0 THEN 'region'
            WHEN 1 THEN 'country' ELSE 'all' END AS level,
       location_country, location_region, count(*) AS record_count,
       avg(temperature_c) AS avg_temperature_c, count(DISTINCT location_name) AS places
FROM corrected GROUP BY ROLLUP (location_country, location_region)"""

LATEST_PER_PLACE_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT location_name, location_country, location_region, observation_timestamp, temperature_c,
       humidity_pct, weather_description, air_quality_pm2_5, air_quality_us_epa_index
FROM corrected WHERE observation_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name, location_country, location_region
                           ORDER BY observation_timestamp DESC) = 1"""

HOTTEST_TOP10_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT * FROM (
  SELECT location_country, location_name, location_region, observation_timestamp,
         temperature_c,
         CAST(rank() OVER (PARTITION BY location_country ORDER BY temperature_c DESC)
              AS INTEGER) AS rank
  FROM corrected WHERE location_country IS NOT NULL AND temperature_c IS NOT NULL
) WHERE rank <= 10"""

PM25_PLACE_RANKS_SQL = ("WITH mart AS (" + LOCATION_MEANS_SQL + """)
SELECT location_name, location_country, location_region, avg_air_quality_pm2_5,
       CAST(dense_rank() OVER (PARTITION BY location_country
                               ORDER BY avg_air_quality_pm2_5 DESC) AS INTEGER) AS pm25_rank
FROM mart WHERE location_country IS NOT NULL AND avg_air_quality_pm2_5 IS NOT NULL""")

EPA_INDEX_SHARES_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT location_country, air_quality_us_epa_index, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY location_country) AS share
FROM corrected GROUP BY location_country, air_quality_us_epa_index"""

PM25_EXCEEDANCE_DAYS_SQL = "WITH " + CORRECTED_ROWS_CTE + """
SELECT location_name, location_country, location_region,
       CAST(observation_timestamp AS DATE) AS obs_date,
       avg(air_quality_pm2_5) AS mean_pm2_5, count(air_quality_pm2_5) AS readings
FROM corrected GROUP BY ALL HAVING avg(air_quality_pm2_5) > 35.0"""

HOURLY_PROFILE_SQL = "WITH " + STAGED_ROWS_CTE + """
SELECT location_name, CAST(hour(observation_timestamp) AS INTEGER) AS local_hour,
       avg(temperature_c) AS mean_temperature_c, count(*) AS readings
FROM staged
WHERE location_name IS NOT NULL AND observation_timestamp IS NOT NULL
  AND temperature_c IS NOT NULL
GROUP BY ALL"""

OBSERVATION_GAPS_SQL = "WITH " + STAGED_ROWS_CTE + """
SELECT * FROM (
  SELECT location_name, location_country, location_region,
         lag(observation_timestamp) OVER w AS gap_start, observation_timestamp AS gap_end,
         epoch(observation_timestamp - lag(observation_timestamp) OVER w) / 3600.0 AS gap_hours
  FROM staged WHERE observation_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY location_name, location_country, location_region
               ORDER BY observation_timestamp)
) WHERE gap_hours > 36"""

MISSED_DAYS_SQL = "WITH " + STAGED_ROWS_CTE + """,
days AS (SELECT DISTINCT location_name, location_country, location_region,
                CAST(observation_timestamp AS DATE) AS d
         FROM staged WHERE observation_timestamp IS NOT NULL),
spans AS (SELECT location_name, location_country, location_region, min(d) AS lo, max(d) AS hi
          FROM days GROUP BY ALL),
every_day AS (SELECT location_name, location_country, location_region,
                     CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d
              FROM spans)
SELECT location_name, location_country, location_region, d AS missing_date FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM days x
                  WHERE x.location_name IS NOT DISTINCT FROM e.location_name
                    AND x.location_country IS NOT DISTINCT FROM e.location_country
                    AND x.location_region IS NOT DISTINCT FROM e.location_region
                    AND x.d = e.d)"""

ROLLING_TEMPERATURE_SQL = "WITH " + STAGED_ROWS_CTE + """,
daily AS (SELECT location_name, location_country, location_region,
                 CAST(observation_timestamp AS DATE) AS obs_date,
                 sum(temperature_c) AS s, count(*) AS n
          FROM staged WHERE observation_timestamp IS NOT NULL AND temperature_c IS NOT NULL
          GROUP BY ALL)
SELECT location_name, location_country, location_region, obs_date, s / n AS day_mean,
       sum(s) OVER w / sum(n) OVER w AS mean_7d, sum(n) OVER w AS readings_7d
FROM daily
WINDOW w AS (PARTITION BY location_name, location_country, location_region
             ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

FILLED_PM25_SQL = "WITH " + STAGED_ROWS_CTE + """,
r AS (SELECT location_name, location_country, location_region, observation_timestamp,
             air_quality_pm2_5 FROM staged WHERE observation_timestamp IS NOT NULL)
SELECT location_name, location_country, location_region, observation_timestamp,
       coalesce(air_quality_pm2_5, prior) AS pm2_5,
       (air_quality_pm2_5 IS NULL AND prior IS NOT NULL) AS filled
FROM (SELECT *, last(air_quality_pm2_5 IGNORE NULLS) OVER (
        PARTITION BY location_name, location_country, location_region
        ORDER BY observation_timestamp
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS prior
      FROM r)"""

POLLUTION_EPISODES_SQL = "WITH " + STAGED_ROWS_CTE + """,
r AS (SELECT *, coalesce(air_quality_us_epa_index >= 4, false) AS bad
      FROM staged WHERE observation_timestamp IS NOT NULL),
g AS (SELECT *, row_number() OVER w - row_number() OVER (
                  PARTITION BY location_name, location_country, location_region, bad
                  ORDER BY observation_timestamp) AS island
      FROM r
      WINDOW w AS (PARTITION BY location_name, location_country, location_region
                   ORDER BY observation_timestamp))
SELECT location_name, location_country, location_region,
       min(observation_timestamp) AS start_ts, max(observation_timestamp) AS end_ts,
       count(*) AS readings, max(air_quality_pm2_5) AS max_pm2_5
FROM g WHERE bad GROUP BY location_name, location_country, location_region, island"""

LATE_ARRIVALS_SQL = """
SELECT id, location_name, observation_timestamp, created_at,
       epoch(created_at - observation_timestamp) / 3600.0 AS delay_hours
FROM observations_raw
WHERE observation_timestamp IS NOT NULL
  AND epoch(created_at - observation_timestamp) / 3600.0 > 48"""

_DATA_TUPLE = """(location_name, location_country, location_region, latitude, longitude,
  timezone_id, observation_timestamp, current_temperature_celsius, weather_description,
  humidity_percentage, wind_speed_kmh, pressure_mb, precipitation_mm, visibility_km, uv_index,
  air_quality_co, air_quality_no2, air_quality_o3, air_quality_so2, air_quality_pm2_5,
  air_quality_pm10, air_quality_us_epa_index, air_quality_gb_defra_index)"""

_ALL_DATA_NULL = ("(" + " AND ".join(
    f"{c.strip()} IS NULL" for c in _DATA_TUPLE.strip("()").replace("\n", " ").split(",")) + ")")

INGEST_VOLUME_SQL = """
SELECT CAST(created_at AS DATE) AS stored_date, count(*) AS rows,
       count(*) FILTER (WHERE """ + _ALL_DATA_NULL + """) AS error_rows,
       count(*) FILTER (WHERE id <> first_id) AS replay_rows,
       count(DISTINCT location_name) AS places
FROM (SELECT *, min(id) OVER (PARTITION BY """ + _DATA_TUPLE.strip("()") + """) AS first_id
      FROM observations_raw)
GROUP BY ALL"""

COORDINATE_DRIFT_SQL = """
SELECT location_name, location_country, location_region, count(*) AS rows,
       min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon
FROM observations_raw WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL HAVING max_lat - min_lat > 0.01 OR max_lon - min_lon > 0.01"""

TIMEZONE_CONFLICTS_SQL = """
SELECT location_name, location_country, list_sort(list(DISTINCT timezone_id)) AS zones,
       count(*) AS rows
FROM observations_raw WHERE location_name IS NOT NULL AND timezone_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT timezone_id) >= 2"""

ROW_COUNT_RECONCILIATION_SQL = ("WITH " + STAGED_ROWS_CTE + ", mart AS (" + LOCATION_MEANS_SQL
                                .replace("WITH " + STAGED_ROWS_CTE + ",", "WITH ", 1) + """)
SELECT (SELECT count(*) FROM observations_raw) AS raw_rows,
       (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(*) FROM mart) AS mart_rows,
       (SELECT CAST(sum(record_count) AS BIGINT) FROM mart) AS mart_record_total,
       (SELECT count(*) FROM observations_raw WHERE """ + _ALL_DATA_NULL + """) AS error_rows,
       (SELECT count(*) FROM observations_raw) - (SELECT count(*) FROM staged) AS dropped_rows""")

TERM_COUNTS_SQL = "WITH " + STAGED_ROWS_CTE + """,
pieces AS (SELECT row_number() OVER () AS reading,
                  unnest(string_split(weather_description, ',')) AS piece
           FROM staged WHERE weather_description IS NOT NULL),
terms AS (SELECT reading, lower(regexp_replace(piece, '^\\s+|\\s+$', '', 'g')) AS term
          FROM pieces)
SELECT term, count(*) AS occurrences, count(DISTINCT reading) AS rows
FROM terms WHERE term <> '' GROUP BY term"""

REPLAYED_RESPONSES_SQL = """
SELECT response_id, count(*) AS deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, count(DISTINCT landed_at) AS distinct_landings
FROM api_responses GROUP BY response_id HAVING count(*) > 1"""

STATUS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_date, status_code,
       count(DISTINCT response_id) AS responses, count(*) AS deliveries
FROM api_responses GROUP BY ALL"""

_RAW_COLUMNS = (
    "id", "location_name", "location_country", "location_region", "latitude", "longitude",
    "timezone_id", "observation_timestamp", "current_temperature_celsius",
    "weather_description", "humidity_percentage", "wind_speed_kmh", "pressure_mb",
    "precipitation_mm", "visibility_km", "uv_index", "air_quality_co", "air_quality_no2",
    "air_quality_o3", "air_quality_so2", "air_quality_pm2_5", "air_quality_pm10",
    "air_quality_us_epa_index", "air_quality_gb_defra_index", "created_at")

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values "
    f"FROM observations_raw" for c in _RAW_COLUMNS)

UNKNOWN_PLACES_SQL = """
SELECT location_name, location_country, location_region, count(*) AS rows
FROM observations_raw o
WHERE location_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM locations l
  WHERE l.location_name = o.location_name
    AND l.country IS NOT DISTINCT FROM o.location_country
    AND l.region IS NOT DISTINCT FROM o.location_region)
GROUP BY ALL"""

NEVER_OBSERVED_SQL = """
SELECT location_id, query, location_name FROM locations l
WHERE active AND NOT EXISTS (
  SELECT 1 FROM observations_raw o
  WHERE o.location_name IS NOT DISTINCT FROM l.location_name
    AND o.location_country IS NOT DISTINCT FROM l.country
    AND o.location_region IS NOT DISTINCT FROM l.region)"""

FETCH_PLAN_SQL = """
SELECT lower(regexp_replace(query, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS query_key,
       min(location_id) AS location_id, arg_min(query, location_id) AS query
FROM locations WHERE active GROUP BY 1"""

NEARBY_PAIRS_SQL = """
WITH p AS (SELECT location_id, radians(latitude) AS phi, radians(longitude) AS lam
           FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.location_id AS id_a, b.location_id AS id_b,
             2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin((b.phi - a.phi) / 2), 2)
               + cos(a.phi) * cos(b.phi) * pow(sin((b.lam - a.lam) / 2), 2))))) AS distance_km
      FROM p a JOIN p b ON a.location_id < b.location_id)
SELECT * FROM d WHERE distance_km <= 10.0"""

# Flattening a rebuilt body gives back the staged row's values under raw names.
ROUNDTRIP_SQL = "WITH " + STAGED_ROWS_CTE + """
SELECT location_name, location_country, location_region, latitude, longitude, timezone_id,
       observation_timestamp, temperature_c AS current_temperature_celsius, weather_description,
       humidity_pct AS humidity_percentage, wind_speed_kmh, pressure_mb,
       precip_mm AS precipitation_mm, visibility_km, uv_index, air_quality_co, air_quality_no2,
       air_quality_o3, air_quality_so2, air_quality_pm2_5, air_quality_pm10,
       air_quality_us_epa_index, air_quality_gb_defra_index
FROM staged"""

PUBLISHED_STAGING_COUNT_SQL = """
SELECT 'observations_staged' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT location_name, observation_timestamp FROM observations_raw)"""

# Calls, responses and failures per UTC fetch hour over all deliveries.
HOURLY_FETCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, count(*) AS deliveries,
       count(DISTINCT response_id) AS responses,
       count(*) FILTER (WHERE status_code <> 200) AS failures
FROM api_responses GROUP BY 1"""

# --- service bodies -----------------------------------------------------------
# Each data field: raw column, JSON path (DuckDB syntax), kind of value.
_BODY_FIELDS = (
    ("location_name", "$.location.name", "text"),
    ("location_country", "$.location.country", "text"),
    ("location_region", "$.location.region", "text"),
    ("latitude", "$.location.lat", "coordinate"),
    ("longitude", "$.location.lon", "coordinate"),
    ("timezone_id", "$.location.timezone_id", "text"),
    ("observation_timestamp", "$.location.localtime", "time"),
    ("current_temperature_celsius", "$.current.temperature", "measure"),
    ("weather_description", "$.current.weather_descriptions", "description"),
    ("humidity_percentage", "$.current.humidity", "rounded"),
    ("wind_speed_kmh", "$.current.wind_speed", "measure"),
    ("pressure_mb", "$.current.pressure", "measure"),
    ("precipitation_mm", "$.current.precip", "measure"),
    ("visibility_km", "$.current.visibility", "measure"),
    ("uv_index", "$.current.uv_index", "rounded"),
    ("air_quality_co", "$.current.air_quality.co", "measure"),
    ("air_quality_no2", "$.current.air_quality.no2", "measure"),
    ("air_quality_o3", "$.current.air_quality.o3", "measure"),
    ("air_quality_so2", "$.current.air_quality.so2", "measure"),
    ("air_quality_pm2_5", "$.current.air_quality.pm2_5", "measure"),
    ("air_quality_pm10", "$.current.air_quality.pm10", "measure"),
    ("air_quality_us_epa_index", '$.current.air_quality."us-epa-index"', "index"),
    ("air_quality_gb_defra_index", '$.current.air_quality."gb-defra-index"', "index"),
)
_BOUNDED = ("location_name", "location_country", "location_region", "timezone_id")
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _label(path: str) -> str:
    return path[2:].replace('"', "")


def _text(path: str) -> str:
    return f"json_extract_string(payload, '{path}')"


def _jtype(path: str) -> str:
    return f"json_type(payload, '{path}')"


def _bad(col: str, path: str, kind: str) -> str | None:
    t, x = _jtype(path), _text(path)
    number_ok = (f"({t} IS NULL OR {t} = 'NULL' OR {t} IN {_NUMBER_TYPES} OR "
                 f"({t} = 'VARCHAR' AND coalesce(isfinite(try_cast({x} AS DOUBLE)), false)")
    if kind == "coordinate":
        return f"NOT {number_ok} OR ({t} = 'VARCHAR' AND {x} = '')))"
    if kind in ("measure", "rounded", "index"):
        return f"NOT {number_ok}))"
    if kind == "time":
        return (f"({x} IS NOT NULL AND {x} <> '' AND (NOT regexp_full_match({x}, "
                f"'\\d{{4}}-\\d{{1,2}}-\\d{{1,2}} \\d{{1,2}}:\\d{{1,2}}') OR "
                f"try_strptime({x}, '%Y-%m-%d %H:%M') IS NULL))")
    if kind == "description":
        return (f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({t} <> 'ARRAY' OR "
                f"len(list_filter({_text(path + '[*]')}, lambda e: e IS NULL)) > 0))")
    if col in _BOUNDED:
        return f"coalesce(length({x}) > 100, false)"
    return None


def _typed(col: str, path: str, kind: str) -> str:
    x = _text(path)
    if kind == "text":
        return x
    if kind == "coordinate":
        return f"try_cast(nullif({x}, '') AS DOUBLE)"
    if kind == "time":
        return f"CAST(try_strptime(nullif({x}, ''), '%Y-%m-%d %H:%M') AS TIMESTAMP)"
    if kind == "measure":
        return f"try_cast({x} AS DOUBLE)"
    if kind == "rounded":
        return f"CAST(round(try_cast({x} AS DOUBLE)) AS INTEGER)"
    if kind == "index":
        return f"CAST(trunc(try_cast({x} AS DOUBLE)) AS INTEGER)"
    items = _text(path + "[*]")
    return f"CASE WHEN len({items}) > 0 THEN array_to_string({items}, ', ') END"


_CHECKS = ["WHEN status_code IS NULL OR status_code <> 200 THEN 'http status not 200'",
           "WHEN payload IS NULL THEN 'no body'",
           "WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' "
           "THEN 'body is not one complete JSON object'"]
for _c, _p, _k in _BODY_FIELDS:
    _b = _bad(_c, _p, _k)
    if _b is not None:
        _CHECKS.append(f"WHEN {_b} THEN 'invalid {_label(_p)}'")

# Every landed response with the reason it cannot be loaded (NULL when it can).
CHECKED_RESPONSES_CTE = ("checked AS (SELECT *, CASE " + " ".join(_CHECKS)
                         + " END AS reason FROM api_responses)")

REJECTED_RESPONSES_SQL = ("WITH " + CHECKED_RESPONSES_CTE
                          + " SELECT response_id, landed_at, reason FROM checked "
                            "WHERE reason IS NOT NULL")

FLATTENED_PAYLOADS_SQL = ("WITH " + CHECKED_RESPONSES_CTE + " SELECT response_id, "
                          + ", ".join(f"{_typed(c, p, k)} AS {c}" for c, p, k in _BODY_FIELDS)
                          + " FROM checked WHERE reason IS NULL")

QUARANTINED_RESPONSES_SQL = ("WITH " + CHECKED_RESPONSES_CTE
                             + " SELECT response_id, landed_at, status_code, payload, reason "
                               "FROM checked WHERE reason IS NOT NULL")

ERROR_BODIES_PER_DAY_SQL = """
WITH r AS (
  SELECT landed_at, status_code,
         coalesce(json_valid(payload), false)
           AND CASE WHEN coalesce(json_valid(payload), false)
                    THEN json_type(payload) = 'OBJECT' ELSE false END AS readable,
         CASE WHEN coalesce(json_valid(payload), false)
              THEN coalesce(json_type(payload, '$.location'), '') = 'OBJECT'
                   OR coalesce(json_type(payload, '$.current'), '') = 'OBJECT'
              ELSE false END AS has_data
  FROM api_responses
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS deliveries,
       count(*) FILTER (WHERE status_code <> 200) AS failed_status,
       count(*) FILTER (WHERE status_code = 200 AND NOT readable) AS unreadable,
       count(*) FILTER (WHERE status_code = 200 AND readable AND NOT has_data) AS error_bodies
FROM r GROUP BY 1"""

UNKNOWN_BODY_KEYS_SQL = """
WITH bodies AS (SELECT landed_at, payload FROM api_responses
                WHERE coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'),
keys AS (
  SELECT landed_at, unnest(json_keys(payload)) AS k, '' AS parent FROM bodies
  UNION ALL
  SELECT landed_at, unnest(json_keys(payload, '$.location')), 'location' FROM bodies
  WHERE json_type(payload, '$.location') = 'OBJECT'
  UNION ALL
  SELECT landed_at, unnest(json_keys(payload, '$.current')), 'current' FROM bodies
  WHERE json_type(payload, '$.current') = 'OBJECT'
  UNION ALL
  SELECT landed_at, unnest(json_keys(payload, '$.current.air_quality')), 'current.air_quality'
  FROM bodies WHERE json_type(payload, '$.current.air_quality') = 'OBJECT'
)
SELECT CASE WHEN parent = '' THEN k ELSE parent || '.' || k END AS path,
       count(*) AS deliveries, min(landed_at) AS first_landed_at
FROM keys
WHERE NOT (parent = '' AND k IN ('location', 'current'))
  AND NOT (parent = 'location' AND k IN ('name', 'country', 'region', 'lat', 'lon',
                                         'timezone_id', 'localtime'))
  AND NOT (parent = 'current' AND k IN ('temperature', 'weather_descriptions', 'humidity',
                                        'wind_speed', 'pressure', 'precip', 'visibility',
                                        'uv_index', 'air_quality'))
  AND NOT (parent = 'current.air_quality' AND k IN ('co', 'no2', 'o3', 'so2', 'pm2_5', 'pm10',
                                                    'us-epa-index', 'gb-defra-index'))
GROUP BY 1"""

# Fetch-to-landing delay per UTC landing date.
LANDING_DELAYS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS deliveries,
       avg((epoch_us(landed_at) - epoch_us(fetched_at)) / 60000000.0) AS mean_delay_minutes,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 60000000.0) AS max_delay_minutes,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 60000000.0 > 60)
         AS late_deliveries
FROM api_responses GROUP BY 1"""

# Loadable deliveries flattened, with their landing time, for the streaming views.
_FLAT_WITH_LANDING = ("WITH " + CHECKED_RESPONSES_CTE + ", flat AS (SELECT response_id, landed_at, "
                      + ", ".join(f"{_typed(c, p, k)} AS {c}" for c, p, k in _BODY_FIELDS)
                      + " FROM checked WHERE reason IS NULL)")

# Per (name, local minute) the earliest delivery by (landed_at, response_id).
FIRST_DELIVERIES_SQL = _FLAT_WITH_LANDING + """,
firsts AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY location_name, observation_timestamp
                             ORDER BY landed_at, response_id) = 1
)
SELECT response_id, location_name, location_country, location_region, latitude, longitude,
       timezone_id, observation_timestamp, current_temperature_celsius, weather_description,
       humidity_percentage, wind_speed_kmh, pressure_mb, precipitation_mm, visibility_km,
       uv_index, air_quality_co, air_quality_no2, air_quality_o3, air_quality_so2,
       air_quality_pm2_5, air_quality_pm10, air_quality_us_epa_index,
       air_quality_gb_defra_index
FROM firsts"""

# The mart over first deliveries, taken as staged rows.
STREAMED_MART_SQL = ("WITH observations_raw AS (SELECT row_number() OVER "
                     "(ORDER BY landed_at, response_id) AS id, * EXCLUDE (response_id), "
                     "TIMESTAMP '2025-01-01' AS created_at FROM ("
                     + FIRST_DELIVERIES_SQL.replace("SELECT response_id, location_name",
                                                    "SELECT response_id, landed_at, location_name")
                     + ")) " + LOCATION_MEANS_SQL.replace("WITH ", ", ", 1))

# Per place the newest reading; ties by later landing, then higher response id.
NEWEST_PER_PLACE_SQL = _FLAT_WITH_LANDING + """
SELECT location_name, location_country, location_region, observation_timestamp,
       current_temperature_celsius, air_quality_pm2_5, response_id
FROM flat WHERE observation_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_name, location_country, location_region
                           ORDER BY observation_timestamp DESC, landed_at DESC,
                                    response_id DESC) = 1"""


# Each raw row's listed place: the nearest within 10 km, or by name where a coordinate is missing.
LINKED_READINGS_SQL = """
WITH sites AS (SELECT DISTINCT latitude, longitude FROM observations_raw
               WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT s.latitude, s.longitude, l.location_id,
                 2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(l.latitude - s.latitude) / 2), 2)
                   + cos(radians(s.latitude)) * cos(radians(l.latitude))
                   * pow(sin(radians(l.longitude - s.longitude) / 2), 2)))) AS km
          FROM sites s JOIN locations l ON l.latitude BETWEEN s.latitude - 0.1 AND s.latitude + 0.1),
nearest AS (SELECT * FROM pairs WHERE km <= 10
            QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY km, location_id) = 1),
named AS (SELECT location_name, country, region, min(location_id) AS location_id
          FROM locations GROUP BY ALL)
SELECT r.id, coalesce(n.location_id, m.location_id) AS location_id, n.km AS distance_km
FROM observations_raw r
LEFT JOIN nearest n ON r.latitude = n.latitude AND r.longitude = n.longitude
LEFT JOIN named m ON (r.latitude IS NULL OR r.longitude IS NULL)
  AND r.location_name IS NOT DISTINCT FROM m.location_name
  AND r.location_country IS NOT DISTINCT FROM m.country
  AND r.location_region IS NOT DISTINCT FROM m.region"""

# Sites against the mean of their neighbours within 100 km, day by day.
STATION_BIAS_SQL = "WITH " + STAGED_ROWS_CTE + """,
days AS (
  SELECT latitude, longitude, CAST(observation_timestamp AS DATE) AS day, avg(temperature_c) AS value
  FROM staged
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND observation_timestamp IS NOT NULL
    AND temperature_c IS NOT NULL
  GROUP BY ALL),
compared AS (
  SELECT a.latitude, a.longitude, a.day, a.value, b.value AS other_value, struct_pack(x := b.latitude, y := b.longitude) AS other
  FROM days a JOIN days b ON a.day = b.day AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
  WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100),
by_day AS (
  SELECT latitude, longitude, day, any_value(value) AS value, avg(other_value) AS around
  FROM compared GROUP BY latitude, longitude, day),
others AS (
  SELECT latitude, longitude, count(DISTINCT other) AS neighbours FROM compared GROUP BY latitude, longitude)
SELECT latitude, longitude, count(*) AS compared_days, any_value(neighbours) AS neighbours,
       avg(value) AS site_mean_c, avg(around) AS neighbours_mean_c, avg(value) - avg(around) AS mean_difference
FROM by_day JOIN others USING (latitude, longitude)
GROUP BY latitude, longitude"""

# The mart as a refresh at each midnight publishes it, every version computed from scratch.
MART_HISTORY_SQL = """
WITH midnights AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(created_at)) + INTERVAL 1 DAY,
                                     date_trunc('day', max(created_at)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS TIMESTAMP) AS published_at
  FROM observations_raw),
kept AS (
  SELECT published_at, r.* FROM midnights JOIN observations_raw r ON r.created_at < published_at
  QUALIFY row_number() OVER (PARTITION BY published_at, location_name, observation_timestamp ORDER BY id) = 1),
renamed AS (
  SELECT * REPLACE (CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
                         THEN 'India' ELSE location_country END AS location_country,
                    CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
                         THEN 'New Delhi' ELSE location_region END AS location_region)
           RENAME (current_temperature_celsius AS temperature_c, humidity_percentage AS humidity_pct,
                   precipitation_mm AS precip_mm)
  FROM kept)
""" + MART_SELECT.replace("SELECT ", "SELECT published_at, ", 1) + """
FROM renamed GROUP BY published_at, location_name, location_country, location_region"""


# Failures of each content test of staging and mart.
DATA_TESTS_SQL = "WITH " + CORRECTED_ROWS_CTE + ", mart AS (" + MART_SELECT + """FROM corrected GROUP BY ALL),
results AS (
  SELECT 'staging' AS table_name, unnest([
    {'c': 'location_name', 't': 'not_null', 'n': count(*) FILTER (location_name IS NULL)},
    {'c': 'location_country', 't': 'not_null', 'n': count(*) FILTER (location_country IS NULL)},
    {'c': 'observation_timestamp', 't': 'not_null', 'n': count(*) FILTER (observation_timestamp IS NULL)},
    {'c': 'temperature_c', 't': 'not_null', 'n': count(*) FILTER (temperature_c IS NULL)},
    {'c': 'latitude', 't': 'in_range', 'n': count(*) FILTER (latitude NOT BETWEEN -90 AND 90)},
    {'c': 'longitude', 't': 'in_range', 'n': count(*) FILTER (longitude NOT BETWEEN -180 AND 180)},
    {'c': 'humidity_pct', 't': 'in_range', 'n': count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100)},
    {'c': 'air_quality_us_epa_index', 't': 'in_range', 'n': count(*) FILTER (air_quality_us_epa_index NOT BETWEEN 1 AND 6)},
    {'c': 'air_quality_gb_defra_index', 't': 'in_range', 'n': count(*) FILTER (air_quality_gb_defra_index NOT BETWEEN 1 AND 10)},
    {'c': 'location_name', 't': 'known_place', 'n': count(*) FILTER (location_name NOT IN (SELECT location_name FROM locations))}]) AS r
  FROM staged
  UNION ALL
  SELECT 'mart', unnest([
    {'c': 'location_name', 't': 'not_null', 'n': count(*) FILTER (location_name IS NULL)},
    {'c': 'location_country', 't': 'not_null', 'n': count(*) FILTER (location_country IS NULL)},
    {'c': 'last_observed_at', 't': 'not_null', 'n': count(*) FILTER (last_observed_at IS NULL)}])
  FROM mart)
SELECT table_name, r.c AS column_name, r.t AS test, r.n AS failures, r.n = 0 AS passed FROM results"""

# Mart groups that change when the rows stored in June 2025 are withdrawn.
WITHDRAWN_PERIOD_SQL = """
WITH survivors AS (
  SELECT after, * FROM (VALUES (false), (true)) AS t(after), observations_raw
  WHERE NOT after OR created_at < TIMESTAMP '2025-06-01' OR created_at >= TIMESTAMP '2025-07-01'
  QUALIFY row_number() OVER (PARTITION BY after, location_name, observation_timestamp ORDER BY id) = 1),
corrected AS (
  SELECT * REPLACE (CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
                         THEN 'India' ELSE location_country END AS location_country,
                    CASE WHEN location_name = 'Delhi' AND location_country <> 'India'
                         THEN 'New Delhi' ELSE location_region END AS location_region)
  FROM survivors)
SELECT location_name, location_country, location_region,
       count(*) FILTER (NOT after) AS record_count_before, count(*) FILTER (after) AS record_count_after,
       """ + _rounded("avg(current_temperature_celsius) FILTER (NOT after)") + """ AS avg_temperature_c_before,
       """ + _rounded("avg(current_temperature_celsius) FILTER (after)") + """ AS avg_temperature_c_after
FROM corrected GROUP BY ALL
HAVING list_sort(list(id) FILTER (NOT after)) IS DISTINCT FROM list_sort(list(id) FILTER (after))"""


# Fine particles as known at the end of each day, and the next day's mean.
PM25_FORECAST_INPUTS_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(observation_timestamp AS DATE) - 1 AS d FROM observations_raw WHERE observation_timestamp IS NOT NULL),
known AS (
  SELECT d, r.* FROM days JOIN observations_raw r
    ON r.created_at < d + INTERVAL 1 DAY AND CAST(r.observation_timestamp AS DATE) BETWEEN d - 6 AND d
  QUALIFY row_number() OVER (PARTITION BY d, location_name, observation_timestamp ORDER BY id) = 1),
history AS (
  SELECT location_name, location_country, location_region, d AS obs_date, count(air_quality_pm2_5) AS readings_7d,
         avg(air_quality_pm2_5) AS pm2_5_7d,
         avg(air_quality_pm2_5) FILTER (CAST(observation_timestamp AS DATE) = d) AS pm2_5_1d
  FROM known GROUP BY ALL HAVING count(air_quality_pm2_5) > 0),
""" + STAGED_ROWS_CTE + """,
target AS (
  SELECT location_name, location_country, location_region, CAST(observation_timestamp AS DATE) - 1 AS obs_date,
         avg(air_quality_pm2_5) AS target_pm2_5
  FROM staged GROUP BY ALL HAVING count(air_quality_pm2_5) > 0)
SELECT h.*, t.target_pm2_5 FROM history h JOIN target t
  ON h.obs_date = t.obs_date AND h.location_name IS NOT DISTINCT FROM t.location_name
 AND h.location_country IS NOT DISTINCT FROM t.location_country AND h.location_region IS NOT DISTINCT FROM t.location_region"""
