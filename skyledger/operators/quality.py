"""Data-quality reports over the raw history and the landed responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.places import unicode_trim
from skyledger.functions.aggregates import record_count
from skyledger.functions.parsing import utc_date
from skyledger.operators.summary import location_summary
from skyledger.schemas import DATA_COLUMNS, PLACE_KEY
from skyledger.sources.payloads import is_complete_object, parse_payloads


def all_data_null(cols: tuple[str, ...] = DATA_COLUMNS) -> F.Column:
    """True for an error row: every data column is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-NULL count and distinct non-NULL values, in one pass.

    The table is unpivoted to (column, value-as-text) and aggregated; doubles
    are rendered exactly, so distinct text means distinct value.
    """
    def as_text(c: str) -> F.Column:
        dtype = df.schema[c].dataType.typeName()
        col = F.col(c)
        if dtype in ("double", "float"):
            # -0.0 and 0.0 are the same value
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col.cast("string")

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         as_text(c).alias("value")) for c in df.columns]))
    long = df.select(pairs.alias("_p")).select("_p.column_name", "_p.value")
    distinct = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    per_col = distinct.groupBy("column_name").agg(
        F.sum("count").cast("bigint").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def ingest_volume_by_day(raw: DataFrame) -> DataFrame:
    """Per storage date: rows, error rows, replays of an earlier row's values, places.

    A replay is any row of a data tuple other than the tuple's lowest id.
    Rows are first counted per (data tuple, storage date) with a partial
    aggregate, so a tuple repeated many times (error bodies are all NULL)
    becomes one row per date; each tuple's first row is then found on that
    small table, and no raw row is joined back.
    """
    data = F.struct(*DATA_COLUMNS).alias("_data")
    stored_date = F.to_date("created_at").alias("stored_date")
    per_day = raw.groupBy(data, stored_date).agg(
        record_count().alias("_n"), F.min("id").alias("_first_that_day"))
    w = Window.partitionBy("_data")
    first_day = F.min(F.struct("_first_that_day", "stored_date")).over(w)
    replays = per_day.withColumn(
        "_replays", F.col("_n") - F.when(first_day.getField("stored_date") ==
                                         F.col("stored_date"), 1).otherwise(0))
    by_day = replays.groupBy("stored_date").agg(
        F.sum("_replays").cast("bigint").alias("replay_rows"))
    volume = raw.groupBy(stored_date).agg(
        record_count().alias("rows"),
        F.sum(all_data_null().cast("int")).cast("bigint").alias("error_rows"),
        F.count_distinct("location_name").alias("places"))
    return volume.join(by_day, "stored_date").select(
        "stored_date", "rows", "error_rows", "replay_rows", "places")


def coordinate_drift(raw: DataFrame, max_degrees: float = 0.01) -> DataFrame:
    rows = raw.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    g = rows.groupBy(*PLACE_KEY).agg(
        record_count().alias("rows"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
    moved = ((F.col("max_lat") - F.col("min_lat") > max_degrees)
             | (F.col("max_lon") - F.col("min_lon") > max_degrees))
    return g.where(moved)


def timezone_conflicts(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("location_name").isNotNull() & F.col("timezone_id").isNotNull())
    per_zone = rows.groupBy("location_name", "location_country", "timezone_id").agg(
        record_count().alias("_n"))
    g = per_zone.groupBy("location_name", "location_country").agg(
        F.sort_array(F.collect_list("timezone_id")).alias("zones"),
        F.sum("_n").cast("bigint").alias("rows"))
    return g.where(F.size("zones") >= 2)


def reconcile(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Row counts of raw, staging and mart, which must agree after a refresh."""
    raw_counts = raw.agg(record_count().alias("raw_rows"),
                         F.sum(all_data_null().cast("int")).cast("bigint").alias("error_rows"))
    mart = location_summary(staged)
    mart_counts = mart.agg(record_count().alias("mart_rows"),
                           F.sum("record_count").cast("bigint").alias("mart_record_total"))
    staged_counts = staged.agg(record_count().alias("staged_rows"))
    # Three one-row results stacked and folded into one row.
    stacked = raw_counts.unionByName(staged_counts, allowMissingColumns=True) \
        .unionByName(mart_counts, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in
                        ("raw_rows", "error_rows", "staged_rows", "mart_rows",
                         "mart_record_total")])
    return one.select("raw_rows", "staged_rows", "mart_rows",
                      F.coalesce("mart_record_total", F.lit(0)).cast("bigint").alias("mart_record_total"),
                      F.coalesce("error_rows", F.lit(0)).cast("bigint").alias("error_rows"),
                      (F.col("raw_rows") - F.col("staged_rows")).alias("dropped_rows"))


def description_terms(staged: DataFrame) -> DataFrame:
    """One row per (reading, term): phrases split on ',', trimmed, lower-cased, non-empty."""
    rows = staged.where(F.col("weather_description").isNotNull()).select(
        F.monotonically_increasing_id().alias("_reading"),
        F.split("weather_description", ",").alias("_parts"))
    terms = rows.select("_reading", F.explode("_parts").alias("_t"))
    term = F.lower(unicode_trim(F.col("_t")))
    return terms.select("_reading", term.alias("term")).where(F.col("term") != "")


def description_term_counts(staged: DataFrame) -> DataFrame:
    per_reading = description_terms(staged).groupBy("_reading", "term").agg(
        record_count().alias("_n"))
    return per_reading.groupBy("term").agg(F.sum("_n").cast("bigint").alias("occurrences"),
                                           record_count().alias("rows"))


def replayed_responses(responses: DataFrame) -> DataFrame:
    g = responses.groupBy("response_id").agg(
        record_count().alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("distinct_landings"))
    return g.where(F.col("deliveries") > 1)


def response_status_summary(responses: DataFrame) -> DataFrame:
    fetched_date = utc_date(F.col("fetched_at")).alias("fetched_date")
    return responses.groupBy(fetched_date, "status_code").agg(
        F.count_distinct("response_id").alias("responses"),
        record_count().alias("deliveries"))


def error_body_report(responses: DataFrame) -> DataFrame:
    """Per UTC landing date: deliveries, failed calls, unreadable bodies, error bodies."""
    parsed = parse_payloads(responses)
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    readable = is_complete_object("payload")

    def is_object(path: str) -> F.Column:
        as_map = F.try_variant_get(F.col("_body"), path, "map<string,variant>")
        return as_map.isNotNull()

    error_body = ok & readable & ~is_object("$.location") & ~is_object("$.current")
    landed_date = utc_date(F.col("landed_at"))
    return parsed.groupBy(landed_date.alias("landed_date")).agg(
        record_count().alias("deliveries"),
        F.sum((~ok).cast("int")).cast("bigint").alias("failed_status"),
        F.sum((ok & ~readable).cast("int")).cast("bigint").alias("unreadable"),
        F.sum(error_body.cast("int")).cast("bigint").alias("error_bodies"))


def landing_delays(responses: DataFrame, late_minutes: float = 60.0) -> DataFrame:
    """Per UTC landing date: deliveries, mean and longest fetch-to-landing delay in
    minutes, and deliveries that landed more than ``late_minutes`` after the fetch."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(60_000_000.0)
    rows = responses.select(utc_date(F.col("landed_at")).alias("landed_date"),
                            delay.alias("_delay"))
    return rows.groupBy("landed_date").agg(
        record_count().alias("deliveries"),
        F.avg("_delay").alias("mean_delay_minutes"),
        F.max("_delay").alias("max_delay_minutes"),
        F.sum((F.col("_delay") > F.lit(late_minutes)).cast("long")).alias("late_deliveries"))
