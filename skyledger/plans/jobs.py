"""Jobs that write: ingest responses, publish staging and mart, run the daily refresh.

Writes go to caller-given folders on shared storage (see ``skyledger.sources.tables``).
Ingest never shuffles the responses: validation, flattening and id assignment
are per-row projections, and the only collected data is one row count per
input partition, used to hand out dense ids.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import data_tests, dedup, summary
from skyledger.schemas import DATA_COLUMNS, Field, MART_SCHEMA, OPTIONAL_COLUMNS, OPTIONAL_FIELDS, RAW_SCHEMA, STAGING_SCHEMA
from skyledger.sources import payloads
from skyledger.sources.catalog import register_table
from skyledger.sources.tables import AppendTable, PublishedTable, new_version, \
    publish_if_missing, publish_table, read_published

QUARANTINE_COLUMNS = ("response_id", "landed_at", "status_code", "payload", "reason")


@dataclass
class IngestResult:
    batch_key: str
    appended: int
    rejected: int
    appended_rows: DataFrame
    rejected_rows: DataFrame


def assign_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Adds dense, unique ids starting at ``first_id``, in partition order.

    One small aggregate counts the rows of each input partition; each row's id
    is its partition's offset plus its position inside the partition.  The
    input must be deterministic (a file scan and projections are).
    """
    tagged = df.select("*", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_mono"))
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    rows = [0] * (counts[-1][0] + 1 if counts else 1)
    for part, n in counts:
        rows[part] = n
    # One array literal, read by position: an id costs the same however many partitions there are.
    offsets = F.lit(list(itertools.accumulate(rows, initial=0))).cast("array<bigint>")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    new_id = F.lit(first_id) + offsets[F.col("_part")] + within
    return tagged.withColumn("id", new_id.cast("bigint")).drop("_part", "_mono")


def _batch_time(at: dt.datetime | None) -> F.Column:
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def new_batch_key() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def ingest(spark: SparkSession, responses: DataFrame, raw: AppendTable,
           rejects: AppendTable | None = None, batch_key: str | None = None,
           created_at: dt.datetime | None = None,
           optional: tuple[Field, ...] = ()) -> IngestResult:
    """Appends every loadable response as one raw row; reports the others.

    Each response is its own all-or-nothing batch: a rejected one appends
    nothing.  Redelivered responses are appended again (no upsert).  New ids
    are unique and above every stored id; ``created_at`` is the batch time.
    Writing the same ``batch_key`` again replaces that batch instead of adding it.
    ``optional`` fields fill columns that the raw table has been extended by.
    """
    batch_key = batch_key or new_batch_key()
    raw.ensure(spark)
    # Parse once: the id count, the appended rows and the rejects all read
    # this batch, which keeps the text of rejected bodies only.  A lost block
    # is recomputed from the responses.
    checked = payloads.with_rejection(responses).select(
        "response_id", "landed_at", "status_code", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        "reason", *payloads.flatten_columns(), *payloads.optional_columns(optional)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = checked.where(F.col("reason").isNull()).drop(*QUARANTINE_COLUMNS)
        first_id = raw.max_id(spark) + 1
        rows = assign_ids(good, first_id).withColumn("created_at", _batch_time(created_at))
        appended = raw.write_batch(rows.select(*RAW_SCHEMA.names, *[f.raw for f in optional]), batch_key)
        rejected_rows = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        rejected = 0
        if rejects is not None:
            rejects.ensure(spark)
            rejected = rejects.write_batch(rejected_rows, batch_key)
            rejected_rows = rejects.read_batch(spark, batch_key)
    finally:
        checked.unpersist()
    return IngestResult(batch_key, appended, rejected, raw.read_batch(spark, batch_key),
                        rejected_rows)


def ingest_daily_runs(spark: SparkSession, responses: DataFrame, raw: AppendTable, log: AppendTable,
                      before: dt.date | None = None) -> DataFrame:
    """Loads each day's landed responses as a whole or not at all; returns the log of all runs.

    A run is a calendar day (UTC) of landed_at. If one of its responses cannot be loaded,
    none is, and the log names the one with the lowest response_id and its fault. Logged
    days are not tried again. ``before`` leaves days from that date on to later calls, for
    instance today, whose responses are still landing.

    All days are decided in one pass. Ids follow the landing time, as if each day had run
    on its own. The appended batch is named for the first of its days, so a call that
    failed before it logged its runs can be repeated and replaces what it wrote.
    """
    log.ensure(spark)
    raw.ensure(spark)
    day = F.date_from_unix_date(F.expr("unix_seconds(landed_at) div 86400").cast("int"))
    logged = [row[0] for row in log.read(spark).select("run_date").distinct().collect()]
    waiting = responses.withColumn("run_date", day).where(~F.col("run_date").isin(logged))
    if before is not None:
        waiting = waiting.where(F.col("run_date") < F.lit(before))
    checked = payloads.with_rejection(waiting).select(
        "run_date", "landed_at", "response_id", "reason", *payloads.flatten_columns()).persist(StorageLevel.MEMORY_AND_DISK)
    fault = F.min(F.when(F.col("reason").isNotNull(), F.struct("response_id", "reason")))
    runs = checked.groupBy("run_date").agg(
        F.count("*").alias("responses"), F.count("reason").alias("rejected"), fault.alias("fault")).select(
        "run_date", F.when(F.col("rejected") == 0, "ok").otherwise("failed").alias("status"), "responses",
        F.when(F.col("rejected") == 0, F.col("responses")).otherwise(0).alias("appended"), "rejected",
        F.concat(F.lit("response "), "fault.response_id", F.lit(": "), "fault.reason").alias("error")).checkpoint()
    if runs.isEmpty():
        checked.unpersist()
        return log.read(spark)
    accepted = (checked.join(runs.where("status = 'ok'").select("run_date"), "run_date", "left_semi")
                .orderBy("landed_at", "response_id").checkpoint())
    checked.unpersist()
    rows = assign_ids(accepted, raw.max_id(spark) + 1).withColumn("created_at", _batch_time(None))
    first = runs.agg(F.min("run_date")).first()[0]
    raw.write_batch(rows, f"runs-from-{first}")
    log.write_batch(runs, f"from-{first}")
    return log.read(spark)


def extend_and_ingest(spark: SparkSession, responses: DataFrame, raw: AppendTable,
                      rejects: AppendTable | None = None) -> AppendTable:
    """Gives the raw table the optional columns and loads the responses with them."""
    wider = raw.add_columns(spark, *OPTIONAL_COLUMNS)
    ingest(spark, responses, wider, rejects, optional=OPTIONAL_FIELDS)
    return wider


def refresh_named_tables(spark: SparkSession, raw_location: str, root: str) -> tuple[str, ...]:
    """Rebuilds staging and mart and makes them and the raw history readable by name.

    Each table is built from the one before it, read by its name. The names stay the same
    from refresh to refresh and always stand for complete tables.
    """
    names = "observations_raw", "observations_staged", "location_summary"
    register_table(spark, names[0], raw_location, RAW_SCHEMA)
    register_table(spark, names[1], publish_table(dedup.stage(spark.table(names[0])), root, names[1]).path, STAGING_SCHEMA)
    register_table(spark, names[2], publish_table(summary.location_summary(spark.table(names[1])), root, names[2]).path, MART_SCHEMA)
    return names


def stage_and_publish(spark: SparkSession, raw: AppendTable, root: str,
                      name: str = "observations_staged") -> PublishedTable:
    """Rebuilds staging from the whole raw history and switches readers to it."""
    return publish_table(dedup.stage(raw.read(spark)), root, name)


def summarize_and_publish(spark: SparkSession, root: str, staging_name: str = "observations_staged",
                          name: str = "location_summary") -> PublishedTable:
    """Rebuilds the mart from the published staging table and switches readers to it."""
    staged = read_published(spark, root, staging_name)
    return publish_table(summary.location_summary(staged), root, name)


def run_data_tests(spark: SparkSession, locations: DataFrame, root: str) -> DataFrame:
    """Tests the published staging table and mart; returns the failures of each test.

    Failing rows are published beside each table as ``<name>_failures``, in full, with the
    column and test they break. A failed test stops neither the others nor the caller.
    """
    staged = data_tests.with_listed_name(read_published(spark, root, "observations_staged"), locations)
    mart = read_published(spark, root, "location_summary")
    publish_table(data_tests.failing_rows(staged, data_tests.STAGING_TESTS).drop("listed_name"), root, "observations_staged_failures")
    publish_table(data_tests.failing_rows(mart, data_tests.MART_TESTS), root, "location_summary_failures")
    return data_tests.count_failures(
        read_published(spark, root, "observations_staged_failures"), "staging", data_tests.STAGING_TESTS).unionByName(
        data_tests.count_failures(read_published(spark, root, "location_summary_failures"), "mart", data_tests.MART_TESTS))


def refresh_all(spark: SparkSession, responses: DataFrame, raw: AppendTable, root: str,
                rejects: AppendTable | None = None) -> DataFrame:
    """Ingest, rebuild staging, rebuild the mart; one report row per step.

    A failed step stops the run and marks later steps 'skipped'.  Staging and
    mart are published atomically, so a failure leaves the previous versions
    readable.
    """
    steps = [
        ("ingest", lambda: ingest(spark, responses, raw, rejects).appended),
        ("staging", lambda: stage_and_publish(spark, raw, root).rows),
        ("mart", lambda: summarize_and_publish(spark, root).rows),
    ]
    report, failed = [], False
    for name, run in steps:
        if failed:
            report.append((name, "skipped", None, None))
            continue
        start = time.monotonic()
        try:
            rows = int(run())
            report.append((name, "ok", rows, time.monotonic() - start))
        except Exception:
            logging.getLogger(__name__).exception("refresh step %s failed", name)
            failed = True
            report.append((name, "failed", None, time.monotonic() - start))
    return spark.createDataFrame(report, "step string, status string, rows bigint, seconds double")


def refresh_and_log(spark: SparkSession, responses: DataFrame, raw: AppendTable, root: str,
                    log: AppendTable, rejects: AppendTable | None = None) -> DataFrame:
    """Runs ``refresh_all`` and appends its step report to ``log``; returns the log.

    Each run is one batch of the log under a sortable run id, with the run's
    start time, so step times and row counts can be compared across runs.
    """
    run_id = new_version()
    started = dt.datetime.now(dt.timezone.utc)
    report = refresh_all(spark, responses, raw, root, rejects)
    log.ensure(spark)
    log.write_batch(report.select(F.lit(run_id).alias("run_id"),
                                  F.lit(started).cast("timestamp").alias("started_at"),
                                  "step", "status", "rows", "seconds"), run_id)
    return log.read(spark)


def snapshot_readings(spark: SparkSession, raw: DataFrame, root: str,
                      refresh: bool = False) -> DataFrame:
    """The legacy readings table, stored if missing and replaced only on refresh."""
    publish_if_missing(dedup.readings(raw), root, "weather_readings", refresh=refresh)
    return read_published(spark, root, "weather_readings")


def payload_roundtrip(staged: DataFrame) -> DataFrame:
    """Rebuilds a service body from each staged row and flattens it again (raw names)."""
    bodies = payloads.build_payloads(staged)
    flat = payloads.flatten_payloads(bodies, keep=())
    return flat.select(*DATA_COLUMNS)
