"""Runs of the writing jobs against a data folder, returning what they wrote.

The given folder's tables are read-only inputs.  New rows, published tables
and reports go to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``); the stored raw history joins the new rows as a
read-only part of the same raw table, so nothing is copied.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import mart_history
from skyledger.plans import jobs, reports
from skyledger.plans.withdrawal import WithdrawableHistory
from skyledger.schemas import DAILY_RUN_SCHEMA, MART_HISTORY_SCHEMA, QUARANTINE_SCHEMA, RAW_SCHEMA, RUN_LOG_SCHEMA
from skyledger.session import new_work_dir
from skyledger.sources.tables import AppendTable, publish_table, read_published


def raw_table(work: str, data_dir: str) -> AppendTable:
    """The raw history: stored rows in ``data_dir`` plus rows appended under ``work``."""
    return AppendTable(f"{work}/observations_raw", RAW_SCHEMA,
                       (f"{data_dir.rstrip('/')}/observations_raw.parquet",))


def quarantine_table(work: str) -> AppendTable:
    return AppendTable(f"{work}/quarantine", QUARANTINE_SCHEMA)


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed response; returns the appended raw rows."""
    work = new_work_dir(spark, "ingest")
    result = jobs.ingest(spark, reports.api_responses(spark, data_dir), raw_table(work, data_dir),
                         quarantine_table(work))
    return result.appended_rows


def quarantine_invalid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads good responses and returns the quarantined ones with their reason."""
    work = new_work_dir(spark, "quarantine")
    result = jobs.ingest(spark, reports.api_responses(spark, data_dir), raw_table(work, data_dir),
                         quarantine_table(work))
    return result.rejected_rows


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, staging and mart in one run; returns the per-step report."""
    work = new_work_dir(spark, "refresh")
    return jobs.refresh_all(spark, reports.api_responses(spark, data_dir),
                            raw_table(work, data_dir), f"{work}/tables", quarantine_table(work))


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh run whose step report is appended to the run log; returns the log."""
    work = new_work_dir(spark, "refresh-log")
    return jobs.refresh_and_log(spark, reports.api_responses(spark, data_dir),
                                raw_table(work, data_dir), f"{work}/tables",
                                AppendTable(f"{work}/run_log", RUN_LOG_SCHEMA),
                                quarantine_table(work))


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds staging in full under a fresh version, switches to it, returns it."""
    root = f"{new_work_dir(spark, 'staging')}/tables"
    publish_table(reports.staged(spark, data_dir), root, "observations_staged")
    return read_published(spark, root, "observations_staged")


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the mart in full under a fresh version, switches to it, returns it."""
    root = f"{new_work_dir(spark, 'mart')}/tables"
    publish_table(reports.location_summary(spark, data_dir), root, "location_summary")
    return read_published(spark, root, "location_summary")


def publish_table_atomically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes staging as 'observations_staged'; returns its name and row count."""
    work = new_work_dir(spark, "publish")
    published = publish_table(reports.staged(spark, data_dir), f"{work}/tables",
                              "observations_staged")
    return spark.createDataFrame([(published.name, published.rows)],
                                 "table_name string, row_count bigint")


def snapshot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the legacy readings table if missing; returns its rows."""
    work = new_work_dir(spark, "readings")
    return jobs.snapshot_readings(spark, reports.raw_history(spark, data_dir), f"{work}/tables")


def payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows rebuilt into service bodies and flattened again."""
    return jobs.payload_roundtrip(reports.staged(spark, data_dir))


def location_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every daily version of the mart; returns the history table."""
    history = AppendTable(f"{new_work_dir(spark, 'history')}/location_summary_history", MART_HISTORY_SCHEMA)
    mart_history.publish_history(reports.raw_history(spark, data_dir), history)
    return history.read(spark)


def ingest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed responses day by day, whole days only; returns the log of the runs."""
    work = new_work_dir(spark, "daily-runs")
    return jobs.ingest_daily_runs(spark, reports.api_responses(spark, data_dir), raw_table(work, data_dir),
                                  AppendTable(f"{work}/daily_runs", DAILY_RUN_SCHEMA))


def extend_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extends the raw history by wind direction, cloud cover and felt temperature; returns all its rows."""
    work = new_work_dir(spark, "extend")
    return jobs.extend_and_ingest(spark, reports.api_responses(spark, data_dir), raw_table(work, data_dir),
                                  quarantine_table(work)).read(spark)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and rows of the raw history, staging and mart, each read by its catalog name."""
    root = f"{new_work_dir(spark, 'catalog')}/tables"
    names = jobs.refresh_named_tables(spark, f"{data_dir.rstrip('/')}/observations_raw.parquet", root)
    found = [spark.table(name).agg(F.lit(name).alias("table_name"), F.lit(spark.table(name).columns).alias("column_names"),
                                   F.count("*").alias("row_count")) for name in names]
    return reduce(DataFrame.unionByName, found)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds staging and mart, tests both and keeps the failing rows; returns the failures of each test."""
    work = new_work_dir(spark, "data-tests")
    jobs.stage_and_publish(spark, raw_table(work, data_dir), f"{work}/tables")
    jobs.summarize_and_publish(spark, f"{work}/tables")
    return jobs.run_data_tests(spark, reports.locations(spark, data_dir), f"{work}/tables")


def withdraw_stored_period(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2025, 6, 1),
                           end: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Takes the rows stored in a period out of the history; returns the mart groups that this changes."""
    history = WithdrawableHistory(new_work_dir(spark, "withdraw"))
    history.store(reports.raw_history(spark, data_dir))
    return history.withdraw(spark, start, end)
