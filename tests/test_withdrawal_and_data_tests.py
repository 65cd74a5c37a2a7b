"""Withdrawing a stored period, and tests of table contents."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators import data_tests, dedup, summary
from skyledger.plans import reports, reports_sql, runs
from skyledger.plans.withdrawal import WithdrawableHistory
from skyledger.sources.tables import read_published

from helpers import assert_matches_sql, assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, statement", [(runs.run_data_tests, reports_sql.DATA_TESTS_SQL),
                                            (runs.withdraw_stored_period, reports_sql.WITHDRAWN_PERIOD_SQL)])
def test_equals_its_sql(spark, data_root, folder, run, statement):
    path = str(data_root / folder)
    assert_matches_sql(run(spark, path), duck(path), statement)


def test_withdrawn_rows_are_kept_and_the_run_can_be_repeated(spark, sf0001, scratch_dir, monkeypatch):
    raw = reports.raw_history(spark, sf0001)
    history = WithdrawableHistory(scratch_dir)
    history.store(raw)
    # the limits fall inside months, so rows of the same month stay and leave
    start, end = dt.datetime(2025, 6, 3, 7, 30), dt.datetime(2025, 8, 9, 12)
    leaving = raw.where("created_at >= timestamp_ntz'2025-06-03 07:30:00' AND created_at < timestamp_ntz'2025-08-09 12:00:00'")
    staying = raw.join(leaving, "id", "left_anti")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(WithdrawableHistory, "publish", stop)
        with pytest.raises(RuntimeError):
            history.withdraw(spark, start, end)
    assert history.raw.read(spark).count() == raw.count()

    assert history.withdraw(spark, start, end).count() > 0
    assert_same_rows(rows_of(history.withdrawn.read(spark)), rows_of(leaving))
    assert_same_rows(rows_of(history.raw.read(spark)), rows_of(staying.select(*raw.columns)))
    assert_same_rows(rows_of(read_published(spark, scratch_dir, "location_summary")),
                     rows_of(summary.location_summary(dedup.stage(staying))))
    assert history.withdraw(spark, start, end).count() == 0
    assert history.withdrawn.read(spark).count() == leaving.count()


def test_failing_rows_are_kept_once_for_each_test(spark):
    # made-up readings: the second breaks both tests, the third holds NULL, the fourth NaN
    rows = spark.createDataFrame([("a", 5.0), (None, 99.0), ("b", None), ("c", float("nan"))], "name string, level double")
    tests = data_tests.not_null("name"), data_tests.in_range("level", 0, 5), data_tests.not_null("level")
    failing = data_tests.failing_rows(rows, tests)
    assert sorted((str(r["name"]), r["column_name"], r["test"]) for r in failing.collect()) == [
        ("None", "level", "in_range"), ("None", "name", "not_null"), ("b", "level", "not_null"), ("c", "level", "in_range")]
    counts = {(r["column_name"], r["test"]): (r["failures"], r["passed"])
              for r in data_tests.count_failures(failing.where("name = 'b'"), "rows", tests).collect()}
    assert counts == {("name", "not_null"): (0, True), ("level", "in_range"): (0, True), ("level", "not_null"): (1, False)}
