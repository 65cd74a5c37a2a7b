"""Laws of deduplication that hold on any input."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import dedup, summary
from skyledger.plans import reports


def test_chunked_numbering_equals_a_plain_window(spark, sf001):
    raw = reports.raw_history(spark, sf001)
    # tiny chunks force every key across many chunks
    chunked = dedup.rank_duplicates(raw, chunk_size=7)
    w = Window.partitionBy("location_name", "observation_timestamp").orderBy("id")
    plain = raw.select("id", "location_name", "observation_timestamp",
                       F.row_number().over(w).alias("row_num"))
    assert chunked.exceptAll(plain).count() == 0 and plain.exceptAll(chunked).count() == 0


def test_dropped_rows_point_at_the_kept_row(spark, sf001):
    raw = reports.raw_history(spark, sf001)
    dropped = dedup.dropped_duplicates(raw)
    staged = dedup.staged_with_id(raw)
    assert dropped.count() + staged.count() == raw.count()
    kept_ids = staged.select(F.col("id").alias("kept_id"))
    assert dropped.join(kept_ids, "kept_id", "left_anti").count() == 0
    assert dropped.where(F.col("id") <= F.col("kept_id")).count() == 0


def test_staging_keys_unique_and_counts_add_up(spark, sf001):
    staged = reports.staged(spark, sf001)
    keys = staged.select("location_name", "observation_timestamp")
    assert keys.count() == keys.distinct().count()
    mart = summary.location_summary(staged)
    assert mart.agg(F.sum("record_count")).first()[0] == staged.count()


def test_replaying_rows_leaves_staging_and_mart_unchanged(spark, sf001):
    raw = reports.raw_history(spark, sf001)
    top = raw.agg(F.max("id")).first()[0]
    replay = raw.withColumn("id", F.col("id") + F.lit(top))
    once = dedup.stage(raw)
    twice = dedup.stage(raw.unionByName(replay))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repartitioning_keeps_the_same_survivors(spark, sf001):
    raw = reports.raw_history(spark, sf001)
    a = dedup.staged_with_id(raw).select("id")
    b = dedup.staged_with_id(raw.repartition(13)).select("id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rules_with_only_the_default_rule_equal_the_fixed_correction(spark, sf001):
    staged = reports.staged(spark, sf001)
    rules = spark.createDataFrame([(1, "Delhi", "India", "New Delhi")],
                                  "rule_id long, location_name string, country string, region string")
    a = summary.summarize_locations(summary.correct_with_rules(staged, rules))
    b = summary.location_summary(staged)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rule_region_may_become_null_and_lowest_rule_wins(spark):
    staged = spark.createDataFrame(
        [("Anjunha", "Elsewhere", "R"), ("Anjunha", None, "R"), ("Other", "X", "Y"),
         ("Arsk", "Far", "Z")],
        "location_name string, location_country string, location_region string")
    rules = spark.createDataFrame(
        [(15, "Anjunha", "Finwenstan", None), (2, "Anjunha", "Zoholora", "Belnor"),
         (3, "Arsk", "Near", None)],
        "rule_id long, location_name string, country string, region string")
    got = sorted((tuple(r) for r in summary.correct_with_rules(staged, rules).collect()), key=str)
    assert got == sorted([("Anjunha", None, "R"), ("Anjunha", "Zoholora", "Belnor"),
                          ("Other", "X", "Y"), ("Arsk", "Near", None)], key=str)
