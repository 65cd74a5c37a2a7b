"""Deduplication of the raw history into staging, and reports about what it drops.

Staging keeps one row per (location_name, observation_timestamp): the row with
the lowest id.  NULL equals NULL in both key columns and text compares
exactly.  Country and region are not part of the key.

Scale notes.  A single key may hold a large share of the history (error bodies
all share the key (NULL, NULL), and a popular place can dominate a minute).
So nothing here gathers one key's rows into one task:

* ``stage`` keeps the lowest id with ``row_number() == 1`` over (key, id).
  Spark turns this into a group limit applied on each map task before the
  shuffle (``WindowGroupLimit``), so a hot key ships one row per map task,
  not all of its rows.
* ``number_within_key`` numbers rows per key by splitting each key into chunks
  of at most ``chunk_size`` consecutive ids.  Rows are numbered inside their
  chunk, and each chunk adds the row count of the key's earlier chunks.  The
  per-chunk table has one row per (key, chunk), so a hot key becomes many
  bounded groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.parsing import ingest_date
from skyledger.schemas import DATA_COLUMNS, DEDUP_KEY, RAW_SCHEMA, STAGING_RENAMES

DEFAULT_CHUNK_SIZE = 1 << 20

def rename_measures(raw: DataFrame) -> DataFrame:
    """Raw names to staging names (temperature, humidity, precipitation)."""
    return raw.withColumnsRenamed(STAGING_RENAMES)


def readings(raw: DataFrame) -> DataFrame:
    """Legacy readings: every raw row under staging names, id dropped, full created_at."""
    return rename_measures(raw.drop("id"))


def keep_lowest_id(raw: DataFrame, key: tuple[str, ...] = DEDUP_KEY) -> DataFrame:
    """One raw row per key, the one with the lowest id (all raw columns kept)."""
    w = Window.partitionBy(*key).orderBy(F.col("id"))
    ranked = raw.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def stage(raw: DataFrame) -> DataFrame:
    """The staging table: lowest-id row per (name, local minute), staging names, ingest date."""
    kept = keep_lowest_id(raw.select(*RAW_SCHEMA.names))
    out = rename_measures(kept.drop("id")).withColumn("created_at", ingest_date(F.col("created_at")))
    return out


def staged_with_id(raw: DataFrame) -> DataFrame:
    """Staging rows that still carry the surviving raw id (for reports that need it)."""
    kept = keep_lowest_id(raw.select(*RAW_SCHEMA.names))
    return rename_measures(kept).withColumn("created_at", ingest_date(F.col("created_at")))


def number_within_key(df: DataFrame, key: tuple[str, ...] = DEDUP_KEY,
                      order_col: str = "id", chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Adds ``row_num`` (1 + rows of the same key with a lower ``order_col``) and
    ``kept_id`` (the key's lowest ``order_col``).  ``order_col`` must be unique."""
    kn = [F.col(c).isNull().alias(f"_k{i}n") for i, c in enumerate(key)]
    kv = [F.coalesce(F.col(c), F.lit(_DEFAULTS[df.schema[c].dataType.typeName()])
                     .cast(df.schema[c].dataType)).alias(f"_k{i}v") for i, c in enumerate(key)]
    key_cols = [f"_k{i}{s}" for i in range(len(key)) for s in ("n", "v")]
    chunk = F.floor(F.col(order_col) / F.lit(chunk_size)).alias("_chunk")
    part_cols = key_cols + ["_chunk"]
    base = df.select("*", *kn, *kv, chunk)

    local_w = Window.partitionBy(*part_cols).orderBy(F.col(order_col))
    local = base.withColumn("_local", F.row_number().over(local_w))

    per_chunk = base.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_n"),
                                             F.min(order_col).alias("_first"))
    key_w = Window.partitionBy(*key_cols).orderBy("_chunk")
    offsets = per_chunk.select(
        *part_cols,
        F.coalesce(F.sum("_n").over(key_w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.first("_first").over(key_w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("kept_id"))

    joined = local.join(offsets, part_cols, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_local")).alias("row_num"),
        F.col("kept_id"))


# Stand-in values for NULL key parts; the is-NULL flag keeps them distinct
# from real values.
_DEFAULTS = {"string": "", "timestamp_ntz": "1970-01-01 00:00:00",
             "timestamp": "1970-01-01 00:00:00", "date": "1970-01-01",
             "long": 0, "integer": 0, "double": 0.0, "boolean": False}


def rank_duplicates(raw: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """id, name, local minute and row_num within (name, minute) in id order."""
    slim = raw.select("id", *DEDUP_KEY)
    return number_within_key(slim, chunk_size=chunk_size).select(
        "id", *DEDUP_KEY, F.col("row_num").cast("int").alias("row_num"))


def dropped_duplicates(raw: DataFrame) -> DataFrame:
    """Raw rows staging discards, each with the id of the row kept for its key.

    Only keys stored more than once are joined back, so the joined table is as
    short as the list of repeated keys.
    """
    repeated = raw.groupBy(*[F.col(c).alias(f"_{c}") for c in DEDUP_KEY]).agg(
        F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DEDUP_KEY]
    return raw.join(repeated, [*same_key, F.col("id") > F.col("kept_id")]).select(*RAW_SCHEMA.names, "kept_id")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Keys whose rows disagree in any of the other 21 data columns."""
    others = [c for c in DATA_COLUMNS if c not in DEDUP_KEY]
    grouped = raw.groupBy(*DEDUP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*others)).alias("variants"),
        F.min("id").alias("kept_id"))
    return grouped.where((F.col("rows") >= 2) & (F.col("variants") > 1))


def cross_country_collisions(raw: DataFrame) -> DataFrame:
    """Keys (both parts known) whose rows report two or more countries, NULL being one."""
    rows = raw.where(F.col("location_name").isNotNull()
                     & F.col("observation_timestamp").isNotNull())
    grouped = rows.groupBy(*DEDUP_KEY).agg(
        F.count_distinct(F.struct("location_country")).alias("countries"),
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("id", "location_country")).getField("location_country")
        .alias("kept_country"))
    return grouped.where(F.col("countries") >= 2)
