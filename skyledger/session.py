"""Session settings the jobs are written for, and the shared work folder.

Wall-clock columns are TIMESTAMP_NTZ and instants are shown in UTC.  Adaptive
execution is on so that shuffle partitions are coalesced and skewed join
partitions are split at run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # max(id) of the raw history from Parquet footers instead of a full scan
    "spark.sql.parquet.aggregatePushdown": "true",
}

# Static settings for long-running streams: keep keyed state in RocksDB
# (spills to local disk, checkpointed to shared storage) instead of the heap.
# A micro-batch then stores its changes, not the state files it has rewritten.
STREAMING_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "skyledger", master: str | None = None,
                  extra_conf: dict[str, str] | None = None,
                  streaming: bool = False) -> SparkSession:
    """A session with the settings above (and the streaming ones if asked for)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **(extra_conf or {})}
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when none is configured: iterative jobs and sinks need shared
    storage that survives the loss of an executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/skyledger-{purpose}-{uuid.uuid4().hex[:10]}"
