"""Tables on shared storage: scans, appends and atomic publishing.

Two kinds of table live under a caller-given root directory:

* An **append-only table** (the raw history) is a folder of Parquet files.
  Each append writes its own sub-folder ``batch=<key>``.  Writing the same key
  again replaces that sub-folder, so a replayed batch never appears twice.  A
  table may also include read-only locations (history stored elsewhere).
* A **published table** (staging, mart, readings) is rebuilt in full under a
  fresh version folder.  Only after that write has committed is a marker
  file ``_published/v=<version>`` created (one file-system call).  Readers
  take the newest marker, so they see the old or the new table, never a
  partial one, and a failed rebuild leaves the previous version in place.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system (no Spark job)."""
    fs, jvm_path = _fs(spark, path)
    return bool(fs.exists(jvm_path))


def _write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Creates a small file that must not exist yet (one create call)."""
    fs, jvm_path = _fs(spark, path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it is missing)."""
    return _list_names(spark, path)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jvm_path = _fs(spark, path)
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def new_version() -> str:
    """Sortable, unique version name: UTC milliseconds then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a Parquet table (a file or a folder) with an optional fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Reads table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return scan_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table: new batches under ``location``, plus optional
    read-only ``extra_locations`` that belong to the same table."""

    location: str
    schema: T.StructType | None = None
    extra_locations: tuple[str, ...] = field(default=())

    def ensure(self, spark: SparkSession) -> None:
        """Creates the table folder with an empty batch if it does not exist yet."""
        if self.schema is not None and not _exists(spark, self.location):
            empty = spark.createDataFrame([], self.schema)
            empty.write.mode("ignore").parquet(f"{self.location}/batch=_init")

    def read(self, spark: SparkSession) -> DataFrame:
        paths = list(self.extra_locations)
        if _exists(spark, self.location):
            paths.append(self.location)
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(self.location)
            return spark.createDataFrame([], self.schema)
        reader = spark.read.option("recursiveFileLookup", "true")
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def max_id(self, spark: SparkSession, id_col: str = "id") -> int:
        """The largest id stored, answered from Parquet footer statistics.

        Aggregate push-down needs the V2 Parquet reader, so this one query
        runs with it; the table's data pages are not read.
        """
        v1_sources = spark.conf.get("spark.sql.sources.useV1SourceList")
        settings = {
            "spark.sql.parquet.aggregatePushdown": "true",
            "spark.sql.sources.useV1SourceList": ",".join(
                s for s in v1_sources.split(",") if s.strip().lower() != "parquet"),
        }
        previous = {k: spark.conf.get(k) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            value = self.read(spark).agg(F.max(id_col)).first()[0]
        finally:
            for k, v in previous.items():
                spark.conf.set(k, v)
        return int(value) if value is not None else 0

    def write_batch(self, df: DataFrame, batch_key: str) -> int:
        """Writes one batch (replacing an earlier write of the same key); returns rows."""
        obs = Observation(f"append_{batch_key}_{uuid.uuid4().hex[:6]}")
        if self.schema is not None:
            df = df.select(*self.schema.names)
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").parquet(f"{self.location}/batch={batch_key}")
        return int(obs.get["rows"])

    def with_stored_schema(self, spark: SparkSession) -> AppendTable:
        """The table with the columns it has been given by ``add_columns``."""
        versions = _list_names(spark, f"{self.location}/_schema")
        if not versions:
            return self
        text = _read_text(spark, f"{self.location}/_schema/{max(versions)}")
        return replace(self, schema=T.StructType.fromJson(json.loads(text)))

    def add_columns(self, spark: SparkSession, *columns: T.StructField) -> AppendTable:
        """The table with more columns at its end; later jobs get them by ``with_stored_schema``.

        No stored file changes: Parquet files without a column read as NULL there. A
        column that exists with the same type is left alone, with another type it raises.
        """
        self.ensure(spark)
        table = self.with_stored_schema(spark)
        known = {f.name: f.dataType for f in table.schema}
        changed = [f.name for f in columns if known.get(f.name, f.dataType) != f.dataType]
        if changed:
            raise ValueError(f"columns exist with another type: {changed}")
        added = [f for f in columns if f.name not in known]
        if not added:
            return table
        schema = T.StructType([*table.schema, *added])
        _write_marker(spark, f"{self.location}/_schema/v={new_version()}", schema.json())
        return replace(self, schema=schema)

    def read_batch(self, spark: SparkSession, batch_key: str) -> DataFrame:
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(f"{self.location}/batch={batch_key}")

    def read_batches(self, spark: SparkSession, prefix: str) -> DataFrame:
        """All batches whose key starts with ``prefix``."""
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{self.location}/batch={prefix}*")


@dataclass(frozen=True)
class PublishedTable:
    name: str
    version: str
    path: str
    rows: int


# Data folders of the versions that this process has published.
_published_here: set[str] = set()


def _published_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of a published table, or None."""
    names = [n[len("v="):] for n in _list_names(spark, f"{_published_root(root, name)}/_published")
             if n.startswith("v=")]
    return max(names) if names else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the current version of a published table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name!r} has not been published under {root}")
    return spark.read.parquet(f"{_published_root(root, name)}/data/v={version}")


def publish_table(df: DataFrame, root: str, name: str) -> PublishedTable:
    """Writes ``df`` in full under a fresh version, then switches readers to it."""
    spark = df.sparkSession
    version = new_version()
    base = _published_root(root, name)
    data_path = f"{base}/data/v={version}"
    obs = Observation(f"publish_{name}_{version}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(data_path)
    rows = int(obs.get["rows"])
    # The commit point: readers switch to this version once its marker exists.
    _write_marker(spark, f"{base}/_published/v={version}", version)
    _published_here.add(data_path)
    return PublishedTable(name, version, data_path, rows)


def expire_versions(spark: SparkSession, root: str, name: str, keep: int = 1) -> list[str]:
    """Deletes all but the newest ``keep`` versions of a published table; returns those deleted.

    The current version always stays.  Only versions that this process published
    are deleted; those of other runs are left to whoever wrote them.  A version's
    marker goes first, so no reader picks a version whose files are going.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    base = _published_root(root, name)
    versions = sorted(n[len("v="):] for n in _list_names(spark, f"{base}/_published") if n.startswith("v="))
    outdated = [v for v in versions[:-keep] if f"{base}/data/v={v}" in _published_here]
    for version in outdated:
        for path in (f"{base}/_published/v={version}", f"{base}/data/v={version}"):
            fs, jvm_path = _fs(spark, path)
            fs.delete(jvm_path, True)
        _published_here.discard(f"{base}/data/v={version}")
    return outdated


def publish_if_missing(df: DataFrame, root: str, name: str, refresh: bool = False) -> str:
    """Publishes ``df`` only if the table does not exist yet or ``refresh`` is asked for.
    Returns the version that is current afterwards."""
    spark = df.sparkSession
    existing = current_version(spark, root, name)
    if existing is not None and not refresh:
        return existing
    return publish_table(df, root, name).version


@dataclass(frozen=True)
class DayTable:
    """A table in one folder per day, where a write replaces whole days.

    New folders are written aside; then one marker names the folder of every day.
    Readers take the newest marker, so they see all replaced days at once or none,
    and a failed write leaves the table as it was. Rows without a day share one folder.
    """

    root: str
    schema: T.StructType

    def folders(self, spark: SparkSession) -> dict[str, str]:
        """The current folder of each day."""
        markers = _list_names(spark, f"{self.root}/_published")
        return json.loads(_read_text(spark, f"{self.root}/_published/{max(markers)}")) if markers else {}

    def read(self, spark: SparkSession, days: list[str] | None = None) -> DataFrame:
        """All rows, or those of the given days."""
        paths = [path for day, path in self.folders(spark).items() if days is None or day in days]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace_days(self, rows: DataFrame, day: F.Column, days: list[str] | None = None) -> None:
        """Replaces the given days, or the whole table, by ``rows``; a day without rows goes."""
        spark, data = rows.sparkSession, f"{self.root}/data/v={new_version()}"
        named = rows.select(*self.schema.names, day_name(day).alias("_day"))
        named.hint("rebalance", "_day").write.partitionBy("_day").parquet(data)
        kept = {} if days is None else {d: path for d, path in self.folders(spark).items() if d not in days}
        written = {name[len("_day="):]: f"{data}/{name}" for name in _list_names(spark, data) if name.startswith("_day=")}
        _write_marker(spark, f"{self.root}/_published/v={new_version()}", json.dumps(kept | written))


def day_name(day: F.Column) -> F.Column:
    return F.coalesce(F.to_date(day).cast("string"), F.lit("none"))


def _logged(spark: SparkSession, log: AppendTable) -> list[str]:
    """Keys of the micro-batches in a log, oldest first."""
    prefix = "batch="
    return sorted(n[len(prefix):] for n in list_names(spark, log.location) if n.startswith(prefix + "e"))


def _unfolded(spark: SparkSession, log: AppendTable, root: str | None, name: str) -> tuple[list[DataFrame], list[str]]:
    """The newest snapshot of a log and the micro-batches after it, and the keys of these."""
    through, parts = "", []
    if root is not None and current_version(spark, root, name) is not None:
        snapshot = read_published(spark, root, name)
        through = snapshot.select("_through").first()[0]
        parts.append(snapshot.drop("_through"))
    newer = [key for key in _logged(spark, log) if key > through]
    if newer:
        parts.append(spark.read.parquet(*[f"{log.location}/batch={key}" for key in newer]))
    if not parts:
        raise FileNotFoundError(log.location)
    return parts, newer


def read_log(spark: SparkSession, log: AppendTable, root: str | None, name: str) -> DataFrame:
    """Every logged row that still counts: the newest snapshot and the micro-batches after it."""
    first, *rest = _unfolded(spark, log, root, name)[0]
    return first.unionByName(rest[0]) if rest else first


def fold_log(spark: SparkSession, log: AppendTable, root: str, name: str,
             combine: Callable[[DataFrame], DataFrame]) -> str | None:
    """Publishes a snapshot with one row per key of all micro-batches logged so far; returns the last of them."""
    keys = _logged(spark, log)
    if not keys:
        return None
    publish_table(combine(read_log(spark, log, root, name)).withColumn("_through", F.lit(keys[-1])), root, name)
    return keys[-1]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, kept as a log of changed rows.

    ``upsert`` writes the rows of a batch into a folder of their own, in ``buckets`` files,
    so a batch costs what its own rows cost, however large the table has grown. Readers fold
    the rows of a key into one with ``combine``, which must give the same row in whatever
    order and grouping it meets them (a min, max or sum). A replayed batch replaces its own
    folder, and is not read again once folded, so it changes nothing. Once as many batches wait as were folded before, and at least ``fold_after``,
    all are folded into a snapshot.
    """

    location: str
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 64
    fold_after: int = 16

    @property
    def log(self) -> AppendTable:
        return AppendTable(f"{self.location}/changes")

    def exists(self, spark: SparkSession) -> bool:
        return bool(_logged(spark, self.log))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows that ``combine`` folds, for readers that need few of the keys."""
        return read_log(spark, self.log, self.location, "folded")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.combine(self.rows(spark))

    def upsert(self, spark: SparkSession, rows: DataFrame, batch_key: str) -> DataFrame:
        """Adds the rows of a batch, or replaces what the batch wrote before; returns them as stored."""
        self.log.write_batch(rows.repartition(self.buckets), batch_key)
        waiting = len(_unfolded(spark, self.log, self.location, "folded")[1])
        if waiting >= max(self.fold_after, len(_logged(spark, self.log)) - waiting):
            fold_log(spark, self.log, self.location, "folded", self.combine)
        return self.log.read_batch(spark, batch_key)
