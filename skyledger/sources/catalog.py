"""Fixed catalog names for tables whose files lie in changing folders.

A name is an external table in the session's catalog. Registering it again points it at
the new folder in one step, so readers by name see the old table or the new one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def register_table(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Makes the Parquet files under ``location`` readable as ``name``.

    Columns that the name lacks are added at its end. A name that already stands for
    something else, such as a view or a table that keeps its own files, raises.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, location, "parquet", schema, recursiveFileLookup="true")
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name!r} is in use for something else than an external table")
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"ALTER TABLE {quoted} SET LOCATION {_literal(location)}")
    known = spark.table(name).columns
    added = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in known]
    if added:
        spark.sql(f"ALTER TABLE {quoted} ADD COLUMNS ({', '.join(added)})")
    spark.catalog.refreshTable(name)


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
