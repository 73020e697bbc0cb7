"""Whole tables that are replaced in one step.

A table's folder has two slots. A new version is written to the slot that isn't current, and counts once its last file, a
marker with the version's number, is there. So readers and restarts find the whole old table or the whole new one, however
a write ends, and the replaced version can still be read until the next one is written. One writer at a time.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.sources.storage import hadoop_path, read_text, write_text

SLOTS = ("slot_a", "slot_b")
MARKER = "_version_"
SCHEMA = "_schema.json"


def current_version(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version; (0, None) where there is none."""
    found = [(0, None)]
    for slot in SLOTS:
        path, fs = hadoop_path(spark, table, slot)
        for file in fs.listStatus(path) if fs.exists(path) else []:
            name = file.getPath().getName()
            if name.startswith(MARKER):
                found.append((int(name.removeprefix(MARKER)), os.path.join(table, slot)))
    return max(found, key=lambda version: version[0])


def replace_table(rows: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
    """Make ``rows`` the whole content of ``table``, with their columns, and read them back.

    They may be computed from the table itself. No rows give an empty table with their columns.
    """
    spark = rows.sparkSession
    number, folder = current_version(spark, table)
    target = next(path for path in (os.path.join(table, slot) for slot in SLOTS) if path != folder)
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
    write_text(spark, os.path.join(target, SCHEMA), rows.schema.json())
    write_text(spark, os.path.join(target, f"{MARKER}{number + 1}"), "")
    return read_version(spark, target)


def read_version(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of one version, in the column order in which they were written."""
    schema = T.StructType.fromJson(json.loads(read_text(spark, os.path.join(folder, SCHEMA))))
    return spark.read.schema(schema).parquet(folder).select(*(f"`{name}`" for name in schema.names))


def read_whole(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of ``table``; raises where there is none."""
    _, folder = current_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"no complete version of table {table}")
    return read_version(spark, folder)
