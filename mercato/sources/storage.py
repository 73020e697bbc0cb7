"""Writing warehouse tables by partition, report histories and load checks.

Tables are parquet folders partitioned by a day column. Writing day D
replaces that day's partition folder only: a rerun gives the same files, an
empty result leaves the partition empty, and every other day is untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import as_date

DEFAULT_FORMAT = "parquet"
DEFAULT_COMPRESSION = "snappy"


def hadoop_path(spark: SparkSession, *parts: str):
    """A path in whatever store it lies in, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create or replace a small file."""
    path, fs = hadoop_path(spark, file)
    out = fs.create(path, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, file: str) -> str:
    path, fs = hadoop_path(spark, file)
    stream = fs.open(path)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text


def partition_dir(table: str, day, column: str = "ds") -> str:
    return os.path.join(table, f"{column}={as_date(day).isoformat()}")


def write_partition(
    df: DataFrame,
    table: str,
    day,
    column: str = "ds",
    sub_partition: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    compression: str = DEFAULT_COMPRESSION,
) -> str:
    """Replace partition ``column=day`` of ``table`` with ``df`` (its rows, any ``column`` value dropped).

    ``sub_partition`` partitions the day's rows further (for example facts of
    one load day by their business date), so readers can prune on either key.
    The write overwrites exactly the day's folder, which makes reruns and
    restarts idempotent.
    """
    rows = df.drop(column) if column in df.columns else df
    writer = rows.write.mode("overwrite").format(fmt).option("compression", compression)
    if sub_partition:
        writer = writer.partitionBy(sub_partition)
    target = partition_dir(table, day, column)
    writer.save(target)
    return target


def write_table(df: DataFrame, table: str, partition_by: str | None = None, fmt: str = DEFAULT_FORMAT,
                compression: str = DEFAULT_COMPRESSION) -> str:
    """Replace a whole table (dimensions and full rebuilds)."""
    writer = df.write.mode("overwrite").format(fmt).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(table)
    return table


def table_exists(spark: SparkSession, table: str) -> bool:
    path, fs = hadoop_path(spark, table)
    return bool(fs.exists(path))


def partition_exists(spark: SparkSession, table: str, day, column: str = "ds") -> bool:
    return table_exists(spark, os.path.join(partition_dir(table, day, column), "_SUCCESS"))


def read_table(spark: SparkSession, table: str, schema=None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a warehouse table; partition folders become columns (``ds=...`` as dates)."""
    reader = spark.read.format(fmt).option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table)


def read_partition(spark: SparkSession, table: str, day, column: str = "ds", fmt: str = DEFAULT_FORMAT) -> DataFrame:
    df = read_table(spark, table, fmt=fmt)
    return df.where(F.col(column) == F.lit(as_date(day)))


def replace_report_day(report: DataFrame, table: str, day, column: str = "dt") -> str:
    """Store a report's rows for ``day``: each distinct row once, other days kept as they were."""
    return write_partition(report.distinct(), table, day, column=column)


def readback(df: DataFrame, day, order_by: str = "id", n: int = 5, column: str = "ds") -> DataFrame:
    """Load check: up to ``n`` rows of partition ``day`` in ``order_by`` order (a top-n, not a full sort)."""
    return df.where(F.col(column) == F.lit(as_date(day))).orderBy(order_by).limit(n)
