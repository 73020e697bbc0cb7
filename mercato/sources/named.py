"""Tables of a database in Spark's catalog, addressed by name."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import as_date
from mercato.sources.storage import table_exists
from mercato.sources.tables import table_path


class Database:
    """Reads and writes ``<database>.<table>``; a table that doesn't exist raises, it never counts as empty.

    New tables are parquet folders under ``location``. A catalog that lives only as long as its session finds the rows of
    earlier sessions there again.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.name, self.location = spark, name, location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self._full(table))

    def _full(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def register(self, root: str, tables: Iterable[str]) -> None:
        """Make source tables stored under ``root`` known by their names; those known already stay as they are."""
        for table in tables:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._full(table)} USING parquet OPTIONS (path '{table_path(root, table)}')")

    def put(self, rows: DataFrame, table: str, day=None, column: str = "ds") -> None:
        """Write ``rows`` as partition ``day`` of a table, or as the whole table without ``day``; creates it if absent.

        Values go to the column of the same name, whatever order the table has them in. Other days stay as they are.
        """
        rows = rows.drop(column) if day else rows
        if not self.spark.catalog.tableExists(self._full(table)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            split = f"PARTITIONED BY (`{column}` date)" if day else ""
            folder = os.path.join(self.location, table)
            known = table_exists(self.spark, folder)
            self.spark.sql(f"CREATE TABLE {self._full(table)} ({columns}) USING parquet {split} LOCATION '{folder}'")
            if day and known:
                self.spark.sql(f"ALTER TABLE {self._full(table)} RECOVER PARTITIONS")
        part = f"PARTITION (`{column}` = DATE'{as_date(day).isoformat()}')" if day else ""
        self.spark.sql(f"INSERT OVERWRITE TABLE {self._full(table)} {part} BY NAME SELECT * FROM {{rows}}", rows=rows)

    def day(self, table: str, day, column: str = "ds") -> DataFrame:
        """Partition ``day`` of a table, without the partition column."""
        return self[table].where(F.col(column) == F.lit(as_date(day))).drop(column)
