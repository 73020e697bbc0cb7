"""The warehouse folder: one table per job, and a manifest of what is finished.

Tables of a day are partitions that a rerun replaces. Whole tables are replaced in one step and remember the day they
stand for. A job's manifest entry for a day holds its number of rows and its table's schema. It is written last and
emptied before a rerun, so whatever a stop leaves half done is done again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import as_date
from mercato.session import warehouse_dir
from mercato.sources.storage import hadoop_path, partition_dir, partition_exists, read_text, write_partition, write_text
from mercato.sources.tables import SOURCE_TABLES, Sources, table_path
from mercato.sources.versions import current_version, read_whole, replace_table

AS_OF = "_AS_OF_"
WHOLE = ("table", "flow")  # layouts whose every run replaces the whole table
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32  # days that a task writes side by side; rows of further days are sorted first
DAY_COLUMNS = {"facts": ["ds", "date_id"], "day": ["ds"], "report": ["dt"]}


@dataclass(frozen=True)
class Job:
    """A table: how a run builds its rows for a day, how they are stored, and the stored tables that it reads.

    ``layout`` is "table" (one whole table), "flow" (the same, partitioned by its column ds), "day" (partition ds=D), "facts"
    (ds=D, then date_id) or "report" (dt=D).
    """

    name: str
    build: Callable[[object], DataFrame]
    layout: str
    needs: tuple[str, ...] = ()

    def schema(self, rows: DataFrame) -> T.StructType:
        """Schema of the stored table: the columns of ``rows`` with those that partition it last."""
        days = DAY_COLUMNS.get(self.layout, [])
        return T.StructType([f for f in rows.schema.fields if f.name not in days] + [T.StructField(c, T.DateType()) for c in days])


class Warehouse:
    """Warehouse tables for one set of source tables, under one folder."""

    def __init__(self, spark: SparkSession, root: str, target: str | None = None):
        self.spark = spark
        self.root = root
        self.src = Sources(spark, root)
        if target is None:
            path, fs = hadoop_path(spark, root)
            tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
            target = os.path.join(warehouse_dir(spark), tag)
        self.target = target
        self._replaced: int | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.target, name)

    # ------------------------------------------------------------ tables

    def write(self, job: Job, rows: DataFrame, day) -> int:
        """Write ``rows`` as the job's table for ``day``, with its manifest entry; returns their number.

        The number is an observed metric of the write itself, so it costs no second pass over the data.
        """
        schema = job.schema(rows)
        self.reopen(job.name, day)
        if job.layout == "report":
            rows = rows.drop("dt").distinct()
        observed = Observation(f"{job.name}_rows")
        rows = rows.observe(observed, F.count(F.lit(1)).alias("rows"))
        if job.layout in WHOLE:
            table = self.whole_path(job.name, day)
            replace_table(rows, table, partition_by="ds" if job.layout == "flow" else None)
            self.mark_day(table, day)
        else:
            write_partition(rows, self.path(job.name), day, column=DAY_COLUMNS[job.layout][0],
                            sub_partition="date_id" if job.layout == "facts" else None)
        count = int(observed.get["rows"])
        self.record(day, job.name, count, schema)
        return count

    def write_days(self, job: Job, rows: DataFrame, days: Iterable, gathered: bool = False) -> None:
        """Write the partitions ``days`` of a table by day in one pass; ``rows`` have the day in ``ds``.

        Rows of a day are brought together first, large days in several parts, so that few files are written. ``gathered``
        rows are written where they are: their tasks have many rows of each day already, and keep a file open for each.
        """
        days, schema = sorted(days), job.schema(rows)
        for day in days:
            self.reopen(job.name, day)
        open_files = self.spark.conf.get(OPEN_FILES_SETTING)
        if gathered:
            self.spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
        else:
            rows = rows.hint("rebalance", *DAY_COLUMNS[job.layout])
        try:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_COLUMNS[job.layout])
             .parquet(self.path(job.name)))
        finally:
            self.spark.conf.set(OPEN_FILES_SETTING, open_files)
        stored = self.spark.read.schema(schema).parquet(self.path(job.name)).where(F.col("ds").isin(days))
        counts = dict(stored.groupBy("ds").count().collect())
        for day in days:
            if day not in counts:
                write_partition(rows.limit(0), self.path(job.name), day, sub_partition="date_id" if job.layout == "facts" else None)
            self.record(day, job.name, counts.get(day, 0), schema)

    def written(self, job: Job, day) -> DataFrame:
        """The job's rows for ``day`` as they are stored, with the columns that partition them; raises if there are none."""
        if job.layout in WHOLE:
            return read_whole(self.spark, self.whole_path(job.name, day))
        return self.read(job.name, day, partition_dir(self.path(job.name), day, DAY_COLUMNS[job.layout][0]))

    def read(self, name: str, day, folder: str | None = None) -> DataFrame:
        """All stored days of a table, or one folder of it, with the schema that it had on ``day``."""
        schema = T.StructType.fromJson(self._entry(name, day)["schema"])
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(folder or self.path(name))

    def has_partition(self, name: str, day, column: str = "ds") -> bool:
        return partition_exists(self.spark, self.path(name), day, column)

    # ------------------------------------------------------------ whole tables

    def mark_day(self, table: str, day) -> None:
        """Note in the folder ``table``, or in its newest version, that it holds the table as of ``day``."""
        folder = current_version(self.spark, table)[1] or table
        write_text(self.spark, os.path.join(folder, f"{AS_OF}{as_date(day).isoformat()}"), "")

    def marked_day(self, table: str):
        """The day that the whole table in this folder was last written for, or None."""
        path, fs = hadoop_path(self.spark, current_version(self.spark, table)[1] or table)
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return max((as_date(n.removeprefix(AS_OF)) for n in names if n.startswith(AS_OF)), default=None)

    def whole_path(self, name: str, day) -> str:
        """Folder of a whole table as of ``day``: its own, unless that holds a later day already."""
        newest = self.marked_day(self.path(name))
        if newest is None or newest <= as_date(day):
            return self.path(name)
        return self.path(os.path.join("_earlier", as_date(day).isoformat(), name))

    # ------------------------------------------------------------ manifest

    def _file(self, name: str, day) -> str:
        return self.path(os.path.join("_manifest", name, as_date(day).isoformat()))

    def _entry(self, name: str, day) -> dict:
        return json.loads(read_text(self.spark, self._file(name, day)))

    def record(self, day, name: str, count: int, schema: T.StructType) -> None:
        """Manifest entry of a finished job."""
        write_text(self.spark, self._file(name, day), json.dumps({"rows": count, "schema": schema.jsonValue()}))

    def reopen(self, name: str, day) -> None:
        """Empty the job's entry, if it has one, until its new rows are stored."""
        path, fs = hadoop_path(self.spark, self._file(name, day))
        if fs.exists(path):
            write_text(self.spark, self._file(name, day), "")

    def recorded_days(self, name: str, until) -> list:
        """Days up to ``until`` for which job ``name`` is finished."""
        path, fs = hadoop_path(self.spark, self.path("_manifest"), name)
        files = fs.listStatus(path) if fs.exists(path) else []
        days = (as_date(f.getPath().getName()) for f in files if not f.getPath().getName().startswith(".") and self._counts(f))
        return sorted(d for d in days if d <= as_date(until))

    def completed(self, day) -> dict[str, int]:
        """Jobs finished for ``day`` with their row counts."""
        path, fs = hadoop_path(self.spark, self.path("_manifest"))
        names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
        return {n: self._entry(n, day)["rows"] for n in names if self.is_finished(n, day)}

    def is_finished(self, name: str, day) -> bool:
        path, fs = hadoop_path(self.spark, self._file(name, day))
        return bool(fs.exists(path) and self._counts(fs.getFileStatus(path)))

    def _counts(self, entry) -> bool:
        """The manifest file isn't empty, nor older than a source table.

        That goes for tables stored as one file, which is replaced as a whole. A folder only gets new load days.
        """
        if self._replaced is None:
            found = [hadoop_path(self.spark, table_path(self.root, name)) for name in SOURCE_TABLES]
            states = [fs.getFileStatus(path) for path, fs in found if fs.exists(path)]
            self._replaced = max((s.getModificationTime() for s in states if s.isFile()), default=0)
        return entry.getLen() > 0 and entry.getModificationTime() >= self._replaced

    def manifest(self, days: Iterable, names: Iterable[str]) -> DataFrame:
        """(table_name, ds, row_count) of these jobs, as far as they are finished for these days."""
        wanted = set(names)
        rows = [(n, as_date(d), c) for d in days for n, c in self.completed(d).items() if n in wanted]
        return self.spark.createDataFrame(rows, "table_name string, ds date, row_count long")
