"""Streaming jobs over the click log and order lines.

Each job reads its source folder as a file stream and records progress in a
checkpoint folder, so a restart neither loses nor repeats input. Runs use the
``availableNow`` trigger: they consume everything present, then stop, which
suits scheduled incremental runs; the same queries run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources import clicklog
from mercato.sources.storage import read_table, table_exists
from mercato.plans.summaries import SESSION_KEY


def _stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A parquet table as a file stream.

    A table stored as a folder is watched as that folder. A table stored as a
    single file is watched through its parent folder, restricted to files of
    that name, because Spark's file stream source needs a folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def page_view_stream(spark: SparkSession, log_path: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append page views of newly arrived log rows to ``sink`` (parquet, partitioned by date_id).

    Rows equal in (log, ds) count once even across batches: the stream's state holds the load day and a 128-bit key of
    each line, not its text. Nothing is dropped for lateness, since there is no watermark.
    """
    lines = clicklog.page_views_of_lines(_stream(spark, log_path, max_files))
    views = lines.dropDuplicates(["ds", *clicklog.LINE_KEY]).drop(*clicklog.LINE_KEY)
    query = (
        views.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("date_id")
        .trigger(availableNow=True).start(sink)
    )
    _run(query)


def _rewrite_days(updates: DataFrame, batch: int, table: str, keys: list[str], day: str = "date_id") -> None:
    """Replace rows of ``table`` with equal ``keys`` by ``updates``, rewriting only the days present in them.

    The days' new rows (their old ones minus the updated keys, plus the updates) are first stored beside the table. If
    the batch is replayed after a stop in which days may have been lost, they come from there and not from the table.
    """
    spark = updates.sparkSession
    pending = f"{table}_pending/{batch % 2}"
    done = os.path.join(pending, f"_batch_{batch}")
    if not table_exists(spark, done):
        updates = updates.checkpoint(eager=True)
        merged = updates
        if _has_rows_folder(spark, table):
            days = [r[0] for r in updates.select(day).distinct().collect()]
            old = read_table(spark, table).where(F.col(day).isin(days))
            cond = [old[k].eqNullSafe(updates[k]) for k in keys]
            merged = old.join(updates, cond, "left_anti").unionByName(updates)
        merged.write.mode("overwrite").parquet(pending)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()
    _put_in_place(spark.read.schema(updates.schema).parquet(pending), table, day)


def _put_in_place(rows: DataFrame, table: str, day: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(table)


def _has_rows_folder(spark: SparkSession, table: str) -> bool:
    """The table folder exists and holds at least one partition folder (a dynamic overwrite leaves no
    ``_SUCCESS`` marker at the table root)."""
    if not table_exists(spark, table):
        return False
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(st.isDirectory() and "=" in st.getPath().getName() for st in fs.listStatus(path))


def session_stats_stream(spark: SparkSession, page_view_table: str, sink: str, checkpoint: str) -> None:
    """Keep per-day session dwell time and page counts current as page views arrive.

    Reads the page-view table written by :func:`page_view_stream` as a stream,
    aggregates by day and session in update mode, and for each micro-batch
    rewrites only the days whose sessions changed. Replaying a batch after a
    failure writes the same totals again.
    """
    views = _stream(spark, page_view_table)
    keys = ["date_id", *SESSION_KEY]
    totals = views.groupBy(*keys).agg(
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("long").alias("during_time"),
        F.count(F.lit(1)).alias("page_count"),
    )
    query = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch: _rewrite_days(rows, batch, sink, keys))
        .trigger(availableNow=True).start()
    )
    _run(query)


def order_revenue_stream(spark: SparkSession, order_detail_path: str, order_info: DataFrame, sink: str, checkpoint: str,
                         lines_table: str | None = None) -> None:
    """Keep daily order counts and revenue per province current as order lines arrive.

    Lines are de-duplicated by id in the stream's state and joined to the
    fully loaded order table (a stream-static join); accepted lines go to a
    lines table partitioned by day. Each micro-batch then recomputes the
    totals of just the days it touched from that table, so distinct order
    counts stay exact and late lines update their own day.
    """
    lines_table = lines_table or sink + "_lines"
    orders = order_info.select(F.col("id").alias("order_id"), "province_id").dropDuplicates(["order_id"])
    raw = _stream(spark, order_detail_path).dropDuplicates(["id"])
    lines = raw.join(orders, "order_id", "inner").select(
        "id", "order_id", "province_id", F.to_date("create_time").alias("date_id"), "split_total_amount"
    )

    def upsert(rows: DataFrame, batch: int) -> None:
        rows = rows.checkpoint(eager=True)
        _rewrite_days(rows, batch, lines_table, ["id"])
        days = [r[0] for r in rows.select("date_id").distinct().collect()]
        if not days:
            return
        stored = read_table(spark, lines_table).where(F.col("date_id").isin(days))
        totals = stored.groupBy("date_id", "province_id").agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("split_total_amount").cast("decimal(16,2)").alias("order_total_amount"),
        )
        _rewrite_days(totals, batch, sink, ["date_id", "province_id"])

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
        .trigger(availableNow=True).start()
    )
    _run(query)
