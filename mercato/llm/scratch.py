"""Intermediate tables in the folder that all executors share, and membership filters of fixed size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import shared_dir

FILTER_BITS = 1 << 25
NULL_ID = -(2**63)
WIDTH = 32768  # bits of one block of Spark's bitmap functions
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(4 << 20)
FREE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder for the intermediate tables of one run; ``with`` removes it at the end.

    Until then Arrow batches are kept to a few megabytes: by default they hold 10,000 rows, however long the texts are.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        self.batch_bytes = self.spark.conf.get(BATCH_SETTING)
        self.spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(BATCH_SETTING, self.batch_bytes)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def keep(self, rows: DataFrame, name: str, free: bool = False) -> DataFrame:
        """Write ``rows`` and read them back: later steps start from files that survive a lost executor.

        With ``free`` Spark deletes what it shuffled for them as soon as they are written, not at some later time.
        """
        before = self.spark.conf.get(FREE_SETTING)
        self.spark.conf.set(FREE_SETTING, str(free or before == "true").lower())
        try:
            rows.write.parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(FREE_SETTING, before)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")


def maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of :func:`split_by` that may be members."""
    return split_by(docs, ids)[0]


def bitmap(slots: DataFrame) -> np.ndarray:
    """Bits set for one bigint column of places from 0 to FILTER_BITS; of fixed size whatever the input."""
    slots = slots.toDF("slot")
    blocks = (slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("block"))
              .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).toArrow())
    bits = np.zeros((FILTER_BITS // WIDTH + 2, WIDTH // 8), np.uint8)
    for block, found in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist()):
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which slots have their bit set. Block 0 holds slot 0 alone, block 1 slots 1 to WIDTH, and so on."""
    place = np.where(slots > 0, slots - 1 + WIDTH, 0)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def split_by(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose doc_id may be among ``ids`` (one bigint column), and the rows that surely aren't.

    No member is lost from the first part, and few others are in it. The ids set bits in a bitmap of fixed size, so
    what is broadcast never exceeds 4 MB. Used to keep texts out of a shuffle that the exact join after it would drop.
    """
    bits = bitmap(ids.select(F.pmod(F.xxhash64(F.col(ids.columns[0])), F.lit(FILTER_BITS))))
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch], member: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = is_set(shared.value, batch["_slot"].to_numpy(zero_copy_only=False))
            out = batch.filter(pa.array(hit == member)).drop_columns(["_slot"])
            if out.num_rows:
                yield out

    slotted = docs.withColumn("_slot", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS)))
    return tuple(slotted.mapInArrow(partial(run, member=m), docs.schema) for m in (True, False))


def keyed(docs: DataFrame) -> DataFrame:
    """(_id, _copy, text): _id is doc_id or the smallest number for null, _copy tells apart texts that share one."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("_id"),
                       F.xxhash64("text").alias("_copy"), "text")


def attach(docs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``docs`` with ``column`` of ``found``, which has at most one row per key of :func:`keyed`; null for other rows.

    Only texts that may have a match are shuffled.
    """
    names = docs.columns
    own = docs.withColumnRenamed("doc_id", "_doc").withColumn("doc_id", F.coalesce(F.col("_doc").cast("long"), F.lit(NULL_ID)))
    hit, rest = split_by(own, found.select("_id"))
    hit = hit.withColumn("_hash", F.xxhash64("text")).join(
        found.select("_id", "_copy", column), (F.col("doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_copy")), "left")
    rest = rest.withColumn(column, F.lit(None).cast(found.schema[column].dataType))
    return hit.select(*own.columns, column).union(rest).drop("doc_id").withColumnRenamed("_doc", "doc_id").select(*names, column)
