"""Replacing whole tables: a stop at any step leaves the old or the new table."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from mercato.sources import versions
from tests.helpers import spark_rows


def rows(spark, *ids):
    return spark.createDataFrame([(i, f"n{i}") for i in ids], "id long, name string")


def test_rows_columns_and_empty_tables(spark, scratch):
    table = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        versions.read_whole(spark, table)
    first = versions.replace_table(rows(spark, 1, 1, 2), table)
    second = versions.replace_table(rows(spark, 3).withColumn("more", F.lit(1)).select("more", "id"), table)
    assert spark_rows(second) == spark_rows(versions.read_whole(spark, table)) and second.columns == ["more", "id"]
    assert first.count() == 3  # whoever read the old table goes on with it
    grown = versions.read_whole(spark, table)
    for _ in range(3):
        grown = versions.replace_table(grown.union(grown), table)
    assert versions.read_whole(spark, table).count() == 8
    empty = versions.replace_table(rows(spark), table, partition_by="id")
    assert empty.columns == ["id", "name"] and empty.count() == 0


@pytest.mark.parametrize("step", ["write", versions.SCHEMA, versions.MARKER])
@pytest.mark.parametrize("before", [0, 1, 2])
def test_a_stop_keeps_the_old_table(spark, scratch, monkeypatch, step, before):
    table = f"{scratch}/t"
    for i in range(before):
        versions.replace_table(rows(spark, i), table)
    write_text, parquet = versions.write_text, DataFrameWriter.parquet

    def stop(session, file, text):
        if step in file:
            raise RuntimeError("stopped")
        write_text(session, file, text)

    def stop_write(self, path, *more, **how):
        parquet(self, path, *more, **how)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versions, "write_text", stop)
        if step == "write":
            m.setattr(DataFrameWriter, "parquet", stop_write)
        with pytest.raises(RuntimeError, match="stopped"):
            versions.replace_table(rows(spark, 7, 8), table)
    if before:
        assert spark_rows(versions.read_whole(spark, table)) == spark_rows(rows(spark, before - 1))
    else:
        assert versions.current_version(spark, table) == (0, None)
    versions.replace_table(rows(spark, 7, 8), table)
    assert spark_rows(versions.read_whole(spark, table)) == spark_rows(rows(spark, 7, 8))
