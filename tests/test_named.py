"""Tables addressed by name: values match by column name, days are replaced alone, missing tables raise."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from mercato.sources.named import Database
from tests.helpers import spark_rows


@pytest.fixture
def db(spark, scratch, request):
    return Database(spark, f"test_{abs(hash(request.node.name))}", scratch)


def test_days_and_column_order(spark, db):
    db.put(spark.createDataFrame([(1, "a")], "id int, name string"), "t", "2025-06-01")
    db.put(spark.createDataFrame([("b", 2), ("c", 3)], "name string, id int"), "t", "2025-06-02")
    db.put(spark.createDataFrame([("d", 4)], "name string, id int"), "t", "2025-06-02")
    assert sorted(map(tuple, db["t"].selectExpr("id", "name", "string(ds)").collect())) == [(1, "a", "2025-06-01"), (4, "d", "2025-06-02")]
    db.put(spark.createDataFrame([], "name string, id int"), "t", "2025-06-02")
    assert [tuple(r) for r in db["t"].select("id").collect()] == [(1,)]
    with pytest.raises(AnalysisException):
        db.put(spark.createDataFrame([(1, 2)], "id int, other int"), "t", "2025-06-02")


def test_missing_table_raises_and_stored_rows_are_found_again(spark, db):
    with pytest.raises(AnalysisException):
        db["absent"]
    db.put(spark.createDataFrame([(1,)], "id int"), "t", "2025-06-01")
    again = Database(spark, db.name + "_next_session", db.location)
    again.put(spark.createDataFrame([(2,)], "id int"), "t", "2025-06-02")
    assert spark_rows(again["t"].select("id")) == spark_rows(spark.createDataFrame([(1,), (2,)], "id int"))
