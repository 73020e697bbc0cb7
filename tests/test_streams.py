"""Streaming jobs fed in batches with a restart between them, against DuckDB SQL over all rows.

The source rows arrive as several files in shuffled order; some rows are
delivered twice, in different files, as a redelivering producer would.
"""

from __future__ import annotations

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mercato.plans import reference_sql as R
from mercato.sources import clicklog
from mercato.sources.tables import read_source, table_path
from mercato.streaming import streams
from tests.helpers import data_dir, diff, duck, duck_rows, spark_rows


def _deliver(source: str, folder: str, parts: list[int], seed: int = 11) -> None:
    """Write parts of the shuffled table (plus a few repeated rows) as files ``part-<i>.parquet``."""
    table = pq.read_table(source)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(pa.array(order))
    n, k = shuffled.num_rows, 4
    bounds = [n * i // k for i in range(k + 1)]
    for i in parts:
        piece = shuffled.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i > 0:
            # rows of the previous part delivered again
            piece = pa.concat_tables([piece, shuffled.slice(bounds[i - 1], 25)])
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))


def _stored(spark, path):
    return spark.read.option("basePath", path).parquet(path)


def test_log_streams_survive_restart(spark, scratch):
    root = data_dir("odd")
    log_dir = os.path.join(scratch, "z_log")
    os.makedirs(log_dir)
    views, views_ck = os.path.join(scratch, "views"), os.path.join(scratch, "views_ck")
    sessions, sessions_ck = os.path.join(scratch, "sessions"), os.path.join(scratch, "sessions_ck")
    _deliver(table_path(root, "z_log"), log_dir, [0, 1])
    streams.page_view_stream(spark, log_dir, views, views_ck, max_files=1)
    streams.session_stats_stream(spark, views, sessions, sessions_ck)
    # restart: the rest of the log arrives, the same checkpoints carry on
    _deliver(table_path(root, "z_log"), log_dir, [2, 3])
    streams.page_view_stream(spark, log_dir, views, views_ck, max_files=1)
    streams.page_view_stream(spark, log_dir, views, views_ck)
    streams.session_stats_stream(spark, views, sessions, sessions_ck)

    con = duck(root)
    got_views = _stored(spark, views)
    cols = clicklog.PAGE_VIEW_COLUMNS
    a, b = spark_rows(got_views.select(*cols)), duck_rows(con, R.PAGE_VIEW_STREAM, cols)
    assert a == b, diff(a, b)
    got_sessions = _stored(spark, sessions)
    a, b = spark_rows(got_sessions), duck_rows(con, R.SESSION_STATS_STREAM, got_sessions.columns)
    assert a == b, diff(a, b)


def test_order_revenue_stream_survives_restart(spark, scratch):
    root = data_dir("odd")
    lines_dir = os.path.join(scratch, "order_detail")
    os.makedirs(lines_dir)
    sink, ck = os.path.join(scratch, "revenue"), os.path.join(scratch, "revenue_ck")
    orders = read_source(spark, root, "order_info")
    _deliver(table_path(root, "order_detail"), lines_dir, [0, 1, 2])
    streams.order_revenue_stream(spark, lines_dir, orders, sink, ck)
    _deliver(table_path(root, "order_detail"), lines_dir, [3])
    streams.order_revenue_stream(spark, lines_dir, orders, sink, ck)
    got = _stored(spark, sink)
    a, b = spark_rows(got), duck_rows(duck(root), R.ORDER_REVENUE_STREAM, got.columns)
    assert a == b, diff(a, b)


def test_a_stop_while_days_are_replaced_loses_nothing(spark, scratch, monkeypatch):
    root = data_dir("odd")
    lines_dir = os.path.join(scratch, "order_detail")
    os.makedirs(lines_dir)
    sink, ck = os.path.join(scratch, "revenue"), os.path.join(scratch, "revenue_ck")
    orders = read_source(spark, root, "order_info")
    _deliver(table_path(root, "order_detail"), lines_dir, [0, 1])
    streams.order_revenue_stream(spark, lines_dir, orders, sink, ck)
    _deliver(table_path(root, "order_detail"), lines_dir, [2, 3])

    def stop(rows, table, day):
        for folder in [f for f in os.listdir(table) if f.startswith(f"{day}=")][:5]:
            shutil.rmtree(os.path.join(table, folder))  # removed, but not replaced yet
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(streams, "_put_in_place", stop)
        with pytest.raises(Exception, match="stopped"):
            streams.order_revenue_stream(spark, lines_dir, orders, sink, ck)
    streams.order_revenue_stream(spark, lines_dir, orders, sink, ck)
    got = _stored(spark, sink)
    a, b = spark_rows(got), duck_rows(duck(root), R.ORDER_REVENUE_STREAM, got.columns)
    assert a == b, diff(a, b)
