"""The warehouse's jobs as functions of (spark, root, as_of): read the source tables under ``root``, build one table for
as-of day D, store it and return its rows.

What a table is made of is defined in :mod:`mercato.plans.pipeline`. When ``as_of`` is omitted, D is the latest day for which
every daily source table has a load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import as_date, shift
from mercato.plans import customers, dimensions, facts, insights, pipeline, quality, reports, restatement
from mercato.plans.summaries import SESSION_KEY
from mercato.plans.warehouse import Warehouse
from mercato.sources import clicklog
from mercato.sources.named import Database
from mercato.sources.storage import read_partition, read_table, readback, replace_report_day, write_partition, write_table
from mercato.sources.tables import Sources, latest_common_load_day, loaded_on, partition_scan, table_path
from mercato.streaming import streams


def resolve_day(spark: SparkSession, root: str, as_of=None):
    """``as_of`` as a date; by default the latest day every daily source table has loaded."""
    return latest_common_load_day(spark, root) if as_of is None else as_date(as_of)


def table_job(name: str) -> Callable[..., DataFrame]:
    """The job that builds table ``name`` for D anew.

    Summaries and reports read the stored tables of the layers below; those not finished for D are built first.
    """
    def run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
        return pipeline.run_job(Warehouse(spark, root), name, resolve_day(spark, root, as_of))

    run.__name__ = run.__qualname__ = name
    return run


def _ctx(spark, root, as_of):
    return Sources(spark, root), resolve_day(spark, root, as_of)


def _lines(src: Sources, d, first_day=None, last_day=None) -> DataFrame:
    return facts.order_lines(src.order_detail, src.order_info, d, first_day, last_day)


# ---------------------------------------------------------------- dimensions

dim_province_full = table_job("dim_province_full")
dim_sku_full = table_job("dim_sku_full")
dim_activity_full = table_job("dim_activity_full")
dim_coupon_full = table_job("dim_coupon_full")
dim_promotion_pos_full = table_job("dim_promotion_pos_full")
dim_promotion_refer_full = table_job("dim_promotion_refer_full")
dim_user_zip = table_job("dim_user_zip")


def dim_user_zip_merge(spark: SparkSession, root: str, as_of=None, first_day=None) -> DataFrame:
    """User history after merging D's changes into the stored history, which starts on the first load day or ``first_day``."""
    src, d = _ctx(spark, root, as_of)
    if first_day is None:
        first_day = src.user_info.agg(F.min("ds")).collect()[0][0]
    return restatement.merge_user_history(Warehouse(spark, root), first_day, d)


def dim_date(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Calendar spanning every order load day."""
    return dimensions.date_dim(Sources(spark, root).order_info.select("ds"))


# ---------------------------------------------------------------- facts

dwd_trade_order_detail_inc = table_job("dwd_trade_order_detail_inc")
dwd_trade_pay_detail_suc_inc = table_job("dwd_trade_pay_detail_suc_inc")
dwd_trade_trade_flow_acc = table_job("dwd_trade_trade_flow_acc")
dwd_traffic_page_view_inc = table_job("dwd_traffic_page_view_inc")
dwd_user_login_inc = table_job("dwd_user_login_inc")
dwd_user_register_inc = table_job("dwd_user_register_inc")
dwd_trade_cart_add_inc = table_job("dwd_trade_cart_add_inc")
dwd_trade_cart_full = table_job("dwd_trade_cart_full")
dwd_interaction_favor_add_inc = table_job("dwd_interaction_favor_add_inc")
dwd_tool_coupon_used_inc = table_job("dwd_tool_coupon_used_inc")


# ---------------------------------------------------------------- summaries

dws_interaction_sku_favor_add_1d = table_job("dws_interaction_sku_favor_add_1d")
dws_tool_user_coupon_coupon_used_1d = table_job("dws_tool_user_coupon_coupon_used_1d")
dws_trade_province_order_1d = table_job("dws_trade_province_order_1d")
dws_trade_province_order_nd = table_job("dws_trade_province_order_nd")
dws_trade_user_cart_add_1d = table_job("dws_trade_user_cart_add_1d")
dws_trade_user_order_1d = table_job("dws_trade_user_order_1d")
dws_trade_user_order_td = table_job("dws_trade_user_order_td")
dws_trade_user_payment_1d = table_job("dws_trade_user_payment_1d")
dws_trade_user_sku_order_1d = table_job("dws_trade_user_sku_order_1d")
dws_trade_user_sku_order_nd = table_job("dws_trade_user_sku_order_nd")
dws_traffic_page_visitor_page_view_1d = table_job("dws_traffic_page_visitor_page_view_1d")
dws_traffic_session_page_view_1d = table_job("dws_traffic_session_page_view_1d")
dws_user_user_login_td = table_job("dws_user_user_login_td")


def _from_the_day_before(spark: SparkSession, root: str, name: str, as_of) -> DataFrame:
    """A lifetime summary for D from its table for D-1, which is built first where it isn't stored."""
    wh, d = Warehouse(spark, root), resolve_day(spark, root, as_of)
    pipeline.run_jobs(wh, shift(d, -1), [name])
    return pipeline.run_job(wh, name, d)


def dws_trade_user_order_td_incremental(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lifetime order summary for D from the summary for D-1 and the lines loaded on D."""
    return _from_the_day_before(spark, root, "dws_trade_user_order_td", as_of)


def dws_user_user_login_td_incremental(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Login summary for D from the summary for D-1, day D's users and day D's logins."""
    return _from_the_day_before(spark, root, "dws_user_user_login_td", as_of)


def order_summaries_late_restatement(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily order summaries of earlier days, corrected by what was loaded on D; returns those per province."""
    src, d = _ctx(spark, root, as_of)
    return restatement.restate_order_summaries(Warehouse(spark, root), d)


# ---------------------------------------------------------------- reports

ads_coupon_stats = table_job("ads_coupon_stats")
ads_new_order_user_stats = table_job("ads_new_order_user_stats")
ads_order_by_province = table_job("ads_order_by_province")
ads_order_continuously_user_count = table_job("ads_order_continuously_user_count")
ads_order_stats_by_cate = table_job("ads_order_stats_by_cate")
ads_order_stats_by_province_category = table_job("ads_order_stats_by_province_category")
ads_order_stats_by_tm = table_job("ads_order_stats_by_tm")
ads_order_to_pay_interval_avg = table_job("ads_order_to_pay_interval_avg")
ads_page_path = table_job("ads_page_path")
ads_repeat_purchase_by_tm = table_job("ads_repeat_purchase_by_tm")
ads_sku_cart_num_top3_by_cate = table_job("ads_sku_cart_num_top3_by_cate")
ads_sku_favor_count_top3_by_tm = table_job("ads_sku_favor_count_top3_by_tm")
ads_traffic_stats_by_channel = table_job("ads_traffic_stats_by_channel")
ads_user_action = table_job("ads_user_action")
ads_user_change = table_job("ads_user_change")
ads_user_retention = table_job("ads_user_retention")
ads_user_stats = table_job("ads_user_stats")
promotions_to_subsidy_report = table_job("promotions_to_subsidy_report")
orders_to_channel_attribution = table_job("orders_to_channel_attribution")
log_to_ad_slot_report = table_job("log_to_ad_slot_report")
users_to_profile_table = table_job("users_to_profile_table")
carts_to_abandonment_report = table_job("carts_to_abandonment_report")
payments_to_settlement_report = table_job("payments_to_settlement_report")
orders_to_cohort_value_report = table_job("orders_to_cohort_value_report")


def log_to_identity_groups(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Users and devices that belong together, from all page views loaded by D."""
    return customers.identity_groups(pipeline.Run(Warehouse(spark, root), resolve_day(spark, root, as_of)).views())


def skus_bought_together(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """SKU pairs bought in one order within the last 30 days."""
    src, d = _ctx(spark, root, as_of)
    return insights.skus_bought_together(_lines(src, d, shift(d, -29), d), src.sku_info)


def user_longest_order_streak(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each buyer's longest run of consecutive order days in the last 30 days."""
    src, d = _ctx(spark, root, as_of)
    return reports.longest_order_streak(_lines(src, d, shift(d, -29), d), d)


def order_split_reconciliation(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Orders created on D whose header total differs from the sum of their lines."""
    src, d = _ctx(spark, root, as_of)
    return quality.order_split_reconciliation(src.order_info, src.order_detail, d)


def named_tables_to_province_report(spark: SparkSession, root: str, as_of=None, database: str | None = None) -> DataFrame:
    """The province order report, from tables of a database to tables of that database.

    Source tables under ``root`` are registered in the database first. By default it is named after the warehouse folder.
    """
    src, d = _ctx(spark, root, as_of)
    wh = Warehouse(spark, root)
    db = Database(spark, database or f"shop_{wh.target.rsplit('/', 1)[-1]}", wh.path("_database"))
    db.register(root, ["order_detail", "order_info", "base_province"])
    return pipeline.province_report_by_name(db, d)


# ---------------------------------------------------------------- storage


def io_partition_scan(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order lines loaded in the last seven days [D-6, D], repeats kept."""
    src, d = _ctx(spark, root, as_of)
    return partition_scan(src.order_detail, (shift(d, -6), d))


def io_partition_readback(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Load check: the first five order lines of load day D by id."""
    src, d = _ctx(spark, root, as_of)
    return readback(src.order_detail, d)


def io_partition_write(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Write day D's order lines as partition D of a warehouse table (twice, as a rerun would), then read it back."""
    src, d = _ctx(spark, root, as_of)
    target = Warehouse(spark, root).path("io_partition_write")
    rows = loaded_on(src.order_detail, d)
    write_partition(rows, target, d)
    write_partition(rows, target, d)
    return read_partition(spark, target, d).select(*src.order_detail.columns)


def io_report_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """History of the new-buyer report after runs for D-2, D-1 and D, with D-1 run a second time."""
    src, d = _ctx(spark, root, as_of)
    wh, lifetime = Warehouse(spark, root), "dws_trade_user_order_td"
    target = wh.path("io_report_history")
    run_days = [shift(d, -2), shift(d, -1), d, shift(d, -1)]
    for day in run_days:
        pipeline.run_jobs(wh, day, [lifetime])
        report = reports.new_order_user_stats(pipeline.Run(wh, day).day(lifetime), day)
        replace_report_day(report.drop("dt"), target, day, column="dt")
    history = read_table(spark, target).where(F.col("dt").isin(sorted(set(run_days))))
    return history.select("dt", "recent_days", "new_order_user_count")


# ---------------------------------------------------------------- runs


def warehouse_daily_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every warehouse table for D in dependency order; returns the run manifest."""
    src, d = _ctx(spark, root, as_of)
    return pipeline.daily_run(spark, root, d)


def warehouse_backfill(spark: SparkSession, root: str, as_of=None, days: int = 2) -> DataFrame:
    """The daily run for each of the ``days`` days ending D, oldest first; returns their manifests."""
    src, d = _ctx(spark, root, as_of)
    return pipeline.backfill(spark, root, shift(d, -(days - 1)), d)


def orders_to_brand_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src, d = _ctx(spark, root, as_of)
    return pipeline.orders_to_brand_report(spark, root, d)


def log_to_channel_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src, d = _ctx(spark, root, as_of)
    return pipeline.log_to_channel_report(spark, root, d)


def users_to_lifecycle_reports(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    src, d = _ctx(spark, root, as_of)
    return pipeline.users_to_lifecycle_reports(spark, root, d)


# ---------------------------------------------------------------- quality


def log_ingest_quarantine(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Log lines of load day D that cannot be used, with the reason; the others go on to the page-view table."""
    src, d = _ctx(spark, root, as_of)
    wh, (usable, _) = Warehouse(spark, root), quality.quarantine(src.z_log, d)
    wh.write(pipeline.JOBS_BY_NAME["dwd_traffic_page_view_inc"], facts.page_view_facts(usable, d), d)
    return pipeline.run_job(wh, "log_ingest_quarantine", d)


ods_quality_checks = table_job("ods_quality_checks")


# ---------------------------------------------------------------- incremental and merge variants


def dwd_trade_trade_flow_acc_merge(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Order milestones for D by folding day D into the stored table for D-1; returns the whole table.

    The table is built for D-1 first where it isn't stored for that day.
    """
    src, d = _ctx(spark, root, as_of)
    wh = Warehouse(spark, root)
    table = wh.whole_path("dwd_trade_trade_flow_acc_merge", d)
    if wh.marked_day(table) not in (shift(d, -1), d):
        before = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, shift(d, -1))
        write_table(before, table, partition_by="ds")
        wh.mark_day(table, shift(d, -1))
    return pipeline.merge_trade_flow(spark, wh, table, d)


# ---------------------------------------------------------------- streams


def _stream_paths(spark: SparkSession, root: str, name: str):
    wh = Warehouse(spark, root)
    return wh.path(f"{name}"), wh.path(f"_checkpoints/{name}")


def page_view_stream(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Page views of the whole log, parsed by a restartable stream; returns the page-view table."""
    sink, checkpoint = _stream_paths(spark, root, "page_view_stream")
    streams.page_view_stream(spark, table_path(root, "z_log"), sink, checkpoint)
    return read_table(spark, sink).select(*clicklog.PAGE_VIEW_COLUMNS)


def session_stats_stream(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per-day session totals kept current from the page-view stream; returns the totals table."""
    page_view_stream(spark, root)
    views, _ = _stream_paths(spark, root, "page_view_stream")
    sink, checkpoint = _stream_paths(spark, root, "session_stats_stream")
    streams.session_stats_stream(spark, views, sink, checkpoint)
    return read_table(spark, sink).select("date_id", *SESSION_KEY, "during_time", "page_count")


def order_revenue_stream(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily order counts and revenue per province kept current as order lines stream in."""
    src = Sources(spark, root)
    sink, checkpoint = _stream_paths(spark, root, "order_revenue_stream")
    streams.order_revenue_stream(spark, table_path(root, "order_detail"), src.order_info, sink, checkpoint)
    return read_table(spark, sink).select("date_id", "province_id", "order_count", "order_total_amount")


# ---------------------------------------------------------------- approximate reports


def approx_channel_devices(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Estimated distinct devices per channel over the last 1, 7 and 30 days."""
    d = resolve_day(spark, root, as_of)
    return reports.approx_channel_devices(pipeline.session_days(pipeline.Run(Warehouse(spark, root), d)), d)


def approx_order_to_pay_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-payment seconds per payment day up to D."""
    src, d = _ctx(spark, root, as_of)
    flow = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, d)
    return reports.approx_order_to_pay_quantiles(flow)


def approx_category_buyers_30d(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exact order lines and estimated distinct buyers per three-level category over the last 30 days."""
    wh, d, trailing = Warehouse(spark, root), resolve_day(spark, root, as_of), "dws_trade_user_sku_order_nd"
    pipeline.run_jobs(wh, d, [trailing])
    return reports.approx_category_buyers(pipeline.Run(wh, d).day(trailing))
