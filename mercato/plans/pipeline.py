"""Warehouse runs: every layer for one as-of day in dependency order, backfills over
a range of days, and the end-to-end report chains.

Each table is defined once, in :data:`JOBS`. Reports and summaries read the tables written upstream instead of computing
them again. A restart skips the jobs already finished for a day and does the rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import as_date, day_lit, shift
from mercato.operators.windows import in_window
from mercato.plans import customers, dimensions, facts, insights, quality, reports, summaries
from mercato.plans.warehouse import DAY_COLUMNS, WHOLE, Job, Warehouse
from mercato.sources import clicklog
from mercato.sources.named import Database
from mercato.sources.storage import partition_dir, table_exists, write_partition, write_table
from mercato.sources.tables import loaded_until


LINES_PER_PART = 200_000  # log lines of a load day that one task stores


class Run:
    """What the jobs of one as-of day read: source tables, stored tables, and order lines that several jobs share."""

    def __init__(self, wh: Warehouse, day, shared: bool = False):
        self.wh = wh
        self.src = wh.src
        self.d = as_date(day)
        self.shared = shared
        self._lines = None
        self._views = None

    def lines(self, days: int) -> DataFrame:
        """Valid order lines of the last ``days`` days as of D. A run of many jobs reads them from a checkpoint of 30 days."""
        if not self.shared:
            return facts.order_lines(self.src.order_detail, self.src.order_info, self.d, shift(self.d, 1 - days), self.d)
        if self._lines is None:
            self._lines = facts.order_lines(self.src.order_detail, self.src.order_info, self.d, shift(self.d, -29), self.d).checkpoint()
        return self._lines.where(in_window("date_id", self.d, days))

    def views(self) -> DataFrame:
        """Page views of every load day by D, with their load day ``ds``."""
        if self._views is None:
            self._views = self.from_log("dwd_traffic_page_view_inc", clicklog.page_views, gathered=True)
        return self._views

    def from_log(self, name: str, build: Callable[..., DataFrame], gathered: bool = False) -> DataFrame:
        """Stored table ``name`` of everything that ``build`` finds in log lines loaded by D.

        The table is partitioned by load day ``ds`` and business day ``date_id``. Load days not yet recorded in the
        manifest are parsed in one pass and stored first, so each log line is parsed once, whichever jobs need it.
        With ``gathered``, ``build`` can bring the rows of a load day together in a number of ``parts``.
        """
        raw = loaded_until(self.src.z_log, self.d)
        fresh = build(raw)
        lines = dict(raw.groupBy("ds").count().collect())
        missing = lines.keys() - set(self.wh.recorded_days(name, self.d))
        if missing:
            parts = {"parts": 1 + max(lines[day] for day in missing) // LINES_PER_PART} if gathered else {}
            self.wh.write_days(Job(name, lambda run: fresh, "facts"), build(raw.where(F.col("ds").isin(missing)), **parts), missing, gathered)
        days = self.wh.recorded_days(name, self.d)
        return self.wh.read(name, days[-1]).where(F.col("ds") <= day_lit(self.d)).select(*fresh.columns) if days else fresh

    def day(self, name: str, day=None) -> DataFrame:
        """Rows of a stored table for ``day`` (default D), without the column of that day."""
        job = JOBS_BY_NAME[name]
        rows = self.wh.written(job, day or self.d)
        return rows if job.layout in WHOLE else rows.drop(DAY_COLUMNS[job.layout][0])


def _logins_all(r: Run) -> DataFrame:
    return facts.logins(r.views())


def _login_td(r: Run, day) -> DataFrame:
    return summaries.user_login_td(r.src.user_info, _logins_all(r), day)


def _login_td_today(r: Run) -> DataFrame:
    """Lifetime login summary for D: from the stored table for D-1 plus day D's users and logins when that
    table exists, else from all logins."""
    prev = shift(r.d, -1)
    if r.wh.is_finished("dws_user_user_login_td", prev):
        previous = r.day("dws_user_user_login_td", prev)
        return summaries.user_login_td_incremental(previous, r.src.user_info, _logins_all(r), r.d)
    return _login_td(r, r.d)


def _login_td_before(r: Run) -> DataFrame:
    """Lifetime login summary for D-1, read from its stored partition when there is one."""
    prev = shift(r.d, -1)
    if r.wh.is_finished("dws_user_user_login_td", prev):
        return r.day("dws_user_user_login_td", prev)
    return _login_td(r, prev)


def _user_order_td(r: Run) -> DataFrame:
    prev = shift(r.d, -1)
    if r.wh.is_finished("dws_trade_user_order_td", prev):
        previous = r.day("dws_trade_user_order_td", prev)
        return summaries.user_order_td_incremental(previous, r.src.order_detail, r.src.order_info, r.d)
    return summaries.user_order_td(facts.order_lines(r.src.order_detail, r.src.order_info, r.d))


def session_days(r: Run) -> DataFrame:
    views = r.views()
    recent = views.where(in_window("date_id", r.d, 30) & (F.col("ds") <= F.col("date_id")))
    return summaries.session_1d(recent, "date_id")


JOBS: list[Job] = [
    Job("dim_province_full", lambda r: dimensions.province_dim(r.src.base_province), "table"),
    Job("dim_sku_full", lambda r: dimensions.sku_dim(r.src.sku_info), "table"),
    Job("dim_activity_full", lambda r: dimensions.activity_dim(r.src.activity_rule, r.src.base_dic), "table"),
    Job("dim_coupon_full", lambda r: dimensions.coupon_dim(r.src.coupon_info, r.src.base_dic), "table"),
    Job("dim_promotion_pos_full", lambda r: dimensions.promotion_pos_dim(r.src.promotion_pos), "table"),
    Job("dim_promotion_refer_full", lambda r: dimensions.promotion_refer_dim(r.src.promotion_refer), "table"),
    Job("dim_user_zip", lambda r: dimensions.user_zip_initial(r.src.user_info, r.d), "table"),
    Job("dwd_trade_order_detail_inc", lambda r: facts.order_detail_facts(r.src.order_detail, r.src.order_info, r.d), "facts"),
    Job("dwd_trade_pay_detail_suc_inc", lambda r: facts.payment_detail_facts(
        r.src.order_detail, r.src.order_info, r.src.payment_info, r.src.base_dic, r.d), "facts"),
    Job("dwd_trade_trade_flow_acc", lambda r: facts.trade_flow_facts(
        r.src.order_info, r.src.payment_info, r.src.order_status_log, r.d), "flow"),
    Job("dwd_traffic_page_view_inc", lambda r: facts.page_view_facts(r.src.z_log, r.d), "facts"),
    Job("dwd_user_login_inc", lambda r: facts.logins(r.day("dwd_traffic_page_view_inc").withColumn("ds", day_lit(r.d))).drop("ds"), "facts",
        ("dwd_traffic_page_view_inc",)),
    Job("dwd_user_register_inc", lambda r: facts.register_facts(r.src.user_info, r.views(), r.d), "facts"),
    Job("dwd_trade_cart_add_inc", lambda r: facts.cart_add_facts(r.src.cart_info, r.d), "facts"),
    Job("dwd_trade_cart_full", lambda r: facts.open_cart_facts(r.src.cart_info, r.d), "day"),
    Job("dwd_interaction_favor_add_inc", lambda r: facts.favor_add_facts(r.src.favor_info, r.d), "facts"),
    Job("dwd_tool_coupon_used_inc", lambda r: facts.coupon_used_facts(r.src.coupon_use, r.d), "facts"),
    Job("dws_interaction_sku_favor_add_1d", lambda r: summaries.sku_favor_add_1d(r.src.favor_info, r.src.sku_info, r.d), "day"),
    Job("dws_tool_user_coupon_coupon_used_1d", lambda r: summaries.user_coupon_used_1d(
        r.src.coupon_use, dimensions.coupon_dim(r.src.coupon_info, r.src.base_dic), r.d), "day"),
    Job("dws_trade_province_order_1d", lambda r: summaries.province_order_1d(r.lines(1), r.src.base_province, r.d), "day"),
    Job("dws_trade_province_order_nd", lambda r: summaries.province_order_nd(r.lines(30), r.src.base_province, r.d), "day"),
    Job("dws_trade_user_cart_add_1d", lambda r: summaries.user_cart_add_1d(
        r.day("dwd_trade_cart_add_inc")), "day", ("dwd_trade_cart_add_inc",)),
    Job("dws_trade_user_order_1d", lambda r: summaries.user_order_1d(r.lines(1), r.d), "day"),
    Job("dws_trade_user_order_td", _user_order_td, "day"),
    Job("dws_trade_user_payment_1d", lambda r: summaries.user_payment_1d(r.src.payment_info, r.src.order_detail, r.d), "day"),
    Job("dws_trade_user_sku_order_1d", lambda r: summaries.user_sku_order_1d(r.lines(1), r.src.sku_info, r.d), "day"),
    Job("dws_trade_user_sku_order_nd", lambda r: summaries.user_sku_order_nd(r.lines(30), r.src.sku_info, r.d), "day"),
    Job("dws_traffic_page_visitor_page_view_1d", lambda r: summaries.page_visitor_1d(summaries.views_of_day(r.views(), r.d)), "day"),
    Job("dws_traffic_session_page_view_1d", lambda r: summaries.session_1d(summaries.views_of_day(r.views(), r.d)), "day"),
    Job("dws_user_user_login_td", _login_td_today, "day"),
    Job("ads_coupon_stats", lambda r: reports.coupon_stats(summaries.coupon_redemptions(r.src.coupon_use, r.d), r.d), "report"),
    Job("ads_new_order_user_stats", lambda r: reports.new_order_user_stats(r.day("dws_trade_user_order_td"), r.d), "report",
        ("dws_trade_user_order_td",)),
    Job("ads_order_by_province", lambda r: reports.order_by_province(
        r.day("dws_trade_province_order_1d"), r.day("dws_trade_province_order_nd"), r.d), "report",
        ("dws_trade_province_order_1d", "dws_trade_province_order_nd")),
    Job("ads_order_continuously_user_count", lambda r: reports.order_continuously_user_count(r.lines(7), r.d), "report"),
    Job("ads_order_stats_by_cate", lambda r: reports.order_stats_by_category(
        r.day("dws_trade_user_sku_order_1d"), r.day("dws_trade_user_sku_order_nd"), r.d), "report",
        ("dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_nd")),
    Job("ads_order_stats_by_province_category", lambda r: reports.order_stats_by_province_category(
        r.lines(30), r.src.sku_info, r.src.base_province, r.d), "report"),
    Job("ads_order_stats_by_tm", lambda r: reports.order_stats_by_brand(
        r.day("dws_trade_user_sku_order_1d"), r.day("dws_trade_user_sku_order_nd"), r.d), "report",
        ("dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_nd")),
    Job("ads_order_to_pay_interval_avg", lambda r: reports.order_to_pay_interval_avg(
        r.day("dwd_trade_trade_flow_acc"), r.d),
        "report", ("dwd_trade_trade_flow_acc",)),
    Job("ads_page_path", lambda r: reports.page_path(
        r.day("dwd_traffic_page_view_inc").where(F.col("date_id") == day_lit(r.d)), r.d), "report", ("dwd_traffic_page_view_inc",)),
    Job("ads_repeat_purchase_by_tm", lambda r: reports.repeat_purchase_by_brand(r.day("dws_trade_user_sku_order_nd"), r.d),
        "report", ("dws_trade_user_sku_order_nd",)),
    Job("ads_sku_cart_num_top3_by_cate", lambda r: reports.sku_cart_num_top3_by_category(
        r.day("dwd_trade_cart_full"), r.src.sku_info, r.d), "report", ("dwd_trade_cart_full",)),
    Job("ads_sku_favor_count_top3_by_tm", lambda r: reports.sku_favor_count_top3_by_brand(
        r.day("dws_interaction_sku_favor_add_1d"), r.d), "report", ("dws_interaction_sku_favor_add_1d",)),
    Job("ads_traffic_stats_by_channel", lambda r: reports.traffic_stats_by_channel(session_days(r), r.d), "report"),
    Job("ads_user_action", lambda r: reports.user_action(
        r.day("dws_traffic_page_visitor_page_view_1d"), r.day("dws_trade_user_cart_add_1d"), r.day("dws_trade_user_order_1d"),
        r.day("dws_trade_user_payment_1d"), r.d), "report",
        ("dws_traffic_page_visitor_page_view_1d", "dws_trade_user_cart_add_1d", "dws_trade_user_order_1d",
         "dws_trade_user_payment_1d")),
    Job("ads_user_change", lambda r: reports.user_change(r.day("dws_user_user_login_td"), _login_td_before(r), r.d),
        "report", ("dws_user_user_login_td",)),
    Job("ads_user_retention", lambda r: reports.user_retention(r.day("dws_user_user_login_td"), r.d), "report",
        ("dws_user_user_login_td",)),
    Job("ads_user_stats", lambda r: reports.user_stats(r.day("dws_user_user_login_td"), r.d), "report",
        ("dws_user_user_login_td",)),
]

JOBS_BY_NAME = {j.name: j for j in JOBS}

# Jobs outside the daily run: those the report chains run, source checks and further reports.
EXTRA_JOBS: dict[str, Job] = {
    "log_ingest_quarantine": Job("log_ingest_quarantine", lambda r: quality.quarantine(r.src.z_log, r.d)[1], "day"),
    "ods_quality_checks": Job("ods_quality_checks", lambda r: quality.ods_quality_checks(
        {n: r.src[n] for n in quality.CHECKED_TABLES}, r.d), "day"),
    "promotions_to_subsidy_report": Job("promotions_to_subsidy_report", lambda r: reports.subsidy_by_promotion(
        r.lines(30), r.src.activity_rule, r.src.coupon_info, r.d), "report"),
    "orders_to_channel_attribution": Job("orders_to_channel_attribution", lambda r: insights.orders_by_channel(
        r.src.order_info, r.views(), r.d), "report"),
    "users_to_profile_table": Job("users_to_profile_table", lambda r: customers.user_profiles(
        r.day("dws_user_user_login_td"), r.day("dim_user_zip"), r.day("dws_trade_user_order_td"), r.day("dwd_trade_cart_full"), r.src.favor_info,
        r.src.coupon_use, r.d), "day", ("dws_user_user_login_td", "dim_user_zip", "dws_trade_user_order_td", "dwd_trade_cart_full")),
    "carts_to_abandonment_report": Job("carts_to_abandonment_report", lambda r: reports.cart_abandonment(
        r.src.cart_info, r.src.sku_info, r.d), "report"),
    "payments_to_settlement_report": Job("payments_to_settlement_report", lambda r: reports.payment_settlement(
        r.src.payment_info, r.src.base_dic, r.d), "report"),
    "orders_to_cohort_value_report": Job("orders_to_cohort_value_report", lambda r: customers.cohort_value(
        facts.order_lines(r.src.order_detail, r.src.order_info, r.d), r.d), "report"),
    "log_to_ad_slot_report": Job("log_to_ad_slot_report", lambda r: insights.ads_by_slot(
        r.from_log("dwd_traffic_ad_slot_inc", insights.ad_events), r.src.promotion_pos, r.d), "report"),
}

ALL_JOBS = EXTRA_JOBS | JOBS_BY_NAME


def _with_inputs(names: Iterable[str]) -> set[str]:
    """These jobs and all whose tables they read, directly or not."""
    found, left = set(), list(names)
    while left:
        name = left.pop()
        if name not in found:
            found.add(name)
            left += ALL_JOBS[name].needs
    return found


def _restore_inputs(run: Run, job: Job) -> None:
    """Build the whole tables that ``job`` reads anew where a later day has replaced them since."""
    for need in (ALL_JOBS[n] for n in job.needs):
        if need.layout in WHOLE and run.wh.marked_day(run.wh.whole_path(need.name, run.d)) != run.d:
            run.wh.write(need, need.build(run), run.d)


def run_jobs(wh: Warehouse, day, names: Iterable[str] | None = None) -> dict[str, int]:
    """Run the named jobs (default: all of the daily run) and their inputs for ``day``, in dependency order.

    Finished jobs are skipped. Returns the row counts of all jobs finished for the day.
    """
    wanted = _with_inputs(JOBS_BY_NAME if names is None else names)
    done = wh.completed(day)
    todo = [job for name, job in ALL_JOBS.items() if name in wanted and name not in done]
    run = Run(wh, day, shared=len(todo) > 1)
    for job in todo:
        _restore_inputs(run, job)
        done[job.name] = wh.write(job, job.build(run), day)
    return done


def run_job(wh: Warehouse, name: str, day) -> DataFrame:
    """Build one table for ``day`` anew, from stored inputs that are built first where they are missing; returns its rows."""
    job = ALL_JOBS[name]
    if job.needs:
        run_jobs(wh, day, job.needs)
    run = Run(wh, day)
    _restore_inputs(run, job)
    rows = job.build(run)
    wh.write(job, rows, day)
    return wh.written(job, day).select(*rows.columns)


def daily_run(spark: SparkSession, root: str, day, target: str | None = None) -> DataFrame:
    """Every dimension, fact, summary and report table for ``day``; returns the run manifest."""
    wh = Warehouse(spark, root, target)
    run_jobs(wh, day)
    return wh.manifest([day], JOBS_BY_NAME)


def backfill(spark: SparkSession, root: str, first_day, last_day, target: str | None = None) -> DataFrame:
    """The daily run for every day from ``first_day`` to ``last_day``, oldest first; completed days are skipped."""
    wh = Warehouse(spark, root, target)
    first_day, last_day = as_date(first_day), as_date(last_day)
    days = []
    d = first_day
    while d <= last_day:
        run_jobs(wh, d)
        days.append(d)
        d = shift(d, 1)
    return wh.manifest(days, JOBS_BY_NAME)


def _days(first, last):
    d = as_date(first)
    while d <= as_date(last):
        yield d
        d = shift(d, 1)


def orders_to_brand_report(spark: SparkSession, root: str, day, target: str | None = None) -> DataFrame:
    """SKU dimension, then order-line facts and user-SKU summaries for each day of [D-29, D], then the brand report.

    Days not stored yet are built together, one pass for each table, each day from what was loaded by then.
    """
    wh = Warehouse(spark, root, target)
    run_jobs(wh, day, ["dim_sku_full"])
    src, days = wh.src, set(_days(shift(day, -29), day))

    def build(name: str, rows: Callable[[set], DataFrame], gathered: bool = False) -> None:
        if missing := days - set(wh.recorded_days(name, day)):
            wh.write_days(JOBS_BY_NAME[name], rows(missing), missing, gathered)

    def lines(missing: set, before: int) -> DataFrame:
        return facts.order_lines_since(src.order_detail, src.order_info, shift(min(missing), -before), max(missing))

    build("dwd_trade_order_detail_inc", lambda missing: facts.order_lines_by_load(src.order_detail, src.order_info, missing))
    build("dws_trade_user_sku_order_1d", lambda missing: summaries.user_sku_order_by_day(
        lines(missing, 0).where(F.col("date_id").isin(missing) & (F.col("known_from") <= F.col("date_id"))), src.sku_info)
        .withColumnRenamed("date_id", "ds"))
    build("dws_trade_user_sku_order_nd", lambda missing: summaries.user_sku_order_nd_by_day(lines(missing, 29), src.sku_info, missing),
          gathered=True)
    run_jobs(wh, day, ["ads_order_stats_by_tm"])
    out = wh.written(JOBS_BY_NAME["ads_order_stats_by_tm"], day)
    return out.select("dt", "recent_days", "tm_id", "tm_name", "order_count", "order_user_count")


def province_report_by_name(db: Database, day) -> DataFrame:
    """Province dimension, order-line facts and province summaries for ``day``, then the report from the stored summaries.

    Every job reads and writes tables of ``db`` by name. Returns the report's rows for ``day``.
    """
    lines, orders = db["order_detail"], db["order_info"]
    db.put(dimensions.province_dim(db["base_province"]), "dim_province_full")
    db.put(facts.order_detail_facts(lines, orders, day), "dwd_trade_order_detail_inc", day)
    valid = facts.order_lines(lines, orders, day, shift(day, -29), day)
    db.put(summaries.province_order_1d(valid, db["base_province"], day), "dws_trade_province_order_1d", day)
    db.put(summaries.province_order_nd(valid, db["base_province"], day), "dws_trade_province_order_nd", day)
    report = reports.order_by_province(db.day("dws_trade_province_order_1d", day), db.day("dws_trade_province_order_nd", day), day)
    db.put(report, "ads_order_by_province", day, "dt")
    return db["ads_order_by_province"].where(F.col("dt") == day_lit(day)).select(*report.columns)


def log_to_channel_report(spark: SparkSession, root: str, day, target: str | None = None) -> DataFrame:
    """Quarantine and page views for each load day of [D-29, D], session summaries per day, then the channel report.

    Days not stored yet are built together, one pass for each of the three tables.
    """
    wh = Warehouse(spark, root, target)
    days = set(_days(shift(day, -29), day))

    def missing(name: str) -> set:
        return days - set(wh.recorded_days(name, day))

    if lacking := missing("log_ingest_quarantine"):
        lines = wh.src.z_log.where(F.col("ds").isin(lacking))
        wh.write_days(EXTRA_JOBS["log_ingest_quarantine"], quality.unusable_lines(lines), lacking)
    sessions = JOBS_BY_NAME["dws_traffic_session_page_view_1d"]
    if lacking := missing(sessions.name):
        views = Run(wh, day).views().where(F.col("date_id").isin(lacking) & (F.col("ds") <= F.col("date_id")))
        wh.write_days(sessions, summaries.session_1d(views, "date_id").withColumnRenamed("date_id", "ds"), lacking)
    report = JOBS_BY_NAME["ads_traffic_stats_by_channel"]
    if not wh.is_finished(report.name, day):
        recent = wh.read(sessions.name, day).where(in_window("ds", day, 30)).withColumnRenamed("ds", "date_id")
        wh.write(report, reports.traffic_stats_by_channel(recent, day), day)
    return wh.written(report, day).select("dt", "recent_days", "channel", "uv_count", "avg_duration_sec", "avg_page_count", "sv_count",
                                          "bounce_rate")


def users_to_lifecycle_reports(spark: SparkSession, root: str, day, target: str | None = None) -> DataFrame:
    """Masked users, logins, login summaries, then churn, retention and activity reports for ``day``.

    Returns the three reports in one long table: dt, report, metric, key, value.
    """
    wh = Warehouse(spark, root, target)
    run_jobs(wh, day, ["dim_user_zip", "dwd_user_login_inc", "dws_user_user_login_td", "ads_user_change",
                       "ads_user_retention", "ads_user_stats"])
    change = wh.written(JOBS_BY_NAME["ads_user_change"], day)
    retention = wh.written(JOBS_BY_NAME["ads_user_retention"], day)
    stats = wh.written(JOBS_BY_NAME["ads_user_stats"], day)

    def long(df, report, key, metrics):
        return df.select("dt", F.explode(F.array(*[
            F.struct(F.lit(report).alias("report"), F.lit(m).alias("metric"), key.alias("key"),
                     F.col(m).cast("decimal(20,2)").alias("value")) for m in metrics])).alias("_m")).select("dt", "_m.*")

    return long(change, "ads_user_change", F.lit(None).cast("string"), ["user_churn_count", "user_back_count"]).unionByName(
        long(retention, "ads_user_retention", F.col("create_date").cast("string"),
             ["retention_count", "new_user_count", "retention_rate"])).unionByName(
        long(stats, "ads_user_stats", F.col("recent_days").cast("string"), ["new_user_count", "active_user_count"]))


def merge_trade_flow(spark: SparkSession, wh: Warehouse, table: str, day) -> DataFrame:
    """Fold ``day`` into the order-milestone table at ``table`` (partitioned by finish day ``ds``).

    The table must stand as of the day before, or of ``day`` for a rerun. Orders that ``day`` can change get their
    rows anew; only the partitions in which a row appears, changes or leaves are rewritten, so late payments and
    finishes correct earlier days and all other days stay as they are.

    The new partitions are stored beside the table before any old one is replaced. After a stop in between, the next
    run puts them in place first, so no partition is ever lost. Returns the whole table after the update.
    """
    day = as_date(day)
    sources = (wh.src.order_info, wh.src.payment_info, wh.src.order_status_log)
    schema = facts.trade_flow_facts(*sources, day).schema
    pending = os.path.join(os.path.dirname(table), "_pending", os.path.basename(table), day.isoformat())

    def put_in_place() -> None:
        (spark.read.schema(schema).parquet(pending).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(table))

    if wh.marked_day(table) != day and table_exists(spark, os.path.join(pending, "_SUCCESS")):
        put_in_place()
    previous = spark.read.schema(schema).parquet(table).select(*facts.FLOW_COLUMNS)
    ids = facts.orders_changed_on(previous, *sources, day).checkpoint()
    fresh = facts.trade_flow_of(ids, *sources, day).checkpoint()
    stale = facts.of_orders(previous, ids).checkpoint()
    changed = stale.exceptAll(fresh).union(fresh.exceptAll(stale)).select("ds").distinct()
    days = [r["ds"] for r in changed.collect()]  # at most one per day of the table
    if days:
        kept = facts.of_orders(previous.where(F.col("ds").isin(days)), ids, how="left_anti")
        write_table(kept.union(fresh.where(F.col("ds").isin(days))), pending, partition_by="ds")
        put_in_place()
        for emptied in days:
            if not table_exists(spark, partition_dir(pending, emptied)):
                write_partition(fresh.limit(0), table, emptied)
    wh.mark_day(table, day)
    return spark.read.schema(schema).parquet(table).select(*facts.FLOW_COLUMNS)
