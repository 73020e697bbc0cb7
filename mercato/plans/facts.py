"""Detail fact jobs: order lines, paid lines, order milestones, carts, favourites,
coupons, page views, logins and registrations.

Every job reads only rows loaded on or before its as-of day, so rerunning an
old day gives the same answer however much data has arrived since.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import OPEN_END, as_date, day_lit, day_start, on_day, shift
from mercato.operators.dedup import first_per_key, one_per_key
from mercato.sources import clicklog
from mercato.sources.tables import loaded_on, loaded_until

PAID = "1602"
FINISHED = "1004"
PAYMENT_TYPE_GROUP = "11"

LINE_COLUMNS = [
    "id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id", "date_id",
    "create_time", "sku_num", "split_original_amount", "split_activity_amount", "split_coupon_amount",
    "split_total_amount",
]

MONEY = "decimal(16,2)"


def _line_measures(lines: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    return (
        lines.withColumn("split_original_amount", (F.col("sku_num") * F.col("order_price")).cast(MONEY))
        .withColumn("split_activity_amount", F.coalesce("split_activity_amount", zero))
        .withColumn("split_coupon_amount", F.coalesce("split_coupon_amount", zero))
        .withColumn("date_id", F.to_date("create_time"))
    )


def order_headers(order_info: DataFrame, as_of, needed: DataFrame | None = None) -> DataFrame:
    """Orders loaded by ``as_of``, one per id: order_id, user_id, province_id.

    With ``needed`` (a table with order_id) other orders are dropped before copies are looked for.
    """
    headers = loaded_until(order_info, as_of).select(F.col("id").alias("order_id"), "user_id", "province_id")
    if needed is not None:
        headers = headers.join(needed.select("order_id"), "order_id", "left_semi")
    return one_per_key(headers, ["order_id"])


def order_lines(order_detail: DataFrame, order_info: DataFrame, as_of, first_day=None, last_day=None) -> DataFrame:
    """Valid order lines as of ``as_of``: loaded by then, one per id, whose order is loaded by then.

    Each line takes user and province from its order. ``first_day`` / ``last_day``
    keep only lines whose own day (date of create_time) is in that range; the
    bound is a timestamp range on create_time, which parquet statistics prune.
    """
    lines = loaded_until(order_detail, as_of)
    if first_day is not None or last_day is not None:
        lo = as_date(first_day) if first_day is not None else None
        hi = as_date(last_day) if last_day is not None else None
        if lo is not None:
            lines = lines.where(F.col("create_time") >= day_start(lo))
        if hi is not None:
            lines = lines.where(F.col("create_time") < day_start(shift(hi, 1)))
    needed = None if first_day is None else lines
    lines = one_per_key(lines.drop("ds"), ["id"])
    joined = lines.join(order_headers(order_info, as_of, needed), "order_id", "inner")
    return _line_measures(joined).select(*LINE_COLUMNS)


def order_detail_facts(order_detail: DataFrame, order_info: DataFrame, as_of) -> DataFrame:
    """Order lines loaded on ``as_of`` with the order's user and province (null when the order is not loaded yet)."""
    loaded = loaded_on(order_detail, as_of).drop("ds")
    joined = one_per_key(loaded, ["id"]).join(order_headers(order_info, as_of, loaded), "order_id", "left")
    return _line_measures(joined).select(*LINE_COLUMNS)


def order_lines_by_load(order_detail: DataFrame, order_info: DataFrame, days: Iterable) -> DataFrame:
    """The rows of :func:`order_detail_facts` for several load days at once, with their load day ``ds``."""
    lines = one_per_key(order_detail.where(F.col("ds").isin(list(days))), ["ds", "id"])
    joined = lines.join(_first_loads(order_info, lines), "order_id", "left")
    seen = F.col("order_ds") <= F.col("ds")  # an order loaded later wasn't known on the line's load day
    for column in ("user_id", "province_id"):
        joined = joined.withColumn(column, F.when(seen, F.col(column)))
    return _line_measures(joined).select(*LINE_COLUMNS, "ds")


def order_lines_since(order_detail: DataFrame, order_info: DataFrame, first_day, last_day) -> DataFrame:
    """Valid order lines of [``first_day``, ``last_day``], with ``known_from``, the day by which both line and order were loaded."""
    lines = loaded_until(order_detail, last_day).where(on_day("create_time", first_day, last_day))
    lines = first_per_key(lines, ["id"], ["ds"], [c for c in lines.columns if c != "id"])
    joined = lines.join(_first_loads(loaded_until(order_info, last_day), lines), "order_id")
    return _line_measures(joined).select(*LINE_COLUMNS, F.greatest("ds", "order_ds").alias("known_from"))


def _first_loads(order_info: DataFrame, needed: DataFrame) -> DataFrame:
    """order_id, user_id and province_id of the needed orders, with the day of their first load."""
    headers = order_info.select(F.col("id").alias("order_id"), "user_id", "province_id", F.col("ds").alias("order_ds"))
    headers = headers.join(needed.select("order_id"), "order_id", "left_semi")
    return first_per_key(headers, ["order_id"], ["order_ds"], ["user_id", "province_id", "order_ds"])


def first_payments(payment_info: DataFrame, as_of) -> DataFrame:
    """Each order's payment as of ``as_of``: its earliest paid row (callback_time, then id) loaded by then."""
    paid = loaded_until(payment_info, as_of).where(F.col("payment_status") == PAID)
    return first_per_key(
        paid,
        ["order_id"],
        ["callback_time", "id"],
        ["id", "callback_time", "user_id", "payment_type", "total_amount", "ds"],
    )


def payment_detail_facts(
    order_detail: DataFrame, order_info: DataFrame, payment_info: DataFrame, base_dic: DataFrame, as_of
) -> DataFrame:
    """Lines of orders whose payment was loaded on ``as_of``, with payer, province and payment type."""
    pays = first_payments(payment_info, as_of).where(F.col("ds") == day_lit(as_of)).select(
        "order_id",
        F.col("user_id").alias("payer_id"),
        F.col("payment_type").alias("payment_type_code"),
        "callback_time",
    )
    # there is one payment per order, so copies can be looked for among the paid lines alone
    paid_lines = one_per_key(loaded_until(order_detail, as_of).drop("ds").join(pays, "order_id"), ["id"])
    provinces = order_headers(order_info, as_of, pays).select("order_id", "province_id")
    types = base_dic.where(F.col("parent_code") == PAYMENT_TYPE_GROUP).select(
        F.col("dic_code").alias("payment_type_code"), F.col("dic_name").alias("payment_type_name")
    )
    out = _line_measures(paid_lines.join(provinces, "order_id", "left").join(types, "payment_type_code", "left"))
    return out.select(
        "id", "order_id", F.col("payer_id").alias("user_id"), "sku_id", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.to_date("callback_time").alias("date_id"), "sku_num",
        "split_original_amount", "split_activity_amount", "split_coupon_amount", "payment_type_code",
        "payment_type_name", "callback_time", F.col("split_total_amount").alias("split_payment_amount"),
    )


FLOW_COLUMNS = [
    "order_id", "user_id", "province_id", "order_date_id", "order_time", "payment_date_id", "payment_time",
    "finish_date_id", "finish_time", "order_original_amount", "order_activity_amount", "order_coupon_amount",
    "order_total_amount", "payment_amount", "ds",
]


def _flow_rows(orders: DataFrame, payments: DataFrame, finishes: DataFrame, as_of) -> DataFrame:
    end_of_day = day_start(shift(as_of, 1))
    joined = orders.join(payments, "order_id", "left").join(finishes, "order_id", "left")
    payment_time = F.when(F.col("callback_time") < end_of_day, F.col("callback_time"))
    return joined.select(
        "order_id", "user_id", "province_id",
        F.to_date("create_time").alias("order_date_id"), F.col("create_time").alias("order_time"),
        F.to_date(payment_time).alias("payment_date_id"), payment_time.alias("payment_time"),
        F.to_date("finish_time").alias("finish_date_id"), "finish_time",
        F.col("original_total_amount").alias("order_original_amount"),
        F.col("activity_reduce_amount").alias("order_activity_amount"),
        F.col("coupon_reduce_amount").alias("order_coupon_amount"),
        F.col("total_amount").alias("order_total_amount"),
        F.coalesce(F.col("pay_amount"), F.lit(0).cast(MONEY)).alias("payment_amount"),
        F.coalesce(F.to_date("finish_time"), F.lit(OPEN_END)).alias("ds"),
    )


def _flow_orders(order_info: DataFrame) -> DataFrame:
    return one_per_key(
        order_info.select(
            F.col("id").alias("order_id"), "user_id", "province_id", "create_time", "original_total_amount",
            "activity_reduce_amount", "coupon_reduce_amount", "total_amount",
        ),
        ["order_id"],
    )


def _flow_payments(payment_info: DataFrame, as_of) -> DataFrame:
    return first_payments(payment_info, as_of).select(
        "order_id", "callback_time", F.col("total_amount").alias("pay_amount")
    )


def _flow_finishes(order_status_log: DataFrame, as_of) -> DataFrame:
    finished = loaded_until(order_status_log, as_of).where(
        (F.col("order_status") == FINISHED) & (F.col("create_time") < day_start(shift(as_of, 1)))
    )
    return finished.groupBy("order_id").agg(F.min("create_time").alias("finish_time"))


def trade_flow_facts(order_info: DataFrame, payment_info: DataFrame, order_status_log: DataFrame, as_of) -> DataFrame:
    """Accumulating snapshot of every order loaded by ``as_of``: order, payment and finish milestones.

    ``ds`` is the finish day, or 9999-12-31 while the order is open.
    """
    orders = _flow_orders(loaded_until(order_info, as_of))
    return _flow_rows(orders, _flow_payments(payment_info, as_of), _flow_finishes(order_status_log, as_of), as_of)


def orders_changed_on(
    previous: DataFrame, order_info: DataFrame, payment_info: DataFrame, order_status_log: DataFrame, as_of
) -> DataFrame:
    """Ids of all orders whose milestones as of ``as_of`` may differ from ``previous``, the snapshot of the day before.

    These are the orders still open, and those with an order, payment or status row that was loaded or takes effect on
    ``as_of``, finished or not. Orders in partition ``as_of`` count too, which makes a rerun rewrite the same rows.
    """
    today = F.col("ds") == day_lit(as_of)
    return (
        previous.where(F.col("ds").isin(F.lit(OPEN_END), day_lit(as_of))).select("order_id")
        .union(order_info.where(today).select("id"))
        .union(payment_info.where(today | on_day("callback_time", as_of)).select("order_id"))
        .union(order_status_log.where(today | on_day("create_time", as_of)).select("order_id"))
        .distinct()
    )


def of_orders(rows: DataFrame, ids: DataFrame, column: str = "order_id", how: str = "left_semi") -> DataFrame:
    """Rows whose order is among ``ids`` (with ``left_anti``: is not); a null id equals a null id."""
    return rows.join(ids.select(F.col("order_id").alias("_wanted")), F.col(column).eqNullSafe(F.col("_wanted")), how)


def trade_flow_of(
    ids: DataFrame, order_info: DataFrame, payment_info: DataFrame, order_status_log: DataFrame, as_of
) -> DataFrame:
    """The rows of :func:`trade_flow_facts` for some orders; others are dropped before anything is grouped."""
    return trade_flow_facts(of_orders(order_info, ids, "id"), of_orders(payment_info, ids), of_orders(order_status_log, ids), as_of)


def page_view_facts(z_log: DataFrame, as_of) -> DataFrame:
    """Page views of the log lines loaded on ``as_of``, flattened, with local date and time."""
    return clicklog.page_views(loaded_on(z_log, as_of)).drop("ds")


LOGIN_COLUMNS = [
    "user_id", "province_id", "channel", "version_code", "mid_id", "brand", "model", "operate_system", "date_id",
    "login_time",
]


def logins(views: DataFrame) -> DataFrame:
    """One login per load day and session: the session's earliest view made while logged in.

    ``views`` are page views with their load day ``ds``. Views without a
    session id form one session per load day. An aggregate (min over
    view_time, page_id, user_id), not a sorted window, so long sessions
    combine map-side.
    """
    logged_in = views.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    firsts = first_per_key(
        logged_in,
        ["ds", "session_id"],
        ["view_time", "page_id", "user_id"],
        ["user_id", "province_id", "channel", "version_code", "mid_id", "brand", "model", "operate_system",
         "date_id", "view_time"],
    )
    return firsts.withColumnRenamed("view_time", "login_time").select(*LOGIN_COLUMNS, "ds")


def login_facts(z_log: DataFrame, as_of) -> DataFrame:
    """Logins found in the log lines loaded on ``as_of``."""
    return logins(clicklog.page_views(loaded_on(z_log, as_of))).drop("ds")


REGISTER_COLUMNS = [
    "user_id", "date_id", "create_time", "channel", "province_id", "version_code", "mid_id", "brand", "model",
    "operate_system",
]


def register_facts(user_info: DataFrame, views: DataFrame, as_of) -> DataFrame:
    """Users created on ``as_of`` with channel and device of their earliest sign-up view.

    ``views`` are page views with load day ``ds`` (all loads by ``as_of`` are used).
    """
    users = (
        loaded_until(user_info, as_of)
        .where(on_day("create_time", as_of))
        .groupBy("id")
        .agg(F.min("create_time").alias("create_time"))
    )
    signups = loaded_until(views, as_of).where((F.col("page_id") == "register") & F.col("user_id").isNotNull())
    first_signup = first_per_key(
        signups,
        ["user_id"],
        ["view_time", "mid_id"],
        ["channel", "province_id", "version_code", "mid_id", "brand", "model", "operate_system"],
    )
    joined = users.join(first_signup, F.col("id").cast("string") == first_signup["user_id"], "left")
    return joined.select(
        F.col("id").alias("user_id"), day_lit(as_of).alias("date_id"), "create_time", "channel", "province_id",
        "version_code", "mid_id", "brand", "model", "operate_system",
    )


def cart_add_facts(cart_info: DataFrame, as_of) -> DataFrame:
    """Entries of the ``as_of`` cart snapshot created that day; each is one add of sku_num units."""
    adds = loaded_on(cart_info, as_of).where(on_day("create_time", as_of))
    return one_per_key(adds, ["id"]).select(
        "id", "user_id", "sku_id", day_lit(as_of).alias("date_id"), "create_time", "sku_num"
    )


def open_cart_facts(cart_info: DataFrame, as_of) -> DataFrame:
    """Entries of the ``as_of`` cart snapshot not yet ordered."""
    open_rows = loaded_on(cart_info, as_of).where(F.col("is_ordered") == "0")
    return one_per_key(open_rows, ["id"]).select("id", "user_id", "sku_id", "sku_name", "sku_num")


def favor_add_facts(favor_info: DataFrame, as_of) -> DataFrame:
    """Favourites loaded on ``as_of``, dated by when they were added (cancelled ones kept)."""
    return one_per_key(loaded_on(favor_info, as_of), ["id"]).select(
        "id", "user_id", "sku_id", F.to_date("create_time").alias("date_id"), "create_time"
    )


def coupon_used_facts(coupon_use: DataFrame, as_of) -> DataFrame:
    """Coupon redemptions loaded on ``as_of``, dated by the redemption time."""
    used = loaded_on(coupon_use, as_of).where(F.col("used_time").isNotNull())
    return one_per_key(used, ["id"]).select(
        "id", "coupon_id", "user_id", "order_id", F.to_date("used_time").alias("date_id"),
        F.col("used_time").alias("payment_time"),
    )
