"""Summary jobs: daily (_1d), trailing 7 / 30 day (_nd) and to-date (_td) measures per key.

Inputs are the fact DataFrames of :mod:`mercato.plans.facts`. Distinct counts
are computed exactly by first aggregating to (key, order) and then counting,
which avoids Spark's row-multiplying Expand for several distinct aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import as_date, day_lit, day_start, on_day, shift
from mercato.operators.dedup import one_per_key
from mercato.operators.windows import in_window
from mercato.plans import facts
from mercato.sources.tables import loaded_on, loaded_until

MONEY = "decimal(16,2)"
AMOUNTS = ["split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"]
SKU_ATTRS = [
    "sku_name", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
    "category3_name", "tm_id", "tm_name",
]
PROVINCE_ATTRS = ["province_name", "area_code", "iso_code", "iso_3166_2"]


def _money_sum(c: str | Column, where: Column | None = None) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    if where is not None:
        col = F.when(where, col).otherwise(F.lit(0).cast(MONEY))
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _sku_attrs(sku_info: DataFrame) -> DataFrame:
    return sku_info.select(F.col("id").alias("sku_id"), *SKU_ATTRS)


def _province_attrs(base_province: DataFrame) -> DataFrame:
    return base_province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                                "area_code", "iso_code", "iso_3166_2")


# ---------------------------------------------------------------- favourites / coupons


def sku_favor_add_1d(favor_info: DataFrame, sku_info: DataFrame, as_of) -> DataFrame:
    """Favourites added on ``as_of`` per SKU (any load by then), with SKU name, categories and brand."""
    favs = one_per_key(loaded_until(favor_info, as_of).where(on_day("create_time", as_of)), ["id"])
    counts = favs.groupBy("sku_id").agg(F.count(F.lit(1)).alias("favor_add_count"))
    return counts.join(_sku_attrs(sku_info), "sku_id", "left").select("sku_id", *SKU_ATTRS, "favor_add_count")


def coupon_redemptions(coupon_use: DataFrame, as_of) -> DataFrame:
    """Redemptions on ``as_of`` from any load by then, one per id."""
    return one_per_key(loaded_until(coupon_use, as_of).where(on_day("used_time", as_of)), ["id"])


def user_coupon_used_1d(coupon_use: DataFrame, coupons: DataFrame, as_of) -> DataFrame:
    """Redemptions on ``as_of`` per user and coupon, with name, type and benefit text from the coupon dimension."""
    used = coupon_redemptions(coupon_use, as_of).groupBy("user_id", "coupon_id").agg(F.count(F.lit(1)).alias("used_count_1d"))
    known = coupons.select(F.col("id").alias("coupon_id"), "coupon_name", "coupon_type", "coupon_type_name", "benefit_rule")
    return used.join(known, "coupon_id", "left").select("user_id", "coupon_id", *known.columns[1:], "used_count_1d")


# ---------------------------------------------------------------- orders per province


def _per_order(lines: DataFrame, keys: list[str], flags: dict[str, Column]) -> DataFrame:
    """Lines folded to one row per (keys, order): amounts per flag window, and whether the order has a line in it."""
    aggs = []
    for name, cond in flags.items():
        aggs.append(F.max(cond.cast("int")).alias(f"_in_{name}"))
        for a in AMOUNTS:
            aggs.append(_money_sum(a, cond).alias(f"{a}_{name}"))
    return lines.groupBy(*keys, "order_id").agg(*aggs)


def _order_measures(per_order: DataFrame, keys: list[str], name: str, suffix: str) -> list[Column]:
    return [
        _count_if(F.col(f"_in_{name}") == 1).alias(f"order_count_{suffix}"),
        _money_sum(f"split_original_amount_{name}").alias(f"order_original_amount_{suffix}"),
        _money_sum(f"split_activity_amount_{name}").alias(f"activity_reduce_amount_{suffix}"),
        _money_sum(f"split_coupon_amount_{name}").alias(f"coupon_reduce_amount_{suffix}"),
        _money_sum(f"split_total_amount_{name}").alias(f"order_total_amount_{suffix}"),
    ]


def province_order_1d(lines: DataFrame, base_province: DataFrame, as_of) -> DataFrame:
    """Distinct orders and the four amounts per province over lines of day ``as_of``."""
    return province_order_by_day(lines.where(F.col("date_id") == day_lit(as_of)), base_province).drop("date_id")


def province_order_by_day(lines: DataFrame, base_province: DataFrame) -> DataFrame:
    """The province measures of every day that ``lines`` has."""
    keys = ["date_id", "province_id"]
    per_order = _per_order(lines, keys, {"d": F.lit(True)})
    agg = per_order.groupBy(*keys).agg(*_order_measures(per_order, keys, "d", "1d"))
    return agg.join(_province_attrs(base_province), "province_id", "left").select(
        *keys, *PROVINCE_ATTRS, "order_count_1d", "order_original_amount_1d", "activity_reduce_amount_1d",
        "coupon_reduce_amount_1d", "order_total_amount_1d",
    )


ND_SUFFIXES = ("7d", "30d")


def province_order_nd(lines: DataFrame, base_province: DataFrame, as_of) -> DataFrame:
    """The province measures over [D-6, D] and [D-29, D] side by side, from one pass over the lines."""
    recent = lines.where(in_window("date_id", as_of, 30))
    per_order = _per_order(recent, ["province_id"], {"w7": in_window("date_id", as_of, 7), "w30": F.lit(True)})
    agg = per_order.groupBy("province_id").agg(
        *_order_measures(per_order, ["province_id"], "w7", "7d"), *_order_measures(per_order, ["province_id"], "w30", "30d")
    )
    measures = [
        f"{m}_{s}" for s in ND_SUFFIXES for m in
        ("order_count", "order_original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_total_amount")
    ]
    return agg.join(_province_attrs(base_province), "province_id", "left").select("province_id", *PROVINCE_ATTRS, *measures)


# ---------------------------------------------------------------- orders per user


def user_order_1d(lines: DataFrame, as_of) -> DataFrame:
    """Distinct orders, units and the four amounts per user over lines of day ``as_of``."""
    return user_order_by_day(lines.where(F.col("date_id") == day_lit(as_of))).drop("date_id")


def user_order_by_day(lines: DataFrame) -> DataFrame:
    """The user measures of every day that ``lines`` has."""
    per_order = lines.groupBy("date_id", "user_id", "order_id").agg(
        F.sum("sku_num").alias("_units"), *[_money_sum(a).alias(a) for a in AMOUNTS]
    )
    return per_order.groupBy("date_id", "user_id").agg(
        F.count(F.lit(1)).alias("order_count_1d"),
        F.sum("_units").cast("long").alias("order_num_1d"),
        _money_sum("split_original_amount").alias("order_original_amount_1d"),
        _money_sum("split_activity_amount").alias("activity_reduce_amount_1d"),
        _money_sum("split_coupon_amount").alias("coupon_reduce_amount_1d"),
        _money_sum("split_total_amount").alias("order_total_amount_1d"),
    )


TD_COLUMNS = [
    "user_id", "order_date_first", "order_date_last", "order_count_td", "order_num_td", "original_amount_td",
    "activity_reduce_amount_td", "coupon_reduce_amount_td", "total_amount_td",
]


def _td_from_lines(lines: DataFrame, counted: Column | None = None) -> DataFrame:
    """Per user: first / last line day, orders, units, amounts. ``counted`` marks orders to count
    (all by default)."""
    per_order = lines.groupBy("user_id", "order_id").agg(
        F.min("date_id").alias("_first"), F.max("date_id").alias("_last"), F.sum("sku_num").alias("_units"),
        *[_money_sum(a).alias(a) for a in AMOUNTS],
        (F.lit(True) if counted is None else F.max(counted.cast("int")) == 1).alias("_counted"),
    )
    return per_order.groupBy("user_id").agg(
        F.min("_first").alias("order_date_first"),
        F.max("_last").alias("order_date_last"),
        _count_if(F.col("_counted")).alias("order_count_td"),
        F.sum("_units").cast("long").alias("order_num_td"),
        _money_sum("split_original_amount").alias("original_amount_td"),
        _money_sum("split_activity_amount").alias("activity_reduce_amount_td"),
        _money_sum("split_coupon_amount").alias("coupon_reduce_amount_td"),
        _money_sum("split_total_amount").alias("total_amount_td"),
    )


def user_order_td(lines: DataFrame) -> DataFrame:
    """Lifetime order summary per user over all valid lines (pass lines valid as of D)."""
    return _td_from_lines(lines).select(*TD_COLUMNS)


def new_valid_lines(order_detail: DataFrame, order_info: DataFrame, as_of) -> DataFrame:
    """Lines that become valid on ``as_of``: new line ids loaded that day whose order is known,
    plus earlier lines whose order is first loaded that day. Adds ``_order_counted_before``.

    Only day ``as_of`` is read in full; history is touched through semi-joins on
    the day's ids, which Spark runs as filtered scans of a few columns.
    """
    as_of = as_date(as_of)
    before = shift(as_of, -1)
    detail_before = loaded_until(order_detail, before)
    info_before = loaded_until(order_info, before)
    today_lines = one_per_key(loaded_on(order_detail, as_of).drop("ds"), ["id"])
    seen_lines = detail_before.select("id").join(today_lines.select("id"), "id", "left_semi")
    fresh_lines = today_lines.join(seen_lines, "id", "left_anti")
    today_orders = one_per_key(loaded_on(order_info, as_of).select(F.col("id").alias("order_id"), "user_id", "province_id"),
                               ["order_id"])
    seen_orders = info_before.select(F.col("id").alias("order_id")).join(today_orders.select("order_id"), "order_id", "left_semi")
    fresh_orders = today_orders.join(seen_orders, "order_id", "left_anti")
    headers = facts.order_headers(order_info, as_of)
    part_a = fresh_lines.join(headers, "order_id", "inner")
    old_lines_of_fresh = one_per_key(detail_before.drop("ds").join(fresh_orders.select("order_id"), "order_id", "left_semi"), ["id"])
    part_b = old_lines_of_fresh.join(fresh_orders, "order_id", "inner")
    new_lines = facts._line_measures(part_a.unionByName(part_b)).select(*facts.LINE_COLUMNS)
    orders_with_old_valid_lines = (
        detail_before.select("order_id").join(new_lines.select("order_id"), "order_id", "left_semi")
        .join(info_before.select(F.col("id").alias("order_id")), "order_id", "left_semi")
        .distinct()
        .withColumn("_order_counted_before", F.lit(True))
    )
    return new_lines.join(orders_with_old_valid_lines, "order_id", "left").withColumn(
        "_order_counted_before", F.coalesce("_order_counted_before", F.lit(False))
    )


def user_order_td_incremental(previous: DataFrame, order_detail: DataFrame, order_info: DataFrame, as_of) -> DataFrame:
    """Lifetime order summary for ``as_of`` from the table for the day before plus the day's new lines."""
    delta = _td_from_lines(new_valid_lines(order_detail, order_info, as_of), counted=~F.col("_order_counted_before"))
    p, d = previous.alias("p"), delta.alias("d")
    joined = p.join(d, "user_id", "full_outer")

    def add(c):
        return (F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))

    return joined.select(
        "user_id",
        F.least(F.col("p.order_date_first"), F.col("d.order_date_first")).alias("order_date_first"),
        F.greatest(F.col("p.order_date_last"), F.col("d.order_date_last")).alias("order_date_last"),
        add("order_count_td").cast("long").alias("order_count_td"),
        add("order_num_td").cast("long").alias("order_num_td"),
        *[add(c).cast(MONEY).alias(c) for c in TD_COLUMNS[5:]],
    )


def user_payment_1d(payment_info: DataFrame, order_detail: DataFrame, as_of) -> DataFrame:
    """Per payer: orders paid on ``as_of`` (first paid row, callback that day) with lines, units and amount."""
    pays = facts.first_payments(payment_info, as_of).where(on_day("callback_time", as_of)).select(
        "order_id", F.col("user_id").alias("payer_id")
    )
    lines = loaded_until(order_detail, as_of).select("id", "order_id", "sku_num", "split_total_amount")
    paid = one_per_key(lines.join(pays, "order_id"), ["id"])  # one payment per order: no line is doubled
    per_order = paid.groupBy("payer_id", "order_id").agg(
        F.sum("sku_num").alias("_units"), _money_sum("split_total_amount").alias("_amount")
    )
    return per_order.groupBy(F.col("payer_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("payment_count_1d"),
        F.sum("_units").cast("long").alias("payment_num_1d"),
        _money_sum("_amount").alias("payment_amount_1d"),
    )


def user_cart_add_1d(cart_adds: DataFrame) -> DataFrame:
    """Adds and units added per user (pass the day's cart-add facts)."""
    return cart_adds.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"), F.sum("sku_num").cast("long").alias("cart_add_num_1d")
    )


# ---------------------------------------------------------------- orders per user and SKU


def _sku_measures(cond: Column | None, suffix: str) -> list[Column]:
    c = F.lit(True) if cond is None else cond
    return [
        _count_if(c).alias(f"order_count_{suffix}"),
        F.coalesce(F.sum(F.when(c, F.col("sku_num")).otherwise(0)), F.lit(0)).cast("long").alias(f"order_num_{suffix}"),
        _money_sum("split_original_amount", c).alias(f"order_original_amount_{suffix}"),
        _money_sum("split_activity_amount", c).alias(f"activity_reduce_amount_{suffix}"),
        _money_sum("split_coupon_amount", c).alias(f"coupon_reduce_amount_{suffix}"),
        _money_sum("split_total_amount", c).alias(f"order_total_amount_{suffix}"),
    ]


def user_sku_order_1d(lines: DataFrame, sku_info: DataFrame, as_of) -> DataFrame:
    """Lines (not distinct orders), units and amounts per user and SKU on ``as_of``, with SKU attributes."""
    return user_sku_order_by_day(lines.where(F.col("date_id") == day_lit(as_of)), sku_info).drop("date_id")


def user_sku_order_by_day(lines: DataFrame, sku_info: DataFrame) -> DataFrame:
    """The user-SKU measures of every day that ``lines`` has.

    Aggregates first and joins the catalog after, so the join sees one row per day and pair.
    """
    keys = ["date_id", "user_id", "sku_id"]
    agg = lines.groupBy(*keys).agg(*_sku_measures(None, "1d"))
    return agg.join(_sku_attrs(sku_info), "sku_id", "left").select(*keys, *SKU_ATTRS, *agg.columns[3:])


def user_sku_order_nd(lines: DataFrame, sku_info: DataFrame, as_of) -> DataFrame:
    """The user-SKU measures over 7 and 30 days ending ``as_of``, side by side, in one aggregate."""
    recent = lines.where(in_window("date_id", as_of, 30))
    agg = recent.groupBy("user_id", "sku_id").agg(
        *_sku_measures(in_window("date_id", as_of, 7), "7d"), *_sku_measures(None, "30d")
    )
    return agg.join(_sku_attrs(sku_info), "sku_id", "left").select("user_id", "sku_id", *SKU_ATTRS, *agg.columns[2:])


def user_sku_order_nd_by_day(lines: DataFrame, sku_info: DataFrame, days: Iterable) -> DataFrame:
    """:func:`user_sku_order_nd` for several days at once, each as of its own day ``ds``.

    ``lines`` have ``known_from``, the day from which they count. They are summed up by day, and the windows of a user and SKU are then
    summed up from its days in one place: a day's sums are in up to 30 windows, and those rows are never shuffled.
    """
    keys = ["user_id", "sku_id"]
    daily = lines.groupBy(*keys, "date_id", "known_from").agg(*_sku_measures(None, "1d"))
    measures = daily.columns[4:]
    pairs = daily.groupBy(*keys).agg(F.collect_list(F.struct("date_id", "known_from", *measures)).alias("_days"))
    pairs = pairs.join(_sku_attrs(sku_info), "sku_id", "left")

    def held(day: Column, d: Column) -> Column:
        return (d >= F.greatest(day["date_id"], day["known_from"])) & (d < F.date_add(day["date_id"], 30))

    wanted = F.filter(F.array(*[day_lit(d) for d in sorted(days)]), lambda d: F.exists("_days", lambda day: held(day, d)))
    windows = pairs.withColumn("ds", F.explode(wanted))

    def total(measure: str, length: int) -> Column:
        kind = daily.schema[measure].dataType

        def add(so_far: Column, day: Column) -> Column:
            counts = held(day, F.col("ds")) & (day["date_id"] > F.date_sub("ds", length))
            return F.when(counts, (so_far + day[measure]).cast(kind)).otherwise(so_far)

        return F.aggregate("_days", F.lit(0).cast(kind), add)

    return windows.select(*keys, *SKU_ATTRS, *[total(m, n).alias(m.replace("_1d", f"_{n}d")) for n in (7, 30) for m in measures], "ds")


# ---------------------------------------------------------------- traffic


def views_of_day(views: DataFrame, as_of) -> DataFrame:
    """Page views (with load day ``ds``) loaded by ``as_of`` whose local day is ``as_of``."""
    return loaded_until(views, as_of).where(F.col("date_id") == day_lit(as_of))


DEVICE = ["mid_id", "brand", "model", "operate_system"]
SESSION_KEY = ["session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"]


def page_visitor_1d(day_views: DataFrame) -> DataFrame:
    """Views and total dwell time (ms) per device and page."""
    return day_views.groupBy(*DEVICE, "page_id").agg(
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("long").alias("during_time_1d"),
        F.count(F.lit(1)).alias("view_count_1d"),
    )


def session_1d(views: DataFrame, day_col: str | None = None) -> DataFrame:
    """Dwell time and page count per session (the log's session id) and device fields.

    With ``day_col`` the rows are kept per day as well (one row per session and day).
    """
    keys = ([day_col] if day_col else []) + SESSION_KEY
    return views.groupBy(*keys).agg(
        F.coalesce(F.sum("during_time"), F.lit(0)).cast("long").alias("during_time_1d"),
        F.count(F.lit(1)).alias("page_count_1d"),
    )


# ---------------------------------------------------------------- logins


def registered_users(user_info: DataFrame, as_of) -> DataFrame:
    """Users loaded by ``as_of`` and created by the end of that day, with their registration day."""
    users = loaded_until(user_info, as_of).where(F.col("create_time") < day_start(shift(as_of, 1)))
    return users.groupBy(F.col("id").alias("user_id")).agg(F.to_date(F.min("create_time")).alias("login_date_first"))


def user_login_td(user_info: DataFrame, login_rows: DataFrame, as_of) -> DataFrame:
    """Lifetime login summary per registered user: registration day, last login day, login count.

    ``login_rows`` are logins of every load day by ``as_of``. Without logins the
    last login is the registration day and the count is 1.
    """
    users = registered_users(user_info, as_of)
    per_user = loaded_until(login_rows, as_of).groupBy("user_id").agg(
        F.max("date_id").alias("_last"), F.count(F.lit(1)).alias("_logins")
    )
    joined = users.join(per_user, users["user_id"].cast("string") == per_user["user_id"], "left")
    return joined.select(
        users["user_id"],
        "login_date_first",
        F.coalesce("_last", "login_date_first").alias("login_date_last"),
        F.coalesce("_logins", F.lit(1)).cast("long").alias("login_count_td"),
    )


def user_login_td_incremental(previous: DataFrame, user_info: DataFrame, login_rows: DataFrame, as_of) -> DataFrame:
    """Login summary for ``as_of`` from the table for the day before, the day's users and logins.

    ``login_rows`` hold logins of every load day (read through semi-joins on the
    few users that need their history: new users, and users whose count of 1
    may be the default rather than a real login).
    """
    as_of = as_date(as_of)
    end = day_start(shift(as_of, 1))
    day_users = user_info.where(
        ((F.col("ds") == day_lit(as_of)) & (F.col("create_time") < end))
        | ((F.col("ds") < day_lit(as_of)) & on_day("create_time", as_of))
    )
    arriving = day_users.groupBy(F.col("id").alias("user_id")).agg(
        F.to_date(F.min("create_time")).alias("login_date_first")
    ).join(previous.select("user_id"), "user_id", "left_anti")
    todays = loaded_on(login_rows, as_of).withColumn("uid", F.col("user_id"))
    history = loaded_until(login_rows, shift(as_of, -1))
    # users who first arrive today: all their logins up to today count
    new_ids = arriving.select(F.col("user_id").cast("string").alias("uid"))
    new_logins = loaded_until(login_rows, as_of).withColumn("uid", F.col("user_id")).join(new_ids, "uid", "left_semi")
    new_rows = arriving.join(
        new_logins.groupBy("uid").agg(F.max("date_id").alias("_last"), F.count(F.lit(1)).alias("_logins")),
        arriving["user_id"].cast("string") == F.col("uid"), "left",
    ).select(
        "user_id", "login_date_first", F.coalesce("_last", "login_date_first").alias("login_date_last"),
        F.coalesce("_logins", F.lit(1)).cast("long").alias("login_count_td"),
    )
    # known users: add today's logins; a count of 1 is replaced when it was the no-login default
    today_per_user = todays.groupBy("uid").agg(F.max("date_id").alias("_last"), F.count(F.lit(1)).alias("_logins"))
    prev = previous.withColumn("uid", F.col("user_id").cast("string"))
    candidates = prev.where(F.col("login_count_td") == 1).select("uid").join(today_per_user.select("uid"), "uid", "left_semi")
    had_logins = history.withColumn("uid", F.col("user_id")).select("uid").join(candidates, "uid", "left_semi").distinct()
    had_logins = had_logins.withColumn("_had", F.lit(True))
    updated = prev.join(today_per_user, "uid", "left").join(had_logins, "uid", "left")
    base_count = F.when((F.col("login_count_td") == 1) & F.col("_had").isNull(), F.lit(0)).otherwise(F.col("login_count_td"))
    known_rows = updated.select(
        "user_id",
        "login_date_first",
        F.when(F.col("_last").isNull(), F.col("login_date_last"))
        .otherwise(F.when(F.col("_had").isNull() & (F.col("login_count_td") == 1), F.col("_last"))
                   .otherwise(F.greatest("login_date_last", "_last"))).alias("login_date_last"),
        F.when(F.col("_logins").isNull(), F.col("login_count_td"))
        .otherwise(base_count + F.col("_logins")).cast("long").alias("login_count_td"),
    )
    return known_rows.unionByName(new_rows)
