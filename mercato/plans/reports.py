"""Report jobs: small result tables per report day ``dt``, built from the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import day_lit, epoch_seconds, minute_bucket, on_day, shift
from mercato.functions.ratios import rounded_rate, truncated_div
from mercato.operators.combine import side_by_side
from mercato.operators.dedup import last_per_key, one_per_key
from mercato.operators.ranking import top_k_with_ties
from mercato.operators.sequences import number_and_next
from mercato.operators.streaks import day_runs
from mercato.operators.windows import expand_windows, in_window, unpivot_windows
from mercato.plans.facts import PAID, PAYMENT_TYPE_GROUP, first_payments
from mercato.sources.tables import loaded_until


def _dt(df: DataFrame, as_of) -> DataFrame:
    return df.select(day_lit(as_of).alias("dt"), *df.columns)


def coupon_stats(redemptions: DataFrame, as_of) -> DataFrame:
    """Redemptions and redeeming users per coupon on ``as_of``."""
    per_user = redemptions.groupBy("coupon_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_user.groupBy("coupon_id").agg(
        F.sum("_n").cast("long").alias("used_count"), F.count(F.lit(1)).alias("used_user_count")
    )
    return _dt(stats, as_of)


def new_order_user_stats(user_order_td: DataFrame, as_of) -> DataFrame:
    """Users whose first order day is in the last 1, 7 and 30 days; empty windows give no row."""
    firsts = expand_windows(user_order_td.select("order_date_first"), "order_date_first", as_of)
    stats = firsts.groupBy("recent_days").agg(F.count(F.lit(1)).alias("new_order_user_count"))
    return _dt(stats.select(F.col("recent_days").cast("int"), "new_order_user_count"), as_of)


def order_by_province(province_1d: DataFrame, province_nd: DataFrame, as_of) -> DataFrame:
    """Orders and order total per province for 1, 7 and 30 days (7-day rows for every 30-day province)."""
    attrs = ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"]
    one = province_1d.select(
        F.lit(1).alias("recent_days"), *attrs, F.col("order_count_1d").alias("order_count"),
        F.col("order_total_amount_1d").alias("order_total_amount"),
    )
    many = unpivot_windows(
        province_nd.select(*attrs, "order_count_7d", "order_count_30d", F.col("order_total_amount_7d"),
                           F.col("order_total_amount_30d")),
        attrs, ["order_count", "order_total_amount"], (7, 30),
    ).select("recent_days", *attrs, "order_count", "order_total_amount")
    return _dt(one.unionByName(many), as_of)


def order_continuously_user_count(lines: DataFrame, as_of, days: int = 7, run: int = 3) -> DataFrame:
    """Users who ordered on ``run`` or more consecutive days within the last ``days`` days (one row)."""
    order_days = lines.where(in_window("date_id", as_of, days)).select("user_id", "date_id").distinct()
    runs = day_runs(order_days, ["user_id"], "date_id")
    users = runs.where(F.col("run_length") >= run).select("user_id").distinct()
    total = users.agg(F.count(F.lit(1)).alias("order_continuously_user_count"))
    return _dt(total.select(F.lit(days).alias("recent_days"), "order_continuously_user_count"), as_of)


def _sku_windows(sku_1d: DataFrame, sku_nd: DataFrame, cols: list[str]) -> DataFrame:
    one = sku_1d.select("user_id", *cols, F.lit(1).alias("recent_days"), F.col("order_count_1d").alias("order_count"))
    many = unpivot_windows(sku_nd.select("user_id", *cols, "order_count_7d", "order_count_30d"),
                           ["user_id", *cols], ["order_count"], (7, 30))
    return one.unionByName(many.select("user_id", *cols, "recent_days", "order_count"))


def _group_name(name: str, ids: list[str]) -> F.Column:
    """A group's display name: the smallest name among its rows; none for the group of unknown ids."""
    return F.when(F.col(ids[-1]).isNotNull(), F.min(name)).alias(name)


def order_stats_by(sku_1d: DataFrame, sku_nd: DataFrame, group: list[str], names: list[str], as_of) -> DataFrame:
    """Order lines and distinct buyers (with a positive count) per group for 1, 7 and 30 days.

    Folds to (window, group, user) first, so the distinct count is a plain count
    in the second aggregate; both aggregates combine map-side, so a group with a
    large share of the lines does not pile up in one task.
    """
    rows = _sku_windows(sku_1d, sku_nd, group + names)
    per_user = rows.groupBy("recent_days", *group, "user_id").agg(
        F.sum("order_count").alias("_n"), *[F.min(n).alias(n) for n in names]
    )
    stats = per_user.groupBy("recent_days", *group).agg(
        *[_group_name(n, group) for n in names],
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("order_count"),
        F.count(F.when(F.col("_n") > 0, F.lit(1))).alias("order_user_count"),
    )
    ordered = []
    for g, n in zip(group, names):
        ordered += [g, n]
    return _dt(stats.select(F.col("recent_days").cast("int"), *ordered, "order_count", "order_user_count"), as_of)


CATEGORY = ["category1_id", "category2_id", "category3_id"]
CATEGORY_NAMES = ["category1_name", "category2_name", "category3_name"]


def order_stats_by_category(sku_1d: DataFrame, sku_nd: DataFrame, as_of) -> DataFrame:
    return order_stats_by(sku_1d, sku_nd, CATEGORY, CATEGORY_NAMES, as_of)


def order_stats_by_brand(sku_1d: DataFrame, sku_nd: DataFrame, as_of) -> DataFrame:
    return order_stats_by(sku_1d, sku_nd, ["tm_id"], ["tm_name"], as_of)


def order_to_pay_interval_avg(trade_flow: DataFrame, as_of) -> DataFrame:
    """Mean whole seconds from order to payment over orders paid on ``as_of``, truncated; null if none."""
    paid = trade_flow.where(F.col("payment_date_id") == day_lit(as_of))
    secs = epoch_seconds("payment_time") - epoch_seconds("order_time")
    agg = paid.agg(F.sum(secs).alias("_s"), F.count(F.lit(1)).alias("_n"))
    return _dt(agg.select(truncated_div("_s", "_n").alias("order_to_pay_interval_avg")), as_of)


def page_path(day_views: DataFrame, as_of) -> DataFrame:
    """Counts of step-numbered transitions within sessions on ``as_of``; the last view targets 'null'.

    Step numbers come from :func:`number_and_next`, which splits long sessions
    into per-minute chunks instead of sorting a whole session in one task.
    """
    numbered = number_and_next(
        day_views.select("session_id", "view_time", "page_id"),
        ["session_id"], ["view_time", "page_id"], "page_id", minute_bucket("view_time"),
    )
    step = F.col("step")
    edges = numbered.select(
        F.concat(F.lit("step-"), step.cast("string"), F.lit(":"), F.col("page_id")).alias("source"),
        F.when(~F.col("has_next"), F.lit("null"))
        .otherwise(F.concat(F.lit("step-"), (step + 1).cast("string"), F.lit(":"), F.col("next_value")))
        .alias("target"),
    )
    return _dt(edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("path_count")), as_of)


def repeat_purchase_by_brand(sku_nd: DataFrame, as_of) -> DataFrame:
    """Per brand: users with 2+ lines in 30 days over users with 1+, rounded half up to two decimals."""
    per_user = sku_nd.groupBy("tm_id", "user_id").agg(F.sum("order_count_30d").alias("_n"), F.min("tm_name").alias("tm_name"))
    counts = per_user.groupBy("tm_id").agg(
        _group_name("tm_name", ["tm_id"]),
        F.count(F.when(F.col("_n") >= 2, F.lit(1))).alias("_repeat"),
        F.count(F.when(F.col("_n") >= 1, F.lit(1))).alias("_buyers"),
    ).where(F.col("_buyers") > 0)
    out = counts.select(
        F.lit(30).alias("recent_days"), "tm_id", "tm_name", rounded_rate("_repeat", "_buyers").alias("order_repeat_rate"),
    )
    return _dt(out, as_of)


def sku_cart_num_top3_by_category(open_carts: DataFrame, sku_info: DataFrame, as_of, k: int = 3) -> DataFrame:
    """Per 3-level category, SKUs ranked 1..k by open-cart units; ties kept, unknown SKUs in a null category."""
    per_sku = open_carts.groupBy("sku_id").agg(F.sum("sku_num").cast("long").alias("cart_num"))
    skus = sku_info.select(F.col("id").alias("sku_id"), "sku_name", *[c for pair in zip(CATEGORY, CATEGORY_NAMES) for c in pair])
    ranked = top_k_with_ties(per_sku.join(skus, "sku_id", "left"), CATEGORY, "cart_num", k)
    return _dt(ranked.select(
        "category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name",
        "sku_id", "sku_name", "cart_num", F.col("rk").cast("int"),
    ), as_of)


def sku_favor_count_top3_by_brand(sku_favor_1d: DataFrame, as_of, k: int = 3) -> DataFrame:
    """Per brand, SKUs ranked 1..k by favourites added on ``as_of``; ties kept."""
    ranked = top_k_with_ties(sku_favor_1d.withColumnRenamed("favor_add_count", "favor_add_count_1d"),
                             ["tm_id"], "favor_add_count_1d", k)
    return _dt(ranked.select("tm_id", "tm_name", "sku_id", "sku_name", "favor_add_count_1d", F.col("rk").cast("int")), as_of)


def traffic_stats_by_channel(session_days: DataFrame, as_of) -> DataFrame:
    """Per channel and 1 / 7 / 30-day window: devices, mean session seconds and pages, sessions, bounce rate.

    ``session_days`` are session rows per day (``date_id``) over the last 30 days.
    """
    rows = expand_windows(session_days, "date_id", as_of)
    per_device = rows.groupBy("recent_days", "channel", "mid_id").agg(
        F.sum("during_time_1d").alias("_dur"), F.sum("page_count_1d").alias("_pages"),
        F.count(F.lit(1)).alias("_sessions"), F.count(F.when(F.col("page_count_1d") == 1, F.lit(1))).alias("_bounces"),
    )
    agg = per_device.groupBy("recent_days", "channel").agg(
        F.count(F.col("mid_id")).alias("uv_count"),
        F.sum("_dur").alias("_dur"), F.sum("_pages").alias("_pages"),
        F.sum("_sessions").alias("sv_count"), F.sum("_bounces").alias("_bounces"),
    )
    return _dt(agg.select(
        F.col("recent_days").cast("int"), "channel", "uv_count",
        truncated_div("_dur", F.col("sv_count") * 1000).alias("avg_duration_sec"),
        truncated_div("_pages", "sv_count").alias("avg_page_count"),
        F.col("sv_count").cast("long").alias("sv_count"),
        rounded_rate("_bounces", "sv_count").alias("bounce_rate"),
    ), as_of)


def user_action(page_visitors: DataFrame, cart_adds_1d: DataFrame, orders_1d: DataFrame, payments_1d: DataFrame,
                as_of) -> DataFrame:
    """Funnel on ``as_of`` as independent counts: home and detail visitors, cart adders, buyers, payers."""
    visits = page_visitors.agg(
        F.count(F.when(F.col("page_id") == "home", F.lit(1))).alias("home_count"),
        F.count(F.when(F.col("page_id") == "good_detail", F.lit(1))).alias("good_detail_count"),
    )
    carts = cart_adds_1d.agg(F.count(F.lit(1)).alias("cart_count"))
    orders = orders_1d.agg(F.count(F.lit(1)).alias("order_count"))
    pays = payments_1d.agg(F.count(F.lit(1)).alias("payment_count"))
    return _dt(side_by_side(visits, carts, orders, pays), as_of)


def user_change(login_td: DataFrame, login_td_before: DataFrame, as_of) -> DataFrame:
    """Churned users (last login exactly 7 days ago) and users back on ``as_of`` after 8+ days away."""
    churn = login_td.agg(F.count(F.when(F.col("login_date_last") == day_lit(shift(as_of, -7)), F.lit(1))).alias("user_churn_count"))
    today = login_td.where(F.col("login_date_last") == day_lit(as_of)).select("user_id")
    before = login_td_before.where(F.col("login_date_last") <= day_lit(shift(as_of, -8))).select("user_id")
    back = today.join(before, "user_id", "inner").agg(F.count(F.lit(1)).alias("user_back_count"))
    return _dt(side_by_side(churn, back), as_of)


def user_retention(login_td: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per registration day in [D-7, D-1]: users, users whose last login is D, and the rate in percent."""
    cohorts = login_td.where(
        (F.col("login_date_first") >= day_lit(shift(as_of, -days))) & (F.col("login_date_first") <= day_lit(shift(as_of, -1)))
    )
    agg = cohorts.groupBy(F.col("login_date_first").alias("create_date")).agg(
        F.count(F.when(F.col("login_date_last") == day_lit(as_of), F.lit(1))).alias("retention_count"),
        F.count(F.lit(1)).alias("new_user_count"),
    )
    return _dt(agg.select(
        "create_date", F.datediff(day_lit(as_of), F.col("create_date")).cast("int").alias("retention_day"),
        "retention_count", "new_user_count",
        rounded_rate("retention_count", "new_user_count", percent=True).alias("retention_rate"),
    ), as_of)


def user_stats(login_td: DataFrame, as_of) -> DataFrame:
    """Active users (last login in the window) and new users among them, for 1, 7 and 30 days."""
    active = expand_windows(login_td.select("login_date_first", "login_date_last"), "login_date_last", as_of)
    agg = active.groupBy("recent_days").agg(
        F.count(F.when(F.col("login_date_first") >= F.date_sub(day_lit(as_of), F.col("recent_days") - 1), F.lit(1)))
        .alias("new_user_count"),
        F.count(F.lit(1)).alias("active_user_count"),
    )
    return _dt(agg.select(F.col("recent_days").cast("int"), "new_user_count", "active_user_count"), as_of)


def longest_order_streak(lines: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Each buyer's longest run of consecutive order days in the last ``days`` days, its end and day count."""
    order_days = lines.where(in_window("date_id", as_of, days)).select("user_id", "date_id").distinct()
    runs = day_runs(order_days, ["user_id"], "date_id")
    best = runs.groupBy("user_id").agg(
        F.max(F.struct("run_length", "run_end")).alias("_best"), F.sum("run_length").cast("int").alias("order_days")
    )
    return best.select("user_id", F.col("_best.run_length").alias("longest_streak"), F.col("_best.run_end").alias("streak_end"),
                       "order_days")


# ---------------------------------------------------------------- approximate reports
#
# Dashboard variants of the exact reports. HyperLogLog++ distinct counts and
# Greenwald-Khanna quantiles keep a fixed-size buffer per group, merged
# map-side, so no task ever holds a group's raw values.

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_channel_devices(session_days: DataFrame, as_of, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct devices per channel and 1 / 7 / 30-day window, over the same session rows
    as :func:`traffic_stats_by_channel`."""
    rows = expand_windows(session_days, "date_id", as_of)
    agg = rows.groupBy("recent_days", "channel").agg(F.approx_count_distinct("mid_id", rsd).alias("approx_uv_count"))
    return _dt(agg.select(F.col("recent_days").cast("int"), "channel", F.col("approx_uv_count").cast("long")), as_of)


def approx_order_to_pay_quantiles(trade_flow: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment day: paid orders (exact) and approximate 50th / 90th / 99th percentile of whole seconds
    from order to payment. Each percentile is one of the day's observed values, with a rank error of at
    most ``1 / accuracy`` of the day's orders."""
    paid = trade_flow.where(F.col("payment_time").isNotNull())
    secs = (epoch_seconds("payment_time") - epoch_seconds("order_time")).cast("long")
    agg = paid.groupBy("payment_date_id").agg(
        F.count(F.lit(1)).alias("paid_order_count"),
        F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "payment_date_id", "paid_order_count",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50_sec", "p90_sec", "p99_sec"))],
    )


def approx_category_buyers(sku_nd: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per three-level category over the trailing 30 days: exact order lines, estimated distinct buyers.

    Reads the user-SKU trailing summary, which already folds each user's lines
    of a SKU into one row."""
    rows = sku_nd.where(F.col("order_count_30d") > 0)
    return rows.groupBy(*CATEGORY).agg(
        F.sum("order_count_30d").cast("long").alias("order_count"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_user_count"),
    )


def _orders_and_buyers(lines: DataFrame, keys: list[str], as_of, amounts: tuple[str, ...] = ()) -> DataFrame:
    """Distinct orders, distinct buyers and summed ``amounts`` per ``keys`` over the last 1, 7 and 30 days.

    Lines fold to orders, orders to buyers and buyers to groups, so a buyer or a group with very many lines is never
    held by one task as rows.
    """
    windows = (1, 7, 30)
    orders = lines.where(in_window("date_id", as_of, 30)).groupBy(*keys, "user_id", "order_id").agg(
        *[F.max(in_window("date_id", as_of, n).cast("int")).alias(f"orders_{n}") for n in windows],
        *[F.sum(F.when(in_window("date_id", as_of, n), F.col(a))).alias(f"{a}_{n}") for n in windows for a in amounts])
    sums = [f"{a}_{n}" for n in windows for a in amounts]
    buyers = orders.groupBy(*keys, "user_id").agg(
        *[F.sum(f"orders_{n}").alias(f"orders_{n}") for n in windows],
        *[F.max(f"orders_{n}").alias(f"buyers_{n}") for n in windows], *[F.sum(c).alias(c) for c in sums])
    groups = buyers.groupBy(*keys).agg(
        *[F.sum(f"orders_{n}").alias(f"orders_{n}") for n in windows],
        *[F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col(f"buyers_{n}"))), F.lit(0)).alias(f"buyers_{n}") for n in windows],
        *[F.sum(c).alias(c) for c in sums])
    return groups.select(*keys, F.inline(F.array(*[F.struct(
        F.lit(n).alias("recent_days"), F.col(f"orders_{n}").alias("order_count"), F.col(f"buyers_{n}").alias("order_user_count"),
        *[F.col(f"{a}_{n}").cast("decimal(16,2)").alias(a) for a in amounts]) for n in windows])))


def order_stats_by_province_category(lines: DataFrame, sku_info: DataFrame, base_province: DataFrame, as_of) -> DataFrame:
    """Orders and buyers per province and product category over the last 1, 7 and 30 days.

    An order counts in every category it holds. Groups of the last 30 days have a 7-day row even if it is zero.
    """
    categories = [f"category{i}_{part}" for i in (1, 2, 3) for part in ("id", "name")]
    skus = sku_info.select(F.col("id").alias("sku_id"), *categories)
    stats = _orders_and_buyers(lines.join(skus, "sku_id", "left"), ["province_id", *categories], as_of)
    names = base_province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"))
    return _dt(stats.where("recent_days > 1 or order_count > 0").join(names, "province_id", "left").select(
        "recent_days", "province_id", "province_name", *categories, "order_count", "order_user_count"), as_of)


def subsidy_by_promotion(lines: DataFrame, activity_rule: DataFrame, coupon_info: DataFrame, as_of) -> DataFrame:
    """What every activity and coupon sold and cost over the last 1, 7 and 30 days, with the share given away.

    A line with both an activity and a coupon counts in both.
    """
    used = lines.select("user_id", "order_id", "date_id", F.col("split_original_amount").alias("original_amount"), F.inline(F.array(*[
        F.struct(F.lit(kind).alias("promotion_kind"), F.col(f"{kind}_id").alias("promotion_id"),
                 F.col(f"split_{kind}_amount").alias("reduce_amount")) for kind in ("activity", "coupon")])))
    keys = ["promotion_kind", "promotion_id"]
    stats = _orders_and_buyers(used.where("promotion_id is not null"), keys, as_of, ("original_amount", "reduce_amount"))
    names = (activity_rule.select(F.lit("activity").alias("promotion_kind"), F.col("activity_id").alias("promotion_id"), F.col("activity_name").alias("name"))
             .union(coupon_info.select(F.lit("coupon"), "id", "coupon_name")).groupBy(*keys).agg(F.min("name").alias("promotion_name")))
    rate = rounded_rate(F.col("reduce_amount") * 100, F.col("original_amount") * 100)
    return _dt(stats.where("order_count > 0").join(names, keys, "left").select(
        "recent_days", "promotion_kind", "promotion_id", "promotion_name", "order_count", "order_user_count",
        "original_amount", "reduce_amount", rate.alias("reduce_rate")), as_of)


def cart_abandonment(cart_info: DataFrame, sku_info: DataFrame, as_of) -> DataFrame:
    """What became of everything put into carts, with its value, per three-level category.

    An entry is judged by its latest snapshot: ordered, still open if that is the latest snapshot of all, else removed.
    """
    carts = loaded_until(cart_info, as_of)
    newest = carts.agg(F.max("ds")).first()[0]
    entries = last_per_key(carts, ["id"], ["ds"], ["sku_id", "ds", "is_ordered", "cart_price", "sku_num"])
    outcome = F.when(F.col("is_ordered") == "1", "ordered").when(F.col("ds") == F.lit(newest), "open").otherwise("removed")
    amount = F.col("cart_price") * F.col("sku_num")
    kinds = ("ordered", "removed", "open")
    per_sku = entries.groupBy("sku_id").agg(  # before the catalog is joined
        F.count(F.lit(1)).alias("entry_count"), *[F.count_if(outcome == k).alias(f"{k}_count") for k in kinds],
        *[F.sum(F.when(outcome == k, amount).otherwise(0)).alias(f"{k}_amount") for k in kinds])
    groups = [c for pair in zip(CATEGORY, CATEGORY_NAMES) for c in pair]
    stats = per_sku.join(sku_info.select(F.col("id").alias("sku_id"), *groups), "sku_id", "left").groupBy(*groups).agg(
        F.sum("entry_count").alias("entry_count"), *[F.sum(f"{k}_count").alias(f"{k}_count") for k in kinds],
        *[F.sum(f"{k}_amount").cast("decimal(16,2)").alias(f"{k}_amount") for k in kinds])
    return _dt(stats, as_of)


def payment_settlement(payment_info: DataFrame, base_dic: DataFrame, as_of) -> DataFrame:
    """Attempts, success rate, money received and repeated payments per payment type over the last 1, 7 and 30 days.

    An order's earliest paid row settles it, whenever that was; all its other paid rows are repeats, to be returned.
    """
    recent = loaded_until(payment_info, as_of).where(on_day("create_time", shift(as_of, -29), as_of))
    recent = one_per_key(recent.select("id", "order_id", "payment_type", "payment_status", "total_amount", F.to_date("create_time").alias("date_id")), ["id"])
    settling = first_payments(payment_info, as_of).select("order_id", F.col("id").alias("settled_by"))
    paid = F.col("payment_status") == PAID
    repeat = paid & (F.col("id") != F.col("settled_by"))
    counts = {"attempt_count": F.lit(True), "paid_count": paid, "repeat_count": repeat}
    amounts = {"paid_amount": paid, "repeat_amount": repeat}
    per_day = recent.join(settling, "order_id", "left").groupBy("date_id", "payment_type").agg(
        *[F.count_if(c).alias(n) for n, c in counts.items()], *[F.sum(F.when(c, F.col("total_amount")).otherwise(0)).alias(n) for n, c in amounts.items()])
    stats = expand_windows(per_day, "date_id", as_of).groupBy("recent_days", "payment_type").agg(
        *[F.sum(n).alias(n) for n in counts], *[F.sum(n).cast("decimal(16,2)").alias(n) for n in amounts])
    names = base_dic.where(F.col("parent_code") == PAYMENT_TYPE_GROUP).select(F.col("dic_code").alias("payment_type"), F.col("dic_name").alias("payment_type_name"))
    return _dt(stats.join(one_per_key(names, ["payment_type"]), "payment_type", "left").select(
        "recent_days", "payment_type", "payment_type_name", "attempt_count", "paid_count", rounded_rate("paid_count", "attempt_count").alias("paid_rate"),
        "paid_amount", "repeat_count", "repeat_amount"), as_of)
