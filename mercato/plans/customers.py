"""Tables about customers: marketing profiles, value by cohort, and who shares devices with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import day_lit, day_start, shift
from mercato.operators.components import connected_groups
from mercato.sources.tables import loaded_until

MONEY = "decimal(16,2)"


def user_profiles(login_td: DataFrame, users: DataFrame, order_td: DataFrame, open_carts: DataFrame, favor_info: DataFrame,
                  coupon_use: DataFrame, as_of) -> DataFrame:
    """One wide row per registered user: level, gender, logins, lifetime orders, open cart, favourites and unused coupons.

    ``users`` is the current user dimension; the first three tables have one row per user. What a user has none of is 0.
    """
    after = day_start(shift(as_of, 1))
    carts = open_carts.groupBy("user_id").agg(F.sum("sku_num").alias("open_cart_num"))
    kept = loaded_until(favor_info, as_of).where(F.col("cancel_time").isNull() | (F.col("cancel_time") >= after))
    favours = kept.select("user_id", "id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("favor_count"))
    coupons = loaded_until(coupon_use, as_of)
    unused = coupons.where(F.col("expire_time") >= after).select("user_id", "id").distinct().join(
        coupons.where(F.col("used_time").isNotNull()).select("id"), "id", "left_anti")
    unused = unused.groupBy("user_id").agg(F.count(F.lit(1)).alias("unused_coupon_count"))
    orders = order_td.select("user_id", "order_date_first", "order_date_last", "order_count_td", "total_amount_td")
    rows = login_td.join(users.select(F.col("id").alias("user_id"), "user_level", "gender"), "user_id", "left")
    for table in (orders, carts, favours, unused):
        rows = rows.join(table, "user_id", "left")

    def number(name: str, kind: str = "long") -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return rows.select(
        "user_id", "user_level", "gender", "login_date_first", "login_date_last", "login_count_td", "order_date_first", "order_date_last",
        number("order_count_td"), number("total_amount_td", MONEY), number("open_cart_num"), number("favor_count"), number("unused_coupon_count"))


def cohort_value(lines: DataFrame, as_of) -> DataFrame:
    """What the buyers who first ordered in the same week spent in each week since, weeks without orders included.

    Lines fold to orders and orders to one row per buyer and week, so a reseller's lines never meet in one task.
    """
    def monday(day: Column) -> Column:
        return F.date_trunc("week", day).cast("date")

    weekly = lines.where(F.col("date_id") <= day_lit(as_of)).groupBy("user_id", monday(F.col("date_id")).alias("week"), "order_id").agg(
        F.sum("split_total_amount").alias("amount")).groupBy("user_id", "week").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    own = weekly.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    spent = own.groupBy("cohort_week", "week").agg(
        F.count(F.lit(1)).alias("order_user_count"), F.sum("orders").alias("order_count"), F.sum("amount").alias("order_total_amount")).checkpoint()
    # in its own week every buyer of a cohort has an order
    cohorts = spent.where("week = cohort_week").select("cohort_week", F.col("order_user_count").alias("cohort_user_count"), F.explode(
        F.sequence("cohort_week", monday(day_lit(as_of)), F.expr("interval 7 days"))).alias("week"))
    rows = cohorts.join(spent, ["cohort_week", "week"], "left").fillna(0, ["order_user_count", "order_count"]).withColumn(
        "order_total_amount", F.coalesce("order_total_amount", F.lit(0)).cast(MONEY))
    rows = rows.withColumn("total_amount_td", F.sum("order_total_amount").over(Window.partitionBy("cohort_week").orderBy("week")).cast(MONEY))
    cents = F.expr("(cast(total_amount_td * 200 as bigint) + cohort_user_count) div (2 * cohort_user_count)")  # rounded half up
    return rows.select(
        day_lit(as_of).alias("dt"), "cohort_week", F.expr("datediff(week, cohort_week) div 7").cast("int").alias("week_number"), "cohort_user_count",
        "order_user_count", "order_count", "order_total_amount", "total_amount_td", (cents / F.lit(100).cast("decimal(3,0)")).cast(MONEY).alias("amount_per_user"))


def identity_groups(views: DataFrame) -> DataFrame:
    """Users and devices that belong together because someone was logged in on the device, directly or through others.

    A group is named after its smallest user id.
    """
    seen = views.where((F.col("user_id") != "") & (F.col("mid_id") != ""))
    links = seen.select(F.concat(F.lit("user "), "user_id").alias("a"), F.concat(F.lit("zdev "), "mid_id").alias("b")).distinct()
    nodes = connected_groups(links).select(  # users sort before devices, so a group's smallest node is a user
        F.when(F.col("node").startswith("user "), "user").otherwise("device").alias("node_kind"),
        F.substring("node", 6, 2**31 - 1).alias("node_id"), F.substring("smallest", 6, 2**31 - 1).alias("group_id"))
    sizes = nodes.groupBy("group_id").agg(F.count_if(F.col("node_kind") == "user").alias("user_count"),
                                          F.count_if(F.col("node_kind") == "device").alias("device_count"))
    return nodes.join(sizes, "group_id").select("node_kind", "node_id", "group_id", "user_count", "device_count")
