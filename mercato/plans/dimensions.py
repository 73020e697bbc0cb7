"""Dimension jobs: provinces, SKUs, users (with masking and history), promotions, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import OPEN_END, as_date, day_lit, shift
from mercato.functions.masking import mask_email, mask_name, mask_phone
from mercato.functions.text import CASH_REDUCE, FLAT_DISCOUNT, MULTI_ITEM_DISCOUNT, SPEND_REDUCE, fill
from mercato.operators.dedup import last_per_key, one_per_key
from mercato.sources.tables import loaded_on, loaded_until

USER_COLUMNS = [
    "id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender",
    "create_time", "operate_time",
]

SKU_SCALARS = [
    "id", "price", "sku_name", "sku_desc", "weight", "is_sale", "spu_id", "spu_name", "category3_id",
    "category3_name", "category2_id", "category2_name", "category1_id", "category1_name", "tm_id", "tm_name",
    "create_time",
]


def province_dim(base_province: DataFrame) -> DataFrame:
    """One row per province with its codes and region, copied as they are."""
    return base_province.select(
        "id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2", "region_id", "region_name"
    )


def _sorted_set(arr: str, fields: list[str]) -> F.Column:
    entries = F.array_distinct(F.col(arr))
    typed = F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return F.when(F.size(F.col(arr)) > 0, F.array_sort(typed))


def sku_dim(sku_info: DataFrame) -> DataFrame:
    """Each SKU with product, categories, brand and its attributes as sorted distinct sets.

    Map-only: the catalog already carries the flattened hierarchy, so no joins
    or shuffles are needed. Empty or null attribute lists become null.
    """
    return sku_info.select(
        *SKU_SCALARS,
        _sorted_set("attrs", ["attr_id", "value_id", "attr_name", "value_name"]).alias("sku_attr_values"),
        _sorted_set("sale_attrs", ["sale_attr_id", "sale_attr_value_id", "sale_attr_name", "sale_attr_value_name"]).alias(
            "sku_sale_attr_values"
        ),
    )


def mask_users(users: DataFrame) -> DataFrame:
    return (
        users.withColumn("name", mask_name("name"))
        .withColumn("phone_num", mask_phone("phone_num"))
        .withColumn("email", mask_email("email"))
    )


def current_users(user_info: DataFrame, as_of) -> DataFrame:
    """Newest version (latest operate_time, null oldest) of every user loaded by ``as_of``."""
    return last_per_key(loaded_until(user_info, as_of), ["id"], ["operate_time"], USER_COLUMNS[1:])


def user_zip_initial(user_info: DataFrame, as_of) -> DataFrame:
    """Initial load of the user history: every user's current version, masked, valid from ``as_of``."""
    users = mask_users(current_users(user_info, as_of))
    return users.select(*USER_COLUMNS, day_lit(as_of).alias("start_date"), F.lit(OPEN_END).alias("end_date"))


_OLDEST = dt.datetime(1, 1, 1)


def user_zip_merged(user_info: DataFrame, first_day, as_of) -> DataFrame:
    """User history after merging each day's changes from ``first_day + 1`` to ``as_of``.

    A day's newest row for a user becomes the current version when it is not
    older than the current one. Accepted versions only ever move forward in
    operate_time, so a candidate is accepted exactly when it is not older than
    every earlier candidate of that user; a running max over the user's days
    replaces the day-by-day loop. Each user has at most one candidate per day,
    so the per-user window stays small.
    """
    first_day, as_of = as_date(first_day), as_date(as_of)
    initial = current_users(user_info, first_day).withColumn("start_date", day_lit(first_day))
    daily = user_info.where((F.col("ds") > day_lit(first_day)) & (F.col("ds") <= day_lit(as_of)))
    changes = last_per_key(daily, ["id", "ds"], ["operate_time"], USER_COLUMNS[1:]).withColumnRenamed("ds", "start_date")
    candidates = initial.unionByName(changes)
    order_key = F.coalesce(F.col("operate_time"), F.lit(_OLDEST).cast("timestamp_ntz"))
    w = Window.partitionBy("id").orderBy("start_date")
    best_before = F.max(order_key).over(w.rowsBetween(Window.unboundedPreceding, -1))
    accepted = candidates.withColumn("_best_before", best_before).where(
        F.col("_best_before").isNull() | (order_key >= F.col("_best_before"))
    )
    versions = accepted.withColumn(
        "end_date", F.coalesce(F.date_sub(F.lead("start_date").over(w), 1), F.lit(OPEN_END))
    )
    return mask_users(versions).select(*USER_COLUMNS, "start_date", "end_date")


def user_zip_next(history: DataFrame, user_info: DataFrame, day) -> DataFrame:
    """``history`` as of the day before ``day``, with the users merged that were loaded on ``day``.

    A user's newest row of the day becomes the current version unless it is older than that, a null operate_time being
    the oldest. Only the day's changes are joined to the history, which isn't shuffled while they are few.
    """
    changes = last_per_key(loaded_on(user_info, day), ["id"], ["operate_time"], USER_COLUMNS[1:])
    oldest = F.lit(_OLDEST).cast("timestamp_ntz")
    newest = changes.select("id", F.coalesce("operate_time", oldest).alias("_changed"))
    compared = history.join(newest, "id", "left")
    current = F.col("end_date") == F.lit(OPEN_END)
    older = F.col("_changed") < F.coalesce("operate_time", oldest)
    ends = F.when(current & F.col("_changed").isNotNull() & ~older, day_lit(shift(day, -1))).otherwise(F.col("end_date"))
    opened = mask_users(changes.join(compared.where(current & older).select("id"), "id", "left_anti"))
    return compared.select(*USER_COLUMNS, "start_date", ends.alias("end_date")).unionByName(
        opened.select(*USER_COLUMNS, day_lit(day).alias("start_date"), F.lit(OPEN_END).alias("end_date")))


def _names(base_dic: DataFrame, group: str, code: str) -> DataFrame:
    """Codes of one dictionary group as column ``code``, each once, with their names."""
    entries = base_dic.where(F.col("parent_code") == group)
    return one_per_key(entries.select(F.col("dic_code").alias(code), F.col("dic_name").alias(f"{code}_name")), [code])


def activity_dim(activity_rule: DataFrame, base_dic: DataFrame) -> DataFrame:
    """Promotion rules with their activity, type name (dictionary group 31) and benefit text."""
    t = F.col("activity_type")
    benefit = (
        F.when(t == "3101", fill(SPEND_REDUCE, "condition_amount", "benefit_amount"))
        .when(t == "3102", fill(MULTI_ITEM_DISCOUNT, "condition_num", "benefit_discount"))
        .when(t == "3103", fill(FLAT_DISCOUNT, "benefit_discount"))
    )
    return (
        activity_rule.join(_names(base_dic, "31", "activity_type"), "activity_type", "left")
        .select(
            F.col("id").alias("activity_rule_id"), "activity_id", "activity_name", "activity_type", "activity_type_name",
            "activity_desc", "start_time", "end_time", "create_time", "condition_amount", "condition_num",
            "benefit_amount", "benefit_discount", benefit.alias("benefit_rule"), "benefit_level",
        )
    )


def coupon_dim(coupon_info: DataFrame, base_dic: DataFrame) -> DataFrame:
    """Coupons with type name (group 32), range name (group 33) and benefit text."""
    t = F.col("coupon_type")
    benefit = (
        F.when(t == "3201", fill(SPEND_REDUCE, "condition_amount", "benefit_amount"))
        .when(t == "3202", fill(MULTI_ITEM_DISCOUNT, "condition_num", "benefit_discount"))
        .when(t == "3203", fill(CASH_REDUCE, "benefit_amount"))
    )
    return (
        coupon_info.join(_names(base_dic, "32", "coupon_type"), "coupon_type", "left")
        .join(_names(base_dic, "33", "range_type"), "range_type", "left")
        .select(
            "id", "coupon_name", "coupon_type", "coupon_type_name", "condition_amount", "condition_num", "activity_id",
            "benefit_amount", "benefit_discount", benefit.alias("benefit_rule"), "create_time", "range_type",
            "range_type_name", "limit_num", "taken_count", "start_time", "end_time", "operate_time", "expire_time",
        )
    )


def promotion_pos_dim(promotion_pos: DataFrame) -> DataFrame:
    """Advertising slots: id, location, slot type, promotion type and timestamps."""
    return promotion_pos.select("id", "pos_location", "pos_type", "promotion_type", "create_time", "operate_time")


def promotion_refer_dim(promotion_refer: DataFrame) -> DataFrame:
    """Promotion referrers: id, name and timestamps."""
    return promotion_refer.select("id", "refer_name", "create_time", "operate_time")


def date_dim(days: DataFrame, day: str = "ds") -> DataFrame:
    """Calendar covering every day from the first to the last value of ``day`` in ``days``:
    date id, ISO week, weekday (1 = Monday), day, month, quarter, year and a Monday-to-Friday workday flag.
    """
    bounds = days.agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = bounds.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("date_id"))
    d = F.col("date_id")
    return calendar.select(
        d,
        F.weekofyear(d).alias("week_id"),
        (F.weekday(d) + 1).alias("week_day"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.weekday(d) < 5).alias("is_workday"),
    )
