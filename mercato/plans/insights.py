"""Reports that relate tables to each other: orders to the visits before them, products in one basket, ads to clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import day_lit, epoch_micros, local_time_from_epoch_ms, on_day, shift
from mercato.operators.asof import latest_event
from mercato.operators.dedup import one_per_key
from mercato.operators.pairs import pairs_within
from mercato.operators.windows import expand_windows
from mercato.sources import clicklog
from mercato.sources.tables import loaded_until

HOUR = 3_600_000_000  # microseconds


def orders_by_channel(order_info: DataFrame, views: DataFrame, as_of) -> DataFrame:
    """Orders, buyers and revenue of the last 1, 7 and 30 days by the channel of the buyer's last page view before ordering.

    The view may lie any time back; of views at the same moment the smallest channel counts. Orders without one have no
    channel.
    """
    recent = loaded_until(order_info, as_of).where(on_day("create_time", shift(as_of, -29), as_of))
    orders = one_per_key(recent, ["id"]).select(
        F.col("user_id").cast("string").alias("user_id"), epoch_micros("create_time").alias("at"),
        F.to_date("create_time").alias("date_id"), "total_amount")
    seen = views.where(F.col("user_id").isNotNull()).select("user_id", epoch_micros("view_time").alias("at"), "channel")
    credited = latest_event(orders, seen, ["user_id"], "at", ["channel"], chunk=HOUR)
    # one row per day, channel and buyer before rows are copied into the windows
    per_day = credited.groupBy("date_id", "channel", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    per_user = expand_windows(per_day, "date_id", as_of).groupBy("recent_days", "channel", "user_id").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return per_user.groupBy("recent_days", "channel").agg(
        F.sum("n").cast("long").alias("order_count"), F.count(F.lit(1)).alias("order_user_count"),
        F.sum("amount").cast("decimal(16,2)").alias("order_total_amount")).select(
        day_lit(as_of).alias("dt"), "recent_days", "channel", "order_count", "order_user_count", "order_total_amount")


def skus_bought_together(lines: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Every pair of SKUs that share an order: how many orders, and how much more often than by chance (lift).

    ``confidence_ab`` is the share of a's orders that hold b too.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("sku_id").alias("skus")).select("skus").checkpoint()
    total = baskets.count()
    each = baskets.select(F.explode("skus").alias("sku_id")).groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    known = each.join(sku_info.select(F.col("id").alias("sku_id"), "sku_name"), "sku_id", "left")

    def side(letter: str) -> DataFrame:
        return known.select(F.col("sku_id").alias(letter), F.col("n").alias(f"n_{letter}"), F.col("sku_name").alias(f"sku_name_{letter}"))

    pairs = pairs_within(baskets, "skus").groupBy("a", "b").agg(F.count(F.lit(1)).alias("order_count"))
    both = F.col("order_count")
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.col("a").alias("sku_id_a"), "sku_name_a", F.col("b").alias("sku_id_b"), "sku_name_b", "order_count",
        (both / F.col("n_a")).alias("confidence_ab"), (both / F.col("n_b")).alias("confidence_ba"),
        (both * F.lit(total) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def ad_events(z_log: DataFrame) -> DataFrame:
    """Ads shown and clicked, from raw log lines: ds, date_id, pos_id, device, displays and clicks.

    An entry of a line's ``displays`` with an integer ``pos_id`` is an impression. A line whose page was reached from a slot
    is a click. Lines equal in text and load day count once. Rows are summed up by day, slot and device.
    """
    lines = clicklog.parse(z_log, T.StructField("displays", T.ArrayType(T.StringType()))).where(F.col("j.ts").isNotNull())
    slots = F.transform("j.displays", lambda shown: F.from_json(shown, "pos_id long", clicklog.STRICT)["pos_id"].cast("string"))
    source = F.when(F.col("j.page.from_pos_id") != "", F.col("j.page.from_pos_id"))
    once = lines.select("ds", *clicklog.line_key(), F.col("j.ts").alias("_ts"), F.col("j.common.mid").alias("device"),
                        F.filter(slots, lambda p: p.isNotNull()).alias("shown"), source.alias("source"))
    once = once.where((F.size("shown") > 0) | F.col("source").isNotNull()).distinct()

    def event(pos: Column, shown: int) -> Column:
        return F.struct(pos.alias("pos_id"), F.lit(shown).alias("shown"), F.lit(1 - shown).alias("clicked"))

    shown = F.coalesce(F.transform("shown", lambda p: event(p, 1)), F.array())
    clicked = F.when(F.col("source").isNotNull(), F.array(event(F.col("source"), 0))).otherwise(F.array())
    events = once.select("ds", F.to_date(local_time_from_epoch_ms("_ts")).alias("date_id"), "device", F.inline(F.concat(shown, clicked)))
    return events.groupBy("ds", "date_id", "pos_id", "device").agg(
        F.sum("shown").alias("displays"), F.sum("clicked").alias("clicks")).where(F.col("date_id").isNotNull())


def ads_by_slot(events: DataFrame, promotion_pos: DataFrame, as_of) -> DataFrame:
    """Impressions, clicks and their devices per advertising slot over the last 1, 7 and 30 days."""
    per_device = expand_windows(events, "date_id", as_of).groupBy("recent_days", "pos_id", "device").agg(
        F.sum("displays").alias("displays"), F.sum("clicks").alias("clicks"))
    known = F.col("device").isNotNull()
    stats = per_device.groupBy("recent_days", "pos_id").agg(
        F.sum("displays").alias("display_count"), F.sum("clicks").alias("click_count"),
        F.count_if(known & (F.col("displays") > 0)).alias("display_device_count"),
        F.count_if(known & (F.col("clicks") > 0)).alias("click_device_count"))
    slots = promotion_pos.select(F.col("id").cast("string").alias("pos_id"), "pos_location", "pos_type", "promotion_type")
    return stats.join(slots, "pos_id", "left").select(
        day_lit(as_of).alias("dt"), "recent_days", "pos_id", "pos_location", "pos_type", "promotion_type", "display_count",
        "click_count", "display_device_count", "click_device_count")
