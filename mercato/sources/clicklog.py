"""The raw app click log: one JSON text per row in ``log``, plus the load day ``ds``.

Each line is parsed once, with a declared schema, and what is shuffled afterwards is the parsed fields, never the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.dates import LOCAL_OFFSET_HOURS, local_time_from_epoch_ms

# common keys -> output names
COMMON_FIELDS = {
    "ar": "province_id",
    "ba": "brand",
    "ch": "channel",
    "is_new": "is_new",
    "md": "model",
    "mid": "mid_id",
    "os": "operate_system",
    "uid": "user_id",
    "vc": "version_code",
    "sid": "session_id",
}

# page keys -> output names (during_time, in milliseconds, is the only number)
PAGE_FIELDS = {
    "item": "page_item",
    "item_type": "page_item_type",
    "last_page_id": "last_page_id",
    "page_id": "page_id",
    "from_pos_id": "from_pos_id",
    "from_pos_seq": "from_pos_seq",
    "refer_id": "refer_id",
}

LOG_SCHEMA = T.StructType(
    [
        T.StructField("common", T.StructType([T.StructField(k, T.StringType()) for k in COMMON_FIELDS])),
        T.StructField(
            "page",
            T.StructType(
                [T.StructField("during_time", T.LongType())] + [T.StructField(k, T.StringType()) for k in PAGE_FIELDS]
            ),
        ),
        T.StructField("ts", T.LongType()),
    ]
)
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PAGE_VIEW_COLUMNS = [
    "province_id", "brand", "channel", "is_new", "model", "mid_id", "operate_system", "user_id",
    "version_code", "page_item", "page_item_type", "last_page_id", "page_id", "from_pos_id",
    "from_pos_seq", "refer_id", "date_id", "view_time", "session_id", "during_time",
]

LINE_KEY = ["line_hash", "line_check"]  # together 128 bits of a line's text


def parse(log: DataFrame, *more: T.StructField) -> DataFrame:
    """Add ``j``, the log line parsed with :data:`LOG_SCHEMA` and the fields in ``more``.

    ``j`` is null unless the line is exactly one JSON object; fields of the wrong type are null. A JSON reader stops after
    the first value and takes no notice of what follows. So the line is read as the first of two array elements, and
    counts only if there are two and the second is the line's own hash. The generator keeps Spark from parsing again for
    every filter on ``j``.
    """
    own = F.xxhash64("log")
    text = F.concat(F.lit("["), F.col("log"), F.lit(',{"end":'), own.cast("string"), F.lit("}]"))
    schema = T.ArrayType(T.StructType([*LOG_SCHEMA.fields, *more, T.StructField("end", T.LongType())]))
    parts = log.select("*", F.explode(F.array(F.from_json(text, schema, STRICT))).alias("_parts"))
    whole = (F.size("_parts") == 2) & (F.get("_parts", F.lit(1))["end"] == own)
    return parts.withColumn("j", F.when(whole, F.get("_parts", F.lit(0)))).drop("_parts")


def quarantine_reason() -> Column:
    """Why a parsed line cannot be used, or null when it can."""
    return (
        F.when(F.col("j").isNull(), F.lit("unparseable"))
        .when(F.col("j.common").isNull(), F.lit("no_common"))
        .when(F.col("j.ts").isNull(), F.lit("no_ts"))
    )


def line_key() -> list[Column]:
    """Two hashes that tell lines apart, as columns named by :data:`LINE_KEY`."""
    return [F.xxhash64("log").alias(LINE_KEY[0]), F.xxhash64(F.lit(1), "log").alias(LINE_KEY[1])]


def page_views_of_lines(log: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The page view of every raw log row that has one, with ``ds`` and the key of its line; repeated lines are kept.

    Lines without a page object or an integer ``ts`` (app starts, errors, truncated lines) give nothing.
    """
    views = parse(log).where(F.col("j.page").isNotNull() & F.col("j.ts").isNotNull()).withColumn("_ts", F.col("j.ts"))
    view_time = local_time_from_epoch_ms("_ts", offset_hours)
    cols = {out: F.col(f"j.common.{k}") for k, out in COMMON_FIELDS.items()}
    cols.update({out: F.col(f"j.page.{k}") for k, out in PAGE_FIELDS.items()})
    cols["during_time"] = F.col("j.page.during_time")
    cols["view_time"] = view_time
    cols["date_id"] = F.to_date(view_time)
    return views.select(*[cols[c].alias(c) for c in PAGE_VIEW_COLUMNS], "ds", *line_key())


def page_views(log: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS, parts: int | None = None) -> DataFrame:
    """Page views of raw log rows, with their load day ``ds``; rows equal in (log, ds) count once.

    With ``parts`` the views of a load day end up in so many tasks, ready to be stored by day without another shuffle.
    One hash of the line is enough here: only lines whose parsed fields are all equal are told apart by it.
    """
    views = page_views_of_lines(log, offset_hours).drop(LINE_KEY[1])
    if parts:
        views = views.withColumn("_part", F.pmod(LINE_KEY[0], F.lit(parts))).repartition("ds", "_part")
    return views.distinct().drop(LINE_KEY[0], "_part")
