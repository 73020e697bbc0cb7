"""Day arithmetic and local time for the click log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper sentinel for open validity intervals and unfinished orders.
OPEN_END = dt.date(9999, 12, 31)

# The shop's business clock is GMT+8; the click log carries UTC epoch milliseconds.
LOCAL_OFFSET_HOURS = 8


def as_date(day) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_lit(day) -> Column:
    return F.lit(as_date(day))


def shift(day, days: int) -> dt.date:
    return as_date(day) + dt.timedelta(days=days)


def day_start(day) -> Column:
    """Local midnight of ``day`` as a ``timestamp_ntz`` literal (for pushed-down range filters)."""
    return F.lit(dt.datetime.combine(as_date(day), dt.time())).cast("timestamp_ntz")


def on_day(ts: Column | str, first, last=None) -> Column:
    """``ts`` falls on a local day in [first, last] — as a range so parquet statistics prune row groups."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    last = first if last is None else last
    return (ts >= day_start(first)) & (ts < day_start(shift(last, 1)))


# epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999; values outside give no time
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def local_time_from_epoch_ms(ms: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch milliseconds (UTC) in column ``ms`` to local wall-clock ``timestamp_ntz``,
    independent of the session time zone; out-of-range values give null."""
    shifted = f"timestampadd(MILLISECOND, `{ms}` + {offset_hours * 3_600_000}, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return F.when(F.col(ms).between(_MIN_MS, _MAX_MS - offset_hours * 3_600_000), F.expr(shifted))



def epoch_seconds(ts: str) -> Column:
    """Whole seconds of the wall-clock ``timestamp_ntz`` column ``ts`` since 1970-01-01 00:00."""
    return F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def epoch_micros(ts: str) -> Column:
    """Microseconds of the wall-clock ``timestamp_ntz`` column ``ts`` since 1970-01-01 00:00."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")


def minute_bucket(ts: str) -> Column:
    """Minutes since 1970 of the ``timestamp_ntz`` column ``ts``: a chunk key that grows with time."""
    return F.expr(f"timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
