"""Time expressions that do not depend on the session time zone.

Landed timestamps are UTC wall-clock text, and reports bucket by UTC hour and
UTC day.  Spark's ``to_timestamp``, ``date_trunc``, ``to_date`` and
``date_format`` all follow ``spark.sql.session.timeZone``; these helpers
compute on epoch microseconds instead, so results are the same in any
session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_utc(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss[.SSS]") -> Column:
    """Wall-clock ``text`` in ``pattern`` read as UTC; NULL if it is not a real time."""
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(pattern + "XXX"))


def floor_to(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_millis(ms: Column) -> Column:
    """The UTC calendar day of epoch milliseconds ``ms``."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def utc_text_millis(ts: Column) -> Column:
    """``ts`` as UTC text ``yyyy-MM-dd HH:mm:ss.SSS``."""
    us = F.unix_micros(ts)
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    in_day = us - days * F.lit(MICROS_PER_DAY)
    millis = F.floor(in_day / F.lit(1000))
    clock = F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(millis / 3_600_000).cast("int"),
        (F.floor(millis / 60_000) % 60).cast("int"),
        (F.floor(millis / 1000) % 60).cast("int"),
        (millis % 1000).cast("int"),
    )
    day = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.concat(day, F.lit(" "), clock)
