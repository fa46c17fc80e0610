"""Event-time tumbling windows with a bounded-disorder watermark.

Windows are aligned to the epoch and include their start, exclude their end.
The watermark seen by a row is ``W - delay`` where ``W`` is the greatest
event time among rows that arrived before it (smaller arrival sequence).  A
row is *late* when its window ends at or before that watermark: by then the
window has been emitted and closed, so the row is dropped from the counts and
reported separately.

This definition depends only on arrival order, so batch and streaming runs
agree however the input is cut into micro-batches.  The running maximum is a
global ordered scan, computed in blocks by
:func:`tidemark.operators.ordered.exclusive_running_max`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_text_millis
from tidemark.operators.ordered import exclusive_running_max


def window_start(ts: Column, size_s: int) -> Column:
    """Start of the epoch-aligned ``size_s``-second window holding ``ts``."""
    size_us = size_s * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size_us)) * F.lit(size_us))


def mark_late(
    rows: DataFrame,
    seq: str,
    ts: str,
    size_s: int,
    delay_s: int,
    carry_in: Column | None = None,
) -> DataFrame:
    """Add ``window_start``, ``watermark`` and ``late`` to each row.

    ``watermark`` is NULL for the first row (nothing arrived before it), and
    such a row is not late.  ``carry_in`` is the greatest event time of input
    processed earlier, as a TIMESTAMP column or literal.
    """
    scanned = exclusive_running_max(rows, seq, ts, "_w_max", carry_in=carry_in)
    watermark = F.col("_w_max") - F.expr(f"INTERVAL {delay_s} SECONDS")
    start = window_start(F.col(ts), size_s)
    end = start + F.expr(f"INTERVAL {size_s} SECONDS")
    return (
        scanned.withColumn("window_start", start)
        .withColumn("watermark", watermark)
        .withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False)))
        .drop("_w_max")
    )


def format_millis(ts: Column) -> Column:
    """UTC timestamp text with three fraction digits, ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return utc_text_millis(ts)
