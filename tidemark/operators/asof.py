"""As-of lookups on log positions: what was in force at each event.

:func:`as_of_position` looks up one short history, such as a table's
definitions, without moving the events.  :func:`latest_change` looks up the
state of another table's row, for tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import ADD_KINDS, LOG_ORDER
from tidemark.operators.ordered import LOG_SPAN, log_blocks
from tidemark.operators.replica import position


def as_of_position(
    events: DataFrame,
    history: DataFrame,
    value: str,
    file: str = "file",
    pos: str = "pos",
    history_file: str = "binlog_file",
    history_pos: str = "binlog_pos",
) -> DataFrame:
    """Add ``value``: from the history row with the greatest position not after the event's.

    ``history`` is one table's list of definitions, which grows only when
    people alter that table.  It becomes one array that every event picks
    from, so events are not shuffled.  It must hold one row per position
    (resolve ties first).  Positions compare as ``(file, pos)`` with the file
    name compared as text.  Events before the first definition get NULL.
    """
    definition = F.struct(
        F.col(history_file).alias("file"), F.col(history_pos).cast("bigint").alias("pos"), F.col(value).alias("value")
    )
    known = events.withColumn("_known", history.select(F.collect_list(definition)).scalar())
    at = F.struct(F.col(file).alias("file"), F.col(pos).cast("bigint").alias("pos"))
    earlier = F.filter("_known", lambda d: F.struct(d["file"].alias("file"), d["pos"].alias("pos")) <= at)
    return known.withColumn(value, F.array_max(earlier)["value"]).drop("_known")


def latest_change(
    events: DataFrame, changes: DataFrame, key: str, change_key: str, fields: list[str], span: int = LOG_SPAN
) -> DataFrame:
    """Add ``fields`` of the row that ``key`` names, as that row stood at each event.

    ``events`` has a log position ``file, pos, row``; ``changes`` is a change
    frame with the key ``change_key``.  The row's last change at or before the
    event decides.  Fields are NULL where there is none, where it removed the
    row, or where ``key`` is NULL.  Events and changes meet in ranges of log
    positions, so a key with a large share of them is spread over many tasks.
    """
    image = F.when(F.col("kind").isin(*ADD_KINDS), F.struct(*fields))
    told = changes.filter(F.col(change_key).isNotNull()).select(
        F.col(change_key).alias("key"), *LOG_ORDER, F.struct(image.alias("image")).alias("change")
    )
    # at one position, changes come before the event that asks
    asked = events.select(
        F.col(key).alias("key"), "file", "pos", "row", F.lit(2).alias("sub"), F.struct(*events.columns).alias("event")
    )
    blocks = log_blocks(["file", "pos"], span)
    rows = told.unionByName(asked, allowMissingColumns=True).withColumns(blocks)
    within = Window.partitionBy("key", *blocks).orderBy(*LOG_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("near", F.last("change", ignorenulls=True).over(within))

    ends = rows.groupBy("key", *blocks).agg(F.max_by("near", position()).alias("end"))
    earlier = Window.partitionBy("key").orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", *blocks, F.last("end", ignorenulls=True).over(earlier).alias("far"))
    found = rows.filter(F.col("event").isNotNull()).join(carried, ["key", *blocks], "left")
    row = F.coalesce("near", "far")["image"]
    return found.select("event.*", *[row[f].alias(f) for f in fields])
