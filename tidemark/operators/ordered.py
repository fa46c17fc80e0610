"""Ordered scans that stay parallel when one group holds most of the rows.

A running total per group is a window function, but a window puts a whole
group in one task: when a single connection, player or key carries a large
share of the input, that task holds it all.  The scans here split each
group's ordered rows into fixed-size *blocks*:

1. within a block, a window computes local prefix values (a block is bounded
   by ``block_size`` positions, so no task holds more than a block of a group);
2. per block, an aggregation gives its summary;
3. a window over the block summaries of a group (``block_size`` times fewer
   rows) carries the totals of all earlier blocks;
4. a join attaches that carry to each row.

:func:`exclusive_sums` gives running sums.  :func:`clamped_counts` replays a
bag under ``+1``/``-1`` weights where removing an absent copy does nothing,
using the identity ``count = S - min(0, min prefix S)`` and the associative
summary ``(total, lowest prefix)`` of a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def _blocked(df: DataFrame, block_of: list[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_blk{i}" for i in range(len(block_of))]
    for name, col in zip(names, block_of):
        df = df.withColumn(name, col)
    return df, names


def position_blocks(order: list[str], block_size: int) -> list[Column]:
    """Block columns for a position ``(major..., minor)``: the last part is bucketed."""
    *major, minor = order
    return [F.col(c) for c in major] + [F.floor(F.col(minor) / F.lit(block_size))]


def exclusive_sums(
    df: DataFrame,
    group: list[str],
    order: list[str],
    values: dict[str, Column],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``<name>_before``: the sum of each value over earlier rows of the group.

    ``order`` lists the position columns (unique within a group); the last one
    must be integral, and blocks are ``block_size`` consecutive values of it.
    The block summaries are taken from the rows after the shuffle that the
    in-block window needs, so the input is shuffled, and computed, once.
    """
    df, blk = _blocked(df, position_blocks(order, block_size))
    for name, col in values.items():
        df = df.withColumn(f"_v_{name}", col)
    local_w = (
        Window.partitionBy(*group, *blk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name in values:
        df = df.withColumn(f"_l_{name}", F.coalesce(F.sum(f"_v_{name}").over(local_w), F.lit(0)))
    # A block's total is the running sum at its last row.  Taking it from the
    # window's output keeps both branches on the one shuffled input.  Rows at
    # equal positions are told apart by their place in the window.
    df = df.withColumn("_nth", F.count(F.lit(1)).over(local_w))
    summaries = df.groupBy(*group, *blk).agg(
        *[F.max_by(F.col(f"_l_{n}") + F.coalesce(f"_v_{n}", F.lit(0)), "_nth").alias(f"_t_{n}") for n in values]
    )
    carry_w = Window.partitionBy(*group).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
    carries = summaries.select(
        *group,
        *blk,
        *[F.coalesce(F.sum(f"_t_{n}").over(carry_w), F.lit(0)).alias(f"_c_{n}") for n in values],
    )
    out = df.join(carries, on=[*group, *blk], how="inner")
    for name in values:
        out = out.withColumn(f"{name}_before", F.col(f"_c_{name}") + F.col(f"_l_{name}"))
    drop = ["_nth", *blk] + [f"_{k}_{n}" for n in values for k in ("v", "c", "l")]
    return out.drop(*drop)


def clamped_counts(
    df: DataFrame,
    group: list[str],
    order: list[str],
    weight: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``count_before`` and ``count_after`` of a bag replayed in order.

    Per group (one distinct bag row), weights of +1 add a copy and -1 removes
    one; removing when no copy is present does nothing.  After a prefix with
    running sum ``S`` the count is ``S - min(0, lowest running sum so far)``.
    """
    df, blk = _blocked(df, position_blocks(order, block_size))
    local_upto = Window.partitionBy(*group, *blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local_before = Window.partitionBy(*group, *blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_s", F.sum(weight).over(local_upto))
    df = df.withColumn("_m_upto", F.least(F.lit(0), F.min("_s").over(local_upto)))
    df = df.withColumn("_m_before", F.least(F.lit(0), F.coalesce(F.min("_s").over(local_before), F.lit(0))))

    summaries = df.groupBy(*group, *blk).agg(
        F.sum(weight).alias("_bt"),
        F.least(F.lit(0), F.min("_s")).alias("_bm"),
    )
    carry_w = Window.partitionBy(*group).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.withColumn("_T", F.coalesce(F.sum("_bt").over(carry_w), F.lit(0)))
    summaries = summaries.withColumn("_X", F.col("_T") + F.col("_bm"))
    carries = summaries.select(
        *group,
        *blk,
        "_T",
        F.coalesce(F.min("_X").over(carry_w), F.lit(0)).alias("_M"),
    )
    out = df.join(carries, on=[*group, *blk], how="inner")
    s_after = F.col("_T") + F.col("_s")
    s_before = s_after - F.col(weight)
    min_after = F.least(F.col("_M"), F.col("_T") + F.col("_m_upto"))
    min_before = F.least(F.col("_M"), F.col("_T") + F.col("_m_before"))
    out = out.withColumn("count_after", (s_after - min_after).cast("bigint"))
    out = out.withColumn("count_before", (s_before - min_before).cast("bigint"))
    return out.drop(*blk, "_s", "_m_upto", "_m_before", "_T", "_M")


GLOBAL_BLOCK = 1 << 20


def exclusive_running_max(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    carry_in: Column | None = None,
    block_size: int = GLOBAL_BLOCK,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows with a smaller ``order``.

    The scan is global (one sequence, no grouping key), so rows are blocked
    by ``order // block_size``; only the per-block maxima are scanned in
    sequence.  ``carry_in`` is a maximum from earlier input (for example an
    earlier micro-batch) that every row also sees.  NULL values are ignored;
    ``out`` is NULL when nothing precedes a row.
    """
    blk = F.floor(F.col(order) / F.lit(block_size))
    local_w = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_blk", blk).withColumn("_local", F.max(value).over(local_w))
    # Block maxima come from the window's output, so both branches read the
    # one shuffled input instead of scanning it twice.
    summaries = df.groupBy("_blk").agg(F.max(F.greatest("_local", value)).alias("_bmax"))
    carry_w = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = summaries.select("_blk", F.max("_bmax").over(carry_w).alias("_carry"))
    joined = df.join(carries, on="_blk", how="inner")
    parts = [F.col("_carry"), F.col("_local")]
    if carry_in is not None:
        parts.append(carry_in)
    return joined.withColumn(out, F.greatest(*parts)).drop("_blk", "_carry", "_local")


#: Bytes of log per block: a few thousand events at most.
LOG_SPAN = 1 << 20


def log_blocks(order: list[str], span: int = LOG_SPAN) -> dict[str, Column]:
    """Block columns for a log position that starts with the file and the offset in it."""
    file, pos = order[:2]
    return {"_file": F.col(file), "_range": F.floor(F.col(pos) / F.lit(span))}


def neighbor_in_group(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column,
    out: str,
    previous: bool = True,
    span: int = LOG_SPAN,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same group.

    Rows of a group are ordered by ``order``, which starts with a log file and
    an offset in it.  Within a range of ``span`` offsets a window finds the
    neighbour; the first (or last) row of a range takes it from the nearest
    earlier (later) range of the group, found by a window over one summary row
    per range.  A group with a huge share of the rows is thus spread over its
    ranges instead of landing in one task.
    """
    blocks = log_blocks(order, span)
    df = df.withColumns(blocks)
    pos = F.struct(*[F.col(c) for c in order])
    local_w = Window.partitionBy(*group, *blocks).orderBy(*order)
    local = F.lag(value).over(local_w) if previous else F.lead(value).over(local_w)
    edge = F.max_by(value, pos) if previous else F.min_by(value, pos)
    summaries = df.groupBy(*group, *blocks).agg(edge.alias("_edge"))
    block_w = Window.partitionBy(*group).orderBy(*blocks)
    carry = F.lag("_edge").over(block_w) if previous else F.lead("_edge").over(block_w)
    carries = summaries.select(*group, *blocks, carry.alias("_carry"))
    joined = df.withColumn("_local", local).join(carries, on=[*group, *blocks], how="inner")
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_local", "_carry", *blocks)


def sequence_positions(
    df: DataFrame,
    major: str,
    minor: str,
    out: str = "pos",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: one increasing number for the position ``(major, minor)``.

    Each ``major`` value (a connection, say) gets a span of ``max(minor) + 1``
    numbers after all smaller ones, found by a blocked running sum over one
    row per ``major`` value.  Blocking a scan by ``out`` then cuts the whole
    sequence into equal ranges, however many rows each ``major`` value has:
    a group spread thinly over many small connections still has at most
    ``rows / block_size`` blocks.
    """
    spans = df.groupBy(major).agg((F.max(minor) + F.lit(1)).cast("bigint").alias("_span"))
    starts = exclusive_sums(spans, [], [major], {"span": F.col("_span")}, block_size).select(
        major, F.col("span_before").alias("_start")
    )
    return df.join(starts, major, "inner").withColumn(out, F.col("_start") + F.col(minor)).drop("_start")
