"""Text changelogs: kind-prefixed delimited records and their replay.

A record is ``KIND<sep>field<sep>field...``.  The kind is one of ``INSERT``,
``UPDATE_BEFORE``, ``UPDATE_AFTER`` or ``DELETE`` (case-sensitive) and maps to
the change kinds ``+I``, ``-U``, ``+U``, ``-D``.  Fields bind by position; the
separator is a literal string with no quoting or escaping; trailing empty
fields are dropped before counting (as Java's ``String.split`` does) and
surplus fields are ignored.  Text fields are kept exactly; integer fields
must be ASCII ``[+-]?[0-9]+`` within range.

Decoding attaches the first failing reason instead of failing the job, so one
bad record never stops the rest: :func:`decode_records` keeps the accepted
ones and :func:`reject_records` lists the others.

Replay follows bag semantics: an addition adds one copy of the row, a
retraction removes one equal copy if present and otherwise does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import drop_trailing, split_literal, strict_int
from tidemark.operators.ordered import DEFAULT_BLOCK, clamped_counts, exclusive_sums

BAD_KIND = "bad_kind"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"

# Kind names of the text format, in the order of the change kinds +I, -U, +U, -D.
KIND_NAMES = {"INSERT": "+I", "UPDATE_BEFORE": "-U", "UPDATE_AFTER": "+U", "DELETE": "-D"}

SUPPORTED_TYPES = ("string", "int")


def parse_records(
    records: DataFrame,
    fields: list[tuple[str, str]],
    separator: str = "|",
    record: str = "record",
) -> DataFrame:
    """Attach ``kind``, ``weight``, the typed ``fields`` and ``reason`` to each record.

    ``fields`` lists ``(name, type)`` with type ``string`` or ``int``; the
    schema is checked before any record is read.  ``reason`` is NULL for an
    accepted record, else ``bad_kind``, ``missing_field`` or ``bad_value``.
    """
    for name, typ in fields:
        if typ not in SUPPORTED_TYPES:
            raise ValueError(f"field {name}: type {typ} is not supported by the text changelog format")
    parts = split_literal(drop_trailing(F.col(record), separator), separator)
    kind_name = F.get(parts, 0)
    kind = F.when(kind_name == "INSERT", "+I")
    for name, code in list(KIND_NAMES.items())[1:]:
        kind = kind.when(kind_name == name, code)
    typed = []
    bad_value = F.lit(False)
    for i, (name, typ) in enumerate(fields, start=1):
        raw = F.get(parts, i)
        if typ == "int":
            value = strict_int(raw)
            bad_value = bad_value | value.isNull()
        else:
            value = raw
        typed.append(value.alias(name))
    reason = (
        F.when(kind.isNull(), F.lit(BAD_KIND))
        .when(F.size(parts) < len(fields) + 1, F.lit(MISSING_FIELD))
        .when(bad_value, F.lit(BAD_VALUE))
    )
    weight = F.when(kind.isin("+I", "+U"), F.lit(1)).otherwise(F.lit(-1))
    return records.select(
        "*",
        kind.alias("kind"),
        weight.alias("weight"),
        *typed,
        reason.alias("reason"),
    )


def decode_records(parsed: DataFrame) -> DataFrame:
    """Accepted records of :func:`parse_records`."""
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def reject_records(parsed: DataFrame) -> DataFrame:
    """Rejected records of :func:`parse_records`, with their reason."""
    return parsed.filter(F.col("reason").isNotNull())


def changelog_sum(changes: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Current row count and sum of ``value`` per key of a well-formed changelog.

    Each change counts with its weight, so the result is two weighted sums,
    combined map-side.  Keys whose rows were all retracted are dropped; a sum
    of zero is kept; keys with only NULL values have a NULL sum.  This equals
    the bag replay only when no change retracts an absent row; a key with more
    rows retracted than added fails the job.  Use :func:`replay_bag` for such input.
    """
    w = F.col("weight").cast("bigint")
    value_w = F.when(F.col(value).isNotNull(), w)
    out = changes.groupBy(*keys).agg(
        F.sum(w).alias("rows"),
        F.sum(value_w).alias("_n"),
        F.sum(w * F.col(value).cast("bigint")).alias("total"),
    )
    out = out.withColumn("total", F.when(F.col("_n") > 0, F.col("total")))
    absent = F.raise_error(F.lit("the changelog retracts rows that it never added"))
    out = out.withColumn("rows", F.when(F.col("rows") < 0, absent).otherwise(F.col("rows")))
    return out.filter(F.col("rows") > 0).drop("_n")


def replay_bag(
    changes: DataFrame,
    row: list[str],
    order: list[str],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per change, the count of its row in the bag before and after applying it.

    Adds ``count_before``, ``count_after`` and ``effective`` (the change in
    count: +1, -1 or 0 for a retraction of an absent row).  Rows match on all
    ``row`` columns exactly; NULLs match each other.
    """
    keyed = changes.withColumn("_row", F.struct(*[F.col(c) for c in row]))
    counted = clamped_counts(keyed, ["_row"], order, "weight", block_size)
    return counted.drop("_row").withColumn("effective", F.col("count_after") - F.col("count_before"))


def final_bag(replayed: DataFrame, row: list[str], order: list[str]) -> DataFrame:
    """The bag left at the end: one row per distinct row still present, with ``copies``."""
    pos = F.struct(*[F.col(c) for c in order])
    last = replayed.groupBy(*row).agg(F.max_by("count_after", pos).alias("copies"))
    return last.filter(F.col("copies") > 0)


def group_changes(
    replayed: DataFrame,
    group: str,
    value: str,
    order: list[str],
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Per effective change, the group's row count and total before and after it.

    Adds ``rows_before``, ``rows_after``, ``total_before``, ``total_after``
    (64-bit).  Changes that did not alter the bag are dropped.
    """
    eff = replayed.filter(F.col("effective") != 0)
    eff = eff.withColumn("_dv", F.col("effective").cast("bigint") * F.col(value).cast("bigint"))
    scanned = exclusive_sums(
        eff, [group], order, {"rows": F.col("effective").cast("bigint"), "total": F.col("_dv")}, block_size
    )
    return (
        scanned.withColumn("rows_after", F.col("rows_before") + F.col("effective"))
        .withColumn("total_after", F.col("total_before") + F.col("_dv"))
        .drop("_dv")
    )


def retract_stream(group_changed: DataFrame, group: str, keep: list[str]) -> DataFrame:
    """Add/retract pairs for each change of a group's total.

    A group that appears emits ``(true, new)``; one that empties emits
    ``(false, old)``; otherwise a changed total emits ``(false, old)`` then
    ``(true, new)``, and an unchanged total emits nothing.  ``sub`` orders
    the pair (0 retraction, 1 addition); ``keep`` names the position columns
    carried to the output.
    """
    rb, ra = F.col("rows_before"), F.col("rows_after")
    tb, ta = F.col("total_before"), F.col("total_after")
    retract = F.struct(F.lit(0).alias("sub"), F.lit(False).alias("is_add"), tb.alias("total"))
    add = F.struct(F.lit(1).alias("sub"), F.lit(True).alias("is_add"), ta.alias("total"))
    pairs = (
        F.when(rb == 0, F.array(add))
        .when(ra == 0, F.array(retract))
        .when(~tb.eqNullSafe(ta), F.array(retract, add))
        .otherwise(F.array().cast("array<struct<sub:int,is_add:boolean,total:bigint>>"))
    )
    return group_changed.select(*keep, group, F.inline(pairs))
