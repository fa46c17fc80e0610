"""Keyed replicas and version histories built from change frames.

A replica keeps, per primary key, the change with the greatest log position
``(file, pos, row, sub)``; if that change is a retraction (``-U`` or ``-D``)
the key is absent.  Keeping the retraction itself (a tombstone with its
position) is what stops an older, redelivered event from bringing a deleted
row back, and it is why ``-U`` rows must not be discarded before the merge:
an update that changes the key retracts the old key.

Everything here is one aggregation by key.  ``max_by`` is combined map-side,
so a key that takes a large share of all changes does not gather its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cdc import ADD_KINDS, LOG_ORDER
from tidemark.operators.ordered import neighbor_in_group


def position() -> Column:
    """The log position struct; structs compare field by field."""
    return F.struct(*[F.col(c) for c in LOG_ORDER])


def latest_per_key(changes: DataFrame, key: str) -> DataFrame:
    """Per key, the change with the greatest log position, tombstones included.

    Output keeps every column of ``changes``.
    """
    others = [c for c in changes.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    latest = changes.groupBy(key).agg(F.max_by(packed, position()).alias("_w"))
    return latest.select(key, *[F.col("_w")[c].alias(c) for c in others])


def live_rows(latest: DataFrame) -> DataFrame:
    """Keys whose winning change is an addition."""
    return latest.filter(F.col("kind").isin(*ADD_KINDS))


def replica(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The current table: one row per live key, with ``columns`` of its image."""
    return live_rows(latest_per_key(changes, key)).select(*columns)


def version_history(changes: DataFrame, key: str, image: list[str]) -> DataFrame:
    """Each added image of a key with the position where it stopped being current.

    Every ``+I``/``+U`` change opens a version; the key's next change in log
    order (its next ``-U`` or ``-D``) closes it.  The next change is found
    within ranges of the log first, so a key with a huge share of changes is
    spread over many tasks.
    """
    with_next = neighbor_in_group(
        changes, [key], LOG_ORDER, F.struct("file", "pos", "row"), "_next", previous=False
    )
    return with_next.filter(F.col("kind").isin(*ADD_KINDS)).select(
        key,
        *image,
        F.col("file").alias("from_file"),
        F.col("pos").alias("from_pos"),
        F.col("row").alias("from_row"),
        F.col("_next")["file"].alias("to_file"),
        F.col("_next")["pos"].alias("to_pos"),
        F.col("_next")["row"].alias("to_row"),
    )
