"""Totals of a score changelog kept current day by day, with late records put in their place.

Removing a copy that is not there does nothing, so a total depends on the order
of changes, and a day may bring changes that belong before those of earlier
days.  The job therefore stores no bag of rows but what each block of positions
does to a row: the sum of its weights and the lowest running sum on the way.
These summaries combine in position order whenever they arrive.  A day takes up
the summaries of only the rows that it touches, and adds its own.

Summaries and newest totals are kept in leveled runs, so that what a day reads
grows with the rows there are, not with the days before it.  Each day writes
folders of its own, which a rerun overwrites; the commit written last names the
runs that count.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.levels import LeveledRuns

BLOCKS = "name string, score int, conn_id bigint, block bigint, batch_day date, change bigint, lowest bigint"
TOTALS = "batch_day date, name string, rows bigint, total bigint, changed boolean"


def joined_blocks(blocks: DataFrame) -> DataFrame:
    """One summary for each block of a row, from those of several days."""
    parts = F.array_sort(F.collect_list(F.struct("batch_day", "change", "lowest")))
    none = F.struct(F.lit(0).cast("bigint").alias("change"), F.lit(None).cast("bigint").alias("lowest"))
    after = lambda done, part: F.struct(
        (done["change"] + part["change"]).alias("change"),
        F.least(done["lowest"], done["change"] + part["lowest"]).alias("lowest"),
    )
    return (
        blocks.groupBy("name", "score", "conn_id", "block")
        .agg(F.max("batch_day").alias("batch_day"), F.aggregate(parts, none, after).alias("sum"))
        .select("name", "score", "conn_id", "block", "batch_day", "sum.change", "sum.lowest")
    )


def newest_totals(totals: DataFrame) -> DataFrame:
    """The last total of each name."""
    last = F.max_by(F.struct("batch_day", "rows", "total", "changed"), "batch_day")
    return totals.groupBy("name").agg(last.alias("last")).select("last.batch_day", "name", "last.rows", "last.total", "last.changed")


def copies_left(change: Column, lowest: Column) -> Column:
    """Copies of a row after all its blocks: the sum of changes, never having gone below zero."""
    return F.coalesce(F.sum(change), F.lit(0)) - F.least(F.lit(0), F.coalesce(F.min(lowest), F.lit(0)))


class DailyTotals:
    """Per name, the number of rows left and the sum of their scores, after each day."""

    def __init__(self, spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK):
        self.spark = spark
        self.folder = folder
        self.block_size = block_size
        self.log = CommitLog(spark, folder)
        self.blocks = LeveledRuns(spark, os.path.join(folder, "blocks"), BLOCKS, joined_blocks)
        self.newest = LeveledRuns(spark, os.path.join(folder, "newest"), TOTALS, newest_totals)

    def _path(self, kind: str, day: str) -> str:
        return os.path.join(self.folder, kind, f"day={day}")

    def _read(self, kind: str, days: list[str], schema: str) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(kind, d) for d in days])

    def process(self, changes: DataFrame, day: date) -> None:
        """Apply a day's changes: conn_id, rec_no, weight, name, score.

        Days come in ascending order; one that was applied before is skipped.
        Of one connection, a later day never brings an earlier record.
        """
        done, payload = self.log.resume_point(day.toordinal())
        if done:
            return
        payload = payload or {"days": [], "blocks": [], "newest": []}
        tag = day.isoformat()
        new = self._summaries(changes, day).persist()
        try:
            self._totals(new, payload, day).write.mode("overwrite").parquet(self._path("totals", tag))
            blocks = self.blocks.append(new, payload["blocks"], f"day={tag}")
        finally:
            new.unpersist()
        newest = self.newest.append(self._read("totals", [tag], TOTALS), payload["newest"], f"day={tag}")
        self.log.commit(day.toordinal(), {"days": [*payload["days"], tag], "blocks": blocks, "newest": newest})

    def _summaries(self, changes: DataFrame, day: date) -> DataFrame:
        key = ["name", "score", "conn_id", "block"]
        upto = Window.partitionBy(*key).orderBy("rec_no").rowsBetween(Window.unboundedPreceding, 0)
        blocked = changes.withColumn("block", F.floor(F.col("rec_no") / self.block_size))
        return (
            blocked.withColumn("_sum", F.sum("weight").over(upto))
            .groupBy(*key)
            .agg(F.sum("weight").cast("bigint").alias("change"), F.min("_sum").cast("bigint").alias("lowest"))
            .select("name", "score", "conn_id", "block", F.lit(day).alias("batch_day"), "change", "lowest")
        )

    def _totals(self, new: DataFrame, payload: dict, day: date) -> DataFrame:
        row = ["name", "score"]
        earlier = self.blocks.changes(payload["blocks"]).join(new.select(*row).distinct(), row, "left_semi")
        before = Window.partitionBy(*row).orderBy("conn_id", "block", "batch_day").rowsBetween(
            Window.unboundedPreceding, -1
        )
        old = F.when(F.col("batch_day") < F.lit(day), F.col("change"))
        copies = (
            earlier.unionByName(new)
            .withColumn("old", old)
            .withColumn("low", F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("lowest"))
            .withColumn("old_low", F.coalesce(F.sum("old").over(before), F.lit(0)) + F.col("lowest"))
            .groupBy(*row)
            .agg(
                (
                    copies_left(F.col("change"), F.col("low"))
                    - copies_left(F.col("old"), F.when(F.col("old").isNotNull(), F.col("old_low")))
                ).alias("added")
            )
        )
        moved = copies.groupBy("name").agg(
            F.sum("added").alias("more_rows"), F.sum(F.col("added") * F.col("score")).alias("more")
        )
        known = self.newest.read(payload["newest"]).select("name", F.struct("rows", "total").alias("was"))
        was_rows, was_total = (F.coalesce(F.col(f"was.{c}"), F.lit(0)) for c in ("rows", "total"))
        rows, total = was_rows + F.col("more_rows"), was_total + F.col("more")
        changed = ((was_rows > 0) != (rows > 0)) | (was_total != total)
        return moved.join(known, "name", "left").select(
            F.lit(day).alias("batch_day"), "name", rows.alias("rows"), total.alias("total"), changed.alias("changed")
        )

    def changed_totals(self) -> DataFrame:
        """Per day, the names whose total appeared, changed or vanished (null): batch_day, name, total."""
        latest = self.log.latest()
        totals = self._read("totals", latest[1]["days"] if latest else [], TOTALS)
        return totals.where("changed").select("batch_day", "name", F.when(F.col("rows") > 0, F.col("total")).alias("total"))
