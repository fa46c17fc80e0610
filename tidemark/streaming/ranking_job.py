"""Per-city totals and the top-N cities per state, kept current batch by batch.

Each batch of insert-only population rows (one update year at a time) is
merged into stored per-city totals, and the job emits

* the changes of the totals: ``+I`` for a new city, ``-U``/``+U`` with the
  old and new ``(latest_year, population)`` for a changed one;
* the changes of the ranking: ``-D`` for ranking rows that leave the top N
  of their state and ``+I`` for rows that enter it.

Totals can fall, so a leader can drop out and a city below the top N can
enter: every city stays in the stored state as a candidate, and a batch
re-ranks only the states it touches, from all of their cities.  Both the
totals and the ranking are stored in hash buckets of the state name; a batch
rewrites only the buckets it touches, writes its output to folders named for
the batch, and commits last, so a replayed batch is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_n_per_group
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.replica_sync import BucketedVersions

CITY_STATE = "city string, state string, latest_year int, population bigint, diffs bigint"
RANKING = "state string, city string, latest_year int, population bigint"


class RankingJob:
    """Maintains city totals and the top ``n`` cities per state over yearly batches."""

    def __init__(self, spark: SparkSession, folder: str, rank_order: list, n: int = 2, buckets: int = 16):
        self.spark = spark
        self.folder = folder
        self.rank_order = rank_order
        self.n = n
        self.log = CommitLog(spark, folder)
        self.cities = BucketedVersions(spark, os.path.join(folder, "cities"), "state", buckets)
        self.ranking = BucketedVersions(spark, os.path.join(folder, "ranking"), "state", buckets, may_empty=True)

    def _path(self, kind: str, tag: str) -> str:
        return os.path.join(self.folder, kind, tag)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one batch of ``city, state, update_year, population_diff`` rows."""
        done, payload = self.log.resume_point(batch_id)
        if done:
            return
        payload = payload or {"cities": {}, "ranking": {}}
        tag = f"batch_id={batch_id}"
        delta = rows.groupBy("city", "state").agg(
            F.max("update_year").alias("latest_year"),
            F.sum(F.col("population_diff").cast("bigint")).alias("population"),
            F.count("population_diff").alias("diffs"),
        ).persist()
        try:
            touched = sorted(
                r["b"] for r in delta.select(self.cities.bucket_of(F.col("state")).alias("b")).distinct().collect()
            )
            old = self.cities.read(payload["cities"], CITY_STATE, touched)
            merged = (
                old.unionByName(delta)
                .groupBy("city", "state")
                .agg(
                    F.max("latest_year").alias("latest_year"),
                    F.sum("population").alias("population"),
                    F.sum("diffs").alias("diffs"),
                )
                .withColumn("population", F.when(F.col("diffs") > 0, F.col("population")))
            ).persist()
            self._emit_city_changes(old, merged, delta, tag)
            self._emit_ranking_changes(merged, delta, payload, touched, tag)
            cities = self.cities.write(merged, payload["cities"], touched, tag)
            ranking = self.ranking.write(
                self.spark.read.schema(RANKING).parquet(self._path("ranking_now", tag)), payload["ranking"], touched, tag
            )
            merged.unpersist()
            self.log.commit(batch_id, {"cities": cities, "ranking": ranking})
        finally:
            delta.unpersist()

    def _emit_city_changes(self, old: DataFrame, merged: DataFrame, delta: DataFrame, tag: str) -> None:
        keys = delta.select("city", "state")
        before = old.join(keys, ["city", "state"], "left_semi").select(
            "city", "state", F.col("latest_year").alias("old_year"), F.col("population").alias("old_pop"), F.lit(True).alias("_had")
        )
        after = merged.join(keys, ["city", "state"], "left_semi")
        both = after.join(before, ["city", "state"], "left")
        old_row = F.struct(F.lit("-U").alias("kind"), F.col("old_year").alias("latest_year"), F.col("old_pop").alias("population"))
        new_row = F.struct(F.lit("+U").alias("kind"), "latest_year", "population")
        ins_row = F.struct(F.lit("+I").alias("kind"), "latest_year", "population")
        changed = ~(F.col("old_year").eqNullSafe(F.col("latest_year")) & F.col("old_pop").eqNullSafe(F.col("population")))
        rows = (
            F.when(F.col("_had").isNull(), F.array(ins_row))
            .when(changed, F.array(old_row, new_row))
            .otherwise(F.array().cast("array<struct<kind:string,latest_year:int,population:bigint>>"))
        )
        both.select("city", "state", F.inline(rows)).select(
            "kind", "city", "state", "latest_year", "population"
        ).write.mode("overwrite").parquet(self._path("city_changes", tag))

    def _emit_ranking_changes(self, merged: DataFrame, delta: DataFrame, payload: dict, touched: list[int], tag: str) -> None:
        states = delta.select("state").distinct()
        candidates = merged.join(states, "state", "left_semi")
        now = top_n_per_group(candidates, ["state"], self.rank_order, self.n).select(
            "state", "city", "latest_year", "population"
        )
        # The new ranking of every state in the touched buckets: re-ranked
        # states replace their old rows, the others keep theirs.
        old_all = self.ranking.read(payload["ranking"], RANKING, touched)
        kept = old_all.join(states, "state", "left_anti")
        now.unionByName(kept).write.mode("overwrite").parquet(self._path("ranking_now", tag))
        old = old_all.join(states, "state", "left_semi")
        keys = ["state", "city", "latest_year", "population"]
        signed = old.withColumn("_w", F.lit(-1)).unionByName(now.withColumn("_w", F.lit(1)))
        net = signed.groupBy(*keys).agg(F.sum("_w").alias("_net")).filter(F.col("_net") != 0)
        net.select(
            F.when(F.col("_net") > 0, F.lit("+I")).otherwise(F.lit("-D")).alias("kind"), *keys
        ).write.mode("overwrite").parquet(self._path("ranking_changes", tag))

    def _all(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, kind)).withColumnRenamed("batch_id", "batch")

    def city_changes(self) -> DataFrame:
        return self._all("city_changes")

    def ranking_changes(self) -> DataFrame:
        return self._all("ranking_changes")

    def current_ranking(self) -> DataFrame:
        latest = self.log.latest()
        return self.ranking.read(latest[1]["ranking"] if latest else {}, RANKING)
