"""A commit log for micro-batch jobs that keep their own state.

``foreachBatch`` may run a batch again after a failure, and a job that merges
into stored state must not apply it twice.  Each job therefore writes, after
all of a batch's output and state, one commit row ``(batch_id, payload)``.
A batch whose id is not above the newest commit is skipped; the newest
commit names the state version to build on.

Rows go to two places: the full history, partitioned by batch id, and two
alternating slots (``batch_id % 2``) replaced with a dynamic partition
overwrite.  Finding the newest commit reads only the two slots, so it stays
cheap however many batches a stream has run; if a crash interrupts the
replacement of one slot, the other still holds the commit before it and the
batch is simply run again.

All reads and writes go through Spark, so the log lives on whatever shared
storage the job's folder is on.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


ROW = "payload string, batch_id bigint"


class CommitLog:
    """Commit rows of one job under ``<folder>/commits``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = os.path.join(folder, "commits")
        self.slots = os.path.join(folder, "commit-slots")

    def _read(self, path: str):
        try:
            return self.spark.read.schema(ROW).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def resume_point(self, batch_id: int) -> tuple[bool, dict | None]:
        """``(already_committed, newest_payload)`` for a batch about to run.

        Batches commit in order, so a batch is committed exactly when the
        newest commit has an id at least as large; one read answers both.
        """
        latest = self.latest()
        if latest is None:
            return False, None
        newest_id, payload = latest
        return newest_id >= batch_id, payload

    def latest(self) -> tuple[int, dict] | None:
        """The newest ``(batch_id, payload)``, or None before the first commit."""
        for path in (self.slots, self.path):
            rows = self._read(path)
            top = rows.orderBy(F.col("batch_id").desc()).limit(1).collect() if rows is not None else []
            if top:
                return int(top[0]["batch_id"]), json.loads(top[0]["payload"])
        return None

    def commit(self, batch_id: int, payload: dict) -> None:
        row = self.spark.range(0, 1, 1, 1).select(
            F.lit(json.dumps(payload)).alias("payload"), F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        )
        row.write.mode("append").partitionBy("batch_id").parquet(self.path)
        (
            row.withColumn("slot", F.lit(int(batch_id) % 2))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(self.slots)
        )
