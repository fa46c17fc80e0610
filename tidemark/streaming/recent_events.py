"""Passing a change stream on without events that the bus delivers again.

A connector that restarts sends its last events again under new offsets.  The
job passes on the first delivery of every event and remembers it for a limited
time of the bus, so its state holds minutes of events however long the stream
runs.  Copies that come later than that may be passed on again.

Spark's own ``dropDuplicatesWithinWatermark`` keeps whichever copy of a batch a
task sees first, and drops events that are late to the bus even if they are
new.  Here the copy with the earliest bus time is kept, and nothing new is lost.

A batch writes the events it passes on and those to remember into folders of its
own, and a commit row last; a batch that runs again overwrites them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import EVENT_IDENTITY, parse_envelopes, row_key, valid_events
from tidemark.sources.bus import stored_records
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.runner import run_available

PLACE = ["topic", "partition", "offset"]
RECORD = ["topic", "partition", "offset", "timestamp", "key", "value"]


class RecentEvents:
    """Passes on the first delivery of each change event in micro-batches of bus records.

    ``memory_s`` is how long after it a copy is recognised.  Batches may overlap
    in bus time by ``disorder_s``: events are remembered for that much longer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        enveloped_dbs: list[str],
        table_keys: dict[str, str],
        memory_s: int = 600,
        disorder_s: int = 600,
    ):
        self.spark = spark
        self.folder = folder
        self.enveloped_dbs = enveloped_dbs
        self.table_keys = table_keys
        self.memory = F.expr(f"INTERVAL {memory_s} SECONDS")
        self.kept = F.expr(f"INTERVAL {memory_s + disorder_s} SECONDS")
        self.log = CommitLog(spark, folder)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of bus records (columns as stored on the bus)."""
        done, payload = self.log.resume_point(batch_id)
        if done:
            return
        passed, recent = (os.path.join(self.folder, kind, f"batch_id={batch_id}") for kind in ("passed", "recent"))
        first = self._first_deliveries(records)
        known = self.spark.read.parquet(payload["recent"]) if payload else None
        if known is not None:
            seen = known.alias("k")
            same = [F.col(f"f.{c}").eqNullSafe(F.col(f"k.{c}")) for c in EVENT_IDENTITY]
            soon = F.col("f.timestamp") <= F.col("k.first_time") + self.memory
            first = first.alias("f").join(seen, [*same, soon], "left_anti")
        whole = stored_records(records, first.drop("timestamp"), PLACE)
        whole.select(*EVENT_IDENTITY, *RECORD).write.mode("overwrite").parquet(passed)
        remembered = self.spark.read.schema(first.schema).parquet(passed).select(
            *EVENT_IDENTITY, F.col("timestamp").alias("first_time")
        )
        if known is not None:
            remembered = remembered.unionByName(known)
        newest = remembered.agg(F.max("first_time").alias("newest"))
        remembered.crossJoin(F.broadcast(newest)).where(F.col("first_time") >= F.col("newest") - self.kept).drop(
            "newest"
        ).write.mode("overwrite").parquet(recent)
        self.log.commit(batch_id, {"recent": recent})

    def _first_deliveries(self, records: DataFrame) -> DataFrame:
        """Bus time and place of the earliest record of each event in ``records``."""
        events = valid_events(parse_envelopes(records, self.enveloped_dbs)).withColumn("key_value", row_key(self.table_keys))
        earliest = F.min(F.struct("timestamp", *PLACE))
        return events.groupBy(*EVENT_IDENTITY).agg(earliest.alias("first")).select(*EVENT_IDENTITY, "first.*")

    def run(self, records: DataFrame) -> None:
        """Apply every record available now from the streaming frame ``records``."""
        checkpoint = os.path.join(self.folder, "checkpoint")
        run_available(records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint))

    def passed(self) -> DataFrame:
        """All records passed on so far."""
        return self.spark.read.parquet(os.path.join(self.folder, "passed")).select(*RECORD)
