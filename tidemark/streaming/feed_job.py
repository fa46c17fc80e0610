"""A restartable stream over landed socket chunks: framing and changelog replay.

Chunk files arrive over time; a connection's bytes may continue in a later
file, so a record can span micro-batches.  The job carries, per open
connection, the numbers of the next chunk and record and the open piece after
the last delimiter, and prepends that piece to the connection's chunks in the
next batch.

Files may land in any order.  A chunk waits in the job's state until all chunks
before it have landed, and one that was applied before is dropped, so records
come out the same in whatever order and however often chunks arrive.

A replay applies connections one after the other, as on a socket: when a later
connection has sent bytes, earlier ones are closed and their last unterminated
piece becomes a record.  A later connection waits while an earlier one lacks a
chunk.

When replay is on, accepted records are decoded and applied to the bag of
(name, score) rows with the rule "a retraction removes one equal copy if
present".  The bag is carried as net changes ``(name, score, copies)``, of which
a batch stores those it makes: for every name it touches, the copies present so
far enter the replay as seed rows placed before all positions, so counts, orphan
retractions and the add/retract trace of each name's total continue exactly
across batches.

Every output goes to a folder named for the batch and is overwritten on
replay; a commit row written last records the state folders, and committed
batches are skipped.  :meth:`FeedJob.flush` closes the open pieces when the
input is complete (a last record without a delimiter counts if not empty).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changelog import (
    decode_records,
    group_changes,
    parse_records,
    reject_records,
    replay_bag,
    retract_stream,
)
from tidemark.operators.framing import as_records, frame_pieces
from tidemark.operators.ordered import exclusive_sums, sequence_positions
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.levels import LeveledRuns
from tidemark.streaming.runner import run_available

# Position of the seed rows that carry the stored bag into a batch: before
# every real (conn_id, rec_no).
SEED_CONN = -(2**63)
ORDER = ["conn_id", "rec_no"]
POS = ["pos"]
# Commit id of the end-of-input flush: above any micro-batch id, so it is the
# newest commit and later batches see that the feed was closed.
FLUSH_ID = 2**62
CONN_STATE = "conn_id bigint, next_chunk bigint, next_rec bigint, tail binary"
WAITING = "conn_id bigint, chunk_no int, payload binary"
BAG_STATE = "name string, score int, copies bigint"
#: What a job's commit holds before its first batch.
NOTHING_READ = {"conns": None, "waiting": None, "bag": [], "flushed": False, "newest": None}


def net_copies(changes: DataFrame) -> DataFrame:
    """The copies of each row that its changes add up to, without rows that they leave as they were."""
    return changes.groupBy("name", "score").agg(F.sum("copies").cast("bigint").alias("copies")).where("copies != 0")


class FeedJob:
    """Frames chunk micro-batches and, optionally, replays the score changelog."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: list[tuple[str, str]],
        separator: str = "|",
        replay: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.fields = fields
        self.separator = separator
        self.replay = replay
        self.log = CommitLog(spark, folder)
        self.bags = LeveledRuns(spark, os.path.join(folder, "bag"), BAG_STATE, net_copies)
        self.checkpoint = os.path.join(folder, "checkpoint")

    def _path(self, kind: str, tag: str) -> str:
        return os.path.join(self.folder, kind, tag)

    def _read(self, path: str | None, schema: str) -> DataFrame:
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _payload(self) -> dict:
        latest = self.log.latest()
        return latest[1] if latest else dict(NOTHING_READ)

    # -- one micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done, payload = self.log.resume_point(batch_id)
        payload = payload or NOTHING_READ
        if payload["flushed"]:
            raise RuntimeError("the feed was flushed as complete; new chunks cannot be applied")
        if not done:
            self.log.commit(batch_id, self._apply(batch, payload, f"batch_id={batch_id}"))

    def _apply(self, batch: DataFrame, payload: dict, tag: str, complete: bool = False) -> dict:
        """Frame and replay what a batch makes ready, and return the new state.

        ``complete`` says that nothing more will land, so that no chunk waits.
        """
        conns = self._read(payload["conns"], CONN_STATE)
        landed = self._read(payload["waiting"], WAITING).unionByName(batch.select("conn_id", "chunk_no", "payload"))
        placed = self._placed(landed, conns).persist()
        try:
            ready, newest = F.lit(True) if complete else F.col("in_turn"), payload["newest"]
            if self.replay:
                first, last, gap = placed.select(
                    F.min("conn_id"), F.max("conn_id"), F.min(F.when(~ready, F.col("conn_id")))
                ).first()
                if gap is not None:
                    ready, last = ready & (F.col("conn_id") <= gap), gap
                if None not in (first, newest) and first < newest:
                    raise ValueError(f"connection {first} continues after connection {newest} was applied")
                newest = max((v for v in (last, newest) if v is not None), default=None)
            waiting = self._path("waiting", tag)
            placed.where(~ready).select("conn_id", "chunk_no", "payload").write.mode("overwrite").parquet(waiting)
            state = self._frame(placed.where(ready).select("conn_id", "chunk_no", "payload"), conns, newest, tag)
        finally:
            placed.unpersist()
        bag = payload["bag"]
        if self.replay:
            bag = self._replay(self.spark.read.parquet(self._path("records", tag)), bag, tag)
        return {"conns": state, "waiting": waiting, "bag": bag, "flushed": False, "newest": newest}

    def _placed(self, chunks: DataFrame, conns: DataFrame) -> DataFrame:
        """Chunks not applied yet, once each, and whether it is their turn: all chunks before them are there."""
        start = F.coalesce("next_chunk", F.lit(0))
        fresh = (
            chunks.join(conns.select("conn_id", "next_chunk"), "conn_id", "left")
            .where(F.col("chunk_no") >= start)
            .dropDuplicates(["conn_id", "chunk_no"])
        )
        counted = exclusive_sums(fresh, ["conn_id"], ["conn_id", "chunk_no"], {"chunks": F.lit(1)})
        return counted.withColumn("in_turn", F.col("chunk_no") == start + F.col("chunks_before"))

    def _frame(self, chunks: DataFrame, conns: DataFrame, newest: int | None, tag: str) -> str:
        """Write the records that ``chunks`` complete, and the connections' new state; returns its folder."""
        reached = chunks.groupBy("conn_id").agg((F.max("chunk_no") + 1).cast("bigint").alias("next_chunk"))
        seeds = conns.join(reached, "conn_id", "left_semi").select(
            "conn_id", F.lit(-1).alias("chunk_no"), F.col("tail").alias("payload")
        )
        pieces = (
            frame_pieces(chunks.unionByName(seeds))
            .join(conns.select("conn_id", "next_rec"), "conn_id", "left")
            .withColumn("rec_no", F.col("rec_no") + F.coalesce("next_rec", F.lit(0)))
            .drop("next_rec")
            .persist()
        )
        try:
            tails = pieces.where("NOT closed").select(
                "conn_id", F.col("rec_no").alias("next_rec"), F.col("record_bytes").alias("tail")
            )
            open_now = conns.join(reached, "conn_id", "left_anti").unionByName(tails.join(reached, "conn_id"))
            # In a replay, an earlier connection's last piece is a record (if
            # not empty).  Otherwise every connection stays open until the flush.
            limit = F.lit(newest if newest is not None else -(2**63)).cast("bigint")
            finished = open_now.filter((F.col("conn_id") < limit) & (F.octet_length("tail") > 0)).select(
                "conn_id", F.col("next_rec").alias("rec_no"), F.col("tail").alias("record_bytes"), F.lit(True).alias("closed")
            )
            closed = as_records(pieces.filter("closed").unionByName(finished))
            closed.select("conn_id", "rec_no", "record").write.mode("overwrite").parquet(self._path("records", tag))
            path = self._path("conns", tag)
            open_now.filter(F.col("conn_id") >= limit).write.mode("overwrite").parquet(path)
            return path
        finally:
            pieces.unpersist()

    def _replay(self, records: DataFrame, bag_runs: list, tag: str) -> list:
        parsed = parse_records(records, self.fields, self.separator).persist()
        reject_records(parsed).select("conn_id", "rec_no", "record", "reason").write.mode("overwrite").parquet(
            self._path("quarantine", tag)
        )
        changes = decode_records(parsed).select(
            *ORDER, "kind", F.col("weight").cast("bigint").alias("weight"), "name", "score"
        )
        names = changes.select("name").distinct()
        seeds = net_copies(self.bags.changes(bag_runs).join(names, "name", "left_semi")).select(
            F.lit(SEED_CONN).cast("bigint").alias("conn_id"),
            F.lit(0).cast("bigint").alias("rec_no"),
            F.lit("+I").alias("kind"),
            F.col("copies").alias("weight"),
            "name",
            "score",
        )
        # The replay reads its input several times.  Keeping it means that the
        # records are decoded and the stored bag is searched only once.
        changes = changes.unionByName(seeds).persist()
        # One sequence number over the batch's connections (seeds first) keeps
        # the blocks of the replay equal ranges of records.
        positioned = sequence_positions(changes, "conn_id", "rec_no")
        replayed = replay_bag(positioned, ["name", "score"], POS).persist()
        try:
            replayed.filter(F.col("conn_id") != SEED_CONN).filter(
                (F.col("weight") < 0) & (F.col("count_before") == 0)
            ).select(*ORDER, "kind", "name", "score").write.mode("overwrite").parquet(self._path("orphans", tag))
            trace = retract_stream(group_changes(replayed, "name", "score", POS), "name", ORDER)
            trace.filter(F.col("conn_id") != SEED_CONN).write.mode("overwrite").parquet(self._path("trace", tag))
            moved = replayed.filter(F.col("conn_id") != SEED_CONN).withColumn("copies", F.col("effective").cast("bigint"))
            return self.bags.append(net_copies(moved), bag_runs, tag)
        finally:
            replayed.unpersist()
            changes.unpersist()
            parsed.unpersist()

    # -- running -------------------------------------------------------------

    def run(self, chunks: DataFrame) -> None:
        """Process every chunk available now from the streaming frame ``chunks``."""
        writer = chunks.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        run_available(writer)

    def flush(self) -> None:
        """Close every connection: a non-empty open piece becomes its last record."""
        latest = self.log.latest()
        if latest is None or latest[1].get("flushed"):
            return
        payload = latest[1]
        if not self._read(payload["waiting"], WAITING).isEmpty():
            # Chunks before the waiting ones were lost: go on without them.
            payload = self._apply(self.spark.createDataFrame([], WAITING), payload, "batch_id=late", complete=True)
        tag = "batch_id=final"
        conns = self._read(payload["conns"], CONN_STATE)
        last = conns.filter(F.octet_length("tail") > 0).select(
            "conn_id", F.col("next_rec").alias("rec_no"), F.col("tail").cast("string").alias("record")
        )
        last.write.mode("overwrite").parquet(self._path("records", tag))
        bag = payload["bag"]
        if self.replay:
            bag = self._replay(self.spark.read.parquet(self._path("records", tag)), bag, tag)
        self.log.commit(FLUSH_ID, {**payload, "bag": bag, "flushed": True})

    def _all(self, kind: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, kind)).drop("batch_id")

    def records(self) -> DataFrame:
        return self._all("records")

    def trace(self) -> DataFrame:
        return self._all("trace")

    def orphans(self) -> DataFrame:
        return self._all("orphans")

    def rejects(self) -> DataFrame:
        return self._all("quarantine")

    def bag(self) -> DataFrame:
        """The current bag of rows with their copies."""
        return self.bags.read(self._payload()["bag"])
