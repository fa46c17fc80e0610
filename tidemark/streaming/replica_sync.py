"""Streaming replication of a captured table into stored, bucketed state.

Each micro-batch of bus records is decoded (undecodable records go to a
quarantine folder named for the batch), reduced to the last change per key,
and merged into the stored replica:

* the state holds, per key, the winning change *including tombstones* with
  their log position, so an event delivered again later, or older than the
  key's last applied change, can never bring back or alter a row;
* each batch writes only its own winning changes, as one run of a leveled state
  (see :mod:`tidemark.streaming.levels`), and readers take the last change per
  key over all runs, which gives the same rows in whatever order changes arrive;
* a commit row written last records the runs that make up the state, plus
  the next offset to read per topic partition; a batch already committed is
  skipped when the stream replays it.

Optionally the job maintains a grouped aggregate of the live rows
incrementally: the live rows a batch replaces are subtracted, the new ones
added, and only the buckets of touched groups are rewritten.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import CapturedTable, change_frame, parse_envelopes, parse_values, valid_events
from tidemark.operators.replica import latest_per_key, live_rows
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.levels import LeveledRuns
from tidemark.streaming.runner import run_available


@dataclass(frozen=True)
class GroupedSums:
    """An aggregate of live rows: per ``group``, the row count and sums of expressions."""

    group: str
    sums: dict[str, Column]


class BucketedVersions:
    """A table stored as hash buckets, each bucket's current folder named in a manifest."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int, may_empty: bool = False):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.buckets = buckets
        # Whether a rewrite can leave a touched bucket without rows; a store
        # that keeps tombstones never empties a bucket it writes to.
        self.may_empty = may_empty

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, manifest: dict, schema, buckets: list[int] | None = None) -> DataFrame:
        wanted = manifest if buckets is None else {str(b): manifest[str(b)] for b in buckets if str(b) in manifest}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*wanted.values())

    def write(self, rows: DataFrame, manifest: dict, buckets: list[int], tag: str) -> dict:
        """Write the full new contents of ``buckets`` and return the new manifest."""
        version = os.path.join(self.folder, tag)
        # One task per bucket writes it, so a bucket is one file, not one per task.
        bucketed = rows.withColumn("_bucket", self.bucket_of(F.col(self.key)))
        bucketed.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(version)
        present = self._written_buckets(version) if self.may_empty else set(buckets)
        out = dict(manifest)
        for b in buckets:
            if b in present:
                out[str(b)] = os.path.join(version, f"_bucket={b}")
            else:
                # Every row of the bucket is gone: it has no folder any more.
                out.pop(str(b), None)
        return out

    def _written_buckets(self, version: str) -> set[int]:
        """Bucket numbers that have a folder in ``version`` (at most ``buckets`` values)."""
        try:
            found = self.spark.read.parquet(version).select("_bucket").distinct().collect()
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
                return set()
            raise
        return {int(r["_bucket"]) for r in found}


#: What a job's commit holds before its first batch.
NOTHING_APPLIED = {"state": [], "offsets": {}, "view": {}}


class ReplicaSync:
    """Keeps a replica of ``spec``'s table current from micro-batches of bus records."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CapturedTable,
        enveloped_dbs: list[str],
        buckets: int = 64,
        view: GroupedSums | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self.enveloped_dbs = enveloped_dbs
        self.view = view
        self.log = CommitLog(spark, folder)
        self.checkpoint = os.path.join(folder, "checkpoint")
        self.columns = [name for name, _ in spec.output_columns()]
        if view is not None:
            self.view_store = BucketedVersions(spark, os.path.join(folder, "view"), view.group, buckets, may_empty=True)
        self._store = None

    def _payload(self) -> dict:
        latest = self.log.latest()
        if latest is None:
            return dict(NOTHING_APPLIED)
        return latest[1]

    def _empty_changes(self) -> DataFrame:
        empty = self.spark.createDataFrame([], "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")
        return change_frame(valid_events(parse_envelopes(empty, self.enveloped_dbs)), self.spec)

    def _winners(self) -> LeveledRuns:
        """The stored winning changes of all batches."""
        if self._store is None:
            schema = self._empty_changes().schema
            latest = lambda changes: latest_per_key(changes, self.spec.key)
            self._store = LeveledRuns(self.spark, os.path.join(self.folder, "state"), schema, latest)
        return self._store

    # -- one micro-batch ---------------------------------------------------

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of bus records (columns as stored on the bus)."""
        done, payload = self.log.resume_point(batch_id)
        if done:
            return
        payload = payload or NOTHING_APPLIED
        env = self._decoded(records).persist()
        try:
            self._apply(env, batch_id, payload)
        finally:
            env.unpersist()

    def _decoded(self, records: DataFrame) -> DataFrame:
        """What the job needs of each record of the table's topic, tombstones included.

        The text of a record repeats the table's schema and is many times larger
        than its event, so only undecodable records keep it.
        """
        env = parse_values(records.filter(F.col("topic") == self.spec.topic), self.enveloped_dbs)
        undecodable = F.when(F.col("reason").isNotNull(), F.col("value"))
        return env.select(
            "topic", "partition", "offset", "file", "pos", "row", "source_ts_ms", "op", "before", "after", "reason",
            undecodable.alias("value"),
        )

    def _apply(self, env: DataFrame, batch_id: int, payload: dict) -> None:
        tag = f"batch_id={batch_id}"
        env.filter(F.col("value").isNotNull()).select("topic", "partition", "offset", "value", "reason").write.mode(
            "overwrite"
        ).parquet(os.path.join(self.folder, "quarantine", tag))

        key = self.spec.key
        batch_latest = latest_per_key(change_frame(valid_events(env), self.spec), key).persist()
        try:
            applied = self._winners().changes(payload["state"])
            state = self._winners().append(batch_latest, payload["state"], tag)
            view_manifest = payload.get("view", {})
            if self.view is not None and not batch_latest.isEmpty():
                view_manifest = self._update_view(applied, batch_latest, view_manifest, tag)
            offsets = dict(payload["offsets"])
            for r in env.groupBy("partition").agg(F.max("offset").alias("m")).collect():
                part = str(r["partition"])
                offsets[part] = max(int(r["m"]) + 1, offsets.get(part, 0))
            self.log.commit(batch_id, {"state": state, "offsets": offsets, "view": view_manifest})
        finally:
            batch_latest.unpersist()

    def _update_view(self, applied: DataFrame, batch: DataFrame, manifest: dict, tag: str) -> dict:
        view = self.view
        key = self.spec.key
        old = latest_per_key(applied.join(batch.select(key), key, "left_semi"), key)
        before = live_rows(old).withColumn("_w", F.lit(-1))
        after = live_rows(latest_per_key(old.unionByName(batch), key)).withColumn("_w", F.lit(1))
        names = list(view.sums)
        delta = before.unionByName(after).groupBy(view.group).agg(
            F.sum("_w").cast("bigint").alias("_n"),
            *[F.sum(F.col("_w").cast("bigint") * expr.cast("bigint")).alias(n) for n, expr in view.sums.items()],
        ).persist()
        store = self.view_store
        touched = sorted(r["b"] for r in delta.select(store.bucket_of(F.col(view.group)).alias("b")).distinct().collect())
        schema = delta.schema
        current = store.read(manifest, schema, touched)
        combined = current.unionByName(delta).groupBy(view.group).agg(
            F.sum("_n").alias("_n"), *[F.sum(n).alias(n) for n in names]
        ).filter(F.col("_n") != 0)
        out = store.write(combined, manifest, touched, tag)
        delta.unpersist()
        return out

    # -- running -------------------------------------------------------------

    def run(self, records: DataFrame) -> None:
        """Apply every record available now from the streaming frame ``records``."""
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        run_available(writer)

    def saved_offsets(self) -> dict[int, int]:
        """The next offset to read per partition of the table's topic."""
        return {int(p): o for p, o in self._payload()["offsets"].items()}

    def state(self) -> DataFrame:
        """The stored winning change per key, tombstones included."""
        return self._winners().read(self._payload()["state"])

    def replica(self) -> DataFrame:
        """The current table: live rows only."""
        return live_rows(self.state()).select(*self.columns)

    def aggregate(self) -> DataFrame:
        """The maintained aggregate over live rows: ``group``, ``rows`` and the sums."""
        if self.view is None:
            raise ValueError("no aggregate is maintained")
        manifest = self._payload().get("view", {})
        names = list(self.view.sums)
        schema = f"{self.view.group} bigint, _n bigint, " + ", ".join(f"{n} bigint" for n in names)
        rows = self.view_store.read(manifest, schema)
        return rows.filter(F.col("_n") > 0).select(self.view.group, F.col("_n").alias("rows"), *names)
