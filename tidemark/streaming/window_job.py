"""A restartable event-time window job with exact lateness and a final flush.

Spark's own watermark advances once per micro-batch, so which rows it drops
depends on where batches are cut.  This job applies the arrival-order rule
of :mod:`tidemark.operators.windows` instead, so its output does not depend
on batching:

* each micro-batch is parsed, bad lines go to a quarantine folder, and rows
  are marked late against the greatest event time seen before them, carried
  across batches in the commit log;
* on-time rows are merged into stored partial aggregates of the open
  windows (row count, amount sum, distinct products);
* a window is emitted once, when the watermark passes its end (no later row
  can then fall into it without being late), and leaves the state;
* :meth:`WindowJob.flush` emits the windows still open when the input is
  known to be complete.

Every write of a batch goes to a folder named for the batch and is
overwritten on replay; the commit row is written last and a committed batch
is skipped, so a restart from the checkpoint emits no window twice.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import format_millis, mark_late
from tidemark.streaming.commits import CommitLog
from tidemark.streaming.runner import run_available

# Commit id of the end-of-input flush: above any micro-batch id.
FLUSH_ID = 2**62
WINDOW_STATE = "window_start timestamp, order_num bigint, amount_sum bigint, amount_n bigint"
PRODUCT_STATE = "window_start timestamp, product string"


class WindowJob:
    """Tumbling-window counts, sums and distinct items over a landed line stream.

    ``parse`` maps a micro-batch of raw lines to rows with ``seq``, ``ts``,
    ``amount``, ``product`` and a boolean ``valid``; invalid rows are
    quarantined with the raw columns listed in ``raw_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parse: Callable[[DataFrame], DataFrame],
        raw_columns: list[str],
        size_s: int = 5,
        delay_s: int = 3,
    ):
        self.spark = spark
        self.folder = folder
        self.parse = parse
        self.raw_columns = raw_columns
        self.size_s = size_s
        self.delay_s = delay_s
        self.log = CommitLog(spark, folder)
        self.out = os.path.join(folder, "windows")
        self.quarantine = os.path.join(folder, "quarantine")
        self.checkpoint = os.path.join(folder, "checkpoint")

    # -- state -------------------------------------------------------------

    def _state(self, version: str | None) -> tuple[DataFrame, DataFrame]:
        if version is None:
            return (
                self.spark.createDataFrame([], WINDOW_STATE),
                self.spark.createDataFrame([], PRODUCT_STATE),
            )
        return (
            self.spark.read.parquet(os.path.join(version, "windows")),
            self.spark.read.parquet(os.path.join(version, "products")),
        )

    def _emit(self, windows: DataFrame, products: DataFrame, path: str) -> None:
        distinct = products.groupBy("window_start").agg(F.count(F.lit(1)).alias("unique_products"))
        result = windows.join(distinct, "window_start", "left").select(
            format_millis(F.col("window_start")).alias("window_start"),
            F.col("order_num"),
            F.when(F.col("amount_n") > 0, F.col("amount_sum")).alias("total_amount"),
            F.coalesce(F.col("unique_products"), F.lit(0)).cast("bigint").alias("unique_products"),
        )
        result.write.mode("overwrite").parquet(path)

    # -- one micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done, payload = self.log.resume_point(batch_id)
        payload = payload or {"w_max_us": None, "last_seq": None, "state": None}
        if payload.get("flushed"):
            raise RuntimeError("the input was flushed as complete; new lines cannot be applied")
        if done:
            return
        parsed = self.parse(batch).persist()
        try:
            self._process(parsed, batch_id, payload)
        finally:
            parsed.unpersist()

    def _process(self, parsed: DataFrame, batch_id: int, payload: dict) -> None:
        tag = f"batch_id={batch_id}"
        # Lateness follows the order of arrival, so lines can't be put in afterwards.
        first_seq, last_seq = parsed.select(F.min("seq"), F.max("seq")).first()
        if None not in (first_seq, payload["last_seq"]) and first_seq < payload["last_seq"]:
            raise ValueError(f"line {first_seq} arrives after line {payload['last_seq']} was applied")
        last_seq = payload["last_seq"] if last_seq is None else last_seq
        parsed.filter(~F.col("valid")).select(*self.raw_columns).write.mode("overwrite").parquet(
            os.path.join(self.quarantine, tag)
        )
        valid = parsed.filter("valid")
        prev_us = payload["w_max_us"]
        carry = F.timestamp_micros(F.lit(prev_us)) if prev_us is not None else None
        marked = mark_late(valid, "seq", "ts", self.size_s, self.delay_s, carry_in=carry)
        on_time = marked.filter(~F.col("late"))

        batch_windows = on_time.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("order_num"),
            F.sum(F.col("amount").cast("bigint")).alias("amount_sum"),
            F.count("amount").alias("amount_n"),
        )
        batch_products = on_time.filter(F.col("product").isNotNull()).select("window_start", "product")
        old_windows, old_products = self._state(payload["state"])
        windows = old_windows.unionByName(batch_windows).groupBy("window_start").agg(
            F.sum("order_num").alias("order_num"),
            F.sum("amount_sum").alias("amount_sum"),
            F.sum("amount_n").alias("amount_n"),
        )
        products = old_products.unionByName(batch_products).distinct()

        batch_max = valid.select(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
        candidates = [v for v in (prev_us, batch_max) if v is not None]
        w_max_us = max(candidates) if candidates else None

        if w_max_us is not None:
            cutoff = F.timestamp_micros(F.lit(w_max_us - self.delay_s * 1_000_000))
            closes = F.col("window_start") + F.expr(f"INTERVAL {self.size_s} SECONDS") <= cutoff
        else:
            closes = F.lit(False)
        windows = windows.withColumn("_closed", closes)
        products = products.withColumn("_closed", closes)
        self._emit(
            windows.filter("_closed").drop("_closed"),
            products.filter("_closed").drop("_closed"),
            os.path.join(self.out, tag),
        )
        version = os.path.join(self.folder, "state", tag)
        windows.filter(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(
            os.path.join(version, "windows")
        )
        products.filter(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(
            os.path.join(version, "products")
        )
        self.log.commit(batch_id, {"w_max_us": w_max_us, "last_seq": last_seq, "state": version})

    # -- running -----------------------------------------------------------

    def run(self, lines: DataFrame) -> None:
        """Process every line available now from the streaming frame ``lines``."""
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        run_available(writer)

    def flush(self) -> None:
        """Emit the windows still open; call only when the input is complete."""
        latest = self.log.latest()
        if latest is None or latest[1].get("flushed"):
            return
        windows, products = self._state(latest[1]["state"])
        self._emit(windows, products, os.path.join(self.out, "batch_id=final"))
        # Flushed windows are final: record that no later input may reopen them.
        self.log.commit(FLUSH_ID, {**latest[1], "state": None, "flushed": True})

    def results(self) -> DataFrame:
        """All emitted windows."""
        return self.spark.read.parquet(self.out).drop("batch_id")
