"""Timed orders landed as CSV lines: parsing, lateness and windowed statistics.

Lines are ``user_id,product,amount,ts`` with no quoting, declared as
``user_id INT, product STRING, amount INT, ts TIMESTAMP(3)``; ``seq`` is the
arrival order.  The window job counts orders, sums amounts and counts
distinct products per 5-second event-time window under a 3-second watermark,
drops rows that arrive after their window closed, and flushes the windows
still open at the end of input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.csv import plain_fields
from tidemark.functions.text import strict_int, strict_timestamp
from tidemark.functions.timefmt import floor_to
from tidemark.operators.windows import format_millis, mark_late
from tidemark.session import job_dir
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.runner import run_available
from tidemark.streaming.window_job import WindowJob

WINDOW_SECONDS = 5
WATERMARK_DELAY_SECONDS = 3
RAW_COLUMNS = ["seq", "file_name", "line"]
ROW_COLUMNS = ["seq", "user_id", "product", "amount", "ts"]


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Attach the typed fields and a ``valid`` flag to each landed line.

    Exactly four comma-separated fields; ``user_id`` a 32-bit integer,
    ``amount`` one or empty (NULL), ``ts`` a real calendar time in
    ``yyyy-MM-dd HH:mm:ss[.SSS]`` read as UTC.  Anything else, headers, empty
    lines and trailing carriage returns included, is invalid.
    """
    f = plain_fields(F.col("line"))
    user_id = strict_int(F.get(f, 0))
    amount_text = F.get(f, 2)
    amount = F.when(amount_text == "", F.lit(None).cast("int")).otherwise(strict_int(amount_text))
    ts = strict_timestamp(F.get(f, 3))
    valid = (
        (F.size(f) == 4)
        & user_id.isNotNull()
        & ((amount_text == "") | amount.isNotNull())
        & ts.isNotNull()
    )
    return lines.select(
        *RAW_COLUMNS,
        user_id.alias("user_id"),
        F.get(f, 1).alias("product"),
        amount.alias("amount"),
        ts.alias("ts"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_order_lines(read_table(spark, data_dir, "order_stream"))
    return parsed.filter("valid").select(*ROW_COLUMNS)


def marked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order rows with ``window_start``, ``watermark`` and ``late``."""
    return mark_late(order_rows(spark, data_dir), "seq", "ts", WINDOW_SECONDS, WATERMARK_DELAY_SECONDS)


# ---- jobs ----------------------------------------------------------------


def order_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder as a stream; write typed rows and quarantine the rest.

    Each micro-batch writes its valid rows and its rejected lines to folders
    named for the batch (overwritten if the batch is replayed).
    """
    run = job_dir(spark, "order-parse")
    out, bad = os.path.join(run, "rows"), os.path.join(run, "quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_order_lines(batch).persist()
        parsed.filter("valid").select(*ROW_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        parsed.filter(~F.col("valid")).select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{bad}/batch_id={batch_id}")
        parsed.unpersist()

    lines = stream_table(spark, data_dir, "order_stream")
    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", os.path.join(run, "checkpoint"))
    run_available(writer)
    return spark.read.parquet(out).select(*ROW_COLUMNS)


def order_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines that do not match the declared schema, also written to quarantine."""
    parsed = parse_order_lines(read_table(spark, data_dir, "order_stream"))
    rejects = parsed.filter(~F.col("valid")).select(*RAW_COLUMNS)
    path = job_dir(spark, "quarantine-order_stream")
    rejects.write.parquet(path)
    return spark.read.parquet(path)


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows arriving after their window closed, with their window and watermark."""
    return marked_orders(spark, data_dir).filter("late").select(*ROW_COLUMNS, "window_start", "watermark")


def window_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, rows counted on time and rows that arrived too late."""
    return marked_orders(spark, data_dir).groupBy("window_start").agg(
        F.count(F.when(~F.col("late"), F.lit(1))).alias("on_time"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late"),
    )


def order_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full statistics of each window that late orders belong to, to replace the published ones.

    ``published_order_num`` is the count published without the late orders,
    NULL where the window was never published.
    """
    on_time = F.count(F.when(~F.col("late"), F.lit(1)))
    windows = marked_orders(spark, data_dir).groupBy("window_start").agg(
        F.when(on_time > 0, on_time).alias("published_order_num"),
        F.count(F.lit(1)).alias("order_num"),
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
        F.count_distinct("product").alias("unique_products"),
    )
    late = F.col("order_num") > F.coalesce("published_order_num", F.lit(0))
    return windows.filter(late).withColumn("window_start", format_millis(F.col("window_start")))


def order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end window job: stream, quarantine, window, flush, append."""
    job = WindowJob(
        spark,
        job_dir(spark, "order-windows"),
        parse_order_lines,
        RAW_COLUMNS,
        WINDOW_SECONDS,
        WATERMARK_DELAY_SECONDS,
    )
    job.run(stream_table(spark, data_dir, "order_stream"))
    job.flush()
    return job.results()


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour, the three products with the largest ordered amount."""
    rows = order_rows(spark, data_dir).filter(F.col("product").isNotNull())
    hourly = rows.groupBy(floor_to(F.col("ts"), 3600).alias("hour"), "product").agg(
        F.sum(F.col("amount").cast("bigint")).alias("amount")
    )
    w = Window.partitionBy("hour").orderBy(F.col("amount").desc_nulls_last(), F.col("product").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= 3).select("hour", "rank", "product", "amount")


def hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering users per event-time hour (HyperLogLog++, 1% standard error)."""
    rows = order_rows(spark, data_dir)
    return rows.groupBy(floor_to(F.col("ts"), 3600).alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("users_approx")
    )


def user_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user order count, amount and last event time, kept by a streaming aggregation.

    The running totals live in Spark's state store; each micro-batch's
    updated users are written to a folder named for the batch, and the
    current table is the newest row per user.
    """
    run = job_dir(spark, "user-totals")
    updates = os.path.join(run, "updates")
    lines = stream_table(spark, data_dir, "order_stream")
    rows = parse_order_lines(lines).filter("valid")
    totals = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
        F.max("ts").alias("last_ts"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(run, "checkpoint"))
    )
    run_available(writer)
    stored = spark.read.parquet(updates)
    latest = stored.groupBy("user_id").agg(
        F.max_by(F.struct("orders", "amount", "last_ts"), "batch").alias("_t")
    )
    return latest.select("user_id", "_t.orders", "_t.amount", "_t.last_ts")


def user_order_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's orders in sessions that end after ``gap_minutes`` without an order.

    Orders within one stretch of that length always share a session, so they are
    added up first; only those sums, a few for each user and day, are then joined
    to sessions in order of time.
    """
    gap = gap_minutes * 60
    stretches = order_rows(spark, data_dir).groupBy("user_id", floor_to(F.col("ts"), gap).alias("stretch")).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
    )
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opened = F.when(pause.isNull() | (pause > gap * 1_000_000), F.col("first"))
    sessions = stretches.withColumn("opened", opened).withColumn(
        "session_start", F.last("opened", ignorenulls=True).over(by_time)
    )
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount")
    )
