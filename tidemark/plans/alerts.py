"""Checks that watch several change topics at once, as streams."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cdc import CapturedTable, parse_envelopes, table_events
from tidemark.plans.catalog import CUSTOMERS, ENVELOPED_DATABASES, ORDERS
from tidemark.session import job_dir
from tidemark.sources.bus import archive_stream
from tidemark.streaming.runner import append_to_parquet

DAY_SECONDS = 86_400


def timed_events(records: DataFrame, spec: CapturedTable) -> DataFrame:
    """Events of one table with ``time``, when the change was made, and typed images; untimed ones are left out."""
    events = table_events(parse_envelopes(records.where(F.col("topic") == spec.topic), ENVELOPED_DATABASES), spec)
    return events.where("source_ts_ms IS NOT NULL").select(
        "file", "pos", "row", "op",
        F.timestamp_millis("source_ts_ms").alias("time"),
        *[F.from_json(image, spec.image).alias(image) for image in ("before", "after")],
    )


def email_changes(records: DataFrame, delay: str) -> DataFrame:
    """Each update that changed a customer's e-mail address, once."""
    updates = timed_events(records, CUSTOMERS).where("op = 'u' AND NOT before.email <=> after.email")
    return updates.select(
        F.col("after.id").alias("customer"),
        F.col("time").alias("changed_at"),
        F.col("before.email").alias("old_email"),
        F.col("after.email").alias("new_email"),
        *[F.col(c).alias(f"change_{c}") for c in ("file", "pos", "row")],
    ).withWatermark("changed_at", delay).dropDuplicates(
        ["change_file", "change_pos", "change_row", "customer", "changed_at"]
    )


def placed_orders(records: DataFrame, delay: str) -> DataFrame:
    """Each new order, once."""
    created = timed_events(records, ORDERS).where("op = 'c'")
    return created.select(
        "after.order_number", "after.purchaser", F.col("time").alias("ordered_at"), "file", "pos", "row"
    ).withWatermark("ordered_at", delay).dropDuplicates(["file", "pos", "row", "order_number", "ordered_at"])


def suspicious_orders(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of an order and a change of its customer's e-mail address in the 24 hours before it.

    Both sides are streams with watermarks, which let Spark forget rows that
    nothing can match any more.  Rows meet by customer and day, so a customer
    with very many orders is spread over tasks; a change waits for the orders of
    its own day and of the next.
    """
    def day(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / DAY_SECONDS)

    waiting = changes.withColumn("change_day", F.explode(F.array(day("changed_at"), day("changed_at") + 1)))
    recent = F.col("changed_at").between(F.col("ordered_at") - F.expr("INTERVAL 24 HOURS"), F.col("ordered_at"))
    same = (F.col("purchaser") == F.col("customer")) & (F.col("order_day") == F.col("change_day"))
    return orders.withColumn("order_day", day("ordered_at")).join(waiting, same & recent).select(
        "order_number", "purchaser", "ordered_at", "file", "pos", "row",
        "changed_at", "old_email", "new_email", "change_file", "change_pos", "change_row",
    )


def orders_after_email_change(spark: SparkSession, data_dir: str, delay: str = "1 hour") -> DataFrame:
    """Orders placed within a day after their customer's e-mail address was changed.

    A taken-over account often shows this way.  Both topics are read as streams,
    and each finding is appended to a table once.  Events may reach the bus in
    any order, up to ``delay`` after newer ones of an earlier batch.
    """
    folder = job_dir(spark, "email-alerts")
    records = archive_stream(spark, data_dir, "change_topic")
    found = suspicious_orders(email_changes(records, delay), placed_orders(records, delay))
    append_to_parquet(found, os.path.join(folder, "found"), os.path.join(folder, "checkpoint"))
    return spark.read.schema(found.schema).parquet(os.path.join(folder, "found"))
