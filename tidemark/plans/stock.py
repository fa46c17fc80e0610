"""Warehouse reports over the captured stock and order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_day_of_millis
from tidemark.operators.cdc import ADD_KINDS, LOG_ORDER
from tidemark.operators.ordered import exclusive_sums
from tidemark.plans.capture import table_changes
from tidemark.plans.catalog import PRODUCTS_ON_HAND
from tidemark.plans.replicas import orders_now, stock_now
from tidemark.sinks.tables import result_table


def daily_stock_levels(
    spark: SparkSession, data_dir: str, first_day: str = "2026-03-02", last_day: str = "2026-03-08"
) -> DataFrame:
    """Every product's stock at the end of each UTC day of a range, written as a table.

    A change counts from the day it was made on (source time), and of the
    changes made so far the one latest in the log decides.  Days without
    changes repeat the stock before them; a removed product has no row until it
    comes back.  Each product is first reduced to one change a day.
    """
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    day = F.greatest(utc_day_of_millis(F.col("source_ts_ms")), first)
    changes = table_changes(spark, data_dir, PRODUCTS_ON_HAND).where("source_ts_ms IS NOT NULL").withColumn("day", day)
    latest = changes.where(F.col("day") <= last).groupBy("product_id", "day").agg(
        F.max(F.struct(*LOG_ORDER, "kind", "quantity")).alias("change")
    )
    by_day = Window.partitionBy("product_id").orderBy("day")
    held = latest.select(
        "product_id",
        "day",
        # a change may be made later than one that follows it in the log
        F.max("change").over(by_day).alias("change"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"),
    )
    levels = held.where(F.col("change.kind").isin(*ADD_KINDS)).select(
        F.explode(F.sequence("day", "until")).alias("day"), "product_id", "change.quantity"
    )
    return result_table(spark, levels, "stock-levels")


def order_shipping_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which open orders the stock on hand can serve, oldest first, written as a table.

    The orders of a product queue by date and number.  ``needed`` is what an
    order and all before it take; the order can ship if the stock covers that,
    so a small order never overtakes a larger one that has to wait.  Orders
    without date, quantity or product are left out.  The queue of a product with
    very many orders is summed up in blocks.
    """
    queued = orders_now(spark, data_dir).dropna(subset=["order_date", "quantity", "product_id"])
    quantity = F.col("quantity").cast("bigint")
    queued = exclusive_sums(queued, ["product_id"], ["order_date", "order_number"], {"needed": quantity})
    stock = stock_now(spark, data_dir).select("product_id", F.col("quantity").alias("on_hand"))
    needed = F.col("needed_before") + quantity
    plan = queued.join(stock, "product_id", "left").select(
        "order_number",
        "product_id",
        "order_date",
        "quantity",
        needed.alias("needed"),
        "on_hand",
        F.coalesce(needed <= F.col("on_hand"), F.lit(False)).alias("can_ship"),
    )
    return result_table(spark, plan, "shipping-plan")
