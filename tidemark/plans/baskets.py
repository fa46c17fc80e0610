"""Two order streams: filtered union and per-product totals.

``basket_events`` carries both streams, tagged ``A`` and ``B``.  The union
job reads each stream as its own streaming source, filters it, merges the two
by column position keeping duplicates, and appends the result to a Parquet
sink with a checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import job_dir
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.runner import append_to_parquet

COLUMNS = ["seq", "stream", "user", "product", "amount"]


def filtered_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stream A rows with amount above 2 merged with stream B rows below 2.

    Works on batch and streaming frames alike; ``union`` keeps duplicates.
    """
    left = a.filter(F.col("amount") > 2).select(*COLUMNS)
    right = b.filter(F.col("amount") < 2).select(*COLUMNS)
    return left.union(right)


def amount_by_product(events: DataFrame) -> DataFrame:
    """Rows and 64-bit amount total per (stream, product); NULL products form one group."""
    return events.groupBy("stream", "product").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("bigint")).alias("amount"),
    )


def basket_filtered_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-stream union job to the end of input and return the sink's rows."""
    events = stream_table(spark, data_dir, "basket_events")
    a = events.filter(F.col("stream") == "A")
    b = events.filter(F.col("stream") == "B")
    run_dir = job_dir(spark, "basket-union")
    sink = os.path.join(run_dir, "out")
    append_to_parquet(filtered_union(a, b), sink, os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(sink).select(*COLUMNS)


def basket_amount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and amount per stream and product of ``basket_events``."""
    return amount_by_product(read_table(spark, data_dir, "basket_events"))


# SQL statements of the basket jobs over a view named basket_events, used as test oracles.
BASKET_FILTERED_UNION_SQL = """
SELECT seq, stream, "user", product, amount FROM basket_events WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT seq, stream, "user", product, amount FROM basket_events WHERE stream = 'B' AND amount < 2
"""

BASKET_AMOUNT_BY_PRODUCT_SQL = """
SELECT stream, product, COUNT(*) AS orders, CAST(SUM(CAST(amount AS BIGINT)) AS BIGINT) AS amount
FROM basket_events GROUP BY stream, product
"""
