"""Replicas of captured tables, point-in-time copies, histories and joins over them.

Batch jobs compute a replica as one aggregation by key over the change
frame (the change with the greatest log position wins; a retraction removes
the key).  The customers and orders jobs run as streams that merge each
micro-batch into stored, bucketed state (see
:mod:`tidemark.streaming.replica_sync`); the resume job stops after the
committed offsets and restarts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_utc, utc_day_of_millis
from tidemark.operators.cdc import ADD_KINDS, change_frame, parse_envelopes, table_events
from tidemark.operators.replica import replica, version_history
from tidemark.plans.capture import bus, product_scan_frame, read_from_offsets, table_changes
from tidemark.plans.catalog import ACCOUNTS, CUSTOMERS, ENVELOPED_DATABASES, ORDERS, PRODUCTS_ON_HAND
from tidemark.session import job_dir
from tidemark.sinks.tables import result_table
from tidemark.sources.bus import archive_stream
from tidemark.sources.tables import read_table
from tidemark.streaming.replica_sync import GroupedSums, ReplicaSync

CUSTOMER_COLUMNS = ["id", "first_name", "last_name", "email"]
ORDER_COLUMNS = ["order_number", "order_date", "purchaser", "quantity", "product_id"]
PRODUCT_COLUMNS = ["id", "name", "description", "weight", "color"]
REPLICA_GROUP = "replica-sync"


def customers_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica(table_changes(spark, data_dir, CUSTOMERS), "id", CUSTOMER_COLUMNS)


def orders_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica(table_changes(spark, data_dir, ORDERS), "order_number", ORDER_COLUMNS)


def stock_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica(table_changes(spark, data_dir, PRODUCTS_ON_HAND), "product_id", ["product_id", "quantity"])


def products_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return replica(product_scan_frame(spark, data_dir), "id", PRODUCT_COLUMNS)


# ---- streamed replicas ----------------------------------------------------


def synced_customers(spark: SparkSession, data_dir: str) -> ReplicaSync:
    """The customers replication job after a checkpointed run over the whole archive."""
    sync = ReplicaSync(spark, job_dir(spark, "customer-replica"), CUSTOMERS, ENVELOPED_DATABASES)
    sync.run(archive_stream(spark, data_dir, "change_topic").filter(F.col("topic") == CUSTOMERS.topic))
    return sync


def customer_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end replication job for customers: the rows live at the end."""
    return synced_customers(spark, data_dir).replica()


def customer_replica_deletes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers gone for good, per UTC day of their removal, from the replica's tombstones."""
    gone = synced_customers(spark, data_dir).state().filter(~F.col("kind").isin(*ADD_KINDS))
    day = utc_day_of_millis(F.col("source_ts_ms"))
    return gone.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("deleted"))


def customer_replica_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate customers in two runs that stop at, and resume from, saved offsets.

    Run one applies, per partition, the records below the group's committed
    offset and commits its state and offsets.  Run two is a new job over the
    same folder: it reads the saved offsets, applies the rest, and must end
    with the same replica as a single run.
    """
    folder = job_dir(spark, "customer-replica-resume")
    records = bus(spark, data_dir).filter(F.col("topic") == CUSTOMERS.topic)
    offsets = read_table(spark, data_dir, "consumer_offsets").filter(
        (F.col("group_id") == REPLICA_GROUP) & (F.col("topic") == CUSTOMERS.topic)
    )
    first_run = records.join(
        offsets.select("topic", "partition", "committed_offset"), ["topic", "partition"], "inner"
    ).filter(F.col("offset") < F.col("committed_offset")).drop("committed_offset")
    run_one = ReplicaSync(spark, folder, CUSTOMERS, ENVELOPED_DATABASES)
    run_one.process(first_run, 0)

    run_two = ReplicaSync(spark, folder, CUSTOMERS, ENVELOPED_DATABASES)
    saved = run_two.saved_offsets()
    committed = offsets.select("partition", "committed_offset")
    start = {int(r["partition"]): int(r["committed_offset"]) for r in committed.collect()}
    start.update(saved)
    positions = spark.createDataFrame(
        [(REPLICA_GROUP, CUSTOMERS.topic, p, o) for p, o in start.items()],
        "group_id string, topic string, partition int, committed_offset bigint",
    )
    rest = read_from_offsets(records, positions, REPLICA_GROUP)
    run_two.process(rest, 1)
    return run_two.replica()


def order_quantity_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order count and quantity per purchaser, maintained incrementally on a stream."""
    view = GroupedSums("purchaser", {"quantity": F.col("quantity")})
    sync = ReplicaSync(spark, job_dir(spark, "order-sums"), ORDERS, ENVELOPED_DATABASES, view=view)
    sync.run(archive_stream(spark, data_dir, "change_topic").filter(F.col("topic") == ORDERS.topic))
    return sync.aggregate().select("purchaser", F.col("rows").alias("orders"), "quantity")


# ---- batch replicas ---------------------------------------------------------


def legacy_account_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current legacy accounts, written as a table."""
    rows = replica(table_changes(spark, data_dir, ACCOUNTS), "acct_no", ["acct_no", "balance"])
    return result_table(spark, rows, "account-replica")


def order_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders, written as a table."""
    return result_table(spark, orders_now(spark, data_dir), "order-replica")


def product_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products from the snapshot and the change log, written as a table."""
    return result_table(spark, products_now(spark, data_dir), "product-replica")


def stock_on_hand_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock per product; the aggregation combines the hot key map-side."""
    return result_table(spark, stock_now(spark, data_dir), "stock-replica")


def customers_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-05 12:00:00") -> DataFrame:
    """Customers as they stood at source time ``as_of`` (UTC)."""
    cutoff = F.unix_millis(parse_utc(F.lit(as_of)))
    env = parse_envelopes(bus(spark, data_dir).filter(F.col("topic") == CUSTOMERS.topic), ENVELOPED_DATABASES)
    events = table_events(env, CUSTOMERS).filter(F.col("source_ts_ms") <= cutoff)
    return replica(change_frame(events, CUSTOMERS), "id", CUSTOMER_COLUMNS)


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row image with the positions where it became and stopped being current."""
    return version_history(table_changes(spark, data_dir, CUSTOMERS), "id", CUSTOMER_COLUMNS[1:])


def enriched_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders joined with live customers and products (NULL when not live)."""
    orders = orders_now(spark, data_dir)
    customers = customers_now(spark, data_dir).select(
        F.col("id").alias("purchaser"), "first_name", "last_name"
    )
    products = products_now(spark, data_dir).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (
        orders.join(customers, "purchaser", "left")
        .join(products, "product_id", "left")
        .select("order_number", "order_date", "quantity", "purchaser", "first_name", "last_name", "product_id", "product_name")
    )


def open_order_quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order count and quantity per product, with the product's current name."""
    per_product = orders_now(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )
    names = products_now(spark, data_dir).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return per_product.join(names, "product_id", "left").select("product_id", "product_name", "orders", "quantity")
