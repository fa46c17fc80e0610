"""Stored state of the streaming jobs: replayed batches, restarts, offsets."""

import json
import os

from pyspark.sql import functions as F

import bruteforce as bf
from tidemark.operators.cdc import CapturedTable
from tidemark.plans import population
from tidemark.plans.catalog import CUSTOMERS, ENVELOPED_DATABASES
from tidemark.plans.scores import FIELDS
from tidemark.streaming.feed_job import FeedJob
from tidemark.streaming.ranking_job import RankingJob
from tidemark.streaming.replica_sync import GroupedSums, ReplicaSync

BUS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
ORDERS = CapturedTable(
    "srv.shop.orders",
    "shop",
    "orders",
    "order_number",
    "order_number bigint, order_date int, purchaser bigint, quantity int, product_id bigint",
)


def order_event(op, before, after, pos):
    # A made-up change event of an orders table.
    ev = {
        "before": before,
        "after": after,
        "source": {"name": "srv", "db": "shop", "table": "orders", "file": "binlog.000002", "pos": pos, "row": 0, "ts_ms": 1},
        "op": op,
        "ts_ms": 2,
    }
    return json.dumps({"schema": {}, "payload": ev})


def order(n, purchaser, qty):
    return {"order_number": n, "order_date": 20000, "purchaser": purchaser, "quantity": qty, "product_id": 7}


def batch(spark, events, first_offset, partition=0):
    rows = [(ORDERS.topic, partition, first_offset + i, None, None, v) for i, v in enumerate(events)]
    return spark.createDataFrame(rows, BUS)


def live(sync):
    return sorted((r["order_number"], r["purchaser"], r["quantity"]) for r in sync.replica().collect())


def sums(sync):
    return sorted((r["purchaser"], r["rows"], r["quantity"]) for r in sync.aggregate().collect())


def test_replayed_and_stale_batches_change_nothing(spark, folder):
    view = GroupedSums("purchaser", {"quantity": F.col("quantity")})
    sync = ReplicaSync(spark, os.path.join(folder, "sync"), ORDERS, ["shop"], buckets=4, view=view)
    first = [
        order_event("c", None, order(1, 10, 2), 100),
        order_event("c", None, order(2, 10, 3), 110),
        order_event("c", None, order(3, 11, 1), 120),
        "not json",
    ]
    sync.process(batch(spark, first, 0), 0)
    assert live(sync) == [(1, 10, 2), (2, 10, 3), (3, 11, 1)]
    assert sums(sync) == [(10, 2, 5), (11, 1, 1)]

    # The stream delivers batch 0 again after a restart: it is skipped.
    sync.process(batch(spark, first, 0), 0)
    assert sums(sync) == [(10, 2, 5), (11, 1, 1)]

    second = [
        order_event("u", order(2, 10, 3), order(2, 11, 4), 200),
        order_event("d", order(3, 11, 1), None, 210),
        # an older event delivered again: it must not revive or alter anything
        order_event("c", None, order(3, 11, 1), 120),
        order_event("u", order(1, 10, 2), order(1, 10, 0), 220),
    ]
    sync.process(batch(spark, second, 10), 1)
    assert live(sync) == [(1, 10, 0), (2, 11, 4)]
    # a purchaser whose quantities add up to zero stays; one with no orders goes
    assert sums(sync) == [(10, 1, 0), (11, 1, 4)]
    assert sync.saved_offsets() == {0: 14}

    # A new job over the same folder resumes from the stored state.
    again = ReplicaSync(spark, os.path.join(folder, "sync"), ORDERS, ["shop"], buckets=4, view=view)
    again.process(batch(spark, [order_event("d", order(1, 10, 0), None, 300)], 20), 2)
    assert live(again) == [(2, 11, 4)]
    assert sums(again) == [(11, 1, 4)]
    bad = spark.read.parquet(os.path.join(folder, "sync", "quarantine")).collect()
    assert [r["reason"] for r in bad] == ["bad_json"]


def test_ranking_job_matches_batch_changes(spark, folder, small):
    rows = population.population_rows(spark, small)
    job = RankingJob(spark, os.path.join(folder, "ranking"), population.rank_order(), 2, buckets=4)
    population.apply_yearly(job, rows)
    # A replayed year is skipped.
    job.process(rows.filter("update_year = 2011"), 2011)

    got = sorted(
        (r["batch"], r["kind"], r["state"], r["city"], r["latest_year"], r["population"])
        for r in job.ranking_changes().collect()
    )
    want = sorted(tuple(r) for r in population.ranking_changes(rows).collect())
    assert got == want
    got = sorted(
        (r["batch"], r["kind"], r["city"], r["state"], r["latest_year"], r["population"])
        for r in job.city_changes().collect()
    )
    want = sorted(tuple(r) for r in population.city_updates(rows).collect())
    assert got == want
    top = population.top_per_state(population.city_totals(rows))
    assert sorted(tuple(r) for r in job.current_ranking().collect()) == sorted(
        (r["state"], r["city"], r["latest_year"], r["population"]) for r in top.collect()
    )


def split_into_files(spark, table, folder, column, parts):
    """Land ``table`` as ``parts`` files cut on ``column`` ranges, in order."""
    bounds = table.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > lo)
        if hi is not None:
            cond = cond & (F.col(column) <= hi)
        table.filter(cond).coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))


def test_streamed_replica_over_several_batches(spark, folder, small):
    records = spark.read.parquet(os.path.join(small, "change_topic.parquet")).filter(F.col("topic") == CUSTOMERS.topic)
    landing = os.path.join(folder, "landing")
    records = records.withColumn("_t", F.unix_micros("timestamp"))
    split_into_files(spark, records, landing, "_t", 4)
    stream = (
        spark.readStream.schema(records.schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
        .drop("_t")
    )
    sync = ReplicaSync(spark, os.path.join(folder, "sync"), CUSTOMERS, ENVELOPED_DATABASES, buckets=8)
    sync.run(stream)
    changes = bf.change_rows(bf.decode_events(small, CUSTOMERS.topic, True), "id")
    want = sorted((k, v.get("first_name"), v.get("last_name"), v.get("email")) for k, v in bf.replica_of(changes, "id").items())
    assert sorted(tuple(r) for r in sync.replica().collect()) == want
    assert sync.log.latest()[0] >= 3


def test_streamed_feed_over_several_batches(spark, folder, small):
    chunks = spark.read.parquet(os.path.join(small, "feed_chunks.parquet"))
    # Connections are sequential: cut the feed on connection ranges, and cut
    # the busiest connection in the middle of its chunks as well.
    busiest = chunks.groupBy("conn_id").count().orderBy(F.col("count").desc()).first()["conn_id"]
    middle = chunks.filter(F.col("conn_id") == busiest).approxQuantile("chunk_no", [0.5], 0.0)[0]
    first = chunks.filter((F.col("conn_id") < busiest) | ((F.col("conn_id") == busiest) & (F.col("chunk_no") <= middle)))
    second = chunks.subtract(first)
    landing = os.path.join(folder, "landing")
    first.coalesce(1).write.parquet(os.path.join(landing, "part=0"))
    second.coalesce(1).write.parquet(os.path.join(landing, "part=1"))
    stream = spark.readStream.schema(chunks.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    job = FeedJob(spark, os.path.join(folder, "job"), FIELDS, "|", replay=True)
    job.run(stream)
    job.flush()
    final, orphans, trace = bf.replay_scores(small)
    assert sorted(tuple(r) for r in job.trace().select("conn_id", "rec_no", "sub", "is_add", "name", "total").collect()) == sorted(trace)
    assert {(r["name"], r["score"]): r["copies"] for r in job.bag().collect()} == final
