"""Redelivered change events, window input out of order, and CSV fields that span lines."""

import json
import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tidemark.plans import capture, orders, population
from tidemark.plans.catalog import CUSTOMERS
from tidemark.streaming.recent_events import RecentEvents
from tidemark.streaming.replica_sync import ReplicaSync
from tidemark.streaming.window_job import WindowJob

BUS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
START = datetime(2026, 3, 2, 10)


def delivery(offset, pos, minute, op="c"):
    # a made-up event; pos names it, so equal positions are copies
    source = {"name": "srv", "db": "shop", "table": "customers", "file": "binlog.000002", "pos": pos, "row": 0}
    payload = {"before": None, "after": {"id": 1}, "source": source, "op": op}
    value = json.dumps({"schema": {}, "payload": payload})
    return ("srv.shop.customers", 0, offset, START + timedelta(minutes=minute), None, value)


def test_first_deliveries_pass_and_memory_is_limited(spark, folder):
    batches = [
        [delivery(2, 7, 1), delivery(1, 7, 0), delivery(3, 8, 1), delivery(3, 8, 1), delivery(4, 9, 0, op="x")],
        [delivery(5, 7, 10), delivery(6, 9, 10), delivery(7, 5, -60)],
        [delivery(8, 8, 12), delivery(9, 7, 50)],
        [delivery(10, 5, 51), delivery(11, 7, 59)],
    ]
    job = RecentEvents(spark, folder, ["shop"], {"customers": "id"})
    for number, batch in enumerate(batches):
        for _ in range(2):  # a batch that runs again changes nothing
            job.process(spark.createDataFrame(batch, BUS), number)
    rows = sorted(map(tuple, job.passed().collect()), key=lambda r: r[2])
    assert [r[2] for r in rows] == [1, 3, 6, 7, 8, 9, 10]
    assert rows[0] == batches[0][1]
    remembered = spark.read.parquet(job.log.latest()[1]["recent"])
    assert sorted(r.pos for r in remembered.collect()) == [5, 7]


def test_streamed_events_equal_one_delivery_each(spark, small):
    passed = capture.deduplicated_change_stream(spark, small)
    events = capture.all_unique_events(spark, small, [])
    assert passed.count() == passed.select("topic", "partition", "offset").distinct().count() == events.count()


def test_lines_that_arrive_after_later_ones_are_refused(spark, folder):
    job = WindowJob(spark, folder, orders.parse_order_lines, orders.RAW_COLUMNS, 5, 3)
    lines = [(seq, "f", f"1,tea,2,2026-03-02 10:00:{seq:02d}") for seq in range(4)]
    batch = lambda rows: spark.createDataFrame(rows, "seq bigint, file_name string, line string")
    job.process(batch(lines[2:]), 0)
    with pytest.raises(ValueError, match="arrives after"):
        job.process(batch(lines[:2]), 1)


def test_csv_fields_keep_line_breaks(spark, folder):
    rows = [("New\nTown", "CA", 2001, 5), ('Say "hi", \\x', " CA", 2002, None), ("a\r\nb", "NY", 2003, -1), (" c ", "NY", 2003, 0)]
    population.write_population_csv(spark.createDataFrame(rows, "city string, state string, update_year int, population_diff int"), f"{folder}/t")
    found = population.read_population_csv(spark, f"{folder}/t").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_copies_are_found_without_the_record_texts(spark, folder):
    job = RecentEvents(spark, folder, ["shop"], {"customers": "id"})
    records = spark.createDataFrame([delivery(2, 7, 1), delivery(1, 7, 0)], BUS)
    first = job._first_deliveries(records)
    assert not {"key", "value"} & set(first.columns)
    assert [(r.offset, r.timestamp) for r in first.collect()] == [(1, START)]


def test_compaction_sorts_texts_only_after_dealing_them_out(spark, folder):
    # made-up records: an older one, the latest stored twice, a deleted key
    row = lambda key, offset, value: ("t", 0, offset, START, key, value)
    rows = [row("a", 1, "old"), row("a", 3, "new"), row("a", 3, "new"), row("b", 2, "x"), row("b", 4, None)]
    spark.createDataFrame(rows, BUS).write.parquet(f"{folder}/change_topic.parquet")
    kept = capture.compacted_topic_view(spark, folder)
    assert [tuple(r) for r in kept.collect()] == [("t", "a", 0, 3, "new")]
    plan = kept._jdf.queryExecution().sparkPlan().toString() + kept._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*SortAggregate", plan)


def test_a_replica_keeps_only_undecodable_texts_while_it_works(spark, folder):
    tombstone = ("srv.shop.customers", 0, 9, START, None, None)
    records = spark.createDataFrame([delivery(7, 7, 0), delivery(8, 8, 0, op="x"), tombstone], BUS)
    job = ReplicaSync(spark, folder, replace(CUSTOMERS, topic="srv.shop.customers"), ["shop"])
    held = {r.offset: r.value for r in job._decoded(records).collect()}
    assert held == {7: None, 8: records.where("offset = 8").first().value, 9: None}
    job.process(records, 0)
    assert [r.id for r in job.replica().collect()] == [1]
    assert [r.offset for r in spark.read.parquet(f"{folder}/quarantine").collect()] == [8]
    assert job.saved_offsets() == {0: 10}
