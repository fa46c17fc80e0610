"""Player totals after each day, against replaying the whole feed for every day."""

import os
import random
from datetime import date, datetime

import pytest

from pyspark.sql import functions as F

import bruteforce as bf
from tidemark.plans import scores
from tidemark.streaming.levels import LeveledRuns
from tidemark.streaming.totals_job import DailyTotals


def found(frame):
    return sorted(((r.batch_day, r.name, r.total) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_totals_after_each_day(spark, data_root, table):
    folder = os.path.join(data_root, table)
    assert found(scores.score_totals_incremental(spark, folder)) == sorted(bf.daily_score_totals(folder), key=repr)


def test_chunks_that_arrive_out_of_order(spark, folder):
    # A made-up feed of few players, whose chunks end anywhere and arrive on any day.
    rng = random.Random(8)
    chunks = []
    for conn in range(6):
        kinds = ["INSERT", "DELETE", "UPDATE_AFTER", "UPDATE_BEFORE", "other"]
        text = "\n".join(f"{rng.choice(kinds)}|{rng.choice('abcé')}|{rng.randrange(-1, 2)}" for _ in range(40)).encode()
        cuts = sorted(rng.sample(range(1, len(text)), 7))
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(text)])):
            chunks.append((conn, i, datetime(2026, 3, rng.randrange(1, 6), 12), bytearray(text[a:b])))
    schema = "conn_id long, chunk_no int, received_at timestamp, payload binary"
    spark.createDataFrame(chunks, schema).write.parquet(os.path.join(folder, "feed_chunks.parquet"))
    want = bf.daily_score_totals(folder)
    assert len({day for day, _, _ in want}) > 2
    assert found(scores.score_totals_incremental(spark, folder)) == sorted(want, key=repr)


def test_a_repeated_day_is_skipped_and_blocks_join_up(spark, folder):
    schema = "conn_id long, rec_no long, weight int, name string, score int"
    job = DailyTotals(spark, os.path.join(folder, "totals"), block_size=2)
    late = spark.createDataFrame([(2, 0, -1, "a", 5), (2, 1, 1, "a", 5), (2, 2, 1, "b", 0)], schema)
    job.process(late, date(2026, 3, 1))
    job.process(late, date(2026, 3, 1))
    # connection 1 comes before 2: its row is what the first change of 2 removes
    job.process(spark.createDataFrame([(1, 0, 1, "a", 5), (2, 3, -1, "b", 0)], schema), date(2026, 3, 2))
    assert found(job.changed_totals()) == [
        (date(2026, 3, 1), "a", 5), (date(2026, 3, 1), "b", 0), (date(2026, 3, 2), "b", None)
    ]


def test_merged_days_give_the_same_totals(spark, folder):
    rng = random.Random(4)
    schema = "conn_id long, rec_no long, weight int, name string, score int"
    rows = [(c, r, rng.choice([1, -1]), rng.choice("ab"), rng.randrange(2)) for c in range(3) for r in range(16)]
    results = []
    for fanout in (2, 99):
        job = DailyTotals(spark, os.path.join(folder, f"fanout-{fanout}"), block_size=8)
        job.blocks.fanout = job.newest.fanout = fanout
        for day in range(5):
            own = [x for x in rows if min(4, x[0] + x[1] // 4) == day]
            job.process(spark.createDataFrame(sorted(own), schema), date(2026, 3, 1 + day))
        results.append(found(job.changed_totals()))
        assert len(job.log.latest()[1]["blocks"]) == (5 if fanout == 99 else 2)
    assert results[0] == results[1] and results[0]


def test_leveled_runs_rewrite_a_row_once_a_level(spark, folder):
    added = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    store = LeveledRuns(spark, folder, "k int, n long", added, fanout=3)
    runs, levels = [], []
    for step in range(9):
        runs = store.append(spark.createDataFrame([(0, 1), (step, 1)], "k int, n long").transform(added), runs, str(step))
        levels.append([level for _, level in runs])
    assert levels == [[0], [0, 0], [1], [1, 0], [1, 0, 0], [1, 1], [1, 1, 0], [1, 1, 0, 0], [2]]
    assert {r.k: r.n for r in store.read(runs).collect()} == {0: 10} | dict.fromkeys(range(1, 9), 1)


def test_each_day_reads_only_its_own_changes(spark, folder, monkeypatch):
    # A made-up feed: two days, an empty name, and a connection without any valid record.
    chunks = [
        (1, 0, datetime(2026, 3, 1, 12), bytearray(b"INSERT|a|1\nINSERT||2\n")),
        (1, 1, datetime(2026, 3, 2, 12), bytearray(b"DELETE|a|1\n")),
        (2, 0, datetime(2026, 3, 2, 12), bytearray(b"other\n")),
    ]
    plans = {}
    process = DailyTotals.process

    def planned(job, changes, day):
        plans[day] = changes._jdf.queryExecution().executedPlan().toString()
        process(job, changes, day)

    monkeypatch.setattr(DailyTotals, "process", planned)
    schema = "conn_id long, chunk_no int, received_at timestamp, payload binary"
    for name, rows in (("feed", chunks), ("rejects", chunks[2:])):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, name, "feed_chunks.parquet"))
        want = bf.daily_score_totals(os.path.join(folder, name))
        assert found(scores.score_totals_incremental(spark, os.path.join(folder, name))) == sorted(want, key=repr)
        assert bool(want) == (name == "feed")
    assert sorted(plans) == [date(2026, 3, 1), date(2026, 3, 2)]
    assert all("PartitionFilters: [isnotnull(day" in plan for plan in plans.values())
