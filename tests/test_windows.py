"""Event-time windows: lateness by arrival order, the streaming window job, restarts."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timefmt import floor_to, parse_utc, utc_day_of_millis, utc_text_millis
from tidemark.operators import ordered
from tidemark.operators.windows import mark_late
from tidemark.plans.orders import RAW_COLUMNS, parse_order_lines
from tidemark.streaming.window_job import WindowJob

LINES = "seq bigint, file_name string, line string"

# Six timed orders of 2019-12-12 in arrival order; the fifth is out of order and
# sits on a window boundary without being late.
TIMED_ORDERS = [
    "1,beer,3,2019-12-12 00:00:01",
    "1,diaper,4,2019-12-12 00:00:02",
    "2,pen,3,2019-12-12 00:00:04",
    "2,rubber,3,2019-12-12 00:00:06",
    "3,rubber,2,2019-12-12 00:00:05",
    "4,beer,1,2019-12-12 00:00:08",
]


def landed(spark, lines, start=0, name="landing.csv"):
    return spark.createDataFrame([(start + i, name, line) for i, line in enumerate(lines)], LINES)


def write_landing(spark, folder, lines, start, part):
    # One file per landing: the stream's arrival order is the order of files.
    landed(spark, lines, start).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"part={part}"))


def run_job(spark, landing, work):
    job = WindowJob(spark, work, parse_order_lines, RAW_COLUMNS, 5, 3)
    schema = landed(spark, ["x"]).schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    job.run(stream)
    return job


def test_timed_orders_give_both_windows(spark, folder):
    landing = os.path.join(folder, "landing")
    write_landing(spark, landing, TIMED_ORDERS, 0, 0)
    job = run_job(spark, landing, os.path.join(folder, "job"))
    # 00:00:08 moved the watermark to 00:00:05, which closed the first window.
    assert sorted(tuple(r) for r in job.results().collect()) == [("2019-12-12 00:00:00.000", 3, 10, 3)]
    job.flush()
    got = sorted(tuple(r) for r in job.results().collect())
    assert got == [("2019-12-12 00:00:00.000", 3, 10, 3), ("2019-12-12 00:00:05.000", 3, 6, 2)]


def test_restart_emits_each_window_once(spark, folder):
    landing = os.path.join(folder, "landing")
    work = os.path.join(folder, "job")
    lines = TIMED_ORDERS + [
        "5,cup,2,2019-12-12 00:00:12",
        "5,cup,,2019-12-12 00:00:03",  # late: its window closed when 00:00:12 arrived
        "user_id,product,amount,ts",  # a header line, quarantined
        "6,lamp,1,2019-12-12 00:00:21.500",
    ]
    write_landing(spark, landing, lines[:4], 0, 0)
    run_job(spark, landing, work)
    write_landing(spark, landing, lines[4:8], 4, 1)
    run_job(spark, landing, work)  # a new run resumes from the checkpoint
    write_landing(spark, landing, lines[8:], 8, 2)
    job = run_job(spark, landing, work)
    job.flush()
    got = sorted(tuple(r) for r in job.results().collect())
    assert got == [
        ("2019-12-12 00:00:00.000", 3, 10, 3),
        ("2019-12-12 00:00:05.000", 3, 6, 2),
        ("2019-12-12 00:00:10.000", 1, 2, 1),
        ("2019-12-12 00:00:20.000", 1, 1, 1),
    ]
    bad = spark.read.parquet(os.path.join(work, "quarantine")).collect()
    assert [r["line"] for r in bad] == ["user_id,product,amount,ts"]


def test_lateness_across_blocks(spark):
    rows = [(i, f"1,p,1,2019-12-12 00:00:{s:02d}") for i, s in enumerate([1, 9, 2, 30, 20, 26, 27, 40, 31])]
    df = parse_order_lines(spark.createDataFrame([(i, "f", line) for i, line in rows], LINES)).filter("valid")
    marked = ordered.exclusive_running_max(df, "seq", "ts", "w", block_size=2)
    got = {r["seq"]: r["w"] for r in marked.collect()}
    best = None
    for seq, line in rows:
        ts = df.filter(F.col("seq") == seq).first()["ts"]
        assert got[seq] == best
        best = ts if best is None else max(best, ts)
    late = {r["seq"] for r in mark_late(df, "seq", "ts", 5, 3).filter("late").collect()}
    assert late == {2, 4, 8}


def test_parse_order_lines_rules(spark):
    # Made-up landed lines covering the rejection rules.
    cases = {
        "7,lamp,1,2026-03-02 00:00:06.994": True,
        "7, Lamp ,,2026-03-02 00:00:25": True,
        "user_id,product,amount,ts": False,
        "": False,
        "7,lamp,1,2026-03-02 00:00:06\r": False,
        "7,lamp,1.5,2026-03-02 00:00:06": False,
        "7,lamp,x,2026-03-02 00:00:06": False,
        "7,lamp,1,2026-03-02T00:00:06": False,
        "7,lamp,1,2026-02-30 00:00:06": False,
        "7,lamp,1,2026-03-02 00:00:06.12": False,
        "7,lamp,1,": False,
        "7,lamp,1,2026-03-02 00:00:06,extra": False,
        "2147483648,lamp,1,2026-03-02 00:00:06": False,
    }
    df = parse_order_lines(spark.createDataFrame([(i, "f", k) for i, k in enumerate(cases)], LINES))
    got = {r["line"]: r["valid"] for r in df.collect()}
    assert got == cases


def test_times_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata", "America/St_Johns"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = (
                spark.range(1)
                .select(parse_utc(F.lit("2026-03-02 23:59:58.250")).alias("ts"))
                .select(
                    F.unix_micros("ts").alias("us"),
                    utc_text_millis(F.col("ts")).alias("text"),
                    F.unix_micros(floor_to(F.col("ts"), 3600)).alias("hour"),
                    utc_day_of_millis(F.unix_millis("ts")).cast("string").alias("day"),
                )
                .first()
            )
            assert row["us"] == 1772495998250000, zone
            assert row["text"] == "2026-03-02 23:59:58.250", zone
            assert row["hour"] == 1772492400000000, zone
            assert row["day"] == "2026-03-02", zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def expected_windows(lines):
    """Window results by the arrival-order rule, computed row by row."""
    acc, w = {}, None
    for line in lines:
        user, product, amount, text = line.split(",")
        ts = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        start = ts.replace(second=ts.second - ts.second % 5)
        late = w is not None and start + timedelta(seconds=5) <= w - timedelta(seconds=3)
        w = ts if w is None else max(w, ts)
        if late:
            continue
        a = acc.setdefault(start.strftime("%Y-%m-%d %H:%M:%S.000"), [0, None, set()])
        a[0] += 1
        if amount:
            a[1] = (a[1] or 0) + int(amount)
        a[2].add(product)
    return sorted((k, n, total, len(ps)) for k, (n, total, ps) in acc.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_window_job_does_not_depend_on_batch_boundaries(spark, folder, seed):
    rng = random.Random(seed)
    clock, lines = 0, []
    for _ in range(40):
        clock += rng.choice([0, 1, 1, 2])
        lag = rng.choice([0, 0, 0, 2, 4, 9])  # some rows arrive late
        ts = datetime(2019, 12, 12, 0, 0, tzinfo=timezone.utc) + timedelta(seconds=max(0, clock - lag))
        amount = rng.choice(["", "1", "2", "3"])
        lines.append(f"{rng.randint(1, 4)},{rng.choice(['beer', 'pen', 'cup'])},{amount},{ts:%Y-%m-%d %H:%M:%S}")
    cuts = sorted(rng.sample(range(1, len(lines)), 3))
    landing = os.path.join(folder, "landing")
    for part, (a, b) in enumerate(zip([0] + cuts, cuts + [len(lines)])):
        write_landing(spark, landing, lines[a:b], a, part)
    job = run_job(spark, landing, os.path.join(folder, "job"))
    job.flush()
    assert sorted(tuple(r) for r in job.results().collect()) == expected_windows(lines)


def test_no_input_after_flush(spark, folder):
    landing = os.path.join(folder, "landing")
    write_landing(spark, landing, TIMED_ORDERS, 0, 0)
    job = run_job(spark, landing, os.path.join(folder, "job"))
    job.flush()
    job.flush()
    assert job.results().count() == 2
    write_landing(spark, landing, ["5,cup,1,2019-12-12 00:00:30"], 6, 1)
    with pytest.raises(Exception):
        run_job(spark, landing, os.path.join(folder, "job"))
