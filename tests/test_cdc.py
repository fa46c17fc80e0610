"""Change-event decoding, validation, base64 decimals and keyed replicas.

The messages below are written by hand (made up for the test), so that a
mistake shared by an encoder and the decoder cannot cancel out.
"""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.decimals import base64_unscaled_decimal
from tidemark.operators.asof import as_of_position
from tidemark.operators.cdc import CapturedTable, change_frame, parse_envelopes, valid_events
from tidemark.operators.replica import replica, version_history
from tidemark.plans.capture import capture_filter, topic_csv_decode, write_routes
from tidemark.sources.bus import starting_offsets

BUS = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
CUSTOMERS = CapturedTable("srv.inventory.customers", "inventory", "customers", "id", "id bigint, first_name string, last_name string, email string")
ACCOUNTS = CapturedTable("srv.legacy.accounts", "legacy", "accounts", "acct_no", "acct_no bigint, balance bigint", enveloped=False)


def event(op, before, after, file="binlog.000003", pos=100, row=0, db="inventory", table="customers", ts=1704067200000):
    return {
        "before": before,
        "after": after,
        "source": {"name": "srv", "db": db, "table": table, "file": file, "pos": pos, "row": row, "ts_ms": ts},
        "op": op,
        "ts_ms": ts + 5,
    }


def wrapped(ev):
    return json.dumps({"schema": {"type": "struct"}, "payload": ev})


def bus(spark, values, topic=CUSTOMERS.topic):
    rows = [(topic, 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BUS)


def cust(i, first, email="a@example.com"):
    return {"id": i, "first_name": first, "last_name": "x", "email": email}


def test_update_becomes_retraction_then_addition(spark):
    env = parse_envelopes(bus(spark, [wrapped(event("u", cust(1004, "Anne"), cust(1004, "Anne211")))]), ["inventory"])
    rows = change_frame(valid_events(env), CUSTOMERS).orderBy("sub").collect()
    assert [(r["sub"], r["kind"], r["first_name"]) for r in rows] == [(0, "-U", "Anne"), (1, "+U", "Anne211")]
    assert rows[0]["file"] == "binlog.000003" and rows[0]["pos"] == 100


def test_validation_reasons(spark):
    good = event("c", None, cust(1, "a"))
    values = [
        wrapped(good),
        wrapped(good)[:-20],  # truncated JSON
        json.dumps(good),  # shop-style database without the payload wrapper
        wrapped(dict(good, op="x")),
        wrapped(dict(good, after=None)),
        wrapped(event("d", None, None)),
        wrapped(dict(good, source={"db": "inventory", "table": "customers"})),
        "[1, 2]",
        None,  # a tombstone is not a reject
    ]
    env = parse_envelopes(bus(spark, values), ["inventory"])
    got = {r["offset"]: r["reason"] for r in env.collect()}
    assert got == {
        0: None,
        1: "bad_json",
        2: "no_payload",
        3: "bad_op",
        4: "missing_image",
        5: "missing_image",
        6: "no_position",
        7: "bad_json",
    }


GOOD = wrapped(event("c", None, cust(1, "a")))
BROKEN_TEXTS = {
    GOOD + " x": "bad_json",
    GOOD + "}": "bad_json",
    GOOD + "," + GOOD: "bad_json",
    GOOD + "] [": "bad_json",
    GOOD.replace('"', "'"): "bad_json",
    f"[{GOOD}]": "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "5": "bad_json",
    " " + GOOD + "\n": None,
    '{"payload": 5}': "no_payload",
    '{"payload": [{"op": "c"}]}': "no_payload",
    '{"payload": {}}': "bad_op",
    wrapped(event("c", None, cust(1, "a")) | {"ts_ms": "soon", "transaction": [1]}): None,
    wrapped(event("c", None, cust(1, "a"), pos="here")): "no_position",
    wrapped(event("c", None, cust(1, "a")) | {"source": 5}): "no_position",
}


def test_the_whole_text_of_an_event_counts(spark):
    records = bus(spark, list(BROKEN_TEXTS))
    got = {r["value"]: r["reason"] for r in parse_envelopes(records, ["inventory"]).collect()}
    assert got == BROKEN_TEXTS


def test_capture_filter_drops_texts_that_are_not_one_object(spark):
    values = [GOOD.replace("inventory", "shop"), GOOD.replace("inventory", "shop") + " x", GOOD, None]
    kept = capture_filter(bus(spark, values, "srv.shop.customers"), ["shop"])
    assert [(r["offset"], r["db"], r["table_name"]) for r in kept.collect()] == [(0, "shop", "customers")]


def test_files_follow_the_data_of_a_route(spark, tmp_path):
    events = spark.range(4000).selectExpr("IF(id < 3900, 'big', concat('small-', id % 3)) AS route", "id").repartition(40)
    write_routes(events, str(tmp_path / "routes"))
    assert spark.read.parquet(str(tmp_path / "routes")).count() == 4000
    assert len(list(tmp_path.glob("routes/route=*/*.parquet"))) <= 8


def test_bare_payload_topic(spark):
    values = [json.dumps(event("c", None, {"acct_no": 7, "balance": None}, db="legacy", table="accounts"))]
    env = parse_envelopes(bus(spark, values, ACCOUNTS.topic), ["inventory"])
    rows = change_frame(valid_events(env), ACCOUNTS).collect()
    assert [(r["kind"], r["acct_no"], r["balance"]) for r in rows] == [("+I", 7, None)]


def test_copies_of_one_event_give_one_change(spark):
    ev = wrapped(event("c", None, cust(1, "a")))
    env = parse_envelopes(bus(spark, [ev, ev, ev]), ["inventory"])
    assert change_frame(valid_events(env), CUSTOMERS).count() == 1


def test_replica_rules(spark):
    values = [
        wrapped(event("r", None, cust(1, "a"), file="binlog.000001", pos=154)),
        wrapped(event("r", None, cust(2, "b"), file="binlog.000001", pos=154)),
        # key-changing update: id 2 becomes id 3
        wrapped(event("u", cust(2, "b"), cust(3, "b"), pos=200)),
        wrapped(event("d", cust(1, "a"), None, pos=300)),
        # an older event delivered again after the delete must not revive id 1
        wrapped(event("u", cust(1, "a"), cust(1, "a2"), pos=250)),
        # a deleted key comes back only through a later create
        wrapped(event("c", None, cust(4, "d", email=None), pos=400)),
        wrapped(event("d", cust(4, "d", email=None), None, pos=500)),
        wrapped(event("c", None, cust(4, "d2", email=None), pos=600)),
    ]
    env = parse_envelopes(bus(spark, values), ["inventory"])
    changes = change_frame(valid_events(env), CUSTOMERS)
    got = sorted(tuple(r) for r in replica(changes, "id", ["id", "first_name", "email"]).collect())
    assert got == [(3, "b", "a@example.com"), (4, "d2", None)]
    history = version_history(changes, "id", ["first_name"]).filter("id = 4").orderBy("from_pos").collect()
    assert [(r["first_name"], r["from_pos"], r["to_pos"]) for r in history] == [("d", 400, 500), ("d2", 600, None)]


@pytest.mark.parametrize(
    "unscaled",
    [0, 1, -1, 127, 128, -128, -129, 880901, -880901, 2**31, -(2**33) + 5, 9_999_999_999, -9_999_999_999],
)
def test_base64_decimal(spark, unscaled):
    width = max(1, (unscaled.bit_length() + 8) // 8)
    text = __import__("base64").b64encode(unscaled.to_bytes(width, "big", signed=True)).decode()
    row = spark.range(1).select(base64_unscaled_decimal(F.lit(text), 10, 3).alias("w")).first()
    assert row["w"] == Decimal(unscaled).scaleb(-3)


def test_base64_decimal_null_and_junk(spark):
    df = spark.createDataFrame([(None,), ("",), ("!!",)], "t string")
    assert [r["w"] for r in df.select(base64_unscaled_decimal(F.col("t"), 10, 3).alias("w")).collect()] == [None, None, None]


def test_topic_csv_decode(spark):
    # Made-up CSV messages of a people topic.
    values = ["1,Ann Lee", '2,"Lee, Ann"', "3", " 4 , Pad ", "5,Extra,field", '6,"say ""hi"""']
    records = spark.createDataFrame([("people", 0, i, None, None, v) for i, v in enumerate(values)], BUS)
    got = {r["offset"]: (r["id"], r["name"]) for r in topic_csv_decode(records, "id STRING, name STRING").collect()}
    assert got == {
        0: ("1", "Ann Lee"),
        1: ("2", "Lee, Ann"),
        2: ("3", None),
        3: (" 4 ", " Pad "),
        4: ("5", "Extra"),
        5: ("6", 'say "hi"'),
    }


def test_starting_offsets_json(spark):
    offsets = spark.createDataFrame(
        [("g", "t1", 0, 40), ("g", "t1", 1, 7), ("other", "t2", 0, 99)],
        "group_id string, topic string, partition int, committed_offset bigint",
    )
    partitions = spark.createDataFrame([("t1", 0), ("t1", 1), ("t2", 0), ("t2", 0)], "topic string, partition int")
    assert json.loads(starting_offsets(offsets, "g", partitions)) == {"t1": {"0": 40, "1": 7}, "t2": {"0": -2}}


def test_as_of_position(spark):
    history = spark.createDataFrame(
        [("binlog.000001", 154, 1), ("binlog.000003", 4, 2), ("binlog.000003", 100, 3)],
        "binlog_file string, binlog_pos bigint, history_id bigint",
    )
    events = spark.createDataFrame(
        [
            ("binlog.000001", 100, "before any"),
            ("binlog.000001", 154, "at the first"),
            ("binlog.000002", 5, "carried from an earlier file"),
            ("binlog.000003", 4, "at the second"),
            ("binlog.000003", 50, "after the second"),
            ("binlog.000003", 200, "after the third"),
            ("binlog.000004", 1, "carried again"),
        ],
        "file string, pos bigint, note string",
    )
    got = {r["note"]: r["history_id"] for r in as_of_position(events, history, "history_id").collect()}
    assert got == {
        "before any": None,
        "at the first": 1,
        "carried from an earlier file": 1,
        "at the second": 2,
        "after the second": 2,
        "after the third": 3,
        "carried again": 3,
    }
