"""Framing, decoding and replay of the kind-prefixed score changelog."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.changelog import (
    changelog_sum,
    decode_records,
    final_bag,
    group_changes,
    parse_records,
    reject_records,
    replay_bag,
    retract_stream,
)
from tidemark.operators.framing import frame_records
from tidemark.operators.ordered import exclusive_sums, sequence_positions
from tidemark.streaming import feed_job
from tidemark.streaming.feed_job import FeedJob

FIELDS = [("name", "string"), ("score", "int")]
ORDER = ["conn_id", "rec_no"]
CHUNK_SCHEMA = "conn_id bigint, chunk_no int, payload binary"


def chunks_of(spark, streams: dict[int, bytes], sizes=(3, 1, 7)):
    """Cut each connection's bytes into chunks of varying size."""
    rows = []
    for conn, data in streams.items():
        i, n = 0, 0
        while i < len(data):
            size = sizes[n % len(sizes)]
            rows.append((conn, n, bytearray(data[i : i + size])))
            i += size
            n += 1
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def framed(spark, streams, block_size=2, sizes=(3, 1, 7)):
    df = frame_records(chunks_of(spark, streams, sizes), block_size=block_size)
    return sorted((r["conn_id"], r["rec_no"], r["record"]) for r in df.collect())


def expected_frames(streams):
    out = []
    for conn, data in streams.items():
        pieces = data.split(b"\n")
        if pieces[-1] == b"":
            pieces = pieces[:-1]
        out += [(conn, i, p.decode()) for i, p in enumerate(pieces)]
    return sorted(out)


def test_framing_spans_chunks_and_keeps_empty_records(spark):
    streams = {
        1: b"INSERT|Alice|12\nINSERT|Bob|5\n\nDELETE|Alice|12\nINSERT|Alice|18",
        2: b"\n\nabc\r\n",
        3: "UPDATE_AFTER|Zoë|7\n".encode(),
    }
    assert framed(spark, streams) == expected_frames(streams)


def test_framing_last_piece_only_when_not_empty(spark):
    got = framed(spark, {5: b"a\nb\n"}, sizes=(1,))
    assert got == [(5, 0, "a"), (5, 1, "b")]
    got = framed(spark, {5: b"a\nb"}, sizes=(2,))
    assert got == [(5, 0, "a"), (5, 1, "b")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"\n", b"xy", "é".encode(), b"\r"]), min_size=1, max_size=30))
def test_framing_matches_split(spark, parts):
    data = b"".join(parts)
    assert framed(spark, {9: data}, block_size=3, sizes=(2, 5, 1)) == expected_frames({9: data})


# Edge cases of the decoder: the records are made up for the test.
DECODER_CASES = [
    ("INSERT|n|7|x", None, ("+I", "n", 7)),
    ("INSERT||7", None, ("+I", "", 7)),
    ("INSERT|n|+7", None, ("+I", "n", 7)),
    ("UPDATE_AFTER|n|7", None, ("+U", "n", 7)),
    ("UPDATE_BEFORE|n|-7", None, ("-U", "n", -7)),
    ("DELETE|n|0007", None, ("-D", "n", 7)),
    ("insert|n|7", "bad_kind", None),
    ("", "bad_kind", None),
    ("|||", "bad_kind", None),
    ("INSERT|n", "missing_field", None),
    ("INSERT|n|", "missing_field", None),
    ("INSERT|n| 7", "bad_value", None),
    ("INSERT|n|7\r", "bad_value", None),
    ("INSERT|n|2147483648", "bad_value", None),
    ("INSERT|n|-2147483648", None, ("+I", "n", -2147483648)),
    ('INSERT|"a|b"|7', "bad_value", None),
    ("INSERT|n|7.0", "bad_value", None),
    ("INSERT|n|٣", "bad_value", None),
]


def test_decoder_edge_cases(spark):
    records = spark.createDataFrame(
        [(i, text) for i, (text, _, _) in enumerate(DECODER_CASES)], "rec_no bigint, record string"
    )
    parsed = parse_records(records, FIELDS, "|")
    got = {r["rec_no"]: r for r in parsed.collect()}
    for i, (text, reason, change) in enumerate(DECODER_CASES):
        row = got[i]
        assert row["reason"] == reason, text
        if change:
            assert (row["kind"], row["name"], row["score"]) == change, text
    assert decode_records(parsed).count() + reject_records(parsed).count() == len(DECODER_CASES)


def test_unsupported_field_type_is_refused(spark):
    records = spark.createDataFrame([(0, "INSERT|a|1")], "rec_no bigint, record string")
    with pytest.raises(ValueError):
        parse_records(records, [("name", "string"), ("score", "double")], "|")


def changes_frame(spark, seq):
    rows = [(0, i, kind, 1 if kind in ("+I", "+U") else -1, name, score) for i, (kind, name, score) in enumerate(seq)]
    return spark.createDataFrame(rows, "conn_id bigint, rec_no bigint, kind string, weight int, name string, score int")


def walk(seq):
    bag, rows_of, total_of, trace, orphans = Counter(), Counter(), Counter(), [], []
    for i, (kind, name, score) in enumerate(seq):
        if kind in ("+I", "+U"):
            bag[(name, score)] += 1
            d = 1
        elif bag[(name, score)]:
            bag[(name, score)] -= 1
            d = -1
        else:
            orphans.append(i)
            continue
        rb, tb = rows_of[name], total_of[name]
        rows_of[name] += d
        total_of[name] += d * score
        if rb == 0:
            trace.append((i, 1, True, name, total_of[name]))
        elif rows_of[name] == 0:
            trace.append((i, 0, False, name, tb))
        elif total_of[name] != tb:
            trace += [(i, 0, False, name, tb), (i, 1, True, name, total_of[name])]
    return {k: v for k, v in bag.items() if v}, orphans, trace


def test_score_changelog_example(spark):
    seq = [("+I", "Alice", 12), ("+I", "Bob", 5), ("-D", "Alice", 12), ("+I", "Alice", 18)]
    replayed = replay_bag(changes_frame(spark, seq), ["name", "score"], ORDER, block_size=2)
    bag = {(r["name"], r["score"]): r["copies"] for r in final_bag(replayed, ["name", "score"], ORDER).collect()}
    assert bag == {("Alice", 18): 1, ("Bob", 5): 1}
    trace = retract_stream(group_changes(replayed, "name", "score", ORDER, 2), "name", ORDER)
    got = sorted((r["rec_no"], r["sub"], r["is_add"], r["name"], r["total"]) for r in trace.collect())
    assert got == [(0, 1, True, "Alice", 12), (1, 1, True, "Bob", 5), (2, 0, False, "Alice", 12), (3, 1, True, "Alice", 18)]


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["+I", "-D", "+U", "-U"]), st.sampled_from(["a", "b", "A"]), st.sampled_from([1, 2, 0])),
        min_size=1,
        max_size=40,
    )
)
def test_replay_matches_sequential_walk(spark, seq):
    replayed = replay_bag(changes_frame(spark, seq), ["name", "score"], ORDER, block_size=3).cache()
    bag, orphans, trace = walk(seq)
    got_bag = {(r["name"], r["score"]): r["copies"] for r in final_bag(replayed, ["name", "score"], ORDER).collect()}
    assert got_bag == bag
    got_orphans = sorted(r["rec_no"] for r in replayed.filter("weight < 0 AND count_before = 0").collect())
    assert got_orphans == orphans
    got_trace = retract_stream(group_changes(replayed, "name", "score", ORDER, 3), "name", ORDER)
    assert sorted((r["rec_no"], r["sub"], r["is_add"], r["name"], r["total"]) for r in got_trace.collect()) == sorted(trace)
    replayed.unpersist()


def test_hot_name_spread_over_blocks(spark):
    rng = random.Random(7)
    seq = [(rng.choice(["+I", "-D"]), "hot", rng.choice([1, 2])) for _ in range(300)]
    seq += [("+I", "cold", 3)]
    replayed = replay_bag(changes_frame(spark, seq), ["name", "score"], ORDER, block_size=16)
    bag, _, _ = walk(seq)
    got = {(r["name"], r["score"]): r["copies"] for r in final_bag(replayed, ["name", "score"], ORDER).collect()}
    assert got == bag


def test_feed_stream_carries_records_and_bag_across_batches(spark, folder):
    # Made-up score records; several span the file boundaries below.
    streams = {
        1: b"INSERT|Alice|12\nINSERT|Bob|5\nDELETE|Alice|12\nINSERT|Alice|18\nDELETE|Carl|1\n",
        # the last record of this connection has no delimiter: it ends when connection 3 starts
        2: b"INSERT|Alice|3\nbad record\nUPDATE_BEFORE|Alice|18\nUPDATE_AFTER|Alice|20\nINSERT|Dee|4",
        3: b"DELETE|Dee|4\nINSERT|Eve|1\n\nINSERT|Eve|2",
    }
    chunks = chunks_of(spark, streams, sizes=(5, 9, 2)).collect()
    landing = os.path.join(folder, "landing")
    cuts = [0, len(chunks) // 3, 2 * len(chunks) // 3, len(chunks)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        rows = [tuple(r) for r in chunks[a:b]]
        spark.createDataFrame(rows, CHUNK_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={part}"))
    job = FeedJob(spark, os.path.join(folder, "job"), FIELDS, "|", replay=True)
    stream = (
        spark.readStream.schema(CHUNK_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )
    job.run(stream)
    job.flush()
    got = sorted((r["conn_id"], r["rec_no"], r["record"]) for r in job.records().collect())
    assert got == expected_frames(streams)

    seq = []
    for conn, rec, text in expected_frames(streams):
        parts = text.split("|")
        kinds = {"INSERT": "+I", "DELETE": "-D", "UPDATE_BEFORE": "-U", "UPDATE_AFTER": "+U"}
        if parts[0] in kinds and len(parts) >= 3:
            seq.append(((conn, rec), (kinds[parts[0]], parts[1], int(parts[2]))))
    bag, orphans, trace = walk([change for _, change in seq])
    positions = [pos for pos, _ in seq]
    want_trace = sorted(positions[i] + (sub, is_add, name, total) for i, sub, is_add, name, total in trace)
    got_trace = sorted((r["conn_id"], r["rec_no"], r["sub"], r["is_add"], r["name"], r["total"]) for r in job.trace().collect())
    assert got_trace == want_trace
    assert {(r["name"], r["score"]): r["copies"] for r in job.bag().collect()} == bag
    assert sorted((r["conn_id"], r["rec_no"]) for r in job.orphans().collect()) == [positions[i] for i in orphans]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from([1, 2, -3, 0])), min_size=1, max_size=30))
def test_weighted_sum_equals_replay_on_well_formed_logs(spark, adds):
    # Insert every row, then delete every second one: a log that never retracts an absent row.
    seq = [("+I", name, score) for name, score in adds]
    seq += [("-D", name, score) for name, score in adds[::2]]
    frame = changes_frame(spark, seq)
    got = {r["name"]: (r["rows"], r["total"]) for r in changelog_sum(frame, ["name"], "score").collect()}
    bag, _, _ = walk(seq)
    want = {}
    for (name, score), copies in bag.items():
        rows, total = want.get(name, (0, 0))
        want[name] = (rows + copies, total + copies * score)
    assert got == want


def test_sequence_positions_follow_connection_order(spark):
    rows = [(c, r) for c, n in [(7, 3), (2, 1), (40, 2), (-5, 2)] for r in range(n)]
    df = spark.createDataFrame(rows, "conn_id bigint, rec_no bigint")
    got = sorted((r["pos"], r["conn_id"], r["rec_no"]) for r in sequence_positions(df, "conn_id", "rec_no", block_size=2).collect())
    assert [(c, r) for _, c, r in got] == sorted(rows)
    assert len({p for p, _, _ in got}) == len(rows)


def test_running_sums_count_every_row_of_a_shared_position(spark):
    rows = [("a", 0, v) for v in (5, 7, 11, None)] + [("a", 3, 1), ("a", 9, 2)]
    df = spark.createDataFrame(rows, "name string, pos bigint, v bigint")
    for block in (1, 4, 100):
        out = exclusive_sums(df, ["name"], ["pos"], {"v": F.col("v")}, block).filter("pos > 0")
        assert {r["pos"]: r["v_before"] for r in out.collect()} == {3: 23, 9: 24}


def test_a_replay_looks_up_the_stored_bag_once(spark, folder, monkeypatch):
    leaves = []

    def replayed(changes, *args):
        found = changes._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves.append({found.apply(i).nodeName().split(" ")[0] for i in range(found.size())})
        return replay_bag(changes, *args)

    monkeypatch.setattr(feed_job, "replay_bag", replayed)
    job = FeedJob(spark, os.path.join(folder, "job"), FIELDS, "|", replay=True)
    job.process(chunks_of(spark, {1: b"INSERT|a|1\nINSERT|a|1\nINSERT||2\nother\n"}, sizes=(99,)), 0)
    job.process(chunks_of(spark, {2: b"DELETE|a|1\nDELETE|b|1\nDELETE||2\n"}, sizes=(99,)), 1)
    assert leaves == [{"InMemoryRelation"}] * 2
    assert sorted((r["conn_id"], r["rec_no"], r["is_add"], r["name"], r["total"]) for r in job.trace().collect()) == [
        (1, 0, True, "a", 1), (1, 1, False, "a", 1), (1, 1, True, "a", 2), (1, 2, True, "", 2),
        (2, 0, False, "a", 2), (2, 0, True, "a", 1), (2, 2, False, "", 2),
    ]
    assert [(r["name"], r["score"], r["copies"]) for r in job.bag().collect()] == [("a", 1, 1)]
