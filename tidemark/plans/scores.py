"""The player-score changelog received over socket connections.

Bytes of each connection are framed into records at byte 10, and each record
``KIND|name|score`` is decoded into a change of the bag of (name, score)
rows.  Jobs give each player's current total, the final bag, the live names,
the full add/retract trace of each total, and validation reports (rejected
records, retractions of absent rows, per-connection quality).

Position order is ``(conn_id, rec_no)``.  All ordered replays run in blocks
of positions (see :mod:`tidemark.operators.ordered`), so one player or
connection holding a large share of the feed does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_day
from tidemark.operators.changelog import (
    decode_records,
    final_bag,
    parse_records,
    reject_records,
    replay_bag,
)
from tidemark.operators.framing import frame_records
from tidemark.operators.ordered import sequence_positions
from tidemark.session import job_dir
from tidemark.sinks.tables import quarantine, result_table
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.feed_job import FeedJob
from tidemark.streaming.totals_job import DailyTotals

FIELDS = [("name", "string"), ("score", "int")]
ORDER = ["conn_id", "rec_no"]
# Replays order by one sequence number over all connections, so blocks of the
# scan are equal ranges of records (see sequence_positions).
POS = ["pos"]
BAG_ROW = ["name", "score"]


def feed_records_of(chunks: DataFrame) -> DataFrame:
    return frame_records(chunks).select("conn_id", "rec_no", "record")


def parsed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    records = feed_records_of(read_table(spark, data_dir, "feed_chunks"))
    return parse_records(records, FIELDS, "|")


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted score changes: conn_id, rec_no, kind, weight, name, score."""
    return decode_records(parsed_scores(spark, data_dir)).select(*ORDER, "kind", "weight", "name", "score")


def replayed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes with the copies of their row before and after each.

    The replay reads its input several times, so the decoded changes are
    written first: the feed is framed and decoded once.
    """
    changes = result_table(spark, score_changes(spark, data_dir), "score-changes")
    return replay_bag(sequence_positions(changes, "conn_id", "rec_no"), BAG_ROW, POS)


def totals_from_bag(bag: DataFrame) -> DataFrame:
    """Per name, the sum of its remaining scores (64-bit)."""
    return bag.groupBy("name").agg(
        F.sum(F.col("score").cast("bigint") * F.col("copies")).alias("total")
    )


def records_ready_by_day(chunks: DataFrame) -> DataFrame:
    """Per connection, how many records are complete after each UTC day: conn_id, ready[(day, upto)].

    A record is complete once all chunks up to its delimiter have arrived, so
    a chunk counts from the latest day among itself and the chunks before it.
    The array has one entry for each day on which the connection moved on.
    """
    text = F.decode("payload", "ISO-8859-1")
    sizes = chunks.select(
        "conn_id",
        "chunk_no",
        utc_day(F.col("received_at")).alias("day"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).alias("records"),
    )
    firsts = sizes.groupBy("conn_id", "day").agg(F.min("chunk_no").alias("first"))
    firsts = firsts.groupBy("conn_id").agg(F.collect_list(F.struct("day", "first")).alias("firsts"))
    begun = F.filter("firsts", lambda x: x["first"] <= F.col("chunk_no"))
    ready = sizes.join(firsts, "conn_id").withColumn("day", F.array_max(begun)["day"])
    per_day = ready.groupBy("conn_id", "day").agg(F.sum("records").alias("records"))
    upto = F.sum("records").over(Window.partitionBy("conn_id").orderBy("day"))
    return (
        per_day.select("conn_id", F.struct("day", upto.alias("upto")).alias("entry"))
        .groupBy("conn_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("ready"))
    )


# ---- jobs ----------------------------------------------------------------


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame the received bytes into records, reading the chunk folder as a stream.

    A record may continue in a later micro-batch: each connection's open
    piece is carried in the job's state and closed when the input ends.
    """
    job = FeedJob(spark, job_dir(spark, "feed-records"), FIELDS, "|", replay=False)
    job.run(stream_table(spark, data_dir, "feed_chunks"))
    job.flush()
    return job.records().select("conn_id", "rec_no", "record")


def score_changelog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted score records as a typed change frame."""
    return score_changes(spark, data_dir)


def score_changelog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable score records with the first failing reason, kept in quarantine."""
    rejects = reject_records(parsed_scores(spark, data_dir)).select(*ORDER, "record", "reason")
    path = quarantine(spark, rejects, "score-records")
    return spark.read.parquet(path)


def score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end score job: frame, decode, quarantine, replay, total, write."""
    # Framing and decoding feed both the quarantine and the totals: keep them
    # (recomputed from the chunks if an executor is lost).
    parsed = parsed_scores(spark, data_dir).persist()
    try:
        quarantine(spark, reject_records(parsed).select(*ORDER, "record", "reason"), "score-records")
        changes = decode_records(parsed).select(*ORDER, "kind", "weight", "name", "score")
        changes = sequence_positions(changes, "conn_id", "rec_no")
        bag = final_bag(replay_bag(changes, BAG_ROW, POS), BAG_ROW, POS)
        return result_table(spark, totals_from_bag(bag), "score-totals")
    finally:
        parsed.unpersist()


def score_bag_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final bag of (name, score) rows with their number of copies."""
    return final_bag(replayed_scores(spark, data_dir), BAG_ROW, POS)


def live_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with at least one row left in the final bag."""
    return score_bag_materialize(spark, data_dir).select("name").distinct()


def score_orphan_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retractions of rows that have no copy present when they arrive."""
    replayed = replayed_scores(spark, data_dir)
    orphans = replayed.filter((F.col("weight") < 0) & (F.col("count_before") == 0))
    return orphans.select(*ORDER, "kind", "name", "score")


def score_retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of each player's total as add/retract rows, produced by a stream.

    Chunk files are read with ``readStream``; each micro-batch frames its
    records, replays them against the bag carried from earlier batches and
    appends its add/retract rows, and the checkpoint makes the run
    restartable.
    """
    job = FeedJob(spark, job_dir(spark, "score-trace"), FIELDS, "|", replay=True)
    job.run(stream_table(spark, data_dir, "feed_chunks"))
    job.flush()
    return job.trace().select(*ORDER, "sub", "is_add", "name", "total")


def score_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each UTC day of received bytes, the players whose total changed that day.

    The feed is framed as a stream of landed files.  Each record then counts
    from the day on which its connection's bytes were complete up to its end
    (a last record without delimiter from the last day of all), and takes its
    place in position order even if records after it were applied before.
    A player without rows left gets a null total.
    """
    feed = FeedJob(spark, job_dir(spark, "score-days-feed"), FIELDS, "|", replay=False)
    feed.run(stream_table(spark, data_dir, "feed_chunks"))
    feed.flush()
    chunks = read_table(spark, data_dir, "feed_chunks")
    last_day = chunks.agg(utc_day(F.max("received_at"))).first()[0]
    done = F.filter("ready", lambda x: x["upto"] > F.col("rec_no"))
    # A hash join needs no sorted changes: the only sort is the one by day, for writing.
    changes = (
        decode_records(parse_records(feed.records(), FIELDS, "|"))
        .join(records_ready_by_day(chunks).hint("shuffle_hash"), "conn_id")
        .select(*ORDER, "weight", *BAG_ROW, F.coalesce(F.get(done, F.lit(0))["day"], F.lit(last_day)).alias("day"))
    )
    # One folder for each day, so that a day's step reads its own changes only.
    changes = result_table(spark, changes, "score-changes-by-day", ["day"])
    totals = DailyTotals(spark, job_dir(spark, "score-days"))
    # One step per calendar day of the feed.
    for (day,) in changes.select("day").distinct().orderBy("day").collect():
        totals.process(changes.where(F.col("day") == F.lit(day)), day)
    return totals.changed_totals()


def score_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players with the highest current total (ties by name bytes)."""
    bag = final_bag(replayed_scores(spark, data_dir), BAG_ROW, POS)
    totals = totals_from_bag(bag)
    order = [F.col("total").desc(), F.col("name").asc()]
    # A top-k: each task keeps its ten best and only those are merged.
    top = totals.orderBy(*order).limit(10)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "name", "total")


def feed_connection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: chunks, bytes, records, accepted/rejected and CR-terminated records."""
    chunks = read_table(spark, data_dir, "feed_chunks")
    per_chunk = chunks.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("bytes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    parsed = parse_records(frame_records(chunks), FIELDS, "|")
    per_record = parsed.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("record").endswith("\r"), F.lit(1))).alias("cr_records"),
    )
    joined = per_chunk.join(per_record, "conn_id", "left")
    return joined.select(
        "conn_id",
        "chunks",
        "bytes",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.coalesce("cr_records", F.lit(0)).alias("cr_records"),
        "first_received",
        "last_received",
    )
