"""Jobs over the archived change-event bus: decoding, validation, routing, reports.

The bus archive holds ``topic, partition, offset, timestamp, key, value``
rows, one per stored record; a record may be stored twice, and an event may
be delivered again under a new offset with the same log position.  Jobs here
parse each record's envelope once (:mod:`tidemark.operators.cdc`), keep
valid events each once where they count events, and report the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cdc import (
    ADD_KINDS,
    LOG_ORDER,
    CapturedTable,
    change_frame,
    event_image,
    first_copy,
    parse_envelopes,
    row_key,
    table_events,
    topic_database,
    unique_events,
    valid_events,
    with_json_object,
)
from tidemark.functions.timefmt import floor_to, utc_day_of_millis
from tidemark.operators.asof import as_of_position
from tidemark.operators.evaluate import with_parsed
from tidemark.operators.ordered import neighbor_in_group
from tidemark.operators.ranking import top_n_per_group
from tidemark.plans.catalog import (
    ACCOUNTS,
    CUSTOMERS,
    ENVELOPED_DATABASES,
    ORDERS,
    PRODUCTS,
    PRODUCTS_ON_HAND,
    TABLE_KEYS,
)
from tidemark.session import job_dir
from tidemark.sinks.tables import quarantine, result_table
from tidemark.sources.bus import archive_records, stored_records
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.recent_events import RecentEvents

# Topics carrying plain text lines rather than change events.
PEOPLE_TOPIC = "people_csv"
PLAIN_TOPICS = [PEOPLE_TOPIC]


def bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus archive ``change_topic`` of ``data_dir``."""
    return archive_records(spark, data_dir, "change_topic")


def envelopes(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """Parsed envelopes of ``topics``, or of every topic but the plain-text ones."""
    records = bus(spark, data_dir)
    if topics:
        records = records.filter(F.col("topic").isin(*topics))
    else:
        records = records.filter(~F.col("topic").isin(*PLAIN_TOPICS))
    return parse_envelopes(records, ENVELOPED_DATABASES)


def table_changes(spark: SparkSession, data_dir: str, spec: CapturedTable) -> DataFrame:
    """The change frame of one captured table, each change once."""
    return change_frame(table_events(envelopes(spark, data_dir, [spec.topic]), spec), spec)


def decoded(spark: SparkSession, data_dir: str, spec: CapturedTable) -> DataFrame:
    names = [name for name, _ in spec.output_columns()]
    frame = table_changes(spark, data_dir, spec).select(*LOG_ORDER, "kind", *names)
    return frame.orderBy(*LOG_ORDER, spec.key)


def all_unique_events(spark: SparkSession, data_dir: str, carry: list[str] | None = None) -> DataFrame:
    """Valid events of every change topic, each once, with ``key_value``."""
    return unique_events(valid_events(envelopes(spark, data_dir)), TABLE_KEYS, carry)


# ---- decoding ------------------------------------------------------------


def customer_changes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers topic as a typed change frame in log order."""
    return decoded(spark, data_dir, CUSTOMERS)


def product_changes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products topic as a typed change frame, base64 weights decoded."""
    return decoded(spark, data_dir, PRODUCTS)


def legacy_account_changes_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy accounts topic (bare payloads) as a typed change frame."""
    return decoded(spark, data_dir, ACCOUNTS)


def cdc_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records of the change topics that cannot be decoded, with the reason.

    The rejects are appended to a quarantine folder, which is returned.
    """
    env = envelopes(spark, data_dir).filter(F.col("reason").isNotNull())
    rejects = env.select("topic", "partition", "offset", "reason").dropDuplicates(["topic", "partition", "offset"])
    path = quarantine(spark, rejects, "change-events")
    return spark.read.parquet(path)


# ---- filtering and routing ----------------------------------------------


def capture_filter(records: DataFrame, databases: list[str], tables: list[str] | None = None) -> DataFrame:
    """Records whose event belongs to ``databases`` (and ``tables``, names ``db.table``).

    Only the ``source`` block is parsed (row images and the schema are
    skipped), and records of other databases are dropped before any full
    decoding.  Tombstones and values that are not JSON objects are dropped.
    """
    pre = records.filter(F.col("value").isNotNull())
    source = "source struct<db string, table string>"
    j = F.col("_j")
    src = F.when(topic_database(F.col("topic")).isin(*ENVELOPED_DATABASES), j["payload"]["source"]).otherwise(
        j["source"]
    )
    parsed = with_json_object(pre, "_j", f"payload struct<{source}>, {source}").select(
        "topic",
        "partition",
        "offset",
        src["db"].alias("db"),
        src["table"].alias("table_name"),
    )
    keep = F.col("db").isin(*databases)
    if tables:
        keep = keep & F.concat_ws(".", "db", "table_name").isin(*tables)
    return parsed.filter(keep).select("topic", "partition", "offset", "db", "table_name")


def capture_filter_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records of database ``shop`` (all its tables), each stored record once."""
    kept = capture_filter(bus(spark, data_dir), ["shop"])
    return kept.dropDuplicates(["topic", "partition", "offset"])


def write_routes(events: DataFrame, path: str) -> None:
    """Write each event to the folder of its ``route`` under ``path``.

    The events are rebalanced first: Spark joins small routes into one task
    and splits large ones, so the number of files follows the amount of data
    instead of the number of tasks times routes.
    """
    events.hint("rebalance", "route").write.partitionBy("route").parquet(path)


def topic_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events to per-table feeds ``server.db.table`` and count what each receives.

    Each route's events are written to their own folder (one partition per
    route); the counts are read back from the routed feeds.
    """
    events = all_unique_events(spark, data_dir, ["server", "op", "before", "after", "source_ts_ms"])
    routed = events.withColumn("route", F.concat_ws(".", "server", "db", "table_name"))
    path = job_dir(spark, "routed-feeds")
    write_routes(
        routed.select("route", "op", "file", "pos", "row", "key_value", "before", "after", "source_ts_ms"), path
    )
    feeds = spark.read.parquet(path)
    return feeds.groupBy("route", "op").agg(F.count(F.lit(1)).alias("events"))


def change_counts_per_table_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per table, operation and hour of source time."""
    events = all_unique_events(spark, data_dir, ["op", "source_ts_ms"])
    hour = floor_to(F.timestamp_millis("source_ts_ms"), 3600)
    return events.groupBy("db", "table_name", hour.alias("hour"), "op").agg(F.count(F.lit(1)).alias("events"))


def most_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty rows (db, table, key) with the most change events."""
    events = all_unique_events(spark, data_dir, [])
    counts = events.groupBy("db", "table_name", "key_value").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("db").asc(), F.col("table_name").asc(), F.col("key_value").asc()]
    top = counts.orderBy(*order).limit(20)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "db", "table_name", "key_value", "events"
    )


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored under two or more distinct offsets."""
    events = valid_events(envelopes(spark, data_dir)).drop("value")
    keyed = unique_events_keyed(events)
    grouped = keyed.groupBy("table_name", "file", "pos", "row", "key_value").agg(
        F.count_distinct("partition", "offset").alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.filter(F.col("deliveries") >= 2)


def deduplicated_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change topics' records without redelivered events, read and passed on as a stream."""
    job = RecentEvents(spark, job_dir(spark, "recent-events"), ENVELOPED_DATABASES, TABLE_KEYS)
    job.run(stream_table(spark, data_dir, "change_topic").where(~F.col("topic").isin(*PLAIN_TOPICS)))
    return job.passed()


def unique_events_keyed(events: DataFrame) -> DataFrame:
    """Events with ``key_value``, the primary key of their image as text."""
    return events.withColumn("key_value", row_key(TABLE_KEYS))


def capture_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of bus time minus source time, per topic.

    Quantiles are approximate (rank error below 0.01% of the count); the
    record count is exact.
    """
    records = valid_events(envelopes(spark, data_dir)).dropDuplicates(["topic", "partition", "offset"])
    lag = F.unix_millis("timestamp") - F.col("source_ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    stats = records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return stats.select(
        "topic",
        "records",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def distinct_keys_changed_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct rows changed per table and UTC day (HyperLogLog++)."""
    # copies of an event change no distinct count, so they can stay
    events = unique_events_keyed(valid_events(envelopes(spark, data_dir)))
    day = utc_day_of_millis(F.col("source_ts_ms"))
    return events.groupBy("db", "table_name", day.alias("day")).agg(
        F.approx_count_distinct("key_value", rsd=0.01).cast("double").alias("keys_approx")
    )


# ---- offsets and compaction ----------------------------------------------


def compacted_topic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record per (topic, key), as log compaction keeps it; deleted keys gone."""
    records = bus(spark, data_dir).filter(F.col("key").isNotNull())
    latest = records.groupBy("topic", "key").agg(F.max("offset").alias("offset"))
    kept = stored_records(records, latest, ["topic", "key", "offset"])
    return kept.filter(F.col("value").isNotNull()).select("topic", "key", "partition", "offset", "value")


# Offsets per block of the lag count: a saved position is compared with the
# stored offsets of its own block only; later blocks count as summaries.
LAG_BLOCK = 1 << 16


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved consumer position: the partition's last offset and the records not yet read.

    Stored offsets are de-duplicated once and summarised per block of
    ``LAG_BLOCK`` offsets.  A saved position counts the stored offsets at or
    after it in its own block plus the block counts above it, so the work
    does not multiply with the number of consumer groups.
    """
    offsets = read_table(spark, data_dir, "consumer_offsets")
    stored = (
        bus(spark, data_dir)
        .select("topic", "partition", "offset")
        .distinct()
        .withColumn("_blk", F.floor(F.col("offset") / F.lit(LAG_BLOCK)))
    )
    blocks = stored.groupBy("topic", "partition", "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.max("offset").alias("_last")
    )
    last = blocks.groupBy("topic", "partition").agg(F.max("_last").alias("last_offset"))
    marks = offsets.select(
        "group_id", "topic", "partition", "committed_offset",
        F.floor(F.col("committed_offset") / F.lit(LAG_BLOCK)).alias("_blk"),
    )
    same_block = (
        stored.join(marks, ["topic", "partition", "_blk"])
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("_in"))
    )
    later_blocks = (
        blocks.join(marks.withColumnRenamed("_blk", "_mblk"), ["topic", "partition"])
        .filter(F.col("_blk") > F.col("_mblk"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.sum("_n").alias("_after"))
    )
    keys = ["group_id", "topic", "partition"]
    return (
        offsets.join(last, ["topic", "partition"], "left")
        .join(same_block, keys, "left")
        .join(later_blocks, keys, "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "last_offset",
            (F.coalesce("_in", F.lit(0)) + F.coalesce("_after", F.lit(0))).cast("bigint").alias("unread"),
        )
    )


def read_from_offsets(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Records at or after ``group_id``'s committed offset; all records elsewhere.

    Partitions with no saved position start at the earliest record; of several
    positions for one partition the earliest counts.  The positions, one per
    topic partition, become a filter that reaches the Parquet scan, so files
    already read are skipped.
    """
    saved = offsets.filter((F.col("group_id") == group_id) & F.col("committed_offset").isNotNull())
    for topic, partition, start in saved.groupBy("topic", "partition").agg(F.min("committed_offset")).collect():
        records = records.filter(
            (F.col("topic") != topic) | (F.col("partition") != partition) | (F.col("offset") >= start)
        )
    return records


def topic_scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bus archive from group ``replica-sync``'s saved offsets, each record once."""
    offsets = read_table(spark, data_dir, "consumer_offsets")
    scanned = read_from_offsets(bus(spark, data_dir), offsets, "replica-sync")
    return scanned.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


# ---- products: snapshot plus log ------------------------------------------


def product_scan_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products as snapshot rows (``+I`` at the snapshot position) followed by later changes."""
    snapshot = read_table(spark, data_dir, "product_snapshot")
    snap_rows = snapshot.select(
        F.col("snapshot_file").alias("file"),
        F.col("snapshot_pos").alias("pos"),
        F.lit(0).alias("row"),
        F.lit(1).alias("sub"),
        F.lit("+I").alias("kind"),
        "id",
        "name",
        "description",
        "weight",
        F.lit(None).cast("string").alias("color"),
    )
    snap_at = snapshot.select(F.max(F.struct("snapshot_file", "snapshot_pos"))).scalar()
    # without snapshot rows, every logged change is later
    later = F.coalesce(F.struct("file", "pos") > snap_at, F.lit(True))
    changes = table_changes(spark, data_dir, PRODUCTS).filter(later)
    names = ["file", "pos", "row", "sub", "kind", "id", "name", "description", "weight", "color"]
    return snap_rows.unionByName(changes.select(*names))


def product_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table as one change frame: snapshot rows, then logged changes."""
    return product_scan_frame(spark, data_dir).orderBy(*LOG_ORDER, "id")


def product_capture_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product changes as add/retract rows with the name upper-cased."""
    frame = product_scan_frame(spark, data_dir)
    return frame.select(
        *LOG_ORDER,
        F.col("kind").isin(*ADD_KINDS).alias("is_add"),
        "id",
        F.upper("name").alias("name"),
        "description",
        "weight",
    )


def schema_version_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each products event, the table definition in force at its log position.

    Definitions at the same position keep the smallest history id.
    """
    history = read_table(spark, data_dir, "schema_history").filter(
        (F.col("db") == PRODUCTS.db) & (F.col("table_name") == PRODUCTS.table)
    )
    versions = history.groupBy("binlog_file", "binlog_pos").agg(
        F.min_by(F.struct("history_id", F.size("columns").alias("column_count")), "history_id").alias("definition")
    )
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    events = first_copy(
        table_events(envelopes(spark, data_dir, [PRODUCTS.topic]), PRODUCTS)
        .drop("value", "key")
        .withColumn("id", F.get_json_object(image, "$.id").cast("bigint"))
        .withColumn("image_fields", F.size(F.json_object_keys(image))),
        ["file", "pos", "row", "id"],
    ).select("file", "pos", "row", "id", "image_fields")
    matched = as_of_position(events, versions, "definition")
    return matched.select(
        "file",
        "pos",
        "row",
        "id",
        F.col("definition.history_id").alias("history_id"),
        F.col("definition.column_count").cast("int").alias("column_count"),
        F.col("image_fields").cast("int").alias("image_fields"),
    )


# ---- export and validation -------------------------------------------------


def change_line(op, db, table, before, after, ts_ms, file, pos, row):
    """One JSON text line per change event; images are embedded as sent."""
    head = F.to_json(
        F.struct(
            op.alias("op"),
            db.alias("db"),
            table.alias("table"),
            ts_ms.alias("ts_ms"),
            file.alias("file"),
            pos.alias("pos"),
            row.alias("row"),
        ),
        {"ignoreNullFields": "false"},
    )
    body = F.expr("substring(_head, 1, length(_head) - 1)")
    return head, F.concat(
        body,
        F.lit(',"before":'),
        F.coalesce(before, F.lit("null")),
        F.lit(',"after":'),
        F.coalesce(after, F.lit("null")),
        F.lit("}"),
    )


def change_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of database ``shop`` as one JSON text line, written in log order."""
    # the topic's name says which records need no parsing
    records = bus(spark, data_dir).filter(topic_database(F.col("topic")) == "shop")
    parsed = parse_envelopes(records, ENVELOPED_DATABASES).withColumnRenamed("reason", "_reason")
    # a filter on a computed reason would work out most fields of each event again
    parsed = valid_events(with_parsed(parsed, "reason", F.col("_reason")).drop("_reason"))
    events = unique_events(parsed.filter(F.col("db") == "shop"), TABLE_KEYS)
    head, line = change_line(
        F.col("op"), F.col("db"), F.col("table_name"), F.col("before"), F.col("after"), F.col("source_ts_ms"),
        F.col("file"), F.col("pos"), F.col("row"),
    )
    rows = events.withColumn("_head", head).select(
        "file", "pos", "row", "table_name", "key_value", "op", line.alias("line")
    )
    log_order = ["file", "pos", "row", "table_name", "key_value"]
    # One range-partitioned sort feeds both outputs: consecutive positions go
    # to consecutive files of the text export and of the table.
    ordered = rows.orderBy(*log_order).withColumn("part", F.spark_partition_id()).persist()
    try:
        ordered.select("line").write.text(job_dir(spark, "change-feed-text"))
        last_part = ordered.agg(F.max("part")).first()[0] or 0
        table = result_table(spark, ordered, "change-feed")
    finally:
        ordered.unpersist()
    # Files are read back in any order.  The stored range of each row puts them in
    # log order again; another orderBy would read the table twice to find new ranges.
    return table.repartitionById(last_part + 1, "part").sortWithinPartitions(*log_order).drop("part")


MISMATCH_TABLES = [CUSTOMERS, ORDERS, PRODUCTS_ON_HAND]


def before_image_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and deletes whose before-image differs from the key's previous after-image."""
    env = envelopes(spark, data_dir, [t.topic for t in MISMATCH_TABLES])
    out = None
    for spec in MISMATCH_TABLES:
        part = _mismatches(valid_events(env.filter(F.col("topic") == spec.topic)), spec)
        out = part if out is None else out.unionByName(part)
    return out


def _mismatches(events: DataFrame, spec: CapturedTable) -> DataFrame:
    before = F.from_json("before", spec.image)
    after = F.from_json("after", spec.image)
    keyed = events.drop("value", "key").withColumn(
        spec.key, F.when(F.col("op") == "d", before[spec.key]).otherwise(after[spec.key])
    )
    keyed = first_copy(keyed, ["file", "pos", "row", spec.key])
    prev = neighbor_in_group(
        keyed, [spec.key], ["file", "pos", "row"], F.struct("op", "after"), "_prev"
    ).select("*", F.col("_prev.op").alias("_prev_op"), F.col("_prev.after").alias("_prev_after"))
    checked = prev.filter(F.col("op").isin("u", "d") & F.col("_prev_op").isin("c", "r", "u"))
    names = [part.strip().split(" ")[0] for part in spec.image.split(",")]
    b = F.from_json("before", spec.image)
    a = F.from_json("_prev_after", spec.image)
    same = F.lit(True)
    for n in names:
        same = same & b[n].eqNullSafe(a[n])
    return checked.filter(~same).select(
        F.lit(spec.table).alias("table_name"),
        "file",
        "pos",
        "row",
        F.col(spec.key).cast("string").alias("key_value"),
        "op",
    )


# ---- SQL statements of some jobs, over views named after the tables, used as test oracles

COMPACTED_TOPIC_VIEW_SQL = """
SELECT topic, key, "partition", "offset", value
FROM (
  SELECT topic, key, "partition", "offset", value,
         ROW_NUMBER() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) AS rn
  FROM change_topic WHERE key IS NOT NULL
) t
WHERE rn = 1 AND value IS NOT NULL
"""

CONSUMER_LAG_SQL = """
SELECT o.group_id, o.topic, o."partition", o.committed_offset,
       (SELECT MAX(c."offset") FROM change_topic c
         WHERE c.topic = o.topic AND c."partition" = o."partition") AS last_offset,
       (SELECT COUNT(DISTINCT c."offset") FROM change_topic c
         WHERE c.topic = o.topic AND c."partition" = o."partition"
           AND c."offset" >= o.committed_offset) AS unread
FROM consumer_offsets o
"""

TOPIC_SCAN_FROM_OFFSETS_SQL = """
SELECT DISTINCT c.topic, c."partition", c."offset", timezone('UTC', c."timestamp") AS "timestamp", c.key, c.value
FROM change_topic c
LEFT JOIN (SELECT topic, "partition", committed_offset FROM consumer_offsets
           WHERE group_id = 'replica-sync') o
  ON c.topic = o.topic AND c."partition" = o."partition"
WHERE o.committed_offset IS NULL OR c."offset" >= o.committed_offset
"""

CAPTURE_FILTER_SHOP_SQL = """
SELECT DISTINCT topic, "partition", "offset", 'shop' AS db, table_name
FROM (
  SELECT topic, "partition", "offset",
         json_extract_string(value, '$.payload.source.db') AS db,
         json_extract_string(value, '$.payload.source.table') AS table_name
  FROM change_topic
  WHERE value IS NOT NULL AND split_part(topic, '.', 2) = 'shop' AND json_valid(value)
    AND json_type(value::JSON) = 'OBJECT'
) t
WHERE db = 'shop'
"""


# ---- plain CSV messages on a topic ---------------------------------------------

PEOPLE_SCHEMA = "id STRING, name STRING"


def topic_csv_decode(records: DataFrame, schema: str, sep: str = ",") -> DataFrame:
    """Decode CSV text messages of a topic into typed columns.

    Quoted fields may hold the separator and doubled quotes; a missing trailing field is NULL,
    surplus fields are ignored and padding is kept, as the CSV reader does in
    permissive mode.  The bus position columns are kept.
    """
    fields = F.from_csv(F.col("value"), schema, {"sep": sep, "mode": "PERMISSIVE", "quote": '"', "escape": '"'})
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return records.select("partition", "offset", fields.alias("_f")).select(
        "partition", "offset", *[F.col("_f")[n].alias(n) for n in names]
    )


def people_topic_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people topic read from its earliest offset, with each name upper-cased.

    The projection is written in SQL over the decoded topic, embedded as a
    DataFrame argument; the upper-cased column keeps its quoted alias.
    """
    records = bus(spark, data_dir).filter((F.col("topic") == PEOPLE_TOPIC) & F.col("value").isNotNull())
    people = topic_csv_decode(records.dropDuplicates(["partition", "offset"]), PEOPLE_SCHEMA)
    return spark.sql("SELECT `partition`, `offset`, id, upper(name) AS `u-name` FROM {people}", people=people)


# ---- bus monitoring ---------------------------------------------------------------


def hot_keys_per_topic(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per topic, the ``top`` keys holding the most stored records, with their share.

    Records stored twice count once; tombstones count (they are records of
    their key); records without a key are left out.  A key holding a large
    share of a topic lands in one partition of the bus and in one group of
    every keyed job downstream, so this report shows where skew handling is
    needed.
    """
    records = bus(spark, data_dir).filter(F.col("key").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    ranked = top_n_per_group(per_key, ["topic"], [F.col("records").desc(), F.col("key").asc()], top)
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    return ranked.join(totals, "topic").select(
        "topic",
        F.row_number().over(w).cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


# SQL statement of the hot-keys report over the change_topic table, used as a test oracle.
HOT_KEYS_PER_TOPIC_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", key FROM change_topic WHERE key IS NOT NULL
), per_key AS (
  SELECT topic, key, COUNT(*) AS records FROM rec GROUP BY topic, key
), ranked AS (
  SELECT topic, key, records,
         ROW_NUMBER() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank,
         SUM(records) OVER (PARTITION BY topic) AS total
  FROM per_key
)
SELECT topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM ranked WHERE rank <= 3
"""
