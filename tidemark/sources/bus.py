"""Message-bus records: a live Kafka topic or its Parquet archive, same columns.

Every job over the bus expects ``topic, partition, offset, timestamp, key,
value`` with ``key`` and ``value`` as text.  :func:`archive_records` and
:func:`archive_stream` read a Parquet archive of stored records;
:func:`kafka_records` reads a live topic through Spark's Kafka source (the
``spark-sql-kafka`` package must be on the classpath) and projects it to the
same columns, so the decoders and replicas run unchanged on either.

A consumer group's saved positions become Kafka ``startingOffsets`` with
:func:`starting_offsets`; for the archive, the same positions are applied
as per-partition filters.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table, stream_table

BUS_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def archive_records(spark: SparkSession, data_dir: str, name: str = "change_topic") -> DataFrame:
    """Stored bus records from a Parquet archive table."""
    return read_table(spark, data_dir, name).select(*BUS_COLUMNS)


def archive_stream(spark: SparkSession, data_dir: str, name: str = "change_topic") -> DataFrame:
    """The archive's files as a stream, in the bus columns."""
    return stream_table(spark, data_dir, name).select(*BUS_COLUMNS)


def stored_records(records: DataFrame, chosen: DataFrame, place: list[str]) -> DataFrame:
    """The records that ``chosen`` names by the columns ``place``, each once, with its other columns.

    Record texts are large.  Choosing records by an aggregation that carries the
    texts sorts all of an input split in one task; here the choice is made on
    small columns, and texts are only sorted after they are dealt out.  The
    number of partitions is explicit because Spark would join partitions by
    their compressed size, which for such texts is a small part of the memory.
    """
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(partitions, *place).join(chosen, place, "inner").dropDuplicates(place)


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting: str = "earliest",
    streaming: bool = True,
) -> DataFrame:
    """Records of live Kafka ``topics`` in the bus columns.

    ``starting`` is ``earliest``, ``latest`` or a JSON text of per-partition
    offsets such as :func:`starting_offsets` builds.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def starting_offsets(offsets: DataFrame, group_id: str, partitions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from a consumer group's saved positions.

    ``offsets`` has ``group_id, topic, partition, committed_offset`` and
    ``partitions`` lists every ``(topic, partition)`` to read; Kafka needs a
    position for each of them.  A partition without a saved position starts
    at the earliest record (-2).  One row per topic partition reaches the
    driver.
    """
    saved = offsets.filter(F.col("group_id") == group_id).select("topic", "partition", "committed_offset")
    rows = (
        partitions.select("topic", "partition")
        .distinct()
        .join(saved, ["topic", "partition"], "left")
        .select("topic", "partition", F.coalesce("committed_offset", F.lit(-2)).alias("start"))
        .collect()
    )
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(out, sort_keys=True) if out else "earliest"
