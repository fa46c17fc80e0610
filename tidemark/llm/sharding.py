"""Dealing documents to shards so that every shard has the corpus's mixture.

Rows are shuffled within each source by a seeded hash.  A row's rank, divided by
its source's size, says how far into its source it stands.  Sorting all rows by
that fraction interleaves the sources in proportion, and cutting the order into
equal runs gives shards that differ by at most one row.

Ranks come from counts: rows fall into about sqrt(n) buckets, the counts of
earlier buckets are added up, and rows are numbered within their bucket only.
No task sorts more than about sqrt(n) rows together, however large a source is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table


def _numbered(rows: DataFrame, groups: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Adds _rank, a row's number from 0 within ``groups`` by ``bucket`` and ``order``, and _size, the group's rows."""
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy(*groups, bucket).agg(F.count("*").alias("_rows"))
    counts = counts.select(
        *groups, bucket, (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(whole).alias("_size"),
    )
    own = F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(*order))
    return rows.join(counts, [*groups, bucket]).withColumn("_rank", F.col("_before") + own - 1).drop("_before")


def interleave(
    spark: SparkSession, docs: DataFrame, shards: int = 16, source_col: str = "source", id_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``docs`` with the shard of each row and its place there (slot, from 0 without gaps).

    Columns of these names are replaced.  A null source is a source of its own.
    Rows that share an id are dealt one by one.  All columns of ``docs`` travel
    along, so pass only those that the shards need.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    buckets = max(1, math.isqrt(total))
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.withColumns({"_stratum": stratum, "_key": F.xxhash64(F.lit(seed), F.col(id_col))})
    rows = rows.withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    ranked = _numbered(rows, ["_stratum"], "_bucket", ["_key", id_col])
    # each source starts at a point of its own, else all sources of one row would share a place
    start = F.pmod(F.xxhash64(F.lit(seed), "_stratum"), F.lit(1 << 30)) / F.lit(1 << 30)
    ranked = ranked.withColumn("_part", (F.col("_rank") + start) / F.col("_size"))
    ranked = ranked.withColumn("_bucket", F.floor(F.col("_part") * buckets)).drop("_rank", "_size")
    ranked = stored(spark, ranked, "interleaved-rows")
    placed = _numbered(ranked, [], "_bucket", ["_part", "_stratum", "_key", id_col])
    shard = _quotient(F.col("_rank") * shards, total)
    first = _quotient(F.col("shard") * total + shards - 1, shards)
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first).select(
        *docs.columns, "shard", "slot"
    )


def _quotient(value: Column, divisor: int) -> Column:
    """Whole-number division of numbers that are not negative."""
    return ((value - value % max(divisor, 1)) / max(divisor, 1)).cast("bigint")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 16 shards, with the size and checksum of their texts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
