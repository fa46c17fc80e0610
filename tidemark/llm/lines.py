"""Dropping lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  Spark counts in how many documents each key occurs.  The keys that reach
the limit go into an index of shards: a minimal perfect hash gives each key its
place in a fingerprint array and a count array.  Documents then probe those
arrays where they are read, so no line is shuffled or joined to drop it.

Keys are compared by 128-bit hashes.  The index holds 16 bytes a frequent key
and lies in the shared work folder; a task reads the shards it needs and keeps
a few of them in memory.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.perfecthash import PerfectHash
from tidemark.llm.tables import appended, stored, with_columns
from tidemark.session import job_dir
from tidemark.sources.tables import read_table

#: What :func:`repeated_line_report` computes, in SQL over the documents table.
REPEATED_LINE_REPORT_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS n
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(shared.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (shared.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

WHITE_SPACE = b" \t\n\v\f\r"
SHARD_KEYS = 1_000_000
SHARDS_IN_MEMORY = 8


def _keys(lines: list[bytes]) -> np.ndarray:
    """The two 64-bit halves of each line's key hash, a row for each line."""
    digests = [xxhash.xxh3_128_digest(line.lower().strip(WHITE_SPACE)) for line in lines]
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def frequent_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Key hashes (high, low) of lines found in at least ``min_docs`` rows, with that count."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0):
                lines = {x.strip(WHITE_SPACE) for x in (text.as_py() or "").encode().lower().split(b"\n")}
                if kept := [x for x in lines if _long_enough(x, min_chars)]:
                    found.append(_keys(kept))
            both = np.concatenate(found).view(np.int64) if found else np.empty((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["high", "low"])

    counted = docs.select(text_col).mapInArrow(keys, "high bigint, low bigint").groupBy("high", "low")
    return counted.agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def write_line_index(frequent: DataFrame, path: str, shard_keys: int = SHARD_KEYS) -> int:
    """Write the index of ``frequent`` under ``path``, a folder for each shard; returns their number."""
    shards = -(-frequent.count() // shard_keys)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        high = rows["high"].to_numpy().view(np.uint64)
        low = rows["low"].to_numpy().view(np.uint64)
        keys = high ^ low
        index = PerfectHash.build(keys)
        place = index.numbers(keys)
        prints, counts = np.empty((len(keys), 2), np.uint64), np.empty(len(keys), np.int64)
        prints[place], counts[place] = np.stack([high, low], 1), rows["docs"]
        arrays = [*index, prints, counts]
        return pd.DataFrame([[rows["shard"].iloc[0], *(a.tobytes() for a in arrays)]])

    if shards:
        schema = "shard bigint, bits binary, before binary, levels binary, prints binary, counts binary"
        (
            frequent.withColumn("shard", F.pmod("high", F.lit(shards)))
            .groupBy("shard")
            .applyInPandas(build, schema)
            .write.partitionBy("shard")
            .parquet(path)
        )
    return shards


@functools.lru_cache(SHARDS_IN_MEMORY)
def _shard(path: str, number: int) -> tuple[PerfectHash, np.ndarray] | None:
    """A shard's hash and fingerprints, or None where no key fell into it."""
    store, root = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path).replace("s3a://", "s3://"))
    folder = f"{root}/shard={number}"
    if store.get_file_info(folder).type == fs.FileType.NotFound:
        return None
    (row,) = pq.read_table(folder, filesystem=store, partitioning=None).to_pylist()
    index = PerfectHash(*(np.frombuffer(row[c], t) for c, t in (("bits", "<u8"), ("before", "<i8"), ("levels", "<i8"))))
    return index, np.frombuffer(row["prints"], "<u8").reshape(-1, 2)


def _frequent(keys: np.ndarray, path: str, shards: int) -> np.ndarray:
    """Which of ``keys`` are in the index."""
    found = np.zeros(len(keys), bool)
    owner = keys[:, 0].view(np.int64) % shards if shards else np.empty(0, np.int64)
    for number in np.unique(owner).tolist():
        if (shard := _shard(path, number)) is None:
            continue
        index, prints = shard
        rows = np.flatnonzero(owner == number)
        place = index.numbers(keys[rows, 0] ^ keys[rows, 1])
        found[rows] = (place >= 0) & (prints[place] == keys[rows]).all(axis=1)
    return found


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` documents.

    The lines that stay are joined by line feeds.  ``n_lines`` counts a text's
    lines before dropping and ``n_dropped`` those dropped; the two replace
    columns of those names.  A null or empty text is one empty line and comes
    back empty.  Keys under ``min_chars`` code points never count as repeated.
    """
    path = job_dir(spark, "line-index")
    frequent = stored(spark, frequent_lines(docs, text_col, min_docs, min_chars), "frequent-lines")
    shards = write_line_index(frequent, path)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [(text.as_py() or "").split("\n") for text in batch.column(at)]
            keys = _keys([line.encode() for lines in texts for line in lines])
            repeated = _frequent(keys, path, shards)
            kept, dropped, first = [], [], 0
            for lines in texts:
                own = repeated[first : first + len(lines)]
                first += len(lines)
                dropped.append(int(own.sum()))
                kept.append("\n".join(x for x, gone in zip(lines, own.tolist(), strict=True) if not gone))
            batch = batch.set_column(at, batch.schema.field(at), pa.array(kept, batch.schema.field(at).type))
            yield with_columns(
                batch, {"n_lines": pa.array(map(len, texts), pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            )

    return docs.mapInArrow(probe, appended(docs.schema, "n_lines bigint, n_dropped bigint"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
