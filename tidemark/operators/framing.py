"""Framing byte feeds into delimited text records.

A connection's bytes arrive as numbered chunks.  Concatenated in chunk order
they form a stream of records separated by one delimiter byte (10 by
default); a record may span chunks and the last one may lack its delimiter.

The connection is never concatenated in one place.  Each chunk is decoded as
ISO-8859-1, which maps every byte to one character, so splitting the text at
the delimiter character splits the bytes exactly; pieces are encoded back to
bytes before the record is assembled and read as UTF-8.  A record's number is
the count of delimiters before it in the connection, a running sum over
chunks computed with :func:`tidemark.operators.ordered.exclusive_sums`, so a
connection that carries a large share of all chunks is still spread over
many tasks.  Only the first and last piece of a chunk can belong to a record
that spans chunks; these are grouped by record number, all others are records
as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import DEFAULT_BLOCK, exclusive_sums


def frame_pieces(
    chunks: DataFrame,
    conn: str = "conn_id",
    chunk_no: str = "chunk_no",
    payload: str = "payload",
    delimiter: int = 10,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Split each connection's bytes into pieces ``(conn_id, rec_no, record_bytes, closed)``.

    A piece followed by a delimiter is ``closed``; each connection also has
    exactly one open piece, the bytes after its last delimiter (possibly
    empty), which a later chunk may continue.
    """
    if not 0 <= delimiter <= 127:
        raise ValueError("the delimiter must be a single ASCII byte")
    pattern = "\\x{%x}" % delimiter

    text = chunks.select(
        F.col(conn).alias("conn_id"),
        F.col(chunk_no).alias("chunk_no"),
        F.split(F.decode(F.col(payload), "ISO-8859-1"), pattern, -1).alias("pieces"),
    ).withColumn("n_delims", F.size("pieces") - 1)

    numbered = exclusive_sums(
        text, ["conn_id"], ["conn_id", "chunk_no"], {"delims": F.col("n_delims")}, block_size
    ).withColumnRenamed("delims_before", "first_rec")

    n, first, pieces = F.col("n_delims"), F.col("first_rec"), F.col("pieces")

    def piece(number: Column, text: Column, closed: Column) -> Column:
        return F.struct(number.cast("bigint").alias("rec_no"), text.alias("piece"), closed.alias("closed"))

    inner = numbered.filter(n > 1).select(
        "conn_id", first.alias("first_rec"), F.posexplode(F.slice(pieces, F.lit(2), n - 1)).alias("j", "piece")
    )
    whole = inner.select(
        "conn_id",
        (F.col("first_rec") + F.col("j") + 1).cast("bigint").alias("rec_no"),
        F.encode("piece", "ISO-8859-1").alias("record_bytes"),
        F.lit(True).alias("closed"),
    )
    head = piece(first, pieces[0], n > 0)
    tail = piece(first + n, F.get(pieces, n), F.lit(False))
    edges = numbered.select("conn_id", "chunk_no", F.inline(F.when(n > 0, F.array(head, tail)).otherwise(F.array(head))))
    joined = edges.groupBy("conn_id", "rec_no").agg(
        F.sort_array(F.collect_list(F.struct("chunk_no", "piece"))).alias("parts"), F.max("closed").alias("closed")
    )
    return whole.unionByName(
        joined.select(
            "conn_id",
            "rec_no",
            F.encode(F.array_join(F.col("parts.piece"), ""), "ISO-8859-1").alias("record_bytes"),
            "closed",
        )
    )


def as_records(pieces: DataFrame) -> DataFrame:
    """``conn_id, rec_no, record`` (UTF-8 text) and ``record_bytes`` of pieces."""
    return pieces.select("conn_id", "rec_no", F.col("record_bytes").cast("string").alias("record"), "record_bytes")


def frame_records(
    chunks: DataFrame,
    conn: str = "conn_id",
    chunk_no: str = "chunk_no",
    payload: str = "payload",
    delimiter: int = 10,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Split each connection's byte stream into records ``(conn_id, rec_no, record)``.

    Each piece before a delimiter is a record, empty ones included; the piece
    after the last delimiter is a record only if it is not empty (the input
    is complete).  Bytes are kept exactly (a carriage return before the
    delimiter stays).  ``record`` is the piece read as UTF-8; ``record_bytes``
    keeps the raw bytes.
    """
    pieces = frame_pieces(chunks, conn, chunk_no, payload, delimiter, block_size)
    # An unterminated piece is a record only when it holds bytes.
    return as_records(pieces.filter(F.col("closed") | (F.octet_length("record_bytes") > 0)))
