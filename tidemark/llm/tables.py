"""Small helpers on tables shared by the operations of this subpackage."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import job_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The plan of what follows starts at the written files, so lost executors
    cost no recomputation of ``df``, and reading it twice computes it once.
    """
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def appended(schema: T.StructType, added: str) -> T.StructType:
    """``schema`` with the fields of the DDL text ``added``, which replace fields of the same name."""
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    return T.StructType([f for f in schema if f.name.lower() not in taken] + list(new))


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``columns`` at its end, which replace columns of the same name."""
    taken = {name.lower() for name in columns}
    kept = [i for i, name in enumerate(batch.schema.names) if name.lower() not in taken]
    arrays = [batch.column(i) for i in kept] + list(columns.values())
    return pa.RecordBatch.from_arrays(arrays, [batch.schema.names[i] for i in kept] + list(columns))


#: Bits that stand for ids in :func:`likely_among`, and how many of them a row of its bitmap holds (4 KB).
ID_BITS, ROW_BITS = 1 << 26, 1 << 15


def likely_among(df: DataFrame, wanted: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``df`` whose id is in ``wanted``, and a few others; no id of ``wanted`` is lost.

    Use it before a join that would shuffle wide rows of which few have a
    partner.  The ids are sent to all tasks as a bitmap of 8 MB, however many
    there are.  About one other row in 30 stays at two million wanted ids; far
    beyond that the filter lets most rows through and the join does the work.
    """

    def place(frame: DataFrame) -> Column:
        return F.pmod(F.xxhash64(frame[id_col].cast("bigint")), F.lit(ID_BITS))

    rows = wanted.select(place(wanted).alias("place")).groupBy(F.expr(f"place div {ROW_BITS}").alias("row"))
    bitmap = rows.agg(F.bitmap_construct_agg(F.col("place") % ROW_BITS).alias("bits"))
    bit = (place(df) % ROW_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(bitmap["bits"], F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    here = (F.floor(place(df) / ROW_BITS) == bitmap["row"]) & (F.getbit(byte, bit % 8) == 1)
    return df.join(F.broadcast(bitmap), here, "left_semi")


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``: splits documents the same way everywhere."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def spread_sample(rows: int, limit: int) -> Column:
    """True for about ``limit`` of ``rows`` texts, chosen by a hash of column text."""
    steps = 1 << 30
    return F.pmod(F.xxhash64("text", F.lit(7)), F.lit(steps)) < int(steps * min(1.0, limit / max(rows, 1)))
