"""Readers for the Parquet tables a job consumes, in batch and as streams.

A data folder holds one ``<name>.parquet`` per table.  Batch reads go through
``spark.read.parquet`` so that Catalyst pushes filters and column pruning into
the scan.  A table is a single file or a folder of part files; stream reads
watch either, so that files landed later are picked up by the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch DataFrame over table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over the files of table ``name`` in ``data_dir``.

    The schema is taken from the table as it stands (a stream source needs a
    fixed schema).  ``readStream`` refuses the path of a single file but takes a
    pattern that matches it, or the folder of that name.
    """
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, f"[{name[0]}]{name[1:]}"))
