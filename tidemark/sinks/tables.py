"""Writers for result tables, quarantine tables and text exports.

Every write is a complete Spark job that returns only when the files are
committed, so a caller that reads the folder afterwards sees all of it.
Folders are created fresh per run under the session's work root; nothing
here deletes a path it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import job_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def result_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result to a fresh folder and return it read back.

    Reading the written table back cuts the lineage: later steps and the
    caller start from committed files instead of recomputing the job.
    """
    path = write_parquet(df, job_dir(spark, name), partition_by)
    # A partitioned table without rows has no file that could tell its schema.
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    return reader.parquet(path)


def quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> str:
    """Append rejected input rows, with their reason, to a quarantine folder."""
    path = job_dir(spark, f"quarantine-{name}")
    rejects.write.mode("append").parquet(path)
    return path
