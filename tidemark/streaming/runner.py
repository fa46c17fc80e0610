"""Running a Structured Streaming query over the input available now.

Jobs here are written as ordinary streaming queries (a source, stateless or
stateful transformations, a sink with a checkpoint).  For a bounded run, such
as a backfill or a test, :func:`run_available` starts the query with the
``availableNow`` trigger, which processes everything present at start in one
or more micro-batches and then stops; rerunning with the same checkpoint
resumes where the last run committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> None:
    """Start ``writer`` with the availableNow trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        if finished is False:
            raise TimeoutError(f"stream {query.name or query.id} did not finish")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append an insert-only stream to a Parquet folder, exactly once per batch.

    The file sink records committed batches in its own log, so a restart with
    the same checkpoint never writes a batch twice.  A change frame is refused:
    a folder that only grows cannot take back rows.
    """
    if "kind" in stream.columns:
        raise ValueError("an append-only table cannot hold changes that retract rows")
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)
