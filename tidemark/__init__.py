"""Change-data-capture and event-time analytics on Spark.

The package turns database change events, text changelogs and landed CSV
lines into typed DataFrames, keeps replicas, aggregates and rankings correct
as rows are inserted, updated and deleted, and aggregates out-of-order events
in event-time windows.  Everything is expressed with the DataFrame, SQL and
Structured Streaming APIs so that Catalyst plans the work and it runs
partitioned across a cluster.

Layout:

* ``sources``   - readers for the bus archive, landed text and byte feeds.
* ``functions`` - column expressions: strict integer parsing, CSV fields,
  base64 decimals, timestamps.
* ``operators`` - DataFrame-to-DataFrame building blocks: framing, changelog
  decoding, CDC envelope decoding, replicas, ordered scans, windows, ranking.
* ``plans``     - end-to-end jobs, one function of ``(spark, data_dir)`` each.
* ``streaming`` - Structured Streaming runners for the stateful jobs.
* ``sinks``     - writers: CSV tables, text exports, quarantine tables,
  routed feeds.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
