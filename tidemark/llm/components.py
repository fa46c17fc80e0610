"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    ``links`` has two integer columns; direction, repeats and self-links don't
    matter, and links with a null end are left out.  Every round hangs each
    node's neighbours onto the smallest of them, first the larger neighbours,
    then the smaller ones, which keeps components together and makes them
    shallower; the number of rounds grows with the logarithm of a component's
    length.  Minima are combined before the shuffle, so a node with very many
    links is no burden to one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    seen = None
    while True:
        edges = stored(spark, edges, "component-links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        edges = _hang_smaller(_hang_larger(edges))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    larger = edges.select(F.col("component").alias("node"), F.col("node").alias("other"))
    return larger.join(least, "node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("component")
    ).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    others = edges.join(least, "node").where(F.col("component") != F.col("least"))
    return (
        others.select(F.col("component").alias("node"), F.col("least").alias("component"))
        .unionByName(least.withColumnRenamed("least", "component"))
        .distinct()
    )
