"""Top-N per group and its lateral-join form.

``row_number`` over a window partitioned by the group and filtered to
``<= n`` is planned by Spark with a group limit applied on each partition
before the shuffle, so at most ``n`` rows per group and task travel; a group
holding a large share of the rows is cut down where it is read.

A lateral top-N ("for each outer row, the first ``n`` rows of an ordered
subquery correlated on equality") is the same ranking joined to the outer
keys.  An equality correlation never matches a NULL key, so NULL groups are
left out in both forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; rows with a NULL group key are dropped."""
    not_null = F.lit(True)
    for g in group:
        not_null = not_null & F.col(g).isNotNull()
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.filter(not_null).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def lateral_top_n(outer: DataFrame, inner: DataFrame, on: list[str], order: list[Column], n: int) -> DataFrame:
    """Each outer row joined with the first ``n`` inner rows whose ``on`` columns equal its own."""
    return outer.join(top_n_per_group(inner, on, order, n), on=on, how="inner")
