"""Evaluating an expensive expression once per row.

Catalyst pushes a filter below the projection that computes its inputs,
substituting the expressions: a filter on a parsed field then parses the row
again inside the filter.  Producing the parsed value from a one-element
generator keeps it computed once, because predicates on generated columns
stay above the generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Attach ``parsed`` as column ``name``, evaluated exactly once per row."""
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))
