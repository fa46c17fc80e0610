"""Strict text-to-value column expressions.

Spark's casts are lenient in ways the changelog and CSV formats are not:
``try_cast`` trims whitespace, ``$`` in a Java regex also matches before a
final line break, and timestamp patterns accept short fractions.  These helpers
spell out the strict rules as JVM-side expressions, so decoding stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_utc

# A signed decimal integer of ASCII digits and nothing else.  \A and \z anchor
# at the true ends of the text; "$" would let a trailing line break through.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Timestamp text "yyyy-MM-dd HH:mm:ss" with an optional three-digit fraction.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def strict_int(text: Column) -> Column:
    """``text`` as a 32-bit INT when it is ``[+-]?[0-9]+`` and fits, else NULL.

    Leading zeros are accepted.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` read as UTC, else NULL.

    The pattern is checked first; the parser then rejects dates that do not
    exist, such as February 30.  The session time zone plays no part.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), parse_utc(text))


def drop_trailing(text: Column, delimiter: str) -> Column:
    """``text`` without trailing runs of ``delimiter``, like Java's ``split``."""
    return F.regexp_replace(text, "(?:" + _quote(delimiter) + r")+\z", "")


def split_literal(text: Column, delimiter: str) -> Column:
    """Split ``text`` at every occurrence of the literal ``delimiter``."""
    return F.split(text, _quote(delimiter), -1)


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
