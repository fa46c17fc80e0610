"""CSV field extraction as column expressions.

Two dialects appear in landed files:

* plain comma-separated lines with no quoting, split at every comma;
* RFC 4180 lines, where a field may be enclosed in double quotes and a doubled
  quote inside stands for one quote.

Both are parsed with JVM-side regular expressions instead of the CSV data
source, because the files arrive as text columns of a table (with their
arrival sequence) and because a rejected line must be reported, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field: a quoted field (quotes doubled inside) or an unquoted
# field with neither quotes nor commas.  The possessive quantifiers keep the
# matcher's stack flat however long the field is.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_PLAIN = r'([^",]*+)'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"


def rfc4180_pattern(n_fields: int) -> str:
    """A regex matching a whole line of exactly ``n_fields`` RFC 4180 fields."""
    return r"\A" + ",".join([_FIELD] * n_fields) + r"\z"


def rfc4180_fields(line: Column, n_fields: int) -> tuple[Column, list[Column]]:
    """(matches, fields) for a line of exactly ``n_fields`` RFC 4180 fields.

    ``matches`` is true when the line has that shape; each field is its text
    with enclosing quotes removed and doubled quotes undone.  Field values are
    only meaningful where ``matches`` is true.
    """
    pattern = rfc4180_pattern(n_fields)
    matches = F.coalesce(line.rlike(pattern), F.lit(False))
    fields = []
    for i in range(n_fields):
        quoted = F.regexp_extract(line, pattern, 2 * i + 1)
        plain = F.regexp_extract(line, pattern, 2 * i + 2)
        fields.append(F.concat(F.regexp_replace(quoted, '""', '"'), plain))
    return matches, fields


def quote_rfc4180(value: Column) -> Column:
    """Render a text value as one RFC 4180 field, quoting when needed."""
    needs = value.rlike(r'[",\r\n]') | value.startswith(" ") | value.endswith(" ")
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs, quoted).otherwise(value)


def plain_fields(line: Column) -> Column:
    """The fields of an unquoted comma-separated line, as an array."""
    return F.split(line, ",", -1)
