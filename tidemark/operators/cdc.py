"""Decoding database change events from a message-bus archive.

A change event is a JSON object with ``before`` and ``after`` row images, a
``source`` block (database, table, log file, position, row, source time), an
``op`` code and a timestamp.  Some databases wrap it as
``{"schema": ..., "payload": {...}}``; others send the bare object.

Decoding happens in two steps, both JVM-side:

1. :func:`parse_envelopes` parses the envelope once per stored record with a
   single ``from_json`` over the complete text, whose row images are kept as
   JSON text, and attaches the first failing validation reason (``NULL`` for a
   valid event).
2. :func:`change_frame` turns valid events of one table into a *change frame*:
   ``+I`` for creates and snapshot reads, ``-U``/``+U`` for updates and ``-D``
   for deletes, each with the typed row image, its log position and ``sub``
   (0 for retractions, 1 for additions), with stored and redelivered copies of
   one event collapsed to one row.

Log order is ``(file, pos, row, sub)``; the file name is compared as text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.evaluate import with_parsed

# Validation reasons, in the order they are checked.
BAD_JSON = "bad_json"
NO_PAYLOAD = "no_payload"
BAD_OP = "bad_op"
MISSING_IMAGE = "missing_image"
NO_POSITION = "no_position"

# Change kinds of a change frame and the sign each carries.
INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"
ADD_KINDS = (INSERT, UPDATE_AFTER)

# Every member is read as text, so that a value of an unexpected type only
# matters where that member is needed.
_SOURCE = (
    "struct<name string, db string, table string, file string, pos string, row string, ts_ms string, snapshot string>"
)
_EVENT = f"before string, after string, source {_SOURCE}, op string"
ENVELOPE_MEMBERS = f"payload struct<{_EVENT}>, {_EVENT}"

LOG_ORDER = ["file", "pos", "row", "sub"]


@dataclass(frozen=True)
class CapturedTable:
    """How one captured table is decoded.

    ``image`` is the DDL of the row image as it appears in JSON (types as
    sent); ``columns`` maps each output column to an expression over the
    parsed image struct ``img``, which is where wire formats such as base64
    decimals or day counts become typed values.
    """

    topic: str
    db: str
    table: str
    key: str
    image: str
    enveloped: bool = True
    columns: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    def output_columns(self) -> list[tuple[str, Callable[[Column], Column]]]:
        names = [part.strip().split(" ")[0] for part in self.image.split(",")]
        out = []
        for name in names:
            out.append((name, self.columns.get(name, lambda img, n=name: img[n])))
        return out


def topic_database(topic: Column) -> Column:
    """The database part of a ``server.db.table`` topic name."""
    return F.get(F.split(topic, r"\.", -1), 1)


def with_json_object(records: DataFrame, name: str, members: str) -> DataFrame:
    """Attach the JSON object in ``value`` as a struct of ``members``; NULL if the text is anything else.

    ``from_json`` stops after the first complete value and ignores what comes
    then.  The text is therefore read as the first of two elements of an array:
    the second one only appears in its place if the text is one whole object.
    """
    text = F.concat(F.lit("["), "value", F.lit(',{"_end":true}]'))
    parts = F.from_json(text, f"array<struct<{members}, _end boolean>>", {"allowSingleQuotes": "false"})
    whole = (F.size("_parts") == 2) & F.get("_parts", F.lit(1))["_end"]
    parsed = with_parsed(records, "_parts", parts)
    return parsed.withColumn(name, F.when(whole, F.get("_parts", F.lit(0)))).drop("_parts")


def parse_envelopes(records: DataFrame, enveloped_dbs: list[str]) -> DataFrame:
    """Parse each stored record's JSON value into event fields plus a reason.

    ``records`` has the bus columns ``topic, partition, offset, timestamp,
    key, value``.  A record of a database in ``enveloped_dbs`` (taken from the
    topic name) must carry its event in a ``payload`` member.  Tombstones
    (NULL values) are dropped.  Output columns: the bus columns,
    ``db, table_name, server, file, pos, row, source_ts_ms, op, before,
    after, reason``.
    """
    return parse_values(records.filter(F.col("value").isNotNull()), enveloped_dbs)


def parse_values(records: DataFrame, enveloped_dbs: list[str]) -> DataFrame:
    """:func:`parse_envelopes` with a row for every record; tombstones have a reason and no value."""
    parsed = with_json_object(records, "_j", ENVELOPE_MEMBERS)
    enveloped = topic_database(F.col("topic")).isin(*enveloped_dbs)
    j = F.col("_j")
    ev = F.when(enveloped, j["payload"]).otherwise(
        F.struct(
            j["before"].alias("before"),
            j["after"].alias("after"),
            j["source"].alias("source"),
            j["op"].alias("op"),
        )
    )
    parsed = parsed.withColumn("_e", ev)
    e = F.col("_e")
    op = e["op"]
    src = e["source"]
    pos, row = src["pos"].try_cast("bigint"), src["row"].try_cast("int")
    before_ok = e["before"].startswith("{")
    after_ok = e["after"].startswith("{")
    needs_after = op.isin("c", "r", "u")
    needs_before = op.isin("u", "d")
    reason = (
        F.when(j.isNull(), F.lit(BAD_JSON))
        .when(enveloped & j["payload"].isNull(), F.lit(NO_PAYLOAD))
        .when(op.isNull() | ~op.isin("c", "r", "u", "d"), F.lit(BAD_OP))
        .when(
            (needs_after & ~F.coalesce(after_ok, F.lit(False)))
            | (needs_before & ~F.coalesce(before_ok, F.lit(False))),
            F.lit(MISSING_IMAGE),
        )
        .when(src["file"].isNull() | pos.isNull() | row.isNull(), F.lit(NO_POSITION))
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        "value",
        src["db"].alias("db"),
        src["table"].alias("table_name"),
        src["name"].alias("server"),
        src["file"].alias("file"),
        pos.alias("pos"),
        row.alias("row"),
        src["ts_ms"].try_cast("bigint").alias("source_ts_ms"),
        op.alias("op"),
        e["before"].alias("before"),
        e["after"].alias("after"),
        reason.alias("reason"),
    )


def valid_events(envelopes: DataFrame) -> DataFrame:
    """Only the envelopes that passed validation."""
    return envelopes.filter(F.col("reason").isNull()).drop("reason")


def event_image(op: Column, before: Column, after: Column) -> Column:
    """The image that names an event's row: ``before`` for deletes, else ``after``."""
    return F.when(op == "d", before).otherwise(after)


def key_text(image_json: Column, table_keys: dict[str, str], table_name: Column) -> Column:
    """The primary key of a JSON row image as text, by table name."""
    expr = None
    for table, key in table_keys.items():
        value = F.get_json_object(image_json, f"$.{key}")
        expr = F.when(table_name == table, value) if expr is None else expr.when(table_name == table, value)
    return expr


def row_key(table_keys: dict[str, str]) -> Column:
    """The changed row's key as text, from the columns of a decoded event.

    Tables outside ``table_keys`` go by the key that the bus stored with the
    record, or by the whole row image where there is none.
    """
    image = event_image(F.col("op"), F.col("before"), F.col("after"))
    stored = F.coalesce(F.get_json_object("key", "$.payload"), F.col("key"), image)
    known = F.col("table_name").isin(*table_keys)
    return F.when(known, key_text(image, table_keys, F.col("table_name"))).otherwise(stored)


EVENT_IDENTITY = ["db", "table_name", "file", "pos", "row", "key_value"]


def unique_events(events: DataFrame, table_keys: dict[str, str], carry: list[str] | None = None) -> DataFrame:
    """Valid events with a ``key_value`` column, each event once.

    An event is identified by its table, log position and primary key, so
    records stored twice and events redelivered under a new offset collapse
    to the copy with the smallest (partition, offset).  ``carry`` limits the
    other columns kept (all but the raw record by default): only they cross
    the shuffle of the de-duplication.
    """
    keyed = events.withColumn("key_value", row_key(table_keys))
    if carry is None:
        carry = [c for c in keyed.columns if c not in EVENT_IDENTITY and c not in ("value", "key")]
    keep = list(dict.fromkeys([*EVENT_IDENTITY, *carry, "partition", "offset"]))
    return first_copy(keyed.select(*keep), EVENT_IDENTITY)


def first_copy(df: DataFrame, ident: list[str]) -> DataFrame:
    """One row per ``ident``: the copy with the smallest (partition, offset).

    A plain aggregation with ``min_by``; it is combined map-side, so a key
    stored many times does not concentrate rows in one task.
    """
    cols = [c for c in df.columns if c not in ident]
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct("partition", "offset")
    out = df.groupBy(*ident).agg(F.min_by(packed, order).alias("_r"))
    return out.select(*ident, *[F.col("_r")[c].alias(c) for c in cols])


def change_frame(events: DataFrame, spec: CapturedTable, dedupe: bool = True) -> DataFrame:
    """Valid events of one table as a typed change frame.

    Columns: ``file, pos, row, sub, kind`` followed by the table's columns,
    plus ``source_ts_ms``.  ``dedupe`` collapses copies of one change (same
    position, sub and key) to one row.
    """
    op = F.col("op")
    plus_i = F.struct(F.lit(1).alias("sub"), F.lit(INSERT).alias("kind"), F.col("after").alias("image"))
    minus_u = F.struct(F.lit(0).alias("sub"), F.lit(UPDATE_BEFORE).alias("kind"), F.col("before").alias("image"))
    plus_u = F.struct(F.lit(1).alias("sub"), F.lit(UPDATE_AFTER).alias("kind"), F.col("after").alias("image"))
    minus_d = F.struct(F.lit(0).alias("sub"), F.lit(DELETE).alias("kind"), F.col("before").alias("image"))
    changes = (
        F.when(op.isin("c", "r"), F.array(plus_i))
        .when(op == "u", F.array(minus_u, plus_u))
        .when(op == "d", F.array(minus_d))
    )
    rows = events.select(
        "file", "pos", "row", "source_ts_ms", "partition", "offset", F.inline(changes)
    ).withColumn("img", F.from_json("image", spec.image))
    img = F.col("img")
    typed = rows.select(
        "file",
        "pos",
        "row",
        "sub",
        "kind",
        *[fn(img).alias(name) for name, fn in spec.output_columns()],
        "source_ts_ms",
        "partition",
        "offset",
    )
    if dedupe:
        typed = first_copy(typed, ["file", "pos", "row", "sub", spec.key])
    return typed.drop("partition", "offset")


def table_events(envelopes: DataFrame, spec: CapturedTable) -> DataFrame:
    """Valid events of ``spec``'s topic."""
    return valid_events(envelopes.filter(F.col("topic") == spec.topic))
