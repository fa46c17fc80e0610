"""Jobs that follow captured rows through time: what changed, when, and how to undo it.

All of them read the change log once per table and decide by log position
``(file, pos, row, sub)``, so copies of an event and late deliveries make no
difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timefmt import parse_utc
from tidemark.operators.asof import latest_change
from tidemark.operators.cdc import ADD_KINDS, DELETE, EVENT_IDENTITY, INSERT, UPDATE_AFTER, unique_events, valid_events
from tidemark.operators.ordered import neighbor_in_group
from tidemark.operators.replica import position
from tidemark.plans.capture import envelopes, product_scan_frame, table_changes
from tidemark.plans.catalog import CAPTURED, CUSTOMERS, ORDERS, TABLE_KEYS
from tidemark.sinks.tables import result_table

EVENT_POSITION = ["file", "pos", "row"]


def orders_as_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer and product as they stood when it was placed.

    Written as a table.  An order whose customer or product did not exist at
    that moment stays, with NULL in the missing fields.
    """
    placed = table_changes(spark, data_dir, ORDERS).filter(F.col("kind") == INSERT).drop("sub", "kind", "source_ts_ms")
    customers = table_changes(spark, data_dir, CUSTOMERS)
    products = product_scan_frame(spark, data_dir).withColumnRenamed("name", "product_name")
    known = latest_change(placed, customers, "purchaser", "id", ["first_name", "last_name", "email"])
    known = latest_change(known, products, "product_id", "id", ["product_name", "weight"])
    columns = [
        *EVENT_POSITION, "order_number", "order_date", "purchaser", "first_name", "last_name", "email",
        "product_id", "product_name", "weight", "quantity",
    ]
    return result_table(spark, known.select(*columns), "order-history")


def product_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weight of each product with the log positions between which it held.

    A NULL weight counts as a value.  The end is NULL while the weight still
    holds; a weight that comes back later starts a new row.
    """
    there = F.col("kind").isin(*ADD_KINDS)
    state = F.struct(there.alias("there"), F.when(there, F.col("weight")).alias("weight"))
    # an update retracts and adds at one position: what it leaves behind counts
    states = product_scan_frame(spark, data_dir).groupBy("id", *EVENT_POSITION).agg(F.max_by(state, "sub").alias("state"))
    before = neighbor_in_group(states, ["id"], EVENT_POSITION, F.col("state"), "before")
    turns = before.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    ended = neighbor_in_group(turns, ["id"], EVENT_POSITION, F.struct(*EVENT_POSITION), "end", previous=False)
    return ended.filter("state.there").select(
        "id",
        "state.weight",
        *[F.col(c).alias(f"from_{c}") for c in EVENT_POSITION],
        *[F.col("end")[c].alias(f"to_{c}") for c in EVENT_POSITION],
    )


def customer_rollback_changes(spark: SparkSession, data_dir: str, as_of: str = "2026-03-05 12:00:00") -> DataFrame:
    """The changes that take the customers copy back to how it stood at ``as_of`` (UTC).

    Both states come from one aggregation by id: the last change of all, and
    the last one made by that time.
    """
    fields = ["first_name", "last_name", "email"]
    image = F.when(F.col("kind").isin(*ADD_KINDS), F.struct(*fields))
    by_then = F.col("source_ts_ms") <= F.unix_millis(parse_utc(F.lit(as_of)))
    states = table_changes(spark, data_dir, CUSTOMERS).groupBy("id").agg(
        F.max_by(image, position()).alias("now"), F.max_by(image, F.when(by_then, position())).alias("then")
    )
    now, then = F.col("now"), F.col("then")
    kind = F.when(now.isNull(), INSERT).when(then.isNull(), DELETE).otherwise(UPDATE_AFTER)
    row = F.coalesce(then, now)
    return states.filter(~now.eqNullSafe(then)).select(kind.alias("kind"), "id", *[row[c].alias(c) for c in fields])


def readable(raw: Column) -> Column:
    """The text of a field as people read it, from its JSON text ``raw``.

    Fields that travel in a wire format (base64 decimals, day counts) are
    decoded as the catalog says; all others stay as sent.  Uses the columns
    db, table_name and field.
    """
    out = raw
    for spec in CAPTURED:
        sent = T.StructType.fromDDL(spec.image)
        for name, decode in spec.columns.items():
            value = decode(F.struct(raw.try_cast(sent[name].dataType).alias(name))).cast("string")
            here = (F.col("db") == spec.db) & (F.col("table_name") == spec.table) & (F.col("field") == name)
            out = F.when(here, value).otherwise(out)
    return out


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that a database update changed, with its old and new value as text.

    Written as a table.  Images are read as maps, so tables and columns that
    the catalog does not know are audited too.
    """
    updates = valid_events(envelopes(spark, data_dir)).filter(F.col("op") == "u")
    updates = unique_events(updates, TABLE_KEYS, ["before", "after"])
    image = "map<string,string>"
    fields = F.map_zip_with(
        F.from_json("before", image), F.from_json("after", image), lambda _, old, new: F.struct(old.alias("old"), new.alias("new"))
    )
    values = updates.select(*EVENT_IDENTITY, F.explode(fields).alias("field", "value")).select(
        *EVENT_IDENTITY,
        "field",
        readable(F.col("value.old")).alias("old_value"),
        readable(F.col("value.new")).alias("new_value"),
    )
    return result_table(spark, values.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))), "field-audit")
