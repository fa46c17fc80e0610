"""The captured tables of the example shop and legacy databases.

Each entry says which bus topic carries a table's change events, its primary
key, the row image as sent on the wire and how wire formats become typed
columns (base64 decimals, day-count dates).  Jobs take a catalog entry, so a
new captured table needs only a new entry here.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.decimals import base64_unscaled_decimal
from tidemark.operators.cdc import CapturedTable

SERVER = "dbsrv9"
# Databases whose events arrive wrapped as {"schema": ..., "payload": ...}.
ENVELOPED_DATABASES = ["shop"]

CUSTOMERS = CapturedTable(
    topic=f"{SERVER}.shop.customers",
    db="shop",
    table="customers",
    key="id",
    image="id bigint, first_name string, last_name string, email string",
)

PRODUCTS = CapturedTable(
    topic=f"{SERVER}.shop.products",
    db="shop",
    table="products",
    key="id",
    image="id bigint, name string, description string, weight string, color string",
    columns={"weight": lambda img: base64_unscaled_decimal(img["weight"], 10, 3)},
)

PRODUCTS_ON_HAND = CapturedTable(
    topic=f"{SERVER}.shop.products_on_hand",
    db="shop",
    table="products_on_hand",
    key="product_id",
    image="product_id bigint, quantity int",
)

ORDERS = CapturedTable(
    topic=f"{SERVER}.shop.orders",
    db="shop",
    table="orders",
    key="order_number",
    image="order_number bigint, order_date int, purchaser bigint, quantity int, product_id bigint",
    columns={"order_date": lambda img: F.date_from_unix_date(img["order_date"])},
)

ACCOUNTS = CapturedTable(
    topic=f"{SERVER}.legacy.accounts",
    db="legacy",
    table="accounts",
    key="acct_no",
    image="acct_no bigint, balance bigint",
    enveloped=False,
)

CAPTURED = [CUSTOMERS, PRODUCTS, PRODUCTS_ON_HAND, ORDERS, ACCOUNTS]
CHANGE_TOPICS = [t.topic for t in CAPTURED]
TABLE_KEYS = {t.table: t.key for t in CAPTURED}
