"""Stock, shipping, session and e-mail reports, compared with plain-Python versions."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

import bruteforce as bf
from tidemark.plans import alerts, orders, stock

ADDS = ("+I", "+U")
HOUR_MS = 3_600_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, want):
    got, want = Counter(tuple(r) for r in df.collect()), Counter(want)
    assert want
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def events(tables, table):
    """Valid events, first stored ones first."""
    found = bf.decode_events(tables, f"dbsrv9.shop.{table}", True)
    return sorted(found, key=lambda e: (e["_partition"], e["_offset"]))


def position(event):
    return tuple(event["source"][c] for c in ("file", "pos", "row"))


def test_daily_stock_levels(spark, tables):
    changes = {}
    for event in events(tables, "products_on_hand"):
        for *at, kind, image in bf.change_rows([event], "product_id"):
            changes.setdefault((*at, image.get("product_id")), (event["source"].get("ts_ms"), kind, image.get("quantity")))
    ordered = sorted(changes.items(), key=lambda c: c[0][:4])
    want = []
    for n in range(7):
        midnight = (date(2026, 3, 3) - date(1970, 1, 1)).days * 24 * HOUR_MS + n * 24 * HOUR_MS
        last = {at[4]: (kind, quantity) for at, (ms, kind, quantity) in ordered if ms is not None and ms < midnight}
        want += [(date(2026, 3, 2 + n), key, quantity) for key, (kind, quantity) in last.items() if kind in ADDS]
    same(stock.daily_stock_levels(spark, tables), want)


def test_order_shipping_plan(spark, tables):
    placed = bf.replica_of(bf.change_rows(events(tables, "orders"), "order_number"), "order_number").values()
    on_hand = bf.replica_of(bf.change_rows(events(tables, "products_on_hand"), "product_id"), "product_id")
    complete = [o for o in placed if None not in (o.get("order_date"), o.get("quantity"), o.get("product_id"))]
    needed, want = Counter(), []
    for o in sorted(complete, key=lambda o: (o["order_date"], o["order_number"])):
        product, day = o["product_id"], date(1970, 1, 1) + timedelta(days=o["order_date"])
        needed[product] += o["quantity"]
        there = on_hand.get(product, {}).get("quantity")
        can_ship = there is not None and needed[product] <= there
        want.append((o["order_number"], product, day, o["quantity"], needed[product], there, can_ship))
    same(stock.order_shipping_plan(spark, tables), want)


def test_orders_after_email_change(spark, tables):
    changed, placed = {}, {}
    for e in events(tables, "customers"):
        if e["op"] == "u" and e["source"].get("ts_ms") is not None and e["before"].get("email") != e["after"].get("email"):
            changed.setdefault((*position(e), e["after"].get("id")), e)
    for e in events(tables, "orders"):
        if e["op"] == "c" and e["source"].get("ts_ms") is not None:
            placed.setdefault((*position(e), e["after"].get("order_number")), e)
    by_customer = defaultdict(list)
    for e in changed.values():
        by_customer[e["after"].get("id")].append(e)
    time = lambda e: datetime.fromtimestamp(e["source"]["ts_ms"] / 1000)
    want = [
        (o["after"]["order_number"], o["after"]["purchaser"], time(o), *position(o),
         time(c), c["before"].get("email"), c["after"].get("email"), *position(c))
        for o in placed.values() if o["after"].get("purchaser") is not None
        for c in by_customer[o["after"]["purchaser"]]
        if 0 <= o["source"]["ts_ms"] - c["source"]["ts_ms"] <= 24 * HOUR_MS
    ]
    same(alerts.orders_after_email_change(spark, tables), want)


@pytest.mark.parametrize("gap", [30, 1])
def test_user_order_sessions(spark, tables, gap):
    by_user = defaultdict(list)
    for _, user, _, amount, ts in bf.order_rows(tables):
        by_user[user].append((ts.astimezone().replace(tzinfo=None), amount))
    want = []
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        sessions = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > timedelta(minutes=gap):
                sessions.append([])
            sessions[-1].append(row)
        for s in sessions:
            amounts = [a for _, a in s if a is not None]
            want.append((user, s[0][0], s[-1][0], len(s), sum(amounts) if amounts else None))
    same(orders.user_order_sessions(spark, tables, gap), want)
