"""Jobs that follow rows through time, compared with walking the log row by row."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

import bruteforce as bf
from tidemark.operators.asof import latest_change
from tidemark.operators.ordered import neighbor_in_group
from tidemark.plans import capture, history, orders, replicas

ADDS = ("+I", "+U")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, want):
    got, want = Counter(tuple(r) for r in df.collect()), Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def changes(tables, name, key):
    return sorted(bf.change_rows(bf.decode_events(tables, f"dbsrv9.shop.{name}", True), key), key=lambda c: c[:4])


def customer(image):
    return image.get("first_name"), image.get("last_name"), image.get("email")


def product_scan(tables):
    """(file, pos, row, sub, kind, image) of the snapshot and the later changes; weights decoded."""
    snap = bf.rows(tables, "product_snapshot")
    start = max((r["snapshot_file"], r["snapshot_pos"]) for r in snap)
    out = [(r["snapshot_file"], r["snapshot_pos"], 0, 1, "+I", dict(r, color=None)) for r in snap]
    for *at, kind, image in changes(tables, "products", "id"):
        if tuple(at[:2]) > start:
            out.append((*at, kind, dict(image, weight=bf.unscaled_decimal(image.get("weight")))))
    return sorted(out, key=lambda c: c[:4])


def states(changes_, key):
    """Per key, its changes in log order as (position, image or None once removed)."""
    out = defaultdict(list)
    for c in changes_:
        out[c[5].get(key)].append((c[:3], c[5] if c[4] in ADDS else None))
    return out


def standing(log, at):
    """The last image of ``log`` at or before the position ``at``; {} if there is none."""
    return ([image for pos, image in log if pos <= at] or [None])[-1] or {}


def test_orders_as_placed(spark, tables):
    customers = states(changes(tables, "customers", "id"), "id")
    products = states(product_scan(tables), "id")
    want = []
    for *at, sub, kind, o in changes(tables, "orders", "order_number"):
        if kind == "+I":
            who = standing(customers[o["purchaser"]], tuple(at)) if o["purchaser"] is not None else {}
            what = standing(products[o["product_id"]], tuple(at)) if o["product_id"] is not None else {}
            day = date(1970, 1, 1) + timedelta(days=o["order_date"])
            want.append((
                *at, o["order_number"], day, o["purchaser"], *customer(who),
                o["product_id"], what.get("name"), what.get("weight"), o["quantity"],
            ))
    same(history.orders_as_placed(spark, tables), want)


def test_product_weight_history(spark, tables):
    want = []
    for key, log in states(product_scan(tables), "id").items():
        left = {pos: image for pos, image in log}  # the last half of each update
        open_row = None
        for pos, image in sorted(left.items(), key=lambda x: x[0]):
            if open_row and (image is None or image["weight"] != open_row[1]):
                want.append((*open_row, *pos))
                open_row = None
            if image is not None and open_row is None:
                open_row = (key, image["weight"], *pos)
        if open_row:
            want.append((*open_row, None, None, None))
    same(history.product_weight_history(spark, tables), want)


def test_rollback_leads_to_the_earlier_copy(spark, tables):
    now = {r[0]: tuple(r) for r in replicas.customers_now(spark, tables).collect()}
    then = {r[0]: tuple(r) for r in replicas.customers_as_of(spark, tables).collect()}
    want = [("+I", *then[k]) for k in then.keys() - now.keys()]
    want += [("-D", *now[k]) for k in now.keys() - then.keys()]
    want += [("+U", *then[k]) for k in then.keys() & now.keys() if then[k] != now[k]]
    assert want
    same(history.customer_rollback_changes(spark, tables), want)


def audit_text(table, field, value):
    if value is None:
        return None
    if (table, field) == ("products", "weight"):
        return str(bf.unscaled_decimal(value))
    if (table, field) == ("orders", "order_date"):
        return str(date(1970, 1, 1) + timedelta(days=value))
    return str(value)


def test_field_change_audit(spark, tables):
    want = []
    for (*ident, key), (_, ev) in bf.unique_change_events(bf.change_records(tables)[1]).items():
        if ev["op"] == "u":
            for field in ev["before"].keys() | ev["after"].keys():
                old, new = (audit_text(ident[1], field, ev[side].get(field)) for side in ("before", "after"))
                if old != new:
                    want.append((*ident, key, field, old, new))
    assert want
    same(history.field_change_audit(spark, tables), want)


def test_deleted_customers_per_day(spark, tables):
    last = {}
    for ev in bf.decode_events(tables, "dbsrv9.shop.customers", True):
        for *at, kind, image in bf.change_rows([ev], "id"):
            change = (tuple(at), kind, ev["source"].get("ts_ms"))
            last[image.get("id")] = max(last.get(image.get("id"), change), change, key=lambda c: c[0])
    days = Counter(
        None if ms is None else datetime.fromtimestamp(ms / 1000, timezone.utc).date()
        for _, kind, ms in last.values() if kind not in ADDS
    )
    same(replicas.customer_replica_deletes_by_day(spark, tables), [(d, n) for d, n in days.items()])


def test_order_window_corrections(spark, tables):
    windows = defaultdict(list)
    for _, _, product, amount, _, start, _, late in bf.marked_orders(tables):
        windows[start.strftime("%Y-%m-%d %H:%M:%S.000")].append((product, amount, late))
    want = []
    for start, rows in windows.items():
        late = sum(r[2] for r in rows)
        if late:
            amounts = [a for _, a, _ in rows if a is not None]
            products = {p for p, _, _ in rows if p is not None}
            want.append((start, len(rows) - late or None, len(rows), sum(amounts) if amounts else None, len(products)))
    assert want
    same(orders.order_window_corrections(spark, tables), want)


def test_schema_versions(spark, tables):
    known = {}
    for d in bf.rows(tables, "schema_history"):
        if (d["db"], d["table_name"]) == ("shop", "products"):
            at = (d["binlog_file"], d["binlog_pos"])
            known[at] = min(known.get(at, (d["history_id"], len(d["columns"]))), (d["history_id"], len(d["columns"])))
    events = {}
    for ev in bf.decode_events(tables, "dbsrv9.shop.products", True):
        s, image = ev["source"], ev["before"] if ev["op"] == "d" else ev["after"]
        at = (s["file"], s["pos"])
        version = max((k for k in known if k <= at), default=None)
        events[(*at, s["row"], image.get("id"))] = (*known.get(version, (None, None)), len(image))
    same(capture.schema_version_lookup(spark, tables), [k + v for k, v in events.items()])


def test_lookups_do_not_depend_on_the_ranges_of_the_log(spark):
    """All rows in one log file and of one key, cut into ranges of 1, 7 and all positions."""
    rows = [("f1", p, 0, 1, "-D" if p % 5 == 0 else "+I", 1, f"v{p}") for p in range(0, 40, 2)]
    log = spark.createDataFrame(rows, "file string, pos bigint, row int, sub int, kind string, id bigint, name string")
    asked = [("f0", 9, 0, 1), ("f1", 0, 0, 1), ("f1", 3, 0, 1), ("f1", 12, 0, None), ("f1", 21, 0, 1), ("f2", 1, 0, 1), ("f2", 1, 0, 2)]
    events = spark.createDataFrame(asked, "file string, pos bigint, row int, ref bigint")
    values = [None, None, "v2", None, None, "v38", None]
    for span in (1, 7, 1 << 20):
        same(latest_change(events, log, "ref", "id", ["name"], span), [a + (v,) for a, v in zip(asked, values)])
        before = neighbor_in_group(log, ["id"], ["file", "pos"], log["name"], "before", span=span)
        same(before.select("pos", "before"), [(p, f"v{p - 2}" if p else None) for p in range(0, 40, 2)])
