"""Reports over products, orders, populations and the feed, compared with plain-Python versions."""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

import bruteforce as bf
from tidemark.plans import capture, orders, population, replicas, scores

ADDS = ("+I", "+U")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, want):
    got, want = Counter(tuple(r) for r in df.collect()), Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def changes(tables, topic, key, enveloped=True):
    return bf.change_rows(bf.decode_events(tables, f"dbsrv9.{topic}", enveloped), key)


def product_scan(tables):
    snap = bf.rows(tables, "product_snapshot")
    start = max((r["snapshot_file"], r["snapshot_pos"]) for r in snap)
    out = [(r["snapshot_file"], r["snapshot_pos"], 0, 1, "+I", r) for r in snap]
    for *at, kind, image in changes(tables, "shop.products", "id"):
        if tuple(at[:2]) > start:
            out.append((*at, kind, dict(image, weight=bf.unscaled_decimal(image.get("weight")))))
    return out


def product(image):
    return tuple(image.get(c) for c in ("id", "name", "description", "weight", "color"))


def test_product_jobs(spark, tables):
    scan = product_scan(tables)
    same(capture.product_table_scan(spark, tables), [(*c[:5], *product(c[5])) for c in scan])
    shown = []
    for *at, kind, image in scan:
        key, name, description, weight, _ = product(image)
        shown.append((*at, kind in ADDS, key, name and name.upper(), description, weight))
    same(capture.product_capture_projection(spark, tables), shown)
    same(replicas.product_replica(spark, tables), [product(p) for p in bf.replica_of(scan, "id").values()])


def test_accounts_and_earlier_customers(spark, tables):
    accounts = changes(tables, "legacy.accounts", "acct_no", enveloped=False)
    same(
        capture.legacy_account_changes_decode(spark, tables),
        [(*c[:5], c[5].get("acct_no"), c[5].get("balance")) for c in accounts],
    )
    noon = 1772712000000  # 2026-03-05 12:00 UTC
    early = [e for e in bf.decode_events(tables, "dbsrv9.shop.customers", True) if (e["source"].get("ts_ms") or noon + 1) <= noon]
    then = bf.replica_of(bf.change_rows(early, "id"), "id")
    fields = ("first_name", "last_name", "email")
    same(replicas.customers_as_of(spark, tables), [(k, *(v.get(f) for f in fields)) for k, v in then.items()])


def test_open_orders(spark, tables):
    live = bf.replica_of(changes(tables, "shop.orders", "order_number"), "order_number")
    customers = bf.replica_of(changes(tables, "shop.customers", "id"), "id")
    products = bf.replica_of(product_scan(tables), "id")
    rows, sums = [], defaultdict(lambda: [0, 0])
    for number, o in live.items():
        who, what = customers.get(o["purchaser"], {}), products.get(o["product_id"], {})
        day = date(1970, 1, 1) + timedelta(days=o["order_date"])
        rows.append((
            number, day, o["quantity"], o["purchaser"], who.get("first_name"), who.get("last_name"), o["product_id"], what.get("name"),
        ))
        total = sums[o["product_id"], what.get("name")]
        total[0] += 1
        total[1] += o["quantity"]
    same(replicas.enriched_open_orders(spark, tables), rows)
    same(replicas.open_order_quantity_by_product(spark, tables), [(*k, *v) for k, v in sums.items()])


def test_broken_change_chains(spark, tables):
    want = []
    for table, key, fields in [
        ("customers", "id", ["id", "first_name", "last_name", "email"]),
        ("orders", "order_number", ["order_number", "order_date", "purchaser", "quantity", "product_id"]),
        ("products_on_hand", "product_id", ["product_id", "quantity"]),
    ]:
        events = {}
        for ev in bf.decode_events(tables, f"dbsrv9.shop.{table}", True):
            s, image = ev["source"], ev["before"] if ev["op"] == "d" else ev["after"]
            events[s["file"], s["pos"], s["row"], image.get(key)] = ev
        last = {}
        for (*at, k), ev in sorted(events.items(), key=lambda x: x[0][:3]):
            known = last.get(k)
            if ev["op"] in "ud" and known and any(known.get(f) != ev["before"].get(f) for f in fields):
                want.append((table, *at, str(k), ev["op"]))
            last[k] = None if ev["op"] == "d" else ev["after"]
    same(capture.before_image_mismatches(spark, tables), want)


def test_people_names(spark, tables):
    seen = {}
    for r in bf.rows(tables, "change_topic"):
        if r["topic"] == "people_csv" and r["value"] is not None:
            seen[r["partition"], r["offset"]] = r["value"]
    got = {(p, o): (i, n) for p, o, i, n in capture.people_topic_names(spark, tables).collect()}
    assert got.keys() == seen.keys()
    plain = {k: v.split(",") for k, v in seen.items() if '"' not in v and v.count(",") == 1 and all(v.split(","))}
    assert plain and all(got[k] == (i, n.upper()) for k, (i, n) in plain.items())


def test_population_reports(spark, tables):
    rows = bf.population_rows(tables)
    same(population.population_csv_insert(spark, tables), [r[1:] for r in rows])
    states = defaultdict(lambda: [0, None])
    for (_, state), (_, people) in bf.city_totals(rows).items():
        states[state][0] += 1
        if people is not None:
            states[state][1] = (states[state][1] or 0) + people
    same(population.state_population_totals(spark, tables), [(s, *v) for s, v in states.items()])
    before, updates = {}, []
    for year in sorted({r[3] for r in rows}):
        after = bf.city_totals([r for r in rows if r[3] <= year])
        for city, total in after.items():
            if city not in before:
                updates.append((year, "+I", *city, *total))
            elif before[city] != total:
                updates += [(year, "-U", *city, *before[city]), (year, "+U", *city, *total)]
        before = after
    same(population.city_population_updates(spark, tables), updates)


def test_top_products_per_hour(spark, tables):
    hours = defaultdict(dict)
    for _, _, name, amount, ts in bf.order_rows(tables):
        if name is not None:
            hour = hours[ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)]
            known = hour.setdefault(name, None)
            if amount is not None:
                hour[name] = (known or 0) + amount
    want = []
    for hour, sums in hours.items():
        best = sorted(sums.items(), key=lambda x: (x[1] is None, -(x[1] or 0), x[0].encode()))[:3]
        want += [(hour, i + 1, name, amount) for i, (name, amount) in enumerate(best)]
    same(orders.top_products_per_hour(spark, tables), want)


def test_connection_quality(spark, tables):
    records, chunks = defaultdict(list), defaultdict(list)
    for conn, _, record in bf.feed_records(tables):
        records[conn].append(record)
    for r in bf.rows(tables, "feed_chunks"):
        chunks[r["conn_id"]].append((len(r["payload"]), r["received_at"].replace(tzinfo=None)))
    want = []
    for conn, parts in chunks.items():
        good = sum(bf.decode_score(r)[1] is None for r in records[conn])
        times = [t for _, t in parts]
        returns = sum(r.endswith(b"\r") for r in records[conn])
        n = len(records[conn])
        want.append((conn, len(parts), sum(b for b, _ in parts), n, good, n - good, returns, min(times), max(times)))
    same(scores.feed_connection_quality(spark, tables), want)
