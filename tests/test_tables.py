"""Jobs over the stored tables compared with plain-Python and DuckDB versions.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import glob
import json
import os
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest

import bruteforce as bf
from tidemark.plans import baskets, capture, orders, population, replicas, scores, words
from tidemark.session import work_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def same(got, want):
    got, want = Counter(got), Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def duck(tables, sql, views):
    con = duckdb.connect()
    for v in views:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables}/{v}.parquet')")
    return con.execute(sql).fetchall()


def test_word_jobs_match_sql(spark, tables):
    same(rows_of(words.word_frequency_totals(spark, tables)), duck(tables, words.WORD_FREQUENCY_TOTALS_SQL, ["word_freq"]))
    same(rows_of(words.word_count_having(spark, tables)), duck(tables, words.WORD_COUNT_HAVING_SQL, ["word_freq"]))


def test_basket_jobs_match_sql(spark, tables):
    same(rows_of(baskets.basket_filtered_union(spark, tables)), duck(tables, baskets.BASKET_FILTERED_UNION_SQL, ["basket_events"]))
    same(rows_of(baskets.basket_amount_by_product(spark, tables)), duck(tables, baskets.BASKET_AMOUNT_BY_PRODUCT_SQL, ["basket_events"]))


def plain(rows):
    """Rows with timestamps made naive UTC, as Spark returns them."""
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(timezone.utc).replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return out


@pytest.mark.parametrize(
    "job, sql, views",
    [
        (capture.compacted_topic_view, capture.COMPACTED_TOPIC_VIEW_SQL, ["change_topic"]),
        (capture.consumer_lag, capture.CONSUMER_LAG_SQL, ["change_topic", "consumer_offsets"]),
        (capture.topic_scan_from_offsets, capture.TOPIC_SCAN_FROM_OFFSETS_SQL, ["change_topic", "consumer_offsets"]),
        (capture.capture_filter_shop, capture.CAPTURE_FILTER_SHOP_SQL, ["change_topic"]),
        (population.repeated_population_lines, population.REPEATED_POPULATION_LINES_SQL, ["population_csv"]),
        (capture.hot_keys_per_topic, capture.HOT_KEYS_PER_TOPIC_SQL, ["change_topic"]),
    ],
)
def test_bus_jobs_match_sql(spark, tables, job, sql, views):
    same(rows_of(job(spark, tables)), plain(duck(tables, sql, views)))


def test_score_jobs(spark, tables):
    recs = bf.feed_records(tables)
    same(rows_of(scores.feed_records(spark, tables)), [(c, i, p.decode("utf-8", "replace")) for c, i, p in recs])
    same(rows_of(scores.score_changelog_decode(spark, tables).drop("weight")), bf.score_changes(tables))
    final, orphans, trace = bf.replay_scores(tables)
    same(rows_of(scores.score_bag_materialize(spark, tables)), [(k[0], k[1], v) for k, v in final.items()])
    same(rows_of(scores.score_totals(spark, tables)), list(bf.score_totals(tables).items()))
    same(rows_of(scores.score_orphan_retractions(spark, tables)), orphans)
    same(rows_of(scores.score_retract_stream(spark, tables)), trace)
    same(rows_of(scores.live_player_names(spark, tables)), [(n,) for n in {k[0] for k in final}])


def naive(t):
    return t.replace(tzinfo=None)


def test_order_jobs(spark, tables):
    parsed = bf.order_rows(tables)
    same(rows_of(orders.order_csv_parse(spark, tables)), [(s, u, p, a, t.replace(tzinfo=None)) for s, u, p, a, t in parsed])
    marked = bf.marked_orders(tables)
    same(
        rows_of(orders.late_orders(spark, tables)),
        [(s, u, p, a, naive(t), naive(st), naive(wm)) for s, u, p, a, t, st, wm, late in marked if late],
    )
    same(rows_of(orders.order_window_stats(spark, tables)), [(k,) + v for k, v in bf.window_stats(tables).items()])


def test_population_jobs(spark, tables):
    prows = bf.population_rows(tables)
    same(rows_of(population.population_csv_scan(spark, tables)), prows)
    totals = bf.city_totals(prows)
    same(rows_of(population.city_population_current(spark, tables)), [k + v for k, v in totals.items()])
    same(rows_of(population.top_cities_per_state(spark, tables)), bf.top_two(totals))
    same(rows_of(population.top_cities_changelog(spark, tables)), bf.top_cities_changelog(tables))


def test_change_event_jobs(spark, tables):
    cust = bf.change_rows(bf.decode_events(tables, "dbsrv9.shop.customers", True), "id")
    same(
        rows_of(capture.customer_changes_decode(spark, tables)),
        [(f, p, r, s, k, i.get("id"), i.get("first_name"), i.get("last_name"), i.get("email")) for f, p, r, s, k, i in cust],
    )
    prod = bf.change_rows(bf.decode_events(tables, "dbsrv9.shop.products", True), "id")
    same(
        rows_of(capture.product_changes_decode(spark, tables)),
        [
            (f, p, r, s, k, i.get("id"), i.get("name"), i.get("description"), bf.unscaled_decimal(i.get("weight")), i.get("color"))
            for f, p, r, s, k, i in prod
        ],
    )
    rep = bf.replica_of(cust, "id")
    want = [(k, v.get("first_name"), v.get("last_name"), v.get("email")) for k, v in rep.items()]
    same(rows_of(replicas.customer_replica(spark, tables)), want)
    same(rows_of(replicas.customer_replica_resume(spark, tables)), want)
    orders_ = bf.change_rows(bf.decode_events(tables, "dbsrv9.shop.orders", True), "order_number")
    orep = bf.replica_of(orders_, "order_number")
    same(
        rows_of(replicas.order_replica(spark, tables)),
        [(k, date(1970, 1, 1) + timedelta(days=v["order_date"]), v["purchaser"], v["quantity"], v["product_id"]) for k, v in orep.items()],
    )
    per = Counter()
    qty = Counter()
    for v in orep.values():
        per[v["purchaser"]] += 1
        qty[v["purchaser"]] += v["quantity"]
    same(rows_of(replicas.order_quantity_by_customer(spark, tables)), [(k, per[k], qty[k]) for k in per])


def utc_hour(ms):
    return datetime.fromtimestamp(ms // 3_600_000 * 3600, tz=timezone.utc).replace(tzinfo=None)


def test_change_event_reports(spark, tables):
    rejects, valid = bf.change_records(tables)
    same(rows_of(capture.cdc_event_rejects(spark, tables)), [k + (v,) for k, v in rejects.items()])
    uniq = bf.unique_change_events(valid)
    counts = Counter((k[0], k[1], utc_hour(ev["source"]["ts_ms"]), ev["op"]) for k, (r, ev) in uniq.items())
    same(rows_of(capture.change_counts_per_table_hour(spark, tables)), [k + (v,) for k, v in counts.items()])
    routes = Counter((f'{ev["source"]["name"]}.{k[0]}.{k[1]}', ev["op"]) for k, (r, ev) in uniq.items())
    same(rows_of(capture.topic_route_counts(spark, tables)), [k + (v,) for k, v in routes.items()])
    per_row = Counter((k[0], k[1], k[5]) for k in uniq)
    top = sorted(per_row.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    same(rows_of(capture.most_changed_rows(spark, tables)), [(i + 1,) + k + (v,) for i, (k, v) in enumerate(top)])
    deliveries = {}
    for r, ev in valid:
        s = ev["source"]
        deliveries.setdefault((s["table"], s["file"], s["pos"], s["row"], bf.event_key(ev)), set()).add((r["partition"], r["offset"]))
    same(
        rows_of(capture.redelivered_events(spark, tables)),
        [k + (len(v), min(o for _, o in v), max(o for _, o in v)) for k, v in deliveries.items() if len(v) >= 2],
    )


def test_approximate_reports(spark, tables):
    _, valid = bf.change_records(tables)
    uniq = bf.unique_change_events(valid)
    keys = {}
    for k, (r, ev) in uniq.items():
        day = datetime.fromtimestamp(ev["source"]["ts_ms"] / 1000, tz=timezone.utc).date()
        keys.setdefault((k[0], k[1], day), set()).add(k[5])
    got = {(a, b, c): v for a, b, c, v in capture.distinct_keys_changed_per_day(spark, tables).collect()}
    assert set(got) == set(keys)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in keys.items())

    lags, seen = {}, set()
    for r, ev in valid:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            lags.setdefault(r["topic"], []).append(int(r["timestamp"].timestamp() * 1000) - ev["source"]["ts_ms"])
    for topic, records, *quantiles in capture.capture_lag_quantiles(spark, tables).collect():
        xs = sorted(lags[topic])
        assert records == len(xs)
        for q, v in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(rank - q * len(xs)) for rank in ranks) <= 0.01 * len(xs) + 1

    users = {}
    for seq, user, product, amount, ts in bf.order_rows(tables):
        users.setdefault(ts.replace(minute=0, second=0, microsecond=0, tzinfo=None), set()).add(user)
    got = {h: v for h, v in orders.hourly_distinct_users(spark, tables).collect()}
    assert set(got) == set(users)
    assert all(abs(got[h] - len(u)) <= 0.05 * len(u) for h, u in users.items())


def test_order_reports(spark, tables):
    totals = {}
    for seq, user, product, amount, ts in bf.order_rows(tables):
        t = totals.setdefault(user, [0, None, None])
        t[0] += 1
        if amount is not None:
            t[1] = (t[1] or 0) + amount
        t[2] = ts if t[2] is None else max(t[2], ts)
    same(rows_of(orders.user_order_totals(spark, tables)), [(u, n, a, naive(t)) for u, (n, a, t) in totals.items()])
    late = {}
    for s, u, p, a, t, start, wm, is_late in bf.marked_orders(tables):
        late.setdefault(naive(start), [0, 0])[1 if is_late else 0] += 1
    same(rows_of(orders.window_late_counts(spark, tables)), [(k, a, b) for k, (a, b) in late.items()])
    bad = [(r["seq"], r["file_name"], r["line"]) for r in bf.rows(tables, "order_stream") if bf.parse_order_line(r["line"]) is None]
    same(rows_of(orders.order_csv_rejects(spark, tables)), bad)


def test_score_reports(spark, tables):
    totals = bf.score_totals(tables)
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    same(rows_of(scores.score_top_players(spark, tables)), [(i + 1, n, t) for i, (n, t) in enumerate(top)])
    rejects = []
    for conn, rec, raw in bf.feed_records(tables):
        _, reason = bf.decode_score(raw)
        if reason:
            rejects.append((conn, rec, raw.decode("utf-8", "replace"), reason))
    same(rows_of(scores.score_changelog_rejects(spark, tables)), rejects)


def test_replica_reports(spark, tables):
    cust = bf.change_rows(bf.decode_events(tables, "dbsrv9.shop.customers", True), "id")
    by_id = {}
    for ch in cust:
        by_id.setdefault(ch[5].get("id"), []).append(ch)
    history = []
    for key, chs in by_id.items():
        chs.sort(key=lambda c: c[:4])
        for i, c in enumerate(chs):
            if c[4] in ("+I", "+U"):
                n = chs[i + 1] if i + 1 < len(chs) else (None, None, None)
                img = c[5]
                history.append((key, img.get("first_name"), img.get("last_name"), img.get("email"), c[0], c[1], c[2], n[0], n[1], n[2]))
    same(rows_of(replicas.customer_history_versions(spark, tables)), history)
    stock = bf.replica_of(bf.change_rows(bf.decode_events(tables, "dbsrv9.shop.products_on_hand", True), "product_id"), "product_id")
    same(rows_of(replicas.stock_on_hand_replica(spark, tables)), [(k, v["quantity"]) for k, v in stock.items()])
    accounts = bf.replica_of(bf.change_rows(bf.decode_events(tables, "dbsrv9.legacy.accounts", False), "acct_no"), "acct_no")
    same(rows_of(replicas.legacy_account_replica(spark, tables)), [(k, v.get("balance")) for k, v in accounts.items()])


def test_change_feed_export_in_log_order(spark, tables):
    rows = capture.change_feed_export(spark, tables).collect()
    _, valid = bf.change_records(tables)
    shop = {k for k in bf.unique_change_events(valid) if k[0] == "shop"}
    assert sorted((r["table_name"], r["file"], r["pos"], r["row"], r["key_value"]) for r in rows) == sorted(
        (k[1], k[2], k[3], k[4], k[5]) for k in shop
    )
    positions = [(r["file"], r["pos"], r["row"], r["table_name"], r["key_value"]) for r in rows]
    assert positions == sorted(positions)
    folder = max(glob.glob(os.path.join(work_root(spark).replace("file:", ""), "change-feed-text-*")), key=os.path.getmtime)
    lines = [line for f in sorted(glob.glob(os.path.join(folder, "part-*"))) for line in open(f).read().splitlines()]
    events = [json.loads(line) for line in lines]
    assert [(e["file"], e["pos"], e["row"]) for e in events] == [p[:3] for p in positions]
    assert all(set(e) >= {"op", "db", "table", "before", "after", "ts_ms", "file", "pos", "row"} for e in events)


def test_change_feed_export_is_read_back_in_order_without_new_ranges(spark, folder):
    # Made-up events: one stored twice, one without a key, and a text that is no event.
    def event(pos, image):
        source = {"name": "srv", "db": "shop", "table": "customers", "file": "binlog.000001", "pos": pos, "row": 0, "ts_ms": 1}
        return json.dumps({"payload": {"before": None, "after": image, "source": source, "op": "c"}})

    values = [event(30, {"id": 7}), event(10, {"id": 7}), event(20, {"email": "x"}), event(10, {"id": 7}), "{", None]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    for db, want in (("shop", [(10, "7"), (20, None), (30, "7")]), ("other", [])):
        rows = [(f"srv.{db}.customers", 0, i, None, None, value) for i, value in enumerate(values)]
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, db, "change_topic.parquet"))
        feed = capture.change_feed_export(spark, os.path.join(folder, db))
        assert [(r["pos"], r["key_value"]) for r in feed.collect()] == want
        assert "rangepartitioning" not in feed._jdf.queryExecution().toString()
