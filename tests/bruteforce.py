"""Plain-Python versions of the jobs, written from their rules, used as test oracles.

They read the Parquet tables with pyarrow and walk the rows one at a time, the
slow and obvious way, so that a test can compare a Spark job with an
independent computation.
"""

from __future__ import annotations

import base64
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

KINDS = {"INSERT": "+I", "UPDATE_BEFORE": "-U", "UPDATE_AFTER": "+U", "DELETE": "-D"}
INT_RE = re.compile(r"[+-]?[0-9]+")
TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?")


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def strict_int(text):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


# ---- feed framing and the score changelog ----------------------------------


def feed_records(data_dir: str) -> list[tuple[int, int, bytes]]:
    chunks = defaultdict(list)
    for r in rows(data_dir, "feed_chunks"):
        chunks[r["conn_id"]].append((r["chunk_no"], r["payload"]))
    out = []
    for conn, parts in chunks.items():
        stream = b"".join(p for _, p in sorted(parts))
        pieces = stream.split(b"\n")
        if pieces and pieces[-1] == b"":
            pieces = pieces[:-1]
        for i, p in enumerate(pieces):
            out.append((conn, i, p))
    return out


def decode_score(record: bytes):
    text = record.decode("utf-8", errors="replace")
    fields = text.split("|")
    while fields and fields[-1] == "":
        fields.pop()
    if not fields or fields[0] not in KINDS:
        return None, "bad_kind"
    if len(fields) < 3:
        return None, "missing_field"
    score = strict_int(fields[2])
    if score is None:
        return None, "bad_value"
    return (KINDS[fields[0]], fields[1], score), None


def score_changes(data_dir: str):
    out = []
    for conn, rec, raw in sorted(feed_records(data_dir)):
        change, _ = decode_score(raw)
        if change:
            out.append((conn, rec) + change)
    return out


def replay_scores(data_dir: str):
    """(final bag, orphan retractions, add/retract trace)."""
    bag = Counter()
    rows_of = Counter()
    total_of = Counter()
    orphans, trace = [], []
    for conn, rec, kind, name, score in score_changes(data_dir):
        key = (name, score)
        if kind in ("+I", "+U"):
            bag[key] += 1
            d = 1
        elif bag[key] > 0:
            bag[key] -= 1
            d = -1
        else:
            orphans.append((conn, rec, kind, name, score))
            continue
        rb, tb = rows_of[name], total_of[name]
        rows_of[name] += d
        total_of[name] += d * score
        ra, ta = rows_of[name], total_of[name]
        if rb == 0:
            trace.append((conn, rec, 1, True, name, ta))
        elif ra == 0:
            trace.append((conn, rec, 0, False, name, tb))
        elif ta != tb:
            trace.append((conn, rec, 0, False, name, tb))
            trace.append((conn, rec, 1, True, name, ta))
    final = {k: c for k, c in bag.items() if c > 0}
    return final, orphans, trace


def score_totals(data_dir: str) -> dict[str, int]:
    final, _, _ = replay_scores(data_dir)
    totals = Counter()
    present = set()
    for (name, score), copies in final.items():
        totals[name] += score * copies
        present.add(name)
    return {n: totals[n] for n in present}


def daily_score_totals(data_dir: str):
    """(day, name, total or None) for each total that differs from the day before."""
    chunks = defaultdict(list)
    for r in rows(data_dir, "feed_chunks"):
        chunks[r["conn_id"]].append((r["chunk_no"], r["received_at"].date(), r["payload"]))
    days = sorted({day for parts in chunks.values() for _, day, _ in parts})
    counts_from = {}
    for conn, parts in chunks.items():
        rec, latest = 0, days[0]
        for _, day, payload in sorted(parts):
            latest = max(latest, day)
            for _ in range(payload.count(b"\n")):
                counts_from[conn, rec] = latest
                rec += 1
    out, before = [], {}
    changes = score_changes(data_dir)
    for day in days:
        bag = Counter()
        for conn, rec, kind, name, score in changes:
            if counts_from.get((conn, rec), days[-1]) <= day:
                bag[name, score] = max(0, bag[name, score] + (1 if kind in ("+I", "+U") else -1))
        now = {}
        for (name, score), copies in bag.items():
            if copies:
                now[name] = now.get(name, 0) + score * copies
        out += [(day, n, now.get(n)) for n in now.keys() | before.keys() if now.get(n) != before.get(n)]
        before = now
    return out


# ---- landed order lines -------------------------------------------------------


def parse_order_line(line: str):
    f = line.split(",")
    if len(f) != 4:
        return None
    user = strict_int(f[0])
    if user is None:
        return None
    amount = None
    if f[2] != "":
        amount = strict_int(f[2])
        if amount is None:
            return None
    if not TS_RE.fullmatch(f[3]):
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in f[3] else "%Y-%m-%d %H:%M:%S"
    try:
        ts = datetime.strptime(f[3], fmt).replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return user, f[1], amount, ts


def order_rows(data_dir: str):
    out = []
    for r in sorted(rows(data_dir, "order_stream"), key=lambda r: r["seq"]):
        p = parse_order_line(r["line"])
        if p:
            out.append((r["seq"],) + p)
    return out


def window_start(ts: datetime, size=5) -> datetime:
    us = int(ts.timestamp() * 1_000_000)
    step = size * 1_000_000
    return datetime.fromtimestamp((us // step) * step / 1_000_000, tz=timezone.utc)


def marked_orders(data_dir: str, size=5, delay=3):
    out = []
    w = None
    for seq, user, product, amount, ts in order_rows(data_dir):
        start = window_start(ts, size)
        end = start + timedelta(seconds=size)
        wm = w - timedelta(seconds=delay) if w is not None else None
        late = wm is not None and end <= wm
        out.append((seq, user, product, amount, ts, start, wm, late))
        w = ts if w is None else max(w, ts)
    return out


def window_stats(data_dir: str):
    acc = {}
    for seq, user, product, amount, ts, start, wm, late in marked_orders(data_dir):
        if late:
            continue
        a = acc.setdefault(start, [0, None, set()])
        a[0] += 1
        if amount is not None:
            a[1] = (a[1] or 0) + amount
        if product is not None:
            a[2].add(product)
    return {
        s.strftime("%Y-%m-%d %H:%M:%S.") + f"{s.microsecond // 1000:03d}": (n, total, len(ps))
        for s, (n, total, ps) in acc.items()
    }


# ---- population lines -----------------------------------------------------------


def parse_csv4180(line: str):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(line[i:j])
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def population_rows(data_dir: str):
    out = []
    for r in rows(data_dir, "population_csv"):
        f = parse_csv4180(r["line"])
        if f is None or len(f) != 4:
            continue
        year = strict_int(f[2])
        if year is None:
            continue
        diff = None
        if f[3] != "":
            diff = strict_int(f[3])
            if diff is None:
                continue
        out.append((r["seq"], f[0], f[1], year, diff))
    return out


def city_totals(prows):
    acc = {}
    for _, city, state, year, diff in prows:
        a = acc.setdefault((city, state), [year, None])
        a[0] = max(a[0], year)
        if diff is not None:
            a[1] = (a[1] or 0) + diff
    return {k: tuple(v) for k, v in acc.items()}


def top_two(totals):
    by_state = defaultdict(list)
    for (city, state), (year, pop) in totals.items():
        by_state[state].append((city, year, pop))
    out = set()
    for state, cities in by_state.items():
        cities.sort(key=lambda c: (c[2] is None, -(c[2] or 0), -c[1], c[0].encode()))
        for city, year, pop in cities[:2]:
            out.add((state, city, year, pop))
    return out


def top_cities_changelog(data_dir: str):
    prows = population_rows(data_dir)
    years = sorted({r[3] for r in prows})
    before, out = set(), []
    for y in years:
        after = top_two(city_totals([r for r in prows if r[3] <= y]))
        for s, c, ly, p in before - after:
            out.append((y, "-D", s, c, ly, p))
        for s, c, ly, p in after - before:
            out.append((y, "+I", s, c, ly, p))
        before = after
    return out


# ---- change events ----------------------------------------------------------------


def unscaled_decimal(text):
    if text is None:
        return None
    raw = base64.b64decode(text)
    return Decimal(int.from_bytes(raw, "big", signed=True)).scaleb(-3)


def decode_events(data_dir: str, topic: str, enveloped: bool):
    """Valid events of ``topic`` as dicts, with their bus fields."""
    out = []
    for r in rows(data_dir, "change_topic"):
        if r["topic"] != topic or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ev = obj.get("payload") if enveloped else obj
        if not isinstance(ev, dict):
            continue
        op = ev.get("op")
        if op not in ("c", "r", "u", "d"):
            continue
        if op in ("c", "r", "u") and not isinstance(ev.get("after"), dict):
            continue
        if op in ("u", "d") and not isinstance(ev.get("before"), dict):
            continue
        src = ev.get("source") or {}
        if src.get("file") is None or src.get("pos") is None or src.get("row") is None:
            continue
        out.append(dict(ev, _partition=r["partition"], _offset=r["offset"], _ts=r["timestamp"]))
    return out


def change_rows(events, key: str):
    """Change rows ``(file, pos, row, sub, kind, image)``, each change once."""
    seen = {}
    for ev in sorted(events, key=lambda e: (e["_partition"], e["_offset"])):
        s = ev["source"]
        op = ev["op"]
        if op in ("c", "r"):
            parts = [(1, "+I", ev["after"])]
        elif op == "u":
            parts = [(0, "-U", ev["before"]), (1, "+U", ev["after"])]
        else:
            parts = [(0, "-D", ev["before"])]
        for sub, kind, img in parts:
            ident = (s["file"], s["pos"], s["row"], sub, img.get(key))
            seen.setdefault(ident, (s["file"], s["pos"], s["row"], sub, kind, img))
    return list(seen.values())


def replica_of(changes, key: str):
    best = {}
    for ch in changes:
        k = ch[5].get(key)
        if k not in best or ch[:4] > best[k][:4]:
            best[k] = ch
    return {k: ch[5] for k, ch in best.items() if ch[4] in ("+I", "+U")}


# ---- reports over all change topics --------------------------------------------------

TABLE_KEYS = {"customers": "id", "products": "id", "products_on_hand": "product_id", "orders": "order_number", "accounts": "acct_no"}


def classify_record(r: dict):
    """(reason, event) of one stored record of a change topic."""
    try:
        obj = json.loads(r["value"])
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    if r["topic"].split(".")[1] == "shop":
        ev = obj.get("payload")
        if not isinstance(ev, dict):
            return "no_payload", None
    else:
        ev = obj
    op = ev.get("op")
    if op not in ("c", "r", "u", "d"):
        return "bad_op", None
    if op in ("c", "r", "u") and not isinstance(ev.get("after"), dict):
        return "missing_image", None
    if op in ("u", "d") and not isinstance(ev.get("before"), dict):
        return "missing_image", None
    s = ev.get("source")
    if not isinstance(s, dict) or s.get("file") is None or s.get("pos") is None or s.get("row") is None:
        return "no_position", None
    return None, ev


def change_records(data_dir: str):
    """(rejects by record, valid (record, event) pairs) over every change topic."""
    rejects, valid = {}, []
    for r in rows(data_dir, "change_topic"):
        if r["topic"] == "people_csv" or r["value"] is None:
            continue
        reason, ev = classify_record(r)
        if reason:
            rejects[(r["topic"], r["partition"], r["offset"])] = reason
        else:
            valid.append((r, ev))
    return rejects, valid


def event_key(ev) -> str | None:
    img = ev["before"] if ev["op"] == "d" else ev["after"]
    k = img.get(TABLE_KEYS[ev["source"]["table"]])
    return None if k is None else str(k)


def unique_change_events(valid):
    out = {}
    for r, ev in sorted(valid, key=lambda x: (x[0]["partition"], x[0]["offset"])):
        s = ev["source"]
        out.setdefault((s["db"], s["table"], s["file"], s["pos"], s["row"], event_key(ev)), (r, ev))
    return out
