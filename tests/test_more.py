"""More jobs against row-by-row restatements on the odd tables."""

import re
from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from rillet.plans import app_events, binlog, changes, live, orders
from tests import brute
from tests.helpers import assert_same_rows
from tests.test_topics import app_objects, parsed_orders


def test_startup_event_etl(spark, odd_dir):
    ranges = brute.load(odd_dir, "ip_ranges")

    def region(ip):
        if ip is None or not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", ip):
            return None, None
        p = [int(x) for x in ip.split(".")]
        if any(x > 255 for x in p):
            return None, None
        n = (p[0] << 24) + (p[1] << 16) + (p[2] << 8) + p[3]
        hits = sorted((g["range_id"], g["province_id"], g["city"]) for g in ranges if g["ip_lo"] <= n <= g["ip_hi"])
        return (hits[0][1], hits[0][2]) if hits else (None, None)

    exp = []
    for r, o in app_objects(odd_dir):
        if o is None or brute.as_string(o, "event") != "startup":
            continue
        t = brute.int_or_digits(o, "time") or 0
        nu = brute.int_or_digits(o, "nu") or 0
        ip = brute.as_string(o, "ip")
        prov, city = region(ip)
        when = brute.utc(t)
        exp.append((f"{r['topic']}_{r['partition']}_{r['offset']}",
                    *[brute.as_string(o, k) for k in ["device", "deviceType", "os", "event", "net", "channel", "uid"]],
                    nu, ip, t, brute.as_string(o, "version"), prov, city, when.strftime("%Y%m%d"), when.strftime("%H"),
                    brute.ms(r["timestamp"])))
    assert_same_rows(app_events.startup_event_etl(spark, odd_dir).collect(), exp)
    hourly = defaultdict(lambda: [0, set()])
    for e in exp:
        day, hour, province, uid = e[14], e[15], e[12], e[7]
        g = hourly[(day, hour, province)]
        g[0] += 1
        if uid is not None:
            g[1].add(uid)
    assert_same_rows(app_events.hourly_startups_by_province(spark, odd_dir).collect(),
                     [(*k, n, len(u)) for k, (n, u) in hourly.items()])


def test_status_funnel(spark, odd_dir):
    latest = {}
    for p, off, i, u, m, st, ts in parsed_orders(odd_dir):
        if i not in latest or (ts, off) > (latest[i][4], latest[i][5]):
            latest[i] = (u, m, st, ts, ts, off)
    days = defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    for i, (u, m, st, ts, _, _) in latest.items():
        d = days[ts[:8]]
        d[0] += 1
        if st in (0, 1, 2):
            d[1 + st] += 1
        if st == 1 and m is not None:
            d[4] += Decimal(repr(m)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert_same_rows(orders.order_status_funnel(spark, odd_dir).collect(),
                     [(k, a, b, c, e, float(f)) for k, (a, b, c, e, f) in days.items()])


def test_change_feed_views(spark, odd_dir):

    recs = []
    for r in brute.records_once(brute.load(odd_dir, "db_changes")):
        o = brute.obj(brute.text(r))
        if o is None:
            continue
        op = o.get("op")
        img = o.get("before") if op == "d" else o.get("after")
        recs.append((r, o, op, brute.as_string(img, "id") if isinstance(img, dict) else None, r["topic"].split(".")))
    snap = [(t[2], r["partition"], r["offset"], op, key, op == "r", o.get("source", {}).get("ts_ms"))
            for r, o, op, key, t in recs if t[1] == "shop" and t[2] in ("order_info", "dim_sku")]
    assert_same_rows(changes.cdc_snapshot_then_changes(spark, odd_dir).collect(), snap)

    inserts = [(r, o) for r, o, op, key, t in recs if t[2] == "product" and op == "c"]

    def product(a):
        return (a.get("id"), a.get("name"), brute.as_string(a, "catagory"), a.get("note"),
                float(a["price"]) if a.get("price") is not None else None)

    assert_same_rows(changes.product_inserts_typed(spark, odd_dir).collect(),
                     [(r["partition"], r["offset"], *product(o["after"])) for r, o in inserts])
    replica = {}
    for r, o in sorted(inserts, key=lambda x: (x[0]["offset"], x[0]["partition"])):
        replica[o["after"]["id"]] = product(o["after"])
    assert_same_rows(changes.product_cdc_replica(spark, odd_dir).collect(), list(replica.values()))

    lo = brute.utc(0).replace(year=2026, month=6, day=3)
    hi = lo + timedelta(days=1)
    latest = {}
    for r, o, op, key, t in recs:
        ts = r["timestamp"].replace(tzinfo=None)
        if t[2] != "order_info" or not (lo < ts <= hi):
            continue
        if key not in latest or (r["offset"], r["partition"]) > latest[key][0]:
            latest[key] = ((r["offset"], r["partition"]), op, o.get("after"), ts)
    exp = []
    for key, (_, op, a, ts) in latest.items():
        a = a if op != "d" else None
        g = (lambda k: a.get(k) if a else None)
        exp.append((key, op, g("amt"), g("status"), g("ts"), g("province_id"), g("user_id"), ts))
    assert_same_rows(changes.incremental_order_changes(spark, odd_dir).collect(), exp)


def camel(name):
    return re.sub(r"_([^\W\d_])", lambda m: m.group(1).upper(), name)


def test_binlog_row_maps(spark, odd_dir):
    exp = []
    for r in brute.records_once(brute.load(odd_dir, "binlog_batches")):
        o = brute.obj(brute.text(r))
        if o is None or o.get("type") != "INSERT" or not isinstance(o.get("data"), list):
            continue
        for i, row in enumerate(o["data"], start=1):
            exp.append((o.get("table"), r["partition"], r["offset"], i,
                        {camel(k): (None if v is None else brute.as_string(row, k)) for k, v in row.items()}))
    assert_same_rows(binlog.binlog_row_maps(spark, odd_dir).collect(), exp)


def test_timers_and_uv(spark, odd_dir):
    ev = brute.live_events(odd_dir)
    timers = {(e["userid"], e["record_time"].replace(tzinfo=None) + timedelta(seconds=15)) for e in ev if e["userid"] is not None}
    assert_same_rows(live.keyed_timers(spark, odd_dir).collect(), list(timers))
    uv = defaultdict(set)
    for e in ev:
        if e["event_ms"] is not None and e["type"] is not None and e["userid"] is not None:
            uv[(brute.utc((e["event_ms"] // 60000) * 60000), e["type"])].add(e["userid"])
    assert_same_rows(live.live_uv_per_minute(spark, odd_dir).collect(), [(*k, len(v)) for k, v in uv.items()])
    part = defaultdict(list)
    for e in sorted(ev, key=lambda e: (e["partition"], e["offset"])):
        if e["type"] is not None:
            part[e["partition"]].append(e["type"])
    assert_same_rows(live.partition_type_concat(spark, odd_dir).collect(), [(p, "".join(v), len(v)) for p, v in part.items()])


def replay_current(data_dir, table):
    cur = {}
    recs = []
    for r in brute.records_once(brute.load(data_dir, "db_changes")):
        o = brute.obj(brute.text(r))
        if o is None or r["topic"] != "shopdb.shop." + table:
            continue
        op = o.get("op")
        img = o.get("before") if op == "d" else o.get("after")
        recs.append((r, op, brute.as_string(img, "id") if isinstance(img, dict) else None, o))
    for r, op, key, o in sorted(recs, key=lambda x: (x[0]["offset"], x[0]["partition"])):
        cur[key] = (op, o, r)
    return {k: v for k, v in cur.items() if v[0] != "d"}


def cents(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) if x is not None else Decimal(0)


def test_sku_reports(spark, odd_dir):
    skus = replay_current(odd_dir, "dim_sku")
    exp_sku = [(o["after"]["id"], o["after"].get("name"), o["after"].get("catagory"), o["after"].get("price")) for _, o, _ in skus.values()]
    assert_same_rows(changes.ods_sku(spark, odd_dir).collect(), exp_sku)
    category = {row[0]: row[2] for row in exp_sku}
    dwd = changes.dwd_order_detail(spark, odd_dir).collect()
    by_ps, by_cat = defaultdict(lambda: [Decimal(0), 0, set()]), defaultdict(lambda: [Decimal(0), 0, set()])
    for d in dwd:
        for groups, key in ((by_ps, (d.province_id, d.sku_id)), (by_cat, category.get(d.sku_id))):
            g = groups[key]
            g[0] += cents(d.sku_amt)
            g[1] += d.sku_num or 0
            g[2].add(d.order_id)
    exp_ps = [(p, s, float(a), n, len(o)) for (p, s), (a, n, o) in by_ps.items()]
    assert_same_rows(changes.province_sku_sales(spark, odd_dir).collect(), exp_ps)
    assert_same_rows(changes.category_sales(spark, odd_dir).collect(),
                     [(c, float(a), n, len(o)) for c, (a, n, o) in by_cat.items()])
    top = []
    per_p = defaultdict(list)
    for p, s, rev, _, _ in exp_ps:
        per_p[p].append((s, rev))
    for p, items in per_p.items():
        ranked = sorted(items, key=lambda x: (-x[1], x[0] is None, x[0] if x[0] is not None else 0))[:3]
        top += [(p, i + 1, s, rev) for i, (s, rev) in enumerate(ranked)]
    assert_same_rows(changes.top_skus_per_province(spark, odd_dir).collect(), top)

    provinces = {r["province_id"]: r["name"] for r in brute.load(odd_dir, "province_dim")}
    users = {r.user_id: r.user_name for r in binlog.user_table_from_binlog(spark, odd_dir).collect()}
    exp_enriched = [(d.id, d.order_id, d.sku_id, d.sku_amt, d.dt, provinces.get(d.province_id), users.get(d.user_id),
                     category.get(d.sku_id)) for d in dwd]
    assert_same_rows(changes.order_detail_enriched(spark, odd_dir).collect(), exp_enriched)


def test_access_window_views(spark, odd_dir):
    from rillet.plans import access

    valid = brute.valid_access(brute.load(odd_dir, "access_lines"))
    avg, lists = defaultdict(list), defaultdict(list)
    for s, t, d, tr in valid:
        avg[(d, (t // 10000) * 10000)].append(tr)
        lists[(d, (t // 5000) * 5000)].append((s, tr))
    assert_same_rows(access.window_average_traffic(spark, odd_dir).collect(),
                     [(d, brute.utc(w), brute.utc(w + 10000), sum(v) / len(v), len(v)) for (d, w), v in avg.items()])
    assert_same_rows(access.window_traffic_lists(spark, odd_dir).collect(),
                     [(d, brute.utc(w), [x[1] for x in sorted(v)], [x[0] for x in sorted(v)]) for (d, w), v in lists.items()])
    cut = 1780304400000  # 2026-06-01T09:00:00Z
    exp = [("raw", s, d, brute.utc(t), tr, 1) for s, t, d, tr in valid if t >= cut]
    hours = defaultdict(lambda: [0.0, 0])
    for s, t, d, tr in valid:
        if t < cut:
            h = hours[(d, (t // 3600000) * 3600000)]
            h[0] += tr
            h[1] += 1
    exp += [("rollup", None, d, brute.utc(h), v[0], v[1]) for (d, h), v in hours.items()]
    assert_same_rows(access.retention_rollup(spark, odd_dir).collect(), exp)
    expand = []
    for s, t, d, tr in valid:
        if d == access.ROUTE_DOMAIN_1:
            expand.append((s, 1, d))
        else:
            expand += [(s, 1, "--domain--" + d), (s, 2, "--traffic--" + repr(tr))]
    assert_same_rows(access.conditional_expand(spark, odd_dir).collect(), expand)
    windows = defaultdict(set)
    for s, t, d, tr in valid:
        windows[(t // 5000) * 5000].add(d)

    def fmt(ms):
        # Windows start on whole seconds, so the fraction is always '.0'.
        return brute.utc(ms).strftime("%Y-%m-%d %H:%M:%S") + ".0"

    assert_same_rows(access.window_uv_report(spark, odd_dir).collect(),
                     [(brute.utc(w), f"窗口:【{fmt(w)},{fmt(w + 5000)}】，UV是：{len(v)}") for w, v in windows.items()])
