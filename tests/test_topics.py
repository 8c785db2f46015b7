"""Word, visit, app-event, live-event and order jobs against brute force."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rillet.functions.net import ipv4_to_long
from rillet.plans import app_events, live, orders, words
from tests import brute
from tests.helpers import assert_same_rows


def word_values(d):
    return [(r, brute.text(r)) for r in brute.records_once(brute.load(d, "word_records"))]


def test_word_count_and_tokens(spark, odd_dir):
    vals = word_values(odd_dir)
    lower, exact, toks, lens = Counter(), Counter(), [], []
    for r, t in vals:
        if t is None:
            continue
        for i, p in enumerate(brute.java_split(t), start=1):
            lower[brute.java_trim(p.lower())] += 1
            exact[brute.java_trim(p)] += 1
            toks.append((r["partition"], r["offset"], i, brute.java_trim(p)))
            lens.append((r["partition"], r["offset"], i, p, len(p.encode("utf-16-le")) // 2))
    assert_same_rows(words.word_count(spark, odd_dir).collect(), list(lower.items()))
    assert_same_rows(words.word_counts_exactly_once(spark, odd_dir).collect(), list(exact.items()))
    assert_same_rows(words.word_tokens(spark, odd_dir).collect(), toks)
    assert_same_rows(words.token_lengths(spark, odd_dir).collect(), lens)


def test_split_rules(spark):
    from pyspark.sql import functions as F

    from rillet.functions.text import split_dropping_trailing, trim_control, utf16_length

    df = spark.createDataFrame([("",), (",",), (",,a,,",), ("ab,ab,ab",), (" \ta\x01 ",)], "s string")
    got = [r[0] for r in df.select(split_dropping_trailing("s")).collect()]
    assert got == [[""], [], ["", "", "a"], ["ab", "ab", "ab"], [" \ta\x01 "]]
    assert df.select(trim_control("s")).collect()[4][0] == "a"
    assert spark.range(1).select(utf16_length(F.lit("a\U0001F600\t"))).first()[0] == 4


def test_content_route(spark, odd_dir):
    exp = [(r["partition"], r["offset"], 0 if t is not None and "stream" in t.lower() else 1) for r, t in word_values(odd_dir)]
    got = words.topic_content_route(spark, odd_dir).select("partition", "offset", "partition_out").collect()
    assert_same_rows(got, exp)


def parsed_visits(d):
    out = []
    for r in brute.load(d, "visit_lines"):
        o = brute.obj(r["line"])
        if o is None:
            continue

        def num(k, integer):
            x = o.get(k)
            if brute.is_int(x) or isinstance(x, float):
                return int(x) if integer else float(x)
            if isinstance(x, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", x):
                return int(float(x)) if integer else float(x)
            return 0 if integer else 0.0

        out.append((r["line_id"], num("categoryId", True), num("id", True), brute.as_string(o, "description"),
                    brute.as_string(o, "ip"), num("money", False), brute.as_string(o, "name"),
                    brute.as_string(o, "os"), num("status", True), num("ts", True)))
    return out


def app_objects(d):
    out = []
    for r in brute.records_once(brute.load(d, "app_event_records")):
        out.append((r, brute.obj(brute.text(r))))
    return out


def test_app_event_jobs(spark, odd_dir):
    recs = app_objects(odd_dir)
    bad = [(f"{r['topic']}_{r['partition']}_{r['offset']}", brute.text(r)) for r, o in recs if o is None]
    assert_same_rows(app_events.malformed_app_events(spark, odd_dir).collect(), bad)
    with_uid = [(r, o) for r, o in recs if o is not None and isinstance(o.get("uid"), str)]
    counts = defaultdict(lambda: [0, 0])
    for r, o in with_uid:
        counts[o["uid"]][0] += 1
        counts[o["uid"]][1] += isinstance(o.get("ip"), str)
    assert_same_rows(app_events.user_event_counts(spark, odd_dir).collect(), [(k, a, b) for k, (a, b) in counts.items()])
    dau = defaultdict(set)
    for r, o in with_uid:
        t = brute.int_or_digits(o, "time")
        if t is not None:
            dau[brute.utc(t).date()].add(o["uid"])
    assert_same_rows(app_events.daily_active_users(spark, odd_dir).collect(), [(k, len(v)) for k, v in dau.items()])


def test_ip_lookup(spark, odd_dir):
    ranges = brute.load(odd_dir, "ip_ranges")
    exp = []
    for r, o in app_objects(odd_dir):
        if o is None:
            continue
        ip = brute.as_string(o, "ip")
        num = None
        if ip is not None and re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", ip):
            parts = [int(x) for x in ip.split(".")]
            if all(p <= 255 for p in parts):
                num = (parts[0] << 24) + (parts[1] << 16) + (parts[2] << 8) + parts[3]
        hits = sorted((g["range_id"], g["province_id"], g["city"]) for g in ranges
                      if num is not None and g["ip_lo"] <= num <= g["ip_hi"])
        exp.append((r["partition"], r["offset"], ip, num, hits[0][1] if hits else None, hits[0][2] if hits else None))
    assert_same_rows(app_events.ip_region_lookup(spark, odd_dir).collect(), exp)


def test_ipv4_rules(spark):
    df = spark.createDataFrame([("10.0.0.5",), ("256.1.1.1",), (" 1.2.3.4",), ("1.2.3",), ("::1",), ("",)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [167772165, None, None, None, None, None]


def test_key_sample_share(spark, odd_dir):
    s = app_events.key_sample(spark, odd_dir)
    users = app_events.user_events(app_events.app_records(spark, odd_dir)).select("uid").distinct().count()
    chosen = s.select("uid").distinct().count()
    assert 0 < chosen < users
    per_uid = dict(s.groupBy("uid").count().collect())
    all_uid = dict(app_events.user_events(app_events.app_records(spark, odd_dir)).groupBy("uid").count().collect())
    assert all(per_uid[u] == all_uid[u] for u in per_uid)


def test_live_jobs(spark, odd_dir):
    ev = brute.live_events(odd_dir)
    counts, changelog = Counter(), []
    for e in ev:
        if e["type"] is None:
            continue
        counts[e["type"]] += 1
        c = counts[e["type"]]
        if c == 1:
            changelog.append((e["partition"], e["offset"], "+I", e["type"], 1))
        else:
            changelog += [(e["partition"], e["offset"], "-U", e["type"], c - 1), (e["partition"], e["offset"], "+U", e["type"], c)]
    assert_same_rows(live.category_count_changelog(spark, odd_dir).collect(), changelog)

    last, cnt, ttl = {}, {}, []
    for e in ev:
        u = e["userid"]
        if u is None:
            continue
        t = brute.ms(e["record_time"])
        cnt[u] = 1 if u not in last or t - last[u] >= 10_000 else cnt[u] + 1
        last[u] = t
        ttl.append((e["partition"], e["offset"], u, cnt[u]))
    assert_same_rows(live.ttl_counter(spark, odd_dir).collect(), ttl)

    m, stats = None, Counter()
    for e in ev:
        if e["event_ms"] is None or e["type"] is None or e["province"] is None:
            continue
        start = (e["event_ms"] // 60000) * 60000
        if not (m is not None and start + 70000 <= m):
            stats[(brute.utc(start), e["type"], e["province"])] += 1
        m = e["event_ms"] if m is None else max(m, e["event_ms"])
    assert_same_rows(live.live_stats_per_minute(spark, odd_dir).collect(), [(*k, v) for k, v in stats.items()])

    concat = defaultdict(list)
    for e in ev:
        if e["userid"] is not None and e["type"] is not None:
            concat[e["userid"]].append(e["type"].lower())
    assert_same_rows(live.running_type_concat(spark, odd_dir).collect(), [(u, "".join(v), len(v)) for u, v in concat.items()])


def parsed_orders(d):
    out = []
    for r in brute.records_once(brute.load(d, "order_messages")):
        o = brute.obj(brute.text(r))
        if o is None:
            continue
        sid = o.get("id") if isinstance(o.get("id"), str) else None
        ts = o.get("ts") if isinstance(o.get("ts"), str) else None
        if sid is None or ts is None or not re.fullmatch(r"[0-9]{17}", ts):
            continue
        m = o.get("money")
        if isinstance(m, str):
            m = float(m) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", m) else None
        elif not (brute.is_int(m) or isinstance(m, float)):
            m = None
        st = o.get("status") if brute.is_int(o.get("status")) else None
        uid = o.get("userId") if isinstance(o.get("userId"), str) else None
        out.append((r["partition"], r["offset"], sid, uid, None if m is None else float(m), st, ts))
    return out


def test_order_jobs(spark, odd_dir):
    rows = parsed_orders(odd_dir)
    by_ts, by_arrival = {}, {}
    for p, off, i, u, m, st, ts in rows:
        if i not in by_ts or (ts, off) > (by_ts[i][4], by_ts[i][5]):
            by_ts[i] = (u, m, st, ts, ts, off)
        if i not in by_arrival or (off, p) > by_arrival[i][4]:
            by_arrival[i] = (u, m, st, ts, (off, p))
    exp = [(i, u, m, st, ts, ts[:8]) for i, (u, m, st, ts, _, _) in by_ts.items()]
    assert_same_rows(orders.order_ingest_keyed(spark, odd_dir).collect(), exp)
    assert_same_rows(orders.order_latest_by_arrival(spark, odd_dir).collect(),
                     [(i, u, m, st, ts) for i, (u, m, st, ts, _) in by_arrival.items()])


def test_late_live_events_complement_stats(spark, odd_dir):
    ev = live.live_event_decode(spark, odd_dir).where("event_time is not null and type is not null and province is not null")
    late = live.late_live_events(spark, odd_dir)
    counted = live.live_stats_per_minute(spark, odd_dir).agg(F.sum("cnt")).first()[0]
    assert late.count() + counted == ev.count()


def test_minute_counts_sql_matches_without_late_rows(spark, odd_dir):
    ev = live.live_event_decode(spark, odd_dir)
    sql = live.minute_counts_sql(spark, ev).collect()
    assert_same_rows(sql, live.minute_stats(ev, delay_ms=10**12).collect())


def test_processing_time_clock(spark):
    from rillet.functions.time import processing_time

    df = spark.createDataFrame([(1,)], "x int").withColumn("clock", F.lit("2026-06-01 00:00:00").cast("timestamp"))
    assert df.select(processing_time("clock")).first()[0].year == 2026
    assert df.select(processing_time()).first()[0] is not None


def test_text_after_a_json_value_is_malformed(spark):
    from pyspark.sql import functions as F

    from rillet.functions.json import parse_json_object, with_json_object
    from rillet.functions.net import ipv4_to_long
    from rillet.functions.text import split_dropping_trailing

    # Made up for the test: corrupted records and line breaks at the end of a field.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', "[1]", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r[0] for r in df.where(parse_json_object("t").isNotNull()).orderBy("i").collect()] == [0, 1]
    assert [r[0] for r in with_json_object(df, "t").where("_v is not null").orderBy("i").collect()] == [0, 1]
    assert with_json_object(df, "t").count() == len(texts)
    row = spark.range(1).select(ipv4_to_long(F.lit("1.2.3.4\n")), F.size(split_dropping_trailing(F.lit("a,,\n"), ","))).first()
    assert tuple(row) == (None, 3)
