"""Change-feed, warehouse and binlog jobs against brute-force replay."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from rillet.plans import binlog, changes
from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def feed(odd_dir):
    out = []
    for r in brute.records_once(brute.load(odd_dir, "db_changes")):
        o = brute.obj(brute.text(r))
        if o is None:
            continue
        op = o.get("op")
        img = o.get("before") if op == "d" else o.get("after")
        key = brute.as_string(img, "id") if isinstance(img, dict) else None
        out.append({"r": r, "o": o, "op": op, "key": key, "table": r["topic"].split(".")[2]})
    return out


def replay(feed, table, until=None):
    cur = {}
    for c in sorted((c for c in feed if c["table"] == table), key=lambda c: (c["r"]["offset"], c["r"]["partition"])):
        if until is not None and c["r"]["timestamp"] > until:
            continue
        cur[c["key"]] = c
    return {k: c for k, c in cur.items() if c["op"] != "d"}


def test_envelope_and_flatten(spark, odd_dir, feed):
    names = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}
    got = {(r.partition, r.offset, r.table): r for r in changes.cdc_envelope(spark, odd_dir).collect()}
    assert len(got) == len(feed)
    for c in feed:
        g = got[(c["r"]["partition"], c["r"]["offset"], c["table"])]
        assert g.op == names.get(c["op"])
        assert json.loads(g.after) == (c["o"].get("after") or {})
        assert json.loads(g.before) == (c["o"].get("before") or {})
    flat = {(r.partition, r.offset, r.table): r for r in changes.cdc_flatten(spark, odd_dir).collect()}
    for c in feed:
        g = flat[(c["r"]["partition"], c["r"]["offset"], c["table"])]
        assert (json.loads(g.data) if g.data is not None else None) == c["o"].get("after")


def test_materialize_products(spark, odd_dir, feed):
    cur = replay(feed, "product")
    exp = [(a["id"], a.get("name"), brute.as_string(a, "catagory"), a.get("note"), float(a["price"]) if a.get("price") is not None else None)
           for a in (c["o"]["after"] for c in cur.values())]
    assert_same_rows(changes.cdc_materialize_products(spark, odd_dir).collect(), exp)


def order_tuple(a):
    return (a["id"], a.get("amt"), a.get("address"), a.get("ts"), a.get("status"), a.get("province_id"), a.get("user_id"))


def test_orders_as_of_and_fold(spark, odd_dir, feed):
    cut = datetime(2026, 6, 4, tzinfo=timezone.utc)
    exp = [order_tuple(c["o"]["after"]) for c in replay(feed, "order_info", cut).values()]
    assert_same_rows(changes.order_state_as_of(spark, odd_dir).collect(), exp)
    final = [order_tuple(c["o"]["after"]) for c in replay(feed, "order_info").values()]
    assert_same_rows(changes.order_snapshot_fold(spark, odd_dir).collect(), final)


def gmt8_day(ms_value):
    return (datetime.fromtimestamp(ms_value / 1000, tz=timezone.utc) + timedelta(hours=8)).strftime("%Y-%m-%d")


def test_warehouse_layers(spark, odd_dir, feed):
    orders = replay(feed, "order_info")
    details = replay(feed, "order_detail_info")
    exp_orders = [(*order_tuple(c["o"]["after"]), gmt8_day(c["o"]["after"]["ts"])) for c in orders.values()]
    assert_same_rows(changes.ods_order_info(spark, odd_dir).collect(), exp_orders)
    dwd = []
    for c in details.values():
        a = c["o"]["after"]
        ingest = c["r"]["timestamp"]
        o = orders.get(a.get("order_id"))
        if o is None:
            continue
        oa = o["o"]["after"]
        dwd.append((a["id"], a["order_id"], a.get("sku_id"), a.get("sku_name"), a.get("sku_num"), a.get("sku_price"),
                    a.get("sku_amt"), oa.get("province_id"), oa.get("user_id"), ingest.replace(tzinfo=None),
                    gmt8_day(brute.ms(ingest))))
    assert_same_rows(changes.dwd_order_detail(spark, odd_dir).collect(), dwd)
    groups = defaultdict(lambda: [Decimal(0), 0, set()])
    for d in dwd:
        g = groups[(d[10], d[7])]
        g[0] += Decimal(repr(d[6])).quantize(Decimal("0.01"), ROUND_HALF_UP) if d[6] is not None else 0
        g[1] += 1
        g[2].add(d[1])
    exp_ads = [(dt, p, float(s), n, len(o)) for (dt, p), (s, n, o) in groups.items()]
    assert_same_rows(changes.ads_province_daily_sales(spark, odd_dir).collect(), exp_ads)


def test_redelivered_changes_are_not_shuffled_whole(spark, odd_dir):
    """Dropping copies must not send the raw record values across the network."""
    for job in (changes.ods_order_info, changes.cdc_materialize_products, changes.product_inserts_typed, changes.order_state_as_of):
        plan = job(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "first(value" not in plan, job.__name__


def test_maintenance_leaves_no_database(spark, odd_dir):
    from rillet.plans import maintenance

    before = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    for job in (maintenance.partition_archive, maintenance.schema_evolve, maintenance.table_profile):
        assert job(spark, odd_dir).count() > 0
    assert {r[0] for r in spark.sql("SHOW DATABASES").collect()} == before


def test_binlog_users(spark, odd_dir):
    msgs = []
    for r in brute.records_once(brute.load(odd_dir, "binlog_batches")):
        o = brute.obj(brute.text(r))
        if o is None:
            continue
        msgs.append((r, o))
    users = {}
    for r, o in sorted(msgs, key=lambda m: (m[0]["partition"], m[0]["offset"])):
        if o.get("database") != "shop" or o.get("table") != "user_info" or not isinstance(o.get("data"), list):
            continue
        for row in o["data"]:
            uid = row.get("user_id")
            if uid is None:
                continue
            users[uid] = (o.get("type"), row)
    exp = []
    for uid, (typ, row) in users.items():
        if typ == "DELETE":
            continue
        lvl = row.get("user_level")
        lvl = int(lvl) if isinstance(lvl, str) and lvl.isdigit() else None
        reg = row.get("reg_time")
        try:
            reg = datetime.strptime(reg, "%Y-%m-%d %H:%M:%S") if reg is not None else None
        except ValueError:
            reg = None
        exp.append((uid, row.get("user_name"), lvl, row.get("province_id"), reg, row.get("last_login_ip")))
    assert_same_rows(binlog.user_table_from_binlog(spark, odd_dir).collect(), exp)


def test_camel_case(spark):
    from pyspark.sql import functions as F

    from rillet.functions.text import snake_to_camel

    df = spark.createDataFrame([("last_login_ip",), ("user_id",), ("a__b",), ("x_1",), ("plain",)], "k string")
    assert [r[0] for r in df.select(snake_to_camel(F.col("k"))).collect()] == ["lastLoginIp", "userId", "a_B", "x_1", "plain"]


def test_orphans_complement_the_detail_layer(spark, odd_dir, feed):
    orders = replay(feed, "order_info")
    details = replay(feed, "order_detail_info")
    exp = {c["o"]["after"]["id"] for c in details.values() if c["o"]["after"].get("order_id") not in orders}
    got = {r.id for r in changes.order_detail_orphans(spark, odd_dir).collect()}
    assert got == exp
    assert changes.dwd_order_detail(spark, odd_dir).count() + len(got) == len(details)
