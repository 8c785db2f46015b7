"""Access-log jobs against worked examples and a brute-force restatement."""

import pytest
from pyspark.sql import functions as F

from rillet.plans import access
from tests import brute
from tests.helpers import assert_same_rows


def rows_df(spark, rows):
    """(seq, time, domain, traffic) rows as valid access rows."""
    return spark.createDataFrame(rows, "seq bigint, time bigint, domain string, traffic double")


def test_parse_reasons(spark):
    # Made-up log lines, several deliberately malformed.
    lines = spark.createDataFrame(
        [(1, " 1000 ,\tA1.example , 2000 "), (2, "1000,d"), (3, "x1,d,1"), (4, "1, ,1"), (5, "1,d,1.5.2"),
         (6, "-5,d,7,extra,"), (7, ""), (8, "1,d,"), (9, "+3,d,0.5")],
        "seq bigint, line string",
    )
    got = {r.seq: (r.ok, r.reason, r.time, r.domain, r.traffic) for r in access.parse_access_lines(lines).collect()}
    assert got[1] == (True, None, 1000, "a1.example", 2000.0)
    assert got[2][1] == "too_few_fields"
    assert got[3][1] == "bad_time"
    assert got[4][1] == "empty_domain"
    assert got[5][1] == "bad_traffic"
    assert got[6] == (True, None, -5, "d", 7.0)
    assert got[7][1] == "too_few_fields"
    assert got[8][1] == "bad_traffic"
    assert got[9] == (True, None, 3, "d", 0.5)


def test_running_totals_example(spark):
    df = rows_df(spark, [(1, 0, "a1.example", 2000.0), (2, 0, "a2.example", 6000.0), (3, 0, "a3.example", 5000.0),
                         (4, 0, "a1.example", 4000.0), (5, 0, "a2.example", 1000.0)])
    got = [r.running_total for r in access.running_totals(df, bucket_rows=2).orderBy("seq").collect()]
    assert got == [2000.0, 6000.0, 5000.0, 6000.0, 7000.0]
    totals = {r.domain: r.traffic for r in access.domain_totals(df).collect()}
    assert totals == {"a1.example": 6000.0, "a2.example": 7000.0, "a3.example": 5000.0}


def test_average_every_three_example(spark):
    df = rows_df(spark, [(1, 0, "k1", 1.0), (2, 0, "k1", 7.0), (3, 0, "k2", 4.0), (4, 0, "k1", 7.0),
                         (5, 0, "k2", 2.0), (6, 0, "k2", 4.0), (7, 0, "k1", 9.0)])
    got = {(r.domain, r.group_no): r.avg_traffic for r in access.average_every(df, 3, bucket_rows=3).collect()}
    assert got == {("k1", 1): 5.0, ("k2", 1): pytest.approx(10 / 3)}


def test_watermark_and_late_example(spark):
    times = [1000, 4999, 2000, 5000, 3000, 3500, 12000]
    df = rows_df(spark, [(i + 1, t, "d", 1.0) for i, t in enumerate(times)])
    trace = [r.max_before for r in access.with_arrival_watermark(df, bucket_rows=2).orderBy("seq").collect()]
    assert [None if m is None else m - 1 for m in trace] == [None, 999, 4998, 4998, 4999, 4999, 4999]
    sums = {(r.window_start.second, r.rows) for r in access.window_sums_on_time(df, bucket_rows=3).collect()}
    assert sums == {(0, 3), (5, 1), (10, 1)} or sums == {(0, 3), (5, 1)}
    late = sorted(r.time for r in access.late_rows(df, bucket_rows=3).collect())
    assert late == [3000, 3500]


def test_sessions_gap_exactly_equal(spark):
    df = rows_df(spark, [(1, 0, "a", 1.0), (2, 5000, "b", 1.0), (3, 10001, "a", 1.0), (4, 10001, "a", 2.0)])
    got = sorted((r.rows, r.traffic) for r in access.session_totals(df, bucket_ms=4000).collect())
    assert got == [(2, 2.0), (2, 3.0)]


@pytest.fixture(scope="module")
def odd_valid(odd_dir):
    return brute.valid_access(brute.load(odd_dir, "access_lines"))


def test_parse_matches_brute_force(spark, odd_dir):
    got = access.access_line_parse(spark, odd_dir).collect()
    assert_same_rows(got, brute.parse_access(brute.load(odd_dir, "access_lines")))


def test_running_total_matches(spark, odd_dir, odd_valid):
    rows = access.access_rows(spark, odd_dir)
    got = access.running_totals(rows, bucket_rows=97).collect()
    assert_same_rows(got, brute.running_totals(odd_valid))


def test_count_windows_match(spark, odd_dir, odd_valid):
    rows = access.access_rows(spark, odd_dir)
    exp = [(k, g, c[0][0], c[-1][0], sum(x[3] for x in c)) for k, g, c in brute.count_groups(odd_valid, 5)]
    assert_same_rows(access.count_window_sums(rows, 5, keys=["domain"], bucket_rows=50).select(
        "domain", "group_no", "first_seq", "last_seq", "traffic").collect(), exp)
    exp_g = [(g, c[0][0], c[-1][0], sum(x[3] for x in c)) for _, g, c in brute.count_groups(odd_valid, 5, keyed=False)]
    assert_same_rows(access.count_window_sums(rows, 5, bucket_rows=64).select(
        "group_no", "first_seq", "last_seq", "traffic").collect(), exp_g)


def test_sorted_fives_match(spark, odd_dir, odd_valid):
    exp = []
    for _, g, chunk in brute.count_groups(odd_valid, 5, keyed=False):
        for pos, row in enumerate(sorted(chunk, key=lambda r: (-r[3], r[0])), start=1):
            exp.append((g, pos, row[0], row[3]))
    got = access.sorted_fives(access.access_rows(spark, odd_dir), bucket_rows=33).collect()
    assert_same_rows(got, exp)


def test_late_rows_and_sums_match(spark, odd_dir, odd_valid):
    mb = brute.max_before(odd_valid)
    for grace in (0, 60_000):
        exp_late, sums = [], {}
        for (s, t, d, tr), m in zip(odd_valid, mb):
            start = (t // 5000) * 5000
            if m is not None and start + 5000 + grace <= m:
                exp_late.append((s, d, t, tr, brute.utc(start), m - 1))
            else:
                acc = sums.setdefault((d, start), [0.0, 0])
                acc[0] += tr
                acc[1] += 1
        rows = access.access_rows(spark, odd_dir)
        assert_same_rows(access.late_rows(rows, grace, bucket_rows=41).collect(), exp_late)
        exp_sums = [(d, brute.utc(st), brute.utc(st + 5000), v[0], v[1]) for (d, st), v in sums.items()]
        assert_same_rows(access.window_sums_on_time(rows, grace, bucket_rows=41).collect(), exp_sums)


def test_sessions_match(spark, odd_dir, odd_valid):
    got = access.session_totals(access.access_rows(spark, odd_dir), bucket_ms=600_000).collect()
    assert_same_rows(got, brute.sessions(odd_valid))


def test_tumbling_and_sliding(spark, odd_dir, odd_valid):
    tumble, slide = {}, {}
    for s, t, d, tr in odd_valid:
        st = (t // 5000) * 5000
        a = tumble.setdefault(st, [0.0, 0])
        a[0] += tr
        a[1] += 1
        for start in (st, st - 5000):
            b = slide.setdefault(start, [0.0, 0])
            b[0] += tr
            b[1] += 1
    assert_same_rows(access.tumble_all_traffic(spark, odd_dir).collect(),
                     [(brute.utc(k), brute.utc(k + 5000), v[0], v[1]) for k, v in tumble.items()])
    assert_same_rows(access.sliding_traffic(spark, odd_dir).collect(),
                     [(brute.utc(k), brute.utc(k + 10000), v[0], v[1]) for k, v in slide.items()])


def test_custom_partition_places_rows(spark, odd_dir):
    placed = access.place_by_domain(access.access_rows(spark, odd_dir))
    assert placed.rdd.getNumPartitions() == 3
    bad = placed.where(F.spark_partition_id() != F.col("partition_id")).count()
    assert bad == 0


def test_conditional_expand_text(spark):
    df = rows_df(spark, [(1, 0, access.ROUTE_DOMAIN_1, 5.0), (2, 0, "a2.example", 6000.0), (3, 0, "x", 1.0e7)])
    got = sorted((r.seq, r.n, r.text) for r in access.expand_rows(df).collect())
    assert got == [(1, 1, access.ROUTE_DOMAIN_1), (2, 1, "--domain--a2.example"), (2, 2, "--traffic--6000.0"),
                   (3, 1, "--domain--x"), (3, 2, "--traffic--1.0E7")]


def test_domain_sessions_match(spark, odd_dir, odd_valid):
    by_domain = {}
    for row in odd_valid:
        by_domain.setdefault(row[2], []).append(row)
    exp = []
    for d, rows in by_domain.items():
        exp += [(d, *s) for s in brute.sessions(rows)]
    got = access.domain_sessions(access.access_rows(spark, odd_dir), bucket_ms=900_000).collect()
    assert_same_rows(got, exp)
