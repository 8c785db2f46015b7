"""Bucketed running aggregates equal a sequential scan, whatever the bucket
width, key skew or nulls."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.ordered import Running, ordered_concat, row_bucket, running_aggregates

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60,
)


def sequential(rows):
    acc_sum, acc_max, seen = defaultdict(int), {}, defaultdict(int)
    out = []
    for seq, (key, value) in enumerate(rows):
        before = acc_max.get(key)
        if value is not None:
            acc_sum[key] += value
            acc_max[key] = value if before is None else max(before, value)
        seen[key] += 1
        out.append((seq, key, acc_sum[key], before, seen[key]))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 9))
def test_running_aggregates_match_sequential(spark, rows, width):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v long")
    out = running_aggregates(
        df, ["seq"],
        {"s": Running(F.col("v")), "m": Running(F.col("v"), "max", inclusive=False), "n": Running(F.lit(1), "count")},
        keys=["k"], bucket=row_bucket("seq", width),
    )
    got = sorted((r.seq, r.k, r.s, r.m, r.n) for r in out.collect())
    assert got == sequential(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.text("ab\U0001F600", min_size=0, max_size=3)),
                      min_size=1, max_size=40), width=st.integers(1, 7))
def test_ordered_concat_matches(spark, words, width):
    df = spark.createDataFrame([(i, u, w) for i, (u, w) in enumerate(words)], "seq long, u string, w string")
    got = {r.u: (r.concat, r.rows) for r in ordered_concat(df, ["u"], ["seq"], F.col("w"), bucket=row_bucket("seq", width)).collect()}
    expected = defaultdict(lambda: ["", 0])
    for u, w in words:
        expected[u][0] += w
        expected[u][1] += 1
    assert got == {u: tuple(v) for u, v in expected.items()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cuts=st.lists(st.floats(0.05, 0.95), max_size=3, unique=True))
def test_change_replay_any_batch_cuts(spark, odd_dir, cuts):
    import tempfile

    from pyspark.sql import Window

    from rillet.operators.cdc import change_rows, decode_changes
    from rillet.plans import changes
    from rillet.sources.tables import topic_records
    from rillet.streaming.sinks import DELETED_COLUMN, KeyedTable

    raw = spark.read.parquet(f"{odd_dir}/db_changes.parquet")
    ordered = raw.withColumn("_n", F.row_number().over(Window.orderBy("timestamp", "partition", "offset"))).persist()
    total = ordered.count()
    bounds = [0, *sorted(int(c * total) for c in cuts), total]
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="cuts-"), ["key"], ["offset", "partition"], order_across_batches=True)
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        batch = ordered.where((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n")
        c = decode_changes(topic_records(batch)).where(F.col("topic") == "shopdb.shop.product")
        rows = change_rows(c, changes.PRODUCT).withColumnRenamed("_delete", DELETED_COLUMN)
        table.write(rows, batch_id, deleted=F.col(DELETED_COLUMN))
    names = [n for n, _, _ in changes.PRODUCT]
    got = sorted(tuple(r) for r in table.current().select(*names).collect())
    assert got == sorted(tuple(r) for r in changes.cdc_materialize_products(spark, odd_dir).collect())
    ordered.unpersist()
