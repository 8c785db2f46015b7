"""Sources, sinks, user functions and table maintenance on small inputs."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from rillet.operators import udx
from rillet.operators.keyed import latest_per_key
from rillet.sources import files
from rillet.sources.custom import register_line_files
from rillet.streaming.sinks import tagged_output, topic_projection, write_routes


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_padding_and_missing_column(spark):
    # Made-up rows; the first age is padded on purpose.
    d = tempfile.mkdtemp()
    p = write(os.path.join(d, "01.csv"), "1,ann, 30\n2,bo,31\n3,cy,20\n")
    df = files.csv_scan(spark, p, "id int, name string, age int, city string")
    assert [(r.age, r.city) for r in df.orderBy("id").collect()] == [(30, None), (31, None), (20, None)]


def test_csv_dialect_with_arrays(spark):
    d = tempfile.mkdtemp()
    p = write(os.path.join(d, "a.csv"), "# comment\n1|a;b;c\n2|d\n")
    df = files.csv_scan(spark, p, "id int, tags string", sep="|", comment="#", array_columns={"tags": ";"})
    assert [r.tags for r in df.orderBy("id").collect()] == [["a", "b", "c"], ["d"]]


def test_nested_json(spark):
    d = tempfile.mkdtemp()
    p = write(os.path.join(d, "02.json"), '{"id":1,"name":"ann","city":{"work":"north","home":"south"}}\n')
    df = files.json_scan(spark, p, "id int, name string, city struct<work string, home string>")
    r = df.select("id", "name", F.col("city.work"), F.col("city")["home"]).first()
    assert tuple(r) == (1, "ann", "north", "south")


def test_text_and_sequence(spark):
    d = tempfile.mkdtemp()
    write(os.path.join(d, "wc.data"), "ab,ab,ab\ncd,cd\nhello\n")
    assert files.text_scan(spark, d).count() == 3
    assert [r.value for r in files.sequence_scan(spark, 1, 5).collect()] == [1, 2, 3, 4, 5]


def test_union_and_connect(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    b = spark.createDataFrame([("A",), ("B",), ("C",)], "v string")
    mapped = files.union_all([
        a.select(F.concat(F.lit("X_"), (F.col("v") * 10).cast("string")).alias("s")),
        b.select(F.concat(F.lit("X_"), F.lower("v")).alias("s")),
    ])
    assert sorted(r.s for r in mapped.collect()) == ["X_10", "X_20", "X_30", "X_a", "X_b", "X_c"]
    assert files.union_all([a, a]).count() == 6


def test_user_functions(spark):
    udx.register_sql_function(spark, "shout", "s STRING", "STRING", "upper(s)")
    assert spark.sql("SELECT shout('ab')").first()[0] == "AB"
    udx.register_json_field_function(spark)
    got = spark.sql("""SELECT json_field('{"a":"x"}', 'a'), json_field('{"a":"x"}', 'b')""").first()
    assert tuple(got) == ("x", "")
    udx.register_split_pieces(spark)
    rows = spark.sql("SELECT digit, length FROM split_pieces('AA,A,AAA', ',')").collect()
    assert [r.length for r in rows] == [2, 1, 3]
    scores = spark.createDataFrame([(1, "M", 80.0), (2, "M", 100.0), (3, "F", 99.0)], "id int, gender string, score double")
    assert {r.gender: r.avg for r in udx.average_by(scores, "gender", "score").collect()} == {"M": 90.0, "F": 99.0}


def test_partition_function_closes_resource(spark):
    df = spark.range(10).repartition(3)

    class Counter:
        def close(self):
            pass

    out = udx.map_partitions_with_resource(df, "id long", Counter, lambda res, b: b[["id"]] * 2)
    assert sorted(r.id for r in out.collect()) == [i * 2 for i in range(10)]


def test_custom_source_one_split_per_file(spark):
    d = tempfile.mkdtemp()
    write(os.path.join(d, "a.txt"), "x\ny\n")
    write(os.path.join(d, "b.txt"), "z\n")
    register_line_files(spark)
    df = spark.read.format("line_files").load(os.path.join(d, "*.txt"))
    assert df.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in df.collect()) == [("a.txt", 1, "x"), ("a.txt", 2, "y"), ("b.txt", 1, "z")]


def test_replacing_table_by_version_or_arrival(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 5, "follow"), (5, 4, "unfollow")], "seq int, version int, action string"
    ).withColumn("k", F.lit(1))
    assert latest_per_key(df, ["k"], ["version", "seq"], ["action"]).first().action == "follow"
    assert latest_per_key(df, ["k"], ["seq"], ["action"]).first().action == "unfollow"


def test_sinks(spark):
    df = spark.createDataFrame([(1, "a1.example")], "seq int, domain string")
    assert tagged_output(df, "out").first().line == 'out> {"seq":1,"domain":"a1.example"}'
    assert tagged_output(df.coalesce(1)).first().line.startswith("1> ")
    t = topic_projection(df, "domain", key="seq", partition="seq", topic="t")
    assert t.columns == ["value", "key", "partition", "topic"]
    base = tempfile.mkdtemp()
    routed = df.withColumn("tag", F.lit("d1"))
    paths = write_routes(routed, "tag", base, ["d1", "main"])
    assert spark.read.parquet(paths["d1"]).count() == 1 and spark.read.parquet(paths["main"]).count() == 0


def test_maintenance_jobs(spark, small_dir):
    from rillet.plans import maintenance

    arch = maintenance.partition_archive(spark, small_dir).collect()
    assert arch and all(r.files_kept and r.rows_while_detached == 0 and r.rows_after == r.rows_before for r in arch)
    copy = {r.table: r for r in maintenance.table_copy(spark, small_dir).collect()}
    assert copy["orders"].rows == copy["orders_like"].rows and all(r.dropped for r in copy.values())
    evolved = maintenance.schema_evolve(spark, small_dir)
    assert "last_login_ip" not in evolved.columns and "name" in evolved.columns
    assert dict(evolved.dtypes)["user_level"] == "bigint"
    prof = maintenance.table_profile(spark, small_dir)
    parts = prof.where("kind = 'partition' and table = 'orders'").agg(F.sum("rows")).first()[0]
    whole = prof.where("kind = 'table' and table = 'orders'").first().rows
    assert parts == whole


def test_topic_helpers_and_views(spark, small_dir):
    from rillet.sources import topics
    from rillet.streaming.sinks import insert_select, publish_atomically, published

    records = spark.read.parquet(f"{small_dir}/order_messages.parquet")
    one = topics.assigned_partitions(records, "orders", [0])
    assert {r.partition for r in one.select("partition").distinct().collect()} == {0}
    typed = topics.json_values(one, "id string, money double")
    assert typed.columns == ["partition", "offset", "timestamp", "id", "money"]
    # Made-up CSV values in a message-log frame.
    csv = spark.createDataFrame([(0, 1, b"1,ab,3.5"), (0, 2, b"bad")], "partition int, offset long, value binary")
    rows = topics.csv_values(csv, "id int, name string, score double").orderBy("offset").collect()
    assert (rows[0].id, rows[0].name, rows[0].score) == (1, "ab", 3.5) and rows[1].name is None
    assert topics.key_partition(typed, ["id"], 4).rdd.getNumPartitions() == 4

    people = files.inline_values(spark, [(1, "ab", 20)], "id int, name string, age int")
    assert files.with_columns(people, {"new_age": "age + 10"}).first().new_age == 30
    view = udx.as_view(people, "people_view")
    assert spark.sql("SELECT count(*) FROM people_view").first()[0] == view.count() == 1
    pieces = udx.split_pieces_builtin(spark.createDataFrame([("AA,A,AAA",)], "t string"), "t", ",")
    assert [r.length for r in pieces.collect()] == [2, 1, 3]

    out = tempfile.mkdtemp(prefix="atomic-") + "/t"
    publish_atomically(people, out)
    with pytest.raises(Exception):
        publish_atomically(people.selectExpr("raise_error('made to fail') name"), out)
    published(spark, out).createOrReplaceTempView("people_published")
    spark.sql(f"CREATE TABLE people_copy (id int, name string, age int) USING parquet LOCATION '{tempfile.mkdtemp()}/c'")
    insert_select(spark, "people_copy", "SELECT * FROM people_published")
    assert spark.table("people_copy").count() == 1
    spark.sql("DROP TABLE people_copy")


def test_line_stream(spark):
    from rillet.streaming.jobs import run_until_done

    d = tempfile.mkdtemp()
    write(os.path.join(d, "a.txt"), "x\ny\n")
    q = (files.line_stream(spark, d).writeStream.format("memory").queryName("lines_out")
         .trigger(availableNow=True).option("checkpointLocation", tempfile.mkdtemp()).start())
    run_until_done(q)
    assert sorted(r.line for r in spark.table("lines_out").collect()) == ["x", "y"]


def test_ship_package(spark):
    import zipfile

    from rillet.session import ship_package

    archive = ship_package(spark)
    names = zipfile.ZipFile(archive).namelist()
    assert "rillet/__init__.py" in names and "rillet/streaming/state.py" in names

    def use_library(batches):
        from rillet.functions.text import TRIM_CHARS

        for b in batches:
            yield b.assign(n=len(TRIM_CHARS))

    assert spark.range(3).mapInPandas(use_library, "id long, n long").first().n == 33
