"""Table maintenance jobs over the order and change tables: partition
archiving, copies, schema evolution and profiles.  Each job builds its tables
in a fresh folder under the work folder and a fresh database, so runs never
touch each other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.cdc import each_once
from rillet.operators.tables import (
    attach_partition, column_profile, copy_schema, create_external_table, create_from_query, ddl_of,
    detach_partition, evolve, partitioned_write, storage_profile,
)
from rillet.plans.binlog import user_table_from_binlog
from rillet.plans.changes import change_feed
from rillet.plans.orders import order_ingest_keyed
from rillet.session import configure, new_work_path


def _database(spark: SparkSession, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def _finish(spark: SparkSession, db: str, report: DataFrame) -> DataFrame:
    """Store a job's report, then drop the database that the job made.  Its
    tables are external, so their files stay in the work folder."""
    path = new_work_path(spark, f"{db}_report")
    report.write.parquet(path)
    spark.sql(f"DROP DATABASE {db} CASCADE")
    return spark.read.parquet(path)


def _order_table(spark: SparkSession, data_dir: str, db: str, name: str = "orders") -> tuple[str, str]:
    path = new_work_path(spark, f"{db}_{name}")
    orders = order_ingest_keyed(spark, data_dir)
    partitioned_write(orders, path, ["dt"], ["id"])
    table = f"{db}.{name}"
    create_external_table(spark, table, path, ddl_of(orders.drop("dt")) + ", dt string", ["dt"])
    return table, path


def partition_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detach every day partition of the keyed order table (files kept), then
    attach them again.  Returns rows per day as seen before, while detached
    and after re-attaching, plus whether the day's folder survived."""
    configure(spark)
    db = _database(spark, "archive")
    table, path = _order_table(spark, data_dir, db)
    before = spark.table(table).groupBy("dt").agg(F.count(F.lit(1)).alias("rows_before"))
    before = before.persist()
    before.count()  # materialize the counts before any partition is detached
    days = [r.dt for r in spark.sql(f"SHOW PARTITIONS {table}").select(F.regexp_extract("partition", "dt=(.*)", 1).alias("dt")).collect()]
    for day in days:
        detach_partition(spark, table, {"dt": day})
    detached_rows = spark.table(table).count()
    folders = spark.read.parquet(path).withColumn("dt", F.col("dt").cast("string")).groupBy("dt").agg(F.count(F.lit(1)).alias("rows_in_files"))
    folders = folders.persist()
    folders.count()  # and the files' counts while the partitions are detached
    for day in days:
        attach_partition(spark, table, {"dt": day}, f"{path}/dt={day}")
    after = spark.table(table).groupBy("dt").agg(F.count(F.lit(1)).alias("rows_after"))
    report = _finish(
        spark, db,
        before.join(folders, "dt", "full").join(after, "dt", "full")
        .withColumn("rows_while_detached", F.lit(detached_rows).cast("bigint"))
        .withColumn("files_kept", F.col("rows_in_files") == F.col("rows_before"))
        .select("dt", "rows_before", "rows_while_detached", "rows_in_files", "rows_after", "files_kept"),
    )
    before.unpersist()
    folders.unpersist()
    return report


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, a table from a query, a copy of its schema filled by
    INSERT ... SELECT, and report both; the database is dropped at the end
    (external data stays in the work folder)."""
    configure(spark)
    db = _database(spark, "copy")
    source, _ = _order_table(spark, data_dir, db)
    create_from_query(spark, f"{db}.paid", f"SELECT * FROM {source} WHERE status = 1", new_work_path(spark, "paid"))
    copy_schema(spark, source, f"{db}.orders_like", new_work_path(spark, "orders_like"))
    spark.sql(f"INSERT INTO {db}.orders_like SELECT * FROM {source}")
    report = []
    for t in ("orders", "paid", "orders_like"):
        name = f"{db}.{t}"
        cols = len(spark.table(name).columns)
        report.append((t, spark.table(name).count(), cols))
    spark.sql(f"DROP DATABASE {db} CASCADE")
    tables_left = spark.sql(f"SHOW DATABASES LIKE '{db}'").count()
    return spark.createDataFrame(
        [(t, n, c, tables_left == 0) for t, n, c in report],
        "table string, rows bigint, columns int, dropped boolean",
    )


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change the schema of a filled user table: add a column with DDL, then
    drop, rename, clear and retype columns by rewriting into a new version."""
    configure(spark)
    db = _database(spark, "evolve")
    users = user_table_from_binlog(spark, data_dir)
    v1 = new_work_path(spark, "users_v1")
    users.write.mode("overwrite").parquet(v1)
    create_external_table(spark, f"{db}.users", v1, ddl_of(users))
    spark.sql(f"ALTER TABLE {db}.users ADD COLUMNS (note string)")
    filled = spark.table(f"{db}.users")
    changed = evolve(
        filled, drop=["last_login_ip"], rename={"user_name": "name"}, retype={"user_level": "bigint"}, clear=["note"],
        add={"source": "string"},
    ).withColumn("source", F.lit("binlog"))
    v2 = new_work_path(spark, "users_v2")
    changed.write.mode("overwrite").parquet(v2)
    spark.sql(f"DROP DATABASE {db} CASCADE")
    return spark.read.parquet(v2)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and positions, and rows and bytes per table and
    partition, for the keyed order table and the change table by topic."""
    configure(spark)
    db = _database(spark, "profile")
    orders, _ = _order_table(spark, data_dir, db)
    changes_path = new_work_path(spark, "changes_by_table")
    ch = each_once(change_feed(spark, data_dir), "table", "partition", "offset", "op", "key", "change_ms")
    partitioned_write(ch, changes_path, ["table"], ["offset"])
    create_external_table(spark, f"{db}.changes", changes_path, ddl_of(ch.drop("table")) + ", table string", ["table"])
    storage = storage_profile(spark, orders, ["dt"]).unionByName(storage_profile(spark, f"{db}.changes", ["table"]))
    columns = column_profile(spark, orders).unionByName(column_profile(spark, f"{db}.changes"))
    short = F.regexp_replace(F.col("table"), r"^[^.]*\.", "")
    storage = storage.withColumn("table", short)
    columns = columns.withColumn("table", short)
    cols = columns.select(
        "table", F.lit("column").alias("kind"), F.col("column").alias("name"), "type", "position",
        F.lit(None).cast("string").alias("partition"), F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("bytes"),
    )
    parts = storage.select(
        "table", F.when(F.col("partition").isNull(), F.lit("table")).otherwise(F.lit("partition")).alias("kind"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("int").alias("position"), "partition", "rows", "bytes",
    )
    return _finish(spark, db, cols.unionByName(parts))
