"""Relational databases over JDBC: partitioned reads, batched appends and
keyed upserts through a staging table.  Connection options (url, user,
password, driver) are supplied by the caller."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """One full read of a table or a ``(select ...) t`` query; with a numeric
    partition column the read is split into parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return reader.load()


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 50, options: dict[str, str] | None = None) -> None:
    """Batched inserts from every partition in parallel."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def upsert_statement(table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard ``MERGE`` from the staging table into the target."""
    def q(c: str) -> str:
        return f'"{c}"'

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    updates = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in keys)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def jdbc_upsert(
    df: DataFrame, url: str, table: str, keys: Sequence[str], execute: Callable[[str], None],
    batch_size: int = 1000, options: dict[str, str] | None = None,
) -> None:
    """Insert-or-overwrite on a single or composite key: a parallel batched
    write to a staging table, then one ``MERGE`` that ``execute`` (the
    caller's database client) runs.  Rows must already be one per key."""
    staging = f"{table}_staging"
    writer = (
        df.write.format("jdbc").option("url", url).option("dbtable", staging)
        .option("batchsize", batch_size).option("truncate", "true")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    execute(upsert_statement(table, staging, keys, df.columns))
