"""Table maintenance on the session catalog over Parquet folders:
partitioned writes, detaching and re-attaching partitions, copies, schema
changes and profiles.  Everything goes through Spark SQL DDL or DataFrame
writes; tables are external, so dropping metadata never deletes data."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def partitioned_write(
    df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write by partition value, rows sorted within each file (good Parquet
    min/max statistics for data skipping).  Rows are clustered by the
    partition columns first so each task writes few files; a large partition
    is spread over several tasks."""
    out = df.hint("rebalance", *[F.col(c) for c in partition_by])
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    out.write.mode(mode).partitionBy(*partition_by).parquet(path)


def create_external_table(spark: SparkSession, name: str, path: str, schema_ddl: str, partition_by: Sequence[str] = ()) -> None:
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def ddl_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def partition_spec(values: dict[str, str]) -> str:
    return ", ".join(f"{k} = '{v}'" for k, v in values.items())


def detach_partition(spark: SparkSession, table: str, values: dict[str, str]) -> None:
    """Take a partition out of the table; its files stay where they are."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_spec(values)})")


def attach_partition(spark: SparkSession, table: str, values: dict[str, str], location: str) -> None:
    """Put a partition back from its folder."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition_spec(values)}) LOCATION '{location}'")


def copy_schema(spark: SparkSession, source: str, target: str, location: str) -> None:
    spark.sql(f"CREATE TABLE {target} LIKE {source} USING parquet LOCATION '{location}'")


def create_from_query(spark: SparkSession, target: str, query: str, location: str) -> None:
    spark.sql(f"CREATE TABLE {target} USING parquet LOCATION '{location}' AS {query}")


def evolve(df: DataFrame, *, add: dict[str, str] | None = None, drop: Sequence[str] = (),
           rename: dict[str, str] | None = None, retype: dict[str, str] | None = None,
           clear: Sequence[str] = ()) -> DataFrame:
    """The projection that applies a schema change to a filled table: added
    columns are NULL, retyped columns are cast (NULL when a value does not
    fit), cleared columns keep their type and become NULL."""
    out = df
    for name, typ in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(typ))
    for name, typ in (retype or {}).items():
        out = out.withColumn(name, F.col(name).try_cast(typ))
    for name in clear:
        out = out.withColumn(name, F.lit(None).cast(out.schema[name].dataType))
    if drop:
        out = out.drop(*drop)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def column_profile(spark: SparkSession, table: str) -> DataFrame:
    """Column names, types and 1-based positions of a catalog table."""
    cols = spark.catalog.listColumns(table)
    rows = [(table, c.name, c.dataType, i + 1, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "table string, column string, type string, position int, is_partition boolean")


def storage_profile(spark: SparkSession, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows and bytes per partition (all partition columns NULL for the
    whole-table row), computed from the data files' metadata in one pass."""
    df = spark.table(table).select(*partition_by, F.col("_metadata.file_path").alias("_f"),
                                   F.col("_metadata.file_size").alias("_s"))
    per_file = df.groupBy(*partition_by, "_f").agg(F.count(F.lit(1)).alias("_rows"), F.max("_s").alias("_bytes"))
    keys = list(partition_by)
    if keys:
        grouped = per_file.rollup(*keys).agg(F.sum("_rows").alias("rows"), F.sum("_bytes").alias("bytes"))
        full = F.lit(True)
        for k in keys:
            full = full & F.col(k).isNotNull()
        whole = F.lit(True)
        for k in keys:
            whole = whole & F.col(k).isNull()
        grouped = grouped.where(full | whole)
        label = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
        return grouped.select(F.lit(table).alias("table"), F.when(full, label).alias("partition"),
                              F.col("rows").cast("bigint"), F.col("bytes").cast("bigint"))
    tot = per_file.agg(F.sum("_rows").alias("rows"), F.sum("_bytes").alias("bytes"))
    return tot.select(F.lit(table).alias("table"), F.lit(None).cast("string").alias("partition"),
                      F.col("rows").cast("bigint"), F.col("bytes").cast("bigint"))
