"""Bounded and unbounded file sources with explicit schemas."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``line string``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of files arriving in a folder, as a replayable stream."""
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)
        .withColumnRenamed("value", "line")
    )


def inline_values(spark: SparkSession, rows: Iterable[tuple], schema: str | StructType) -> DataFrame:
    """A small table from literal rows (tests, parameters, lookup seeds)."""
    return spark.createDataFrame(list(rows), schema)


def sequence_scan(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Numbers ``lo..hi`` with both ends included, generated in parallel."""
    return spark.range(lo, hi + 1, 1, partitions).withColumnRenamed("id", "value")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    sep: str = ",",
    quote: str | None = '"',
    comment: str | None = None,
    array_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Headerless typed CSV.  Leading and trailing blanks around values are
    ignored (so `` 30`` reads as 30); missing trailing columns read NULL.
    ``quote=None`` turns quoting off; ``array_columns`` maps a column read as
    text to the delimiter of its elements."""
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
    )
    reader = reader.option("quote", "\u0000" if quote is None else quote)
    if comment:
        reader = reader.option("comment", comment)
    df = reader.csv(path)
    for col, delim in (array_columns or {}).items():
        import re

        df = df.withColumn(col, F.split(F.col(col), re.escape(delim), -1))
    return df


def json_scan(spark: SparkSession, path: str, schema: str | StructType, corrupt_column: str | None = None) -> DataFrame:
    """JSON lines matched to ``schema`` by field name (nested rows allowed).
    With ``corrupt_column`` the raw text of unparseable lines is kept there."""
    reader = spark.read.schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def with_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Computed columns from SQL expressions, e.g. ``{"new_age": "age + 10"}``."""
    return df.withColumns({name: F.expr(e) for name, e in exprs.items()})


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name: duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
