"""Extension points for user code: SQL functions, a table function, a grouped
aggregate, per-partition functions with resources, views and a custom source.

Built-in expressions stay the fast path; these are for logic that has none.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from rillet.functions.text import split_dropping_trailing, utf16_length


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A SQL scalar function, inlined by the optimizer (no Python at run time):
    ``register_sql_function(spark, "shout", "s STRING", "STRING", "upper(s)")``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_json_field_function(spark: SparkSession, name: str = "json_field") -> None:
    """``json_field(json, key)``: the key's string value, '' when absent."""
    register_sql_function(
        spark, name, "j STRING, k STRING", "STRING",
        "CASE WHEN try_variant_get(try_parse_json(j), concat('$[''', k, ''']'), 'variant') IS NULL THEN '' "
        "WHEN schema_of_variant(try_variant_get(try_parse_json(j), concat('$[''', k, ''']'), 'variant')) = 'STRING' "
        "THEN try_variant_get(try_parse_json(j), concat('$[''', k, ''']'), 'string') END",
    )


@udtf(returnType=StructType([StructField("digit", StringType()), StructField("length", IntegerType())]))
class SplitPieces:
    """``split_pieces(text, delimiter)``: one row per piece with its length,
    no trimming; joined laterally to its input row in SQL."""

    def eval(self, text: str | None, delimiter: str):
        if text is None:
            return
        pieces = text.split(delimiter)
        while len(pieces) > 1 and not pieces[-1]:
            pieces.pop()
        for piece in pieces if pieces[0] or len(pieces) > 1 or not text else []:
            yield piece, len(piece.encode("utf-16-le")) // 2


def register_split_pieces(spark: SparkSession, name: str = "split_pieces") -> None:
    spark.udtf.register(name, SplitPieces)


def split_pieces_builtin(df: DataFrame, text: str, delimiter: str) -> DataFrame:
    """The same table function with built-in expressions (the fast path)."""
    return df.select("*", F.explode(split_dropping_trailing(text, delimiter)).alias("digit")).withColumn(
        "length", utf16_length("digit")
    )


@pandas_udf(DoubleType())
def mean_of(values: pd.Series) -> float:
    """A grouped-aggregate user function: the mean, skipping NULLs."""
    return float(values.mean()) if values.notna().any() else float("nan")


def average_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean per group through the user aggregate (bounded input only; on
    streams and in hot paths use ``F.avg``)."""
    return df.groupBy(key).agg(mean_of(F.col(value).cast("double")).alias("avg"))


def map_partitions_with_resource(
    df: DataFrame,
    schema: str,
    open_resource: Callable[[], object],
    process: Callable[[object, pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """A user map over Arrow batches with a per-task resource that is opened
    once per partition and always closed (``close()`` if it has one)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield process(resource, batch)
        finally:
            close = getattr(resource, "close", None)
            if callable(close):
                close()

    return df.mapInPandas(run, schema)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame (bounded or streaming) as a temporary view, so SQL
    and the fluent API can be mixed; returns the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
