"""JSON fields with exact type checks, through Spark's VARIANT type.

``try_parse_json`` parses each text once into a binary variant; fields are then
read by path and their JSON type is known, so rules such as "a JSON integer or
a string of digits" or "a string, not a number" are exact.  Malformed text
gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_WS_OBJECT_START = r"^[ \t\r\n]*\{"
_END = "#end of text#"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text: str | Column) -> Column:
    """A variant for any well-formed JSON text, else NULL.

    The parser stops after the first value, so the text is read as the first
    of two array items: anything that follows it displaces the second."""
    return _before_end(_with_end(_col(text)))


def _with_end(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def _before_end(both: Column) -> Column:
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def parse_json_object(text: str | Column) -> Column:
    """A variant when the text is a JSON object, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_JSON_WS_OBJECT_START), parse_json(t))


def with_json_object(rows: DataFrame, text: str | Column, name: str = "_v") -> DataFrame:
    """``rows`` with the JSON object of ``text`` as a variant column, NULL where
    the text holds none.  Each text is parsed once, however many fields and
    filters read the column: they aren't merged into a column that ``explode``
    makes, as they are into a plain expression."""
    t = _col(text)
    both = F.when(t.rlike(_JSON_WS_OBJECT_START), _with_end(t))
    parsed = rows.select("*", F.explode(F.array(both)).alias("_both"))
    return parsed.select(*rows.columns, F.explode(F.array(_before_end(F.col("_both")))).alias(name))


def path_of(key: str) -> str:
    """Variant path of one top-level key; a dot inside a key is literal."""
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: str | Column, key: str) -> Column:
    """The raw variant of a top-level field; NULL when absent."""
    return F.try_variant_get(_col(v), path_of(key), "variant")


def type_of(variant: Column) -> Column:
    """JSON type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(variant)


def is_string(variant: Column) -> Column:
    return F.coalesce(type_of(variant) == F.lit("STRING"), F.lit(False))


def is_integer(variant: Column) -> Column:
    t = type_of(variant)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_number(variant: Column) -> Column:
    t = type_of(variant)
    return F.coalesce(
        t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False)
    )


def is_null_or_absent(variant: Column) -> Column:
    return variant.isNull() | (type_of(variant) == F.lit("VOID"))


def string_field(v: str | Column, key: str) -> Column:
    """The field's text.  Numbers and booleans give their JSON text, nested
    values their JSON; a JSON null or an absent key gives NULL."""
    return F.try_variant_get(_col(v), path_of(key), "string")


def strict_string_field(v: str | Column, key: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    f = field(v, key)
    return F.when(is_string(f), F.try_variant_get(f, "$", "string"))


def integer_or_digits(v: str | Column, key: str) -> Column:
    """A bigint when the field is a JSON integer or a string of digits, else NULL."""
    f = field(v, key)
    s = F.try_variant_get(f, "$", "string")
    return (
        F.when(is_integer(f), F.try_variant_get(f, "$", "bigint"))
        .when(is_string(f) & s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
    )


_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def lenient_number(v: str | Column, key: str, target: str = "double") -> Column:
    """A number from a JSON number or a numeric string; NULL otherwise."""
    f = field(v, key)
    s = F.try_variant_get(f, "$", "string")
    return (
        F.when(is_number(f), F.try_variant_get(f, "$", target))
        .when(is_string(f) & s.rlike(_NUMERIC_TEXT), s.try_cast("double").try_cast(target))
    )


def json_text(variant: Column, null_as: str | None = None) -> Column:
    """JSON text of a variant; a JSON null or an absent value gives ``null_as``."""
    text = F.to_json(variant)
    if null_as is None:
        return F.when(~is_null_or_absent(variant), text)
    return F.when(is_null_or_absent(variant), F.lit(null_as)).otherwise(text)


def json_field_or_empty(v: str | Column, key: str) -> Column:
    """One top-level field as text: its string value, ``''`` when the key is
    absent, NULL when it holds null or a non-string value."""
    f = field(v, key)
    return F.when(f.isNull(), F.lit("")).when(is_string(f), F.try_variant_get(f, "$", "string"))
