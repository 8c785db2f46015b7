"""Tokenizing and string measures, with the exact rules of Java's
``String.split`` and ``String.trim`` that the word jobs are specified by."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim removes: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator and drop trailing empty pieces.

    ``''`` gives one empty piece, a text of separators only gives none, inner
    empty pieces stay.  NULL gives NULL.
    """
    t = _col(text)
    esc = re.escape(sep)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(t.rlike(rf"^({esc})+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(t, rf"({esc})+\z", ""), esc, -1))
    )


def trim_control(text: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, ...)."""
    return F.btrim(_col(text), F.lit(TRIM_CHARS))


def trim_blanks(text: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs only."""
    return F.btrim(_col(text), F.lit(" \t"))


def utf16_length(text: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("int")


def snake_to_camel(name: Column) -> Column:
    """``last_login_ip`` -> ``lastLoginIp``: each '_' before a letter is removed
    and the letter upper-cased; other underscores stay."""
    parts = F.split(name, r"_(?=\p{L})", -1)
    return F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        ),
        "",
    )
