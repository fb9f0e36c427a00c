"""Strict string parsers. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, rtrim, split, when

from tickframe.functions.columns import ColumnLike, column

# Stricter than Spark's casts, which also accept padding, `NaN`, `inf` and suffixes such as `1d`.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_YYYYMMDD_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def split_fields(line: ColumnLike) -> Column:
    """Trim trailing spaces, then split the line into fields on every remaining space."""
    return split(rtrim(line), " ")


def parse_integer(text: ColumnLike) -> Column:
    """Parse a plain integer that fits in 64 bits."""
    text = column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    text = column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_day(text: ColumnLike) -> Column:
    """Parse a date in YYYYMMDD format."""
    text = column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_YYYYMMDD_PATTERN), iso_date.try_cast("date"))
