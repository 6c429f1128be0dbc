"""Column expressions shared by the operators. All are built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.trim(col)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip spaces from every top-level string column; struct fields are left alone."""
    return df.select(
        *[
            strip_spaces(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def date_key(col: Column) -> Column:
    """A date as the integer yyyyMMdd."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_calendar(col: Column, start: str | dt.date, end: str | dt.date) -> Column:
    return col.between(date_lit(start), date_lit(end))


def ratio_percent(num: Column, den: Column) -> Column:
    """round(num / den * 100, 2) when den > 0, else 0.0."""
    return F.when(den > 0, F.round(num / den * 100.0, 2)).otherwise(F.lit(0.0))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def money_text(col: Column) -> Column:
    """1234567.891 -> '1,234,567.89' (comma thousands, two decimals, half up); null as 0."""
    return F.format_number(F.round(F.coalesce(col, F.lit(0.0)).cast("decimal(38,10)"), 2), 2)


def count_text(col: Column) -> Column:
    """12345 -> '12,345'; null as 0."""
    return F.format_number(F.coalesce(col, F.lit(0)).cast("decimal(38,0)"), 0)


def plain_text(col: Column, dtype: T.DataType) -> Column:
    """A value written as text the way documents and ids show it: integers in plain
    decimal, dates as yyyy-MM-dd, fractional numbers without exponent, null as null."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number_text(col)
    return col.cast("string")


def number_text(col: Column) -> Column:
    """A double written with its shortest round-trip digits and no exponent:
    770464910.75312 -> '770464910.75312', 3.0 -> '3.0', 1e-05 -> '0.00001'."""
    s = col.cast("string")
    pat = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, pat, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(s, pat, 2), F.regexp_extract(s, pat, 3)), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(s, pat, 4).cast("int")
    n = F.length(digits)
    whole = F.when(
        n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    ).otherwise(F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, whole).otherwise(small))
    return F.when(s.rlike(pat), expanded).otherwise(s)
