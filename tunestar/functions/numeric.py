"""Numeric text conversion with the warehouse's load rules.

Values arrive as JSON numbers or as numeric text such as ``'1.527558e+12'``.
A value converts when it reads as a decimal number in plain or exponent
notation; an integer column also needs a whole value within range. Text goes
through a wide decimal, which keeps exponent notation exact (a direct integer
cast rejects it) and is far cheaper than a failing integer cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunestar.functions.text import blank_to_null

_RANGES = {
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
    # Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
    "timestamp": (-62_135_596_800_000, 253_402_300_799_999),
}

# Texts that every integer type can hold, which need no decimal.
_PLAIN = r"\A-?[0-9]{1,9}\z"

_NUMBER = r"\A[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*\z"


def _as_text(c: Column) -> Column:
    return blank_to_null(c.cast("string"))


def _decimal(text: Column) -> Column:
    return text.try_cast("decimal(38,18)")


def read_number(text: Column) -> Column:
    """The number in a text, exact up to 18 decimals; NULL for other text."""
    return _decimal(blank_to_null(text))


def is_whole(number: Column, kind: str) -> Column:
    """Whether a number is whole and in range of ``kind``; NULL for NULL."""
    lo, hi = _RANGES[kind]
    return (number == F.floor(number)) & number.between(F.lit(lo), F.lit(hi))


def integer_problem(c: Column, kind: str) -> Column:
    """True where a non-blank value is not a whole number in range of ``kind``."""
    text = _as_text(c)
    d = _decimal(text)
    lo, hi = _RANGES[kind]
    return text.isNotNull() & (d.isNull() | (d != F.floor(d)) | (d < F.lit(lo)) | (d > F.lit(hi)))


def integer_value(c: Column, kind: str) -> Column:
    """The whole number of a value; NULL for blank text or a value that has none."""
    d = _decimal(_as_text(c))
    return F.when(d == F.floor(d), d).try_cast(kind)


def checked_integer(c: Column, kind: str, name: str) -> Column:
    """The whole number of a value, failing the running job where a non-blank value has none.

    Plain digits, by far the most common form, are read as they stand.
    """
    failure = F.raise_error(F.lit(_bad_value(name)))
    other = F.coalesce(integer_value(c, kind), F.when(_as_text(c).isNotNull(), failure).cast(kind))
    return F.when(c.rlike(_PLAIN), c.try_cast(kind)).otherwise(other)


def double_problem(c: Column) -> Column:
    """True where a non-blank value is not a number that a double can hold."""
    text = _as_text(c)
    return text.isNotNull() & (~text.rlike(_NUMBER) | F.isnan(double_value(c)) | (F.abs(double_value(c)) == float("inf")))


def double_value(c: Column) -> Column:
    return _as_text(c).try_cast("double")


def decimal_problem(c: Column, precision: int = 18) -> Column:
    """True where a non-blank value is not a number that rounds into decimal(p,0)."""
    text = _as_text(c)
    d = _decimal(text)
    limit = F.lit(10**precision - 1)
    return text.isNotNull() & (d.isNull() | (F.abs(F.round(d, 0)) > limit))


def decimal_value(c: Column, precision: int = 18) -> Column:
    """Rounded to a whole number, halves away from zero."""
    return F.round(_decimal(_as_text(c)), 0).cast(f"decimal({precision},0)")


def _bad_value(name: str) -> str:
    return f"bad numeric value in column {name}"


def checked(value: Column, problem: Column, name: str) -> Column:
    """``value``, failing the running job on a row where ``problem`` holds.

    Jobs that write check for problems with a separate aggregate first, so
    nothing is written; this guard makes any other use fail loudly instead of
    turning a bad value into NULL.
    """
    return F.when(problem, F.raise_error(F.lit(_bad_value(name)))).otherwise(value)
