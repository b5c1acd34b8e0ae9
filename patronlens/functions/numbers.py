"""Strict number parsing and exact ratio comparisons."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.sql import quoted

_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def strict_integer(column: str) -> Column:
    """Parse a string column of digits with an optional sign as a 64-bit integer. Invalid values become null."""
    col_sql = quoted(column)
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A{_INTEGER_PATTERN}\z', try_cast({col_sql} AS BIGINT), NULL)"
    )


def strict_id(column: str) -> Column:
    """Like :func:`strict_integer`, but allows the ``.0`` that spreadsheet exports append to ids."""
    return F.expr(
        rf"try_cast(nullif(regexp_extract({quoted(column)}, r'\A({_INTEGER_PATTERN})([.]0)?\z'), '') AS BIGINT)"
    )


def strict_number(column: str) -> Column:
    """Parse a string column as a finite double, or null if invalid. Commas, whitespace and words are rejected."""
    col_sql = quoted(column)
    number = f"try_cast({col_sql} AS DOUBLE)"
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A{_NUMBER_PATTERN}\z' AND abs({number}) < double('inf'), {number}, NULL)"
    )


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a number via its string form, so that 0.02 becomes exactly 1/50 rather than the nearest double."""
    return Fraction(str(value))


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check whether the ratio of two integers is at least ``threshold``, without rounding error."""
    min_ratio = as_fraction(threshold)
    return (
        numerator.cast("decimal(38, 0)") * min_ratio.denominator
        >= denominator.cast("decimal(38, 0)") * min_ratio.numerator
    )
