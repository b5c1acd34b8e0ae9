"""Date arithmetic and strict date parsing, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.sql import quoted

TimestampLike = str | date | datetime

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert a date, datetime or ISO string to a ``timestamp_ntz`` literal. Dates map to midnight."""
    return F.lit(datetime.fromisoformat(str(value)).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def epoch_day_to_timestamp(epoch_day: int | None) -> Column:
    """Convert a number of days since 1970-01-01 to a timestamp at midnight."""
    return F.date_from_unix_date(F.lit(epoch_day).cast("int")).cast("timestamp_ntz")


def epoch_day_sql(column: str) -> str:
    """Return SQL that converts a date or timestamp column to days since 1970-01-01."""
    return f"unix_date(CAST({quoted(column)} AS DATE))"


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.expr(f"trunc(CAST({quoted(column)} AS DATE), 'MONTH')")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``, rounding toward negative infinity.

    This is not a calendar date difference: Monday 12:00 to Wednesday 00:00 counts as one day.
    """
    interval = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    days = F.extract(F.lit("DAY"), interval)
    return (days - (interval < F.make_dt_interval(days)).cast("int")).cast("long")


def strict_date(column: str) -> Column:
    """Parse a string column as exactly ``yyyy-MM-dd``. Invalid dates become null."""
    col_sql = quoted(column)
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A{_DATE_PATTERN}\z', try_cast({col_sql} AS DATE), NULL)"
    )


def strict_timestamp(column: str) -> Column:
    """Parse a string column as exactly ``yyyy-MM-dd HH:mm:ss``. Invalid timestamps become null."""
    col_sql = quoted(column)
    return F.expr(
        rf"IF({col_sql} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z', try_cast({col_sql} AS TIMESTAMP_NTZ), NULL)"
    )
