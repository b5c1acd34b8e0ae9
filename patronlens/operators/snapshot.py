"""Preparation and data quality checks for the customer snapshot, which has one row of running totals per customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import strict_date
from patronlens.functions.sql import quoted
from patronlens.operators.cleaning import nan_to_null

INTERESTS_COLUMN = "interested_in_categories_12"

# SQL conditions that mark a prepared row as invalid. A condition that evaluates to null is not a violation.
QUALITY_RULES = {
    "missing_total": "order_num_total IS NULL OR customer_value_total IS NULL",
    "negative_spend": "customer_value_total < 0",
    "inactive": "order_num_total = 0 OR customer_value_total = 0",
    "fractional_orders": "order_num_total != rint(order_num_total)",
    "bad_date": "first_order_date IS NULL OR last_order_date IS NULL",
    "dates_reversed": "first_order_date > last_order_date",
}


def _find_date_string_columns(df: DataFrame, containing: str) -> list[str]:
    return [
        name for name, dtype in df.dtypes if containing in name and dtype == "string"
    ]


def parse_dates(
    df: DataFrame, containing: str = "date", strict: bool = False
) -> DataFrame:
    """Parse every string column whose name includes ``containing`` as a date.

    A value that is not a valid ``yyyy-MM-dd`` date becomes null, or fails the job if ``strict`` is set.
    """
    date_cols = {
        name: strict_date(name) for name in _find_date_string_columns(df, containing)
    }
    if strict:
        for name, parsed in date_cols.items():
            raw_value = F.col(quoted(name))
            parse_error = F.raise_error(
                F.concat(
                    F.lit(f"Column {name} holds text that is not a date: "), raw_value
                )
            )
            date_cols[name] = F.when(
                raw_value.isNotNull(), F.coalesce(parsed, parse_error)
            )
    return df.withColumns(date_cols)


def bad_dates(
    df: DataFrame, key: str = "master_id", containing: str = "date"
) -> DataFrame:
    """Return one row per unparseable date string, with the key, ``column_name`` and ``date_text``."""
    date_strings = df.unpivot(
        key, _find_date_string_columns(df, containing), "column_name", "date_text"
    )
    return date_strings.filter(
        F.isnotnull("date_text") & F.isnull(strict_date("date_text"))
    )


def count_invalid_dates(df: DataFrame, containing: str = "date") -> DataFrame:
    """Add ``bad_dates``, the number of unparseable date strings in each row."""
    invalid_flags = [
        F.isnotnull(quoted(name)) & F.isnull(strict_date(name))
        for name in _find_date_string_columns(df, containing)
    ]
    return df.withColumn(
        "bad_dates", sum((flag.cast("int") for flag in invalid_flags), F.lit(0))
    )


def add_omnichannel_totals(snapshot: DataFrame) -> DataFrame:
    """Add each customer's combined online and offline orders and spend; null if either channel's value is missing."""
    return nan_to_null(snapshot).withColumns(
        {
            total_col: F.expr(f"{total_col}_ever_online + {total_col}_ever_offline")
            for total_col in ("order_num_total", "customer_value_total")
        }
    )


def prepare_snapshot(snapshot: DataFrame) -> DataFrame:
    """Parse the date columns and add the omnichannel totals."""
    return add_omnichannel_totals(parse_dates(snapshot))


def drop_inactive(prepared: DataFrame) -> DataFrame:
    """Drop customers whose combined orders or combined spend are zero."""
    return prepared.filter(f"({QUALITY_RULES['inactive']}) IS NOT TRUE")


def find_rule_violations(
    prepared: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Return one row per ``master_id`` and violated rule, with the rule name in ``problem``."""
    violations = [F.when(F.expr(condition), name) for name, condition in rules.items()]
    return prepared.select(
        "master_id", F.explode(F.array(*violations)).alias("problem")
    ).filter("problem IS NOT NULL")
