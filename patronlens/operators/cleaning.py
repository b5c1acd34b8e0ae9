"""Row filters and derived columns for invoice lines.

Spark orders NaN above every number, so ``NaN > 0`` is true. These operators treat NaN as missing instead.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.money import exact_total
from patronlens.functions.sql import quoted

# An invoice number containing this letter in any position is a cancellation.
CANCELLATION_MARKER = "C"

# SQL predicate that identifies paid lines among booked lines.
IS_PAID = "quantity > 0 AND price > 0"


def _float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def is_complete(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Return true where none of ``cols`` (all columns by default) is null or NaN."""
    cols = df.columns if cols is None else cols
    conditions = [f"{quoted(name)} IS NOT NULL" for name in cols]
    conditions += [
        f"NOT isnan({quoted(name)})" for name in _float_columns(df) if name in cols
    ]
    return F.expr(" AND ".join(conditions))


def is_cancellation(marker: str = CANCELLATION_MARKER) -> Column:
    """Return true where the invoice number contains ``marker``, or null where the invoice number is null."""
    return F.col("invoice").contains(marker)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: F.expr(f"IF(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in _float_columns(df)
        }
    )


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(is_complete(df, cols))


def exclude_cancellations(
    lines: DataFrame, marker: str = CANCELLATION_MARKER
) -> DataFrame:
    """Drop cancelled lines. Lines with a null invoice number are kept."""
    return lines.filter(F.isnull("invoice") | ~is_cancellation(marker))


def filter_cancellations(
    lines: DataFrame, marker: str = CANCELLATION_MARKER
) -> DataFrame:
    """Keep only cancelled lines."""
    return lines.filter(is_cancellation(marker))


def filter_positive(df: DataFrame, cols: Sequence[str], above: float = 0) -> DataFrame:
    """Keep rows whose values in ``cols`` are all non-missing and strictly greater than ``above``."""
    filtered = drop_missing(df, cols)
    for name in cols:
        filtered = filtered.filter(F.col(quoted(name)) > above)
    return filtered


def filter_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is negative."""
    return df.filter(F.col(quoted(col)) < 0)


def filter_values(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """Keep rows where ``col`` exactly matches one of ``values``."""
    return df.filter(F.col(quoted(col)).isin(list(values)))


def add_total_price(lines: DataFrame) -> DataFrame:
    """Add ``total_price`` as quantity times price. A NaN price becomes null, and so does its total."""
    return nan_to_null(lines).withColumn("total_price", F.expr("quantity * price"))


def filter_booked_lines(lines: DataFrame) -> DataFrame:
    """Keep complete, non-cancelled lines, including free goods and corrections. Used for segmentation."""
    return exclude_cancellations(drop_missing(lines))


def filter_paid_lines(lines: DataFrame) -> DataFrame:
    """Keep booked lines with positive quantity and price. Used for lifetime value."""
    return filter_booked_lines(lines).filter(IS_PAID)


def add_cleaning_outcome(lines: DataFrame) -> DataFrame:
    """Add ``outcome``: the first :func:`filter_paid_lines` rule that a line violates, or ``clean``."""
    outcome = (
        F.when(~is_complete(lines), "missing")
        .when(is_cancellation(), "cancelled")
        .when(F.expr("quantity <= 0"), "bad_quantity")
        .when(F.expr("price <= 0"), "bad_price")
        .otherwise("clean")
    )
    return lines.withColumn("outcome", outcome)


def summarize_cleaning_outcomes(labeled_lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct customers and total amount per cleaning outcome."""
    return labeled_lines.groupBy("outcome").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        exact_total().alias("amount"),
    )
