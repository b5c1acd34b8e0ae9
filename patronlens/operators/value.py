"""Historical customer lifetime value (CLTV), calculated from past invoices with a fixed formula."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize_with_metrics
from patronlens.functions.money import exact_total
from patronlens.functions.sql import double
from patronlens.operators.binning import quantile_bins
from patronlens.operators.cleaning import filter_paid_lines

# Value tiers from the lowest quartile to the highest.
TIERS = ("D", "C", "B", "A")


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Filter raw invoice lines to paid lines and compute distinct invoices, units and spend per customer."""
    return (
        filter_paid_lines(lines)
        .groupBy("customer_id")
        .agg(
            F.expr("count(DISTINCT invoice) AS total_transaction"),
            F.expr("sum(quantity) AS total_unit"),
            exact_total().alias("total_price"),
        )
    )


def compute_repeat_rates(totals: DataFrame) -> DataFrame:
    """Return one row with the share of customers who bought more than once, and its complement as the churn rate."""
    return totals.selectExpr(
        "count(*) AS customers", "count_if(total_transaction > 1) AS repeat_customers"
    ).selectExpr(
        "*",
        "try_divide(repeat_customers, customers) AS repeat_rate",
        "1 - repeat_rate AS churn_rate",
    )


def assign_value_tiers(
    df: DataFrame, col: str = "cltv", labels: Sequence[str] = TIERS
) -> DataFrame:
    """Add ``segment``, the tier of ``col`` by exact quantiles; null where ``col`` is null."""
    return quantile_bins(df, [col], len(labels), labels).withColumnRenamed(
        f"{col}_bin", "segment"
    )


def select_value_columns(customer_values: DataFrame, prefix: str) -> DataFrame:
    """Select each customer's value and tier as ``<prefix>_cltv`` and ``<prefix>_tier``, for comparing CLTV methods."""
    return customer_values.selectExpr(
        "customer_id", f"cltv AS {prefix}_cltv", f"segment AS {prefix}_tier"
    )


def historical_value(lines: DataFrame, profit: float = 0.10) -> DataFrame:
    """Clean raw invoice lines and compute each customer's CLTV and value tier."""
    return add_customer_value(compute_customer_totals(lines), profit)


def add_customer_value(totals: DataFrame, profit: float = 0.10) -> DataFrame:
    """Add derived ratios, ``cltv`` and its tier to the output of :func:`compute_customer_totals`.

    ``cltv`` is customer value divided by the churn rate, times the profit margin; it is null if no customer churned.
    Customer value is average order value times purchase frequency. The invoice count cancels out of that
    product, and is omitted so that equal spend gives exactly equal value.
    """
    materialized, counts = materialize_with_metrics(
        totals, customers="count(*)", churned="count_if(total_transaction = 1)"
    )
    customer_count = double(counts["customers"] or None)
    churn_rate = double(
        counts["churned"] / counts["customers"] if counts["churned"] else None
    )
    with_ratios = materialized.selectExpr(
        "*",
        "total_price / total_transaction AS average_order_value",
        f"total_transaction / {customer_count} AS purchase_frequency",
        f"total_price * {double(profit)} AS profit_margin",
        f"total_price / {customer_count} AS customer_value",
    )
    return assign_value_tiers(
        with_ratios.selectExpr(
            "*", f"customer_value / {churn_rate} * profit_margin AS cltv"
        )
    )
