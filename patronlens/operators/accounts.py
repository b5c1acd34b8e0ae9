"""Segments, historical value and purchase histories from a single scan of the invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import TimestampLike
from patronlens.functions.money import decimal_total
from patronlens.operators.cleaning import IS_PAID, filter_booked_lines
from patronlens.operators.lifetime import compute_lifetime_metrics
from patronlens.operators.rfm import compute_rfm_from_activity, add_rfm_labels
from patronlens.operators.value import add_customer_value


def aggregate_customer_accounts(lines: DataFrame) -> DataFrame:
    """Aggregate per-customer totals for both the booked lines and their paid subset."""
    paid_date = f"IF({IS_PAID}, invoice_date, NULL)"
    invoices = (
        filter_booked_lines(lines)
        .groupBy("customer_id", "invoice")
        .agg(
            F.expr("max(invoice_date) AS last_purchase"),
            decimal_total().alias("booked"),
            F.expr(f"min({paid_date}) AS first_paid"),
            F.expr(f"max({paid_date}) AS last_paid"),
            F.expr(f"sum(IF({IS_PAID}, quantity, 0)) AS units"),
            decimal_total(f"IF({IS_PAID}, quantity, 0)").alias("paid"),
        )
    )
    return invoices.groupBy("customer_id").agg(
        F.expr("max(last_purchase) AS last_purchase"),
        F.expr("count(*) AS frequency"),
        F.expr("double(sum(booked)) AS monetary"),
        F.expr("min(first_paid) AS first_paid"),
        F.expr("max(last_paid) AS last_paid"),
        F.expr("count(last_paid) AS total_transaction"),
        F.expr("sum(units) AS total_unit"),
        F.expr("double(sum(paid)) AS total_price"),
    )


def segment_accounts(
    accounts: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Assign RFM segments to accounts. Equivalent to ``segment_customers`` on the source lines."""
    activity = accounts.select("customer_id", "last_purchase", "frequency", "monetary")
    return add_rfm_labels(compute_rfm_from_activity(activity, as_of))


def compute_account_values(
    accounts: DataFrame, profit_margin: float = 0.10
) -> DataFrame:
    """Compute historical value per account. Equivalent to ``historical_value`` on the source lines."""
    paying = accounts.filter("total_transaction > 0")
    return add_customer_value(
        paying.select("customer_id", "total_transaction", "total_unit", "total_price"),
        profit_margin,
    )


def summarize_account_purchases(accounts: DataFrame) -> DataFrame:
    """Summarize purchase history per account. Equivalent to ``summarize_purchases`` on the source lines."""
    activity_exprs = [
        "first_paid AS first_purchase",
        "last_paid AS last_purchase",
        "total_transaction AS frequency",
    ]
    return compute_lifetime_metrics(accounts.selectExpr("customer_id", *activity_exprs))
