"""Grouped summaries of products, invoices, channels, segments and tiers. Null grouping keys are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.functions.money import exact_total
from patronlens.operators.cleaning import (
    filter_booked_lines,
    drop_missing,
    is_cancellation,
)
from patronlens.operators.columns import column_names
from patronlens.operators.ranking import top_k, top_k_per_group
from patronlens.operators.rfm import METRICS
from patronlens.operators.snapshot import add_omnichannel_totals


def summarize_products(lines: DataFrame) -> DataFrame:
    """Compute net units, the sum of unit prices and non-null date, stock code and country counts per description."""
    return (
        lines.filter("description IS NOT NULL")
        .groupBy("description")
        .agg(
            F.expr("coalesce(sum(quantity), 0) AS total_quantity"),
            exact_total(quantity="1").alias("price_sum"),
            F.expr("count(invoice_date) AS date_count"),
            F.expr("count(stock_code) AS stock_code_count"),
            F.expr("count(country) AS country_count"),
        )
    )


def get_best_sellers(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` descriptions by net units."""
    product_units = summarize_products(lines).select("description", "total_quantity")
    return top_k(product_units, "total_quantity", k, ["description"])


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute units sold, units returned on cancellations, net revenue and the return rate per stock code."""
    complete_lines = drop_missing(lines, ["invoice", "stock_code", "quantity", "price"])
    sales_and_returns = complete_lines.filter(
        F.when(is_cancellation(), F.expr("quantity < 0")).otherwise(
            F.expr("quantity > 0")
        )
    )
    return (
        sales_and_returns.groupBy("stock_code")
        .agg(
            F.expr("sum(greatest(quantity, 0)) AS sold_units"),
            F.expr("-sum(least(quantity, 0)) AS returned_units"),
            exact_total().alias("net_revenue"),
        )
        .withColumn("return_rate", F.try_divide("returned_units", "sold_units"))
    )


def summarize_invoices(lines: DataFrame) -> DataFrame:
    """Compute the line count and exact total per invoice."""
    return (
        lines.filter("invoice IS NOT NULL")
        .groupBy("invoice")
        .agg(F.expr("count(*) AS line_count"), exact_total().alias("total_price"))
    )


def summarize_channels(snapshot: DataFrame) -> DataFrame:
    """Count customers per order channel, with the total and mean of their non-null orders and spend."""
    return (
        add_omnichannel_totals(snapshot.filter("order_channel IS NOT NULL"))
        .groupBy("order_channel")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("coalesce(sum(order_num_total), 0) AS total_orders"),
            F.expr("coalesce(sum(customer_value_total), 0) AS total_spend"),
            F.expr("avg(order_num_total) AS mean_orders"),
            F.expr("avg(customer_value_total) AS mean_spend"),
        )
    )


def profile_groups(
    customers: DataFrame, by: str = "segment", cols: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the customer count and the mean of each metric per segment or cluster."""
    means = [F.avg(name).alias(f"mean_{name}") for name in cols]
    return (
        customers.groupBy(by)
        .agg(F.count("*").alias("customers"), *means)
        .filter(F.isnotnull(by))
    )


def summarize_tiers(
    customers: DataFrame, by: str = "segment", cols: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mean, count and total per tier and ``measure``; ``cols`` defaults to all numeric non-key columns."""
    cols = (
        column_names(customers, numeric=True, exclude=["customer_id", by])
        if cols is None
        else cols
    )
    measures = [
        F.struct(
            F.lit(name).alias("measure"),
            F.avg(name).alias("mean"),
            F.count(name).alias("customers"),
            F.sum(name).cast("double").alias("total"),
        )
        for name in cols
    ]
    tiers = (
        customers.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(F.array(*measures).alias("measures"))
    )
    return tiers.select(by, F.inline("measures"))


def build_score_grid(segmented: DataFrame) -> DataFrame:
    """Compute the customer count, share and mean spend per cell of the 5x5 recency-frequency grid."""
    cells = segmented.groupBy("rf_score", "segment").agg(
        F.expr("count(*) AS customers"), F.expr("avg(monetary) AS mean_monetary")
    )
    return cells.selectExpr(
        "rf_score",
        "segment",
        "customers",
        "customers / sum(customers) OVER () AS share",
        "mean_monetary",
    )


def crosstab_segments_and_tiers(
    segmented: DataFrame, customer_values: DataFrame
) -> DataFrame:
    """Aggregate customers, spend and lifetime value by RFM segment and value tier; ``none`` marks a missing label."""
    tiers = customer_values.selectExpr("customer_id", "segment AS tier", "cltv")
    return (
        segmented.select("customer_id", "segment", "monetary")
        .join(tiers, "customer_id", "full")
        .fillna("none", ["segment", "tier"])
        .groupBy("segment", "tier")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("coalesce(sum(monetary), 0) AS total_monetary"),
            F.expr("coalesce(sum(cltv), 0) AS total_cltv"),
        )
    )


def get_top_products_by_segment(
    lines: DataFrame, segmented: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` descriptions by buyer count in each segment.

    ``reach`` is the share of the segment that bought the product, and ``lift`` is its ratio to the overall reach.
    """
    customer_products = (
        filter_booked_lines(lines)
        .filter("quantity > 0")
        .select("customer_id", "description")
        .distinct()
    )
    # Rows per customer are bounded by the number of products, so the join needs no skew handling.
    buyer_counts = (
        customer_products.join(
            segmented.select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", "description")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("description"))
        )
    )
    # One row per segment (at most 25), so the unpartitioned window and the broadcast are safe.
    segment_sizes = segmented.groupBy("segment").agg(F.count("*").alias("size"))
    return (
        top_k_per_group(buyer_counts, ["segment"], "buyers", k, ["description"])
        .join(
            F.broadcast(segment_sizes.selectExpr("*", "sum(size) OVER () AS everyone")),
            "segment",
        )
        .withColumn("reach", F.expr("buyers / size"))
        .selectExpr(
            "segment",
            "place",
            "description",
            "buyers",
            "reach",
            "reach / (all_buyers / everyone) AS lift",
        )
    )
