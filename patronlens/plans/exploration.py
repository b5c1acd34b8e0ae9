"""Exploratory analysis jobs for the raw tables: profiles, totals, top-k rankings and approximate statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering.scaling import Scaling, scaled_column_names
from patronlens.execution import run_concurrently, union_all
from patronlens.functions.money import exact_amount, round_money
from patronlens.operators import profiling, rfm, sketches, summaries
from patronlens.operators.cleaning import (
    filter_booked_lines,
    drop_missing,
    add_total_price,
    nan_to_null,
    filter_paid_lines,
    add_cleaning_outcome,
)
from patronlens.operators.ranking import (
    head_tail,
    sort_with_row_number,
    descending_order,
    top_k,
)
from patronlens.operators.returns import match_returns
from patronlens.operators.snapshot import add_omnichannel_totals
from patronlens.operators.value import historical_value
from patronlens.sources.exports import JobOutput
from patronlens.sources.schemas import INVOICE_LINES
from patronlens.sources.tables import read_table

_AMOUNT_COLUMNS = ("quantity", "price", "total_price")


def invoice_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw invoice columns: data type, missing and distinct counts, and column class."""
    return profiling.classify_columns(read_table(spark, data_dir, "invoice_lines"))


def invoice_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per invoice column, highest first; far cheaper than the full profile."""
    return profiling.count_nulls(read_table(spark, data_dir, "invoice_lines"))


def snapshot_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw snapshot columns: data type, missing count, and summary statistics for numeric columns."""
    snapshot_df = read_table(spark, data_dir, "customer_snapshot")
    stats_df = profiling.describe(snapshot_df).drop("value_count")
    return (
        profiling.profile_columns(snapshot_df)
        .drop("row_count")
        .join(stats_df, "column_name", "left")
    )


def invoice_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for quantity, price and line total on raw and clean lines in a single scan."""
    lines_df = add_total_price(
        add_cleaning_outcome(read_table(spark, data_dir, "invoice_lines"))
    )
    raw_columns = {name: F.col(name) for name in _AMOUNT_COLUMNS}
    clean_columns = {
        name: F.expr(f"IF(outcome = 'clean', {name}, NULL)") for name in _AMOUNT_COLUMNS
    }
    return profiling.describe_stages(
        lines_df, {"raw": raw_columns, "clean": clean_columns}
    )


def customer_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for historical value and for raw and scaled invoice and snapshot RFM metrics."""
    lines_df = read_table(spark, data_dir, "invoice_lines")

    def describe_measures(
        customers_df: DataFrame, stages: dict[str, dict[str, Column]]
    ) -> DataFrame:
        stats_df = profiling.describe_stages(customers_df, stages, profiling.QUARTILES)
        return stats_df.withColumnsRenamed(
            {"stage": "source", "column_name": "measure"}
        )

    def describe_rfm(
        source: str, customers_df: DataFrame, is_segmented: Column
    ) -> DataFrame:
        scaled_columns = {
            name: F.when(is_segmented, F.col(name))
            for name in scaled_column_names(rfm.METRICS)
        }
        stages = {
            f"{source}_rfm": {name: F.col(name) for name in rfm.METRICS},
            f"{source}_scaled": scaled_columns,
        }
        return describe_measures(
            Scaling.fit(customers_df.filter(is_segmented), rfm.METRICS).apply(
                customers_df
            ),
            stages,
        )

    def describe_historical_value() -> DataFrame:
        value_df = historical_value(lines_df).drop("customer_id", "segment")
        return describe_measures(
            value_df,
            {"historical_cltv": {name: F.col(name) for name in value_df.columns}},
        )

    summary_dfs = run_concurrently(
        spark,
        lambda: describe_rfm(
            "invoice",
            rfm.add_recency(
                rfm.aggregate_customer_activity(filter_booked_lines(lines_df))
            ),
            F.col("monetary") > 0,
        ),
        lambda: describe_rfm(
            "snapshot",
            rfm.compute_snapshot_rfm_metrics(
                read_table(spark, data_dir, "customer_snapshot")
            ),
            F.lit(True),
        ),
        describe_historical_value,
    )
    return union_all(summary_dfs)


def invoice_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per country, stock code and description, most frequent first."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    counts_df = profiling.value_counts(
        lines_df, ["country", "stock_code", "description"]
    )
    return counts_df.withColumnRenamed("row_count", "line_count")


def first_and_last_lines(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ``n`` earliest and ``n`` latest lines by invoice date, to check the date range of a load."""
    dated_df = nan_to_null(
        read_table(spark, data_dir, "invoice_lines").filter("invoice_date IS NOT NULL")
    )
    return head_tail(
        dated_df,
        ["invoice_date", *[name for name in INVOICE_LINES if name != "invoice_date"]],
        n,
    )


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantities and unit prices and count non-null fields per product description."""
    return summaries.summarize_products(read_table(spark, data_dir, "invoice_lines"))


def top_products(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by units sold, net of cancellations."""
    return summaries.get_best_sellers(read_table(spark, data_dir, "invoice_lines"), k)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of returned to sold units per stock code."""
    return summaries.compute_return_rates(read_table(spark, data_dir, "invoice_lines"))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its sale, identifying unmatched returns and those that exceed the quantity sold."""
    return match_returns(read_table(spark, data_dir, "invoice_lines"))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's total and rank all invoices by it in descending order."""
    totals_df = summaries.summarize_invoices(
        read_table(spark, data_dir, "invoice_lines")
    )
    return sort_with_row_number(
        totals_df, descending_order("total_price", ["invoice"]), position="place"
    )


def top_invoice_lines(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` invoice lines by line total."""
    priced_df = drop_missing(
        read_table(spark, data_dir, "invoice_lines"), ["quantity", "price"]
    )
    return top_k(
        priced_df.withColumn("total_price", exact_amount()),
        "total_price",
        k,
        list(INVOICE_LINES),
    )


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders and spend per order channel."""
    return summaries.summarize_channels(
        read_table(spark, data_dir, "customer_snapshot")
    )


def top_customers(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` snapshot customers by spend and the top ``k`` by order count."""
    customers_df = add_omnichannel_totals(
        read_table(spark, data_dir, "customer_snapshot")
    )
    return union_all(
        top_k(
            customers_df.select(
                "master_id", "order_channel", round_money(total_col).alias("total")
            ),
            "total",
            k,
            ["master_id"],
        ).select(F.lit(measure).alias("measure"), "*")
        for measure, total_col in {
            "spend": "customer_value_total",
            "orders": "order_num_total",
        }.items()
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact monthly sketches and use them to estimate distinct customer, invoice and product counts."""
    sketches_df = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "invoice_lines")
    )
    return sketches.estimate_distinct_counts(
        JobOutput(spark, output_dir).table("monthly_sketches", sketches_df)
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of quantity, price and line total on paid lines per country in a single pass."""
    lines_df = add_total_price(
        filter_paid_lines(read_table(spark, data_dir, "invoice_lines"))
    )
    return sketches.estimate_grouped_percentiles(
        lines_df, "country", _AMOUNT_COLUMNS, [1, 5, 25, 50, 75, 95, 99]
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the descriptions that occur in at least ``share`` of the lines, with approximate counts."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    frequent_df = sketches.find_frequent_values(
        lines_df, "description", share, error=share / 10
    )
    return frequent_df.toDF("description", "line_count", "total_lines")
