"""Data quality jobs: cleaning, auditing and outlier handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently
from patronlens.operators import cleaning
from patronlens.operators.columns import column_names, select_columns
from patronlens.operators.lifetime import CAPPED_LINE_COLUMNS, clamp_snapshot
from patronlens.operators.outliers import (
    cap_outliers,
    count_outliers,
    compute_outlier_limits,
)
from patronlens.operators.profiling import (
    compare_box_stats_after_capping,
    describe_stages,
)
from patronlens.operators.snapshot import (
    find_rule_violations,
    add_omnichannel_totals,
    prepare_snapshot,
)
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import read_table


def _load_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_paid_lines(read_table(spark, data_dir, "invoice_lines"))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clean and rejected invoice lines to separate tables, and total the lines and amount each rule removes."""
    output = JobOutput(spark, output_dir)
    lines = read_table(spark, data_dir, "invoice_lines")
    clean_df, rejected_df = run_concurrently(
        spark,
        lambda: output.table("clean_lines", cleaning.filter_paid_lines(lines)),
        lambda: output.table(
            "line_quarantine",
            cleaning.add_cleaning_outcome(lines).filter("outcome != 'clean'"),
        ),
    )
    return cleaning.summarize_cleaning_outcomes(
        clean_df.withColumn("outcome", F.lit("clean")).unionByName(rejected_df)
    )


def cancelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled invoice lines with their signed totals, without applying any other cleaning rules."""
    return cleaning.add_total_price(
        cleaning.filter_cancellations(read_table(spark, data_dir, "invoice_lines"))
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations per snapshot row: missing, negative, zero or fractional totals and invalid dates."""
    return find_rule_violations(
        prepare_snapshot(read_table(spark, data_dir, "customer_snapshot"))
    )


def snapshot_negative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full snapshot rows of customers with negative total spend, for root cause analysis."""
    customers = add_omnichannel_totals(read_table(spark, data_dir, "customer_snapshot"))
    return cleaning.filter_negative(customers, "customer_value_total")


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits for quantity and price on paid lines, and count the lines outside them."""
    limits = count_outliers(_load_paid_lines(spark, data_dir), CAPPED_LINE_COLUMNS)
    return limits.toDF(
        "column_name",
        "p01",
        "p99",
        "low_limit",
        "up_limit",
        "lines_below",
        "lines_above",
    )


def capped_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid lines with quantity and price outliers capped at their limits and flagged."""
    capped_df = cap_outliers(
        _load_paid_lines(spark, data_dir), CAPPED_LINE_COLUMNS, flag="capped"
    )
    return cleaning.add_total_price(capped_df).selectExpr("* EXCEPT (capped)", "capped")


def capping_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare box plot statistics for quantity and price before and after outlier capping."""
    return compare_box_stats_after_capping(
        _load_paid_lines(spark, data_dir), CAPPED_LINE_COLUMNS
    )


def snapshot_clamped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the snapshot's four cumulative totals to rounded limits derived from their 5th and 95th percentiles."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    return clamp_snapshot(select_columns(snapshot, ["master_id"], containing="ever"))


def snapshot_capping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics for the snapshot's four cumulative totals before and after outlier capping."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    raw_cols = {name: F.col(name) for name in column_names(snapshot, containing="ever")}
    capped_cols = raw_cols | {
        name: limits.capped(name)
        for name, limits in compute_outlier_limits(snapshot, list(raw_cols)).items()
    }
    return describe_stages(snapshot, {"before": raw_cols, "after": capped_cols})
