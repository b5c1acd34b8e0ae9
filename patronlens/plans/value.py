"""Historical customer lifetime value (CLTV) jobs."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import run_concurrently, materialize
from patronlens.operators import summaries
from patronlens.operators.accounts import (
    summarize_account_purchases,
    segment_accounts,
    compute_account_values,
    aggregate_customer_accounts,
)
from patronlens.operators.cleaning import filter_values
from patronlens.operators.cohorts import compute_cohort_metrics
from patronlens.operators.joins import attach_scores
from patronlens.operators.ranking import sort_with_row_number, descending_order
from patronlens.operators.value import (
    compute_customer_totals,
    historical_value,
    compute_repeat_rates,
)
from patronlens.plans.stored_models import load_purchase_model
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import read_lines

WIN_BACK_SEGMENTS = ("at_risk", "cant_loose_them", "need_attention")
WIN_BACK_TIERS = ("A", "B")


def historical_cltv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profit: float = 0.10,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute each customer's historical CLTV and tier at the given ``profit`` rate, and export the table as CSV."""
    cltv_df = historical_value(read_lines(spark, data_dir, start, end), profit)
    JobOutput(spark, output_dir).csv("historical_cltv", cltv_df)
    return cltv_df


def cltv_tier_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    profit: float = 0.10,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Summarize each historical CLTV metric by tier."""
    return summaries.summarize_tiers(
        historical_value(read_lines(spark, data_dir, start, end), profit)
    )


def repeat_churn_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute the repeat purchase rate and the churn rate (the share of one-time buyers)."""
    return compute_repeat_rates(
        compute_customer_totals(read_lines(spark, data_dir, start, end))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each acquisition cohort."""
    return compute_cohort_metrics(read_lines(spark, data_dir))


def segment_tier_matrix(
    spark: SparkSession, data_dir: str, *, profit: float = 0.10
) -> DataFrame:
    """Cross-tabulate RFM segments and CLTV tiers to show how value is distributed across segments."""
    totals_df = materialize(aggregate_customer_accounts(read_lines(spark, data_dir)))
    segments_df, cltv_df = run_concurrently(
        spark,
        lambda: segment_accounts(totals_df),
        lambda: compute_account_values(totals_df, profit),
    )
    return summaries.crosstab_segments_and_tiers(segments_df, cltv_df)


def win_back_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Export a call list of high-value customers at risk of churning, sorted by total spend descending.

    ``probability_alive`` is the probability that the customer is still active; it is null for one-time buyers.
    """
    totals_df = materialize(aggregate_customer_accounts(read_lines(spark, data_dir)))
    probability_alive = (
        load_purchase_model(spark, models_dir)
        .probability_alive()
        .alias("probability_alive")
    )
    segments_df, cltv_df, lifetimes_df = run_concurrently(
        spark,
        lambda: segment_accounts(totals_df),
        lambda: compute_account_values(totals_df),
        lambda: summarize_account_purchases(totals_df),
    )
    churn_risk_df = filter_values(segments_df, "segment", WIN_BACK_SEGMENTS).select(
        "customer_id", "segment", "recency"
    )
    high_value_df = filter_values(cltv_df, "segment", WIN_BACK_TIERS).selectExpr(
        "customer_id", "segment AS tier", "cltv", "total_price"
    )
    customers_df = attach_scores(
        churn_risk_df.join(high_value_df, "customer_id"),
        lifetimes_df.select("customer_id", probability_alive),
    )
    ranked_df = sort_with_row_number(
        customers_df, descending_order("total_price", ["customer_id"]), position="place"
    )
    call_list_df = ranked_df.select(
        "customer_id",
        "segment",
        "tier",
        "recency",
        "cltv",
        "probability_alive",
        "place",
    )
    JobOutput(spark, output_dir).csv("win_back_list", call_list_df)
    return call_list_df
