"""Per-customer input metrics for the lifetime value models.

``recency_weeks`` is the time from the first purchase to the last, unlike RFM recency.
``tenure_weeks`` is the time from the first purchase to the analysis date. ``frequency`` counts all purchases,
including the first, and ``monetary_avg`` is the average spend per purchase. Only repeat customers are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import TimestampLike, full_days_between
from patronlens.functions.money import unrounded_total
from patronlens.operators.cleaning import nan_to_null, filter_paid_lines
from patronlens.operators.columns import column_names
from patronlens.operators.outliers import cap_outliers
from patronlens.operators.rfm import materialize_activity, materialize_snapshot
from patronlens.operators.snapshot import QUALITY_RULES, find_rule_violations

CAPPED_LINE_COLUMNS = ("quantity", "price")

_MODEL_EXCLUSION_RULES = {**QUALITY_RULES, "no_repeat_order": "order_num_total <= 1"}


def _recency_and_tenure_columns(
    first_date_col: str, last_date_col: str, analysis_date: Column
) -> list[Column]:
    return [
        (full_days_between(F.col(first_date_col), F.col(last_date_col)) / 7).alias(
            "recency_weeks"
        ),
        (full_days_between(F.col(first_date_col), analysis_date) / 7).alias(
            "tenure_weeks"
        ),
    ]


def _aggregate_purchases(paid_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    return paid_lines.groupBy("customer_id").agg(
        F.expr("min(invoice_date) AS first_purchase"),
        F.expr("max(invoice_date) AS last_purchase"),
        F.expr("count(DISTINCT invoice) AS frequency"),
        *extra_aggs,
    )


def compute_lifetime_metrics(
    activity: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Derive recency and tenure in weeks from ``first_purchase`` and ``last_purchase``, keeping repeat customers."""
    materialized, analysis_date = materialize_activity(activity, as_of)
    other_cols = column_names(
        activity, exclude=["customer_id", "first_purchase", "last_purchase"]
    )
    duration_cols = _recency_and_tenure_columns(
        "first_purchase", "last_purchase", analysis_date
    )
    return materialized.filter("frequency > 1").select(
        "customer_id", *duration_cols, *other_cols
    )


def summarize_purchases(
    lines: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Compute only the metrics the purchase model needs. Omitting spend avoids the outlier capping pass."""
    return compute_lifetime_metrics(
        _aggregate_purchases(filter_paid_lines(lines)), as_of
    )


def summarize_lifetimes(
    lines: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Compute lifetime metrics from raw invoice lines, keeping paid lines and capping quantity and price outliers."""
    capped = cap_outliers(filter_paid_lines(lines), CAPPED_LINE_COLUMNS)
    summary = compute_lifetime_metrics(
        _aggregate_purchases(capped, unrounded_total().alias("spend")), as_of
    )
    return summary.withColumn("monetary_avg", F.expr("spend / frequency")).drop("spend")


def get_latest_country(lines: DataFrame) -> DataFrame:
    """Return the ``country`` of each customer's latest paid line. Ties go to the first country in code point order."""
    latest_by_country = (
        filter_paid_lines(lines)
        .groupBy("customer_id", "country")
        .agg(F.max("invoice_date").alias("latest"))
    )
    sort_key = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - latest"
    return latest_by_country.groupBy("customer_id").agg(
        F.expr(f"min(struct({sort_key}, country)).country AS country")
    )


def cap_snapshot(snapshot: DataFrame) -> DataFrame:
    """Cap the four cumulative totals at outlier bounds derived from their 1% and 99% quantiles."""
    return cap_outliers(
        nan_to_null(snapshot), column_names(snapshot, containing="ever")
    )


def clamp_snapshot(snapshot: DataFrame) -> DataFrame:
    """Clamp the four cumulative totals to tighter, rounded bounds derived from their 5% and 95% quantiles."""
    return cap_outliers(
        nan_to_null(snapshot),
        column_names(snapshot, containing="ever"),
        0.05,
        0.95,
        round_first=True,
    )


def summarize_snapshot(
    snapshot: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """Compute lifetime metrics for model-eligible snapshot customers. Outlier capping is left to the caller."""
    return summarize_snapshot_with_exclusions(snapshot, as_of)[0]


def summarize_snapshot_with_exclusions(
    snapshot: DataFrame, as_of: TimestampLike | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`summarize_snapshot` result and the excluded customers (one row per ``problem``) in one scan."""
    prepared, analysis_date = materialize_snapshot(
        snapshot, ["first_order_date"], as_of
    )
    summary = prepared.filter(is_model_eligible()).select(
        F.expr("master_id AS customer_id"), *snapshot_metric_columns(analysis_date)
    )
    return summary.withColumn(
        "frequency", F.expr("bigint(frequency)")
    ), find_rule_violations(prepared, _MODEL_EXCLUSION_RULES)


def snapshot_metric_columns(analysis_date: Column) -> list[Column]:
    """Return the four lifetime metric columns for prepared snapshot rows that satisfy :func:`is_model_eligible`."""
    return [
        *_recency_and_tenure_columns(
            "first_order_date", "last_order_date", analysis_date
        ),
        F.expr("order_num_total AS frequency"),
        F.expr("try_divide(customer_value_total, order_num_total) AS monetary_avg"),
    ]


def is_model_eligible() -> Column:
    """True for a prepared snapshot row with sound dates, positive spend and several whole orders."""
    return F.expr(f"NOT ({' OR '.join(_MODEL_EXCLUSION_RULES.values())})")
