"""Segmentation by recency, frequency and monetary value (RFM).

The pipeline computes metrics, quintile scores, codes and named segments. :func:`segment_customers` runs
all four steps on invoice lines, and :func:`segment_snapshot` runs them on a customer snapshot.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize_with_metrics
from patronlens.functions.dates import (
    TimestampLike,
    epoch_day_sql,
    epoch_day_to_timestamp,
    timestamp_literal,
    full_days_between,
)
from patronlens.functions.money import exact_total, round_money
from patronlens.operators.binning import QuantileBins, position_bin
from patronlens.operators.cleaning import (
    filter_booked_lines,
    filter_positive,
    filter_values,
)
from patronlens.operators.ranking import add_row_number
from patronlens.operators.snapshot import (
    QUALITY_RULES,
    find_rule_violations,
    prepare_snapshot,
)

METRICS = ("recency", "frequency", "monetary")
SCORES = ("recency_score", "frequency_score", "monetary_score")
RFM_COLUMNS = ("customer_id", *METRICS, *SCORES, "rf_score", "rfm_score", "segment")

# Days between the latest purchase in a table and its analysis date.
ANALYSIS_LAG_DAYS = 2
# SQL aggregate over per-customer rows that gives the analysis date in days since the Unix epoch.
ANALYSIS_DAY = f"max({epoch_day_sql('last_purchase')}) + {ANALYSIS_LAG_DAYS}"

# Segment names, keyed by a regex over the recency and frequency scores.
SEGMENTS = {
    "[12][12]": "hibernating",
    "[12][34]": "at_risk",
    "[12]5": "cant_loose_them",
    "3[12]": "about_to_sleep",
    "33": "need_attention",
    "[34][45]": "loyal_customers",
    "41": "promising",
    "51": "new_customers",
    "[45][23]": "potential_loyalists",
    "5[45]": "champions",
}

LAPSED_SEGMENTS = ("hibernating", "at_risk", "cant_loose_them", "about_to_sleep")

_RFM_EXCLUSION_RULES = {
    "bad_date": "last_order_date IS NULL",
    "missing_total": QUALITY_RULES["missing_total"],
}


def resolve_analysis_date(
    df: DataFrame,
    col: str,
    as_of: TimestampLike | None = None,
    offset_days: int = ANALYSIS_LAG_DAYS,
) -> Column:
    """Return ``as_of`` as a literal, defaulting to midnight ``offset_days`` after the latest date in ``col``."""
    if as_of is not None:
        return timestamp_literal(as_of)
    return epoch_day_to_timestamp(
        df.selectExpr(f"max({epoch_day_sql(col)}) + {offset_days:d}").collect()[0][0]
    )


def materialize_activity(
    activity: DataFrame, as_of: TimestampLike | None = None
) -> tuple[DataFrame, Column]:
    """Materialize a per-customer table and derive the analysis date from ``last_purchase`` in the same pass."""
    materialized, observed = materialize_with_metrics(activity, day=ANALYSIS_DAY)
    return materialized, (
        epoch_day_to_timestamp(observed["day"])
        if as_of is None
        else timestamp_literal(as_of)
    )


def materialize_snapshot(
    snapshot: DataFrame, keep: Sequence[str], as_of: TimestampLike | None = None
) -> tuple[DataFrame, Column]:
    """Materialize the ID, last order date, combined totals and ``keep``, deriving the analysis date in the same pass.

    Downstream filters then run on typed columns. If pushed down to the raw table, each would parse the dates again.
    """
    prepared = prepare_snapshot(snapshot).selectExpr(
        "master_id",
        "last_order_date AS last_purchase",
        "order_num_total",
        "customer_value_total",
        *keep,
    )
    materialized, analysis_date = materialize_activity(prepared, as_of)
    return (
        materialized.withColumnRenamed("last_purchase", "last_order_date"),
        analysis_date,
    )


def aggregate_customer_activity(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``last_purchase``, ``frequency`` (distinct invoices) and ``monetary`` (total spend) per customer.

    Spark shuffles by customer and invoice first, so a heavily skewed customer is spread across all tasks.
    """
    return lines.groupBy(*by, "customer_id").agg(
        F.expr("max(invoice_date) AS last_purchase"),
        F.expr("count(DISTINCT invoice) AS frequency"),
        exact_total().alias("monetary"),
    )


def add_recency(activity: DataFrame, as_of: TimestampLike | None = None) -> DataFrame:
    """Materialize a per-customer table and add ``recency``, the number of full days since the last purchase."""
    materialized, analysis_date = materialize_activity(activity, as_of)
    return materialized.withColumn(
        "recency", full_days_between(F.col("last_purchase"), analysis_date)
    )


def compute_rfm_from_activity(
    activity: DataFrame, as_of: TimestampLike | None = None
) -> DataFrame:
    """The customers with positive spend, :func:`with_recency`."""
    return add_recency(activity, as_of).filter("monetary > 0")


def compute_rfm_metrics(
    lines: DataFrame, as_of: TimestampLike | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Filter raw invoice lines to booked lines, then compute the RFM metrics and ``last_purchase`` per customer."""
    return compute_rfm_from_activity(
        aggregate_customer_activity(filter_booked_lines(lines), by), as_of
    )


def compute_snapshot_rfm_metrics(
    snapshot: DataFrame, as_of: TimestampLike | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the RFM metrics for every snapshot customer with a valid last order date and all four totals.

    ``keep`` lists snapshot columns to pass through, which avoids joining them back later.
    """
    prepared, analysis_date = materialize_snapshot(snapshot, keep, as_of)
    return prepared.filter(
        f"NOT ({' OR '.join(_RFM_EXCLUSION_RULES.values())})"
    ).select(
        F.expr("master_id AS customer_id"),
        full_days_between(F.col("last_order_date"), analysis_date).alias("recency"),
        F.expr("order_num_total AS frequency"),
        round_money("customer_value_total").alias("monetary"),
        *keep,
    )


def unsegmented_customers(snapshot: DataFrame) -> DataFrame:
    """Return the customers excluded by :func:`compute_snapshot_rfm_metrics`, with one row per ``problem``."""
    return find_rule_violations(prepare_snapshot(snapshot), _RFM_EXCLUSION_RULES)


def add_rfm_scores(
    metrics: DataFrame,
    tie_break: str = "customer_id",
    by: Sequence[str] = (),
    monetary: bool = True,
) -> DataFrame:
    """Add a score from 1 to 5 for each metric using exact quintiles, where 5 is best.

    Most customers share a few frequency values, so frequency is scored by row number, with ties broken by
    the unique column ``tie_break``. With ``by``, scores are computed within each group. The ``monetary``
    score is the most expensive to compute and does not affect segments, so it can be skipped.
    ``metrics`` is scanned several times; the metric functions in this module return materialized tables.
    """
    ranked, quintiles = run_concurrently(
        metrics.sparkSession,
        lambda: add_row_number(
            metrics,
            ["frequency", tie_break],
            by,
            position="_position",
            size="_customers",
        ),
        lambda: QuantileBins(
            metrics, ["recency", "monetary"] if monetary else ["recency"], 5, by
        ),
    )
    scores = {
        "recency_score": F.expr("6 - recency_bin"),
        "frequency_score": position_bin("_position", "_customers", 5),
    }
    scores |= {"monetary_score": F.col("monetary_bin")} if monetary else {}
    return (
        quintiles.apply(ranked)
        .withColumns(scores)
        .drop("_position", "_customers", "recency_bin", "monetary_bin")
    )


def add_rfm_codes(scores: DataFrame) -> DataFrame:
    """Add ``rf_score``, which concatenates the recency and frequency scores, and ``rfm_score``, which has all three."""
    return scores.withColumns(
        {
            "rf_score": F.expr("string(recency_score * 10 + frequency_score)"),
            "rfm_score": F.expr(
                "string(recency_score * 100 + frequency_score * 10 + monetary_score)"
            ),
        }
    )


def rfm_segments(codes: DataFrame, mapping: Mapping[str, str] = SEGMENTS) -> DataFrame:
    """Add ``segment``, the name of the first pattern that matches ``rf_score``, falling back to the code itself.

    Patterns are matched once against all two-digit codes, so each row needs only an array lookup.
    """
    segment_names = [
        next(
            (name for pattern, name in mapping.items() if re.fullmatch(pattern, code)),
            code,
        )
        for code in (
            recency + frequency for recency in "12345" for frequency in "12345"
        )
    ]
    index = F.expr("(recency_score - 1) * 5 + frequency_score - 1")
    return codes.withColumn("segment", F.get(F.lit(segment_names), index))


def add_rfm_labels(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add scores, codes and the segment to a table of metrics."""
    return rfm_segments(add_rfm_codes(add_rfm_scores(metrics, by=by)))


def assign_segments(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add only the segment to a table of metrics."""
    return rfm_segments(add_rfm_scores(metrics, by=by, monetary=False)).select(
        *metrics.columns, "segment"
    )


def segment_customers(
    lines: DataFrame,
    as_of: TimestampLike | None = None,
    positive_price: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clean raw invoice lines and segment their customers. ``positive_price`` also excludes free items."""
    filtered_lines = filter_positive(lines, ["price"]) if positive_price else lines
    return add_rfm_labels(compute_rfm_metrics(filtered_lines, as_of, by), by)


def segment_snapshot(
    snapshot: DataFrame, as_of: TimestampLike | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Segment snapshot customers by their combined online and in-store history."""
    return add_rfm_labels(compute_snapshot_rfm_metrics(snapshot, as_of, keep))


def select_segment_members(segmented: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return the ID and segment of each customer in the given segments."""
    return filter_values(segmented, "segment", segments).select(
        "customer_id", "segment"
    )
