"""Segmentation history: per trading year, as of each month end, and transitions between segments.

Only the list of years or months is ever collected or broadcast, so its size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import create_local_df, materialize
from patronlens.functions.dates import month_start, full_days_between
from patronlens.functions.money import decimal_total
from patronlens.operators.cleaning import filter_booked_lines
from patronlens.operators.rfm import (
    ANALYSIS_DAY,
    METRICS,
    aggregate_customer_activity,
    add_rfm_labels,
    assign_segments,
)


def _recency_column() -> Column:
    return full_days_between(
        F.col("last_purchase"), F.date_from_unix_date("analysis_day")
    )


def segment_trading_years(lines: DataFrame, first_month: int = 12) -> DataFrame:
    """Segment customers independently for each trading year, using that year's lines and analysis date.

    A trading year begins in calendar month ``first_month``, and ``year_start`` is its first day.
    """
    year_start = f"make_date(year(invoice_date) - int(month(invoice_date) < {first_month:d}), {first_month:d}, 1)"
    lines_with_year = filter_booked_lines(lines).withColumn(
        "year_start", F.expr(year_start)
    )
    activity = materialize(aggregate_customer_activity(lines_with_year, ["year_start"]))
    years = activity.groupBy("year_start").agg(
        F.expr(f"{ANALYSIS_DAY} AS analysis_day")
    )
    metrics = (
        activity.filter("monetary > 0")
        .join(F.broadcast(years), "year_start")
        .withColumn("recency", _recency_column())
    )
    return add_rfm_labels(
        metrics.select("year_start", "customer_id", *METRICS), by=["year_start"]
    )


def compute_monthly_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's running totals at the end of every month in which they have a booked line.

    A row is valid from ``month`` (inclusive) to ``next_month`` (exclusive). The lines are scanned once for
    all months, and an invoice whose lines span two months is counted in the first.
    """
    invoices = (
        filter_booked_lines(lines)
        .groupBy("customer_id", "invoice", month_start("invoice_date").alias("month"))
        .agg(
            F.max("invoice_date").alias("last_purchase"), decimal_total().alias("spend")
        )
        .withColumn(
            "opened", F.min("month").over(Window.partitionBy("customer_id", "invoice"))
        )
    )
    monthly_totals = invoices.groupBy("customer_id", "month").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.expr("count_if(month = opened) AS invoices"),
        F.sum("spend").alias("spend"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return materialize(
        monthly_totals.select(
            "customer_id",
            "month",
            F.lead("month").over(customer_window).alias("next_month"),
            "last_purchase",
            F.sum("invoices").over(customer_window).alias("frequency"),
            F.sum("spend").over(customer_window).cast("double").alias("monetary"),
        )
    )


class MonthlyRun(NamedTuple):
    """A month's analysis date in days since the Unix epoch, and a fingerprint of all activity up to month end."""

    month: date
    analysis_day: int
    stamp: str


def list_monthly_runs(activity: DataFrame) -> list[MonthlyRun]:
    """Return one run per month with activity, in chronological order.

    The ``stamp`` fingerprint is cumulative: changing a month's lines changes it for that month and all later ones.
    """
    row_hash = "xxhash64(customer_id, month, last_purchase, frequency, monetary)"
    monthly_stats = activity.groupBy("month").agg(
        F.expr(ANALYSIS_DAY), F.count("*"), F.expr(f"bit_xor({row_hash})")
    )
    runs, running_count, running_hash = [], 0, 0
    for month, analysis_day, row_count, month_hash in sorted(monthly_stats.collect()):
        running_count = running_count + row_count
        running_hash = running_hash ^ month_hash
        runs.append(MonthlyRun(month, analysis_day, f"{running_count} {running_hash}"))
    return runs


def segment_runs(activity: DataFrame, runs: Sequence[MonthlyRun]) -> DataFrame:
    """Segment customers for several runs from :func:`list_monthly_runs` at once, scoring each run independently."""
    run_structs = ", ".join(
        f"struct(DATE '{month}' AS run_month, {day} AS analysis_day)"
        for month, day, _ in runs
    )
    activity_as_of_run = activity.selectExpr(
        "*", f"inline(array({run_structs}))"
    ).filter(
        "monetary > 0 AND month <= run_month AND (next_month IS NULL OR run_month < next_month)"
    )
    metrics = activity_as_of_run.withColumn("recency", _recency_column()).select(
        "run_month", "customer_id", *METRICS
    )
    return assign_segments(metrics, by=["run_month"])


def count_segment_transitions(
    history: DataFrame, run_months: Sequence[date]
) -> DataFrame:
    """Count customers per run, previous segment and current segment, using ``none`` for a missing segment.

    ``share`` is the count as a fraction of all customers in the previous segment. ``run_months`` must list
    every run in order, including runs with no segmented customers.
    """
    run_pairs = create_local_df(
        history.sparkSession,
        zip(run_months, run_months[1:]),
        "run_month date, next_run date",
    )
    previous = history.join(F.broadcast(run_pairs), "run_month").selectExpr(
        "next_run AS run_month", "customer_id", "segment AS from_segment"
    )
    current = history.filter(F.col("run_month").isin(list(run_months[1:]))).selectExpr(
        "run_month", "customer_id", "segment AS to_segment"
    )
    transitions = (
        previous.join(current, ["run_month", "customer_id"], "full")
        .fillna("none", ["from_segment", "to_segment"])
        .groupBy("run_month", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("run_month", "from_segment")
    )
    return transitions.withColumn("share", F.col("customers") / from_segment_total)
