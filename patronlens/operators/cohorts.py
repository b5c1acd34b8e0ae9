"""Retention and revenue analysis for monthly acquisition cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize_with_metrics
from patronlens.functions.dates import month_start
from patronlens.functions.money import decimal_total
from patronlens.operators.cleaning import filter_paid_lines


def compute_cohort_metrics(lines: DataFrame) -> DataFrame:
    """Compute retention, revenue and cumulative value per customer for each cohort and month.

    A customer's cohort is the month of their first paid line. Every month up to the latest paid line has a row, even
    if it has no purchases. Lines are first aggregated to one row per customer and month, so the size of each window
    partition is bounded by the number of months.
    """
    by_customer_month = filter_paid_lines(lines).groupBy(
        "customer_id", month_start("invoice_date").alias("month")
    )
    activity = by_customer_month.agg(decimal_total().alias("revenue"))
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_totals = activity.groupBy(
        "cohort_month", F.expr(f"{_months_since_cohort_sql('month')} AS months_since")
    ).agg(F.expr("count(*) AS active_customers"), F.expr("sum(revenue) AS revenue"))
    cohort_totals, metrics = materialize_with_metrics(
        cohort_totals, latest="max(unix_date(add_months(cohort_month, months_since)))"
    )
    latest_month = f"date_from_unix_date({metrics['latest'] or 0})"
    month_spine = cohort_totals.filter("months_since = 0").selectExpr(
        "cohort_month",
        f"explode(sequence(0, {_months_since_cohort_sql(latest_month)})) AS months_since",
        "active_customers AS cohort_size",
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return month_spine.join(
        cohort_totals, ["cohort_month", "months_since"], "left"
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        F.expr("coalesce(active_customers, 0) AS active_customers"),
        F.expr("coalesce(active_customers, 0) / cohort_size AS retention"),
        F.expr("double(coalesce(revenue, 0)) AS revenue"),
        (cumulative_revenue.cast("double") / F.col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def _months_since_cohort_sql(date_expr: str) -> str:
    return f"(year({date_expr}) - year(cohort_month)) * 12 + month({date_expr}) - month(cohort_month)"
