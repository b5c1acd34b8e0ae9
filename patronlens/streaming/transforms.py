"""DataFrame transformations used by the streaming jobs.

Results are independent of arrival order and micro-batch boundaries, so there is no watermark. Each state
entry is a key and a few numbers, never a list, and sums are partially aggregated before the shuffle, so a
hot customer or country key does not cause task skew.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.money import decimal_total, exact_total
from patronlens.models.valuation import LifetimeModels
from patronlens.operators.baskets import basket_products
from patronlens.operators.cleaning import (
    drop_missing,
    is_cancellation,
    filter_paid_lines,
)
from patronlens.operators.joins import lookup_join
from patronlens.operators.lifetime import is_model_eligible, snapshot_metric_columns
from patronlens.operators.outliers import Limits
from patronlens.operators.snapshot import prepare_snapshot
from patronlens.operators.snapshot_merge import get_latest_exports


def deduplicate_by_key(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row to arrive for each key.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state. Each
    Arrow batch is therefore deduplicated first, so a heavily redelivered row cannot overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


def deduplicate_feed(feed_df: DataFrame, *cols: str) -> DataFrame:
    """Deduplicate the feed by ``line_id``. Pass ``cols`` to prune the other columns before the shuffle."""
    return deduplicate_by_key(
        feed_df.select("line_id", *cols) if cols else feed_df, ["line_id"]
    )


def aggregate_customer_totals(feed_df: DataFrame) -> DataFrame:
    """Aggregate paid lines into first and last purchase, distinct invoices, units and spend per customer.

    Streaming queries do not support distinct counts. Instead, every line also emits a marker row for its
    invoice, and the deduplication that drops redelivered lines keeps one marker per customer and invoice.
    """
    events_df = filter_paid_lines(feed_df).selectExpr(
        "stack(2, line_id, NULL, quantity, NULL, invoice, 0L) AS (line_id, marked_invoice, quantity)",
        "customer_id",
        "invoice_date",
        "price",
    )
    return (
        deduplicate_by_key(events_df, ["line_id", "customer_id", "marked_invoice"])
        .groupBy("customer_id")
        .agg(
            F.expr("min(invoice_date) AS first_purchase"),
            F.expr("max(invoice_date) AS last_purchase"),
            F.expr("count(marked_invoice) AS total_transaction"),
            F.expr("sum(quantity) AS total_unit"),
            exact_total().alias("total_price"),
        )
    )


def aggregate_daily_revenue(feed_df: DataFrame) -> DataFrame:
    """Aggregate line count, sales, cancellations and lines posted over 24 hours late by invoice day and country."""
    required_cols = ["invoice", "invoice_date", "country", "quantity", "price"]
    return (
        deduplicate_feed(
            drop_missing(feed_df, required_cols), *required_cols, "posted_at"
        )
        .withColumn("cancelled", is_cancellation())
        .groupBy(F.expr("date(invoice_date) AS invoice_day"), "country")
        .agg(
            F.expr("count(*) AS line_count"),
            exact_total("IF(cancelled, 0, quantity)").alias("sales_amount"),
            exact_total("IF(cancelled, quantity, 0)").alias("cancelled_amount"),
            F.expr(
                "count_if(posted_at - invoice_date > INTERVAL 24 HOURS) AS late_lines"
            ),
        )
    )


def aggregate_basket_items(feed_df: DataFrame) -> DataFrame:
    """Aggregate net ``units``, line count and latest posting time per invoice and description."""
    group_keys = ["invoice", "description"]
    return (
        deduplicate_feed(
            drop_missing(feed_df, group_keys), *group_keys, "quantity", "posted_at"
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("count(*) AS lines"),
            F.expr("max(posted_at) AS posted_at"),
        )
    )


def assemble_baskets(items_df: DataFrame) -> DataFrame:
    """Build one basket per invoice. The input must contain all of its :func:`aggregate_basket_items` rows."""
    return items_df.groupBy("invoice").agg(
        basket_products(),
        F.expr("sum(lines) AS line_count"),
        F.expr("max(posted_at) AS last_posted_at"),
    )


def detect_outliers(feed_df: DataFrame, limits: Mapping[str, Limits]) -> DataFrame:
    """Emit one alert per paid line and column outside its limits. Only alerts are kept in state, not all lines."""
    alert_structs = [
        F.when(
            limit.exceeded(name),
            F.struct(F.lit(name), F.col(name).cast("double"), limit.capped(name)),
        )
        for name, limit in limits.items()
    ]
    alert_type = "struct<column_name: string, observed: double, replacement: double>"
    alert_array = F.array(*[alert.cast(alert_type) for alert in alert_structs]).cast(
        f"array<{alert_type}>"
    )
    alerts_df = (
        filter_paid_lines(feed_df)
        .select("line_id", "invoice", "customer_id", F.inline(alert_array))
        .filter("column_name IS NOT NULL")
        .select(
            "line_id",
            "column_name",
            "invoice",
            "customer_id",
            "observed",
            "replacement",
        )
    )
    return deduplicate_by_key(alerts_df, ["line_id", "column_name"])


def score_latest_updates(updates_df: DataFrame, models: LifetimeModels) -> DataFrame:
    """Score each customer's latest record as of its export date. Forecasts are null for ineligible records."""
    latest_df = prepare_snapshot(get_latest_exports(updates_df))
    metrics_df = latest_df.select(
        "master_id",
        "exported_at",
        is_model_eligible().alias("fits"),
        *snapshot_metric_columns(F.expr("date(exported_at)")),
    )
    is_scorable = F.expr("fits AND recency_weeks <= tenure_weeks")
    return metrics_df.select(
        "master_id",
        "exported_at",
        F.when(is_scorable, models.expected_purchases(12)).alias(
            "expected_purchases_12w"
        ),
        F.when(is_scorable, models.discounted_value(6)).alias("cltv_6m"),
    )


def aggregate_purchases(feed_df: DataFrame) -> DataFrame:
    """Aggregate paid lines into exact ``spend`` per customer, invoice and invoice timestamp."""
    group_keys = ["customer_id", "invoice", "invoice_date"]
    lines_df = deduplicate_feed(
        filter_paid_lines(feed_df), *group_keys, "quantity", "price"
    )
    return lines_df.groupBy(*group_keys).agg(decimal_total().alias("spend"))


def filter_purchases_after_lapse(
    purchases_df: DataFrame, lapsed_df: DataFrame
) -> DataFrame:
    """Filter a batch of :func:`aggregate_purchases` rows to those after a lapsed customer's ``last_purchase``."""
    return (
        lookup_join(purchases_df, lapsed_df, ["customer_id"])
        .filter("invoice_date > last_purchase")
        .drop("last_purchase")
    )


def summarize_reactivations(purchases_df: DataFrame) -> DataFrame:
    """Return each customer's reactivation time, with their invoice count and spend since then."""
    return purchases_df.groupBy("customer_id", "segment").agg(
        F.expr("min(invoice_date) AS returned_at"),
        F.expr("count(DISTINCT invoice) AS invoices"),
        F.expr("double(sum(spend)) AS spend"),
    )
