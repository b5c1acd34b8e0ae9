"""Streaming jobs over the invoice feed and the snapshot updates.

Each job processes the data that arrived since its last run with the same ``output_dir`` and returns the
current state of its table. Checkpoints are stored in the output directory, so a restart neither loses nor
duplicates data. ``files_per_batch`` limits the micro-batch size, and ``interval`` keeps a job running.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.functions.dates import month_start
from patronlens.operators.cleaning import (
    filter_values,
    nan_to_null,
    filter_paid_lines,
    add_cleaning_outcome,
)
from patronlens.operators.joins import filter_by_customer_ids
from patronlens.operators.lifetime import CAPPED_LINE_COLUMNS
from patronlens.operators.outliers import Limits, compute_outlier_limits
from patronlens.operators.rfm import LAPSED_SEGMENTS, segment_customers
from patronlens.plans.stored_models import load_models
from patronlens.sources.tables import read_table
from patronlens.streaming import transforms
from patronlens.streaming.runner import StreamJob


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each feed line exactly once: clean lines into a month-partitioned table, the rest into quarantine."""
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    validated_df = nan_to_null(add_cleaning_outcome(job.read(data_dir, "invoice_feed")))
    # Duplicates of a line share its outcome, so each sink only needs deduplication state for its own line IDs.
    clean_df = transforms.deduplicate_feed(validated_df.filter("outcome = 'clean'"))
    rejected_df = transforms.deduplicate_feed(validated_df.filter("outcome != 'clean'"))
    job.append(
        "feed_lines",
        clean_df.withColumn("invoice_month", month_start("invoice_date")),
        "invoice_month",
    )
    job.append("feed_quarantine", rejected_df)
    job.run()
    return (
        job.appended("feed_lines", clean_df)
        .select(*validated_df.columns)
        .union(job.appended("feed_quarantine", rejected_df))
    )


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's first and last purchase, invoice count, units and spend."""
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    totals_df = transforms.aggregate_customer_totals(job.read(data_dir, "invoice_feed"))
    table = job.upsert("customer_totals", totals_df, ["customer_id"])
    job.run()
    return table.read()


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate sales and cancellations per day and country; late lines update their invoice day."""
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    revenue_df = transforms.aggregate_daily_revenue(job.read(data_dir, "invoice_feed"))
    table = job.upsert("daily_revenue", revenue_df, ["invoice_day", "country"])
    job.run()
    return table.read()


def stream_invoice_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Assemble invoice baskets from lines that arrive separately; late lines update their basket."""
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    items_df = transforms.aggregate_basket_items(job.read(data_dir, "invoice_feed"))
    items_table = job.keyed_table("basket_items", items_df, ["invoice", "description"])
    baskets_table = job.keyed_table(
        "baskets", transforms.assemble_baskets(items_df), ["invoice"]
    )

    def upsert_baskets(changes_df: DataFrame) -> None:
        baskets_table.upsert(
            transforms.assemble_baskets(
                items_table.read(matching=items_table.upsert(changes_df))
            )
        )

    job.on_change("baskets", items_df, upsert_baskets)
    job.run()
    return baskets_table.read()


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming quantity or price outside the historical outlier limits.

    The first run saves the limits, and later runs reuse them.
    """
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    if not job.output.versions("alert_limits").current():
        computed_limits = compute_outlier_limits(
            filter_paid_lines(read_table(spark, data_dir, "invoice_lines")),
            CAPPED_LINE_COLUMNS,
        )
        job.output.report(
            "alert_limits",
            {name: asdict(limits) for name, limits in computed_limits.items()},
        )
    limits = {
        name: Limits(**saved_limits)
        for name, saved_limits in job.output.read_report("alert_limits").items()
    }
    alerts_df = transforms.detect_outliers(job.read(data_dir, "invoice_feed"), limits)
    job.append("outlier_alerts", alerts_df)
    job.run()
    return job.appended("outlier_alerts", alerts_df)


def stream_cltv_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rescore a customer's expected purchases and six-month CLTV whenever a newer record for them arrives."""
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    scores_df = transforms.score_latest_updates(
        job.read(data_dir, "snapshot_updates"), load_models(spark, models_dir)
    )
    table = job.upsert("customer_scores", scores_df, ["master_id"])
    job.run()
    return table.read()


def stream_reactivated_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect customers in lapsed segments who buy again, and aggregate their purchases since reactivation.

    The first run saves the customers who had lapsed by the end of the historical data; later runs reuse that set.
    """
    job = StreamJob(spark, output_dir, files_per_batch, interval)
    if not job.output.versions("lapsed_customers").current():
        segmented_df = segment_customers(read_table(spark, data_dir, "invoice_lines"))
        initial_lapsed_df = filter_values(segmented_df, "segment", LAPSED_SEGMENTS)
        job.output.table(
            "lapsed_customers",
            initial_lapsed_df.select("customer_id", "segment", "last_purchase"),
        )
    lapsed_df = job.output.read_table("lapsed_customers")
    purchases_df = transforms.aggregate_purchases(job.read(data_dir, "invoice_feed"))
    template_df = purchases_df.withColumn("segment", F.lit(""))
    purchases_table = job.keyed_table(
        "purchases_after_lapse", template_df, ["customer_id", "invoice", "invoice_date"]
    )
    reactivated_table = job.keyed_table(
        "reactivated_customers",
        transforms.summarize_reactivations(template_df),
        ["customer_id"],
    )

    def upsert_reactivations(changes_df: DataFrame) -> None:
        batch_df = materialize(changes_df)
        after_lapse_df = transforms.filter_purchases_after_lapse(
            batch_df, filter_by_customer_ids(lapsed_df, batch_df)
        )
        reactivated_table.upsert(
            transforms.summarize_reactivations(
                purchases_table.read(matching=purchases_table.upsert(after_lapse_df))
            )
        )

    job.on_change("reactivated_customers", purchases_df, upsert_reactivations)
    job.run()
    return reactivated_table.read()
