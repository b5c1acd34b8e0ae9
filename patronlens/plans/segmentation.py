"""RFM (recency, frequency, monetary) segmentation jobs and segment reports."""

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import run_concurrently, materialize
from patronlens.operators import rfm, rfm_history, summaries
from patronlens.operators.cleaning import filter_values
from patronlens.operators.joins import attach_scores
from patronlens.operators.profiling import compute_histogram
from patronlens.operators.rfm import METRICS, RFM_COLUMNS, SCORES
from patronlens.operators.rfm_state import RfmState
from patronlens.operators.sketches import add_approximate_rfm_scores
from patronlens.sources.exports import JobOutput
from patronlens.sources.stores import MonthlyTable
from patronlens.sources.tables import read_lines, read_table

# Segments exported as ID lists, mapped to the CSV header of each list.
ID_LIST_HEADERS = {
    "new_customers": "new_customer_id",
    "cant_loose_them": "cant_loose_them_id",
    "need_attention": "need_attention_id",
}

_MONTHS_PER_STEP = 36

_HISTORY_SCHEMA = {
    "run_month": "date",
    "customer_id": "bigint",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
    "segment": "string",
}


def rfm_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Score and segment every invoice customer, and export the table as CSV.

    Recency is measured relative to ``as_of``, which defaults to midnight two days after the latest booked line.
    """
    segments_df = rfm.segment_customers(
        read_lines(spark, data_dir, start, end), as_of
    ).select(*RFM_COLUMNS)
    JobOutput(spark, output_dir).csv("rfm_segments", segments_df)
    return segments_df


def rfm_segment_id_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Export customer ID lists for the ``new_customers``, ``cant_loose_them`` and ``need_attention`` segments.

    Lines without a positive price are excluded so that free samples and replacements do not count as activity.
    """
    output = JobOutput(spark, output_dir)
    segments_df = rfm.segment_customers(
        read_lines(spark, data_dir, start, end), as_of, positive_price=True
    )
    export_tasks = [
        partial(
            output.ids,
            segment,
            rfm.select_segment_members(segments_df, [segment]),
            header,
        )
        for segment, header in ID_LIST_HEADERS.items()
    ]
    run_concurrently(spark, *export_tasks)
    return rfm.select_segment_members(segments_df, list(ID_LIST_HEADERS))


def snapshot_rfm_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Score and segment snapshot customers, and export those excluded for an invalid date or a missing total."""
    snapshot_df = read_table(spark, data_dir, "customer_snapshot")
    segments_df, _ = run_concurrently(
        spark,
        lambda: rfm.segment_snapshot(snapshot_df, as_of),
        lambda: JobOutput(spark, output_dir).csv(
            "unsegmented_customers", rfm.unsegmented_customers(snapshot_df)
        ),
    )
    return segments_df.select(*RFM_COLUMNS)


def country_rfm_segmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Segment customers within each country, so that a small market is not scored against a large one."""
    segments_df = rfm.segment_customers(
        read_lines(spark, data_dir, start, end), as_of, by=["country"]
    )
    return segments_df.select(
        "country", "customer_id", *METRICS, "rfm_score", "segment"
    )


def trading_year_segmentation(
    spark: SparkSession, data_dir: str, *, first_month: int = 12
) -> DataFrame:
    """Segment customers per trading year, using only that year's purchases."""
    segments_df = rfm_history.segment_trading_years(
        read_lines(spark, data_dir), first_month
    )
    return segments_df.select(
        "year_start", "customer_id", *METRICS, "rfm_score", "segment"
    )


def rf_code_customers(
    spark: SparkSession, data_dir: str, *, codes: str = "55,11"
) -> DataFrame:
    """List invoice customers matching the comma-separated RF ``codes``, by default the highest and lowest."""
    segments_df = rfm.segment_customers(read_lines(spark, data_dir))
    return filter_values(segments_df, "rf_score", codes.split(",")).select(*RFM_COLUMNS)


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Segment invoice customers using exact metrics and approximate quintiles to avoid a global sort."""
    scores_df = add_approximate_rfm_scores(
        rfm.compute_rfm_metrics(read_lines(spark, data_dir), as_of)
    )
    return rfm.rfm_segments(scores_df).select(
        "customer_id", *METRICS, *SCORES, "segment"
    )


def incremental_rfm_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the invoice feed into stored customer metrics and publish the refreshed segments.

    Only the first run reads the invoice history. ``previous_segment`` is the segment from that initial load.
    """
    output = JobOutput(spark, output_dir)
    state = RfmState(spark, output.path("rfm_state"))
    if not state.exists():
        state.build(read_lines(spark, data_dir))

    def compute_segments(initial: bool) -> DataFrame:
        return rfm.assign_segments(
            rfm.compute_rfm_from_activity(state.activity(initial)).select(
                "customer_id", *METRICS
            )
        )

    def refresh_segments() -> DataFrame:
        state.merge(read_table(spark, data_dir, "invoice_feed"))
        return compute_segments(initial=False)

    def get_or_create_initial_segments() -> DataFrame:
        if output.versions("first_segments").current():
            return output.read_table("first_segments")
        return output.table(
            "first_segments",
            compute_segments(True).selectExpr(
                "customer_id", "segment AS previous_segment"
            ),
        )

    current_df, previous_df = run_concurrently(
        spark, refresh_segments, get_or_create_initial_segments
    )
    return output.table("refreshed_segments", attach_scores(current_df, previous_df))


def _update_history(
    spark: SparkSession,
    data_dir: str,
    output: JobOutput,
    redo_month: str | None,
    months_per_step: int,
) -> tuple[DataFrame, list[date]]:
    table = MonthlyTable(
        spark, output.path("segment_history"), _HISTORY_SCHEMA, "run_month"
    )
    activity_df = rfm_history.compute_monthly_activity(read_lines(spark, data_dir))
    runs = rfm_history.list_monthly_runs(activity_df)
    stored_fingerprints = table.stamps()
    pending_runs = [
        run
        for run in runs
        if stored_fingerprints.get(run.month) != run.stamp
        or f"{run.month:%Y-%m}" == redo_month
    ]
    for batch in batched(pending_runs, months_per_step):
        table.write(
            rfm_history.segment_runs(activity_df, batch),
            {run.month: run.stamp for run in batch},
        )
    months = [run.month for run in runs]
    return table.read(months), months


def monthly_segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    redo_month: str | None = None,
    months_per_step: int = _MONTHS_PER_STEP,
) -> DataFrame:
    """Segment customers as of each month end and store the results in a table partitioned by month.

    A stored month is recomputed only if the invoice lines up to its end have changed, or if it is ``redo_month``
    (``yyyy-MM``). Each batch of up to ``months_per_step`` months is computed in one pass and published together,
    so an interrupted run resumes with the pending months.
    """
    return _update_history(
        spark, data_dir, JobOutput(spark, output_dir), redo_month, months_per_step
    )[0]


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months_per_step: int = _MONTHS_PER_STEP,
) -> DataFrame:
    """Export month-over-month counts of customer transitions between segments."""
    output = JobOutput(spark, output_dir)
    transitions_df = materialize(
        rfm_history.count_segment_transitions(
            *_update_history(spark, data_dir, output, None, months_per_step)
        )
    )
    output.csv("segment_migration", transitions_df)
    return transitions_df


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size and mean metrics for both invoice and snapshot customers."""
    invoice_profile_df, snapshot_profile_df = run_concurrently(
        spark,
        lambda: summaries.profile_groups(
            rfm.segment_customers(read_lines(spark, data_dir))
        ),
        lambda: summaries.profile_groups(
            rfm.segment_snapshot(read_table(spark, data_dir, "customer_snapshot"))
        ),
    )
    return invoice_profile_df.selectExpr("'invoices' AS source", "*").union(
        snapshot_profile_df.selectExpr("'snapshot' AS source", "*")
    )


def segment_top_products(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """List each segment's top ``k`` products by distinct buyers, with their reach and lift."""
    lines_df = read_lines(spark, data_dir)
    return summaries.get_top_products_by_segment(
        lines_df, rfm.segment_customers(lines_df), k
    )


def rf_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshot customers in each cell of the recency by frequency grid."""
    return summaries.build_score_grid(
        rfm.segment_snapshot(read_table(spark, data_dir, "customer_snapshot"))
    )


def rfm_histograms(spark: SparkSession, data_dir: str, *, bins: int = 20) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value for snapshot customers."""
    return _compute_metric_histograms(
        rfm.compute_snapshot_rfm_metrics(
            read_table(spark, data_dir, "customer_snapshot")
        ),
        bins,
    )


def invoice_rfm_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute histograms of recency, frequency and monetary value for invoice customers."""
    return _compute_metric_histograms(
        rfm.compute_rfm_metrics(read_lines(spark, data_dir)), bins
    )


def _compute_metric_histograms(metrics_df: DataFrame, bins: int) -> DataFrame:
    return compute_histogram(metrics_df, METRICS, bins).withColumnsRenamed(
        {"column_name": "metric", "row_count": "customers"}
    )
