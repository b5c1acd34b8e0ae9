"""Jobs that ingest, cast, store and upsert the input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, materialize, materialize_with_metrics
from patronlens.functions.dates import month_start
from patronlens.operators.cleaning import add_total_price, nan_to_null
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import get_latest_per_key
from patronlens.operators.rfm import assign_segments, compute_rfm_metrics
from patronlens.operators.snapshot import (
    bad_dates,
    count_invalid_dates,
    prepare_snapshot,
)
from patronlens.operators.snapshot_merge import SnapshotStore
from patronlens.sources import csv_records
from patronlens.sources.exports import JobOutput
from patronlens.sources.schemas import CUSTOMER_SNAPSHOT, INVOICE_LINES, to_ddl
from patronlens.sources.stores import MonthlyTable
from patronlens.sources.tables import read_csv, read_table, filter_by_period

# Invoice column names as they appear in the wholesaler's workbooks.
WORKBOOK_HEADER = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)


def invoice_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load exported invoice CSV files into a typed table and quarantine malformed records.

    Each run that finds new files publishes one version of ``invoice_loads`` containing ``lines``,
    ``quarantine`` and a ``files`` manifest, so no file is loaded twice. Returns all lines loaded so far.
    """
    load_versions = JobOutput(spark, output_dir).versions("invoice_loads")
    column_types = {"file_name": "string", **INVOICE_LINES}

    def read_all_versions(dataset: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            *[f"{version}/{dataset}" for version in load_versions.newest_first()]
        )

    raw_df = csv_records.read_export_lines(spark, data_dir, "invoice_files")
    if load_versions.current():
        raw_df = lookup_join(
            raw_df,
            read_all_versions("files", "file_name string"),
            ["file_name"],
            "left_anti",
        )
    parsed_df, metrics = materialize_with_metrics(
        csv_records.parse_records(raw_df, csv_records.INVOICE_RECORD), lines="count(*)"
    )
    if metrics["lines"] or not load_versions.current():
        with load_versions.publish() as version:
            run_concurrently(
                spark,
                lambda: parsed_df.filter("status = 'accepted'")
                .select(*column_types)
                .write.parquet(f"{version}/lines"),
                lambda: csv_records.get_rejected_records(parsed_df).write.parquet(
                    f"{version}/quarantine"
                ),
                lambda: csv_records.count_lines_by_file(parsed_df).write.parquet(
                    f"{version}/files"
                ),
            )
    return read_all_versions("lines", to_ddl(column_types))


def snapshot_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported customer CSV files into a typed table and quarantine malformed records.

    Customers are deduplicated by keeping the last valid record, ordered by file name and line number.
    """
    output = JobOutput(spark, output_dir)
    raw_df = csv_records.read_export_lines(spark, data_dir, "snapshot_files")
    parsed_df = materialize(
        csv_records.parse_records(raw_df, csv_records.CUSTOMER_RECORD)
    )
    accepted_df = parsed_df.filter("status = 'accepted'").select(
        "file_name", "line_no", *CUSTOMER_SNAPSHOT
    )
    customers = get_latest_per_key(
        accepted_df, ["master_id"], ["file_name", "line_no"]
    ).select(*CUSTOMER_SNAPSHOT)
    stored_df, _ = run_concurrently(
        spark,
        lambda: output.table("customers", customers),
        lambda: output.table(
            "customer_quarantine", csv_records.get_rejected_records(parsed_df)
        ),
    )
    return stored_df


def invoice_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export invoice lines as workbook-style CSV, read them back and add RFM segments computed from the reloaded data.

    Customer IDs are written with a ``.0`` suffix and embedded newlines are preserved. NaN and empty strings become null.
    """
    lines = nan_to_null(read_table(spark, data_dir, "invoice_lines"))
    string_df = lines.select(
        *[
            F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in INVOICE_LINES
        ]
    )
    export_df = string_df.withColumn(
        "customer_id", F.concat("customer_id", F.lit(".0"))
    ).toDF(*WORKBOOK_HEADER)
    export_dir = JobOutput(spark, output_dir).csv("invoice_export", export_df)
    reloaded_df = materialize(
        read_csv(spark, export_dir, INVOICE_LINES, multiline=True)
    )
    segments = assign_segments(compute_rfm_metrics(reloaded_df)).select(
        "customer_id", "segment"
    )
    return lookup_join(reloaded_df, segments, ["customer_id"], "left").select(
        *INVOICE_LINES, "segment"
    )


def invoice_year_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = "2010-12-01",
    end: str = "2011-12-10",
) -> DataFrame:
    """Write invoice lines partitioned by month, and return those in ``[start, end)`` with line totals.

    Only partitions present in the input are overwritten, and only those overlapping the period are read back.
    """
    path = JobOutput(spark, output_dir).path("invoice_lines_by_month")
    table = MonthlyTable(
        spark, path, {**INVOICE_LINES, "invoice_month": "date"}, "invoice_month"
    )
    table.write(
        read_table(spark, data_dir, "invoice_lines").withColumn(
            "invoice_month", month_start("invoice_date")
        )
    )
    months = [
        month
        for month in table.months()
        if month and _month_overlaps_period(month, start, end)
    ]
    return add_total_price(
        filter_by_period(table.read(months), start, end).select(*INVOICE_LINES)
    )


def _month_overlaps_period(month: date, start: str, end: str) -> bool:
    start_ts = datetime.fromisoformat(str(start))
    end_ts = datetime.fromisoformat(str(end))
    return (
        start_ts.date().replace(day=1) <= month
        and datetime(month.year, month.month, 1) < end_ts
    )


def snapshot_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the snapshot's date columns, add combined online and in-store totals, and report invalid dates."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    JobOutput(spark, output_dir).csv("bad_dates", bad_dates(snapshot))
    prepared_df = prepare_snapshot(count_invalid_dates(snapshot))
    return prepared_df.select(
        *CUSTOMER_SNAPSHOT, "order_num_total", "customer_value_total", "bad_dates"
    )


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert re-exported customer rows into the stored snapshot, creating it on the first run."""
    store = SnapshotStore(spark, JobOutput(spark, output_dir).path("current_snapshot"))
    if not store.exists():
        store.build(read_table(spark, data_dir, "customer_snapshot"))
    store.merge(read_table(spark, data_dir, "snapshot_updates"))
    return store.read()
