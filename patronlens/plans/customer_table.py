"""Restartable job that publishes segments and historical and predicted lifetime value as one customer table."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from patronlens.execution import run_concurrently
from patronlens.models.valuation import LifetimeModels
from patronlens.operators.accounts import (
    segment_accounts,
    compute_account_values,
    aggregate_customer_accounts,
)
from patronlens.operators.joins import attach_scores
from patronlens.operators.lifetime import summarize_lifetimes
from patronlens.operators.rfm import METRICS, RFM_COLUMNS
from patronlens.operators.value import select_value_columns
from patronlens.plans.forecasting import INVOICE_HORIZONS
from patronlens.plans.stored_models import save_models
from patronlens.sources.exports import JobOutput
from patronlens.sources.files import Files
from patronlens.sources.tables import locate_table, read_lines

log = logging.getLogger(__name__)


def _load_or_build(
    output: JobOutput,
    name: str,
    lineage: dict[str, Any],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Return table ``name``, building it unless its current version has the same input and parameters."""
    versioned_dir = output.versions(name)
    lineage_json = json.dumps(lineage, sort_keys=True, default=str)
    version_path = versioned_dir.current()
    if (
        version_path
        and versioned_dir.files.read(f"{version_path}/_made_from.json") == lineage_json
    ):
        log.info("Reusing %s", version_path)
    else:
        with versioned_dir.publish() as version_path:
            build().write.parquet(version_path)
            versioned_dir.files.create(f"{version_path}/_made_from.json", lineage_json)
    return output.spark.read.parquet(version_path)


def customer_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str | None = None,
    profit: float = 0.10,
    months: int = 3,
    discount: float = 0.01,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Publish one row per customer with their segment, historical value and predicted value.

    Each of the three results is a separate table with its own cleaning rules, and its columns are null for
    customers missing from it. On restart, completed results with the same input and parameters are
    reused. The customer table is published atomically.
    """
    output = JobOutput(spark, output_dir)
    lines_df = read_lines(spark, data_dir, start, end)
    input_path = locate_table(spark, data_dir, "invoice_lines")
    input_lineage = {
        "input": input_path,
        "stamp": Files(spark).stamp(input_path),
        "period": [start, end],
    }

    def make_step(
        name: str, build: Callable[[], DataFrame], **parameters: Any
    ) -> Callable[[], DataFrame]:
        return lambda: _load_or_build(output, name, input_lineage | parameters, build)

    def fit_and_predict() -> DataFrame:
        summary_df = summarize_lifetimes(lines_df, as_of)
        models = LifetimeModels.fit(summary_df)
        save_models(output, models)
        return models.predict(summary_df, months, INVOICE_HORIZONS, discount)

    def build_historical_tables() -> list[DataFrame]:
        accounts_df = make_step(
            "accounts", lambda: aggregate_customer_accounts(lines_df)
        )()
        return run_concurrently(
            spark,
            make_step(
                "segments",
                lambda: segment_accounts(accounts_df, as_of).select(*RFM_COLUMNS),
                as_of=as_of,
            ),
            make_step(
                "historical_value",
                lambda: compute_account_values(accounts_df, profit),
                profit=profit,
            ),
        )

    customer_ids_df, (segments_df, historical_df), predicted_df = run_concurrently(
        spark,
        make_step(
            "customer_ids", lambda: lines_df.select("customer_id").dropna().distinct()
        ),
        build_historical_tables,
        make_step(
            "predicted_value",
            fit_and_predict,
            as_of=as_of,
            months=months,
            discount=discount,
        ),
    )

    def join_results() -> DataFrame:
        return (
            customer_ids_df.transform(
                attach_scores,
                segments_df.selectExpr(
                    "customer_id", *METRICS, "segment AS rfm_segment"
                ),
            )
            .transform(attach_scores, select_value_columns(historical_df, "historical"))
            .transform(attach_scores, select_value_columns(predicted_df, "predicted"))
        )

    return make_step(
        "customer_table",
        join_results,
        as_of=as_of,
        profit=profit,
        months=months,
        discount=discount,
    )()
