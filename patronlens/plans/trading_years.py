"""Job that runs all invoice line analyses for each trading year or for a custom period."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering.kmeans import DEFAULT_SEED, kmeans_segments
from patronlens.clustering.linkage import Hierarchy
from patronlens.clustering.scaling import minmax_scale
from patronlens.execution import run_concurrently, union_all
from patronlens.models.valuation import LifetimeModels
from patronlens.operators.baskets import association_rules, baskets
from patronlens.operators.itemsets import mine_itemsets
from patronlens.operators.joins import attach_scores
from patronlens.operators.lifetime import summarize_lifetimes
from patronlens.operators.rfm import METRICS, compute_rfm_metrics
from patronlens.operators.value import historical_value, select_value_columns
from patronlens.plans.clusters import FEATURES
from patronlens.plans.forecasting import INVOICE_HORIZONS
from patronlens.plans.market_baskets import HOME_MARKET
from patronlens.plans.stored_models import save_models
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import read_lines

# The wholesaler's trading years as [start, end) date ranges. They overlap by nine days in December.
TRADING_YEARS = {
    "2009-2010": ("2009-12-01", "2010-12-10"),
    "2010-2011": ("2010-12-01", "2011-12-10"),
}


def trading_year_analytics_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str | None = None,
    end: str | None = None,
    profit: float = 0.10,
    months: int = 3,
    discount: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute historical and predicted CLTV, k-means and hierarchical clusters, and basket rules per trading year.

    Each year is analysed independently, using only its own invoice lines. Pass ``start`` and ``end`` to analyse a
    single period instead, labelled with its first and last calendar year. Each analysis is published as a separate
    table in the year's directory, alongside the year's models and their fit reports.
    """
    if (start is None) != (end is None):
        raise ValueError("Give both the start and the end of a period, or neither.")
    base_dir = JobOutput(spark, output_dir).folder

    def analyse_period(year: str, period: tuple[str, str]) -> DataFrame:
        output = JobOutput(spark, f"{base_dir}/{year}")
        lines = read_lines(spark, data_dir, *period)
        historical_df, predicted_df, (kmeans_df, hierarchical_df), _ = run_concurrently(
            spark,
            lambda: output.table("historical_value", historical_value(lines, profit)),
            lambda: _predict_value(output, lines, months, discount),
            lambda: _cluster_customers(output, lines, seed),
            lambda: output.table("basket_rules", _mine_association_rules(lines)),
        )
        customers_df = lines.select("customer_id").dropna().distinct()
        for scores_df in (
            select_value_columns(historical_df, "historical"),
            select_value_columns(predicted_df, "predicted"),
            kmeans_df,
            hierarchical_df,
        ):
            customers_df = attach_scores(customers_df, scores_df.drop(*METRICS))
        return customers_df.select(F.lit(year).alias("trading_year"), "*")

    periods = {_format_year_label(start, end): (start, end)} if start else TRADING_YEARS
    return union_all(
        run_concurrently(
            spark,
            *[
                partial(analyse_period, year, period)
                for year, period in periods.items()
            ],
        )
    )


def _format_year_label(start: str, end: str) -> str:
    return f"{datetime.fromisoformat(start).year}-{(datetime.fromisoformat(end) - timedelta.resolution).year}"


def _predict_value(
    output: JobOutput, lines: DataFrame, months: int, discount: float
) -> DataFrame:
    summary_df = summarize_lifetimes(lines)
    models = LifetimeModels.fit(summary_df)
    save_models(output, models)
    return output.table(
        "predicted_value",
        models.predict(summary_df, months, INVOICE_HORIZONS, discount),
    )


def _cluster_customers(
    output: JobOutput, lines: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    features_df = minmax_scale(compute_rfm_metrics(lines), METRICS)
    (clustered_df, clustering), hierarchy = run_concurrently(
        output.spark,
        lambda: kmeans_segments(features_df, FEATURES, seed=seed),
        lambda: Hierarchy(features_df, FEATURES),
    )
    output.report(
        "clusterings", {"kmeans": clustering.report(), "hierarchy": hierarchy.report()}
    )
    return (
        output.table(
            "kmeans_clusters", clustered_df.select("customer_id", *METRICS, "cluster")
        ),
        output.table(
            "hierarchical_clusters",
            hierarchy.cut().select("customer_id", *METRICS, "leaf", "hc_cluster"),
        ),
    )


def _mine_association_rules(lines: DataFrame) -> DataFrame:
    return association_rules(mine_itemsets(baskets(lines, country=HOME_MARKET))).drop(
        "baskets"
    )
