"""Jobs that fit the purchase and spend models and predict customer lifetime value (CLTV).

Each job saves its fitted models and their fit reports for use by the ``scoring`` jobs. Prediction jobs
also export ``frequency_check``, the observed and expected customer counts by purchase frequency.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering.scaling import minmax_scale
from patronlens.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    materialize_with_metrics,
    union_all,
)
from patronlens.models.base import LikelihoodModel
from patronlens.models.purchases import PurchaseEstimator
from patronlens.models.spend import SpendEstimator
from patronlens.models.valuation import LifetimeModels
from patronlens.operators import lifetime
from patronlens.operators.cleaning import filter_paid_lines
from patronlens.operators.joins import attach_scores
from patronlens.operators.ranking import top_k
from patronlens.operators.summaries import summarize_tiers
from patronlens.operators.value import compute_customer_totals
from patronlens.plans.stored_models import save_model, save_models
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import read_lines, read_table, filter_by_period

INVOICE_HORIZONS = (1, 4, 12)
SNAPSHOT_HORIZONS = (12, 24)


def lifetime_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Aggregate invoice lines into recency, tenure, frequency and mean spend per repeat customer."""
    return lifetime.summarize_lifetimes(read_lines(spark, data_dir, start, end), as_of)


def snapshot_lifetime_summary(
    spark: SparkSession, data_dir: str, *, as_of: str | None = None
) -> DataFrame:
    """Compute recency, tenure, frequency and mean spend per repeat customer from the capped snapshot."""
    return lifetime.summarize_snapshot(
        lifetime.cap_snapshot(read_table(spark, data_dir, "customer_snapshot")), as_of
    )


def _build_fit_summary(
    spark: SparkSession, model: LikelihoodModel | None, *parameters: str
) -> DataFrame:
    columns = ["customers", *parameters, "objective"]
    schema = ", ".join(
        ["customers bigint", *[f"{name} double" for name in columns[1:]]]
    )
    return create_local_df(
        spark, [[model.getOrDefault(name) for name in columns]] if model else [], schema
    )


def purchase_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalizer: float = 0.001,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Fit the BG/NBD purchase model to all repeat customers and save it."""
    summary = lifetime.summarize_purchases(read_lines(spark, data_dir, start, end))
    model = PurchaseEstimator(penalizer).fit_if_any(summary)
    save_model(JobOutput(spark, output_dir), model)
    return _build_fit_summary(spark, model, "r", "alpha", "a", "b")


def spend_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalizer: float = 0.01,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Fit the Gamma-Gamma spend model to all repeat customers with positive spend and save it."""
    summary = lifetime_summary(spark, data_dir, start=start, end=end)
    model = SpendEstimator(penalizer).fit_if_any(summary.filter("monetary_avg > 0"))
    save_model(JobOutput(spark, output_dir), model)
    return _build_fit_summary(spark, model, "p", "q", "v")


def country_purchase_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_customers: int = 30,
) -> DataFrame:
    """Fit one purchase model per country, grouping customers by the country of their latest purchase.

    The saved model table records each fit's convergence status and the type of minimum found. Countries with
    fewer than ``min_customers`` repeat customers are reported as skipped.
    """
    output = JobOutput(spark, output_dir)
    lines = read_lines(spark, data_dir)
    summary, latest_countries = run_concurrently(
        spark,
        lambda: lifetime.summarize_purchases(lines),
        lambda: materialize(lifetime.get_latest_country(lines)),
    )
    customers = summary.join(latest_countries, "customer_id")
    country_counts = customers.groupBy("country").agg(F.count("*").alias("customers"))
    country_models, _ = run_concurrently(
        spark,
        lambda: output.table(
            "country_models",
            PurchaseEstimator().fit_groups(customers, "country", min_customers),
        ),
        lambda: output.csv(
            "skipped_countries",
            country_counts.filter(F.col("customers") < min_customers),
        ),
    )
    return country_models.drop("converged", "zero_recency_customers", "minimum")


def _fit_and_predict(
    output: JobOutput,
    summary: DataFrame,
    months: int,
    horizons: tuple[int, ...],
    discount: float,
) -> DataFrame:
    models = LifetimeModels.fit(summary)
    predictions, *_ = run_concurrently(
        output.spark,
        lambda: models.predict(summary, months, horizons, discount),
        lambda: save_models(output, models),
        lambda: models.purchases
        and output.csv("frequency_check", models.purchases.frequency_fit(summary)),
    )
    return predictions


def cltv_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 3,
    as_of: str | None = None,
    discount: float = 0.01,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Predict each repeat customer's purchases and CLTV over ``months``, assign tiers and export the result."""
    output = JobOutput(spark, output_dir)
    summary = lifetime_summary(spark, data_dir, as_of=as_of, start=start, end=end)
    predictions = _fit_and_predict(output, summary, months, INVOICE_HORIZONS, discount)
    output.csv("cltv_prediction", predictions)
    return predictions


def predicted_cltv_tier_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 3,
    as_of: str | None = None,
    discount: float = 0.01,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Summarize invoice customers' metrics and predictions by predicted CLTV tier."""
    options = {
        "months": months,
        "as_of": as_of,
        "discount": discount,
        "start": start,
        "end": end,
    }
    return summarize_tiers(cltv_prediction(spark, data_dir, output_dir, **options))


def _predict_snapshot(
    output: JobOutput,
    capped_df: DataFrame,
    months: int,
    as_of: str | None,
    discount: float,
) -> DataFrame:
    summary, excluded_df = lifetime.summarize_snapshot_with_exclusions(capped_df, as_of)
    predictions, _ = run_concurrently(
        output.spark,
        lambda: _fit_and_predict(output, summary, months, SNAPSHOT_HORIZONS, discount),
        lambda: output.csv("unfit_customers", excluded_df),
    )
    return predictions


def snapshot_cltv_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 6,
    as_of: str | None = None,
    discount: float = 0.01,
) -> DataFrame:
    """Predict snapshot customers' CLTV over ``months``, assign tiers and report excluded customers."""
    capped_df = lifetime.cap_snapshot(read_table(spark, data_dir, "customer_snapshot"))
    predictions = _predict_snapshot(
        JobOutput(spark, output_dir), capped_df, months, as_of, discount
    )
    scaled_df = minmax_scale(predictions, ["cltv"])
    return scaled_df.selectExpr(
        "* EXCEPT (cltv_scaled, segment)", "cltv_scaled AS scaled_cltv", "segment"
    )


def snapshot_cltv_tier_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 6,
    as_of: str | None = None,
    discount: float = 0.01,
) -> DataFrame:
    """Summarize predicted CLTV by tier for management reporting, using tightly clamped snapshot totals.

    Also exports the underlying predictions and the top 20 customers by CLTV.
    """
    output = JobOutput(spark, output_dir)
    clamped_df = lifetime.clamp_snapshot(
        read_table(spark, data_dir, "customer_snapshot")
    )
    predictions = _predict_snapshot(output, clamped_df, months, as_of, discount)
    run_concurrently(
        spark,
        lambda: output.csv("snapshot_predictions", predictions),
        lambda: output.csv(
            "most_valuable_customers", top_k(predictions, "cltv", 20, ["customer_id"])
        ),
    )
    return summarize_tiers(predictions)


def fitted_model_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both models to invoice and snapshot customers separately, and evaluate each fit against observed data.

    Models and fit reports are saved in a subdirectory named after their ``source``.
    """
    base_dir = JobOutput(spark, output_dir).folder

    def fit_and_evaluate(
        source: str, summary_fn: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        summary = summary_fn(spark, data_dir)
        models = LifetimeModels.fit(summary)
        save_models(JobOutput(spark, f"{base_dir}/{source}"), models)
        return models.check(summary).select(F.lit(source).alias("source"), "*")

    sources = {"invoices": lifetime_summary, "snapshot": snapshot_lifetime_summary}
    return union_all(
        run_concurrently(
            spark, *[partial(fit_and_evaluate, *source) for source in sources.items()]
        )
    )


def purchase_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weeks: int = 12,
) -> DataFrame:
    """Backtest the purchase model by holding out the last ``weeks`` and comparing predicted with actual purchases.

    Features and model parameters are computed only from lines before the cutoff date.
    """
    output = JobOutput(spark, output_dir)
    lines = read_lines(spark, data_dir)
    max_date = (
        filter_paid_lines(lines).selectExpr("date(max(invoice_date))").collect()[0][0]
    )
    cutoff = max_date and max_date - timedelta(days=7 * weeks - 1)
    summary = lifetime.summarize_purchases(
        filter_by_period(lines, end=cutoff), as_of=cutoff
    )
    holdout_df = compute_customer_totals(filter_by_period(lines, start=cutoff)).select(
        "customer_id", "total_transaction"
    )
    model, actuals = run_concurrently(
        spark,
        lambda: PurchaseEstimator().fit_if_any(summary),
        lambda: materialize(holdout_df),
    )
    comparison_df, metrics = materialize_with_metrics(
        attach_scores(summary, actuals).select(
            "customer_id",
            "frequency",
            "recency_weeks",
            "tenure_weeks",
            LifetimeModels(model)
            .expected_purchases(weeks)
            .alias("predicted_purchases"),
            F.expr("coalesce(total_transaction, 0) AS actual_purchases"),
        ),
        mean_absolute_error="avg(abs(predicted_purchases - actual_purchases))",
        predicted_total="sum(predicted_purchases)",
        actual_total="sum(actual_purchases)",
    )
    output.report(
        "backtest",
        {"cut": cutoff and str(cutoff), "model": model and model.report(), **metrics},
    )
    return comparison_df
