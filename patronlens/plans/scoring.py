"""Jobs that score customers with saved models and evaluate those models against observed data.

``models_dir`` is the output directory of a model fitting job. If it is omitted, the published parameter
estimates are used, except in the two ``snapshot_`` jobs, which fit their own models.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.execution import union_all
from patronlens.models.purchases import PurchaseEstimator
from patronlens.models.valuation import LifetimeModels
from patronlens.operators.lifetime import summarize_purchases
from patronlens.operators.profiling import compute_linear_fit
from patronlens.operators.ranking import top_k
from patronlens.plans.forecasting import lifetime_summary, snapshot_lifetime_summary
from patronlens.plans.stored_models import (
    load_models,
    load_purchase_model,
    load_spend_model,
)
from patronlens.sources.tables import read_table


def _load_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_purchases(read_table(spark, data_dir, "invoice_lines"))


def expected_purchases(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Predict each repeat customer's probability of being active and expected purchases over 1 to 24 weeks."""
    scored_df = load_purchase_model(spark, models_dir).transform(
        _load_purchase_summary(spark, data_dir)
    )
    return scored_df.drop("recency_weeks", "tenure_weeks", "frequency")


def company_purchase_forecast(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Forecast total purchases across all repeat customers over 1, 4, 12 and 24 weeks."""
    return load_purchase_model(spark, models_dir).total_purchases(
        _load_purchase_summary(spark, data_dir)
    )


def discounted_cltv(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Predict each repeat customer's expected order value and discounted CLTV over three and six months."""
    models = load_models(spark, models_dir)
    return lifetime_summary(spark, data_dir).select(
        "customer_id",
        models.expected_order_value().alias("expected_order_value"),
        models.discounted_value(3).alias("cltv_3m"),
        models.discounted_value(6).alias("cltv_6m"),
    )


def _build_top_k_lists(
    summary: DataFrame, ranking_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    return union_all(
        top_k(
            summary.select("customer_id", score.alias("score")),
            "score",
            k,
            ["customer_id"],
        ).select(F.lit(measure).alias("measure"), "*")
        for measure, (score, k) in ranking_specs.items()
    )


def top_predicted_customers(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Return the top invoice customers by expected purchases, expected order value and CLTV."""
    models = load_models(spark, models_dir)
    ranking_specs = {
        "expected_purchases_1w": (models.expected_purchases(1), 10),
        "expected_purchases_4w": (models.expected_purchases(4), 10),
        "expected_order_value": (models.expected_order_value(), 5),
        "cltv_3m": (models.discounted_value(3), 50),
    }
    return _build_top_k_lists(lifetime_summary(spark, data_dir), ranking_specs)


def snapshot_top_predicted_customers(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Return the top snapshot customers by expected purchases over 12 and 24 weeks, and by CLTV."""
    summary = snapshot_lifetime_summary(spark, data_dir)
    models = (
        load_models(spark, models_dir) if models_dir else LifetimeModels.fit(summary)
    )
    ranking_specs = {
        "expected_purchases_12w": (models.expected_purchases(12), 10),
        "expected_purchases_24w": (models.expected_purchases(24), 10),
        "cltv_6m": (models.discounted_value(6), 20),
    }
    return _build_top_k_lists(summary, ranking_specs)


def purchase_frequency_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    max_frequency: int = 7
) -> DataFrame:
    """Evaluate the purchase model by comparing expected and observed customer counts by purchase frequency."""
    return load_purchase_model(spark, models_dir).frequency_fit(
        _load_purchase_summary(spark, data_dir), max_frequency
    )


def snapshot_frequency_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    max_frequency: int = 7
) -> DataFrame:
    """Evaluate the purchase model by comparing expected and observed snapshot customer counts by purchase frequency."""
    summary = snapshot_lifetime_summary(spark, data_dir)
    fitted_model = None if models_dir else PurchaseEstimator().fit_if_any(summary)
    return (fitted_model or load_purchase_model(spark, models_dir)).frequency_fit(
        summary, max_frequency
    )


def order_value_relationship(
    spark: SparkSession, data_dir: str, *, models_dir: str | None = None
) -> DataFrame:
    """Evaluate the spend model by regressing expected on observed order value for snapshot customers."""
    scored_df = load_spend_model(spark, models_dir).transform(
        snapshot_lifetime_summary(spark, data_dir)
    )
    return compute_linear_fit(
        scored_df, "monetary_avg", "expected_order_value"
    ).withColumnRenamed("row_count", "customers")
