"""Save and load fitted lifetime models so that downstream jobs can score without refitting."""

from pyspark.sql import SparkSession

from patronlens.execution import run_concurrently
from patronlens.models.base import LikelihoodModel
from patronlens.models.purchases import PurchaseModel
from patronlens.models.spend import SpendModel
from patronlens.models.valuation import LifetimeModels
from patronlens.sources.exports import JobOutput

_MODEL_FOLDERS = {PurchaseModel: "purchase_model", SpendModel: "spend_model"}


def save_model(output: JobOutput, model: LikelihoodModel | None) -> None:
    """Publish a model in Spark ML format along with its fit report. Does nothing if ``model`` is None."""
    if model:
        name = _MODEL_FOLDERS[type(model)]
        with output.versions(name).publish() as version_dir:
            model.write().session(output.spark).save(version_dir)
        output.report(f"{name}_report", model.report())


def save_models(output: JobOutput, models: LifetimeModels) -> None:
    run_concurrently(
        output.spark,
        lambda: save_model(output, models.purchases),
        lambda: save_model(output, models.spend),
    )


def load_purchase_model(spark: SparkSession, models_dir: str | None) -> PurchaseModel:
    """Load the latest purchase model from a job's output directory, or the published model if none is given."""
    return (
        _load_model(spark, models_dir, PurchaseModel)
        if models_dir
        else LifetimeModels.published().purchases
    )


def load_spend_model(spark: SparkSession, models_dir: str | None) -> SpendModel:
    """Load the latest spend model from a job's output directory, or the published model if none is given."""
    return (
        _load_model(spark, models_dir, SpendModel)
        if models_dir
        else LifetimeModels.published().spend
    )


def load_models(spark: SparkSession, models_dir: str | None) -> LifetimeModels:
    return LifetimeModels(
        load_purchase_model(spark, models_dir), load_spend_model(spark, models_dir)
    )


def _load_model(
    spark: SparkSession, models_dir: str, model_cls: type[LikelihoodModel]
) -> LikelihoodModel:
    return (
        model_cls.read()
        .session(spark)
        .load(JobOutput(spark, models_dir).current(_MODEL_FOLDERS[model_cls]))
    )
