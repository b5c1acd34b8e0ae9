"""Base classes shared by the purchase and spend estimators and models."""

import logging
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from patronlens.models.fitting import LikelihoodSpec, fit_models

log = logging.getLogger(__name__)


class NoCustomersError(ValueError):
    """Raised when there are no customers to fit a model to."""


def make_float_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, TypeConverters.toFloat)


class LikelihoodModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model with fitted or user-supplied parameters. Scoring is row-wise with no shuffle, so streaming works too."""

    customers = Param(
        Params._dummy(),
        "customers",
        "customers that the model was fitted to",
        TypeConverters.toInt,
    )
    objective = make_float_param(
        "objective", "penalized mean negative log-likelihood of the fit"
    )
    converged = Param(
        Params._dummy(),
        "converged",
        "whether the fit converged",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def report(self) -> dict[str, Any]:
        """Return the parameters and, for a fitted model, the fit diagnostics."""
        return {
            param.name: self.getOrDefault(param)
            for param in self.params
            if self.isSet(param)
        }


class LikelihoodEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a model to a lifetime summary by penalized maximum likelihood."""

    penalizer = make_float_param(
        "penalizer", "weight of the squared parameters in the objective"
    )

    _likelihood: LikelihoodSpec
    _model: type[LikelihoodModel]

    def __init__(self, penalizer: float):
        super().__init__()
        self._set(penalizer=penalizer)

    def fit_groups(
        self, summary_df: DataFrame, by: str | None, min_customers: int = 1
    ) -> DataFrame:
        """Return one fitted model per value of the string column ``by`` that has at least ``min_customers``."""
        return fit_models(
            summary_df,
            self._likelihood,
            self.getOrDefault("penalizer"),
            by,
            min_customers,
        )

    def _fit(self, dataset: DataFrame) -> LikelihoodModel:
        fits = self.fit_groups(dataset, by=None).collect()
        if not fits:
            raise NoCustomersError(
                f"{type(self).__name__} needs at least one customer."
            )
        if not fits[0].converged:
            log.warning(
                "%s stopped before it converged: %s", type(self).__name__, fits[0]
            )
        return self._model(**fits[0].asDict())

    def fit_if_any(self, summary_df: DataFrame) -> LikelihoodModel | None:
        """Return the fitted model, or ``None`` if the summary is empty."""
        try:
            return self.fit(summary_df)
        except NoCustomersError:
            return None
