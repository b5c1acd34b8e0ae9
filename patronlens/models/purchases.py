"""The BG/NBD model of purchase frequency and customer dropout.

Each customer buys at a constant rate, drawn from a gamma distribution with shape ``r`` and rate ``alpha``,
and after each purchase drops out permanently with a probability drawn from a beta distribution ``(a, b)``.
The input columns are ``frequency``, ``recency_weeks`` and ``tenure_weeks``.

A customer whose purchases all fall on one day has a recency of 0, which makes the likelihood unbounded as
``alpha`` and ``r`` approach zero. That degenerate limit is useless for forecasting, so the fit is the best proper
minimum of the objective. Each fit reports the number of such customers and sets ``minimum`` to ``local`` if
there were any, ``lowest_found`` if there were none, and ``none`` if it did not converge.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import double
from patronlens.functions.vectorized import apply_vectorized
from patronlens.models.base import (
    LikelihoodEstimator,
    LikelihoodModel,
    make_float_param,
)
from patronlens.models.fitting import LikelihoodSpec
from patronlens.models.hypergeometric import expected_purchases_if_alive
from patronlens.models.likelihoods import purchase_sums


def _starts(frequency: float, recency: float, tenure: float) -> list[tuple[float, ...]]:
    """Return initial parameter sets: one neutral, and two at the observed purchase rate (moderate and low dropout)."""
    purchase_interval = (tenure + 0.1) / (frequency + 0.1)
    return [
        (1, tenure + 0.1, 1, 1),
        (2, 2 * purchase_interval, 0.3, 4),
        (3, 3 * purchase_interval, 0.001, 0.3),
    ]


PURCHASE_LIKELIHOOD = LikelihoodSpec(
    parameters=("r", "alpha", "a", "b"),
    measures=("frequency", "recency_weeks", "tenure_weeks"),
    requirements={
        "a whole frequency": "frequency >= 0 AND frequency % 1 = 0",
        "a recency between 0 and tenure": "recency_weeks BETWEEN 0 AND tenure_weeks AND tenure_weeks < double('inf')",
    },
    cell=(
        "rint(10 * log1p(frequency))",
        "rint(4 * log1p(tenure_weeks))",
        "rint(4 * log1p(tenure_weeks - recency_weeks))",
    ),
    sums=purchase_sums,
    starts=_starts,
    # Scale alpha by the maximum tenure in the penalty, so the fit does not depend on the time unit.
    penalty_scales=lambda frequency, recency, tenure: (1, tenure or 1, 1, 1),
    tallies={"zero_recency_customers": "recency_weeks = 0 AND frequency > 0"},
)


class PurchaseModel(LikelihoodModel):
    """BG/NBD model. ``transform`` adds ``probability_alive`` and one ``expected_purchases_<weeks>w`` per horizon."""

    r = make_float_param("r", "shape of the gamma distribution of purchase rates")
    alpha = make_float_param(
        "alpha", "rate of the gamma distribution of purchase rates, in weeks"
    )
    a = make_float_param(
        "a", "first shape of the beta distribution of dropout probabilities"
    )
    b = make_float_param(
        "b", "second shape of the beta distribution of dropout probabilities"
    )
    horizons = Param(
        Params._dummy(), "horizons", "weeks ahead to forecast", TypeConverters.toListInt
    )
    zero_recency_customers = Param(
        Params._dummy(),
        "zero_recency_customers",
        "fitted customers who bought on one day only",
        TypeConverters.toInt,
    )
    minimum = Param(
        Params._dummy(),
        "minimum",
        "what kind of minimum the fit is",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(horizons=[1, 4, 12, 24])

    def _values(self) -> list[float]:
        return [self.getOrDefault(name) for name in PURCHASE_LIKELIHOOD.parameters]

    def probability_alive(self) -> Column:
        """Return the probability that a customer has not dropped out, or 0 if the dropout odds overflow."""
        r, alpha, a, b = map(double, self._values())
        log_time_ratio = (
            f"log1p((tenure_weeks - recency_weeks) / ({alpha} + recency_weeks))"
        )
        log_odds = (
            f"ln({a} / ({b} + (frequency - 1))) + ({r} + frequency) * {log_time_ratio}"
        )
        return F.expr(f"IF(frequency = 0, 1D, 1 / (1 + exp({log_odds})))")

    def expected_purchases(self, weeks: float) -> Column:
        """Return a customer's expected number of purchases in the next ``weeks``."""
        return self.weighted_purchases({weeks: 1.0})

    def weighted_purchases(self, horizon_weights: Mapping[float, float]) -> Column:
        """Return the weighted sum of a customer's expected purchases over several horizons, given in weeks.

        All horizons share one vectorized call. Summing the series with Spark's ``aggregate`` works but is far slower.
        """
        if min(horizon_weights) < 0:
            raise ValueError(
                f"The horizon must not be negative, got {min(horizon_weights)}."
            )
        parameters = self._values()

        def forecast_if_alive(customers: np.ndarray) -> np.ndarray:
            return sum(
                weight * expected_purchases_if_alive(parameters, weeks, *customers)
                for weeks, weight in horizon_weights.items()
            )

        input_cols = [
            F.expr(f"IF({name} >= 0, {name}, NULL)")
            for name in ("frequency", "tenure_weeks")
        ]
        return self.probability_alive() * apply_vectorized(
            forecast_if_alive, input_cols
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forecasts = {
            f"expected_purchases_{t}w": self.expected_purchases(t)
            for t in self.getOrDefault("horizons")
        }
        return dataset.withColumns(
            {"probability_alive": self.probability_alive(), **forecasts}
        )

    def total_purchases(self, summary_df: DataFrame) -> DataFrame:
        """Return the total expected purchases across all customers for each horizon."""
        totals = [
            F.struct(
                F.lit(weeks).alias("weeks"),
                F.count("*").alias("customers"),
                F.coalesce(F.sum(self.expected_purchases(weeks)), F.lit(0.0)).alias(
                    "expected_purchases"
                ),
            )
            for weeks in self.getOrDefault("horizons")
        ]
        return summary_df.agg(F.array(*totals).alias("totals")).select(
            F.inline("totals")
        )

    def frequency_fit(self, summary_df: DataFrame, max_frequency: int = 7) -> DataFrame:
        """Return observed and expected customer counts for each number of ``purchases`` from 0 to ``max_frequency``.

        The probability of k purchases is linear in the probabilities n(j) of j purchases without dropout, so
        only those are aggregated over customers.
        """
        r, alpha, a, b = self._values()
        frequencies = range(max_frequency + 1)
        divisor_sql = f"/ ({double(alpha)} + tenure_weeks)"
        agg_exprs = ["count(*) AS customers"]
        for k in frequencies:
            coefficient = double(
                math.exp(math.lgamma(r + k) - math.lgamma(r) - math.lgamma(k + 1))
            )
            nbd_term = f"pow({double(alpha)} {divisor_sql}, {double(r)}) * pow(tenure_weeks {divisor_sql}, {k})"
            agg_exprs += [
                f"{coefficient} * coalesce(sum({nbd_term}), 0) AS n{k}",
                f"count_if(frequency = {k}) AS observed{k}",
            ]
        rows, p_survival = ["0, observed0, n0"], 1.0
        for k in frequencies[1:]:
            p_dropout = p_survival * a / (a + b + (k - 1))
            p_survival -= p_dropout
            at_least_k = " - ".join(["customers", *[f"n{j}" for j in range(k)]])
            rows.append(
                f"{k}, observed{k}, {double(p_survival)} * n{k} + {double(p_dropout)} * ({at_least_k})"
            )
        stack_expr = f"stack({len(rows)}, {', '.join(rows)}) AS (purchases, observed_customers, expected_customers)"
        return summary_df.selectExpr(*agg_exprs).selectExpr(stack_expr)


class PurchaseEstimator(LikelihoodEstimator):
    """Fits a :class:`PurchaseModel`."""

    _likelihood = PURCHASE_LIKELIHOOD
    _model = PurchaseModel

    def __init__(self, penalizer: float = 0.001):
        super().__init__(penalizer)

    def fit_groups(
        self, summary_df: DataFrame, by: str | None, min_customers: int = 1
    ) -> DataFrame:
        minimum_type_expr = "IF(converged, IF(zero_recency_customers > 0, 'local', 'lowest_found'), 'none')"
        return (
            super()
            .fit_groups(summary_df, by, min_customers)
            .withColumn("minimum", F.expr(minimum_type_expr))
        )
