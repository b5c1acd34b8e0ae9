"""Predicted customer lifetime value (CLTV): expected purchases times expected order value, discounted monthly."""

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, create_local_df, materialize
from patronlens.models.purchases import (
    PURCHASE_LIKELIHOOD,
    PurchaseEstimator,
    PurchaseModel,
)
from patronlens.models.spend import SPEND_LIKELIHOOD, SpendEstimator, SpendModel
from patronlens.operators.profiling import compute_linear_fit
from patronlens.operators.value import assign_value_tiers

# Length of a month in each supported time unit for recency and tenure.
UNITS_PER_MONTH = {"hours": 720.0, "days": 30.0, "weeks": 4.345, "months": 1.0}


@dataclass(frozen=True)
class LifetimeModels:
    """The purchase and spend models. A model with no training data is ``None`` and its predictions are null."""

    purchases: PurchaseModel | None = None
    spend: SpendModel | None = None

    @classmethod
    def published(cls) -> "LifetimeModels":
        """Return models with the Fader, Hardie and Lee (2005) estimates, for scoring before any models are fitted."""
        return cls(
            PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426),
            SpendModel(p=6.25, q=3.74, v=15.44),
        )

    @classmethod
    def fit(cls, summary: DataFrame) -> "LifetimeModels":
        """Fit both models to a lifetime summary concurrently."""
        return cls(
            *run_concurrently(
                summary.sparkSession,
                lambda: PurchaseEstimator().fit_if_any(summary),
                lambda: SpendEstimator().fit_if_any(summary.filter("monetary_avg > 0")),
            )
        )

    def expected_purchases(self, weeks: float) -> Column:
        return (
            self.purchases.expected_purchases(weeks)
            if self.purchases
            else _null_double()
        )

    def expected_order_value(self) -> Column:
        return self.spend.expected_order_value() if self.spend else _null_double()

    def discounted_value(
        self, months: int, discount: float = 0.01, unit: str = "weeks"
    ) -> Column:
        """Return the present value of the purchases expected over the next ``months``, discounted monthly.

        The sum of monthly increments is rearranged so that each horizon is evaluated only once.
        """
        if months < 1:
            raise ValueError(f"The horizon must be at least one month, got {months}.")
        if not self.purchases:
            return _null_double()
        factors = [(1 + discount) ** -month for month in range(1, months + 1)] + [0.0]
        weights = {
            UNITS_PER_MONTH[unit] * (i + 1): factors[i] - factors[i + 1]
            for i in range(months)
        }
        return self.expected_order_value() * self.purchases.weighted_purchases(weights)

    def predict(
        self,
        summary: DataFrame,
        months: int,
        horizons: Sequence[int],
        discount: float = 0.01,
    ) -> DataFrame:
        """Add expected purchases per horizon (in weeks), expected order value, ``cltv`` over ``months`` and its tier."""
        predictions = {
            f"expected_purchases_{weeks}w": self.expected_purchases(weeks)
            for weeks in horizons
        }
        predictions["expected_order_value"] = self.expected_order_value()
        predictions["cltv"] = self.discounted_value(months, discount)
        return assign_value_tiers(materialize(summary.withColumns(predictions)))

    def check(self, summary: DataFrame, max_frequency: int = 7) -> DataFrame:
        """Compare observed and expected customer counts and order values for each number of ``purchases``.

        Frequencies above ``max_frequency`` share one overflow row. Every row also includes the model parameters and
        the ``correlation`` between observed and expected order value across all customers. The result is empty if
        there is no purchase model.
        """
        scored = summary.withColumn("expected_order_value", self.expected_order_value())
        linear_fit = compute_linear_fit(
            scored, "monetary_avg", "expected_order_value"
        ).first()
        rows = (
            self.purchases.frequency_fit(summary, max_frequency).collect()
            if self.purchases
            else []
        )
        if rows:
            num_customers, (_, observed, expected) = summary.count(), map(
                sum, zip(*rows)
            )
            rows.append(
                (max_frequency + 1, num_customers - observed, num_customers - expected)
            )
        schema = "purchases int, observed_customers bigint, expected_customers double"
        order_values = scored.groupBy(
            F.expr(f"int(least(frequency, {max_frequency + 1:d})) AS purchases")
        ).agg(
            F.avg("monetary_avg").alias("observed_order_value"),
            F.avg("expected_order_value").alias("expected_order_value"),
        )
        stats = ChainMap(
            linear_fit.asDict(),
            *[model.report() for model in (self.purchases, self.spend) if model],
        )
        stat_names = [
            "correlation",
            *PURCHASE_LIKELIHOOD.parameters,
            *SPEND_LIKELIHOOD.parameters,
        ]
        diagnostics = create_local_df(summary.sparkSession, rows, schema).join(
            order_values, "purchases", "left"
        )
        return diagnostics.withColumns(
            {name: F.lit(stats.get(name)).cast("double") for name in stat_names}
        )


def _null_double() -> Column:
    return F.lit(None).cast("double")
