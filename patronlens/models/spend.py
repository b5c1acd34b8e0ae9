"""The Gamma-Gamma model of spend per order.

A customer's order values are gamma distributed with shape ``p``; the rate varies across customers following
a gamma distribution with shape ``q`` and rate ``v``. The input columns are ``frequency`` and ``monetary_avg``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import double
from patronlens.models.base import (
    LikelihoodEstimator,
    LikelihoodModel,
    make_float_param,
)
from patronlens.models.fitting import LikelihoodSpec
from patronlens.models.likelihoods import spend_sums

SPEND_LIKELIHOOD = LikelihoodSpec(
    parameters=("p", "q", "v"),
    measures=("frequency", "monetary_avg"),
    requirements={
        "a whole, positive frequency": "frequency > 0 AND frequency % 1 = 0",
        "positive spend": "monetary_avg > 0 AND monetary_avg < double('inf')",
    },
    cell=("rint(3 * ln(frequency))", "rint(8 * ln(monetary_avg))"),
    sums=spend_sums,
    # The penalty shrinks v far below the mean spend, so initialize once near zero and once near the mean.
    starts=lambda frequency, spend: [(1, 1, 1), (4, 4, spend)],
    penalty_scales=lambda frequency, spend: (1, 1, 1),
)


class SpendModel(LikelihoodModel):
    """Gamma-Gamma model. ``transform`` adds ``expected_order_value``."""

    p = make_float_param("p", "shape of a customer's order values")
    q = make_float_param("q", "shape of the gamma distribution of the customers' rates")
    v = make_float_param("v", "rate of the gamma distribution of the customers' rates")

    def expected_order_value(self) -> Column:
        """Return the customer's mean spend shrunk toward the population mean, or null if no finite mean exists."""
        p, q, v = (
            double(self.getOrDefault(name)) for name in SPEND_LIKELIHOOD.parameters
        )
        divisor = f"({p} * frequency + {q} - 1)"
        return F.expr(
            f"IF({divisor} > 0, {p} * ({v} + frequency * monetary_avg) / {divisor}, NULL)"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("expected_order_value", self.expected_order_value())


class SpendEstimator(LikelihoodEstimator):
    """Fits a :class:`SpendModel`."""

    _likelihood = SPEND_LIKELIHOOD
    _model = SpendModel

    def __init__(self, penalizer: float = 0.01):
        super().__init__(penalizer)
