"""Quantile-based outlier detection and capping. Rows are never dropped."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import create_local_df
from patronlens.functions.sql import double, quoted
from patronlens.operators.quantiles import (
    compute_series_quantiles,
    compute_value_counts,
)


@dataclass(frozen=True)
class Limits:
    """A column's lower and upper quantiles and the outlier limits derived from them."""

    lower_quantile: float
    upper_quantile: float
    low_limit: float
    up_limit: float

    @classmethod
    def around(
        cls, lower_quantile: float, upper_quantile: float, k: float = 1.5
    ) -> "Limits":
        """Build limits that extend ``k`` times the interquantile range beyond each quantile."""
        margin = k * (upper_quantile - lower_quantile)
        return cls(
            lower_quantile,
            upper_quantile,
            lower_quantile - margin,
            upper_quantile + margin,
        )

    def rounded(self) -> "Limits":
        """Return the limits rounded half to even, so that capped order counts remain integers."""
        low, up = (
            float(np.rint(limit)) + 0.0 for limit in (self.low_limit, self.up_limit)
        )
        return replace(self, low_limit=low, up_limit=up)

    def exceeded(self, col: str) -> Column:
        """Return a condition that is true where the value is strictly outside the limits."""
        value = quoted(col)
        low = double(self.low_limit)
        up = double(self.up_limit)
        return F.expr(f"NOT isnan({value}) AND {value} NOT BETWEEN {low} AND {up}")

    def capped(self, col: str) -> Column:
        """Return the value as a double, or the rounded limit if the value is strictly beyond the unrounded limit.

        With an upper limit of 10.4, 10.3 is unchanged and 10.5 becomes 10. NaN becomes null.
        """
        value = quoted(col)
        rounded_limits = self.rounded()
        return F.expr(
            f"CASE WHEN isnan({value}) THEN NULL"
            f" WHEN {value} < {double(self.low_limit)} THEN {double(rounded_limits.low_limit)}"
            f" WHEN {value} > {double(self.up_limit)} THEN {double(rounded_limits.up_limit)} ELSE {value} END"
        )


def compute_limits_from_counts(
    counts_df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    k: float = 1.5,
) -> dict[str, Limits]:
    """Compute the same limits as :func:`compute_outlier_limits` from precomputed value counts of ``cols``."""
    quantiles = compute_series_quantiles(counts_df, len(cols), [lower, upper])
    return {
        name: Limits.around(*pair, k) for name, pair in zip(cols, quantiles) if pair
    }


def compute_outlier_limits(
    df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    k: float = 1.5,
) -> dict[str, Limits]:
    """Compute outlier limits for each non-empty column from its exact ``lower`` and ``upper`` quantiles."""
    return compute_limits_from_counts(
        compute_value_counts(df, cols), cols, lower, upper, k
    )


def apply_limits(
    df: DataFrame, limits: Mapping[str, Limits], flag: str | None = None
) -> DataFrame:
    """Cap columns at the given limits, preserving their types. ``flag`` names a column that marks capped rows."""
    dtypes = dict(df.dtypes)
    updates = {
        name: limit.capped(name).cast(dtypes[name]) for name, limit in limits.items()
    }
    if flag:
        updates[flag] = F.lit(False)
        for name, limit in limits.items():
            updates[flag] |= limit.exceeded(name).eqNullSafe(True)
    return df.withColumns(updates)


def cap_outliers(
    df: DataFrame,
    cols: Sequence[str],
    lower: float = 0.01,
    upper: float = 0.99,
    round_first: bool = False,
    flag: str | None = None,
) -> DataFrame:
    """Replace each column's outliers with its rounded limits.

    With ``round_first``, values are also compared against the rounded limits, which makes this a plain clamp.
    """
    limits = compute_outlier_limits(df, cols, lower, upper)
    return apply_limits(
        df,
        {
            name: limit.rounded() if round_first else limit
            for name, limit in limits.items()
        },
        flag,
    )


def count_outliers(
    df: DataFrame, cols: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Return each column's quantiles, limits and row counts strictly beyond each limit, scanning ``df`` once."""
    counts_df = compute_value_counts(df, cols)
    limits_df = create_local_df(
        df.sparkSession,
        [
            (
                cols.index(name),
                name,
                limit.lower_quantile,
                limit.upper_quantile,
                limit.low_limit,
                limit.up_limit,
            )
            for name, limit in compute_limits_from_counts(
                counts_df, cols, lower, upper
            ).items()
        ],
        "series int, column_name string, lower_quantile double, upper_quantile double,"
        " low_limit double, up_limit double",
    )
    return (
        counts_df.join(F.broadcast(limits_df), "series")
        .groupBy(*limits_df.columns[1:])
        .agg(
            F.expr("sum(IF(value < low_limit, weight, 0)) AS rows_below"),
            F.expr("sum(IF(value > up_limit, weight, 0)) AS rows_above"),
        )
    )
