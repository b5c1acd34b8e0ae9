"""Exact, distributed quantiles for columns of any size.

Spark's ``percentile`` collects all distinct values in a single task. This module uses iterative histogram
refinement instead: one aggregation counts values in narrow buckets, and the next subdivides only the buckets
that contain a target rank. Each pass shuffles and collects only bucket counts, whose number is bounded by the
constants below. Two or three passes are typical, and five are enough to separate any two doubles.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.functions.numbers import as_fraction
from patronlens.functions.sql import double, quoted

# The first pass needs no prior statistics: each bucket spans 0.4% on a signed logarithmic scale.
_INITIAL_BUCKET_SQL = (
    "IF(value = 0, 0D, signum(value) * rint((ln(abs(value)) + 746) * 256))"
)
_REFINEMENT_BUCKETS = 4096


def unpivot_values(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``series`` (the index in ``cols``), ``value`` and ``weight``, dropping null and NaN."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS DOUBLE)" for name in cols)
    long_df = df.selectExpr(
        *keep, f"posexplode(array({casts_sql})) AS (series, value)", "1L AS weight"
    )
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")


def compute_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Aggregate the :func:`unpivot_values` output to one row per series and distinct value, and materialize it.

    Quantities and prices have low cardinality, so all subsequent passes are very cheap.
    """
    return materialize(
        unpivot_values(df, cols)
        .groupBy("series", "value")
        .agg(F.sum("weight").alias("weight"))
    )


@dataclass
class OrderStatistics:
    """The size of a series and its values at selected zero-based ranks in ascending order."""

    count: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)


@dataclass
class _SearchRange:
    """A value range containing the target ``ranks``. ``below`` counts the values in the series that precede it."""

    series: int
    low: float
    high: float
    below: int
    ranks: list[int]


def compute_order_statistics(
    values: DataFrame, series_count: int, get_ranks: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """For each unpivoted series, find the values at the ranks that ``get_ranks`` returns for its size."""
    results = [OrderStatistics() for _ in range(series_count)]
    spans = []
    for series, buckets in _count_buckets(
        values, "series", _INITIAL_BUCKET_SQL
    ).items():
        result = results[series]
        result.count = int(buckets["weight"].sum())
        full_range = _SearchRange(
            series, -math.inf, math.inf, 0, list(get_ranks(result.count))
        )
        spans += _refine_range(full_range, buckets, result)
    while spans:
        when_clauses = " ".join(
            f"WHEN series = {span.series} AND value BETWEEN {double(span.low)} AND {double(span.high)} THEN {i}"
            for i, span in enumerate(spans)
        )
        lows = ", ".join(double(span.low) for span in spans)
        widths = ", ".join(double(span.high - span.low) for span in spans)
        bucket_sql = f"rint((value - array({lows})[span]) / array({widths})[span] * {_REFINEMENT_BUCKETS})"
        counts = _count_buckets(values, f"CASE {when_clauses} END", bucket_sql)
        spans = [
            subrange
            for i, span in enumerate(spans)
            for subrange in _refine_range(span, counts[i], results[span.series])
        ]
    return results


def _count_buckets(
    values: DataFrame, span: str, bucket: str
) -> dict[int, dict[str, np.ndarray]]:
    """Collect the total weight, min and max of each bucket, grouped by span and sorted in ascending order."""
    table = (
        values.selectExpr(f"{span} AS span", "value", "weight")
        .filter("span IS NOT NULL")
        .groupBy("span", F.expr(f"{bucket} AS bucket"))
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .toArrow()
        .sort_by("low")
    )
    span_ids = table["span"].to_numpy()
    columns = {name: table[name].to_numpy() for name in ("weight", "low", "high")}
    return {
        int(i): {name: column[span_ids == i] for name, column in columns.items()}
        for i in np.unique(span_ids)
    }


def _refine_range(
    span: _SearchRange, buckets: dict[str, np.ndarray], result: OrderStatistics
) -> list[_SearchRange]:
    """Record the ranks resolved by the buckets in ``result``, and return narrower search ranges for the rest."""
    end_ranks = span.below + np.cumsum(buckets["weight"])
    unresolved: dict[int, _SearchRange] = {}
    for rank in span.ranks:
        i = int(np.searchsorted(end_ranks, rank, side="right"))
        low = float(buckets["low"][i])
        high = float(buckets["high"][i])
        start_rank = int(end_ranks[i] - buckets["weight"][i])
        if low == high or rank == start_rank:
            result.at_rank[rank] = low
        elif rank == end_ranks[i] - 1:
            result.at_rank[rank] = high
        else:
            unresolved.setdefault(
                i, _SearchRange(span.series, low, high, start_rank, [])
            ).ranks.append(rank)
    return list(unresolved.values())


def compute_series_quantiles(
    values: DataFrame, series_count: int, probabilities: Sequence[float | Fraction]
) -> list[list[float] | None]:
    """Compute exact, linearly interpolated quantiles for each unpivoted series, or ``None`` for an empty series."""
    exact_probs = [as_fraction(probability) for probability in probabilities]
    if not all(0 <= prob <= 1 for prob in exact_probs):
        raise ValueError(
            f"Probabilities must lie between 0 and 1, got {list(probabilities)}."
        )

    def get_bounding_ranks(count: int) -> set[int]:
        return {
            round_fn((count - 1) * prob)
            for prob in exact_probs
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, prob: Fraction) -> float:
        rank = (stats.count - 1) * prob
        low = stats.at_rank[math.floor(rank)]
        high = stats.at_rank[math.ceil(rank)]
        return low if low == high else low + (high - low) * float(rank % 1)

    return [
        [interpolate(stats, prob) for prob in exact_probs] if stats.count else None
        for stats in compute_order_statistics(values, series_count, get_bounding_ranks)
    ]


def compute_exact_quantiles(
    df: DataFrame, cols: Sequence[str], probabilities: Sequence[float | Fraction]
) -> dict[str, list[float] | None]:
    """Compute exact quantiles of several columns in a single scan of ``df``, ignoring nulls and NaN."""
    return dict(
        zip(
            cols,
            compute_series_quantiles(
                compute_value_counts(df, cols), len(cols), probabilities
            ),
        )
    )
