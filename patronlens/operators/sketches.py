"""Approximate aggregations using Spark's mergeable sketches, for tables where exact results are too expensive.

Each task builds its own sketch. Sketches are merged in two stages, first within shards of tasks, so that
no single task has to merge one sketch per input split of a very large table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.dates import month_start
from patronlens.functions.sql import double, quoted

_SKETCH_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice",
    "products": "description",
}
_ID_QUANTILE_STEPS = 1000
_SHARD_SQL = "spark_partition_id() % 256 AS _shard"


def build_monthly_sketches(lines: DataFrame, precision: int = 15) -> DataFrame:
    """Compute each month's line count and HyperLogLog sketches of its customers, invoices and products.

    A sketch has ``2 ** precision`` registers; the default gives a standard error of 0.6%.
    """
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {precision:d}) AS {name}"
        )
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        lines.filter("invoice_date IS NOT NULL")
        .select("*", month_start("invoice_date").alias("month"), F.expr(_SHARD_SQL))
        .groupBy("month", "_shard")
        .agg(F.count("*").alias("line_count"), *sketches)
        .groupBy("month")
        .agg(*_sketch_union_columns())
    )


def _sketch_union_columns() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        *[F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS],
    ]


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month from :func:`build_monthly_sketches`, plus an ``all`` row for their union."""
    estimates = [f"hll_sketch_estimate({name}) AS {name}" for name in _SKETCH_COLUMNS]
    merged = sketches.agg(*_sketch_union_columns())
    monthly_estimates = sketches.selectExpr(
        "left(string(month), 7) AS period", "line_count", *estimates
    )
    return monthly_estimates.union(
        merged.selectExpr("'all' AS period", "coalesce(line_count, 0)", *estimates)
    )


def find_frequent_values(
    df: DataFrame, col: str, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of the rows where ``col`` is not null.

    ``row_count`` is accurate to within ``error`` times ``total_rows``, so values up to ``2 * error`` below
    the threshold may also be returned. Each task keeps a fixed number of counters.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("The error must be positive and less than half the share.")
    num_candidates = math.ceil(1 / (min_share - 2 * error))
    num_counters = math.ceil(4 / error)
    return (
        df.filter(F.isnotnull(quoted(col)))
        .selectExpr(f"{quoted(col)} AS value", _SHARD_SQL)
        .groupBy("_shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.expr("count(*) AS total_rows"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.expr("sum(total_rows) AS total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS ({quoted(col)}, row_count)",
            "total_rows",
        )
        .filter(f"row_count >= {double(min_share - error)} * total_rows")
    )


def estimate_grouped_percentiles(
    df: DataFrame,
    by: str,
    cols: Sequence[str],
    percentiles: Sequence[int],
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles, returning one row per group, column and ``pct``. Input values must not be missing.

    Each estimate is one of the input values. At the default size, the KLL sketch's rank error is below 0.04%
    of the group size with 99% confidence.
    """
    probabilities = f"array({', '.join(double(pct / 100) for pct in percentiles)})"
    sketches = [
        F.kll_sketch_agg_double(F.col(quoted(name)).cast("double"), sketch_size).alias(
            name
        )
        for name in cols
    ]
    estimates = [
        F.expr(
            f"kll_sketch_get_quantile_double(kll_merge_agg_double({name}, {sketch_size:d}), {probabilities}) AS {name}"
        )
        for name in map(quoted, cols)
    ]
    return (
        df.selectExpr("*", _SHARD_SQL)
        .groupBy(by, "_shard")
        .agg(F.count("*").alias("value_count"), *sketches)
        .groupBy(by)
        .agg(F.sum("value_count").alias("value_count"), *estimates)
        .unpivot([by, "value_count"], None, "column_name", "estimates")
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select(by, "column_name", "pct", "value_count", "estimate")
    )


def add_approximate_rfm_scores(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Add the three RFM scores from approximate quintiles, using two aggregations instead of a global sort.

    At the default accuracy, a cut point's rank error is well under 1% of the customers. Ids must be integers.
    """
    customer_count = metrics.count()
    # Target the midpoint of the rank interval of the last customer before each cut point.
    cut_ranks = (
        [(customer_count - 1) * j // 5 + 0.5 for j in range(1, 5)]
        if customer_count
        else []
    )
    probabilities = [rank / customer_count for rank in cut_ranks]
    recency_cuts, frequency_cuts, monetary_cuts = metrics.approxQuantile(
        ["recency", "frequency", "monetary"], probabilities, 1 / accuracy
    )

    def build_bin_column(predicates: Sequence[str]) -> Column:
        return F.expr(
            " + ".join(["1", *[f"int({predicate})" for predicate in predicates]])
        )

    return metrics.withColumns(
        {
            "recency_score": 6
            - build_bin_column([f"recency > {double(cut)}" for cut in recency_cuts]),
            "frequency_score": build_bin_column(
                _build_quintile_predicates(metrics, cut_ranks, frequency_cuts)
                if customer_count
                else ()
            ),
            "monetary_score": build_bin_column(
                [f"monetary > {double(cut)}" for cut in monetary_cuts]
            ),
        }
    )


def _build_quintile_predicates(
    metrics: DataFrame, cut_ranks: Sequence[float], frequency_cuts: Sequence[float]
) -> list[str]:
    """Build one SQL predicate per quintile cut point, true for rows above it when ordered by frequency, then id.

    A cut point usually falls among many customers with the same frequency, so a sketch of their ids breaks the tie.
    """
    probabilities = ", ".join(
        double(step / _ID_QUANTILE_STEPS) for step in range(_ID_QUANTILE_STEPS + 1)
    )
    distinct_cuts = sorted(set(frequency_cuts))
    tie_stats = metrics.selectExpr(
        *[
            f"struct(count_if(frequency < {cut}), count_if(frequency = {cut}), kll_sketch_get_quantile_bigint("
            f"kll_sketch_agg_bigint(IF(frequency = {cut}, customer_id, NULL), 4000), array({probabilities}))) AS tie_{i}"
            for i, cut in enumerate(distinct_cuts)
        ]
    ).collect()[0]
    predicates = []
    for rank, cut in zip(cut_ranks, frequency_cuts):
        count_below, count_tied, id_quantiles = tie_stats[distinct_cuts.index(cut)]
        tied_share_below = (rank - count_below) / count_tied
        cutoff_id = id_quantiles[
            min(
                max(round(tied_share_below * _ID_QUANTILE_STEPS), 0), _ID_QUANTILE_STEPS
            )
        ]
        predicates.append(
            f"frequency > {cut} OR (frequency = {cut} AND customer_id > {cutoff_id})"
        )
    return predicates
