"""Data profiling and summary statistics for histograms, box plots and scatter plots.

Each operator processes all of its columns together and treats null and NaN as missing. Collected and
broadcast data is limited to one row per column, or per column and bin.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import run_concurrently, create_local_df, union_all
from patronlens.functions.numbers import as_fraction
from patronlens.functions.sql import double, quoted
from patronlens.operators.cleaning import drop_missing, nan_to_null
from patronlens.operators.columns import column_names
from patronlens.operators.outliers import Limits, compute_limits_from_counts
from patronlens.operators.quantiles import (
    unpivot_values,
    compute_series_quantiles,
    compute_value_counts,
)
from patronlens.operators.ranking import sort_by

QUARTILES = (0.25, 0.5, 0.75)
WIDE_PERCENTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its total, missing and non-missing counts."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({quoted(name)}) AS missing_count"),
            F.expr(f"count({quoted(name)}) AS present_count"),
        )
        for name, dtype in df.dtypes
    ]
    return (
        nan_to_null(df)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count missing values per column, sorted by descending count."""
    counts_df = profile_columns(df).selectExpr(
        "column_name", "missing_count", "missing_count > 0 AS any_missing"
    )
    return sort_by(counts_df, "missing_count", ["column_name"])


def count_distinct_values(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return the :func:`profile_columns` output for ``cols`` with an exact ``distinct_count`` of non-missing values.

    Columns of the same type are unpivoted and grouped by value. This is twice as fast as one
    ``count(DISTINCT)`` per column, where every expanded row carries a field for every column.
    """
    columns = [
        (i, name, dtype)
        for i, (name, dtype) in enumerate(df.dtypes)
        if cols is None or name in cols
    ]
    normalized_df = nan_to_null(df)

    def count_values_for_type(target_dtype: str) -> DataFrame:
        pairs = [
            f"{i}, {quoted(name)}"
            for i, name, dtype in columns
            if dtype == target_dtype
        ]
        long_df = normalized_df.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (series, value)"
        )
        return (
            long_df.groupBy("series", "value")
            .count()
            .selectExpr("series", "count", "value IS NULL AS missing")
        )

    columns_df = create_local_df(
        df.sparkSession, columns, "series int, column_name string, data_type string"
    )
    counts_df = union_all(
        map(count_values_for_type, sorted({dtype for _, _, dtype in columns}))
    )
    stats_df = counts_df.groupBy("series").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(missing, count, 0)) AS missing_count"),
        F.expr("sum(IF(missing, 0, count)) AS present_count"),
        F.expr("count_if(NOT missing) AS distinct_count"),
    )
    return (
        columns_df.join(F.broadcast(stats_df), "series", "left")
        .drop("series")
        .fillna(0)
    )


def classify_columns(
    df: DataFrame, min_numeric_distinct: int = 10, max_categories: int = 20
) -> DataFrame:
    """Return the distinct counts with a ``column_class`` based on each column's type and cardinality.

    String columns are ``categorical`` with up to ``max_categories`` distinct values, otherwise ``high_cardinality``.
    Other columns are ``numeric`` with at least ``min_numeric_distinct`` distinct values, otherwise ``categorical``.
    """
    return count_distinct_values(df).withColumn(
        "column_class",
        F.expr(
            f"CASE WHEN data_type = 'string' AND distinct_count > {max_categories:d} THEN 'high_cardinality'"
            f" WHEN data_type != 'string' AND distinct_count >= {min_numeric_distinct:d} THEN 'numeric'"
            " ELSE 'categorical' END"
        ),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count rows per non-missing value of each column, sorted by column and then by descending count."""
    strings_df = nan_to_null(df).select(
        *[F.col(quoted(name)).cast("string") for name in cols]
    )
    values_df = strings_df.unpivot([], None, "column_name", "column_value").filter(
        "column_value IS NOT NULL"
    )
    counts_df = values_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.orderBy("column_name", F.desc("row_count"), "column_value")


def _percentile_name(probability: float) -> str:
    """Return the column name for a percentile, e.g. ``p05`` for 0.05 and ``p99_9`` for 0.999."""
    return f"p{float(as_fraction(probability) * 100):02g}".replace(".", "_")


def describe(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    percentiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact percentiles of ``cols`` (default: numeric columns)."""
    spark = df.sparkSession
    cols = column_names(df, numeric=True) if cols is None else cols
    counts_df = compute_value_counts(df, cols)
    means_df = counts_df.groupBy("series").agg(
        F.expr("sum(value * weight) / sum(weight)")
    )
    quantiles, means = run_concurrently(
        spark,
        lambda: compute_series_quantiles(counts_df, len(cols), percentiles),
        lambda: dict(means_df.collect()),
    )
    pct_cols = [_percentile_name(probability) for probability in percentiles]
    summary_df = create_local_df(
        spark,
        [
            (i, name, means.get(i), *(quantiles[i] or [None] * len(pct_cols)))
            for i, name in enumerate(cols)
        ],
        ", ".join(
            [
                "series int, column_name string, mean double",
                *[f"{name} double" for name in pct_cols],
            ]
        ),
    )
    mean_sql = (
        f"array({', '.join(double(means.get(i)) for i in range(len(cols)))})[series]"
    )
    dispersion_df = counts_df.groupBy("series").agg(
        F.expr("sum(weight) AS value_count"),
        F.expr(
            f"sqrt(try_divide(sum(weight * pow(value - {mean_sql}, 2)), sum(weight) - 1)) AS std_dev"
        ),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return summary_df.join(F.broadcast(dispersion_df), "series", "left").selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean",
        "std_dev",
        "min_value",
        *pct_cols,
        "max_value",
    )


def describe_stages(
    df: DataFrame,
    stages: Mapping[str, Mapping[str, Column]],
    percentiles: Sequence[float] = WIDE_PERCENTILES,
) -> DataFrame:
    """Run :func:`describe` on named expressions at several stages, such as raw and clean, in a single scan."""
    stage_cols = {
        f"{stage}/{name}": expr
        for stage, exprs in stages.items()
        for name, expr in exprs.items()
    }
    return describe(
        df.withColumns(stage_cols), list(stage_cols), percentiles
    ).selectExpr(
        "split(column_name, '/', 2)[0] AS stage",
        "split(column_name, '/', 2)[1] AS column_name",
        "* EXCEPT (column_name)",
    )


def _compute_box_stats_from_counts(
    counts_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    rows = []
    for series, quartiles in enumerate(
        compute_series_quantiles(counts_df, len(cols), QUARTILES)
    ):
        if quartiles:
            fences = Limits.around(quartiles[0], quartiles[2])
            # Round so that floating-point error cannot turn a value exactly on a fence into an outlier.
            rows.append(
                (
                    series,
                    cols[series],
                    *quartiles,
                    round(fences.low_limit, 8),
                    round(fences.up_limit, 8),
                )
            )
    schema = "series int, column_name string, q1 double, q2 double, q3 double, low double, high double"
    within_fences = "value BETWEEN low AND high"
    return (
        counts_df.join(
            F.broadcast(create_local_df(counts_df.sparkSession, rows, schema)), "series"
        )
        .groupBy("series", "column_name", "q1", "q2", "q3")
        .agg(
            F.expr(f"min(IF({within_fences}, value, NULL)) AS whisker_low"),
            F.expr(f"max(IF({within_fences}, value, NULL)) AS whisker_high"),
            F.expr(f"sum(IF({within_fences}, 0, weight)) AS outliers"),
        )
    )


def compute_box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within 1.5 IQR of the box) and outlier counts."""
    return _compute_box_stats_from_counts(compute_value_counts(df, cols), cols).drop(
        "series"
    )


def compare_box_stats_after_capping(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the :func:`compute_box_stats` output before and after capping outliers, labeled by ``stage``.

    Capping is applied to the value counts, so ``df`` is still scanned only once.
    """
    before = compute_value_counts(df, cols)
    combined = before
    for name, limits in compute_limits_from_counts(before, cols).items():
        series = cols.index(name)
        after = before.filter(f"series = {series}").select(
            F.lit(len(cols) + series), limits.capped("value"), "weight"
        )
        combined = combined.union(after)
    stats_df = _compute_box_stats_from_counts(combined, [*cols, *cols])
    return stats_df.selectExpr(
        f"IF(series < {len(cols)}, 'before', 'after') AS stage", "*"
    ).drop("series")


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double whose decimal representation is at least ``edge``."""
    nearest = float(edge)
    return (
        nearest if as_fraction(nearest) >= edge else math.nextafter(nearest, math.inf)
    )


def compute_histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Count rows in equal-width bins between each column's min and max, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. Edges are computed with exact
    decimal arithmetic, so 0.3 falls in the bin that starts at 0.3. A constant column has one bin.
    """
    values_df = unpivot_values(df, cols)
    rows, bin_expr = [], F.lit(None).cast("int")
    for series, min_value, max_value in (
        values_df.groupBy("series").agg(F.min("value"), F.max("value")).collect()
    ):
        low, high = as_fraction(min_value), as_fraction(max_value)
        num_bins = bins if low < high else 1
        edges = [low + (high - low) * j / num_bins for j in range(num_bins + 1)]
        rows += [
            (series, cols[series], j + 1, float(edges[j]), float(edges[j + 1]))
            for j in range(num_bins)
        ]
        edge_indicators = [
            f"CAST(value >= {double(_ceil_to_double(edge))} AS INT)"
            for edge in edges[:-1]
        ]
        bin_expr = F.when(
            F.col("series") == series, F.expr(" + ".join(edge_indicators))
        ).otherwise(bin_expr)
    schema = (
        "series int, column_name string, bin int, lower_edge double, upper_edge double"
    )
    counts_df = values_df.groupBy("series", bin_expr.alias("bin")).count()
    return (
        create_local_df(df.sparkSession, rows, schema)
        .join(F.broadcast(counts_df), ["series", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            "lower_edge",
            "upper_edge",
            "coalesce(count, 0) AS row_count",
        )
    )


def compute_linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the number of complete pairs, the Pearson correlation and the least-squares fit of y on x.

    Undefined statistics are null, such as the slope when x is constant.
    """
    pairs_df = drop_missing(df, [x, y]).selectExpr(
        f"double({quoted(x)}) AS x", f"double({quoted(y)}) AS y"
    )
    slope = "IF(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)"
    correlation = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return pairs_df.selectExpr(
        "count(*) AS row_count",
        f"IF(min(x) < max(x) AND min(y) < max(y), {correlation}, NULL) AS correlation",
        f"{slope} AS slope",
        f"avg(y) - {slope} * avg(x) AS intercept",
    )
