"""DataFrame transformations shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import unique_column_name
from patronlens.llm.columns import SAMPLING_HASH_BITS
from patronlens.operators.joins import lookup_join


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Enrich ``df`` by left-joining ``key`` to the first column of ``lookup_df``.

    ``build_columns`` derives the new columns from a struct of the remaining lookup columns, which is null for
    unmatched rows. The two DataFrames may share column names, and the join key may be heavily skewed.
    """
    key_col = unique_column_name("key", df.columns)
    match_col = unique_column_name("found", df.columns)
    lookup_key, *value_cols = lookup_df.columns
    packed_lookup = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(match_col)
    )
    joined = lookup_join(df.withColumn(key_col, key), packed_lookup, [key_col], "left")
    return joined.withColumns(build_columns(F.col(match_col))).drop(key_col, match_col)


def bounded_sample(
    df: DataFrame, sample_hash: Column, fraction: Column, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct rows whose ``sample_hash`` is in the lowest ``fraction`` of the hash range."""
    scaled_hash = sample_hash / 2.0**SAMPLING_HASH_BITS / fraction
    return (
        df.filter(scaled_hash < 1)
        .distinct()
        .orderBy(scaled_hash, *df.columns)
        .limit(limit)
    )
