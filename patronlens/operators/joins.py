"""Joins between customer tables, and a skew-tolerant lookup join."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize_with_metrics, partitions_for
from patronlens.functions.sql import quoted, unique_column_name

BROADCAST_LIMIT_SETTING = "spark.patronlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_MAX_HOT_KEYS = 1024
_MAX_SALTS = 4096


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size metrics, for joining to fact tables that may be heavily skewed."""

    table: DataFrame
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: str) -> "Lookup":
        """Materialize ``df``, collecting its size in ``bytes`` and any other named SQL aggregates as metrics."""
        size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        return cls(*materialize_with_metrics(df, bytes=size_expr, **aggregates))

    def join(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """The table is broadcast if it fits ``spark.patronlens.broadcastBytes``; otherwise the hot keys are salted.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, with ``facts`` on the left.
        """
        broadcast_limit = int(
            facts.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        if self.measured["bytes"] <= broadcast_limit:
            return facts.join(F.broadcast(self.table), list(on), how)
        return _salted_join(facts, self.table, list(on), how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it to ``facts``, choosing the join strategy by size. See :class:`Lookup`."""
    return Lookup.of(lookup).join(facts, on, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by salting the hot keys in ``facts`` and replicating their lookup rows for each salt value.

    Null can be a hot key too: it matches nothing, but its rows would all land in one partition. Each remaining key
    accounts for less than 0.1% of the fact rows and is not salted. The salt is a hash of the row, so partitioning is
    deterministic across task retries. The partition count scales with the fact rows, because each task sorts its input.
    """
    spark = facts.sparkSession
    key_col, count_col, salt_col = (
        unique_column_name(base, [*facts.columns, *lookup.columns])
        for base in ("key", "rows", "salt")
    )
    # Struct keys make the join null-safe. The rollup's grand total has a null struct, so it matches no row.
    keyed = facts.withColumn(key_col, F.struct(*keys))
    counts = (
        keyed.rollup(key_col)
        .agg(F.count("*").alias(count_col))
        .orderBy(F.desc(count_col))
        .limit(_MAX_HOT_KEYS + 1)
    )
    hot_keys, metrics = materialize_with_metrics(
        counts, facts=f"coalesce(max({count_col}), 0)"
    )
    num_salts = F.least(
        F.ceil(F.sqrt(F.coalesce(count_col, F.lit(1)))), F.lit(_MAX_SALTS)
    )
    hashable_cols = [
        quoted(name)
        for name, dtype in facts.dtypes
        if not re.search("map<|variant", dtype)
    ]
    salted = keyed.join(F.broadcast(hot_keys), key_col, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(*hashable_cols), num_salts)
    )
    replicated = lookup.join(
        F.broadcast(hot_keys.select(f"{key_col}.*", count_col)), keys, "left"
    )
    replicated = replicated.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = max(
        partitions_for(spark, metrics["facts"]),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    salted, replicated = (
        df.drop(key_col, count_col).repartition(num_partitions, *keys, salt_col)
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def attach_scores(
    customers: DataFrame, scores: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Left join ``scores`` to ``customers``. The score columns are null for customers without a score."""
    return customers.join(scores, key, "left")


def attach_attributes(
    customers: DataFrame,
    snapshot: DataFrame,
    cols: Sequence[str],
    key: str = "customer_id",
    snapshot_key: str = "master_id",
) -> DataFrame:
    """Inner join snapshot columns, such as interests, to ``customers``. Customers not in the snapshot are dropped."""
    return customers.join(snapshot.select(F.col(snapshot_key).alias(key), *cols), key)


def filter_by_customer_ids(
    df: DataFrame, ids: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Keep rows of ``df`` whose key appears in ``ids``. ``df`` may have many rows per key, e.g. invoice lines."""
    return lookup_join(df, ids.select(key).distinct(), [key], "left_semi").select(
        *df.columns
    )


def compare_clusterings(
    first: DataFrame, second: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Join two cluster assignments for the same customers. Overlapping columns are taken from ``first``."""
    return first.join(
        second.select(
            key, *[name for name in second.columns if name not in first.columns]
        ),
        key,
    )
