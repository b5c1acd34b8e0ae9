"""Level-wise frequent itemset mining using only DataFrame operations.

Frequent itemsets that differ only in their last item form a prefix class, and every frequent itemset of the next
size is a class's prefix (the ``stem`` column) plus two of its items. Each level is a materialized table of prefix
classes, paired with *projected transactions*: for each prefix, the items of its class found in each basket that
contains the prefix. Identical projections are merged and items that cannot extend the prefix are pruned, so the
table shrinks as the itemsets grow. Itemsets are never collected to the driver.

Spark's ``FPGrowth`` is not used because it builds the FP-tree of all baskets with a product in one task's memory.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, union_all
from patronlens.functions.numbers import ratio_at_least
from patronlens.functions.sql import quoted
from patronlens.operators.joins import Lookup


def mine_itemsets(
    baskets: DataFrame,
    min_support: float = 0.02,
    min_baskets: int = 1,
    max_size: float = math.inf,
    by: str | None = None,
) -> DataFrame:
    """Return every sorted ``itemset`` that meets both ``min_support`` and the absolute count ``min_baskets``.

    ``baskets`` must have a ``products`` array of distinct strings. If ``by`` names a string column, each group
    (market) is mined independently. There is one counting pass per itemset size, shared by all markets.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"The least support must be above 0 and at most 1, got {min_support}."
        )
    has_support = ratio_at_least(F.col("baskets"), F.col("all_baskets"), min_support)
    is_frequent = has_support & (F.col("baskets") >= min_baskets)

    def build_prefix_classes(counts: DataFrame) -> Lookup:
        """Group frequent items by prefix. Class size is bounded by the mean basket size divided by ``min_support``."""
        members = F.expr("collect_list(struct(item, baskets)) AS members")
        prefix_classes = (
            counts.filter(is_frequent)
            .groupBy("market", "stem", "all_baskets")
            .agg(members)
        )
        return Lookup.of(prefix_classes, growing="count_if(size(members) > 1)")

    market_expr = f"{quoted(by) if by else repr('')} AS market"
    transactions = materialize(
        baskets.selectExpr(market_expr, "sort_array(products) AS items").dropna()
    )
    candidates = transactions.selectExpr(
        "*", "array()::array<string> AS stem", "1L AS baskets"
    )
    totals = transactions.groupBy("market").agg(F.count("*").alias("all_baskets"))
    levels = [build_prefix_classes(_count_items(candidates).join(totals, "market"))]
    while levels[-1].measured["growing"] and len(levels) < max_size:
        candidates = _extend_prefixes(
            _project_transactions(
                candidates, levels[-1], last=len(levels) + 1 >= max_size
            )
        )
        levels.append(build_prefix_classes(_count_items(candidates, "all_baskets")))

    frequent_itemsets = union_all(level.table for level in levels).selectExpr(
        "*", "inline(members)"
    )
    return frequent_itemsets.selectExpr(
        *([f"market AS {quoted(by)}"] if by else []),
        "array_append(stem, item) AS itemset",
        "size(stem) + 1 AS item_count",
        "baskets",
        "all_baskets",
        "baskets / all_baskets AS support",
    )


def _count_items(candidates: DataFrame, *carried: str) -> DataFrame:
    items = candidates.withColumn("item", F.explode("items"))
    return items.groupBy("market", "stem", "item", *carried).agg(
        F.sum("baskets").alias("baskets")
    )


def _project_transactions(
    candidates: DataFrame, prefix_classes: Lookup, last: bool
) -> DataFrame:
    """Prune each row's items to its prefix class, drop rows with fewer than two items, and merge identical rows.

    The ``last`` level is counted only once, so the merge is skipped: it would shuffle more data than the counts do.
    """
    joined = prefix_classes.join(candidates.drop("all_baskets"), ["market", "stem"])
    projected = joined.withColumn(
        "items", F.array_intersect("items", "members.item")
    ).filter("size(items) > 1")
    if last:
        return projected
    return materialize(
        projected.groupBy("market", "stem", "items", "all_baskets").agg(
            F.sum("baskets").alias("baskets")
        )
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit a row for each item but the last, appending it to the prefix and keeping only the items after it."""
    exploded = projected.selectExpr(
        "*", "explode(sequence(1, size(items) - 1)) AS place"
    )
    return exploded.withColumns(
        {
            "stem": F.expr("array_append(stem, items[place - 1])"),
            "items": F.expr("slice(items, place + 1, size(items))"),
        }
    ).drop("place")
