"""Market baskets and association rules.

The only cleaning is dropping null keys: a cancellation becomes an empty basket and still counts toward the
total. Support, confidence and lift are compared with their thresholds using exact integer arithmetic.
"""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import partitions_for
from patronlens.functions.numbers import ratio_at_least
from patronlens.operators.cleaning import drop_missing

# Lines are counted per invoice hash bucket to detect skew without collecting per-invoice counts.
_NUM_HASH_BUCKETS = 4096

# Rule metrics that are ratios of counts, as (numerator, denominator).
_RATIOS = {
    "support": ("baskets", "all_baskets"),
    "confidence": ("baskets", "antecedent_baskets"),
    "lift": (
        "CAST(baskets AS DECIMAL(19, 0)) * all_baskets",
        "CAST(antecedent_baskets AS DECIMAL(19, 0)) * consequent_baskets",
    ),
}

_RULE_METRICS = {
    "antecedent_support": "antecedent_baskets / all_baskets",
    "consequent_support": "consequent_baskets / all_baskets",
    "support": "baskets / all_baskets",
    "confidence": "baskets / antecedent_baskets",
    "lift": "(baskets / antecedent_baskets) / (consequent_baskets / all_baskets)",
    "leverage": "baskets / all_baskets - (antecedent_baskets / all_baskets) * (consequent_baskets / all_baskets)",
    "conviction": "try_divide(1 - consequent_baskets / all_baskets, 1 - baskets / antecedent_baskets)",
}


def basket_products(item_col: str = "description") -> Column:
    """Collect the items with positive net ``units`` into a sorted array. Expects one row per item in each group."""
    return F.sort_array(
        F.collect_list(F.when(F.col("units") > 0, F.col(item_col)))
    ).alias("products")


def baskets(
    lines: DataFrame,
    item_col: str = "description",
    country: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per invoice with the sorted ``products`` that have a positive net quantity.

    Lines are shuffled once, by invoice, so the same task sums the quantities per item and collects the basket. Only
    lines in skewed hash buckets are pre-aggregated across all tasks, reducing a huge invoice to one row per product.
    Few lines repeat an item, so map-side aggregation would just hold an entire input split in memory.
    Instead, the lines are counted and repartitioned into enough partitions to keep each one small.
    """
    if country is not None:
        lines = lines.filter(F.col("country") == country)
    keys = [*by, "invoice"]

    def sum_units(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, item_col).agg(F.sum("units").alias("units"))

    items = drop_missing(lines, [*keys, item_col]).select(
        *keys, item_col, F.col("quantity").alias("units")
    )
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict(items.groupBy(bucket).count().collect())
    num_partitions = partitions_for(lines.sparkSession, sum(bucket_sizes.values()))
    if skewed_buckets := _find_skewed_buckets(bucket_sizes, num_partitions):
        is_skewed = bucket.isin(skewed_buckets)
        items = items.filter(~is_skewed).unionByName(
            sum_units(
                items.filter(is_skewed).repartition(num_partitions, *keys, item_col)
            )
        )
    return (
        sum_units(items.repartition(num_partitions, *keys))
        .groupBy(*keys)
        .agg(basket_products(item_col))
    )


def _find_skewed_buckets(
    bucket_sizes: dict[int, int], num_partitions: int
) -> list[int]:
    """Return the buckets that exceed the median bucket size by more than 5% of the average partition size."""
    median_size = median(
        bucket_sizes.get(bucket, 0) for bucket in range(_NUM_HASH_BUCKETS)
    )
    rows_per_partition = sum(bucket_sizes.values()) / num_partitions
    return [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > median_size + rows_per_partition / 20
    ]


def _meets_threshold(metric: str, threshold: float) -> Column:
    if metric not in _RULE_METRICS:
        raise ValueError(
            f"Unknown rule metric {metric!r}; choose one of {list(_RULE_METRICS)}."
        )
    if metric in _RATIOS:
        return ratio_at_least(*map(F.expr, _RATIOS[metric]), threshold)
    # Only conviction can be null. It is infinite when confidence is 1, so it passes any threshold.
    return F.coalesce(F.expr(_RULE_METRICS[metric]) >= threshold, F.lit(True))


def association_rules(
    itemsets: DataFrame,
    metric: str = "lift",
    min_threshold: float = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Generate all ``antecedent`` -> ``consequent`` rules from frequent itemsets whose metric meets the threshold.

    Either side may have multiple items, whereas Spark's built-in rules only have single-item consequents.
    """
    rules = (
        itemsets.filter("item_count > 1")
        .selectExpr("*", "explode(sequence(1L, shiftleft(1L, item_count) - 2)) AS mask")
        .selectExpr(
            *by,
            "filter(itemset, (item, i) -> getbit(mask, i) = 1) AS antecedent",
            "filter(itemset, (item, i) -> getbit(mask, i) = 0) AS consequent",
            "baskets",
            "all_baskets",
        )
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(
            itemsets.selectExpr(
                *by, f"itemset AS {side}", f"baskets AS {side}_baskets"
            ),
            [*by, side],
        )
    metric_exprs = [f"{formula} AS {name}" for name, formula in _RULE_METRICS.items()]
    strong_rules = rules.filter(_meets_threshold(metric, min_threshold))
    return strong_rules.selectExpr(
        *by, "antecedent", "consequent", "baskets", *metric_exprs
    )
