"""Market basket analysis jobs: frequent itemsets, association rules and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.operators.baskets import association_rules, baskets
from patronlens.operators.itemsets import mine_itemsets
from patronlens.operators.recommendations import recommend
from patronlens.sources.tables import read_lines

HOME_MARKET = "United Kingdom"


def invoice_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_MARKET,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Group a country's invoice lines into one basket of products per invoice."""
    baskets_df = baskets(read_lines(spark, data_dir, start, end), country=country)
    return baskets_df.withColumn("product_count", F.size("products"))


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_MARKET,
    min_support: float = 0.02,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Mine all itemsets with a support of at least ``min_support`` from a country's baskets."""
    baskets_df = baskets(read_lines(spark, data_dir, start, end), country=country)
    return mine_itemsets(baskets_df, min_support).drop("all_baskets")


def basket_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_MARKET,
    min_support: float = 0.02,
    min_lift: float = 1.0,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Mine association rules from a country's baskets."""
    itemsets = mine_itemsets(
        baskets(read_lines(spark, data_dir, start, end), country=country), min_support
    )
    return association_rules(itemsets, "lift", min_lift).drop("baskets")


def country_pair_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.02,
    min_baskets: int = 5,
    min_lift: float = 1.0,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Mine pairwise association rules for all countries at once, computing metrics within each country."""
    baskets_df = baskets(read_lines(spark, data_dir, start, end), by=["country"])
    itemsets = mine_itemsets(
        baskets_df, min_support, min_baskets, max_size=2, by="country"
    )
    rules = association_rules(itemsets, "lift", min_lift, by=["country"])
    item_exprs = ["antecedent[0] AS antecedent", "consequent[0] AS consequent"]
    return rules.selectExpr(
        "country", *item_exprs, "baskets", "support", "confidence", "lift"
    )


def rule_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = HOME_MARKET,
    min_support: float = 0.02,
    k: int = 3,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Recommend up to ``k`` products each customer does not own, applying one country's rules to all customers."""
    rules = basket_rules(
        spark, data_dir, country=country, min_support=min_support, start=start, end=end
    )
    return recommend(read_lines(spark, data_dir, start, end), rules, k)
