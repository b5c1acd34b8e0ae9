"""Test itemset mining and recommendations against brute-force results and Spark's FP-growth."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth

from patronlens.execution import create_local_df
from patronlens.operators import itemsets
from patronlens.operators.itemsets import mine_itemsets
from patronlens.operators.recommendations import recommend
from tests.made_up import PRODUCTS, make_invoice_line
from tests.support import create_df


@pytest.fixture(scope="module")
def market_baskets():
    rng = random.Random(3)
    return [
        (
            rng.choice(["north", "north", "south", ""]),
            rng.sample(PRODUCTS, rng.randint(0, 6)),
        )
        for _ in range(300)
    ]


def non_empty_subsets(products: list[str]) -> list[tuple]:
    return [
        subset
        for size in range(1, len(products) + 1)
        for subset in combinations(sorted(products), size)
    ]


def test_markets_are_mined_independently(scattered, market_baskets):
    totals = Counter(market for market, _ in market_baskets)
    counts = Counter(
        (market, subset)
        for market, products in market_baskets
        for subset in non_empty_subsets(products)
    )
    expected = {
        key: count
        for key, count in counts.items()
        if count >= 4 and 25 * count >= totals[key[0]]
    }
    baskets_df = create_local_df(
        scattered, market_baskets, "shop string, products array<string>"
    )
    actual = mine_itemsets(baskets_df, 0.04, min_baskets=4, by="shop").collect()
    assert {(row.shop, tuple(row.itemset)): row.baskets for row in actual} == expected
    assert len(actual) == len(expected) and max(row.item_count for row in actual) >= 4


def test_itemsets_match_fp_growth(spark, market_baskets):
    baskets_df = create_local_df(
        spark, market_baskets, "shop string, products array<string>"
    )
    expected = (
        FPGrowth(itemsCol="products", minSupport=0.015)
        .fit(baskets_df)
        .freqItemsets.collect()
    )
    actual = mine_itemsets(baskets_df, 0.015).select("itemset", "baskets").collect()
    assert sorted(actual) == sorted((sorted(items), count) for items, count in expected)


def test_large_basket_takes_one_pass_per_itemset_size(spark, monkeypatch):
    passes, count_items = [], itemsets._count_items
    monkeypatch.setattr(
        itemsets, "_count_items", lambda *args: passes.append(1) or count_items(*args)
    )
    baskets_df = create_local_df(
        spark,
        [([f"item {i}" for i in range(17)],), *[([],)] * 49],
        "products array<string>",
    )
    counts_by_size = dict(
        mine_itemsets(baskets_df).groupBy("item_count").count().collect()
    )
    assert counts_by_size == {size: math.comb(17, size) for size in range(1, 18)}
    assert len(passes) == 17


@pytest.mark.parametrize("max_size", [2, 3])
def test_max_size_itemsets_are_counted_without_merging_baskets(
    spark, market_baskets, monkeypatch, max_size
):
    materialized_columns = []
    materialize = itemsets.materialize
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    valid_baskets = market_baskets * 2
    counts = Counter(
        (market, subset)
        for market, products in valid_baskets
        for subset in non_empty_subsets(products)
    )
    baskets_df = create_local_df(
        spark,
        [*valid_baskets, (None, PRODUCTS[:3]), ("north", None)],
        "shop string, products array<string>",
    )
    actual = mine_itemsets(
        baskets_df, 0.001, min_baskets=4, max_size=max_size, by="shop"
    ).collect()
    expected = [
        (*key, count)
        for key, count in counts.items()
        if count >= 4 and len(key[1]) <= max_size
    ]
    assert sorted(
        (row.shop, tuple(row.itemset), row.baskets) for row in actual
    ) == sorted(expected)
    assert sum("stem" in columns for columns in materialized_columns) == max_size - 2


def test_recommendations_when_products_span_multiple_bitset_words(scattered):
    rng = random.Random(4)
    products = [f"product {i}" for i in range(200)]
    rules = [
        (items[1:], items[:1], rng.randint(1, 9) / 10)
        for _ in range(600)
        for items in [rng.sample(products, 3)]
    ]
    products_by_customer = {
        customer_id: set(rng.sample(products, rng.randint(1, 40)))
        for customer_id in range(30)
    }
    expected = []
    for customer_id, purchased in products_by_customer.items():
        max_confidence = {}
        for antecedent, (consequent,), confidence in rules:
            if purchased.issuperset(antecedent) and consequent not in purchased:
                max_confidence[consequent] = max(
                    confidence, max_confidence.get(consequent, 0)
                )
        ranked = sorted(
            max_confidence.items(), key=lambda candidate: (-candidate[1], candidate[0])
        )
        expected += [
            (customer_id, rank, *candidate)
            for rank, candidate in enumerate(ranked[:3], 1)
        ]
    lines = [
        make_invoice_line(customer_id=customer_id, description=name)
        for customer_id, purchased in products_by_customer.items()
        for name in purchased
    ]
    recommendations_df = recommend(
        create_df(scattered, "invoice_lines", lines),
        create_local_df(
            scattered,
            rules,
            "antecedent array<string>, consequent array<string>, confidence double",
        ),
    )
    assert sorted(recommendations_df.collect()) == expected
