"""Tests that basket aggregation keeps the number of rows per task bounded as the input grows."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patronlens import execution
from patronlens.operators.baskets import baskets
from patronlens.plans import market_baskets
from tests.made_up import make_invoice_line
from tests.support import create_df, write_tables


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write 300 invoices, each with two cup lines, a saucer line and a returned spoon, and return the data directory."""
    items = [("cup", 1), ("saucer", 2), ("spoon", 1), ("cup", 1), ("spoon", -1)]
    lines = [
        make_invoice_line(
            invoice=str(invoice_number),
            description=name,
            quantity=quantity,
            country=market_baskets.HOME_MARKET,
        )
        for invoice_number in range(300)
        for name, quantity in items
    ]
    return str(write_tables(tmp_path_factory.mktemp("shop"), {"invoice_lines": lines}))


@pytest.fixture
def stored_plans(monkeypatch):
    plans = []

    def capture_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        plans.append(
            (
                writer._df.inputFiles(),
                writer._df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def assert_no_aggregation_in_scan_stage(plans, data_dir):
    (scan_plan,) = [
        plan for files, plan in plans if any(data_dir in path for path in files)
    ]
    assert "Aggregate" not in scan_plan.rpartition("Exchange")[2]


def test_mines_rules_without_aggregating_in_scan_stage(spark, shop, stored_plans):
    rules_df = market_baskets.basket_rules(spark, shop).select(
        "antecedent", "consequent", "lift"
    )
    assert sorted(rules_df.collect()) == [
        (["cup"], ["saucer"], 1),
        (["saucer"], ["cup"], 1),
    ]
    assert_no_aggregation_in_scan_stage(stored_plans, shop)


def test_mines_itemsets_without_aggregating_in_scan_stage(spark, shop, stored_plans):
    itemsets_df = market_baskets.frequent_itemsets(spark, shop).select(
        "itemset", "baskets"
    )
    assert sorted(itemsets_df.collect()) == [
        (["cup"], 300),
        (["cup", "saucer"], 300),
        (["saucer"], 300),
    ]
    assert_no_aggregation_in_scan_stage(stored_plans, shop)


def test_partition_count_scales_with_row_count(spark, shop, monkeypatch):
    monkeypatch.setattr(execution, "_ROWS_PER_TASK", 50)
    rows = (
        market_baskets.invoice_baskets(spark, shop)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row.products for row in rows] == [["cup", "saucer"]] * 300
    assert len({row.task for row in rows}) >= 30


def get_shuffle_keys(df):
    """Return the partitioning columns of each shuffle in the plan, in reverse execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+\((.*?)\)", plan)
    ]


def test_unskewed_invoices_use_a_single_shuffle(spark, shop, monkeypatch):
    monkeypatch.setattr("patronlens.operators.baskets.partitions_for", lambda *_: 3)
    baskets_df = market_baskets.invoice_baskets(spark, shop)
    assert get_shuffle_keys(baskets_df) == [["invoice"]]
    assert baskets_df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize(
    ("copies", "shuffles"),
    [
        (1, [["country", "invoice"]]),
        (400, [["country", "invoice"], ["country", "invoice", "description"]]),
    ],
)
def test_only_skewed_invoice_adds_a_shuffle_and_edge_case_results_match(
    spark, monkeypatch, copies, shuffles
):
    monkeypatch.setattr("patronlens.operators.baskets.partitions_for", lambda *_: 4)
    edge_cases = [
        ("cup", 1),
        ("cup", 1),
        ("cup", None),
        ("jug", None),
        ("spoon", 2),
        ("spoon", -2),
        ("", 1),
        (None, 1),
    ]
    items = [("north", "odd", name, quantity) for name, quantity in edge_cases] * copies
    items += [
        ("south", "odd", "cup", -1),
        (None, "odd", "cup", 1),
        ("north", None, "cup", 1),
        ("north", "", None, 1),
    ]
    items += [
        ("north", str(invoice_number), "cup", 1) for invoice_number in range(1000)
    ]
    lines = [
        make_invoice_line(
            country=row[0], invoice=row[1], description=row[2], quantity=row[3]
        )
        for row in items
    ]
    baskets_df = baskets(create_df(spark, "invoice_lines", lines), by=["country"])
    assert get_shuffle_keys(baskets_df) == shuffles
    expected = [
        ("north", str(invoice_number), ["cup"]) for invoice_number in range(1000)
    ]
    assert sorted(baskets_df.collect()) == sorted(
        [*expected, ("north", "odd", ["", "cup"]), ("south", "odd", [])]
    )


def test_returns_no_baskets_without_valid_lines(spark):
    assert (
        baskets(
            create_df(spark, "invoice_lines", [make_invoice_line(invoice=None)])
        ).collect()
        == []
    )
