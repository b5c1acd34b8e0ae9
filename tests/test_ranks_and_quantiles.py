"""Test distributed ranking and quantile operators against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.execution import create_local_df
from patronlens.operators import quantiles, ranking
from patronlens.operators.binning import (
    position_bin,
    quantile_bins,
    require_distinct_quantiles,
)
from patronlens.operators.quantiles import compute_exact_quantiles
from tests.support import get_physical_plan

PROBABILITIES = [0, 0.01, 0.2, 0.5, 0.99, 1]

VALUES = st.one_of(
    st.floats(-1e100, 1e100),
    st.integers(-3, 3).map(float),
    st.integers(0, 50).map(lambda step: 1e9 + step * 2**-23),
)


def create_values_df(spark, values):
    return create_local_df(spark, list(enumerate(values)), "id bigint, v double")


def collect_column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("id").collect()]


@settings(deadline=None, max_examples=12, derandomize=True, database=None)
@given(st.lists(VALUES, min_size=1, max_size=80))
def test_quantiles_match_numpy(spark, values):
    actual = compute_exact_quantiles(
        create_values_df(spark, [*values, None, float("nan")]), ["v"], PROBABILITIES
    )["v"]
    assert actual == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-12, abs=1e-12 * max(map(abs, values))
    )


@pytest.mark.parametrize(
    "formula",
    [
        "1e9 + id * pow(2, -23)",
        "IF(id % 3 = 0, 7, id / 1e4)",
        "(id - 150000) * 4.9e-324",
        "-exp(id / 1000)",
    ],
    ids=["neighbouring doubles", "hot value", "subnormal", "wide range"],
)
def test_order_statistics_are_exact_with_bounded_histograms(
    spark, monkeypatch, formula
):
    buckets_per_pass = []
    original_count_buckets = quantiles._count_buckets

    def count_buckets_spy(*args):
        histograms = original_count_buckets(*args)
        buckets_per_pass.append(
            sum(len(buckets["low"]) for buckets in histograms.values())
        )
        return histograms

    monkeypatch.setattr(quantiles, "_count_buckets", count_buckets_spy)
    df = spark.range(300_000).selectExpr(f"double({formula}) AS v")
    ranks = [0, 17, 100_001, 123_456, 299_999]
    (stats,) = quantiles.compute_order_statistics(
        quantiles.unpivot_values(df, ["v"]), 1, lambda count: ranks
    )
    assert stats.at_rank == dict(
        zip(ranks, np.sort(df.toArrow()["v"].to_numpy())[ranks])
    )
    assert len(buckets_per_pass) <= 5 and max(buckets_per_pass) < 80_000


def test_quantiles_handle_all_null_and_infinite_values(spark):
    assert compute_exact_quantiles(create_values_df(spark, [None]), ["v"], [0.5]) == {
        "v": None
    }
    infinite_df = create_values_df(spark, [-float("inf"), 1.0, float("inf")])
    assert compute_exact_quantiles(infinite_df, ["v"], [0, 0.5, 1]) == {
        "v": [-float("inf"), 1, float("inf")]
    }


def test_quantile_bins_assign_ties_to_same_bin(spark):
    binned_df = quantile_bins(
        create_values_df(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8, None, float("nan")]),
        ["v"],
        5,
    )
    assert collect_column(binned_df, "v_bin") == [
        1,
        1,
        1,
        1,
        3,
        3,
        4,
        4,
        5,
        5,
        None,
        None,
    ]


def test_duplicate_bin_edges_leave_bins_empty_or_raise(spark):
    ties_df = create_values_df(spark, [1, 1, 1, 1, 2, 3])
    assert collect_column(
        quantile_bins(ties_df, ["v"], 5, list("abcde")), "v_bin"
    ) == list("aaaade")
    require_distinct_quantiles(ties_df, ["id"], 5)
    with pytest.raises(ValueError, match="not distinct"):
        require_distinct_quantiles(ties_df, ["v"], 5)


@pytest.fixture(scope="module")
def skewed():
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "warm", "cool", None], 3000, p=[0.7, 0.2, 0.05, 0.05])
    values = rng.integers(0, 400, 3000) / 4
    ties = rng.poisson(0.5, 3000)
    return pd.DataFrame({"id": range(3000), "g": groups, "v": values, "ties": ties})


def test_quantile_bins_match_pandas_globally_and_per_group(scattered, skewed):
    df = scattered.createDataFrame(skewed)
    assert (
        collect_column(quantile_bins(df, ["v"], 4), "v_bin")
        == (pd.qcut(skewed.v, 4, labels=False) + 1).tolist()
    )
    per_group = skewed.groupby("g", dropna=False).v.transform(
        lambda values: pd.qcut(values, 4, labels=False) + 1
    )
    assert (
        collect_column(quantile_bins(df, ["v"], 4, by=["g"]), "v_bin")
        == per_group.tolist()
    )


def test_row_numbers_match_pandas_globally_and_per_group(scattered, skewed):
    df = scattered.createDataFrame(skewed).repartition(4)
    global_df = ranking.add_row_number(df, ["ties", "id"])
    assert (
        collect_column(global_df, "position")
        == skewed.ties.rank(method="first").tolist()
    )
    assert "Window" not in get_physical_plan(global_df)
    groups = skewed.groupby("g", dropna=False).ties
    ranked_df = ranking.add_row_number(df, ["ties", "id"], ["g"], size="n")
    assert collect_column(ranked_df, "position") == groups.rank(method="first").tolist()
    assert collect_column(ranked_df, "n") == groups.transform("size").tolist()


def test_position_bin_matches_pandas(spark):
    positions_df = spark.range(2, 60).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS place"
    )
    binned_df = positions_df.orderBy("n", "place").select(position_bin("place", "n", 5))
    expected = [
        label + 1
        for n in range(2, 60)
        for label in pd.qcut(np.arange(1, n + 1), 5, labels=False)
    ]
    assert [row[0] for row in binned_df.collect()] == expected


def test_sort_and_top_k_break_ties_and_put_nulls_last(spark):
    df = create_values_df(spark, [2, None, 5, 2, 1])
    assert [row.id for row in ranking.sort_by(df, "v", ["id"]).collect()] == [
        2,
        0,
        3,
        4,
        1,
    ]
    assert ranking.top_k(df, "v", 9, ["id"]).select("place", "id").collect() == [
        (1, 2),
        (2, 0),
        (3, 3),
        (4, 4),
    ]
    head_tail_df = ranking.head_tail(df, ["v", "id"], n=2).select("side", "place", "id")
    assert head_tail_df.collect() == [
        ("head", 1, 4),
        ("head", 2, 0),
        ("tail", 1, 1),
        ("tail", 2, 2),
    ]


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 3 AS g", "id % 7 AS v")
    assert "TakeOrderedAndProject" in get_physical_plan(
        ranking.top_k(df, "v", 3, ["id"])
    )
    assert "Partial" in get_physical_plan(
        ranking.top_k_per_group(df, ["g"], "v", 3, ["id"])
    )


def test_running_totals_match_pandas_globally_and_per_group(scattered, skewed):
    df = scattered.createDataFrame(skewed).repartition(4)
    assert (
        collect_column(ranking.add_running_total(df, "ties", ["id"]), "total")
        == skewed.ties.cumsum().tolist()
    )
    per_group = skewed.groupby("g", dropna=False).ties.cumsum()
    assert (
        collect_column(ranking.add_running_total(df, "ties", ["id"], ["g"]), "total")
        == per_group.tolist()
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_sort_with_row_number_orders_rows_without_extra_range_partitioning(
    scattered, size
):
    df = scattered.range(size).selectExpr("id", "if(id % 3 = 0, 50, id % 101) AS v")
    ranked_df = ranking.sort_with_row_number(df, ranking.descending_order("v", ["id"]))
    expected = sorted(df.collect(), key=lambda row: (-row.v, row.id))
    assert ranked_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]
    assert "rangepartitioning" not in get_physical_plan(ranked_df)
