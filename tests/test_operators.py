"""Unit tests for operators, using small inputs whose results can be verified by hand."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from patronlens.execution import create_local_df
from patronlens.operators import (
    baskets,
    cleaning,
    joins,
    lifetime,
    outliers,
    profiling,
    rfm,
    snapshot,
    value,
)
from patronlens.operators.columns import normalize_columns, select_columns
from patronlens.operators.itemsets import mine_itemsets
from tests.made_up import NAN, make_snapshot_row, make_invoice_line
from tests.support import create_df, get_physical_plan

INVOICE_LINES = [
    make_invoice_line("1001", 2, "2011-11-01 10:00", 5.0, 1),
    make_invoice_line("1001", 1, "2011-11-01 10:00", 10.0, 1),
    make_invoice_line("1002", 4, "2011-12-09 12:50", 5.0, 1),
    make_invoice_line("C1003", -1, "2011-12-09 13:00", 5.0, 1),
    make_invoice_line("1004", 3, "2011-10-01 09:00", 10.0, 2),
    make_invoice_line("1005", 1, "2011-12-01 09:00", 0.0, 2),
    make_invoice_line("1006", 1, "2011-12-02 09:00", 7.0, None),
]


@pytest.fixture
def lines(spark):
    return create_df(spark, "invoice_lines", INVOICE_LINES)


def collect_sorted_tuples(df, *cols) -> list[tuple]:
    return sorted(
        (tuple(row) for row in df.select(*(cols or ["*"])).collect()), key=repr
    )


def test_normalizes_and_selects_columns(spark):
    raw_df = spark.createDataFrame(
        [("a", 1, 2.0)], ["StockCode", "Customer ID", "sum(price)"]
    )
    df = normalize_columns(raw_df, {"sum_price": "total"})
    assert df.columns == ["stock_code", "customer_id", "total"]
    assert select_columns(df, ["total"]).columns == ["total"]
    assert select_columns(df, ["total"], containing="_").columns == [
        "total",
        "stock_code",
        "customer_id",
    ]
    assert select_columns(df, numeric=True, exclude=["customer_id"]).columns == [
        "total"
    ]
    with pytest.raises(ValueError, match="distinct"):
        normalize_columns(df, {"total": "stock_code"})


def test_cancellation_filters_are_complementary(spark):
    df = create_df(
        spark,
        "invoice_lines",
        [make_invoice_line(invoice) for invoice in ("1", "C2", "3C", "c4", None)],
    )
    assert collect_sorted_tuples(cleaning.filter_cancellations(df), "invoice") == [
        ("3C",),
        ("C2",),
    ]
    assert collect_sorted_tuples(cleaning.exclude_cancellations(df), "invoice") == [
        ("1",),
        ("c4",),
        (None,),
    ]


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = create_df(
        spark,
        "invoice_lines",
        [
            make_invoice_line(price=price, description="")
            for price in (NAN, None, -1.0, 0.0, 2.0)
        ],
    )
    assert collect_sorted_tuples(cleaning.drop_missing(df), "price") == [
        (-1.0,),
        (0.0,),
        (2.0,),
    ]
    assert collect_sorted_tuples(
        cleaning.filter_positive(df, ["price", "quantity"]), "price"
    ) == [(2.0,)]
    assert (
        collect_sorted_tuples(cleaning.filter_positive(df, ["price"], above=2), "price")
        == []
    )
    assert collect_sorted_tuples(cleaning.filter_negative(df, "price"), "price") == [
        (-1.0,)
    ]


def test_invalid_dates_become_null_or_raise_in_strict_mode(spark):
    df = create_df(
        spark,
        "customer_snapshot",
        [make_snapshot_row(first=None, last="2021-02-30"), make_snapshot_row("b")],
    )
    assert collect_sorted_tuples(snapshot.parse_dates(df), "last_order_date") == [
        (None,),
        (date(2021, 5, 30),),
    ]
    assert snapshot.parse_dates(df, containing="first", strict=True).count() == 2
    with pytest.raises(SparkRuntimeException, match="not a date: 2021-02-30"):
        snapshot.parse_dates(df, strict=True).collect()


def test_drops_customers_with_zero_orders_or_spend(spark):
    rows = [
        make_snapshot_row("a"),
        make_snapshot_row("b", orders=(0.0, 0.0)),
        make_snapshot_row("c", spend=(5.0, -5.0)),
    ]
    rows.append(make_snapshot_row("d", spend=(NAN, 1.0)))
    active_df = snapshot.drop_inactive(
        snapshot.add_omnichannel_totals(create_df(spark, "customer_snapshot", rows))
    )
    assert collect_sorted_tuples(active_df, "master_id", "customer_value_total") == [
        ("a", 30.0),
        ("d", None),
    ]


def test_capping_compares_with_unrounded_limit_unless_round_first(spark):
    df = create_local_df(
        spark, [(v,) for v in (1, 2, 2, 3, 3, 3, 3, 4.3, 9)], "v double"
    )
    assert outliers.compute_outlier_limits(df, ["v"], 0.25, 0.75) == {
        "v": outliers.Limits(2, 3, 0.5, 4.5)
    }
    assert collect_sorted_tuples(
        outliers.cap_outliers(df, ["v"], 0.25, 0.75, flag="capped")
    )[-2:] == [(4, True), (4.3, False)]
    assert collect_sorted_tuples(
        outliers.cap_outliers(df, ["v"], 0.25, 0.75, round_first=True)
    )[-2:] == [(4,), (4,)]


def test_describe_matches_pandas(spark):
    pandas_df = pd.DataFrame(
        {
            "a.b": [1e9 + 1, 1e9 + 2, 1e9 + 2, NAN],
            "one": [NAN, 4, NAN, NAN],
            "none": NAN,
            "text": "x",
        }
    )
    actual = profiling.describe(
        spark.createDataFrame(
            pandas_df, "`a.b` double, one double, none double, text string"
        )
    )
    expected = pandas_df.describe().T
    assert actual.toPandas().set_index("column_name").loc[
        expected.index
    ].to_numpy() == pytest.approx(expected.to_numpy(), rel=1e-12, nan_ok=True)


def test_describe_is_empty_without_numeric_columns(lines):
    assert profiling.describe(lines.select("invoice", "country")).collect() == []


def test_counts_null_and_distinct_values(lines):
    assert tuple(profiling.count_nulls(lines).first()) == ("customer_id", 1, True)
    counts = profiling.count_distinct_values(lines, ["invoice", "customer_id"])
    assert collect_sorted_tuples(counts, "column_name", "distinct_count") == [
        ("customer_id", 2),
        ("invoice", 6),
    ]


def test_box_stats_with_one_outlier(spark):
    df = create_local_df(spark, [(v,) for v in (1, 2, 3, 4, 100)], "v double")
    assert collect_sorted_tuples(profiling.compute_box_stats(df, ["v"])) == [
        ("v", 2, 3, 4, 1, 4, 1)
    ]


def test_histogram_uses_decimal_bin_edges(spark):
    df = create_local_df(spark, [(i / 10,) for i in range(11)], "v double")
    assert [
        row.row_count
        for row in profiling.compute_histogram(df, ["v"], 10).orderBy("bin").collect()
    ] == [1] * 9 + [2]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 3), (2, 5), (3, 7), (None, 1)], (3, 1, 2, 1)),
        ([(1, 0.1), (2, 0.1), (3, 0.1)], (3, None, 0, 0.1)),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], (3, None, None, None)),
    ],
)
def test_linear_fit(spark, pairs, expected):
    actual = profiling.compute_linear_fit(
        create_local_df(spark, pairs, "x double, y double"), "x", "y"
    ).first()
    assert tuple(actual) == pytest.approx(expected)


def test_rfm_metrics_with_and_without_zero_price_lines(lines):
    columns = ("customer_id", *rfm.METRICS)
    assert collect_sorted_tuples(rfm.segment_customers(lines), *columns) == [
        (1, 1, 2, 40),
        (2, 9, 2, 30),
    ]
    assert collect_sorted_tuples(
        rfm.segment_customers(lines, positive_price=True), *columns
    ) == [(1, 1, 2, 40), (2, 70, 1, 30)]


def test_analysis_date_is_derived_or_set_by_as_of(spark, lines):
    assert lines.select(rfm.resolve_analysis_date(lines, "invoice_date")).first()[
        0
    ] == datetime(2011, 12, 11)
    assert collect_sorted_tuples(
        rfm.compute_rfm_metrics(lines, as_of="2011-12-09"), "customer_id", "recency"
    ) == [(1, -1), (2, 7)]
    customers = create_df(spark, "customer_snapshot", [make_snapshot_row()])
    assert collect_sorted_tuples(
        rfm.compute_snapshot_rfm_metrics(customers, as_of=date(2021, 7, 1)), "recency"
    ) == [(32,)]


def test_maps_all_25_rf_codes_to_segments(spark):
    expected_grid = """
        hibernating     hibernating          at_risk              at_risk          cant_loose_them
        hibernating     hibernating          at_risk              at_risk          cant_loose_them
        about_to_sleep  about_to_sleep       need_attention       loyal_customers  loyal_customers
        promising       potential_loyalists  potential_loyalists  loyal_customers  loyal_customers
        new_customers   potential_loyalists  potential_loyalists  champions        champions
    """
    scores = [
        (recency, frequency, 3) for recency in range(1, 6) for frequency in range(1, 6)
    ]
    codes = rfm.add_rfm_codes(
        create_local_df(
            spark, scores, "recency_score int, frequency_score int, monetary_score int"
        )
    )
    assert [
        segment
        for _, segment in collect_sorted_tuples(
            rfm.rfm_segments(codes), "rfm_score", "segment"
        )
    ] == expected_grid.split()
    custom_segments = rfm.rfm_segments(codes, {"5.": "recent"})
    assert collect_sorted_tuples(custom_segments, "rf_score", "segment")[19:21] == [
        ("45", "45"),
        ("51", "recent"),
    ]


def test_historical_value_scales_with_profit_margin(lines):
    assert collect_sorted_tuples(
        value.historical_value(lines), "customer_id", "cltv", "segment"
    ) == [(1, 160, "A"), (2, 90, "D")]
    assert collect_sorted_tuples(
        value.historical_value(lines, profit=0.2), "customer_id", "cltv"
    ) == [(1, 320), (2, 180)]


def test_lifetime_summary_has_only_repeat_customers(lines):
    assert collect_sorted_tuples(lifetime.summarize_lifetimes(lines)) == [
        (1, 38 / 7, 39 / 7, 2, 20)
    ]


def test_association_rules_allow_multi_item_consequents(spark):
    baskets_df = create_local_df(
        spark,
        [(list(items),) for items in ("abc", "ab", "", "c")],
        "products array<string>",
    )
    itemsets = mine_itemsets(baskets_df, min_support=0.25)
    rules = baskets.association_rules(itemsets)
    assert (
        itemsets.count(),
        rules.count(),
        rules.where("size(consequent) = 2").count(),
    ) == (7, 12, 3)
    metric_cases = [
        ("confidence", 1, 4),
        ("support", 0.5, 2),
        ("leverage", 0.2, 2),
        ("conviction", 9, 4),
    ]
    for metric, threshold, expected_count in metric_cases:
        assert (
            baskets.association_rules(itemsets, metric, threshold).count()
            == expected_count
        )


def test_min_support_is_inclusive(spark):
    baskets_df = create_local_df(
        spark, [(["a", "b"],)] * 6 + [(["a"],)] + [([],)] * 93, "products array<string>"
    )
    assert collect_sorted_tuples(
        mine_itemsets(baskets_df, min_support=0.07), "itemset", "baskets"
    ) == [(["a"], 7)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_match_plain_join(spark, scattered, how):
    for session, join_strategy in (
        (spark, "BroadcastHashJoin"),
        (scattered, "SortMergeJoin"),
    ):
        facts = session.range(300).selectExpr(
            "nullif(IF(id % 3 = 0, 1, id % 20), 5) AS k", "id DIV 2 AS payload"
        )
        lookup = session.range(20).selectExpr("id DIV 2 AS k", "id AS detail")
        joined = joins.lookup_join(facts, lookup, ["k"], how)
        assert collect_sorted_tuples(joined) == collect_sorted_tuples(
            facts.join(lookup, "k", how)
        ) and join_strategy in get_physical_plan(joined)


def test_filter_by_customer_ids_preserves_columns_without_duplicating_rows(
    spark, lines
):
    filtered_df = joins.filter_by_customer_ids(
        lines, create_local_df(spark, [(2,), (2,), (None,)], "customer_id bigint")
    )
    assert filtered_df.columns == lines.columns and collect_sorted_tuples(
        filtered_df, "invoice"
    ) == [("1004",), ("1005",)]
