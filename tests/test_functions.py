"""Tests for monetary, date and numeric column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from patronlens.execution import create_local_df
from patronlens.functions.dates import (
    timestamp_literal,
    month_start,
    strict_date,
    strict_timestamp,
    full_days_between,
)
from patronlens.functions.money import (
    decimal_total,
    exact_amount,
    exact_total,
    round_money,
    unrounded_total,
)
from patronlens.functions.numbers import (
    ratio_at_least,
    strict_id,
    strict_integer,
    strict_number,
)
from patronlens.functions.sql import double

PRICES = st.one_of(
    st.floats(-1e10, 1e10),
    st.decimals(-1000, 1000, places=2).map(float),
    st.decimals(-10, 10, places=4).map(lambda price: float(price + Decimal("0.00005"))),
)


def rounded(price: float) -> Decimal:
    return Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


@settings(deadline=None, max_examples=15, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(-10_000, 10_000), PRICES), min_size=20, max_size=60)
)
def test_money_expressions_match_decimal_arithmetic(spark, lines):
    df = create_local_df(spark, lines, "quantity bigint, price double")
    assert df.agg(decimal_total()).first()[0] == sum(
        quantity * rounded(price) for quantity, price in lines
    )
    expected = [
        (float(quantity * rounded(price)), float(rounded(price)))
        for quantity, price in lines
    ]
    assert [
        tuple(row) for row in df.select(exact_amount(), round_money("price")).collect()
    ] == expected


def test_totals_skip_missing_values(spark):
    df = create_local_df(
        spark,
        [(None, 1.0), (2, None), (2, float("nan"))],
        "quantity bigint, price double",
    )
    assert tuple(df.agg(exact_total(), unrounded_total()).first()) == (0, 0)


def test_unrounded_total_preserves_precision(spark):
    df = create_local_df(
        spark, [(1000, 0.00004), (3, 0.1)], "quantity bigint, price double"
    )
    assert tuple(df.agg(exact_total(), unrounded_total()).first()) == (
        0.3,
        pytest.approx(0.34),
    )


def test_summing_large_amounts_preserves_small_amounts(spark):
    lines = [(2**62, 100.0), (-(2**62), 100.0), (0, 1e300), (3, 0.1)]
    assert (
        create_local_df(spark, lines, "quantity bigint, price double")
        .agg(exact_total())
        .first()[0]
        == 0.3
    )
    single_row_df = create_local_df(spark, [(2, 1e20)], "quantity bigint, price double")
    assert tuple(
        single_row_df.agg(exact_total(), decimal_total(), F.max(exact_amount())).first()
    ) == (2e20, 2e20, 2e20)


@pytest.mark.parametrize("units", [10**15, 10**17, 2**63 - 2])
def test_large_amounts_are_exact(spark, units):
    df = create_local_df(
        spark, [(units + 1, 1.01), (-units, 1.01)], "quantity bigint, price double"
    )
    assert tuple(df.agg(exact_total(), decimal_total()).first()) == (
        1.01,
        Decimal("1.01"),
    )
    assert df.select(exact_amount()).first()[0] == float((units + 1) * Decimal("1.01"))


def test_total_includes_amounts_outside_decimal_range(spark):
    assert (
        create_local_df(spark, [(2, 1e300), (1, 5.0)], "quantity bigint, price double")
        .agg(exact_total())
        .first()[0]
        == 2e300
    )


def test_total_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        create_local_df(
            spark, [(2**42, 100.0)] * 300, "quantity bigint, price double"
        ).agg(exact_total()).collect()


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2011-12-09 12:50", "2011-12-11", 1),
        ("2011-12-09", "2011-12-11", 2),
        ("2011-12-11 00:00:00.000001", "2011-12-11", -1),
        ("2011-12-12", "2011-12-11", -1),
        ("2010-10-16 00:45", "2010-10-17 00:30", 0),
        ("2010-10-16 12:00", "2010-10-17 12:00", 1),
    ],
)
def test_full_days_between_rounds_down_and_ignores_daylight_saving(
    scattered, start, end, days
):
    assert (
        evaluate(
            scattered,
            full_days_between(timestamp_literal(start), timestamp_literal(end)),
        )
        == days
    )


def test_month_start_ignores_time_zone(scattered):
    midnight_df = scattered.range(1).select(timestamp_literal("2011-03-01").alias("at"))
    assert midnight_df.select(month_start("at")).first()[0] == date(2011, 3, 1)


# The invalid inputs are synthetic.
@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (
            strict_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2021-5-3", "2021", "0000-01-01", "2021-05-03\n"],
        ),
        (
            strict_timestamp,
            {"2011-01-01 23:59:59": datetime(2011, 1, 1, 23, 59, 59)},
            [
                "2011-01-01",
                "2011-01-01 24:00:00",
                "2011-01-01T10:00:00",
                "2011-01-01 10:00:00Z",
            ],
        ),
        (
            strict_integer,
            {"-7": -7, "+007": 7, str(2**63 - 1): 2**63 - 1},
            ["7.0", " 7", "1e3", str(2**63), "٣"],
        ),
        (
            strict_id,
            {"17850.0": 17850, str(2**62 + 1) + ".0": 2**62 + 1},
            ["17850.5", "17850.00", ".0", "guest"],
        ),
        (
            strict_number,
            {"2.55": 2.55, "-.5": -0.5, "1e-05": 1e-5},
            ["2,55", "NaN", "inf", "1e999", "5d", "0x1p3"],
        ),
    ],
)
def test_strict_parsers(spark, parse, valid, invalid):
    df = create_local_df(
        spark, [(text,) for text in [*valid, *invalid, "", None]], "text string"
    )
    assert dict(df.select("text", parse("text")).collect()) == valid | dict.fromkeys(
        [*invalid, "", None]
    )


def test_ratios_are_compared_exactly(spark):
    assert 0.07 * 100 > 7
    assert evaluate(spark, ratio_at_least(F.lit(7), F.lit(100), 0.07))
    assert not evaluate(spark, ratio_at_least(F.lit(10**18 - 1), F.lit(10**18), 1))


@pytest.mark.parametrize(
    "value", [0.1 + 0.2, -1e-300, 5e-324, 1e22, float("inf"), -float("inf"), None]
)
def test_double_literals_round_trip(spark, value):
    assert evaluate(spark, F.expr(double(value))) == value
