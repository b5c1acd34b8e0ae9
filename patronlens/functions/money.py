"""Deterministic money arithmetic that does not depend on row order.

Floating-point sums vary with partitioning, which can move a customer across a quantile boundary. Decimal
sums are exact but cost about ten times as much per row. Amounts are therefore summed as two 64-bit
integers, whole cents and hundredths of a cent, and converted to decimal only once per group.

The integers hold totals up to 9e16; beyond that Spark raises an overflow error. Individual amounts of 9e14 or more
are summed separately as decimals, which is also exact. Amounts of 1e32 or more, including infinity, fit no exact
type. They are summed as doubles, so that a corrupt row shows up in its total instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _can_round_as_double_sql(amount: str) -> str:
    """Return a SQL predicate for amounts far enough from a tie to round to four decimals in double arithmetic."""
    return f"abs({amount}) < 1e9 AND abs(({amount}) * 1e4 - rint(({amount}) * 1e4)) < 0.25D"


def _scaled_price_sql(price: str) -> str:
    return (
        f"IF({_can_round_as_double_sql(price)}, CAST(rint(({price}) * 1e4) AS BIGINT),"
        f" try_cast(try_cast({price} AS DECIMAL(19, 4)) * 10000 AS BIGINT))"
    )


def _decimal_amount_sql(quantity: str, price: str) -> str:
    return f"try_multiply({quantity}, try_cast({price} AS DECIMAL(38, 4)))"


def _amount_sums_sql(quantity: str, price: str) -> tuple[str, str]:
    """Return two SQL aggregates: the exact decimal sum, and the double sum of amounts that overflow a decimal."""
    abs_amount = f"abs(({quantity}) * ({price}))"
    in_range_quantity = f"IF({abs_amount} < 9e14, {quantity}, 0)"
    scaled_price = _scaled_price_sql(price)
    cents_sum = (
        f"CAST(sum({in_range_quantity} * ({scaled_price} DIV 100)) AS DECIMAL(20, 0))"
    )
    subcent_sum = f"sum({in_range_quantity} * ({scaled_price} % 100))"
    large_sum = f"sum({_decimal_amount_sql(quantity, price)}) FILTER (WHERE {abs_amount} >= 9e14 AND {abs_amount} < 1e32)"
    overflow_sum = f"sum(IF({abs_amount} >= 1e32 AND NOT isnan({abs_amount}), ({quantity}) * ({price}), 0D))"
    return (
        f"(coalesce(({cents_sum} * 100 + {subcent_sum}) * 0.0001, 0) + coalesce({large_sum}, 0))",
        f"coalesce({overflow_sum}, 0)",
    )


def exact_total(quantity: str = "quantity", price: str = "price") -> Column:
    """Aggregate: sum quantity times price, with the price rounded half up to four decimals.

    Both arguments are SQL expressions. Rows where either is null or NaN are ignored, and a group
    with no other rows returns 0. The result is the double nearest to the exact sum.
    """
    exact_sum, overflow_sum = _amount_sums_sql(quantity, price)
    return F.expr(f"double({exact_sum}) + {overflow_sum}")


def decimal_total(quantity: str = "quantity", price: str = "price") -> Column:
    """Aggregate: compute :func:`exact_total` as a decimal, for subtotals that are summed again later."""
    exact_sum, overflow_sum = _amount_sums_sql(quantity, price)
    return F.expr(
        f"CAST({exact_sum} + CAST({overflow_sum} AS DECIMAL(38, 4)) AS DECIMAL(38, 4))"
    )


def unrounded_total(quantity: str = "quantity", price: str = "price") -> Column:
    """Aggregate: like :func:`exact_total`, but without rounding the price to four decimals."""
    remainder = f"({quantity}) * (({price}) - {_scaled_price_sql(price)} / 1e4)"
    return exact_total(quantity, price) + F.expr(f"coalesce(sum({remainder}), 0)")


def exact_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Multiply a line item's quantity by its rounded price. Equal amounts produce identical doubles."""
    product = f"double({quantity}) * {_scaled_price_sql(price)}"
    decimal_product = f"double({_decimal_amount_sql(quantity, price)})"
    return F.expr(
        f"IF(abs({product}) < 9e15, {product} / 1e4 + 0D, coalesce({decimal_product}, ({quantity}) * ({price})))"
    )


def round_money(amount: str) -> Column:
    """Round a SQL expression of type double half up to four decimals."""
    return F.expr(
        f"IF({_can_round_as_double_sql(amount)}, rint(({amount}) * 1e4) / 1e4 + 0D, round({amount}, 4))"
    )
