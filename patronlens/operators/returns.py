"""Match each return to its original sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.operators.cleaning import drop_missing, is_cancellation
from patronlens.operators.joins import lookup_join

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


def match_returns(lines: DataFrame) -> DataFrame:
    """As-of join each return to the latest sale of the same product to the same customer.

    The result has one row per customer, stock code and cancellation invoice. Ties go to the sale invoice that sorts
    first. ``over_returned`` is true if the total units returned against that sale exceed the units sold. The sale
    columns are null if there is no match. Only customer-product pairs with at least one return are shuffled.
    """
    valid_lines = drop_missing(
        lines, [*_CUSTOMER_PRODUCT_KEY, "invoice", "quantity", "invoice_date"]
    )
    transactions = valid_lines.filter(
        F.when(is_cancellation(), F.expr("quantity < 0")).otherwise(
            F.expr("quantity > 0")
        )
    )
    transactions = transactions.select(
        *_CUSTOMER_PRODUCT_KEY, "invoice", "invoice_date", "quantity"
    )
    candidates = lookup_join(
        transactions,
        transactions.filter("quantity < 0").select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
        "left_semi",
    )
    events = materialize(
        candidates.groupBy(*_CUSTOMER_PRODUCT_KEY, "invoice").agg(
            F.expr("min(invoice_date) AS at"), F.expr("sum(abs(quantity)) AS units")
        )
    )
    matched_returns = materialize(
        _forward_fill_sales(events).filter("returned > 0 AND sale IS NOT NULL")
    )
    return_totals = matched_returns.groupBy(*_CUSTOMER_PRODUCT_KEY, "sale").agg(
        F.sum("returned").alias("all_returned")
    )
    matches = lookup_join(
        matched_returns, return_totals, [*_CUSTOMER_PRODUCT_KEY, "sale"]
    )
    return lookup_join(
        events.filter(is_cancellation()),
        matches,
        [*_CUSTOMER_PRODUCT_KEY, "at"],
        "left",
    ).selectExpr(
        *_CUSTOMER_PRODUCT_KEY,
        "invoice",
        "at AS returned_at",
        "units AS returned_units",
        "sale.invoice AS sale_invoice",
        "sale.at AS sold_at",
        "sale.units AS sold_units",
        "all_returned > sale.units AS over_returned",
    )


def _forward_fill_sales(events: DataFrame) -> DataFrame:
    """Return the units ``returned`` and the most recent ``sale`` for each customer, product and timestamp.

    A single customer-product key may hold most of the events. To limit skew, one window fills within each day,
    and a second window, over one row per day, carries the last sale forward across days.
    """
    sale = F.when(~is_cancellation(), F.struct("invoice", "at", "units"))
    timeline = events.groupBy(
        *_CUSTOMER_PRODUCT_KEY, F.expr("date(at) AS day"), "at"
    ).agg(
        F.min(sale).alias("sale"),
        F.sum(F.when(is_cancellation(), F.col("units"))).alias("returned"),
    )
    daily_last_sales = timeline.groupBy(*_CUSTOMER_PRODUCT_KEY, "day").agg(
        F.expr("max_by(sale, sale.at) AS closing")
    )
    prior_days_window = (
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sales = daily_last_sales.select(
        *_CUSTOMER_PRODUCT_KEY,
        "day",
        F.last("closing", ignorenulls=True).over(prior_days_window).alias("carried"),
    )
    same_day_sale = F.last("sale", ignorenulls=True).over(
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEY, "day").orderBy("at")
    )
    latest_sale = F.coalesce(same_day_sale, "carried").alias("sale")
    return timeline.join(prior_sales, [*_CUSTOMER_PRODUCT_KEY, "day"]).select(
        *_CUSTOMER_PRODUCT_KEY, "at", "returned", latest_sale
    )
