"""DuckDB SQL fragments shared across job queries."""


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN to null in a double expression."""
    return f"if(isnan({expr}), NULL, {expr})"


LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

IS_COMPLETE = """
    invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
    AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
    AND customer_id IS NOT NULL AND country IS NOT NULL
"""
IS_BOOKED = f"{IS_COMPLETE} AND NOT contains(invoice, 'C')"
IS_PAID = f"{IS_BOOKED} AND quantity > 0 AND price > 0"

CLEANING_OUTCOME = f"""
    CASE WHEN NOT ({IS_COMPLETE}) THEN 'missing' WHEN contains(invoice, 'C') THEN 'cancelled'
         WHEN quantity <= 0 THEN 'bad_quantity' WHEN price <= 0 THEN 'bad_price' ELSE 'clean' END
"""

PRICE_OR_NULL = nan_to_null_sql("price")
AMOUNT = f"quantity::DECIMAL(19, 0) * {PRICE_OR_NULL}::DECIMAL(19, 4)"

SNAPSHOT_TOTALS = (
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
)
SNAPSHOT_DATES = (
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
)
ORDERS = nan_to_null_sql("order_num_total_ever_online + order_num_total_ever_offline")
SPEND = nan_to_null_sql(
    "customer_value_total_ever_online + customer_value_total_ever_offline"
)


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string, yielding null for malformed or invalid dates."""
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS DATE) END"


def whole_days_sql(start: str, end: str) -> str:
    return f"floor(date_diff('microsecond', ({start})::TIMESTAMP, ({end})::TIMESTAMP) / 86400000000)::BIGINT"


def quantile_bin_sql(expr: str, num_bins: int, partition_clause: str = "") -> str:
    """Return SQL for a value's quantile bin: 1 plus the number of interior quantiles below the value.

    Quantile p is below a value if more than p(n - 1) values are smaller than that value.
    """
    smaller_count = f"(rank() OVER ({partition_clause} ORDER BY {expr} NULLS LAST) - 1)"
    max_index = f"(count({expr}) OVER ({partition_clause}) - 1)"
    quantiles_below = " + ".join(
        f"({num_bins} * {smaller_count} > {j} * {max_index})::INT"
        for j in range(1, num_bins)
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN 1 + {quantiles_below} END"


def limit(
    expr: str,
    side: str,
    lower: float = 0.01,
    upper: float = 0.99,
    over: str = "OVER ()",
) -> str:
    """Return SQL for a column's lower (``side="low"``) or upper (``side="up"``) outlier limit."""
    low, high = (
        f"quantile_cont({nan_to_null_sql(expr)}::DOUBLE, {p}) {over}"
        for p in (lower, upper)
    )
    return (
        f"({low} - 1.5 * ({high} - {low}))"
        if side == "low"
        else f"({high} + 1.5 * ({high} - {low}))"
    )


def capped(expr: str) -> str:
    """Return SQL that replaces values outside the outlier limits with the rounded limits."""
    lower_limit = limit(expr, "low")
    upper_limit = limit(expr, "up")
    return f"""
        CASE WHEN isnan({expr}) THEN NULL WHEN {expr} < {lower_limit} THEN round_even({lower_limit}, 0)
             WHEN {expr} > {upper_limit} THEN round_even({upper_limit}, 0) ELSE {expr} END
    """


def summary_stats_sql(
    expr: str, percents: tuple[int, ...] = (5, 10, 25, 50, 75, 90, 95, 99)
) -> str:
    """Return SQL aggregates for a column's mean, standard deviation, min, percentiles and max."""
    percentiles = ", ".join(
        f"quantile_cont({expr}, {percent / 100}) AS p{percent:02d}"
        for percent in percents
    )
    mean_and_stddev = f"avg({expr}) AS mean, stddev_samp({expr}) AS std_dev"
    return f"{mean_and_stddev}, min({expr}) AS min_value, {percentiles}, max({expr}) AS max_value"
