"""DuckDB SQL for the scaled clustering features. The clustering algorithms have no SQL equivalent."""

from patronlens.plans.segmentation_sql import INVOICE_SEGMENTS

_SCALED_COLUMNS = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0), 0)"
    f" AS {name}_scaled"
    for name in ("recency", "frequency", "monetary")
)


def scaled_metrics_sql(customers_query: str) -> str:
    return f"SELECT customer_id, {_SCALED_COLUMNS} FROM ({customers_query})"


SCALED_METRICS = scaled_metrics_sql(INVOICE_SEGMENTS)
