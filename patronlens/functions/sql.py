"""SQL identifier and literal helpers, for formulas that read better as a single SQL expression."""

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_names``, ignoring case."""
    name = f"_{base_name}"
    lowercase_names = {existing.lower() for existing in existing_names}
    while name in lowercase_names:
        name += "_"
    return name


def double(value: float | None) -> str:
    """Format a value as a SQL literal that parses back to exactly the same double."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )
