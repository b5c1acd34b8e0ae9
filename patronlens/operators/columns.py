"""Column selection and renaming."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from patronlens.functions.sql import quoted


def _to_snake_case(name: str) -> str:
    return (
        re.sub(r"\W+", "_", re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name))
        .strip("_")
        .lower()
    )


def normalize_columns(
    df: DataFrame, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert every column name to snake_case, then apply ``rename``.

    For example, ``StockCode`` -> ``stock_code``, ``Customer ID`` -> ``customer_id``, ``sum(price)`` -> ``sum_price``.
    """
    names = [(rename or {}).get(name, name) for name in map(_to_snake_case, df.columns)]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Columns {df.columns} do not have distinct normalized names: {names}."
        )
    return df.toDF(*names)


def column_names(
    df: DataFrame,
    containing: str = "",
    numeric: bool = False,
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the column names that contain a substring, optionally restricted to numeric columns."""
    return [
        field.name
        for field in df.schema
        if containing in field.name
        and field.name not in exclude
        and (not numeric or isinstance(field.dataType, NumericType))
    ]


def select_columns(
    df: DataFrame,
    names: Sequence[str] = (),
    containing: str = "",
    numeric: bool = False,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Select the columns in ``names``, followed by those matched by substring or data type."""
    use_filters = containing or numeric or not names
    matched_cols = (
        column_names(df, containing, numeric, [*names, *exclude]) if use_filters else []
    )
    return df.select(
        *[quoted(name) for name in [*names, *matched_cols] if name not in exclude]
    )
