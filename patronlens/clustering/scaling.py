"""Min-max scaling, with bounds stored as plain numbers so they can be saved and applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import double, quoted
from patronlens.operators.cleaning import nan_to_null


def scaled_column_names(cols: Sequence[str]) -> list[str]:
    return [f"{name}_scaled" for name in cols]


@dataclass(frozen=True)
class Scaling:
    """A fitted min-max scaler holding the minimum and maximum of each column."""

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "Scaling":
        bounds_exprs = [
            f"array(double(min({quoted(name)})), double(max({quoted(name)})))"
            for name in cols
        ]
        return cls(
            dict(zip(cols, nan_to_null(df).selectExpr(*bounds_exprs).collect()[0]))
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<col>_scaled``, mapping the fitted minimum to 0 and maximum to 1, without clipping.

        A constant column scales to 0, whereas Spark's ``MinMaxScaler`` would give 0.5.
        """
        scaled_cols = {}
        for output_col, (name, (min_value, max_value)) in zip(
            scaled_column_names(self.bounds), self.bounds.items()
        ):
            input_col = quoted(name)
            if min_value == max_value:
                scaled_cols[output_col] = F.expr(f"IF({input_col} IS NULL, NULL, 0D)")
            else:
                scaled_cols[output_col] = F.expr(
                    f"({input_col} - {double(min_value)}) / {double(max_value - min_value)}"
                )
        return df.withColumns(scaled_cols)


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_scaled`` for each column, using bounds fitted on ``df`` itself."""
    return Scaling.fit(df, cols).apply(df)
