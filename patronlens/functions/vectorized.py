"""Apply NumPy functions to numeric columns, one Arrow batch at a time."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.sql import quoted


def apply_vectorized(
    function: Callable[[np.ndarray], np.ndarray], cols: Sequence[str | Column]
) -> Column:
    """Compute a double column with ``function``, which receives an array with one row per input column.

    Rows with a null or NaN input are not passed to the function and return null.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        inputs = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        is_valid = ~np.isnan(inputs).any(axis=0)
        results = np.zeros(len(is_valid))
        results[is_valid] = function(inputs[:, is_valid])
        return pa.array(results, mask=~is_valid)

    double_cols = [
        (F.col(quoted(col)) if isinstance(col, str) else col).cast("double")
        for col in cols
    ]
    return F.arrow_udf(apply, "double")(*double_cols)
