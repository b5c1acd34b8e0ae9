"""Binning by exact quantiles.

A value's bin is 1 plus the number of inner quantiles strictly below it. Unlike with ``ntile``, equal values
always share a bin, and duplicate quantiles leave some bins empty.

No observed value lies between an interpolated quantile and the nearest value below it. That value is therefore
used as the cut point, so rounding errors cannot move a row to another bin.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import double, quoted
from patronlens.operators.joins import lookup_join
from patronlens.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
    unpivot_values,
)
from patronlens.operators.ranking import add_running_total


class QuantileBins:
    """Cut points that divide each of ``cols`` into ``q`` bins, computed globally or per ``by`` group.

    ``df`` is scanned several times, so it should be materialized.
    """

    def __init__(
        self, df: DataFrame, cols: Sequence[str], q: int, by: Sequence[str] = ()
    ):
        if q < 2:
            raise ValueError(f"There must be at least two bins, got {q}.")
        self.cols, self.q, self.by = cols, q, by
        self._cuts = self._group_cuts(df) if by else self._overall_cuts(df)

    def apply(self, df: DataFrame, labels: Sequence[Any] | None = None) -> DataFrame:
        """Add ``<col>_bin`` with the 1-based bin number or its entry in ``labels``. Missing values get null."""
        if labels is not None and len(labels) != self.q:
            raise ValueError(f"{self.q} bins need {self.q} labels, got {len(labels)}.")
        bins = {}
        for col_index, name in enumerate(self.cols):
            value, cut_offset = f"double({quoted(name)})", col_index * (self.q - 1)
            cuts_exceeded = " + ".join(
                f"int({value} > _cuts[{cut_offset + j}])" for j in range(self.q - 1)
            )
            bin_index = F.expr(f"IF(isnan({value}), NULL, {cuts_exceeded})")
            bins[f"{name}_bin"] = (
                bin_index + 1
                if labels is None
                else F.get(F.lit(list(labels)), bin_index)
            )
        if self.by:
            with_cuts = lookup_join(
                df.select("*", self._group()), self._cuts, ["_group"], "left"
            )
        else:
            with_cuts = df.withColumn("_cuts", self._cuts)
        return with_cuts.withColumns(bins).drop("_cuts", "_group")

    def _group(self) -> Column:
        """Build a null-safe join key from the group columns. Nulls compare equal inside a struct."""
        return F.struct(*self.by).alias("_group")

    def _overall_cuts(self, df: DataFrame) -> Column:
        def get_cut_ranks(count: int) -> list[int]:
            return [(count - 1) * j // self.q for j in range(1, self.q)]

        order_stats = compute_order_statistics(
            unpivot_values(df, self.cols), len(self.cols), get_cut_ranks
        )
        cuts = [
            double(series.at_rank.get(rank))
            for series in order_stats
            for rank in get_cut_ranks(series.count)
        ]
        return F.expr(f"array({', '.join(cuts)})")

    def _group_cuts(self, df: DataFrame) -> DataFrame:
        """Compute per-group cut points from cumulative counts, as a DataFrame since they may be too many to collect."""
        values = unpivot_values(df, self.cols, self.by)
        value_counts = values.groupBy(*self.by, "series", "value").agg(
            F.sum("weight").alias("weight")
        )
        cumulative = add_running_total(
            value_counts,
            "weight",
            ["value"],
            [*self.by, "series"],
            total="reached",
            size="size",
        )
        conditions = [
            f"(size - 1) * {j} DIV {self.q} BETWEEN reached - weight AND reached - 1"
            for j in range(1, self.q)
        ]
        cuts = [
            f"max(IF(series = {i} AND {cond}, value, NULL))"
            for i in range(len(self.cols))
            for cond in conditions
        ]
        per_group = cumulative.groupBy(*self.by).agg(
            F.expr(f"array({', '.join(cuts)}) AS _cuts")
        )
        return per_group.select(self._group(), "_cuts")


def quantile_bins(
    df: DataFrame,
    cols: Sequence[str],
    q: int,
    labels: Sequence[Any] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_bin`` for each column, using the quantiles of ``df`` overall or of each ``by`` group."""
    return QuantileBins(df, cols, q, by).apply(df, labels)


def position_bin(position: str, size: str, q: int) -> Column:
    """Return the quantile bin of a position in the range 1 to ``size``, using integer arithmetic."""
    cuts_exceeded = [
        f"CAST({q} * ({position} - 1) > {j} * ({size} - 1) AS INT)" for j in range(1, q)
    ]
    return F.expr(" + ".join(["1", *cuts_exceeded]))


def require_distinct_quantiles(df: DataFrame, cols: Sequence[str], q: int) -> None:
    """Raise ``ValueError`` if ties in a column produce duplicate edges for its ``q`` bins."""
    for name, edges in compute_exact_quantiles(
        df, cols, [Fraction(j, q) for j in range(q + 1)]
    ).items():
        if edges and len(set(edges)) < len(edges):
            raise ValueError(f"The bin edges of {name} are not distinct: {edges}.")
