"""Grid binning of points in the unit cube.

Binning is a single aggregation over all points. The coarsest grid has 35 cells per axis, so no two points
in a cell are more than 0.05 apart, and each further level halves the cell width. A finer grid is used only
if its number of non-empty cells cannot exceed the size of the coarsest grid, regardless of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.functions.sql import quoted

_CELLS_PER_AXIS = 35
_MAX_DIMENSIONS = 3
_MAX_LEVEL = 56
MAX_CELLS = _CELLS_PER_AXIS**_MAX_DIMENSIONS


def round_float_noise(values: np.ndarray) -> np.ndarray:
    """Round off the low-order bits of floating-point sums, which vary with task completion order."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(np.rint(np.ldexp(mantissa, 36)), exponent - 36)


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, cols: Sequence[str]
) -> np.ndarray:
    """Stack Arrow columns into an array of shape (n_cols, n_rows)."""
    return np.stack([table[name].to_numpy() for name in cols])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two point sets, each of shape (n_dims, n_points)."""
    total = np.zeros((left.shape[1], right.shape[1]))
    for left_coords, right_coords in zip(left, right):
        difference = left_coords[:, None] - right_coords
        total += np.square(difference, out=difference)
    return total


def find_nearest_centres(
    centres: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre (lowest on ties) and the squared distance to it.

    Processing one centre at a time keeps the batch of points in the CPU cache.
    """
    labels = np.zeros(points.shape[1], dtype=np.int32)
    min_distances = np.full(points.shape[1], np.inf)
    for label, centre in enumerate(centres.T):
        distances = sum(
            np.square(coords - centre_coord)
            for coords, centre_coord in zip(points, centre)
        )
        np.maximum(labels, (distances < min_distances) * np.int32(label), out=labels)
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


@dataclass(frozen=True)
class Grid:
    """A uniform grid over ``cols``. If ``key`` is set, each cell also records the minimum of that column."""

    cols: Sequence[str]
    key: str | None = None
    level: int = 0

    def __post_init__(self):
        if not 1 <= len(self.cols) <= _MAX_DIMENSIONS:
            raise ValueError(
                f"Clustering takes 1 to {_MAX_DIMENSIONS} columns, got {list(self.cols)}."
            )

    def names(self, prefix: str) -> list[str]:
        return [f"_{prefix}_{axis}" for axis in range(len(self.cols))]

    def cell(self) -> dict[str, Column]:
        """Return expressions for a point's cell index, one integer column per axis."""
        n_bins = _CELLS_PER_AXIS << self.level
        indices = [
            F.expr(
                f"least(floor(greatest({quoted(name)}, 0) * {n_bins}), {n_bins - 1})"
            )
            for name in self.cols
        ]
        return dict(zip(self.names("cell"), indices))

    def pool(self, points: DataFrame) -> "Cells":
        axes = [quoted(name) for name in self.cols]
        aggregates = [
            "count(*) AS _weight",
            " AND ".join(f"min({axis}) = max({axis})" for axis in axes)
            + " AS _single_point",
            f"bool_and(({' AND '.join(f'{axis} BETWEEN 0 AND 1' for axis in axes)}) IS TRUE) AS _inside",
            *[f"avg({axis}) AS {name}" for axis, name in zip(axes, self.names("mean"))],
            *[
                f"double(min({axis})) AS {name}"
                for axis, name in zip(axes, self.names("least"))
            ],
            *([f"min({quoted(self.key)}) AS _key"] if self.key else []),
        ]
        group_cols = self.names("cell")
        cells_df = (
            points.withColumns(self.cell())
            .groupBy(*group_cols)
            .agg(*map(F.expr, aggregates))
        )
        table = cells_df.toArrow().sort_by([(name, "ascending") for name in group_cols])
        if not table["_inside"].to_numpy().all():
            raise ValueError(
                f"Columns {list(self.cols)} must be scaled to between 0 and 1, with no value missing."
            )
        return Cells(self, table)


class Cells:
    """The non-empty cells of a grid, in deterministic order, with their weights and means."""

    def __init__(self, grid: Grid, table: pa.Table):
        self.grid = grid
        self.table = table
        is_single_point = table["_single_point"].to_numpy()
        self.exact = bool(is_single_point.all())
        self.weights = table["_weight"].to_numpy()
        means = round_float_noise(columns_to_matrix(table, grid.names("mean")))
        self.means = np.where(
            is_single_point, columns_to_matrix(table, grid.names("least")), means
        )

    def __len__(self) -> int:
        return len(self.table)

    def finer_grid(self, max_levels: int) -> Grid | None:
        """Return a grid up to ``max_levels`` finer that is guaranteed to stay within ``MAX_CELLS`` non-empty cells.

        Returns None if there is no such grid or the cells are already exact.
        """
        for step in range(
            0 if self.exact else min(max_levels, _MAX_LEVEL - self.grid.level), 0, -1
        ):
            if len(self) << (step * len(self.grid.cols)) <= MAX_CELLS:
                return replace(self.grid, level=self.grid.level + step)
        return None


def aggregate_to_min_cells(points: DataFrame, grid: Grid, min_cells: int) -> Cells:
    """Bin on successively finer grids until each distinct point has its own cell or there are ``min_cells`` cells."""
    cells = grid.pool(points)
    while 0 < len(cells) < min_cells and (
        finer_grid := cells.finer_grid((min_cells // len(cells)).bit_length())
    ):
        cells = finer_grid.pool(points)
    return cells
