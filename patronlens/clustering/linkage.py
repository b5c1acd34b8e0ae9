"""Average-linkage hierarchical clustering.

Linking individual customers would require all pairwise distances. Instead, Spark bins them into leaves,
with each customer within 0.05 of their leaf's mean, and the leaves are linked with their sizes as weights.
With at most ``exact_points`` distinct points, each gets its own leaf and the hierarchy is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.clustering.grid import Grid, aggregate_to_min_cells, squared_distances
from patronlens.execution import create_local_df

# Maximum number of distances cached between merges (256 MB).
_KEPT_DISTANCES = 1 << 25


@dataclass(frozen=True)
class Merge:
    """A merge of two clusters, each identified by its first leaf, at their mean distance into ``size`` customers."""

    left: int
    right: int
    distance: float
    size: int


def compute_average_linkage(points: np.ndarray, weights: np.ndarray) -> list[Merge]:
    """Return all merges by ascending distance, using the nearest-neighbour chain algorithm (Murtagh, 1983).

    Only large clusters cache their summed distances to all leaves, so memory stays linear in the number of leaves.
    """
    n_leaves = len(weights)
    labels = np.arange(n_leaves)
    sizes = weights.astype(float)
    heights = np.zeros(n_leaves)
    distance_cache: dict[int, np.ndarray] = {}

    def get_distance_sums(cluster: int) -> np.ndarray:
        if cluster in distance_cache:
            return distance_cache[cluster]
        members = np.flatnonzero(labels == cluster)
        return weights[members] @ np.sqrt(squared_distances(points[:, members], points))

    merges, chain = [], []
    while len(merges) < n_leaves - 1:
        chain = chain or [0]
        current = chain[-1]
        totals = np.bincount(labels, get_distance_sums(current) * weights, n_leaves)
        distances = np.divide(
            totals,
            sizes * sizes[current],
            out=np.full(n_leaves, np.inf),
            where=sizes > 0,
        )
        distances[current] = np.inf
        nearest = int(distances.argmin())
        # The tolerance breaks ties in favour of the previous cluster despite rounding error, which prevents cycles.
        if len(chain) == 1 or distances[chain[-2]] > distances[nearest] * (1 + 1e-12):
            chain.append(nearest)
            continue
        distance = distances[chain[-2]]
        left, right = sorted((chain.pop(), chain.pop()))
        merged_sums = get_distance_sums(left) + get_distance_sums(right)
        labels[labels == right] = left
        distance_cache.pop(right, None)
        if np.count_nonzero(labels == left) * _KEPT_DISTANCES >= n_leaves**2:
            distance_cache[left] = merged_sums
        sizes[left], sizes[right] = sizes[left] + sizes[right], 0
        heights[left] = max(distance, heights[left], heights[right])
        merges.append(Merge(left, right, float(heights[left]), int(sizes[left])))
    return sorted(merges, key=lambda merge: merge.distance)


class Hierarchy:
    """An average-linkage tree over up to three columns scaled to [0, 1].

    Leaves and clusters are identified by the minimum ``key`` among their customers.
    """

    def __init__(
        self,
        points: DataFrame,
        cols: Sequence[str],
        key: str = "customer_id",
        exact_points: int = 256,
    ):
        self._points = points
        self._key_type = dict(points.dtypes)[key]
        cells = aggregate_to_min_cells(points, Grid(cols, key=key), exact_points + 1)
        keys = cells.table["_key"].to_pylist()
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=int)
        self._grid = cells.grid
        self._exact = cells.exact
        self._leaves = (
            cells.table.select([*cells.grid.names("cell"), "_key"])
            .take(order)
            .to_pylist()
        )
        self._merges = compute_average_linkage(
            cells.means[:, order], cells.weights[order]
        )

    def report(self) -> dict[str, int | bool]:
        """Return the leaf count and whether the tree is exact, i.e. each leaf holds a single distinct point."""
        return {"leaves": len(self._leaves), "exact": self._exact}

    def merge_table(self, branches: int = 10) -> DataFrame:
        """Return the dendrogram's merges; ``top`` flags those that join its highest ``branches`` branches."""
        leaf_ids = [leaf["_key"] for leaf in self._leaves]
        rows = [
            (
                step,
                leaf_ids[merge.left],
                leaf_ids[merge.right],
                merge.distance,
                merge.size,
                step > len(leaf_ids) - branches,
            )
            for step, merge in enumerate(self._merges, 1)
        ]
        id_fields = f"left_id {self._key_type}, right_id {self._key_type}"
        schema = (
            f"step int, {id_fields}, distance double, customers bigint, top boolean"
        )
        return create_local_df(self._points.sparkSession, rows, schema)

    def cut(self, k: int = 5) -> DataFrame:
        """Cut the tree into at most ``k`` clusters and return the points with ``leaf`` and a 1-based ``hc_cluster``."""
        if k < 1:
            raise ValueError(f"The number of clusters must be at least 1, got {k}.")
        roots = np.arange(len(self._leaves))
        for merge in reversed(self._merges[: max(len(self._leaves) - k, 0)]):
            roots[merge.right] = roots[merge.left]
        cluster_ids = np.unique(roots, return_inverse=True)[1] + 1
        cell_cols = self._grid.cell()
        # Safe to broadcast: one row per leaf, and the grid caps the leaf count at MAX_CELLS.
        labels_df = create_local_df(
            self._points.sparkSession,
            [
                (*leaf.values(), cluster_id)
                for leaf, cluster_id in zip(self._leaves, cluster_ids.tolist())
            ],
            ", ".join(
                [
                    *[f"{name} bigint" for name in cell_cols],
                    f"leaf {self._key_type}",
                    "hc_cluster int",
                ]
            ),
        )
        return (
            self._points.withColumns(cell_cols)
            .join(F.broadcast(labels_df), list(cell_cols))
            .drop(*cell_cols)
        )
