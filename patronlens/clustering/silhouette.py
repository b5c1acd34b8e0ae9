"""Mean silhouette scores (Rousseeuw, 1987) using Euclidean distance, with a guaranteed error bound.

Every customer is scored, but against a few cells per cluster rather than against all other customers. The mean
distance to a cell's members is at least the distance d to their mean and at most sqrt(d^2 + variance), which
bounds each score. Each cluster starts as a single cell. While a labelling's bounds are too wide, the cells that
account for most of the dispersion are split at their means. The number of cells therefore depends on the
tolerance rather than the row count. Spark's built-in evaluator supports only the squared Euclidean distance.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.clustering.grid import (
    columns_to_matrix,
    round_float_noise,
    squared_distances,
)
from patronlens.execution import create_local_df, materialize, repartition_across_cores
from patronlens.functions.sql import quoted

# Each pass splits the cells that account for this fraction of a cluster's dispersion.
_SPLIT_SHARE = 0.9
# Number of distances computed per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15


def silhouette(
    points: DataFrame,
    cols: Sequence[str],
    labellings: Sequence[Column | str],
    tolerance: float = 0.015,
    label_tolerance: float = 0.04,
    splits_per_pass: int = 256,
) -> DataFrame:
    """Return the mean ``silhouette`` per ``labelling`` and ``label``, plus an overall row with a null label.

    ``labelling`` is the index into ``labellings``; rows with a null label or a missing value are excluded. The true
    mean is within ``margin`` of the estimate, and the margin never exceeds the tolerances. Each pass splits at most
    ``splits_per_pass`` cells per cluster, so lowering it only increases the number of passes.
    """
    axes = [f"axis_{i}" for i in range(len(cols))]
    label_cols = [
        (F.col(label) if isinstance(label, str) else label).cast("string")
        for label in labellings
    ]
    exploded_labels = F.posexplode(F.array(*label_cols).cast("array<string>")).alias(
        "labelling", "label"
    )
    coordinates = [
        F.col(quoted(name)).cast("double").alias(axis) for name, axis in zip(cols, axes)
    ]
    labelled_df = materialize(
        repartition_across_cores(points).select(*coordinates, exploded_labels).dropna()
    )
    trees = {
        labelling: _CellTree(roots, axes)
        for labelling, roots in _pool(labelled_df, axes, ["label"]).items()
    }
    rows = []
    while trees:
        scored_df = _add_score_bounds(labelled_df, axes, trees)
        for labelling, orthant_stats in _pool(
            scored_df, axes, ["label", "cell", "corner"], "low", "high"
        ).items():
            estimates = list(_estimate_group_scores(orthant_stats))
            if any(
                margin > (tolerance if label is None else label_tolerance)
                for label, *_, margin in estimates
            ):
                trees[labelling].refine(orthant_stats, splits_per_pass)
            else:
                rows += [(labelling, *estimate) for estimate in estimates]
                del trees[labelling]
    schema = "labelling int, label string, customers bigint, silhouette double, margin double"
    return create_local_df(points.sparkSession, rows, schema)


class _CellTree:
    """A space-partitioning tree for one labelling.

    Cell i is the root of cluster i, and a split cell has one child per non-empty orthant (the ``corner`` column).
    """

    def __init__(self, roots: pa.Table, axes: Sequence[str]):
        self.labels = roots["label"].combine_chunks()
        self._axes = axes
        self._cells = roots
        self._children = np.full((len(roots), 1 << len(axes)), -1)
        self._index()

    def _index(self) -> None:
        """Compute each cell's pivot and index the leaves and their statistics by cluster."""
        mins, maxs, means = (
            columns_to_matrix(self._cells, [f"{stat}_{axis}" for axis in self._axes])
            for stat in ("min", "max", "avg")
        )
        means = round_float_noise(means).clip(mins, maxs)
        self._pivots = np.minimum(means, np.nextafter(maxs, mins))
        cluster_ids = pc.index_in(self._cells["label"], self.labels).to_numpy()
        leaves = np.flatnonzero((self._children < 0).all(axis=1))
        self._leaves = leaves[np.argsort(cluster_ids[leaves], kind="stable")]
        self._starts = np.searchsorted(
            cluster_ids[self._leaves], np.arange(len(self.labels))
        )
        self._means = means[:, self._leaves]
        self._weights = self._cells["weight"].to_numpy()[self._leaves].astype(float)
        self._variances = (
            round_float_noise(self._cells["variance"].to_numpy())
            * (mins < maxs).any(axis=0)
        )[self._leaves]

    def refine(self, orthant_stats: pa.Table, max_splits: int) -> None:
        """Split the leaves that account for most of each cluster's dispersion.

        ``orthant_stats`` holds the per-orthant aggregates of all leaves.
        """
        leaves_to_split = []
        dispersions = self._weights * np.sqrt(self._variances)
        for leaf_indices in np.split(np.arange(len(dispersions)), self._starts[1:]):
            order = leaf_indices[np.argsort(-dispersions[leaf_indices], kind="stable")]
            split_mask = (
                np.cumsum(dispersions[order]) - dispersions[order]
                < _SPLIT_SHARE * dispersions[leaf_indices].sum()
            )
            leaves_to_split += self._leaves[
                order[split_mask][: max(max_splits, 1)]
            ].tolist()
        new_cells = orthant_stats.filter(
            np.isin(orthant_stats["cell"].to_numpy(), leaves_to_split)
        )
        self._children[new_cells["cell"].to_numpy(), new_cells["corner"].to_numpy()] = (
            len(self._cells) + np.arange(len(new_cells))
        )
        self._children = np.pad(
            self._children, ((0, len(new_cells)), (0, 0)), constant_values=-1
        )
        self._cells = pa.concat_tables(
            [
                self._cells,
                new_cells.select(self._cells.column_names).cast(self._cells.schema),
            ]
        )
        self._index()

    def locate(
        self, points: np.ndarray, cluster_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's leaf within its cluster and its orthant in that leaf, encoded as one bit per axis."""
        cells = cluster_ids.astype(np.int64)
        while True:
            orthants = (1 << np.arange(len(points))) @ (points > self._pivots[:, cells])
            children = self._children[cells, orthants]
            if (children < 0).all():
                return cells, orthants
            cells = np.where(children < 0, cells, children)

    def score_bounds(
        self, points: np.ndarray, cluster_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each point's silhouette score in its assigned cluster."""
        lower_sums, upper_sums = np.empty((2, len(cluster_ids), len(self.labels)))
        block_rows = max(1, _BLOCK_SIZE // len(self._weights))
        for offset in range(0, len(cluster_ids), block_rows):
            block = slice(offset, offset + block_rows)
            sq_dists = squared_distances(points[:, block], self._means)
            lower_sums[block] = np.add.reduceat(
                np.sqrt(sq_dists) * self._weights, self._starts, axis=1
            )
            upper_sums[block] = np.add.reduceat(
                np.sqrt(sq_dists + self._variances) * self._weights,
                self._starts,
                axis=1,
            )
        return self._scores(upper_sums, lower_sums, cluster_ids), self._scores(
            lower_sums, upper_sums, cluster_ids
        )

    def _scores(
        self, intra_sums: np.ndarray, inter_sums: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        sizes = np.add.reduceat(self._weights, self._starts)
        if len(sizes) == 1:
            return np.zeros(len(cluster_ids))
        is_member = cluster_ids[:, None] == np.arange(len(sizes))
        intra_dist = intra_sums[is_member] / np.maximum(sizes[cluster_ids] - 1, 1)
        inter_dist = np.where(is_member, np.inf, inter_sums / sizes).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(cluster_ids)),
            where=(max_dist > 0) & (sizes[cluster_ids] > 1),
        )


def _add_score_bounds(
    labelled_df: DataFrame, axes: Sequence[str], trees: Mapping[int, _CellTree]
) -> DataFrame:
    """Add each row's leaf (``cell``), orthant (``corner``) and silhouette bounds (``low`` and ``high``)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labelling, tree in trees.items():
                rows = batch.filter(pc.equal(batch["labelling"], labelling))
                points = columns_to_matrix(rows, axes)
                cluster_ids = pc.index_in(rows["label"], tree.labels).to_numpy()
                new_cols = [
                    *tree.locate(points, cluster_ids),
                    *tree.score_bounds(points, cluster_ids),
                ]
                yield pa.record_batch(
                    [*rows.columns, *new_cols],
                    [*rows.column_names, "cell", "corner", "low", "high"],
                )

    schema = labelled_df.selectExpr(
        "*", "0L AS cell", "0L AS corner", "0D AS low", "0D AS high"
    ).schema.toNullable()
    return labelled_df.filter(F.col("labelling").isin(list(trees))).mapInArrow(
        score_batches, schema
    )


def _pool(
    df: DataFrame, axes: Sequence[str], group_cols: Sequence[str], *sum_cols: str
) -> dict[int, pa.Table]:
    """Return a table per labelling of weight, variance, min, max, mean and sums, grouped and sorted by ``group_cols``."""
    aggregates = [
        "count(*) AS weight",
        " + ".join(f"var_pop({axis})" for axis in axes) + " AS variance",
    ]
    aggregates += [
        f"{stat}({axis}) AS {stat}_{axis}"
        for stat in ("min", "max", "avg")
        for axis in axes
    ]
    aggregates += [f"sum({name}) AS {name}" for name in sum_cols]
    stats = df.groupBy("labelling", *group_cols).agg(*map(F.expr, aggregates)).toArrow()
    stats = stats.sort_by([(name, "ascending") for name in group_cols])
    return {
        i: stats.filter(pc.equal(stats["labelling"], i))
        for i in sorted(stats["labelling"].unique().to_pylist())
    }


def _estimate_group_scores(
    orthant_stats: pa.Table,
) -> Iterator[tuple[str | None, int, float, float]]:
    """Yield (label, customer count, estimate, margin) for each cluster, then overall with a label of None."""
    for label in [*orthant_stats["label"].unique().to_pylist(), None]:
        label_stats = (
            orthant_stats
            if label is None
            else orthant_stats.filter(pc.equal(orthant_stats["label"], label))
        )
        count, low, high = (
            pc.sum(label_stats[name]).as_py() for name in ("weight", "low", "high")
        )
        yield label, count, round((high + low) / (2 * count), 9), round(
            (high - low) / (2 * count), 9
        )
