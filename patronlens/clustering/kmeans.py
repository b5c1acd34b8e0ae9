"""K-means for multiple values of k and multiple random starts in a few passes over the data.

Fitting each (k, start) trial separately would scan the data thousands of times. Instead, each trial is seeded on
aggregated grid cells, and all trials then share the same passes of Lloyd's algorithm over the full dataset. For
each k, the start with the lowest cost on the full dataset is selected. Binning uses the same rule at every data
size, so the result depends neither on the other requested values of k nor on how the input is partitioned.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering.grid import (
    Cells,
    Grid,
    columns_to_matrix,
    find_nearest_centres,
    aggregate_to_min_cells,
    round_float_noise,
)
from patronlens.clustering.seeding import fit_initial_centres
from patronlens.execution import repartition_across_cores
from patronlens.functions.sql import quoted
from patronlens.functions.vectorized import apply_vectorized
from patronlens.sources.schemas import to_ddl

log = logging.getLogger(__name__)

DEFAULT_SEED = 17

_SEEDING_CELLS = 2048
# A start has converged when another iteration would reduce its cost by at most this fraction.
# The best start must also stay within the reassignment tolerance.
_COST_IMPROVEMENT_TOLERANCE = 0.002
_REASSIGNMENT_TOLERANCE = 0.005

# (k, start index)
_Trial = tuple[int, int]


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of each row's nearest centre (lowest on ties), or null if there are no centres."""
    if not len(centres):
        return F.lit(None).cast("int")
    centre_matrix = np.array(centres).T
    return apply_vectorized(
        lambda points: find_nearest_centres(centre_matrix, points)[0] + 1, cols
    ).cast("int")


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model that assigns each customer to the nearest of ``centres``.

    ``means`` and ``sizes`` describe each cluster's members, and ``cost`` is the sum of squared distances
    to the centres. Clusters are sorted by ascending mean, comparing the last column first.
    """

    cols: Sequence[str]
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    cost: float
    converged: bool

    @classmethod
    def empty(cls, cols: Sequence[str]) -> "Clustering":
        """Return the clustering for an empty dataset."""
        return cls(cols, [], [], [], 0.0, True)

    def label(self) -> Column:
        return nearest_centre(self.cols, self.centres)

    def report(self) -> dict[str, Any]:
        return vars(self) | {"cols": list(self.cols)}


@dataclass(frozen=True)
class _Assignment:
    """The result of assigning all points to ``centres``. Centres and means have shape (n_dims, k)."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    cost: float
    moved: int
    farthest: np.ndarray
    iterations: int

    def next_centres(self) -> np.ndarray:
        """Return the cluster means, reinitializing empty clusters at the point farthest from its centre."""
        return np.where(self.sizes > 0, self.means, self.farthest[:, None])

    def is_near_means(self) -> bool:
        improvement = np.square(self.means - self.centres).sum(axis=0) @ self.sizes
        return bool(
            self.sizes.all()
            and (
                improvement <= _COST_IMPROVEMENT_TOLERANCE * self.cost or not self.cost
            )
        )

    def has_settled(self, next_assignment: "_Assignment") -> bool:
        labels_stable = (
            next_assignment.moved <= _REASSIGNMENT_TOLERANCE * self.sizes.sum()
        )
        cost_stable = (
            next_assignment.cost >= (1 - _COST_IMPROVEMENT_TOLERANCE) * self.cost
        )
        return bool(self.sizes.all() and labels_stable and cost_stable)

    def finished(self, cols: Sequence[str], converged: bool) -> Clustering:
        order = np.lexsort(self.means)
        centres = self.centres.T[order].tolist()
        means = self.means.T[order].tolist()
        return Clustering(
            cols, centres, means, self.sizes[order].tolist(), self.cost, converged
        )


def fit_kmeans(
    points: DataFrame,
    cols: Sequence[str],
    ks: Iterable[int],
    starts: int = 10,
    max_iter: int = 300,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Fit k-means on up to three columns scaled to [0, 1] and return the best of ``starts`` runs for each k.

    Each k is capped at the number of distinct points. ``points`` is scanned several times.
    """
    ks = list(ks)
    if min(*ks, starts, max_iter) < 1:
        raise ValueError(
            "The numbers of clusters, starts and iterations must be at least 1."
        )
    points = points.select(*map(quoted, cols))
    cells = aggregate_to_min_cells(points, Grid(cols), _SEEDING_CELLS)
    if not len(cells):
        return {}
    if max(ks) > len(cells) and not cells.exact:
        raise ValueError(f"At most {len(cells)} clusters can be seeded, got {max(ks)}.")
    seeds = _seed_starts(
        points.sparkSession,
        cells,
        sorted({min(k, len(cells)) for k in ks}),
        starts,
        max_iter,
        seed,
    )
    results = _assign(repartition_across_cores(points), cols, seeds)
    while active := {
        trial: result
        for trial, result in results.items()
        if result.iterations < max_iter and not result.is_near_means()
    }:
        results |= _run_iteration(points, cols, active)
    by_cost_desc = sorted(
        results, key=lambda trial: (results[trial].cost, trial), reverse=True
    )
    best_by_k = {k: (k, start) for k, start in by_cost_desc}
    return dict(
        sorted(
            _refine_best_starts(
                points,
                cols,
                {trial: results[trial] for trial in best_by_k.values()},
                max_iter,
            )
        )
    )


def _refine_best_starts(
    points: DataFrame,
    cols: Sequence[str],
    best_trials: Mapping[_Trial, _Assignment],
    max_iter: int,
) -> Iterator[tuple[int, Clustering]]:
    """Iterate the best start for each k until its assignments and cost converge or it reaches ``max_iter``."""
    while best_trials:
        next_assignments = _run_iteration(points, cols, best_trials)
        for (k, start), assignment in best_trials.items():
            converged = assignment.has_settled(next_assignments[k, start])
            if converged or assignment.iterations >= max_iter:
                if not converged:
                    log.warning(
                        "K-means had not settled after %d iterations for k = %d.",
                        max_iter,
                        k,
                    )
                yield k, assignment.finished(cols, converged)
                del next_assignments[k, start]
        best_trials = next_assignments


def _seed_starts(
    spark: SparkSession,
    cells: Cells,
    ks: Sequence[int],
    starts: int,
    max_iter: int,
    seed: int,
) -> dict[_Trial, np.ndarray]:
    """Compute each trial's initial centres in parallel tasks, deduplicating trials with identical centres."""
    means = cells.means
    weights = cells.weights.astype(float)

    def seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for trial_id in batch["id"].to_pylist():
                start = trial_id // len(ks)
                k = ks[trial_id % len(ks)]
                centres = fit_initial_centres(
                    means, weights, k, max_iter, np.random.default_rng([seed, k, start])
                )
                records.append(
                    {
                        "k": k,
                        "start": start,
                        "centres": centres[:, np.lexsort(centres)].tolist(),
                    }
                )
            yield pa.RecordBatch.from_pylist(records)

    n_trials = starts * len(ks)
    trials_df = spark.range(
        n_trials, numPartitions=min(n_trials, spark.sparkContext.defaultParallelism)
    )
    rows = trials_df.mapInArrow(
        seed_batches, "k bigint, start bigint, centres array<array<double>>"
    ).collect()
    unique_rows = {repr(row.centres): row for row in sorted(rows, reverse=True)}
    return {(k, start): np.array(centres) for k, start, centres in unique_rows.values()}


def _run_iteration(
    points: DataFrame, cols: Sequence[str], trials: Mapping[_Trial, _Assignment]
) -> dict[_Trial, _Assignment]:
    return _assign(
        points,
        cols,
        {trial: assignment.next_centres() for trial, assignment in trials.items()},
        trials,
    )


def _assign(
    points: DataFrame,
    cols: Sequence[str],
    trials: Mapping[_Trial, np.ndarray],
    earlier: Mapping[_Trial, _Assignment] | None = None,
) -> dict[_Trial, _Assignment]:
    """Assign all points to each trial's centres in a single pass, counting reassignments since ``earlier``."""
    sum_cols = [f"sum_{axis}" for axis in range(len(cols))]
    # Offset each trial's cluster ids so that they are unique across trials.
    offsets = dict(zip(trials, accumulate((k for k, _ in trials), initial=0)))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, partial_aggs = columns_to_matrix(batch, cols), []
            for (k, start), centres in trials.items():
                labels, costs = find_nearest_centres(centres, features)
                prev_labels = (
                    find_nearest_centres(earlier[k, start].centres, features)[0]
                    if earlier
                    else labels
                )
                partial_agg = {
                    "cluster": offsets[k, start] + np.arange(k),
                    "size": np.bincount(labels, minlength=k),
                    "moved": np.bincount(labels[labels != prev_labels], minlength=k),
                    "cost": np.bincount(labels, costs, k),
                    **{
                        name: np.bincount(labels, coords, k)
                        for name, coords in zip(sum_cols, features)
                    },
                    "farthest": [[costs.max(), *features[:, costs.argmax()]]]
                    + [None] * (k - 1),
                }
                partial_aggs.append(pa.record_batch(partial_agg))
            yield pa.concat_batches(partial_aggs)

    agg_schema = {
        "size": "bigint",
        "moved": "bigint",
        "cost": "double",
        **dict.fromkeys(sum_cols, "double"),
    }
    cluster_stats = (
        points.mapInArrow(
            assign_batches,
            f"cluster bigint, {to_ddl(agg_schema)}, farthest array<double>",
        )
        .groupBy("cluster")
        .agg(
            *[F.sum(name).alias(name) for name in agg_schema],
            F.max("farthest").alias("farthest"),
        )
        .toArrow()
        .sort_by("cluster")
    )
    assignments = {}
    for (k, start), centres in trials.items():
        trial_stats = cluster_stats.slice(offsets[k, start], k)
        sizes = trial_stats["size"].to_numpy()
        assignments[k, start] = _Assignment(
            centres=centres,
            sizes=sizes,
            means=round_float_noise(
                columns_to_matrix(trial_stats, sum_cols) / np.maximum(sizes, 1)
            ),
            cost=float(round_float_noise(trial_stats["cost"].to_numpy().sum())),
            moved=int(trial_stats["moved"].to_numpy().sum()),
            farthest=np.array(trial_stats["farthest"][0].as_py()[1:]),
            iterations=earlier[k, start].iterations + 1 if earlier else 1,
        )
    return assignments


def kmeans_segments(
    points: DataFrame,
    cols: Sequence[str],
    k: int = 6,
    starts: int = 10,
    max_iter: int = 300,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, Clustering]:
    """Return ``points`` with a 1-based ``cluster`` column, along with the fitted clustering."""
    clusterings = fit_kmeans(points, cols, [k], starts, max_iter, seed)
    clustering = next(iter(clusterings.values()), Clustering.empty(cols))
    return points.withColumn("cluster", clustering.label()), clustering


def compute_knee_distances(costs: Mapping[int, float]) -> dict[int, float]:
    """Return each cost's distance below the line joining the curve's endpoints, with both axes normalized."""
    if not costs:
        return {}
    min_k, max_k = min(costs), max(costs)
    if costs[min_k] == costs[max_k]:
        return dict.fromkeys(costs, 0.0)
    cost_range = costs[min_k] - costs[max_k]
    return {
        k: 1 - (k - min_k) / (max_k - min_k) - (cost - costs[max_k]) / cost_range
        for k, cost in costs.items()
    }


def choose_k(costs: Mapping[int, float]) -> int:
    """Return the k with the largest knee distance (elbow method): the lowest on ties, or 1 if ``costs`` is empty."""
    knee_distances = compute_knee_distances(costs)
    return max(sorted(knee_distances), key=knee_distances.get, default=1)
