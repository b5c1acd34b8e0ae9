"""Tests for scaling, grid aggregation, k-means, linkage and silhouette scores on synthetic points."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.clustering import kmeans, linkage
from patronlens.clustering.grid import MAX_CELLS, Grid, aggregate_to_min_cells
from patronlens.clustering.kmeans import (
    choose_k,
    fit_kmeans,
    kmeans_segments,
    compute_knee_distances,
    nearest_centre,
)
from patronlens.clustering.linkage import Hierarchy, compute_average_linkage
from patronlens.clustering.scaling import Scaling
from patronlens.clustering.silhouette import silhouette
from tests import brute_force
from tests.support import index_by_key, to_matrix, collect_rows

FEATURE_COLUMNS = ["x", "y", "z"]
COLLINEAR_POINTS = np.array([[0], [1], [4], [6]]) / 6


def create_points_df(spark, points: np.ndarray, **extra_columns):
    pdf = pd.DataFrame(points, columns=FEATURE_COLUMNS[: points.shape[1]]).assign(
        customer_id=range(len(points)), **extra_columns
    )
    return spark.createDataFrame(pdf)


def make_blobs(count: int, seed: int = 0) -> np.ndarray:
    """Generate overlapping Gaussian blobs in which a third of all points are identical."""
    rng = np.random.default_rng(seed)
    points = rng.random((5, 3))[rng.integers(5, size=count)] + rng.normal(
        0, 0.12, (count, 3)
    )
    points[: count // 3] = points[0]
    return brute_force.min_max_scale(points)


def test_scaling_does_not_clip_or_divide_by_zero(spark):
    train_df = spark.createDataFrame(
        [(2, 5.0), (6, 5.0), (None, float("nan"))], "n int, c double"
    )
    scaler = Scaling.fit(train_df, ["n", "c"])
    scaled_df = scaler.apply(
        spark.createDataFrame([(4, 5.0), (10, 9.0), (None, None)], "n int, c double")
    )
    assert [row[2:] for row in scaled_df.collect()] == [
        (0.5, 0.0),
        (2.0, 0.0),
        (None, None),
    ]


def test_grid_aggregation_preserves_all_points_within_cell_limit(spark):
    points = np.random.default_rng(1).random((120_000, 3))
    cells = aggregate_to_min_cells(
        create_points_df(spark, points), Grid(FEATURE_COLUMNS), len(points)
    )
    assert len(cells) <= MAX_CELLS and cells.weights.sum() == len(points)
    assert cells.means @ cells.weights == pytest.approx(points.sum(axis=0))


def test_grid_aggregation_separates_close_points_despite_outlier(spark):
    points = np.array([[1.0], *[[i * 1e-13] for i in range(9)]])
    cells = aggregate_to_min_cells(create_points_df(spark, points), Grid(["x"]), 257)
    assert cells.exact and sorted(cells.means[0]) == sorted(points[:, 0])


def test_kmeans_rejects_unscaled_points(spark):
    with pytest.raises(ValueError, match="scaled"):
        fit_kmeans(create_points_df(spark, COLLINEAR_POINTS * 6), ["x"], [2])


def test_kmeans_costs_of_four_points(spark):
    models = fit_kmeans(create_points_df(spark, COLLINEAR_POINTS), ["x"], range(1, 8))
    assert {k: model.cost * 36 for k, model in models.items()} == pytest.approx(
        {1: 22.75, 2: 2.5, 3: 0.5, 4: 0}
    )


def test_kmeans_is_near_optimal_and_independent_of_partitioning(spark):
    points = make_blobs(6000)
    clustered_df, model = kmeans_segments(
        create_points_df(spark, points).coalesce(1), FEATURE_COLUMNS, k=7
    )
    assert (
        kmeans_segments(
            create_points_df(spark, points[::-1]).repartition(5), FEATURE_COLUMNS, k=7
        )[1]
        == model
    )
    labels = to_matrix(collect_rows(clustered_df.orderBy("customer_id")), "cluster")[
        :, 0
    ]
    assert brute_force.compute_centroids(points, labels) == pytest.approx(
        np.array(model.means)
    )
    assert np.bincount(labels.astype(int))[1:].tolist() == model.sizes
    assert model.converged and model.cost <= 1.02 * brute_force.lowest_kmeans_cost(
        points, 7
    )


def test_single_k_fit_matches_same_k_in_sweep(spark):
    points_df = create_points_df(spark, make_blobs(9000, seed=2))
    assert (
        fit_kmeans(points_df, FEATURE_COLUMNS, [6])[6]
        == fit_kmeans(points_df, FEATURE_COLUMNS, [2, 6, 29])[6]
    )


def test_kmeans_runs_every_restart_on_all_points_and_selects_lowest_cost(
    spark, monkeypatch
):
    iterations, original_assign = [], kmeans._assign
    monkeypatch.setattr(
        kmeans,
        "_assign",
        lambda *args: iterations.append(original_assign(*args)) or dict(iterations[-1]),
    )
    points = np.random.default_rng(4).random((5000, 3))
    best_model = fit_kmeans(create_points_df(spark, points), FEATURE_COLUMNS, [11])[11]
    assert sorted(iterations[0]) == [(11, restart) for restart in range(10)]
    assert all(
        candidate.sizes.sum() == len(points) and best_model.cost <= candidate.cost
        for candidate in iterations[0].values()
    )


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    midpoint_df = create_points_df(spark, np.array([[0.5]]))
    assert (
        midpoint_df.select(nearest_centre(["x"], [[0.0], [0.75], [0.25]])).first()[0]
        == 2
    )


def test_choose_k_selects_knee_of_cost_curve():
    costs = {2: 100.0, 3: 40.0, 4: 20.0, 5: 15.0, 6: 10.0}
    assert compute_knee_distances(costs) == pytest.approx(
        {2: 0, 3: 5 / 12, 4: 7 / 18, 5: 7 / 36, 6: 0}
    )
    assert (
        choose_k(costs),
        choose_k({2: 5.0, 3: 5.0}),
        choose_k({2: 5.0}),
        choose_k({}),
    ) == (3, 2, 2, 1)


@settings(deadline=None, max_examples=40, database=None)
@given(seed=st.integers(0, 10**6), leaves=st.integers(1, 9))
def test_weighted_linkage_matches_linkage_of_repeated_points(seed, leaves):
    rng = np.random.default_rng(seed)
    points = rng.random((leaves, 3))
    weights = rng.integers(1, 4, leaves)
    expected = [
        distance
        for distance in brute_force.linkage_distances(points.repeat(weights, axis=0))
        if distance
    ]
    assert [
        merge.distance for merge in compute_average_linkage(points.T, weights)
    ] == pytest.approx(expected)


def test_linkage_terminates_on_lattice_with_tied_distances():
    lattice = np.array([(x, y) for x in range(12) for y in range(12)]).T / 11
    assert compute_average_linkage(lattice, np.ones(144, dtype=int))[-1].size == 144


def test_linkage_is_independent_of_distance_cache_size(monkeypatch):
    points = make_blobs(300)[100:].T
    weights = np.arange(1, 201)
    expected_merges = compute_average_linkage(points, weights)
    monkeypatch.setattr(linkage, "_KEPT_DISTANCES", 2000)
    for expected, actual in zip(
        expected_merges, compute_average_linkage(points, weights), strict=True
    ):
        assert vars(actual) == pytest.approx(vars(expected))


def test_hierarchy_of_four_points(spark):
    hierarchy = Hierarchy(create_points_df(spark, COLLINEAR_POINTS), ["x"])
    merges_df = hierarchy.merge_table(2).selectExpr(
        "left_id", "right_id", "round(distance * 6, 9)", "customers", "top"
    )
    assert merges_df.collect() == [
        (0, 1, 1, 2, False),
        (2, 3, 2, 2, False),
        (0, 2, 4.5, 4, True),
    ]
    assert hierarchy.report() == {"leaves": 4, "exact": True}
    for k, labels in {
        1: [1, 1, 1, 1],
        2: [1, 1, 2, 2],
        3: [1, 1, 2, 3],
        9: [1, 2, 3, 4],
    }.items():
        assert [
            row.hc_cluster for row in hierarchy.cut(k).orderBy("customer_id").collect()
        ] == labels


def test_silhouette_scores_of_four_points(spark):
    points_df = create_points_df(
        spark,
        COLLINEAR_POINTS,
        pairs=list("aabb"),
        one=list("aaaa"),
        alone=list("abcd"),
    )
    overall_df = (
        silhouette(points_df, ["x"], ["pairs", "one", "alone"])
        .where("label IS NULL")
        .orderBy("labelling")
    )
    assert [row.silhouette for row in overall_df.collect()] == pytest.approx(
        [0.653734, 0, 0], abs=1e-6
    )


def test_exact_silhouette_is_within_error_margin(scattered):
    points = make_blobs(1500, seed=3) ** 4
    labels = np.where(
        points[:, 0] + points[:, 1] > 0.2,
        "far",
        np.where(points[:, 2] > 0.05, "high", "low"),
    )
    silhouette_df = silhouette(
        create_points_df(scattered, points, side=labels),
        FEATURE_COLUMNS,
        ["side"],
        0.001,
        0.002,
    )
    exact_scores = brute_force.silhouette_scores(points, labels)
    for label, row in index_by_key(collect_rows(silhouette_df), "label").items():
        scores = exact_scores if label is None else exact_scores[labels == label]
        assert row["customers"] == len(scores)
        assert abs(row["silhouette"] - scores.mean()) <= row["margin"] + 1e-9 <= 0.002


def test_silhouette_meets_tolerance_in_four_dimensions_with_one_split_per_pass(spark):
    points = np.c_[make_blobs(300, seed=5), np.linspace(0, 0.2, 300)]
    labels = points[:, 0] > 0.5
    points_df = create_points_df(spark, points[:, :3], w=points[:, 3], side=labels)
    overall = (
        silhouette(points_df, [*FEATURE_COLUMNS, "w"], ["side"], splits_per_pass=1)
        .where("label IS NULL")
        .first()
    )
    assert (
        abs(overall.silhouette - brute_force.silhouette_scores(points, labels).mean())
        <= overall.margin
        <= 0.015
    )
