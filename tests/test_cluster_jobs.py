"""Tests that compare the clustering jobs with brute-force results computed over all customers."""

import numpy as np
import pytest

from patronlens.operators.rfm import METRICS
from patronlens.plans import clusters
from patronlens.plans.ingest_sql import UPDATED_SNAPSHOT
from patronlens.plans.segmentation_sql import (
    INVOICE_SEGMENTS,
    SNAPSHOT_SEGMENTS,
    snapshot_segments_sql,
)
from tests import brute_force
from tests.brute_force import pairwise_distances, compute_centroids
from tests.support import assert_same_rows, index_by_key, to_matrix, only

# Expected output row count of each job when the input has a single customer.
SINGLE_CUSTOMER_ROW_COUNTS = {
    clusters.kmeans_segmentation: 1,
    clusters.snapshot_kmeans_segmentation: 1,
    clusters.cluster_profile: 1,
    clusters.elbow_curve: 1,
    clusters.snapshot_elbow_curve: 1,
    clusters.snapshot_cluster_count: 0,
    clusters.silhouette_sweep: 0,
    clusters.snapshot_silhouette_sweep: 0,
    clusters.segment_silhouette: 2,
    clusters.cluster_assignment_refresh: 1,
    clusters.hierarchical_segmentation: 1,
    clusters.linkage_tree: 0,
    clusters.clustering_comparison: 1,
}


def parametrize_invoice_and_snapshot(invoice_job, snapshot_job):
    cases = [(invoice_job, INVOICE_SEGMENTS), (snapshot_job, SNAPSHOT_SEGMENTS)]
    return pytest.mark.parametrize("job, segments", cases, ids=["invoices", "snapshot"])


@pytest.fixture(scope="module", autouse=True)
def started(datasets):
    for job in SINGLE_CUSTOMER_ROW_COUNTS:
        for dataset in datasets.values():
            dataset.start(job)


def assert_same_customers(actual: list[dict], expected: list[dict]) -> None:
    assert_same_rows(
        only(actual, "customer_id", *METRICS), only(expected, "customer_id", *METRICS)
    )


def get_scaled_features(rows: list[dict]) -> np.ndarray:
    return brute_force.min_max_scale(to_matrix(rows, *METRICS))


def get_labels(rows: list[dict], column: str = "cluster") -> np.ndarray:
    return np.array([row[column] for row in rows])


@pytest.mark.parametrize(
    "job", SINGLE_CUSTOMER_ROW_COUNTS, ids=lambda job: job.__name__
)
def test_jobs_handle_empty_and_single_customer_input(job, datasets):
    assert datasets["empty"].rows(job) == []
    assert len(datasets["lone"].rows(job)) == SINGLE_CUSTOMER_ROW_COUNTS[job]


@parametrize_invoice_and_snapshot(
    clusters.kmeans_segmentation, clusters.snapshot_kmeans_segmentation
)
def test_kmeans_clusters_are_converged_ordered_and_near_optimal(
    populated, job, segments
):
    rows = populated.rows(job)
    assert_same_customers(rows, populated.sql(segments))
    points = get_scaled_features(rows)
    labels = get_labels(rows)
    k = rows[0].get("k", 6)
    assert sorted(set(labels)) == list(range(1, k + 1))
    centroids = compute_centroids(points, labels)
    assert centroids[:, ::-1].tolist() == sorted(centroids[:, ::-1].tolist())
    assert (
        pairwise_distances(points, centroids).argmin(axis=1) + 1 == labels
    ).mean() >= 0.995
    assert (
        (points - centroids[labels - 1]) ** 2
    ).sum() <= 1.05 * brute_force.lowest_kmeans_cost(points, k)


def test_cluster_profile_matches_kmeans_segmentation(populated):
    rows = populated.rows(clusters.kmeans_segmentation)
    profile = sorted(
        populated.rows(clusters.cluster_profile), key=lambda row: row["cluster"]
    )
    centroids = compute_centroids(to_matrix(rows, *METRICS), get_labels(rows))
    assert to_matrix(profile, *[f"mean_{name}" for name in METRICS]) == pytest.approx(
        centroids
    )
    sizes = np.bincount(get_labels(rows))[1:].tolist()
    assert [row["customers"] for row in profile] == sizes
    assert (
        populated.output(clusters.kmeans_segmentation).read_report("kmeans")["sizes"]
        == sizes
    )


@parametrize_invoice_and_snapshot(clusters.elbow_curve, clusters.snapshot_elbow_curve)
def test_elbow_curve_reports_exact_costs_of_near_optimal_centroids(
    populated, job, segments
):
    points = get_scaled_features(populated.sql(segments))
    curve = index_by_key(populated.rows(job), "k")
    assert list(curve) == list(range(1, 30))
    assert curve[1]["centres"][0] == pytest.approx(points.mean(axis=0))
    for k, row in curve.items():
        distances = pairwise_distances(points, row["centres"])
        labels = distances.argmin(axis=1)
        assert len(set(labels)) == k and row["cost"] == pytest.approx(
            (distances.min(axis=1) ** 2).sum()
        )
        assert (
            (points - compute_centroids(points, labels)[labels]) ** 2
        ).sum() >= 0.995 * row["cost"]
    for k in (2, 5, 13, 29):
        assert curve[k]["cost"] <= 1.1 * brute_force.lowest_kmeans_cost(
            points, k, restarts=5
        )


def test_chosen_k_is_the_knee_point_and_is_used_for_segmentation(populated):
    rows = populated.rows(clusters.snapshot_cluster_count)
    k, cost, gap = to_matrix(rows, "k", "cost", "gap").T
    assert k.tolist() == list(range(2, 20))
    assert gap == pytest.approx(
        1 - (k - 2) / 17 - (cost - cost[-1]) / (cost[0] - cost[-1])
    )
    chosen_ks = [row["k"] for row in rows if row["chosen"]]
    used_ks = {
        row["k"] for row in populated.rows(clusters.snapshot_kmeans_segmentation)
    }
    assert chosen_ks == [k[gap.argmax()]] == list(used_ks)
    reported_costs = populated.output(
        clusters.snapshot_kmeans_segmentation
    ).read_report("cluster_costs")
    assert list(reported_costs.values()) == cost.tolist()


@parametrize_invoice_and_snapshot(
    clusters.silhouette_sweep, clusters.snapshot_silhouette_sweep
)
def test_silhouette_sweep_approximates_exact_scores(populated, job, segments):
    points = get_scaled_features(populated.sql(segments))
    rows = populated.rows(job)
    assert [row["k"] for row in rows] == list(range(2, 10))
    for row in rows:
        exact_scores = brute_force.silhouette_scores(
            points, pairwise_distances(points, row["centres"]).argmin(axis=1)
        )
        assert row["silhouette"] == pytest.approx(exact_scores.mean(), abs=0.015)


def test_segment_silhouette_approximates_exact_scores(populated):
    customers = populated.sql(SNAPSHOT_SEGMENTS)
    segments = get_labels(customers, "segment")
    exact_scores = brute_force.silhouette_scores(
        get_scaled_features(customers), segments
    )
    rows_by_segment = index_by_key(
        populated.rows(clusters.segment_silhouette), "segment"
    )
    assert set(rows_by_segment) == {"all", *segments}
    for segment, row in rows_by_segment.items():
        scores = exact_scores if segment == "all" else exact_scores[segments == segment]
        assert row["customers"] == len(scores)
        assert row["silhouette"] == pytest.approx(
            scores.mean(), abs=0.015 if segment == "all" else 0.04
        )


def test_refresh_assigns_customers_to_nearest_saved_centroid(populated):
    training_rows = populated.rows(clusters.snapshot_kmeans_segmentation)
    rows = populated.rows(clusters.cluster_assignment_refresh)
    assert_same_customers(
        rows, populated.sql(snapshot_segments_sql(f"({UPDATED_SNAPSHOT})"))
    )
    points = brute_force.min_max_scale(
        to_matrix(rows, *METRICS), like=to_matrix(training_rows, *METRICS)
    )
    expected_labels = (
        pairwise_distances(
            points,
            compute_centroids(
                get_scaled_features(training_rows), get_labels(training_rows)
            ),
        ).argmin(axis=1)
        + 1
    )
    assert get_labels(rows).tolist() == expected_labels.tolist()
    previous_clusters = {row["customer_id"]: row["cluster"] for row in training_rows}
    assert [row["previous_cluster"] for row in rows] == [
        previous_clusters.get(row["customer_id"]) for row in rows
    ]


def test_linkage_tree_merges_closest_clusters_and_cut_matches_labels(populated):
    rows = populated.rows(clusters.hierarchical_segmentation)
    assert_same_customers(rows, populated.sql(INVOICE_SEGMENTS))
    points = get_scaled_features(rows)
    customer_ids = get_labels(rows, "customer_id")
    leaves, leaf_indices, sizes = np.unique(
        get_labels(rows, "leaf"), return_inverse=True, return_counts=True
    )
    centroids = compute_centroids(points, leaf_indices)
    assert leaves.tolist() == [
        customer_ids[leaf_indices == i].min() for i in range(len(leaves))
    ]
    assert np.linalg.norm(points - centroids[leaf_indices], axis=1).max() <= 0.05
    assert len(leaves) >= min(257, len(np.unique(points, axis=0)))

    distances = pairwise_distances(centroids, centroids) + np.diag(
        np.full(len(leaves), np.inf)
    )
    assignments = leaf_indices.copy()
    merges = populated.rows(clusters.linkage_tree)
    assert [merge["step"] for merge in merges] == list(range(1, len(leaves)))
    assert [merge["top_ten"] for merge in merges[-10:]] == [False] + [True] * 9
    for merge in merges:
        if len(set(assignments)) == 5:
            assert (
                np.unique(assignments, return_inverse=True)[1] + 1
            ).tolist() == get_labels(rows, "hc_cluster").tolist()
        left, right = np.searchsorted(leaves, [merge["left_id"], merge["right_id"]])
        assert (
            left < right
            and merge["distance"]
            == pytest.approx(distances[left, right])
            == distances.min()
        )
        distances[left] = distances[:, left] = np.average(
            distances[[left, right]], axis=0, weights=sizes[[left, right]]
        )
        distances[right] = distances[:, right] = np.inf
        sizes[left] += sizes[right]
        assignments[assignments == right] = left
        assert merge["customers"] == sizes[left]


def test_comparison_joins_labels_on_customer_id(populated):
    kmeans_rows = index_by_key(populated.rows(clusters.kmeans_segmentation))
    hierarchical_rows = index_by_key(populated.rows(clusters.hierarchical_segmentation))
    expected = [
        row
        | {
            "cluster": kmeans_rows[row["customer_id"]]["cluster"],
            "hc_cluster": hierarchical_rows[row["customer_id"]]["hc_cluster"],
        }
        for row in only(
            populated.sql(INVOICE_SEGMENTS), "customer_id", *METRICS, "segment"
        )
    ]
    assert_same_rows(populated.rows(clusters.clustering_comparison), expected)
