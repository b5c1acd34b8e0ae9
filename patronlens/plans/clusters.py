"""Jobs that cluster customers on scaled RFM features and evaluate the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering import kmeans
from patronlens.clustering.kmeans import DEFAULT_SEED, Clustering
from patronlens.clustering.linkage import Hierarchy
from patronlens.clustering.scaling import Scaling, minmax_scale, scaled_column_names
from patronlens.clustering.silhouette import silhouette
from patronlens.execution import run_concurrently, create_local_df
from patronlens.operators import rfm
from patronlens.operators.joins import attach_scores, compare_clusterings
from patronlens.operators.rfm import METRICS
from patronlens.operators.snapshot_merge import apply_snapshot_updates
from patronlens.operators.summaries import profile_groups
from patronlens.sources.exports import JobOutput
from patronlens.sources.tables import read_lines, read_table

FEATURES = scaled_column_names(METRICS)


def _load_invoice_features(
    spark: SparkSession, data_dir: str, start: str | None, end: str | None
) -> DataFrame:
    return minmax_scale(
        rfm.compute_rfm_metrics(read_lines(spark, data_dir, start, end)), METRICS
    )


def _load_snapshot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.compute_snapshot_rfm_metrics(
        read_table(spark, data_dir, "customer_snapshot")
    )


def _load_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return minmax_scale(_load_snapshot_metrics(spark, data_dir), METRICS)


def _sweep_k(
    features_df: DataFrame, k_values: range, seed: int
) -> dict[int, Clustering]:
    return {
        k: model
        for k, model in kmeans.fit_kmeans(
            features_df, FEATURES, k_values, seed=seed
        ).items()
        if k in k_values
    }


def _cluster_at_knee(
    features_df: DataFrame, max_k: int, seed: int
) -> tuple[Clustering, dict[int, float]]:
    """Return the clustering at the knee of the cost curve for k >= 2, and the cost for each of those k."""
    models = _sweep_k(features_df, range(1, max_k + 1), seed)
    costs = {k: model.cost for k, model in models.items() if k > 1}
    return models.get(kmeans.choose_k(costs), Clustering.empty(FEATURES)), costs


def scaled_rfm_features(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Min-max scale the RFM metrics of invoice customers to [0, 1] so they carry equal weight in distances."""
    return _load_invoice_features(spark, data_dir, start, end).select(
        "customer_id", *FEATURES
    )


def kmeans_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 6,
    starts: int = 10,
    seed: int = DEFAULT_SEED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Cluster invoice customers with k-means and report the centroids and cost.

    Clusters are numbered in ascending order of mean spend.
    """
    features_df = _load_invoice_features(spark, data_dir, start, end)
    clustered_df, clustering = kmeans.kmeans_segments(
        features_df, FEATURES, k, starts, seed=seed
    )
    JobOutput(spark, output_dir).report("kmeans", clustering.report())
    return clustered_df.select("customer_id", *METRICS, "cluster")


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    starts: int = 10,
    seed: int = DEFAULT_SEED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return the size and mean unscaled metrics of each k-means cluster of invoice customers."""
    clustered_df, _ = kmeans.kmeans_segments(
        _load_invoice_features(spark, data_dir, start, end),
        FEATURES,
        k,
        starts,
        seed=seed,
    )
    return profile_groups(clustered_df, "cluster")


def _compute_cost_curve(features_df: DataFrame, max_k: int, seed: int) -> DataFrame:
    rows = [
        (k, model.cost, model.centres)
        for k, model in _sweep_k(features_df, range(1, max_k + 1), seed).items()
    ]
    return create_local_df(
        features_df.sparkSession,
        rows,
        "k int, cost double, centres array<array<double>>",
    )


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 29,
    seed: int = DEFAULT_SEED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute the k-means cost on invoice customers for each k from 1 to ``max_k``."""
    return _compute_cost_curve(
        _load_invoice_features(spark, data_dir, start, end), max_k, seed
    )


def snapshot_elbow_curve(
    spark: SparkSession, data_dir: str, *, max_k: int = 29, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the k-means cost on snapshot customers for each k from 1 to ``max_k``."""
    return _compute_cost_curve(_load_snapshot_features(spark, data_dir), max_k, seed)


def _compute_silhouette_curve(
    features_df: DataFrame, max_k: int, seed: int
) -> DataFrame:
    models = list(_sweep_k(features_df, range(2, max_k + 1), seed).values())
    overall_df = silhouette(
        features_df, FEATURES, [model.label() for model in models]
    ).filter("label IS NULL")
    scores_by_index = dict(overall_df.select("labelling", "silhouette").collect())
    rows = [
        (len(model.centres), scores_by_index[i], model.centres)
        for i, model in enumerate(models)
    ]
    return create_local_df(
        features_df.sparkSession,
        rows,
        "k int, silhouette double, centres array<array<double>>",
    )


def silhouette_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 9,
    seed: int = DEFAULT_SEED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compute the mean silhouette score of k-means on invoice customers for each k from 2 to ``max_k``."""
    return _compute_silhouette_curve(
        _load_invoice_features(spark, data_dir, start, end), max_k, seed
    )


def snapshot_silhouette_sweep(
    spark: SparkSession, data_dir: str, *, max_k: int = 9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the mean silhouette score of k-means on snapshot customers for each k from 2 to ``max_k``."""
    return _compute_silhouette_curve(
        _load_snapshot_features(spark, data_dir), max_k, seed
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean silhouette scores for the rule-based snapshot segments, as a baseline for clustering."""
    features_df = minmax_scale(
        rfm.segment_snapshot(read_table(spark, data_dir, "customer_snapshot")), METRICS
    )
    scores_df = silhouette(features_df, FEATURES, ["segment"])
    return scores_df.selectExpr(
        "coalesce(label, 'all') AS segment", "customers", "silhouette"
    )


def snapshot_cluster_count(
    spark: SparkSession, data_dir: str, *, max_k: int = 19, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Choose the number of clusters for snapshot customers at the knee of the k-means cost curve."""
    _, costs = _cluster_at_knee(_load_snapshot_features(spark, data_dir), max_k, seed)
    rows = [
        (k, costs[k], distance, k == kmeans.choose_k(costs))
        for k, distance in kmeans.compute_knee_distances(costs).items()
    ]
    return create_local_df(
        spark, rows, "k int, cost double, gap double, chosen boolean"
    )


def snapshot_kmeans_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_k: int = 19,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster snapshot customers with k chosen by the elbow method, and report the costs and cluster profiles."""
    output = JobOutput(spark, output_dir)
    features_df = _load_snapshot_features(spark, data_dir)
    clustering, costs = _cluster_at_knee(features_df, max_k, seed)
    clustered_df = features_df.withColumns(
        {"k": F.lit(len(clustering.centres)), "cluster": clustering.label()}
    )
    output.report("cluster_costs", costs)
    output.csv("cluster_profile", profile_groups(clustered_df, "cluster"))
    return clustered_df.select("customer_id", *METRICS, "k", "cluster")


def cluster_assignment_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_k: int = 19,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign customers in the updated snapshot to the saved clusters, alongside their previous cluster.

    The first run fits the scaler and the clusters on the snapshot without updates and saves them as
    ``cluster_model``. Later runs only load that model, so updates never change the centroids.
    """
    output = JobOutput(spark, output_dir)

    def load_baseline_and_ensure_model() -> DataFrame:
        metrics_df = _load_snapshot_metrics(spark, data_dir)
        if not output.versions("cluster_model").current():
            scaler = Scaling.fit(metrics_df, METRICS)
            clustering, _ = _cluster_at_knee(scaler.apply(metrics_df), max_k, seed)
            output.report(
                "cluster_model", {"bounds": scaler.bounds, **clustering.report()}
            )
        return metrics_df

    def load_updated_metrics() -> DataFrame:
        tables = (
            read_table(spark, data_dir, name)
            for name in ("customer_snapshot", "snapshot_updates")
        )
        return rfm.compute_snapshot_rfm_metrics(apply_snapshot_updates(*tables))

    baseline_df, updated_df = run_concurrently(
        spark, load_baseline_and_ensure_model, load_updated_metrics
    )
    model = output.read_report("cluster_model")
    scaler = Scaling(model["bounds"])
    previous_cluster = kmeans.nearest_centre(FEATURES, model["centres"]).alias(
        "previous_cluster"
    )
    current_cluster = kmeans.nearest_centre(FEATURES, model["means"]).alias("cluster")
    return attach_scores(
        scaler.apply(updated_df).select("customer_id", *METRICS, current_cluster),
        scaler.apply(baseline_df).select("customer_id", previous_cluster),
    )


def hierarchical_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 5,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Cluster invoice customers with average linkage, and report the dendrogram leaves and cluster profiles."""
    output = JobOutput(spark, output_dir)
    hierarchy = Hierarchy(_load_invoice_features(spark, data_dir, start, end), FEATURES)
    clustered_df = hierarchy.cut(k)
    output.report("hierarchy", hierarchy.report())
    output.csv("hierarchical_clusters", profile_groups(clustered_df, "hc_cluster"))
    return clustered_df.select("customer_id", *METRICS, "leaf", "hc_cluster")


def linkage_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return the dendrogram merge table for invoice customers, flagging the merges of the top ten branches."""
    merges_df = Hierarchy(
        _load_invoice_features(spark, data_dir, start, end), FEATURES
    ).merge_table(branches=10)
    return merges_df.withColumnRenamed("top", "top_ten")


def clustering_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return each invoice customer's RFM segment, k-means cluster and hierarchical cluster."""
    features_df = _load_invoice_features(spark, data_dir, start, end)
    segmented_df, (_, clustering), hierarchy = run_concurrently(
        spark,
        lambda: rfm.add_rfm_labels(features_df),
        lambda: kmeans.kmeans_segments(features_df, FEATURES, seed=seed),
        lambda: Hierarchy(features_df, FEATURES),
    )
    comparison_df = compare_clusterings(
        segmented_df.withColumn("cluster", clustering.label()), hierarchy.cut()
    )
    return comparison_df.select(
        "customer_id", *METRICS, "segment", "cluster", "hc_cluster"
    )
