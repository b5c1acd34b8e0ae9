"""Cluster near-duplicate documents and keep one document per cluster.

Texts with identical shingle sets are collapsed into one node up front, so exact duplicates need no comparisons. Each
row is matched on its own text, regardless of its ID. A text that is null or has no words has an empty shingle set and
never matches anything, not even identical texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, materialize_with_metrics
from patronlens.functions.sql import unique_column_name
from patronlens.llm.batches import apply_text_kernel
from patronlens.llm.columns import digest, normalize_text
from patronlens.llm.components import connected_components
from patronlens.llm.frames import join_lookup
from patronlens.llm.minhash.links import find_verified_edges
from patronlens.llm.minhash.sketch import BANDED_SKETCH_SCHEMA, MinHash
from patronlens.operators.joins import lookup_join

# Computing MinHash values takes hundreds of passes over a slice, so it should fit in the CPU cache.
_SKETCH_SLICE_BYTES = 512 << 10


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), slice_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the cluster) and ``kept`` for each row.

    ``kept`` is true if the row's ID equals ``component_id``, so duplicate rows get the same value. ``component_id`` is
    null only if all IDs in the cluster are null. A task verifies at most about twice ``slice_size`` texts at a time,
    and fewer if they are long; ``slice_size`` does not affect the result.
    """
    keyed_docs, clusters = _build_duplicate_clusters(docs, minhash, slice_size)
    component_ids = clusters.groupBy("family").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(clusters, component_ids, ["family"]).select(
        "set_key", "component_id"
    )
    labelled = lookup_join(keyed_docs, labels, ["set_key"], "left")
    assignments = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )
    return assignments.withColumn("kept", F.expr("component_id <=> doc_id"))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), slice_size: int = 512
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest ``doc_id``, nulls last.

    Ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    keyed_docs, clusters = _build_duplicate_clusters(docs, minhash, slice_size)
    members = lookup_join(keyed_docs, clusters.select("set_key", "family"), ["set_key"])
    members = materialize(
        members.groupBy("family", "doc_id", "text_key").agg(
            F.count("*").alias("copies")
        )
    )
    first_member = F.min(
        F.struct(F.isnull("doc_id").alias("is_last"), "doc_id", "text_key", "copies")
    ).alias("first")
    representatives, metrics = materialize_with_metrics(
        members.groupBy("family").agg(first_member),
        repeated="count_if(first.copies > 1)",
    )
    representative_by_text = lookup_join(
        members.select("family", "text_key").distinct(), representatives, ["family"]
    ).drop("family")

    def count_candidate_copies(matched: Column) -> Column:
        is_representative = matched.first.doc_id.eqNullSafe(F.col("doc_id")) & (
            matched.first.text_key == _text_key()
        )
        return (
            F.when(matched.isNull(), 1)
            .when(is_representative, matched.first.copies)
            .otherwise(0)
        )

    copies_col = unique_column_name("copies", docs.columns)
    with_copies = join_lookup(
        docs,
        _text_key(),
        representative_by_text,
        lambda matched: {copies_col: count_candidate_copies(matched)},
    )
    deduplicated = with_copies.filter(F.col(copies_col) == 1)
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            with_copies.filter(F.col(copies_col) > 1).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(copies_col)


def _text_key() -> Column:
    return F.unhex(digest(normalize_text()))


def _build_duplicate_clusters(
    docs: DataFrame, minhash: MinHash, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their text and set keys, and the cluster ID (``family``) of each set with exact or near duplicates."""
    texts = docs.select("doc_id", _text_key().alias("text_key"), "text")
    sketch = apply_text_kernel(
        minhash.banded, BANDED_SKETCH_SCHEMA, limit=_SKETCH_SLICE_BYTES
    ).alias("sketch")
    keyed_docs = materialize(
        texts.select("doc_id", "text_key", sketch).select(
            "doc_id", "text_key", "sketch.*"
        )
    )
    shingle_sets = keyed_docs.filter("n_shingles > 0").groupBy("set_key", "bands")
    shingle_sets = shingle_sets.agg(
        F.min("text_key").alias("text_key"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("rows"),
    )
    nodes = materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id())
    )

    components = connected_components(
        find_verified_edges(nodes, texts, minhash, slice_size)
    )
    node_roots = components.unionByName(
        components.selectExpr("root AS node", "root").distinct()
    )
    clusters = nodes.join(node_roots, "node", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    return keyed_docs.drop("bands"), materialize(
        clusters.selectExpr("set_key", "first_id", "coalesce(root, node) AS family")
    )
