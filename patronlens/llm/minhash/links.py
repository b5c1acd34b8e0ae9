"""Build verified edges from LSH band buckets without enumerating the candidate pairs in a bucket.

A cluster of similar texts collides in many buckets. Each bucket therefore selects its most central text as the *hub*,
and all buckets with the same hub form one *group*, which is verified once. Verification runs on *tiles* of bounded
size and returns at most one edge per text. A group too large for one tile takes two passes. First, each slice of the
group is verified together with the hub, and texts connected to the hub are marked ``settled``. The unsettled texts are
then compared against all slices, except for texts that provably have too many unique shingles to match any other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, materialize_with_metrics
from patronlens.llm.batches import apply_text_kernel
from patronlens.llm.minhash.sketch import FULL_SKETCH_SCHEMA, MinHash
from patronlens.operators.joins import lookup_join

# Each text occupies one slot in a slice, plus one extra slot per this many shingles.
_SHINGLES_PER_SLOT = 1024


def find_verified_edges(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, slice_size: int
) -> DataFrame:
    """Return ``node, root`` edges with the same connected components as the graph of all verified matches.

    ``nodes`` must be materialized and have the columns ``node, text_key, bands``. ``texts`` has ``text_key, text``.
    """
    candidates = _find_bucket_hubs(nodes).join(nodes.select("node", "text_key"), "node")
    candidate_texts = (
        lookup_join(texts, candidates, ["text_key"])
        .select("node", "hubs", "text")
        .distinct()
    )
    sketches = candidate_texts.select(
        "node",
        "hubs",
        apply_text_kernel(minhash.in_full, FULL_SKETCH_SCHEMA).alias("set"),
    )
    members = (
        materialize(sketches.select("node", "hubs", "set.*"))
        .withColumn("hub", F.explode("hubs"))
        .drop("hubs")
    )

    slice_counts = members.groupBy("hub").agg(_count_slices(slice_size).alias("slices"))
    large_groups, metrics = materialize_with_metrics(
        slice_counts.filter("slices > 1"), groups="count(*)"
    )
    first_pass_edges = materialize(
        _verify_tiles(_build_hub_tiles(members, large_groups), minhash)
    )
    if not metrics["groups"]:
        return first_pass_edges.select("node", "root")
    large_group_members = lookup_join(members, large_groups, ["hub"], "left_semi")
    second_pass_candidates = _filter_link_candidates(
        large_group_members, first_pass_edges.filter("root = hub"), minhash
    )
    tiles = large_group_members.join(
        _build_slice_pair_tiles(second_pass_candidates, slice_size), ["hub", "node"]
    )
    return first_pass_edges.unionByName(_verify_tiles(tiles, minhash)).select(
        "node", "root"
    )


def _find_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """For each node that shares a bucket with another, return the ``hubs`` of its buckets (at most one per band)."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    memberships = materialize(node_buckets.join(shared_buckets, "bucket"))
    centrality = memberships.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = (
        memberships.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node")).node.alias("hub"))
    )
    return (
        memberships.join(materialize(hubs), "bucket")
        .groupBy("node")
        .agg(F.collect_set("hub").alias("hubs"))
    )


def _count_slices(slice_size: int, condition: Column | None = None) -> Column:
    slots = 1 + F.expr(f"n_shingles div {_SHINGLES_PER_SLOT}")
    return F.ceil(
        F.sum(slots if condition is None else F.when(condition, slots).otherwise(0))
        / slice_size
    )


def _build_hub_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one tile per slice of a group, replicating the hub to every tile."""
    with_slice_counts = lookup_join(members, large_groups, ["hub"], "left").fillna(
        {"slices": 1}
    )
    tile_expr = "explode(if(node = hub, sequence(0, slices - 1), array(pmod(xxhash64(node), slices)))) AS tile"
    return with_slice_counts.selectExpr("*", "node = hub AS settled", tile_expr)


def _filter_link_candidates(
    members: DataFrame, hub_edges: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members of large groups that could still match, flagged ``settled`` if already connected to the hub.

    A shingle unique to one of these texts cannot be in any intersection. This gives an upper bound on a text's Jaccard
    similarity to any other, which prunes texts that only share a passage as well as heavily edited copies.
    """
    by_shingle = members.select("node", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    unique_counts = unique_shingles.groupBy("node").agg(F.count("*").alias("own"))
    candidates = (
        members.select("hub", "node", "n_shingles")
        .join(unique_counts, "node", "left")
        .fillna({"own": 0})
    )

    def can_reach_threshold(other_size: Column) -> Column:
        max_intersection = F.col("n_shingles") - F.col("own")
        min_union = F.col("own") + F.greatest(max_intersection, other_size)
        return (
            max_intersection * minhash.ratio.denominator
            >= min_union * minhash.ratio.numerator
        )

    candidates = materialize(candidates.filter(can_reach_threshold(F.lit(0))))
    candidates = lookup_join(
        candidates,
        candidates.groupBy("hub").agg(F.min("n_shingles").alias("smallest")),
        ["hub"],
    )
    candidates = (
        candidates.filter(can_reach_threshold(F.col("smallest")))
        .join(hub_edges, ["hub", "node"], "left")
        .filter("node != hub")
    )
    return materialize(
        candidates.selectExpr(
            "hub", "node", "n_shingles", "root IS NOT NULL AS settled"
        )
    )


def _build_slice_pair_tiles(candidates: DataFrame, slice_size: int) -> DataFrame:
    """Slice a group's unsettled and settled texts separately, and pair each unsettled slice with every other slice."""
    slice_counts = candidates.groupBy("hub").agg(
        _count_slices(slice_size, ~F.col("settled")).alias("n_loose"),
        _count_slices(slice_size, F.col("settled")).alias("n_settled"),
    )
    sliced = lookup_join(
        candidates, slice_counts.filter("n_loose > 0"), ["hub"]
    ).selectExpr(
        "*",
        "if(settled, n_loose + pmod(hash(node), n_settled), pmod(hash(node), n_loose)) AS own",
        "explode(sequence(0, n_loose + if(settled, 0, n_settled) - 1)) AS other",
    )
    paired = sliced.filter("own != other OR n_loose + n_settled = 1")
    return paired.selectExpr(
        "hub",
        "node",
        "settled",
        "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
    )


def _verify_tiles(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Link each text to the ``root`` of its connected component within the tile, preferring the hub as the root."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = (
            tile.sort_by([("settled", "descending"), ("node", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        hubs = tile["hub"].to_numpy()
        nodes = tile["node"].to_numpy()
        is_settled = tile["settled"].to_numpy(zero_copy_only=False)
        labels = minhash.merge_labels(
            np.where(is_settled, -1, np.arange(len(tile))),
            tile["signature"],
            tile["shingles"],
        )
        return pa.table(
            {
                "hub": hubs,
                "node": nodes,
                "root": np.where(labels < 0, hubs, nodes[labels]),
            }
        )

    grouped = tiles.select(
        "hub", "tile", "node", "settled", "signature", "shingles"
    ).groupBy("hub", "tile")
    return grouped.applyInArrow(verify_tile, "hub long, node long, root long").filter(
        "node != root"
    )
