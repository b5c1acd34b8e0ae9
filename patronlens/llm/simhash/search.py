"""Find all fingerprints within a Hamming radius of each other using permuted block tables (Manku et al., 2007).

When split into ``radius + 1`` blocks, two fingerprints within the radius match on at least one block. Each block has
a table in which fingerprints are permuted to put that block first, and only those with the same prefix are compared.
An oversized bucket is recursively split on the blocks of its remaining bits before any comparison. Bucket keys
therefore get longer as the corpus grows and around clusters of similar texts, and no pair is missed.

A cluster of near-duplicates has far more pairs than members. Cluster edges and neighbour counts are therefore
aggregated within each bucket, so that only a few values per member are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize, materialize_with_metrics, union_all
from patronlens.llm.columns import evaluate_once
from patronlens.llm.components import connected_components
from patronlens.llm.frames import join_lookup
from patronlens.llm.simhash.fingerprints import FINGERPRINT_BITS, hamming_distance
from patronlens.operators.joins import lookup_join

# Unrolling more block checks in a join condition approaches the JVM's method size limit for compilation.
_MAX_BLOCK_TESTS = 24


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Return ``first, second, distance`` once for each pair of distinct ``fingerprint`` values within ``radius`` bits.

    Duplicate fingerprints count once and nulls are ignored. ``max_bucket`` affects only performance, not the result.
    """
    pairs = _join_near_pairs(
        *_build_bucket_entries(fingerprints, radius, max_bucket), radius, "inner"
    )
    distance = hamming_distance(F.col("fingerprint"), F.col("second")).alias("distance")
    return pairs.filter("fingerprint < second").select(
        F.col("fingerprint").alias("first"), "second", distance
    )


def _build_bucket_entries(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> tuple[DataFrame, int]:
    """Return the entries of all non-singleton buckets and an upper bound on the length of their ``passed`` arrays.

    No bucket holds more than ``max(max_bucket, 2 ** radius)`` entries.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(f"The radius must be from 0 to {FINGERPRINT_BITS // 4 - 1}.")
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    to_split = distinct.selectExpr(
        "*",
        "fingerprint AS permuted",
        "0L AS table_id",
        "array_repeat(0L, 0) AS passed",
    )
    remaining_bits, levels = FINGERPRINT_BITS, []
    while True:
        block_width = min(remaining_bits // (radius + 1), FINGERPRINT_BITS // 2)
        entries = _explode_permutations(
            to_split, remaining_bits, block_width, radius + 1
        )
        remaining_bits -= block_width
        bucket_sizes = materialize(
            entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        entries, metrics = materialize_with_metrics(
            entries.join(bucket_sizes, "bucket"), largest="coalesce(max(size), 0)"
        )
        if metrics["largest"] <= max_bucket or remaining_bits <= radius:
            levels.append(entries)
            return union_all(levels).select(
                "bucket", "passed", "fingerprint", "permuted"
            ), radius * len(levels)
        levels.append(entries.filter(F.col("size") <= max_bucket))
        to_split = entries.filter(F.col("size") > max_bucket)


def _explode_permutations(
    entries: DataFrame, remaining_bits: int, block_width: int, num_blocks: int
) -> DataFrame:
    """Replicate each entry into one table per block of its lowest ``remaining_bits``, swapping that block to the front.

    ``passed`` holds the bitmasks of the blocks of all earlier tables, permuted in the same way as the entry.
    """
    masks = [
        _to_signed_int64(
            ((1 << block_width) - 1) << (remaining_bits - block_width * (block + 1))
        )
        for block in range(num_blocks)
    ]

    def build_table_entry(block: int) -> Column:
        def permute(bits: Column) -> Column:
            delta = (
                F.shiftrightunsigned(bits, block * block_width)
                .bitwiseXOR(bits)
                .bitwiseAND(masks[block])
            )
            return bits.bitwiseXOR(delta).bitwiseXOR(
                F.shiftleft(delta, block * block_width)
            )

        prior_masks = F.concat(
            "passed", F.array(*map(F.lit, masks[:block])).cast("array<long>")
        )
        return F.struct(
            permute(F.col("permuted")).alias("permuted"),
            F.xxhash64("table_id", F.lit(block)).alias("table_id"),
            F.transform(prior_masks, permute).alias("passed"),
        )

    exploded = entries.select(
        "fingerprint", F.inline(F.array(*map(build_table_entry, range(num_blocks))))
    )
    prefix = F.shiftrightunsigned("permuted", remaining_bits - block_width).alias(
        "lead"
    )
    return exploded.withColumn("bucket", F.struct(prefix, "table_id"))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _is_near_pair(own: Column, other: Column, radius: int) -> Column:
    return (hamming_distance(own, other) <= radius) & (own != other)


def _is_first_match(own: Column, other: Column, radius: int) -> Column:
    """Check that two permuted fingerprints are distinct, within the radius and not matched in an earlier table."""
    no_prior_match = F.forall(
        "passed", lambda mask: own.bitwiseXOR(other).bitwiseAND(mask) != 0
    )
    return _is_near_pair(own, other, radius) & no_prior_match


def _join_near_pairs(
    entries: DataFrame, max_prior_blocks: int, radius: int, how: str
) -> DataFrame:
    """Self-join the entries by bucket, matching near pairs that have not matched in an earlier table.

    The checks on ``passed`` are unrolled where possible, because a lambda in a join condition disables Spark's codegen.
    """
    right = entries.selectExpr(
        "bucket AS other_bucket", "fingerprint AS second", "permuted AS other"
    )
    own = F.col("permuted")
    other = F.col("other")
    same_bucket = F.expr("bucket = other_bucket")
    if max_prior_blocks > _MAX_BLOCK_TESTS:
        return entries.join(
            right, same_bucket & _is_first_match(own, other, radius), how
        )
    no_prior_match = [
        ~own.bitwiseXOR(other).bitwiseAND(F.get("passed", i)).eqNullSafe(0)
        for i in range(max_prior_blocks)
    ]
    return entries.join(
        right, [same_bucket, _is_near_pair(own, other, radius), *no_prior_match], how
    )


def _aggregate_neighbours(
    entries: DataFrame, radius: int, fields: list[str], summarize: Callable[..., Column]
) -> DataFrame:
    """Return one row per bucket entry by applying ``summarize`` to its ``fields`` and an array of its neighbours'."""

    def summarize_member(own: Column) -> Column:
        matches = F.filter(
            "members",
            lambda other: _is_first_match(own.permuted, other.permuted, radius),
        )
        return evaluate_once(matches, lambda neighbours: summarize(own, neighbours))

    buckets = entries.groupBy("bucket", "passed").agg(
        F.collect_list(F.struct(*fields, "permuted")).alias("members")
    )
    return buckets.select(F.inline(F.transform("members", summarize_member)))


def _summarize_neighbourhoods(entries: DataFrame, radius: int) -> DataFrame:
    """Return each fingerprint's total neighbour row count (``near_rows``) and its lowest-hash neighbour (``hub``)."""

    def summarize(own: Column, neighbours: Column) -> Column:
        row_count = F.aggregate(
            neighbours,
            F.lit(0).cast("long"),
            lambda acc, neighbour: acc + neighbour.rows,
        )
        return F.struct(
            own.fingerprint.alias("fingerprint"),
            row_count.alias("rows"),
            F.array_min(neighbours).alias("least"),
        )

    hashed = entries.withColumn("draw", F.xxhash64("fingerprint"))
    summaries = _aggregate_neighbours(
        hashed, radius, ["draw", "fingerprint", "rows"], summarize
    )
    return summaries.groupBy("fingerprint").agg(
        F.sum("rows").alias("near_rows"), F.min("least").fingerprint.alias("hub")
    )


def _build_spanning_edges(
    entries: DataFrame, hubs: DataFrame, radius: int
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the near pairs.

    Edges connect each fingerprint to its hub, and the two hubs of each near pair. The members of a cluster share a few
    hubs, so its pairs reduce to a few edges per member.
    """

    def summarize(own: Column, neighbours: Column) -> Column:
        lower_hubs = F.filter(
            F.array_distinct(neighbours.hub), lambda hub: hub < own.hub
        )
        return F.struct(own.hub.alias("hub"), lower_hubs.alias("lower"))

    adjacent_hubs = _aggregate_neighbours(
        entries.join(hubs, "fingerprint"), radius, ["hub"], summarize
    )
    return hubs.unionByName(
        adjacent_hubs.select(F.explode("lower").alias("fingerprint"), "hub")
    )


def cluster_fingerprints(
    docs: DataFrame, radius: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Add ``n_links`` and ``class_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint``.

    ``n_links`` is the number of other rows within the radius, and ``class_id`` is the smallest ``doc_id`` in the row's
    connected component. Rows with equal or near fingerprints are counted without materializing their pairs. Duplicate
    rows link to each other, a null fingerprint has no links, and ``class_id`` is null only if all IDs in the component
    are null.
    """
    non_null_docs = docs.filter(F.col("fingerprint").isNotNull())
    nodes = materialize(
        non_null_docs.groupBy("fingerprint").agg(
            F.count("*").alias("rows"), F.min("doc_id").alias("first_id")
        )
    )
    matched_entries = _join_near_pairs(
        *_build_bucket_entries(nodes, radius, max_bucket), radius, "left_semi"
    )
    entries = materialize(
        matched_entries.join(nodes.select("fingerprint", "rows"), "fingerprint")
    )
    neighbourhoods = materialize(_summarize_neighbourhoods(entries, radius))
    roots = connected_components(
        _build_spanning_edges(
            entries, neighbourhoods.select("fingerprint", "hub"), radius
        )
    )
    members = nodes.join(neighbourhoods, "fingerprint", "left").withColumnRenamed(
        "fingerprint", "node"
    )
    members = members.join(roots, "node", "left").selectExpr(
        "node",
        "first_id",
        "coalesce(root, node) AS root",
        "rows - 1 + coalesce(near_rows, 0) AS n_links",
    )
    linked = materialize(members.filter("n_links > 0"))
    labelled = lookup_join(
        linked,
        linked.groupBy("root").agg(F.min("first_id").alias("class_id")),
        ["root"],
    )
    return join_lookup(
        docs,
        F.col("fingerprint"),
        labelled.select("node", "n_links", "class_id"),
        lambda match: {
            "n_links": F.coalesce(match.n_links, F.lit(0)),
            "class_id": F.coalesce(match.class_id, "doc_id"),
        },
    )
