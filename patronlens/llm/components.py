"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``input_edges`` has two integer columns. Direction, duplicate edges, self-loops and null endpoints are ignored.
    Each step joins on a per-node minimum instead of collecting adjacency lists, so heavily skewed node degrees
    are safe. Every step is materialized, and the number of steps is logarithmic in the component size.
    """
    oriented_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
