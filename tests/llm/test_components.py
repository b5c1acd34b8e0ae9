import random

from patronlens.execution import create_local_df
from patronlens.llm.components import connected_components
from tests.llm.support import components


def test_path_star_and_random_graphs_match_union_find(spark):
    rng = random.Random(7)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(60, 199))]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    degenerate_edges = [(400, 400), (401, None), (None, None), *edges[:5]]
    actual = connected_components(
        create_local_df(spark, edges + degenerate_edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in enumerate(components(400, edges)) if node != root
    ]
