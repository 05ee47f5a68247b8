import random
from itertools import pairwise

import numpy as np

from fitloom.frames import create_local_dataframe
from fitloom.llm import components
from fitloom.llm.components import (
    connected_components,
    contract_edges,
    find_local_roots,
)
from tests.llm.corpora import find_connected_components


def graph() -> tuple[list[tuple[int, int]], dict[int, int]]:
    """Return edges (a long path, a large star and random pairs) and the minimum node ID in each node's component."""
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((350, leaf) for leaf in range(200, 400)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)]
    return edges, {
        node: min(component)
        for component in find_connected_components(range(600), edges)
        for node in component
    }


def test_component_root_is_minimum_node_id(spark):
    edges, roots = graph()
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_find_local_roots_matches_reference_components():
    edges, roots = graph()
    assert find_local_roots(600, *np.array(edges).T).tolist() == [
        roots[node] for node in range(600)
    ]


def test_edge_contraction_across_partitions_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(components, "_TASK_EDGES", 200)
    edges, roots = graph()
    contracted = contract_edges(create_local_dataframe(spark, edges, "a long, b long"))
    assert contracted.rdd.getNumPartitions() == 3
    assert find_local_roots(600, *np.array(contracted.collect()).T).tolist() == [
        roots[node] for node in range(600)
    ]
