import random
from itertools import pairwise

import pytest

from tiffin.operators.components import connected_components


def find_reference_components(edges: list[tuple]) -> dict:
    valid_edges = [(a, b) for a, b in edges if None not in (a, b) and a != b]
    labels = {node: node for edge in valid_edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in valid_edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_random_edges(n_edges: int, n_nodes: int) -> list[tuple]:
    rng = random.Random(2)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


GRAPHS = {
    "long chain": list(pairwise(random.Random(3).sample(range(150), 150))),
    "greatest node as hub": [(999, leaf) for leaf in range(200)],
    "sparse": generate_random_edges(150, 250),
    "loops, repeats and nulls": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None), (None, 5)],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_labels_each_node_with_minimum_id_in_component(frame, edges):
    actual = connected_components(frame("a int, b int", edges), "a", "b").collect()
    assert sorted(actual) == sorted(find_reference_components(edges).items())
