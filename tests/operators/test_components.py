import itertools
import random

import pytest

from celeiro.operators.components import connected_components
from tests.builders import make_df

RNG = random.Random(7)
GRAPHS = {
    "empty": [],
    "odd links": [
        (1, 1),
        (2, None),
        (None, 3),
        (4, 5),
        (5, 4),
        (4, 5),
        (6, 7),
        (7, 8),
        (8, 6),
    ],
    "sorted chain": list(itertools.pairwise(range(300))),
    "shuffled chain": list(itertools.pairwise(RNG.sample(range(300), 300))),
    "hub": [(150, node) for node in range(300)],
    "sparse": [(RNG.randrange(400), RNG.randrange(400)) for _ in range(220)],
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_component_roots_match_reference_implementation(spark, links):
    component_by_node = {}
    for a, b in links:
        if None not in (a, b):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    roots_df = connected_components(make_df(spark, "a int, b int", links))
    assert sorted(roots_df.collect()) == sorted(expected)
