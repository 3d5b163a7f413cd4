import random

import pytest

from celeiro.operators.fuzzy import join_by_edit_distance
from tests.builders import make_df
from tests.comparison import edit_distance, collect_sorted


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_join_returns_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    probes, targets = (
        {
            (rng.randrange(2), "".join(rng.choices("aç🐄", k=rng.randrange(10))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    pairs = [
        (k, p, t, edit_distance(p, t)) for k, p in probes for j, t in targets if j == k
    ]
    joined_df = join_by_edit_distance(
        make_df(spark, "k int, p string", probes),
        "p",
        make_df(spark, "k int, t string", targets),
        "t",
        ["k"],
        max_distance,
    )
    assert collect_sorted(joined_df) == sorted(
        pair for pair in pairs if pair[3] <= max_distance
    )
