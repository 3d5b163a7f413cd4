import itertools
import random
import statistics

import pytest

from celeiro.operators.ordered import (
    forward_fill,
    lower_median,
    build_scd2_history,
    with_rank,
)
from tests.builders import make_df
from tests.comparison import sort_rows, collect_sorted


@pytest.fixture(autouse=True)
def groups_span_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def random_skewed_key(rng):
    return rng.choice([0, rng.randrange(1, 40)])


@pytest.mark.parametrize("chunk_rows", [1, 7, 10_000])
def test_forward_fill_carries_values_across_chunks(spark, chunk_rows):
    rng = random.Random(3)
    rows = [
        (
            random_skewed_key(rng),
            n,
            rng.choice([None] * 20 + ["", "x"]),
            rng.choice([None, str(n)]),
        )
        for n in rng.sample(range(-200, 2000), 800)
    ]
    expected, last_non_null = [], {}
    for sheet, line, *cells in sorted(rows, key=lambda row: row[1]):
        last_non_null |= {
            (sheet, i): cell for i, cell in enumerate(cells) if cell is not None
        }
        expected.append(
            (sheet, line, last_non_null.get((sheet, 0)), last_non_null.get((sheet, 1)))
        )
    lines_df = make_df(spark, "sheet int, line bigint, a string, b string", rows)
    filled_df = forward_fill(lines_df, ["sheet"], "line", ["a", "b"], chunk_rows)
    assert collect_sorted(filled_df) == sort_rows(expected)


def test_ranks_are_consecutive_in_code_point_order(spark):
    rng = random.Random(4)
    rows = {
        (random_skewed_key(rng), "".join(rng.choices("aB ç\uffee🐄", k=4)))
        for _ in range(900)
    }
    expected = [
        (*row, rank)
        for _, group in itertools.groupby(sorted(rows), lambda row: row[0])
        for rank, row in enumerate(group, 1)
    ]
    assert (
        collect_sorted(with_rank(make_df(spark, "g int, t string", rows), ["g"], "t"))
        == expected
    )


def test_lower_median_is_exact(spark):
    rng = random.Random(5)
    rows = [
        (random_skewed_key(rng), rng.choice([7, rng.randint(-99, 99)]))
        for _ in range(300)
    ]
    rows += [(50, 1), (50, 2), (51, 9)]
    expected = {
        g: statistics.median_low([v for k, v in rows if k == g]) for g, _ in rows
    }
    counts_df = make_df(spark, "g int, v int", rows).groupBy("g", "v").count()
    assert dict(lower_median(counts_df, ["g"], "v", "count").collect()) == expected


@pytest.mark.parametrize(
    "chunk_rows", [10, 10_000], ids=["one long group", "all short"]
)
def test_scd2_history_matches_reference_implementation(spark, chunk_rows):
    rng = random.Random(6)
    rows = [
        (
            random_skewed_key(rng) or None,
            rng.randrange(300),
            rng.choice([None, "a", "a", "b"]),
        )
        for _ in range(700)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        value_by_time = {time: value for k, time, value in sort_rows(rows) if k == key}
        starts = [
            next(run) for _, run in itertools.groupby(value_by_time, value_by_time.get)
        ]
        history = itertools.zip_longest(starts, starts[1:])
        expected += [
            (key, n, value_by_time[start], start, end)
            for n, (start, end) in enumerate(history, 1)
        ]
    history = build_scd2_history(
        make_df(spark, "k int, t int, v string", rows), ["k"], "t", "v", chunk_rows
    )
    assert collect_sorted(history) == sort_rows(expected)
