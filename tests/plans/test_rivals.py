"""Test top competitors against hand-computed and all-pairs results. All purchases are synthetic."""

import random

from celeiro.operators.ordered import bottom_n_at_or_above
from celeiro.plans.markets import rivals
from celeiro.plans.markets.sql import TOP_COMPETITORS
from celeiro.sources.tables import read_table, table_path
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_sorted

COLUMNS = ["safra", "cod_ibge", "categoria", "idlocal_compra", "valor_de_mercado_mi_rs"]


def purchases(spark, data_dir, rows):
    records = [
        {c: str(v) for c, v in zip(COLUMNS, row) if v is not None} for row in rows
    ]
    make_df(spark, "purchase_survey", records).write.parquet(
        table_path(str(data_dir), "purchase_survey")
    )
    return read_table(spark, str(data_dir), "purchase_survey")


def test_competitor_ranks_first_by_total_without_leading_any_market(spark, tmp_path):
    rows = [
        (2021, 1, "A", 9, 4),
        (2021, 1, "A", 1, 5),
        (2021, 1, "A", 2, 5),
        (2021, 1, "A", 8, 3),
    ]
    rows += [(2021, 1, "B", 9, 4), (2021, 1, "B", 3, 5), (2021, 1, "B", 4, 5)]
    rows += [(2021, 1, "B", 8, "1,5"), (2021, 1, "B", 8, "1,5"), (2022, 1, "A", 9, 1)]
    invalid_rows = [
        (2021, 1, "A", 8, -3),
        (2021, 1, None, 8, 9),
        (2021, 1, "A", "x", 9),
    ]
    competitors_df = rivals.find_top_competitors(
        purchases(spark, tmp_path, rows + invalid_rows), places=1
    )
    assert collect_sorted(competitors_df.where("outlet > 3")) == [
        (2021, 4, 1, 3, 1, 5, 1.0),
        (2021, 8, 1, 9, 2, 6, 1.0),
        (2021, 9, 1, 8, 2, 6, 0.75),
    ]


def test_pair_pruning_matches_brute_force_in_large_markets_with_ties(
    spark, tmp_path, monkeypatch
):
    rng, n_outlets = random.Random(1), 1200
    rows = [(2021, 1, c, o, rng.randint(1, 40)) for o in range(n_outlets) for c in "AB"]
    rows += [
        (2021, rng.randint(2, 60), "A", rng.randrange(n_outlets), rng.randint(1, 9))
        for _ in range(600)
    ]
    original_score = rivals._contested
    pair_counts = []

    def count_and_score(pairs, sales):
        pair_counts.append(pairs.count())
        return original_score(pairs, sales)

    monkeypatch.setattr(rivals, "_contested", count_and_score)
    competitors_df = rivals.find_top_competitors(
        purchases(spark, tmp_path, rows), block_outlets=100
    )
    assert_matches_sql(competitors_df, TOP_COMPETITORS, str(tmp_path))
    assert sum(pair_counts) < n_outlets**2 / 10


def test_bottom_n_handles_chunk_boundaries_and_ties(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [
        (int(rng.random() < 0.1), rng.randint(1, 50), rng.randrange(400))
        for _ in range(600)
    ]
    result_df = bottom_n_at_or_above(
        make_df(spark, "k int, level int, v int", rows), ["k"], "level", "v", 4
    )
    assert collect_sorted(result_df) == [
        (
            key,
            level,
            sorted(v for k, row_level, v in rows if k == key and row_level >= level)[
                :4
            ],
        )
        for key, level in sorted({row[:2] for row in rows})
    ]
