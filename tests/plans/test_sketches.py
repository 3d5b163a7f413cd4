"""Test approximate reports against exact SQL, on the input tables and on heavily skewed data."""

import math
import random

import pytest

from celeiro.plans.markets import queries, sql
from celeiro.sources.tables import table_path
from tests.builders import make_df
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["given", "built"])
def data_dir(request, spark, small_data, tmp_path_factory):
    if request.param == "given":
        return small_data
    rng = random.Random(10)
    output_dir = str(tmp_path_factory.mktemp("sketches"))
    rows = [
        dict.fromkeys(
            ["cultura", "categoria", "subsegmento"], rng.choice([*"AAAAAAAa", None])
        )
        | {
            "safra": rng.choice(["2021"] * 8 + ["02021", "2022", "21/22", None]),
            "cod_ibge": rng.choice(["", " ", "0"]) + str(rng.randrange(50_000)),
            "idlocal_compra": str(
                rng.choice([int(rng.paretovariate(0.7)), rng.randrange(10**6)])
            ),
            "area": rng.choice(["1", "2,5", "30", "0", "-1", " "]),
            "valor_de_mercado_mi_rs": f"{rng.lognormvariate(0, 2):.6f}",
        }
        for _ in range(80_000)
    ]
    for name in ("market_survey", "purchase_survey"):
        make_df(spark, name, rows).repartition(4).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


def index_by_key(table, n_key_columns):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert rows and len({row[:n_key_columns] for row in rows}) == len(rows)
    return {row[:n_key_columns]: row[n_key_columns:] for row in rows}


def test_approx_reach_is_within_five_percent(spark, data_dir):
    exact = index_by_key(run_sql(sql.EXACT_REACH, data_dir), 2)
    assert index_by_key(queries.market_reach_approx(spark, data_dir).toArrow(), 2) == {
        key: (row_count, pytest.approx(reach, rel=0.05, abs=2))
        for key, (row_count, reach) in exact.items()
    }


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = index_by_key(run_sql(sql.SORTED_COSTS, data_dir), 3)
    estimates = index_by_key(
        queries.cost_quantiles_approx(spark, data_dir).toArrow(), 3
    )
    assert estimates.keys() == exact.keys()
    for key, (count, *quantiles) in estimates.items():
        (costs,) = exact[key]
        assert count == len(costs) and quantiles == sorted(quantiles)
        for percentile, estimate in zip([10, 50, 90], quantiles):
            lower_bound = costs[max((percentile - 1) * count // 100, 1) - 1]
            upper_bound = costs[math.ceil((percentile + 1) * count / 100) - 1]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


def test_approx_frequent_outlets_include_all_frequent_and_exclude_rare(spark, data_dir):
    exact = index_by_key(run_sql(sql.OUTLET_MENTIONS, data_dir), 2)
    estimates = index_by_key(
        queries.frequent_outlets_approx(spark, data_dir).toArrow(), 2
    )
    assert {
        key for key, (row_count, count) in exact.items() if count >= 0.01 * row_count
    } <= estimates.keys()
    for key, (season_rows, estimated_count) in estimates.items():
        row_count, count = exact[key]
        assert season_rows == row_count and count >= 0.005 * row_count
        assert abs(estimated_count - count) <= 0.0025 * row_count
