from celeiro.plans.markets.summaries import ROLLUP_LEVELS, roll_up_market
from celeiro.plans.surveys.spec import build_survey_dimensions
from tests.builders import make_df, labels, get_physical_plan
from tests.comparison import collect_sorted

FACTS_SCHEMA = (
    "safra bigint, categoria bigint, cultura bigint, regiao bigint, cod_ibge int, "
    "area int, valor_de_mercado_mi_rs int, valor_de_mercado_mi_usd int"
)


def test_rollup_counts_distinct_municipalities_without_expanding_them(spark):
    rows = [
        (1, 1, 1, 1, 7),
        (1, 1, 1, 1, 7),
        (1, 1, 3, 1, 7),
        (1, 1, 2, 1, 7),
        (1, 1, 1, 2, 8),
    ]
    facts_df = make_df(spark, FACTS_SCHEMA, [*rows, (1, 1, 2, 2, None)])
    labels_df = labels(
        spark, ("cultura", 2, "B"), ("cultura", 3, "A"), ("regiao", 2, "B")
    )
    totals_df = roll_up_market(facts_df, build_survey_dimensions(labels_df))
    (expand_node,) = [
        node for node in get_physical_plan(totals_df).splitlines() if "Expand" in node
    ]
    assert "cod_ibge" not in expand_node
    assert collect_sorted(
        totals_df, "level", *ROLLUP_LEVELS[2:], "fact_rows", "municipalities"
    ) == [
        (0, None, None, 6, 2),
        (1, None, None, 6, 2),
        (2, None, None, 6, 2),
        (3, "A", None, 4, 2),
        (3, "B", None, 2, 1),
        (4, "A", "A", 3, 1),
        (4, "A", "B", 1, 1),
        (4, "B", "A", 1, 1),
        (4, "B", "B", 1, 0),
    ]
