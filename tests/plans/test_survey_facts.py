from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from celeiro.plans.surveys import facts
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import (
    INDICATOR,
    MARKET,
    PURCHASE,
    build_survey_dimensions,
)
from tests.builders import failing, labels, get_physical_plan, make_survey_df
from tests.comparison import collect_sorted
from tests.interruption import Stopped, stop_before_publishing


@pytest.fixture(scope="module")
def dimensions(spark):
    return build_survey_dimensions(labels(spark, ("categoria", 2, "SEMENTES")))


def test_encode_applies_seed_category_and_blank_value_rules(spark, dimensions):
    areas = {"area_cultivada_1000_ha": "2,0", "area_potencial_tratada_1000_ha": " "}
    raw_df = make_survey_df(
        spark,
        INDICATOR,
        {
            "categoria": "SEMENTES",
            "aplicacoes": "junk",
            "produtos_mistura": None,
            **areas,
        },
        {"aplicacoes": " ", **areas},
        {"aplicacoes": "junk"},
        {"aplicacoes": "  "},
        {"adocao": " "},
    )
    encoded_df = facts.encode(raw_df, INDICATOR, dimensions, ["row_id"])
    assert collect_sorted(
        encoded_df, "row_id", "aplicacoes", "produtos_mistura", "area"
    ) == [
        (1, 1, 1, 2),
        (2, None, Decimal("1.5"), None),
    ]


def test_malformed_rows_are_quarantined_only_if_labels_match(
    spark, warehouse, dimensions
):
    raw_df = make_survey_df(
        spark,
        MARKET,
        {"sequencia": None, "cod_ibge": None},
        {"cod_ibge": "7.0", "area": "1.234,5"},
        {"cultura": "a", "area": "1.234,5"},
    )
    table = facts.load_facts(warehouse, MARKET, raw_df, dimensions)
    assert collect_sorted(table.read(), "sequencia", "cod_ibge") == [(93, None)]
    quarantined_df = facts.malformed_table(warehouse, MARKET).read()
    assert collect_sorted(quarantined_df, "area", "malformed") == [
        ("1.234,5", ["area", "cod_ibge"])
    ]


def test_load_facts_write_modes(spark, warehouse, dimensions):
    raw_df = make_survey_df(
        spark, PURCHASE, {"local_compra": "a name", "idlocal_compra": "042"}
    )
    for mode, expected_count in [
        ("append", 1),
        ("append", 2),
        ("replace", 1),
        ("replace", 1),
    ]:
        table = facts.load_facts(warehouse, PURCHASE, raw_df, dimensions, mode)
        assert collect_sorted(table.read(), "local_compra") == [(42,)] * expected_count
    with pytest.raises(ValueError, match="unknown mode"):
        facts.load_facts(warehouse, PURCHASE, raw_df, dimensions, "Replace")
    with pytest.raises(PySparkException):
        facts.load_facts(warehouse, PURCHASE, failing(raw_df), dimensions, "replace")
    assert table.read().count() == 1


def test_loads_with_different_lineage_columns_share_tables(
    spark, warehouse, dimensions
):
    raw_df = make_survey_df(spark, PURCHASE, {}, {"area": "junk"})
    uploaded_df = raw_df.withColumnRenamed("row_id", "file_id").drop(
        "upload_id", "uploaded_at"
    )
    facts.load_facts(warehouse, PURCHASE, uploaded_df, dimensions, keep=["file_id"])
    table = facts.load_facts(warehouse, PURCHASE, raw_df, dimensions, keep=["row_id"])
    assert collect_sorted(table.read(), "file_id", "row_id") == [(None, 1), (1, None)]
    assert facts.malformed_table(warehouse, PURCHASE).read().count() == 2


def test_atomic_load_reports_rejection_reason_per_upload(spark, warehouse, dimensions):
    raw_df = make_survey_df(
        spark,
        MARKET,
        {"upload_id": 1},
        {"upload_id": 1, "cultura": "unknown", "area": "junk"},
        {"upload_id": 2},
        {"upload_id": 2, "sequencia": "unknown", "area": " "},
        {"upload_id": 3, "cultura": "unknown", "safra": "20/21"},
    )
    for _ in range(2):
        rejections_df = facts.load_uploads_atomically(
            warehouse, MARKET, raw_df, dimensions, load_id="monday"
        )
    assert collect_sorted(rejections_df) == [
        (2, 4, "area", " "),
        (3, 5, "safra", "20/21"),
    ]
    assert collect_sorted(facts.fact_table(warehouse, MARKET).read(), "upload_id") == [
        (1,)
    ]


def test_replay_loads_pending_rows_exactly_once_after_interruption(
    spark, warehouse, dimensions
):
    new_season = {"safra": "2022"}
    raw_df = make_survey_df(
        spark,
        PURCHASE,
        {},
        new_season,
        new_season | {"area": "junk"},
        {"cultura": "unknown"},
    )
    table = facts.load_facts(
        warehouse, PURCHASE, raw_df, dimensions, keep=["row_id"], hold_back=True
    )
    extended_dimensions = build_survey_dimensions(labels(spark, ("safra", 2, "2022")))
    with pytest.raises(Stopped), stop_before_publishing("purchase_held_back"):
        facts.replay_pending_rows(warehouse, PURCHASE, extended_dimensions)
    for _ in range(2):
        facts.replay_pending_rows(warehouse, PURCHASE, extended_dimensions)
    assert collect_sorted(table.read(), "row_id") == [(1,), (2,)]
    assert collect_sorted(
        facts.malformed_table(warehouse, PURCHASE).read(), "row_id"
    ) == [(3,)]
    assert collect_sorted(
        facts.pending_rows_table(warehouse, PURCHASE).read(), "row_id"
    ) == [(4,)]


def test_encode_plan_has_no_shuffle_or_python_udf(spark, tiny_data):
    raw_df = read_survey(spark, tiny_data, MARKET)
    dimensions = read_dimensions(spark, tiny_data)
    plan = get_physical_plan(facts.encode(raw_df, MARKET, dimensions))
    assert "Exchange" not in plan and "Python" not in plan
