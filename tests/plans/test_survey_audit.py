import re
import unicodedata

from celeiro.operators.relational import BROADCAST_SETTING
from celeiro.plans.surveys import audit, queries
from celeiro.plans.surveys.labels import extend_dimensions, suggest_labels
from celeiro.plans.surveys.restatement import restate
from celeiro.plans.surveys.spec import (
    INDICATOR,
    MARKET,
    PURCHASE,
    SEASON_COLUMNS,
    build_survey_dimensions,
)
from celeiro.sources.tables import read_table
from tests.builders import at, labels, plans_of_writes, make_survey_df
from tests.comparison import edit_distance, sort_rows, collect_sorted


def test_duplicate_uploads_require_same_rows_and_multiplicities(spark):
    a = {"cultura": None, "regiao": ""}
    b = {"cultura": "", "regiao": None}
    uploads = {1: [a, b, b], 2: [b, a, b], 3: [a, a, b], 4: [a, b], 5: [a, b]}
    records = [
        {"upload_id": upload_id, "uploaded_at": at(upload_id == 1), **row}
        for upload_id, rows in uploads.items()
        for row in rows
    ]
    result_df = audit.find_duplicate_uploads(
        make_survey_df(spark, MARKET, *records), MARKET
    )
    expected = [
        (1, 3, 2, 2),
        (2, 3, 2, None),
        (3, 3, 2, None),
        (4, 2, 2, None),
        (5, 2, 2, 4),
    ]
    assert collect_sorted(result_df) == expected


def test_outlier_detection_is_exact_to_ten_decimal_places(spark):
    cost_rows = [{"custo_rs": f"{n}e-10"} for n in (10, 19, 20, 20, 21, 31)]
    zero_spread_rows = [
        {"subsegmento": "flat", "custo_rs": cost} for cost in ("5", "5", "500")
    ]
    outliers_df = audit.find_cost_outliers(
        make_survey_df(spark, INDICATOR, *cost_rows, *zero_spread_rows)
    )
    assert collect_sorted(outliers_df, "row_id") == [(6,)]


def test_extend_dimensions_is_idempotent(spark):
    pairs = [("b", "2021"), ("B", " 02022"), (None, "x")]
    overrides = [{"cultura": crop, "safra": season} for crop, season in pairs]
    raw_dfs = {"purchase": make_survey_df(spark, PURCHASE, *overrides)}
    initial_df = labels(spark, ("cultura", 9, None)).where("dim_name <> 'curva_abc'")
    extended_df = extend_dimensions(raw_dfs, build_survey_dimensions(initial_df))
    assert collect_sorted(extended_df.where("is_new").drop("is_new")) == [
        ("cultura", 10, "B"),
        ("cultura", 11, "b"),
        ("curva_abc", 1, "A"),
        ("safra", 2, "2022"),
    ]
    assert (
        extend_dimensions(raw_dfs, build_survey_dimensions(extended_df))
        .where("is_new")
        .isEmpty()
    )


def test_late_arriving_upload_does_not_supersede_newer_rows(spark, warehouse):
    raw_df = make_survey_df(
        spark,
        MARKET,
        {"upload_id": 1, "uploaded_at": at(5), "safra": "02021"},
        {"upload_id": 2, "uploaded_at": at(1)},
        {"upload_id": 2, "uploaded_at": at(1), "cultura": "B"},
        {"upload_id": 2, "cod_ibge": "7.0"},
    )
    current_df = restate(warehouse, MARKET, raw_df).read()
    assert collect_sorted(current_df, "row_id", "superseded_rows") == [(1, 1), (3, 0)]
    assert collect_sorted(
        warehouse.table("quarantine", "market_unplaced").read(), "row_id"
    ) == [(4,)]


def test_restate_join_avoids_sort_when_broadcast_is_disabled(
    spark, warehouse, settings
):
    settings(BROADCAST_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_df = make_survey_df(
        spark, MARKET, {}, {"upload_id": 2}, {"upload_id": 2}, {"cultura": "B"}
    )
    with plans_of_writes() as plans:
        current_df = restate(warehouse, MARKET, raw_df).read()
    (join_plan,) = [plan for plan in plans if "Join" in plan]
    assert "Sort" not in join_plan
    assert collect_sorted(current_df, "row_id", "superseded_rows") == [
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def brute_force_suggestions(market_df, entries):
    def normalize(text):
        unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text))
        return unaccented.upper().strip(" \xa0")

    rows, entries = market_df.collect(), entries.dropna().collect()
    for name in set(MARKET.labels) - set(SEASON_COLUMNS):
        known_labels = [
            (id_, text) for dimension, id_, text in entries if dimension == name
        ]
        for label in {row[name] for row in rows} - {
            None,
            *(text for _, text in known_labels),
        }:
            normalized = normalize(label)
            candidates = [
                (id_, t)
                for id_, t in known_labels
                if abs(len(normalize(t)) - len(normalized)) <= 2
            ]
            best = min(
                [
                    (edit_distance(normalized, normalize(t)), id_, t)
                    for id_, t in candidates
                ],
                default=[3],
            )
            yield (name, label, *([*best[1:], best[0]] if best[0] <= 2 else [None] * 3))


def test_label_suggestions_match_brute_force(spark, tiny_data):
    tables = [
        read_table(spark, tiny_data, name)
        for name in ("market_survey", "dimension_labels")
    ]
    suggestions_df = queries.label_suggestions(spark, tiny_data)
    assert collect_sorted(suggestions_df) == sort_rows(brute_force_suggestions(*tables))


def test_label_suggestions_handle_edge_cases(spark):
    # The misspellings are synthetic test data.
    raw_labels = [
        "",
        "\xa0",
        "feijão ",
        "FEJAO",
        "FIEJÃO",
        "MILHA",
        "🐄🐄🐄",
        "A" * 5000,
        None,
    ]
    known_labels = [(7, "FEIJÃO"), (5, "Feijao"), (3, "MILHO"), (2, "MALHA"), (4, None)]
    market_df = make_survey_df(
        spark, MARKET, *[{"cultura": label, "safra": "x"} for label in raw_labels]
    )
    labels_df = labels(spark, *[("cultura", *entry) for entry in known_labels])
    suggestions_df = suggest_labels(
        {"market": market_df}, build_survey_dimensions(labels_df)
    )
    assert collect_sorted(suggestions_df) == sort_rows(
        brute_force_suggestions(market_df, labels_df)
    )
