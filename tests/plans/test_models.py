"""Tests for model accuracy on a held-out season and for edge-case input rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from celeiro.plans.cubes.queries import read_planted_area
from celeiro.plans.models import imputation, queries, sql
from celeiro.plans.models.segments import segment_by_crop_mix
from celeiro.plans.surveys.spec import INDICATOR, MARKET, build_survey_dimensions
from tests.builders import make_df, labels, make_survey_df
from tests.comparison import assert_matches_sql, collect_sorted

PLANTED_AREA_SCHEMA = "cod_ibge int, cultura string, planted_ha double"


def relative_rmse(observed, predicted, held_out):
    log_observed = np.log(observed.astype(float))
    log_predicted = np.log(predicted)
    assert np.isfinite(log_predicted).all() and log_observed[held_out].count() >= 100
    baseline_mse = (
        (log_observed[held_out] - log_observed[~held_out].mean()) ** 2
    ).mean()
    return math.sqrt(
        ((log_observed - log_predicted)[held_out] ** 2).mean() / baseline_mse
    )


def test_dose_imputation_beats_mean_baseline(spark, small_data):
    result_df = queries.dose_imputation(spark, small_data)
    assert_matches_sql(
        result_df.drop("predicted_dose", "filled_dose"), sql.OBSERVED_DOSES, small_data
    )
    pdf = result_df.toPandas()
    assert relative_rmse(pdf.observed_dose, pdf.predicted_dose, pdf.held_out) < 0.6
    assert pdf.filled_dose.equals(pdf.observed_dose.fillna(pdf.predicted_dose))


def test_sequence_prediction_beats_majority_class_baseline(spark, small_data):
    result_df = queries.sequence_prediction(spark, small_data)
    assert_matches_sql(
        result_df.drop("predicted_label"), sql.KNOWN_SEQUENCES, small_data
    )
    pdf = result_df.toPandas()
    train_pdf = pdf[~pdf.held_out].dropna()
    test_pdf = pdf[pdf.held_out].dropna()
    assert set(pdf.predicted_label) <= set(train_pdf.known_label)
    baseline_accuracy = (test_pdf.known_label == train_pdf.known_label.mode()[0]).mean()
    assert (
        test_pdf.known_label == test_pdf.predicted_label
    ).mean() > baseline_accuracy + 0.5


def test_market_potential_beats_mean_baseline(spark, small_data):
    result_df = queries.market_potential(spark, small_data)
    assert_matches_sql(result_df.drop("predicted_rs"), sql.OBSERVED_MARKETS, small_data)
    pdf = result_df.toPandas()
    assert relative_rmse(pdf.observed_rs, pdf.predicted_rs, pdf.safra == 2022) < 0.9


def test_dose_imputation_handles_edge_cases(spark):
    raw_df = make_survey_df(
        spark,
        INDICATOR,
        {"dose_ha": "1e9", "safra": " 2023"},
        {"dose_ha": "-1"},
        dict.fromkeys(INDICATOR.columns),
        *[{"dose_ha": "2"}, {"dose_ha": "8", "cultura": "B"}] * 5,
    )
    held_out_row, negative_row, null_row, *_ = collect_sorted(
        imputation.impute_doses(raw_df)
    )
    assert held_out_row[1:] == (True, 1e9, pytest.approx(2, rel=0.1), 1e9)
    assert negative_row[1:] == (False, None, *[pytest.approx(2, rel=0.1)] * 2)
    assert null_row[1:3] == (False, None) and 2 <= null_row[3] <= 8


def test_sequence_prediction_handles_edge_cases(spark):
    raw_df = make_survey_df(
        spark,
        MARKET,
        {"sequencia": "C", "safra": "2023", "genero": "B"},
        {"sequencia": "unknown", "genero": "B"},
        dict.fromkeys(MARKET.columns),
        *[{}, {}, {"sequencia": "B", "genero": "B"}] * 3,
    )
    dimensions = build_survey_dimensions(
        labels(spark, ("sequencia", 2, "B"), ("sequencia", 3, "C"))
    )
    predictions = collect_sorted(imputation.predict_sequences(raw_df, dimensions))
    assert predictions[:3] == [
        (1, True, "C", "B"),
        (2, False, None, "B"),
        (3, False, None, "A"),
    ]


def test_market_potential_handles_edge_cases(spark):
    values = [
        ("2021", "1", "1"),
        ("2021", " 02", "100"),
        ("2021", "3", "-5"),
        ("2022", "1", "1e9"),
    ]
    columns = ["safra", "cod_ibge", "valor_de_mercado_mi_rs"]
    market_df = make_survey_df(
        spark, MARKET, *[dict(zip(columns, row)) for row in values]
    )
    areas = [
        (2021, 1, 10.0),
        (2021, 2, 1e3),
        (2021, 3, 100.0),
        (2021, 4, 1e20),
        (2022, 1, 10.0),
    ]
    planted_df = make_df(spark, "safra int, cod_ibge int, planted_ha double", areas)
    rows = collect_sorted(
        imputation.estimate_market_potential(
            market_df, planted_df, F.col("safra") == 2022
        )
    )
    assert [row[3] for row in rows] == [1, 100, None, None, 10**9]
    assert [row[4] for row in rows] == pytest.approx([1, 100, 10, 100, 1], rel=0.1)


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, small_data):
    planted_df = read_planted_area(spark, small_data)
    areas = planted_df.toPandas().astype({"planted_ha": float})
    areas = areas.pivot_table("planted_ha", "cod_ibge", "cultura", "sum", fill_value=0)
    crop_shares = areas.div(areas.sum(axis=1), axis=0)
    segmentation = segment_by_crop_mix(planted_df)
    assignments = (
        segmentation.municipalities.toPandas().set_index("cod_ibge").sort_index()
    )

    assert set(assignments.segment) <= set(range(8))
    assert assignments.main_crop.to_dict() == areas.idxmax(axis=1).to_dict()
    centroids = crop_shares.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        crop_shares.values - centroids.loc[assignments.segment].values, axis=1
    )
    assert assignments.distance.values == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.5 * (
        (crop_shares - crop_shares.mean()) ** 2
    ).values.sum()
    for segment, crop, share, size in segmentation.profiles.collect():
        assert share == pytest.approx(centroids.loc[segment, crop])
        assert size == (assignments.segment == segment).sum()


def test_identical_crop_mixes_share_segment_with_high_crop_cardinality(spark):
    rows = [(1, "b", 1.0), (1, "a", 1.0), (2, "a", 3.0), (2, "b", 3.0)]
    rows += [(3, f"rare {n:03}", 0.5) for n in range(300)]
    first, second, third = collect_sorted(
        segment_by_crop_mix(make_df(spark, PLANTED_AREA_SCHEMA, rows)).municipalities
    )
    assert first[1:] == second[1:] == ("a", first[2], 0.0)
    assert third[1] == "rare 000" and third[2] != first[2] and third[3] == 0.0


def test_small_crops_separate_municipalities_despite_many_larger_crops(spark):
    rows = [(0, f"large {n}", 1e6) for n in range(127)]
    rows += [(code, f"small {code % 7}", 1.0) for code in range(1, 701)]
    assignments = segment_by_crop_mix(
        make_df(spark, PLANTED_AREA_SCHEMA, rows)
    ).municipalities.toPandas()
    single_segment_inertia = 700 * (1 - 1 / 7)
    assert (assignments.distance**2).sum() <= 0.5 * single_segment_inertia
