import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from celeiro.operators.decision_table import (
    select_features,
    predict_by_majority_vote,
    evaluate_accuracy,
)
from celeiro.operators.raking import Margin, rake
from celeiro.operators.regression import predict_positive, evaluate_rmsle
from tests.builders import make_df
from tests.comparison import collect_sorted


@pytest.mark.parametrize("sweeps", [1, 5])
def test_raking_matches_numpy_matrix_scaling(spark, sweeps):
    matrix = np.array(
        [[1.0, 0.0, 4.0], [2.0, 9.0, 0.0], [0.0, 3.0, 5.0], [7.0, 0.0, 0.0]]
    )
    row_targets = np.array([10.0, 20.0, 5.0, 1.0])
    column_targets = np.array([30.0, 4.0, 8.0])
    fitted = matrix.copy()
    for _ in range(sweeps):
        fitted *= (row_targets / fitted.sum(axis=1))[:, None]
        fitted *= column_targets / fitted.sum(axis=0)
    rows = [
        (i, j, matrix[i, j], row_targets[i], column_targets[j])
        for i, j in np.argwhere(matrix)
    ]
    cells_df = make_df(
        spark, "i int, j int, x double, row_sum double, column_sum double", rows
    )
    raked_df = rake(
        cells_df, "x", Margin(["i"], "row_sum"), Margin(["j"], "column_sum"), sweeps
    )
    scaled = [
        x * weight
        for _, _, x, weight in collect_sorted(raked_df, "i", "j", "x", "weight")
    ]
    assert scaled == pytest.approx(fitted[matrix > 0])


def test_feature_selection_finds_interaction_and_ignores_identifiers(spark):
    combinations = itertools.product(range(3), range(3), range(4), range(5))
    rows = [
        (n, a, b, noise, str(a + b // 2))
        for n, (a, b, noise, _) in enumerate(combinations)
    ]
    train_df = make_df(spark, "id int, a int, b int, noise int, label string", rows)
    assert select_features(train_df, ["id", "noise", "b", "a"], "label", most=4) == [
        "a",
        "b",
    ]


def test_majority_vote_falls_back_to_fewer_features(spark):
    schema = "a int, b int, label string"
    train_rows = [
        (1, 1, "x"),
        (1, 2, "y"),
        (1, 2, "y"),
        (None, 1, "w"),
        *[(2, 1, "z")] * 3,
    ]
    test_df = make_df(spark, schema, [(None, 1), (1, 1), (1, 9), (9, 1)])
    predictions_df = predict_by_majority_vote(
        test_df, make_df(spark, schema, train_rows), ["a", "b"], "label", "guess"
    )
    assert [row[2] for row in collect_sorted(predictions_df, "a", "b", "guess")] == [
        "w",
        "x",
        "y",
        "z",
    ]


def test_holdout_rows_are_excluded_from_training_and_predictions_are_finite(spark):
    rows = [(float(x), math.exp(x), False) for x in range(10)]
    rows += [(5.0, 1e9, True), (1e6, None, True)]
    assembler = VectorAssembler(inputCols=["x"], outputCol="features")
    features_df = assembler.transform(
        make_df(spark, "x double, y double, held boolean", rows)
    )
    holdout_df = predict_positive(features_df, "y", F.col("held"), "guess").where(
        "held"
    )
    predictions = [
        prediction for _, prediction in collect_sorted(holdout_df, "x", "guess")
    ]
    assert predictions == pytest.approx([math.exp(5), math.exp(9)], rel=0.05)
    untrained_df = predict_positive(features_df, "y", F.lit(True), "guess")
    assert collect_sorted(untrained_df.select("guess").distinct()) == [(1.0,)]


def test_metrics_include_training_baseline(spark):
    e = math.e
    regression_rows = [
        (1.0, False, 1.0),
        (e**2, False, 1.0),
        (e**4, True, e**3),
        (None, True, 5.0),
    ]
    df = make_df(spark, "y double, held boolean, guess double", regression_rows)
    assert evaluate_rmsle(df, "y", F.col("held"), "guess").first() == pytest.approx(
        (1, 1, 3)
    )
    classification_rows = [
        ("a", False, "a"),
        ("a", True, "b"),
        *[("b", True, "b")] * 3,
        (None, True, "a"),
    ]
    df = make_df(spark, "y string, held boolean, guess string", classification_rows)
    assert evaluate_accuracy(df, "y", "held", "guess").first() == (4, 0.75, 0.25)
