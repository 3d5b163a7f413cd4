"""Queries that train and apply the models on a directory of input tables.

Predictions are written to ``marts``. Holdout metrics are written to ``reports`` and logged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.operators.decision_table import evaluate_accuracy
from celeiro.operators.regression import evaluate_rmsle
from celeiro.plans.cubes.queries import read_planted_area
from celeiro.plans.models import imputation
from celeiro.plans.models.segments import segment_by_crop_mix
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import MARKET
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse

logger = logging.getLogger(__name__)


def dose_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing doses in the indicator survey."""
    return _store_and_score(
        "doses",
        imputation.impute_doses(read_table(spark, data_dir, "indicator_survey")),
        lambda df: evaluate_rmsle(
            df, "observed_dose", F.col("held_out"), "predicted_dose"
        ),
    )


def sequence_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the treatment sequence for market rows that would be stored as "not given"."""
    market = read_survey(spark, data_dir, MARKET)
    dimensions = read_dimensions(spark, data_dir)
    return _store_and_score(
        "sequences",
        imputation.predict_sequences(market, dimensions),
        lambda df: evaluate_accuracy(df, "known_label", "held_out", "predicted_label"),
    )


def market_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market value of every municipality with planted area, surveyed or not."""
    market = read_survey(spark, data_dir, MARKET)
    planted = read_planted_area(spark, data_dir)
    held_out = F.col("safra") == imputation.HOLDOUT_OFFICIAL_YEAR
    return _store_and_score(
        "market_potential",
        imputation.estimate_market_potential(market, planted, held_out),
        lambda df: evaluate_rmsle(df, "observed_rs", held_out, "predicted_rs"),
    )


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into segments by crop mix, and write the segment profiles."""
    segmentation = segment_by_crop_mix(read_planted_area(spark, data_dir))
    Warehouse.scratch(spark).table("marts", "segment_profiles").replace(
        segmentation.profiles
    )
    return segmentation.municipalities


def _store_and_score(
    name: str, predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    warehouse = Warehouse.scratch(predictions.sparkSession)
    stored_df = warehouse.table("marts", name).replace(predictions)
    metrics_df = warehouse.table("reports", f"{name}_scores").append(
        evaluate(stored_df)
    )
    logger.info("%s: %s", name, metrics_df.first().asDict())
    return stored_df
