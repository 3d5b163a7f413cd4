"""Imputation of missing survey values. One season is held out for evaluation."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int, to_number
from celeiro.operators.decision_table import select_features, predict_by_majority_vote
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.regression import predict_positive
from celeiro.plans.markets.structure import market_value
from celeiro.plans.surveys.spec import INDICATOR, MARKET, SEASON_COLUMNS
from celeiro.runtime import checkpoint

HOLDOUT_SEASON = 2023
# Official statistics lag the surveys by a year.
HOLDOUT_OFFICIAL_YEAR = 2022
NUM_HASH_FEATURES = 1 << 15
SEQUENCE_COLUMNS = 2


def impute_doses(
    indicators: DataFrame, held_out_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Return each row's observed, predicted and filled dose (observed if present, else predicted).

    Categorical features such as product and crop have multiplicative effects, so the model fits the
    log of the dose. Feature hashing needs no vocabulary, and unseen or null categories contribute
    nothing to the prediction.
    """
    dose = F.col("dose")
    dose_df = (
        _normalize_seasons(indicators, held_out_season)
        .withColumn("dose", to_number("dose_ha"))
        .withColumn("observed_dose", F.when(dose > 0, dose.cast("double")))
        .select("row_id", "held_out", "observed_dose", *INDICATOR.labels)
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=INDICATOR.labels, outputCol="features"
    )
    features_df = hasher.transform(dose_df).drop(*INDICATOR.labels)
    predictions = predict_positive(
        features_df, "observed_dose", F.col("held_out"), "predicted_dose"
    )
    return predictions.withColumn(
        "filled_dose", F.coalesce("observed_dose", "predicted_dose")
    )


def predict_sequences(
    market: DataFrame,
    dimensions: DimensionLookup,
    held_out_season: int = HOLDOUT_SEASON,
) -> DataFrame:
    """Return each row's known treatment sequence (null if not in the dimension) and its prediction."""
    counted_df = dimensions.with_match_counts(
        _normalize_seasons(market, held_out_season), ["sequencia"]
    )
    known_label = F.when(F.col("sequencia_matches") > 0, F.col("sequencia"))
    labeled_df = counted_df.withColumn("known_label", known_label)
    train_df = labeled_df.where(~F.col("held_out") & F.isnotnull("known_label"))
    feature_cols = select_features(
        train_df, MARKET.required_labels, "known_label", SEQUENCE_COLUMNS
    )
    predictions = predict_by_majority_vote(
        labeled_df, train_df, feature_cols, "known_label", "predicted_label"
    )
    return predictions.select("row_id", "held_out", "known_label", "predicted_label")


def estimate_market_potential(
    market: DataFrame, planted: DataFrame, held_out: Column
) -> DataFrame:
    """Predict each municipality's market value from its planted area, whether surveyed or not.

    The features are the logs of the total area and of the crop count. The year is excluded because
    seasons vary too erratically to extrapolate a trend.
    """
    keys = ["safra", "cod_ibge"]
    observed_df = market_value(market, keys).where(F.col("value_rs") > 0)
    features_df = checkpoint(
        planted.groupBy(*keys)
        .agg(
            F.sum("planted_ha").alias("planted_ha"),
            F.log(F.count("*")).alias("log_crops"),
        )
        .withColumn("log_area", F.log("planted_ha"))
        .join(observed_df.withColumnRenamed("value_rs", "observed_rs"), keys, "left")
    )
    assembler = VectorAssembler(
        inputCols=["log_area", "log_crops"], outputCol="features"
    )
    predictions = predict_positive(
        assembler.transform(features_df), "observed_rs", held_out, "predicted_rs"
    )
    return predictions.select(*keys, "planted_ha", "observed_rs", "predicted_rs")


def _normalize_seasons(raw_df: DataFrame, held_out_season: int) -> DataFrame:
    """Normalize the season columns so that ``02021`` equals ``2021``, and add the ``held_out`` flag."""
    normalized_cols = {name: to_int(name).cast("string") for name in SEASON_COLUMNS}
    return raw_df.withColumns(
        {**normalized_cols, "held_out": to_int("safra").eqNullSafe(held_out_season)}
    )
