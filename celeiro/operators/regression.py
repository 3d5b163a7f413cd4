"""Log-linear regression for positive targets."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.runtime import checkpoint

RIDGE_PENALTY = 0.05
MAX_ITERATIONS = 15


def predict_positive(
    df: DataFrame, label_col: str, is_held_out: Column, prediction_col: str
) -> DataFrame:
    """Fit on the rows that aren't held out and replace the ``features`` vector with a prediction.

    Predictions are clipped to the training label range, so outliers can't produce zero or infinity.
    If there is no training data, every prediction is 1.
    """
    labelled_df = df.where(~is_held_out & F.isnotnull(label_col))
    train_df = checkpoint(
        labelled_df.select("features", F.log(label_col).alias("label"))
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return df.drop("features").withColumn(
            prediction_col, F.exp(F.lit(min_label or 0.0))
        )
    model = LinearRegression(regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS).fit(
        train_df
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    scored_df = model.transform(df).withColumn(prediction_col, F.exp(clipped))
    return scored_df.drop("features", "prediction")


def evaluate_rmsle(
    df: DataFrame, label_col: str, is_held_out: Column, prediction_col: str
) -> DataFrame:
    """Return one row with the held-out RMSLE of the model and of a training-mean baseline."""
    log_actual = F.when(is_held_out, F.log(label_col))
    train_mean = F.avg(F.when(~is_held_out, F.log(label_col)))
    return df.agg(
        F.count(log_actual).alias("held_out_rows"),
        F.sqrt(F.avg((log_actual - F.log(prediction_col)) ** 2)).alias("error"),
        F.sqrt(F.var_pop(log_actual) + (F.avg(log_actual) - train_mean) ** 2).alias(
            "baseline_error"
        ),
    )
