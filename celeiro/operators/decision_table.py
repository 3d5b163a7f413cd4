"""A decision table classifier: majority vote over a selected subset of categorical features.

Each row is assigned the most frequent training label among rows with the same feature values. This
captures feature interactions that naive Bayes and linear models miss, supports any cardinality and
only requires counts. See Kohavi, "The Power of Decision Tables" (1995).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side
from celeiro.runtime import checkpoint


def select_features(
    train_df: DataFrame, candidate_cols: Sequence[str], label_col: str, most: int
) -> list[str]:
    """Select up to ``most`` features by greedy forward selection, with one scan per feature.

    Feature sets get a leave-one-out score: the majority label count minus one, summed over the
    cells of the decision table. A column that only identifies rows therefore adds nothing.
    """
    selected_cols, best_score = [], 0
    while len(selected_cols) < min(most, len(candidate_cols)):
        remaining_cols = [
            column for column in candidate_cols if column not in selected_cols
        ]
        cell_hashes = F.array(
            *[F.xxhash64("so_far", column) for column in remaining_cols]
        )
        scores_df = (
            train_df.withColumn(
                "so_far", F.xxhash64(F.lit(0), *map(F.xxhash64, selected_cols))
            )
            .select(F.posexplode(cell_hashes), F.xxhash64(label_col))
            .toDF("candidate", "cell", "label")
            .groupBy("candidate", "cell", "label")
            .count()
            .groupBy("candidate", "cell")
            .agg((F.max("count") - 1).alias("score"))
            .groupBy("candidate")
            .agg(F.sum("score").alias("score"))
        )
        best_row = scores_df.orderBy(F.desc("score"), "candidate").first()
        if best_row is None or best_row["score"] <= best_score:
            break
        selected_cols.append(remaining_cols[best_row["candidate"]])
        best_score = best_row["score"]
    return selected_cols


def predict_by_majority_vote(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Predict the most frequent label among the training rows with the same ``feature_cols``.

    Unseen combinations back off by dropping features from the end, one at a time, and finally fall
    back to the overall majority label. Ties are broken by the smallest label.
    """
    label_counts_df = checkpoint(train_df.groupBy(*feature_cols, label_col).count())

    def get_majority_labels(cell_key: Column) -> DataFrame:
        counts_df = label_counts_df.groupBy(cell_key.alias("_cell"), label_col).agg(
            F.sum("count").alias("count")
        )
        return counts_df.groupBy("_cell").agg(
            F.min_by(label_col, F.struct(-F.col("count"), label_col))
        )

    overall_majority = get_majority_labels(F.lit(True)).first()
    votes = [
        F.lit(overall_majority and overall_majority[1]).cast(
            train_df.schema[label_col].dataType
        )
    ]
    joined_df = df
    for depth in range(1, len(feature_cols) + 1):
        cell_key, vote_col = F.struct(*feature_cols[:depth]), f"_vote_{depth}"
        lookup_df = lookup_side(get_majority_labels(cell_key).toDF("_cell", vote_col))
        joined_df = joined_df.join(lookup_df, cell_key == F.col("_cell"), "left").drop(
            "_cell"
        )
        votes.insert(0, F.col(vote_col))
    return joined_df.select(*df.columns, F.coalesce(*votes).alias(prediction_col))


def evaluate_accuracy(
    df: DataFrame, label_col: str, held_out_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of a majority-class baseline."""
    is_held_out = F.col(held_out_col)
    label_counts_df = (
        df.where(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(
            F.count_if(~is_held_out).alias("trained"),
            F.count_if(is_held_out).alias("tested"),
            F.count_if(is_held_out & (F.col(label_col) == F.col(prediction_col))).alias(
                "right"
            ),
        )
    )
    baseline_correct = F.min_by("tested", F.struct(-F.col("trained"), label_col))
    return label_counts_df.agg(
        F.coalesce(F.sum("tested"), F.lit(0)).alias("held_out_rows"),
        F.try_divide(F.sum("right"), F.sum("tested")).alias("accuracy"),
        F.try_divide(baseline_correct, F.sum("tested")).alias("baseline_accuracy"),
    )
