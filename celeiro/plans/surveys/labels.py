"""Audit and extend the dimensions based on the labels used in the surveys.

Functions that span surveys take the raw tables as a mapping from survey name to DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.text import normalize_text
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.fuzzy import join_by_edit_distance
from celeiro.operators.ordered import with_rank
from celeiro.operators.relational import splittable, union_all
from celeiro.plans.surveys.spec import SEASON_COLUMNS, SURVEYS
from celeiro.runtime import checkpoint

# SQL conditions on the number of ids that a label matches.
UNMATCHED = "= 0"
AMBIGUOUS = "> 1"


def find_label_usages(
    raw_dfs: Mapping[str, DataFrame],
    dimensions: DimensionLookup,
    match_condition: str,
    *keep: str,
) -> DataFrame:
    """Return ``survey``, ``dim_name`` and ``label_text`` for each label usage meeting a condition.

    ``match_condition`` is ``UNMATCHED`` or ``AMBIGUOUS``. Most raw rows have no such label, so they
    are filtered out before the unpivot, which expands each row into about two dozen.
    """

    def find_survey_usages(name: str, raw_df: DataFrame) -> DataFrame:
        labels = SURVEYS[name].labels
        label_exprs = (
            f"IF({c}_matches {match_condition}, array({c}), NULL) AS {c}"
            for c in labels
        )
        return (
            dimensions.with_match_counts(raw_df, labels)
            .where(
                " OR ".join(f"{label}_matches {match_condition}" for label in labels)
            )
            .selectExpr(*keep, *label_exprs)
            .unpivot(list(keep), labels, "dim_name", "found")
            .select(*keep, "dim_name", F.explode("found").alias("label_text"))
            .withColumn("survey", F.lit(name))
        )

    return union_all(
        find_survey_usages(name, raw_df) for name, raw_df in raw_dfs.items()
    )


def summarize_unmatched(
    raw_dfs: Mapping[str, DataFrame], dimensions: DimensionLookup
) -> DataFrame:
    """Return each unmatched label with its row count, upload count and first-seen timestamp."""
    unmatched = find_label_usages(
        raw_dfs, dimensions, UNMATCHED, "upload_id", "uploaded_at"
    )
    return unmatched.groupBy("survey", "dim_name", "label_text").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("upload_id").alias("uploads"),
        F.min("uploaded_at").alias("first_seen"),
    )


def summarize_ambiguous(
    raw_dfs: Mapping[str, DataFrame], dimensions: DimensionLookup
) -> DataFrame:
    """Return each label with multiple ids and the number of rows it fans out in each survey."""
    key = dimensions.key(F.col("dim_name"), F.col("label_text")).alias("label_text")
    ambiguous = (
        dimensions.labels.groupBy("dim_name", key)
        .agg(F.sort_array(F.collect_list("label_id")).alias("label_ids"))
        .where(F.col("label_text").isNotNull() & (F.size("label_ids") > 1))
    )
    counts = {f"{name}_rows": F.count_if(F.col("survey") == name) for name in raw_dfs}
    usage = (
        find_label_usages(raw_dfs, dimensions, AMBIGUOUS)
        .groupBy("dim_name", key)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return ambiguous.join(usage, ["dim_name", "label_text"], "left").fillna(
        0, list(counts)
    )


def extend_dimensions(
    raw_dfs: Mapping[str, DataFrame], dimensions: DimensionLookup
) -> DataFrame:
    """Return all existing labels plus the unmatched survey labels, flagged with ``is_new``.

    New ids continue from each dimension's maximum id in label text order, so they don't depend on
    row order or partitioning, and existing ids never change.
    """
    key = dimensions.key(F.col("dim_name"), F.col("label_text")).alias("label_text")
    missing = (
        find_label_usages(raw_dfs, dimensions, UNMATCHED)
        .select("dim_name", key)
        .dropna()
        .distinct()
    )
    max_ids = dimensions.labels.groupBy("dim_name").agg(
        F.max("label_id").alias("last_id")
    )
    new_id = F.coalesce("last_id", F.lit(0)) + F.col("rank")
    ranked = with_rank(missing, ["dim_name"], "label_text")
    new_labels = ranked.join(splittable(max_ids), "dim_name", "left")
    columns = ["dim_name", "label_id", "label_text"]
    return dimensions.labels.select(*columns, F.lit(False).alias("is_new")).union(
        new_labels.withColumn("label_id", new_id).select(*columns, F.lit(True))
    )


def suggest_labels(
    raw_dfs: Mapping[str, DataFrame], dimensions: DimensionLookup, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest dimension entry within ``max_distance`` for each unmatched text label.

    The edit distance ignores accents, case and surrounding spaces. The smallest id breaks ties.
    """
    is_text = ~F.col("dim_name").isin(*SEASON_COLUMNS)
    unmatched = (
        find_label_usages(raw_dfs, dimensions, UNMATCHED).where(is_text).dropna()
    )
    raw_labels = checkpoint(
        unmatched.select("dim_name", F.col("label_text").alias("raw_label"))
        .distinct()
        .withColumn("typed", normalize_text(F.col("raw_label")))
    )
    entries = checkpoint(
        dimensions.entries.where(is_text)
        .withColumn("intended", normalize_text(F.col("label_text")))
        .groupBy("dim_name", "intended")
        .agg(F.min(F.struct("label_id", "label_text")).alias("entry"))
    )
    normalized_labels = raw_labels.select("dim_name", "typed").distinct()
    nearest = (
        join_by_edit_distance(
            normalized_labels, "typed", entries, "intended", ["dim_name"], max_distance
        )
        .groupBy("dim_name", "typed")
        .agg(F.min(F.struct("distance", "entry")).alias("nearest"))
    )
    return raw_labels.join(nearest, ["dim_name", "typed"], "left").select(
        "dim_name", "raw_label", "nearest.entry.*", "nearest.distance"
    )
