"""Text translation using a glossary table of ``entry_no``, ``term`` and ``english``.

The glossary is joined without a hint. Spark broadcasts it if it is under the session's broadcast
threshold, and otherwise uses a shuffle join and splits skewed terms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side, splittable


def get_latest_terms(glossary_df: DataFrame) -> DataFrame:
    """Deduplicate the glossary by ``term``, keeping the ``english`` value of the latest entry."""
    return glossary_df.groupBy("term").agg(
        F.max_by("english", "entry_no").alias("english")
    )


def translate_values(
    df: DataFrame, glossary_df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Translate values that exactly match a term, leaving other values and nulls unchanged.

    Each value is translated at most once. ``columns`` defaults to all string columns.
    """
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return _replace_values(df, splittable(get_latest_terms(glossary_df)), columns)


def translate_phrases(
    df: DataFrame, glossary_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Translate terms that occur as substrings, for headings that combine several terms.

    Each value is scanned once from left to right, taking the longest match at each position so that
    a singular term doesn't match part of its plural. Translated text is not rescanned.
    """
    columns = list(columns)
    phrases_df = df.select(F.explode(F.array(*columns)).alias("phrase")).distinct()
    matches_df = _find_term_occurrences(
        phrases_df.where(F.length("phrase") > 0), get_latest_terms(glossary_df)
    )
    match = F.struct(
        "start", (-F.col("length")).alias("longest_first"), "length", "english"
    )
    translations_df = (
        matches_df.groupBy("phrase")
        .agg(F.sort_array(F.collect_list(match)).alias("hits"))
        .select("phrase", _replace_matches(F.col("phrase"), F.col("hits")))
    )
    return _replace_values(df, lookup_side(translations_df), columns)


def _replace_values(
    df: DataFrame, mapping_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    mapping_df = mapping_df.toDF("_original", "_translation")
    for name in columns:
        df = (
            df.join(mapping_df, F.col(name) == F.col("_original"), "left")
            .withColumn(name, F.coalesce("_translation", name))
            .drop("_original", "_translation")
        )
    return df


def _find_term_occurrences(phrases_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Find the ``start`` and ``length`` of every term in each phrase, using two equi-joins."""
    lengths_by_initial_df = terms_df.select(
        F.substring("term", 1, 1).alias("initial"), F.length("term").alias("length")
    ).distinct()
    phrase, start = F.col("phrase"), F.col("start")
    return (
        phrases_df.select(
            "phrase", F.explode(F.sequence(F.lit(1), F.length(phrase))).alias("start")
        )
        .join(lengths_by_initial_df, phrase.substr(start, F.lit(1)) == F.col("initial"))
        .where(start + F.col("length") - 1 <= F.length(phrase))
        .join(terms_df, phrase.substr(start, F.col("length")) == F.col("term"))
    )


def _replace_matches(phrase: Column, matches: Column) -> Column:
    """Replace the sorted matches in a phrase, skipping any that overlap an earlier replacement."""

    def apply_match(acc: Column, match: Column) -> Column:
        unmatched_text = phrase.substr(acc["next"], match["start"] - acc["next"])
        next_acc = F.struct(
            F.concat(acc["done"], unmatched_text, match["english"]).alias("done"),
            (match["start"] + match["length"]).alias("next"),
        )
        return F.when(match["start"] >= acc["next"], next_acc).otherwise(acc)

    return F.aggregate(
        matches,
        F.struct(F.lit("").alias("done"), F.lit(1).alias("next")),
        apply_match,
        lambda acc: F.concat(acc["done"], F.substr(phrase, acc["next"])),
    )
