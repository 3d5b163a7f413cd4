"""Data quality audits of raw survey rows: rejected rows, join fan-out, duplicates and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import subtract_decimals, multiply_decimal, to_number
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.ordered import lower_median
from celeiro.operators.relational import (
    lookup_side,
    matching_condition_names,
    with_group_aggregates,
)
from celeiro.plans.surveys.facts import validate_rows
from celeiro.plans.surveys.spec import SurveySpec, select_valid_rows
from celeiro.runtime import checkpoint, materialize

_DIGEST_CHUNKS = 4
_HEX_DIGITS_PER_CHUNK = 15


def find_rejected_rows(
    raw: DataFrame, survey: SurveySpec, dimensions: DimensionLookup
) -> DataFrame:
    """Return raw rows that produce no facts, listing their ``unmatched`` and ``malformed`` columns."""
    unmatched = {
        label: F.expr(f"{label}_matches = 0") for label in survey.required_labels
    }
    return (
        validate_rows(raw, survey, dimensions)
        .where("NOT is_matched OR size(malformed) > 0")
        .select(
            *raw.columns,
            matching_condition_names(unmatched).alias("unmatched"),
            "malformed",
        )
    )


def reconcile_row_counts(
    raw: DataFrame, survey: SurveySpec, dimensions: DimensionLookup
) -> DataFrame:
    """Count the raw, unmatched, malformed, encoded and resulting fact rows per upload."""
    is_matched = F.col("is_matched")
    is_malformed = F.size("malformed") > 0
    is_encoded = is_matched & ~is_malformed
    fan_out = F.expr(
        " * ".join(f"greatest({label}_matches, 1)" for label in survey.labels)
    )
    return (
        validate_rows(raw, survey, dimensions)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_matched).alias("unmatched_rows"),
            F.count_if(is_matched & is_malformed).alias("malformed_rows"),
            F.count_if(is_encoded).alias("encoded_rows"),
            F.sum(F.when(is_encoded, fan_out).otherwise(0)).alias("fact_rows"),
        )
    )


def profile_numbers(raw: DataFrame, survey: SurveySpec) -> DataFrame:
    """Profile each measure per upload: null, blank, numeric and malformed counts, range and sum."""
    text, number = F.col("text"), F.col("number")
    return (
        raw.unpivot("upload_id", list(survey.measures), "measure", "text")
        .withColumn("number", to_number(text))
        .groupBy("upload_id", "measure")
        .agg(
            F.count_if(text.isNull()).alias("nulls"),
            F.count_if(text == " ").alias("blanks"),
            F.count(number).alias("numbers"),
            F.count_if((text != " ") & number.isNull()).alias("malformed"),
            F.min(number).alias("minimum"),
            F.max(number).alias("maximum"),
            F.sum(number).alias("total"),
        )
    )


def find_duplicate_uploads(raw: DataFrame, survey: SurveySpec) -> DataFrame:
    """Return each upload's row counts and, for duplicates, the earliest upload with the same rows.

    An upload's fingerprint is the sum of its rows' SHA-256 digests. A sum is order-independent,
    counts duplicate rows and supports partial aggregation, which avoids sorting uploads or
    comparing them row by row.
    """
    digest = F.sha2(F.to_json(F.array(*survey.columns)), 256).alias("digest")
    distinct_rows = raw.groupBy("upload_id", digest).agg(
        F.count("*").alias("copies"), F.min("uploaded_at").alias("uploaded_at")
    )
    digest_chunks = [
        F.conv(
            F.substring(
                "digest", 1 + index * _HEX_DIGITS_PER_CHUNK, _HEX_DIGITS_PER_CHUNK
            ),
            16,
            10,
        )
        for index in range(_DIGEST_CHUNKS)
    ]
    chunk_sums = [
        F.sum(chunk.cast("decimal(19,0)") * F.col("copies")) for chunk in digest_chunks
    ]
    uploads = checkpoint(
        distinct_rows.groupBy("upload_id").agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min("uploaded_at").alias("uploaded_at"),
            F.concat_ws(" ", *chunk_sums).alias("fingerprint"),
        )
    )
    earliest_upload_id = F.min_by(
        "upload_id", F.struct("uploaded_at", "upload_id")
    ).alias("original")
    return with_group_aggregates(uploads, ["fingerprint"], earliest_upload_id).select(
        "upload_id",
        "row_count",
        "distinct_rows",
        F.nullif("original", "upload_id").alias("duplicate_of"),
    )


def find_cost_outliers(raw: DataFrame, threshold: int = 10) -> DataFrame:
    """Return costs more than ``threshold`` median absolute deviations from their group's median.

    Costs are grouped by season and subsegment. Medians are robust to the errors being detected,
    such as a missing decimal comma. Groups with a deviation of 0 produce no rows.
    """
    group_keys = ["safra", "subsegmento"]
    costs = materialize(
        select_valid_rows(
            raw,
            integers=["safra"],
            texts=["subsegmento"],
            numbers=["custo_rs"],
            keep=["row_id"],
        )
    )

    def compute_group_medians(
        df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        medians = lower_median(
            df.groupBy(*group_keys, value_col).count(), group_keys, value_col, "count"
        )
        return lookup_side(medians.withColumnRenamed(value_col, output_col))

    with_median = costs.join(
        compute_group_medians(costs, "custo_rs", "median_cost"), group_keys
    )
    with_median = with_median.withColumn(
        "distance", F.abs(subtract_decimals("custo_rs", "median_cost"))
    )
    deviation = F.col("deviation")
    return (
        with_median.join(
            compute_group_medians(with_median, "distance", "deviation"), group_keys
        )
        .where(
            (deviation > 0)
            & (F.col("distance") > multiply_decimal(deviation, threshold))
        )
        .select("row_id", *group_keys, "custo_rs", "median_cost", "deviation")
    )
