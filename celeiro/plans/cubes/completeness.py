"""Completeness checks that detect withheld or missing cube data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import subtract_decimals, to_int, to_number
from celeiro.operators.relational import lookup_side, splittable
from celeiro.plans.cubes.cells import (
    CODE_COLUMNS,
    MICRO_REGION_LEVEL,
    MUNICIPALITY_LEVEL,
    current_cells,
)
from celeiro.runtime import checkpoint


def compare_totals(cells: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Reconcile each published micro-region cell against the sum of its municipalities' cells.

    Municipal cells are re-keyed to their micro-region and aggregated together with the published
    ones, which takes one pass and treats null codes as equal.
    """
    region_lookup = splittable(
        municipalities.groupBy("cd_mun").agg(F.min("cd_micro").alias("cd_micro"))
    )
    filtered_cells = cells.where(
        F.col("nc").isin(MUNICIPALITY_LEVEL, MICRO_REGION_LEVEL)
    )
    is_municipal = F.col("nc") == MUNICIPALITY_LEVEL
    value = F.col("number")
    return (
        current_cells(filtered_cells)
        .join(region_lookup, F.col("d1c") == F.col("cd_mun"), "left")
        .withColumn(
            "d1c", F.when(is_municipal, F.col("cd_micro")).otherwise(F.col("d1c"))
        )
        .where(~is_municipal | F.col("d1c").isNotNull())
        .withColumn("number", to_number("v"))
        .groupBy("dataset", *CODE_COLUMNS)
        .agg(
            F.bool_or(~is_municipal).alias("is_published"),
            F.max(F.when(~is_municipal, value)).alias("published"),
            F.coalesce(F.sum(F.when(is_municipal, value)), F.lit(0)).alias("summed"),
            F.count_if(is_municipal).alias("members"),
            F.count_if(is_municipal & value.isNull()).alias("withheld"),
        )
        .where("is_published")
        .withColumn("gap", subtract_decimals("published", "summed"))
        .select(
            "dataset",
            *CODE_COLUMNS,
            "published",
            "summed",
            "gap",
            "members",
            "withheld",
        )
    )


def find_year_gaps(cells: DataFrame) -> DataFrame:
    """Find the ranges of a dataset's available years for which a municipality has no rows.

    Gaps are derived from the ranks of the observed years, which avoids a cross join of
    municipalities and years.
    """
    observed_years = checkpoint(
        cells.where(F.col("nc") == MUNICIPALITY_LEVEL)
        .select("dataset", "d1c", to_int("d2c").alias("year"))
        .dropna()
        .distinct()
    )
    dataset_window = Window.partitionBy("dataset")
    year_window = dataset_window.orderBy("year")
    available_years = (
        observed_years.select("dataset", "year")
        .distinct()
        .withColumns(
            {
                "rank": F.row_number().over(year_window),
                "year_before": F.lag("year").over(year_window),
                "year_after": F.lead("year").over(year_window),
                "earliest": F.min("year").over(dataset_window),
                "latest": F.max("year").over(dataset_window),
                "years": F.count("*").over(dataset_window).cast("int"),
            }
        )
    )
    municipality_window = Window.partitionBy("dataset", "d1c").orderBy("year")
    rank = F.col("rank")
    preceding_gap = _gap_struct(
        F.coalesce(F.lag("year_after").over(municipality_window), "earliest"),
        F.col("year_before"),
        rank - F.lag(rank, 1, 0).over(municipality_window) - 1,
    )
    trailing_gap = F.when(
        F.lead(rank).over(municipality_window).isNull(),
        _gap_struct(F.col("year_after"), F.col("latest"), F.col("years") - rank),
    )
    return (
        observed_years.join(lookup_side(available_years), ["dataset", "year"])
        .withColumn("gaps", F.array(preceding_gap, trailing_gap))
        .select("dataset", "d1c", F.inline("gaps"))
        .where(F.col("missing_years") > 0)
    )


def _gap_struct(first_year: Column, last_year: Column, missing_years: Column) -> Column:
    return F.struct(
        first_year.alias("first_year"),
        last_year.alias("last_year"),
        missing_years.alias("missing_years"),
    )
