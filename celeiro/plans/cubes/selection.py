"""Filters that reduce bulk extracts to the rows an equivalent API request would return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side
from celeiro.plans.cubes.catalog import classifications
from celeiro.plans.cubes.cells import CATEGORY_COLUMNS, MUNICIPALITY_LEVEL


def filter_by_territory(
    cells_df: DataFrame, codes: DataFrame | str, level: str = MUNICIPALITY_LEVEL
) -> DataFrame:
    """Filter rows by territory level and by a single code or a one-column DataFrame of codes."""
    level_df = cells_df.where(F.col("nc") == level)
    if isinstance(codes, str):
        return level_df.where(F.col("d1c") == codes)
    codes_df = lookup_side(codes.toDF("wanted").distinct())
    return level_df.join(codes_df, F.col("d1c") == F.col("wanted"), "left_semi")


def filter_by_catalog(cells_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the rows whose variable and categories are listed in their dataset's catalog entry.

    An entry's classifications filter ``d4c`` to ``d7c``, in order. A ``category_list`` of ``all``
    or an unspecified classification matches every category, including null.
    """
    category_lists = F.transform(
        classifications(catalog_df)["category_list"],
        lambda codes: F.when(codes != "all", F.split(codes, ",")),
    )
    filters_df = catalog_df.select(
        F.col("dataset").alias("wanted_dataset"),
        F.explode(F.split("variable_list", ",")).alias("wanted_variable"),
        category_lists.alias("lists"),
    )
    join_conditions = [
        F.col("dataset") == F.col("wanted_dataset"),
        F.col("d3c") == F.col("wanted_variable"),
    ]
    for index, category_column in enumerate(CATEGORY_COLUMNS):
        allowed = F.get("lists", index)
        join_conditions.append(
            allowed.isNull() | F.array_contains(allowed, F.col(category_column))
        )
    return cells_df.join(filters_df, join_conditions, "left_semi")
