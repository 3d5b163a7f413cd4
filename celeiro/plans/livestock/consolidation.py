"""Consolidation of livestock values from the cubes and the livestock tables into one series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import DECIMAL_TYPE, to_int, to_number
from celeiro.operators.relational import any_of, union_all
from celeiro.operators.translation import translate_values
from celeiro.plans.cubes.cells import (
    MUNICIPALITY_LEVEL,
    LABEL_COLUMNS_THROUGH_CATEGORY,
    current_cells,
)
from celeiro.warehouse import Table, Warehouse

# Maps each livestock dataset to its source cube and variable code.
CUBE_VARIABLES = {
    "herd": ("cube_animals", "721"),
    "product": ("cube_produce", "731"),
    "value": ("cube_produce", "732"),
}
_KEY_COLUMNS = ["dataset", "code", "year", "type_name"]


def consolidated_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of ``consolidate``."""
    return warehouse.table("marts", "livestock_consolidated")


def consolidate(
    cells_df: DataFrame, stored_df: DataFrame, glossary_df: DataFrame
) -> DataFrame:
    """Return both sources' values per key, the preferred ``value`` and a reconciliation status.

    Each source is deduplicated by taking its maximum value, so duplicates are never summed. The
    cube value takes precedence because a stored 0 may have replaced a missing-value marker.
    """
    stored_values_df = (
        stored_df.where(F.col("dataset").isin(*CUBE_VARIABLES))
        .select(
            "dataset",
            "cd_mun",
            to_int("ref_year"),
            "type_name",
            F.col("amount").cast(DECIMAL_TYPE),
        )
        .toDF(*_KEY_COLUMNS, "stored_value")
    )
    cube_value = F.col("cube_value")
    stored_value = F.col("stored_value")
    status = F.when(cube_value.isNull(), "stored_only").when(
        stored_value.isNull(), "cube_only"
    )
    return (
        union_all(
            [
                _extract_cube_values(cells_df, glossary_df).dropna(),
                stored_values_df.dropna(),
            ]
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.max(cube_value).alias("cube_value"),
            F.max(stored_value).alias("stored_value"),
        )
        .withColumn("value", F.coalesce(cube_value, stored_value))
        .withColumn(
            "status",
            status.when(cube_value == stored_value, "equal").otherwise("differs"),
        )
    )


def _extract_cube_values(cells_df: DataFrame, glossary_df: DataFrame) -> DataFrame:
    conditions = {
        name: (F.col("dataset") == cube) & (F.col("d3c") == variable)
        for name, (cube, variable) in CUBE_VARIABLES.items()
    }
    filtered_df = cells_df.where(
        (F.col("nc") == MUNICIPALITY_LEVEL) & any_of(conditions.values())
    )
    dataset = F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    values_df = current_cells(filtered_df, LABEL_COLUMNS_THROUGH_CATEGORY)
    values_df = values_df.select(dataset, "d1c", to_int("d2c"), "d4n", to_number("v"))
    return translate_values(
        values_df.toDF(*_KEY_COLUMNS, "cube_value"), glossary_df, ["type_name"]
    )
