"""Cube cells and the datasets derived from them for the rest of the library.

A cube row has a value ``v`` and pairs of code and label: territory level (``nc``), unit (``mc``),
territory (``d1c``), year (``d2c``), variable (``d3c``) and up to four classifications. Every
extract repeats cells from earlier extracts, sometimes with revised values.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import (
    marker_of,
    safe_divide,
    replace_markers,
    to_int,
    to_number,
)
from celeiro.operators.relational import with_columns_no_pushdown
from celeiro.operators.translation import translate_values

CODE_COLUMNS = ["d1c", "d2c", "d3c", "d4c", "d5c", "d6c", "d7c"]
CELL_KEYS = ["dataset", "nc", *CODE_COLUMNS]
CATEGORY_COLUMNS = CODE_COLUMNS[3:]
LABEL_COLUMNS = ["nn", "mc", "mn", "d1n", "d2n", "d3n", "d4n", "d5n", "d6n", "d7n"]
# Tie-breaker columns that determine which of a cell's rows supplies its ``d4n``.
LABEL_COLUMNS_THROUGH_CATEGORY = LABEL_COLUMNS[: LABEL_COLUMNS.index("d4n") + 1]

MUNICIPALITY_LEVEL = "6"
MICRO_REGION_LEVEL = "9"
CROP_CUBE = "cube_crops"
PLANTED_AREA_CODE = "701"
QUANTITY_CODE = "702"


def current_cells(cells: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to each cell's latest ``v`` and ``extracted_at``, plus its ``extra_columns``.

    Ties within an extract are broken by the greatest string value of ``v``, then of
    ``extra_columns`` in order, so the result is deterministic regardless of row order.
    """
    latest = F.max(F.struct("extracted_at", "v", *extra_columns)).alias("latest")
    latest_cells = cells.groupBy(*CELL_KEYS).agg(latest).select(*CELL_KEYS, "latest.*")
    return latest_cells.select(*CELL_KEYS, "v", "extracted_at", *extra_columns)


def planted_area(cells: DataFrame) -> DataFrame:
    """Sum the positive official ``planted_ha`` per ``safra``, ``cod_ibge`` and ``cultura``."""
    latest_cells = current_cells(
        _filter_crop_cells(cells, PLANTED_AREA_CODE), LABEL_COLUMNS_THROUGH_CATEGORY
    )
    typed_columns = {
        "safra": to_int("d2c"),
        "cod_ibge": to_int("d1c"),
        "cultura": F.upper("d4n"),
        "planted_ha": to_number("v"),
    }
    return (
        with_columns_no_pushdown(latest_cells, typed_columns)
        .where(F.col("planted_ha") > 0)
        .dropna(subset=list(typed_columns))
        .groupBy("safra", "cod_ibge", "cultura")
        .agg(F.sum("planted_ha").alias("planted_ha"))
    )


def crop_yields(cells: DataFrame) -> DataFrame:
    """Compute area, quantity, yield and year-over-year yield ratio per municipality, crop and year.

    Markers are treated as null: reading one as 0 would report a withheld value as a crop failure.
    """
    latest_cells = current_cells(
        _filter_crop_cells(cells, PLANTED_AREA_CODE, QUANTITY_CODE)
    )
    measurements = latest_cells.select(
        F.col("d1c").alias("cod_ibge"),
        F.col("d4c").alias("cd_category"),
        to_int("d2c").alias("year"),
        "d3c",
        to_number("v").alias("figure"),
    )
    series_keys = ["cod_ibge", "cd_category"]
    series_window = Window.partitionBy(*series_keys).orderBy(
        F.col("year").cast("bigint")
    )
    prior_year_window = series_window.rangeBetween(-1, -1)
    return (
        measurements.dropna(subset=[*series_keys, "year"])
        .groupBy(*series_keys, "year")
        .agg(
            F.sum(F.when(F.col("d3c") == PLANTED_AREA_CODE, F.col("figure"))).alias(
                "planted_ha"
            ),
            F.sum(F.when(F.col("d3c") == QUANTITY_CODE, F.col("figure"))).alias(
                "quantity_t"
            ),
        )
        .withColumn("yield_t_ha", safe_divide("quantity_t", "planted_ha"))
        .withColumn(
            "yield_ratio",
            safe_divide("yield_t_ha", F.first("yield_t_ha").over(prior_year_window)),
        )
    )


def translate_cells(
    cells: DataFrame, glossary: DataFrame, marker_value: Decimal | int | None = 0
) -> DataFrame:
    """Return every row with English labels and a numeric ``value``.

    Markers are replaced with ``marker_value`` and preserved in the ``marker`` column, so they can
    be distinguished from real values.
    """
    renamed_cells = cells.select(
        "dataset",
        "extracted_at",
        F.col("d1c").alias("cod_ibge"),
        F.col("d2c").alias("cd_year"),
        F.col("mn").alias("unit"),
        F.col("d3n").alias("nm_variable"),
        F.col("d4n").alias("nm_category"),
        to_number(replace_markers("v", marker_value)).alias("value"),
        marker_of("v").alias("marker"),
    )
    return translate_values(
        renamed_cells, glossary, ["unit", "nm_variable", "nm_category"]
    )


def _filter_crop_cells(cells: DataFrame, *variable_codes: str) -> DataFrame:
    return cells.where(
        (F.col("dataset") == CROP_CUBE)
        & (F.col("nc") == MUNICIPALITY_LEVEL)
        & F.col("d3c").isin(*variable_codes)
    )
