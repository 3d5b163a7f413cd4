"""Spreadsheet jobs that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.plans.sheets import exports
from celeiro.plans.sheets.units import derive_units
from celeiro.runtime import materialize, new_scratch_path
from celeiro.sources.tables import read_table


def sheet_translation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Translate the exported sheets, write them as CSV to a new folder, and return their lines."""
    sheets = read_table(spark, data_dir, "sheet_rows")
    lines = materialize(
        exports.translate_sheets(sheets, read_table(spark, data_dir, "glossary"))
    )
    exports.write_sheets(lines, folder or new_scratch_path(spark, "sheets"))
    return lines


def sheet_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported sheets' data lines with merged cells forward-filled."""
    return exports.fill_merged_cells(read_table(spark, data_dir, "sheet_rows"))


def sheet_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exported sheets to a typed, long-format table for joining with other tables."""
    sheets = read_table(spark, data_dir, "sheet_rows")
    return exports.read_observations(sheets, read_table(spark, data_dir, "glossary"))


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit of each animal product."""
    return derive_units(read_table(spark, data_dir, "sheet_rows"))
