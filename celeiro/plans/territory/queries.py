"""Entry points for the municipality jobs, which read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.plans.cubes.cells import MUNICIPALITY_LEVEL, planted_area
from celeiro.plans.surveys.facts import encode
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import MARKET, PURCHASE, SURVEYS
from celeiro.plans.territory import register
from celeiro.plans.territory.lists import load_municipality_lists
from celeiro.plans.territory.mart import build_mart, mart_table
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse


def municipality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IDs from the municipality list source files."""
    return load_municipality_lists(
        Warehouse.scratch(spark), read_table(spark, data_dir, "source_files")
    )


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into comparable areas, whose boundaries are unaffected by splits."""
    return register.group_comparable_areas(
        read_table(spark, data_dir, "municipalities")
    )


def comparable_planted_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the official planted area by comparable area, year and crop."""
    planted = planted_area(read_table(spark, data_dir, "cube_cells"))
    return register.sum_by_comparable_area(
        planted, read_table(spark, data_dir, "municipalities")
    )


def unregistered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipality codes that appear in the input tables but not in the register."""
    code_columns = {f"{name}_survey": "cod_ibge" for name in SURVEYS} | {
        "stored_livestock": "cd_mun"
    }
    codes = {
        name: read_table(spark, data_dir, name).select(column)
        for name, column in code_columns.items()
    }
    cells = read_table(spark, data_dir, "cube_cells")
    codes["cube_cells"] = cells.where(F.col("nc") == MUNICIPALITY_LEVEL).select("d1c")
    return register.find_unregistered(
        codes, read_table(spark, data_dir, "municipalities")
    )


def municipality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the mart of survey, crop and livestock metrics by municipality and year."""
    dimensions = read_dimensions(spark, data_dir)
    mart = build_mart(
        *(
            encode(read_survey(spark, data_dir, s), s, dimensions)
            for s in (MARKET, PURCHASE)
        ),
        dimensions,
        planted_area(read_table(spark, data_dir, "cube_cells")),
        read_table(spark, data_dir, "stored_livestock"),
        read_table(spark, data_dir, "municipalities"),
    )
    return mart_table(Warehouse.scratch(spark)).replace(mart)
