"""Market survey coverage relative to the official planted area.

``planted_df`` is the output of ``celeiro.plans.cubes.cells.planted_area``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import safe_divide
from celeiro.operators.raking import Margin, rake
from celeiro.operators.relational import splittable, with_group_aggregates
from celeiro.plans.markets.structure import REAIS_PER_VALUE_UNIT, market_value
from celeiro.plans.surveys.spec import select_valid_rows
from celeiro.runtime import checkpoint

GRAIN = ["safra", "cod_ibge", "cultura"]


def compute_spending_per_hectare(
    market_df: DataFrame, planted_df: DataFrame
) -> DataFrame:
    """Compute market value per hectare, using the latest planted area as of each season.

    Official statistics lag the surveys by a year or two. To avoid a range join, this as-of join
    unions both tables and forward-fills the area per municipality and crop. Each window partition
    has at most two rows per year.
    """
    area_struct = F.struct(F.col("safra").alias("area_year"), "planted_ha")
    official_df = planted_df.select(*GRAIN, area_struct.alias("official"))
    as_of_window = Window.partitionBy("cod_ibge", "cultura").orderBy("safra")
    return (
        _aggregate_surveyed_value(market_df)
        .unionByName(official_df, allowMissingColumns=True)
        .withColumn("official", F.last("official", ignorenulls=True).over(as_of_window))
        .where(F.col("value_rs").isNotNull())
        .select(*GRAIN, "value_rs", "official.*")
        .withColumn(
            "reais_per_ha", safe_divide("value_rs", "planted_ha") * REAIS_PER_VALUE_UNIT
        )
    )


def estimate_unsurveyed_markets(
    market_df: DataFrame, planted_df: DataFrame
) -> DataFrame:
    """Estimate unsurveyed market values from the surveyed value per hectare by crop and year."""
    joined_df = checkpoint(
        planted_df.join(_aggregate_surveyed_value(market_df), GRAIN, "left")
    )
    is_surveyed = F.col("value_rs").isNotNull()
    value_per_ha = safe_divide(
        F.sum("value_rs"), F.sum(F.when(is_surveyed, F.col("planted_ha")))
    )
    estimated_value = F.col("planted_ha").cast("double") * F.col("rate")
    return (
        with_group_aggregates(
            joined_df, ["safra", "cultura"], value_per_ha.alias("rate")
        )
        .where(~is_surveyed)
        .select(*GRAIN, "planted_ha", estimated_value.alias("estimated_rs"))
    )


def calibrate_areas(
    market_df: DataFrame, planted_df: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute raking weights that scale surveyed areas to official municipality and crop totals."""
    municipal_margin = Margin(["safra", "cod_ibge"], "municipal_ha")
    crop_margin = Margin(["safra", "cultura"], "crop_ha")
    surveyed_df = (
        select_valid_rows(
            market_df,
            integers=["safra", "cod_ibge"],
            texts=["cultura"],
            numbers=["area"],
        )
        .where(F.col("area") > 0)
        .groupBy(*GRAIN)
        .agg(F.sum("area").alias("survey_ha"))
    )
    planted_df = checkpoint(planted_df)
    for keys, target_column in (municipal_margin, crop_margin):
        totals_df = planted_df.groupBy(*keys).agg(
            F.sum("planted_ha").alias(target_column)
        )
        surveyed_df = surveyed_df.join(splittable(totals_df), keys)
    calibrated_area = F.col("survey_ha").cast("double") * F.col("weight")
    weighted_df = rake(
        surveyed_df, "survey_ha", municipal_margin, crop_margin, iterations
    )
    return weighted_df.select(
        *GRAIN, "survey_ha", calibrated_area.alias("calibrated_ha"), "weight"
    )


def _aggregate_surveyed_value(market_df: DataFrame) -> DataFrame:
    return market_value(market_df, ["safra", "cod_ibge"], ["cultura"])
