"""Market analysis queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.plans.cubes.queries import read_planted_area
from celeiro.plans.markets import coverage, rivals, sketches, summaries
from celeiro.plans.surveys.facts import encode
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import INDICATOR, MARKET
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the market facts by season, category, crop and region, with subtotals."""
    dimensions = read_dimensions(spark, data_dir)
    facts = encode(read_survey(spark, data_dir, MARKET), MARKET, dimensions)
    return summaries.roll_up_market(facts, dimensions)


def indicator_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area-weighted means of adoption, applications, cost and dose."""
    raw_df = read_survey(spark, data_dir, INDICATOR)
    return summaries.compute_weighted_indicators(
        encode(raw_df, INDICATOR, read_dimensions(spark, data_dir))
    )


def outlet_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each outlet's top three competitors per season, ranked by overlapping sales."""
    return rivals.find_top_competitors(_read_purchase_survey(spark, data_dir))


def market_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the surveyed market value, enriched with spending per hectare of official planted area."""
    market = _read_market_survey(spark, data_dir)
    planted = read_planted_area(spark, data_dir)
    table = Warehouse.scratch(spark).table("marts", "market_per_hectare")
    return table.replace(coverage.compute_spending_per_hectare(market, planted))


def market_white_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market size for municipalities and crops that the survey doesn't cover."""
    return coverage.estimate_unsurveyed_markets(
        _read_market_survey(spark, data_dir), read_planted_area(spark, data_dir)
    )


def survey_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that calibrate the survey sample to the official planted area."""
    return coverage.calibrate_areas(
        _read_market_survey(spark, data_dir), read_planted_area(spark, data_dir)
    )


def market_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct municipalities that use each product subsegment."""
    return sketches.estimate_reach(_read_market_survey(spark, data_dir))


def cost_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of spending per treated hectare."""
    return sketches.estimate_cost_quantiles(_read_market_survey(spark, data_dir))


def frequent_outlets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlets that appear in at least 1% of a season's purchases."""
    return sketches.estimate_frequent_outlets(_read_purchase_survey(spark, data_dir))


def _read_market_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_survey")


def _read_purchase_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_survey")
