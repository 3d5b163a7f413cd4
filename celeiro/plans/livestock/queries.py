"""Livestock jobs that read a directory of input tables and replay its logged API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int
from celeiro.operators.relational import union_all
from celeiro.plans.livestock import analysis, responses
from celeiro.plans.livestock.consolidation import consolidate, consolidated_table
from celeiro.plans.livestock.progress import measure_progress, build_pending_requests
from celeiro.plans.livestock.spec import (
    DATASETS,
    HERD,
    LIVESTOCK_RETRY,
    PRODUCT,
    VALUE,
    DatasetSpec,
)
from celeiro.plans.sheets.queries import product_units
from celeiro.runtime import run_concurrently
from celeiro.sources.database import Database
from celeiro.sources.service import REQUEST_KEY, LoggedService
from celeiro.sources.tables import read_table
from celeiro.warehouse import Table, Warehouse


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests, with their URLs, whose data is missing from the stored tables."""
    register_df = read_table(spark, data_dir, "municipalities")
    stored_df = _read_stored_livestock(spark, data_dir)
    pending_df = union_all(
        build_pending_requests(
            d, d.years, register_df, stored_df.where(F.col("dataset") == d.name)
        )
        for d in DATASETS.values()
    )
    return pending_df.select(
        "dataset", F.col("ref_year").alias("year"), F.col("cd_mun").alias("code"), "url"
    )


def livestock_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged requests that produce no rows, with the reason and response ID to inspect."""
    response_id = F.when(F.col("reason") != "no_answer", F.col("response_id")).alias(
        "response_id"
    )
    failures_df = _read_logged_request_statuses(spark, data_dir).where(
        F.col("reason").isNotNull()
    )
    return failures_df.select(*REQUEST_KEY, "reason", response_id)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load progress per dataset and year, based on stored rows and logged responses."""
    return measure_progress(
        {dataset.name: dataset.years for dataset in DATASETS.values()},
        read_table(spark, data_dir, "municipalities"),
        _read_stored_livestock(spark, data_dir),
        _read_logged_request_statuses(spark, data_dir),
    )


def herd_national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's share of the national herd, per year and herd type."""
    outcomes_df = _create_logged_service(spark, data_dir, HERD.name).fetch_logged(
        LIVESTOCK_RETRY
    )
    return responses.compute_national_shares(
        outcomes_df, read_table(spark, data_dir, "glossary")
    )


def livestock_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the farm-gate price of each animal product and its ratio to the overall price."""
    return analysis.compute_unit_prices(read_table(spark, data_dir, "stored_livestock"))


def herd_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the size of each municipal herd for the year after its latest published value."""
    return analysis.forecast_herds(read_table(spark, data_dir, "stored_livestock"))


def livestock_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate livestock records stored by previous runs."""
    return analysis.find_duplicates(read_table(spark, data_dir, "stored_livestock"))


def livestock_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one consolidated series from the cubes and livestock tables, flagging mismatches."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("cube_cells", "stored_livestock", "glossary")
    )
    return consolidated_table(Warehouse.scratch(spark)).replace(consolidate(*input_dfs))


def _create_logged_service(
    spark: SparkSession, data_dir: str, *datasets: str
) -> LoggedService:
    log_df = read_table(spark, data_dir, "api_responses")
    return LoggedService(log_df.where(F.col("dataset").isin(*datasets)))


def _read_stored_livestock(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_df = read_table(spark, data_dir, "stored_livestock")
    return stored_df.withColumn("ref_year", to_int("ref_year"))


def _read_logged_request_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes_df = _create_logged_service(spark, data_dir, *DATASETS).fetch_logged(
        LIVESTOCK_RETRY
    )
    glossary_df = read_table(spark, data_dir, "glossary")
    units_df = product_units(spark, data_dir)
    return responses.get_request_statuses(
        responses.parse_results(outcomes_df, glossary_df, units_df)
    )
