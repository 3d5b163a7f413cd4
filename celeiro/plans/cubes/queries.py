"""Cube jobs that run on a directory of input tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.operators.periods import select_periods
from celeiro.operators.relational import union_all
from celeiro.plans.cubes import completeness, load, revisions, selection
from celeiro.plans.cubes.catalog import (
    list_dataset_names,
    select_entries,
    find_unknown_datasets,
)
from celeiro.plans.cubes.cells import (
    CODE_COLUMNS,
    MUNICIPALITY_LEVEL,
    crop_yields,
    planted_area,
    translate_cells,
)
from celeiro.sources.service import LoggedService
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_PERIOD = "2016:2022"
_CODED_ROW_COLUMNS = ["dataset", "extracted_at", "nc", *CODE_COLUMNS, "v"]


def read_planted_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official planted area from the cubes in ``data_dir``."""
    return planted_area(_read_cube_cells(spark, data_dir))


def catalog_requests(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = ("cube_crops", "cube_animals", "cube_timber"),
    period: str = DEFAULT_PERIOD,
    url_template: str = load.CUBE_URL_TEMPLATE,
) -> DataFrame:
    """Build the requests needed to download the given datasets, or all if none are given."""
    catalog = read_table(spark, data_dir, "cube_catalog")
    if unknown := find_unknown_datasets(catalog, datasets):
        logger.warning("the catalog lacks %s", ", ".join(unknown))
    entries = select_entries(catalog, datasets)
    municipalities = read_table(spark, data_dir, "municipalities")
    return load.build_requests(entries, municipalities, period, url_template).drop(
        "ref_year"
    )


def load_cubes_from_log(
    warehouse: Warehouse,
    data_dir: str,
    period: str = DEFAULT_PERIOD,
    *,
    reset: bool = False,
    load_id: str | None = None,
) -> load.CubeLoadResult:
    """Load every cube for every municipality by replaying the response log in ``data_dir``."""
    spark = warehouse.spark
    return load.load_cubes(
        warehouse,
        _create_logged_service(spark, data_dir),
        read_table(spark, data_dir, "cube_catalog"),
        read_table(spark, data_dir, "municipalities"),
        period,
        reset=reset,
        load_id=load_id,
    )


def read_raw_cubes(
    warehouse: Warehouse, datasets: Sequence[str], *leading_columns: str
) -> DataFrame:
    """Union the raw tables of the given datasets, adding a ``dataset`` column."""
    columns = [*leading_columns, *load.FIELD_COLUMNS.values()]
    if not datasets:
        schema = ", ".join(f"{name} string" for name in ("dataset", *columns))
        return warehouse.spark.createDataFrame([], schema)
    return union_all(
        load.cube_table(warehouse, name)
        .read()
        .select(F.lit(name).alias("dataset"), *columns)
        for name in datasets
    )


def cube_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the years 2016 to 2022 of every cube into empty raw tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    return read_raw_cubes(warehouse, load_cubes_from_log(warehouse, data_dir).datasets)


def cube_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cube tables from bulk extracts, then overwrite those whose download is complete."""
    warehouse = Warehouse.scratch(spark)
    datasets = list_dataset_names(read_table(spark, data_dir, "cube_catalog"))
    municipal_cells = _read_cube_cells(spark, data_dir).where(
        F.col("nc") == MUNICIPALITY_LEVEL
    )
    load.import_extracts(warehouse, municipal_cells, datasets)
    result = load_cubes_from_log(warehouse, data_dir, "all", reset=True)
    is_reloaded = F.col("dataset").isin(result.written)
    return read_raw_cubes(warehouse, result.datasets).withColumn(
        "reloaded", is_reloaded
    )


def cube_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cube requests to report which are empty or would block a reset."""
    requests = catalog_requests(spark, data_dir, datasets=())
    undated_requests = requests.withColumn("ref_year", F.lit(None).cast("int"))
    responses = _create_logged_service(spark, data_dir).fetch(
        undated_requests, load.CUBE_RETRY_POLICY
    )
    return load.classify_outcomes(responses)


def filter_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the municipality-level rows of registered municipalities."""
    codes = read_table(spark, data_dir, "municipalities").select("cd_mun")
    return selection.filter_by_territory(
        _read_cube_cells(spark, data_dir), codes
    ).select(*_CODED_ROW_COLUMNS)


def filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the variables and categories listed in the catalog."""
    catalog = read_table(spark, data_dir, "cube_catalog")
    return selection.filter_by_catalog(
        _read_cube_cells(spark, data_dir), catalog
    ).select(*_CODED_ROW_COLUMNS)


def filter_periods(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = (
        "2022",
        "2017,2020,2022",
        "2016:2022",
        "2000,2007:2020",
        "all",
    ),
) -> DataFrame:
    """Return the rows matched by each period expression."""
    return select_periods(
        _read_cube_cells(spark, data_dir).select(*_CODED_ROW_COLUMNS),
        periods,
        "d2c",
        ["dataset"],
    )


def first_last_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for each cube's two earliest and three latest available years."""
    return filter_periods(spark, data_dir, ["first 2", "last 3"])


def cube_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every cube row to English, replacing markers with 0."""
    return translate_cells(
        _read_cube_cells(spark, data_dir), read_table(spark, data_dir, "glossary")
    )


def cube_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts through March 2023, then the later ones, into the current cells table."""
    warehouse = Warehouse.scratch(spark)
    cells = _read_cube_cells(spark, data_dir)
    is_before_cutoff = F.expr("extracted_at < TIMESTAMP '2023-04-01 00:00:00Z'")
    for extract in (cells.where(is_before_cutoff), cells.where(~is_before_cutoff)):
        revisions.merge_extract(warehouse, extract)
    return revisions.current_cells_table(warehouse).read().drop("first_extracted_at")


def cube_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's historical values with their validity intervals."""
    return revisions.build_revision_history(_read_cube_cells(spark, data_dir))


def cube_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the difference between each micro-region total and the sum of its municipalities."""
    municipalities = read_table(spark, data_dir, "municipalities")
    return completeness.compare_totals(
        _read_cube_cells(spark, data_dir), municipalities
    )


def cube_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing year ranges to backfill for each municipality."""
    return completeness.find_year_gaps(_read_cube_cells(spark, data_dir))


def crop_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crop's official yield per municipality and year, and its year-over-year ratio."""
    return crop_yields(_read_cube_cells(spark, data_dir))


def _read_cube_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cube_cells")


def _create_logged_service(spark: SparkSession, data_dir: str) -> LoggedService:
    return LoggedService(
        read_table(spark, data_dir, "api_responses").where("ref_year IS NULL")
    )
