"""Orchestration of all warehouse loads as a single resumable run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.names import resolve_names
from celeiro.operators.relational import union_all
from celeiro.plans.crops.load import CROP_SOURCES, crop_table, load_crop_files
from celeiro.plans.cubes.load import cube_table
from celeiro.plans.cubes.queries import load_cubes_from_log
from celeiro.plans.livestock.queries import load_latest_year
from celeiro.plans.livestock.spec import HERD, PRODUCT, VALUE, DatasetSpec
from celeiro.plans.surveys.facts import load_facts
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import INDICATOR, MARKET, PURCHASE, SURVEYS, SurveySpec
from celeiro.plans.surveys.upload import raw_table, upload_deliveries
from celeiro.runtime import run_concurrently
from celeiro.sources.tables import read_table
from celeiro.warehouse import Table, Warehouse


def _upload_surveys(warehouse: Warehouse, data_dir: str, run_id: str) -> list[Table]:
    deliveries = read_table(warehouse.spark, data_dir, "source_files")
    upload_deliveries(warehouse, deliveries, load_id=run_id)
    return [raw_table(warehouse, source) for source in SURVEYS]


def _load_facts(
    survey: SurveySpec, warehouse: Warehouse, data_dir: str, run_id: str
) -> list[Table]:
    raw_df = read_survey(warehouse.spark, data_dir, survey)
    dimensions = read_dimensions(warehouse.spark, data_dir)
    return [load_facts(warehouse, survey, raw_df, dimensions, load_id=run_id)]


def _load_cubes(warehouse: Warehouse, data_dir: str, run_id: str) -> list[Table]:
    load_result = load_cubes_from_log(warehouse, data_dir, load_id=run_id)
    return [cube_table(warehouse, dataset) for dataset in load_result.datasets]


def _load_crops(warehouse: Warehouse, data_dir: str, run_id: str) -> list[Table]:
    deliveries = read_table(warehouse.spark, data_dir, "source_files")
    load_crop_files(warehouse, deliveries, load_id=run_id)
    return [crop_table(warehouse, source) for source in CROP_SOURCES]


def _load_livestock(
    dataset: DatasetSpec, warehouse: Warehouse, data_dir: str, run_id: str
) -> list[Table]:
    return [load_latest_year(warehouse, data_dir, dataset, run_id)]


# Each job loads its tables with the run ID as the load ID and returns them. No two jobs share a table.
JOBS: dict[str, Callable[[Warehouse, str, str], list[Table]]] = {
    "survey_upload": _upload_surveys,
    "market_fact": partial(_load_facts, MARKET),
    "purchase_place_fact": partial(_load_facts, PURCHASE),
    "indicator_fact": partial(_load_facts, INDICATOR),
    "cube_load": _load_cubes,
    "crop_load": _load_crops,
    "herd_load": partial(_load_livestock, HERD),
    "product_load": partial(_load_livestock, PRODUCT),
    "value_load": partial(_load_livestock, VALUE),
}


def refresh(
    warehouse: Warehouse, data_dir: str, run_id: str, jobs: Sequence[str] | None = None
) -> DataFrame:
    """Run the given jobs (default: all) concurrently and return the stored ``row_count`` per ``job``.

    Each table records its committed run IDs, so appends are idempotent. To resume after an
    interruption or failure, call this again with the same ``run_id``: committed appends are skipped,
    including those of a partially completed job.
    """

    def run_job(job: str) -> DataFrame:
        empty_df = warehouse.spark.range(0).select()
        table_dfs = [
            table.read().select() for table in JOBS[job](warehouse, data_dir, run_id)
        ]
        combined_df = union_all([empty_df, *table_dfs])
        return combined_df.agg(F.lit(job).alias("job"), F.count("*").alias("row_count"))

    return union_all(
        run_concurrently(warehouse.spark, run_job, resolve_names(jobs, JOBS, "job"))
    )
