"""Queries that run each streaming job by replaying its input table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.plans.cubes.revisions import current_cells_table
from celeiro.plans.surveys.facts import fact_table
from celeiro.plans.surveys.queries import read_uploaded_records
from celeiro.plans.surveys.spec import MARKET
from celeiro.runtime import new_scratch_path
from celeiro.streaming.jobs import STREAMS
from celeiro.streaming.runner import Runner, replay
from celeiro.streaming.statistics import livestock_by_response_table, health_table
from celeiro.streaming.surveys import totals_table
from celeiro.warehouse import Warehouse


def stream_survey_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the survey files as a stream and return the records in the raw tables."""
    return read_uploaded_records(_replay_stream(spark, data_dir, "survey_upload"))


def stream_market_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stream of market rows and return the fact table."""
    return fact_table(_replay_stream(spark, data_dir, "market_fact"), MARKET).read()


def stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of market rows and return the final totals."""
    return totals_table(_replay_stream(spark, data_dir, "market_totals")).read()


def stream_cube_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of cube extracts and return each cell's current value."""
    return current_cells_table(_replay_stream(spark, data_dir, "cube_current")).read()


def stream_herd_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load herd data from the stream of fetch attempts and return the herd rows."""
    return livestock_by_response_table(
        _replay_stream(spark, data_dir, "herd_load")
    ).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of fetch attempts and return hourly service health metrics."""
    return health_table(_replay_stream(spark, data_dir, "fetch_health")).read()


def _replay_stream(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """Run the named stream over its entire input table and return the scratch warehouse."""
    job = STREAMS[name]
    warehouse = Warehouse.scratch(spark)
    runner = Runner(new_scratch_path(spark, "stream"))
    stream_df = replay(spark, data_dir, job.table, job.columns)
    job.start(stream_df, data_dir, warehouse, runner).awaitTermination()
    return warehouse
