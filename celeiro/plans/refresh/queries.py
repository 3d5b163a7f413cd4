"""Warehouse refresh queries that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.plans.refresh.inventory import summarize_deliveries
from celeiro.plans.refresh.jobs import refresh
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse, new_load_id


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse, stopping after two jobs and resuming, and return row counts per job."""
    warehouse = Warehouse.scratch(spark)
    run_id = new_load_id()
    refresh(warehouse, data_dir, run_id, jobs=["survey_upload", "purchase_place_fact"])
    return refresh(warehouse, data_dir, run_id)


def delivery_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered files per source, reporting duplicate files and unknown sources."""
    return summarize_deliveries(read_table(spark, data_dir, "source_files"))
