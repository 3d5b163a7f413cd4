"""Crop estimate jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.operators.relational import union_all
from celeiro.plans.crops.estimates import downscale, estimate_revisions
from celeiro.plans.crops.inference import try_cast_value, profile_columns
from celeiro.plans.crops.load import CROP_SOURCES, crop_table, load_crop_files
from celeiro.plans.cubes.queries import read_planted_area
from celeiro.sources.delimited import read_deliveries
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse

# Common schema used to union the grain and sugarcane tables.
CROP_COLUMNS = {
    "ano": "bigint",
    "uf": "string",
    "cd_micro": "bigint",
    "produto": "string",
    "rodada": "bigint",
    "area_mil_ha": "double",
    "producao_mil_t": "double",
    "rendimento": "string",
    "divulgacao": "string",
    "etanol_l": "bigint",
    "observacao": "string",
}


def crop_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all published grain and sugarcane files into empty tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    load_crop_files(warehouse, read_table(spark, data_dir, "source_files"))
    return _read_stored_estimates(warehouse)


def crop_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files received before 2024, then try to overwrite them with the later ones."""
    warehouse = Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "source_files")
    is_before_cutoff = F.expr("received_at < TIMESTAMP '2024-01-01 00:00:00Z'")
    load_crop_files(warehouse, deliveries.where(is_before_cutoff))
    reload_result = load_crop_files(
        warehouse, deliveries.where(~is_before_cutoff), reset=True
    )
    is_reloaded = F.col("source_name").isin(reload_result.written)
    return _read_stored_estimates(warehouse).withColumn("reloaded", is_reloaded)


def crop_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each published file's column types and any schema drift from the first file."""
    deliveries = read_table(spark, data_dir, "source_files")
    crop_deliveries = deliveries.where(F.col("source_name").isin(*CROP_SOURCES))
    return profile_columns(read_deliveries(crop_deliveries))


def crop_estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in each grain estimate between consecutive publications."""
    return estimate_revisions(read_table(spark, data_dir, "source_files"))


def crop_estimate_downscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downscale the final grain estimates from micro-regions to municipalities."""
    return downscale(
        crop_estimate_revisions(spark, data_dir).where("is_final"),
        read_planted_area(spark, data_dir),
        read_table(spark, data_dir, "municipalities"),
    )


def _read_stored_estimates(warehouse: Warehouse) -> DataFrame:
    def read_with_common_schema(source: str) -> DataFrame:
        df = crop_table(warehouse, source).read()
        stored_types = dict(df.dtypes)
        columns = [
            (
                try_cast_value(F.col(name), stored_types[name], dtype)
                if name in stored_types
                else F.lit(None).cast(dtype)
            )
            for name, dtype in CROP_COLUMNS.items()
        ]
        aligned_df = df.select(F.lit(source), "file_id", *columns)
        return aligned_df.toDF("source_name", "file_id", *CROP_COLUMNS)

    return union_all(map(read_with_common_schema, CROP_SOURCES))
