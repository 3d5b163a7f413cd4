"""Track revisions to cube cells across successive extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.ordered import build_scd2_history
from celeiro.plans.cubes.cells import CELL_KEYS
from celeiro.warehouse import ChangeLog, Warehouse


def current_cells_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of each cell's latest value and its first and last extraction times."""
    return ChangeLog(
        warehouse.table("statistics", "current_cells"), _get_latest_records
    )


def merge_extract(
    warehouse: Warehouse, extract: DataFrame, load_id: str | None = None
) -> ChangeLog:
    """Upsert an extract's cells without reading or rewriting any other cells.

    Stored and incoming rows follow the same precedence rule, so the merge is idempotent and
    extracts may arrive out of order.
    """
    table = current_cells_table(warehouse)
    table.merge(to_current_schema(extract), load_id)
    return table


def to_current_schema(extract: DataFrame) -> DataFrame:
    """Project an extract onto the schema of ``current_cells_table``."""
    first_extracted_at = F.col("extracted_at").alias("first_extracted_at")
    return extract.select(*CELL_KEYS, "v", "extracted_at", first_extracted_at)


def build_revision_history(cells: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per cell version, with its validity interval."""
    return build_scd2_history(cells, CELL_KEYS, "extracted_at", "v")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy(*CELL_KEYS).agg(
        F.max(F.struct("extracted_at", "v")).alias("latest"),
        F.min("first_extracted_at").alias("first_extracted_at"),
    )
    return merged.select(
        *CELL_KEYS, "latest.v", "latest.extracted_at", "first_extracted_at"
    )
