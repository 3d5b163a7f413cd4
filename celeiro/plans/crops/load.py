"""Load published crop estimate files into raw tables, with schema inference and evolution."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.names import resolve_names, sanitize_column_names, quoted
from celeiro.operators.relational import union_all, with_columns_no_pushdown
from celeiro.plans.crops.inference import INFERRED_TYPES, try_cast_value, infer_types
from celeiro.runtime import run_concurrently
from celeiro.sources.delimited import DelimitedFiles, stage_deliveries
from celeiro.warehouse import Table, Warehouse

CROP_SOURCES = ("crop_grain", "crop_cane")


class CropLoadResult(NamedTuple):
    """Result of a load: the sources whose tables were ``written``, and each file's status."""

    written: list[str]
    files: DataFrame


def crop_table(warehouse: Warehouse, source: str) -> Table:
    """Return a crop source's raw table, which has ``file_id`` followed by the files' columns."""
    return warehouse.table("rawdata", f"rawdata_{source}")


def load_crop_files(
    warehouse: Warehouse,
    deliveries: DataFrame,
    datasets: Sequence[str] | None = None,
    *,
    reset: bool = False,
    load_id: str | None = None,
) -> CropLoadResult:
    """Append the selected sources' readable files by column name, and report every file's status.

    With ``reset``, a source's table is overwritten, but only if the source has at least one file
    and all are readable. The schema evolves only as needed: new columns are added, and a type is
    widened only when a new value wouldn't fit it. Values are never dropped to match the schema.
    """
    sources = resolve_names(datasets, CROP_SOURCES, "dataset")
    files = stage_deliveries(deliveries.where(F.col("source_name").isin(sources)))
    record_count = F.col("record_count")
    status = (
        F.when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("readable")
    )
    report = warehouse.table("reports", "crop_files").append(
        files.summary.select(
            "source_name", "file_id", "file_name", status.alias("status"), record_count
        ),
        load_id,
    )
    if reset:
        source_readability = report.groupBy("source_name").agg(
            F.bool_and(record_count.isNotNull())
        )
        all_readable_by_source = dict(source_readability.collect())
        sources = [source for source in sources if all_readable_by_source.get(source)]

    def stage_source(source: str) -> Callable[[], None]:
        source_files = files.where(F.col("source_name") == source)
        return _stage_write(
            crop_table(warehouse, source),
            _deduplicate_headers(source_files),
            reset,
            load_id,
        )

    for commit in run_concurrently(warehouse.spark, stage_source, sources):
        commit()
    return CropLoadResult(sources, report)


def _stage_write(
    table: Table, files: DelimitedFiles, reset: bool, load_id: str | None
) -> Callable[[], None]:
    table.finish_redefinition()
    if table.has_load(load_id):
        return lambda: None
    existing_types = dict(table.read().dtypes) if table.exists() else {}
    inferred_types = infer_types(files)
    column_mapping = sanitize_column_names(
        inferred_types, existing_types, reserved=["file_id"]
    )
    target_types = {
        column_mapping[name]: max(
            dtype,
            existing_types.get(column_mapping[name], dtype),
            key=INFERRED_TYPES.index,
        )
        for name, dtype in inferred_types.items()
    }
    raw_rows = files.select(
        {column_mapping[name]: name for name in inferred_types}, "file_id"
    )
    typed_columns = {
        name: try_cast_value(F.col(quoted(name)), "string", dtype)
        for name, dtype in target_types.items()
    }
    new_rows = raw_rows.select(
        "file_id", *[column.alias(name) for name, column in typed_columns.items()]
    )
    widened_columns = {
        name: F.col(quoted(name)).cast(dtype)
        for name, dtype in target_types.items()
        if existing_types.get(name, dtype) != dtype
    }
    if widened_columns:
        existing_rows = (
            table.read().where(F.lit(not reset)).withColumns(widened_columns)
        )
        return table.stage_redefinition(union_all([existing_rows, new_rows]), load_id)
    return table.stage(
        new_rows, "replace" if reset else "append", load_id, add_columns=True
    )


def _deduplicate_headers(files: DelimitedFiles) -> DelimitedFiles:
    """Suffix duplicate column names (``x``, ``x.1``, ...) so that their values are not lost."""

    def make_unique(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice("header", 1, index), lambda other: other == name)
        )
        has_collision = F.array_contains("header", F.concat_ws(".", name, prior_count))
        unique_name = F.concat_ws(
            ".", name, prior_count, F.when(has_collision, F.hex(F.xxhash64("header")))
        )
        return F.when(prior_count == 0, name).otherwise(unique_name)

    has_duplicates = F.size(F.array_distinct("header")) < F.size("header")
    header = F.when(has_duplicates, F.transform("header", make_unique)).otherwise(
        F.col("header")
    )
    return DelimitedFiles(
        files.summary, with_columns_no_pushdown(files.blocks, {"header": header})
    )
