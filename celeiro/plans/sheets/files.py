"""Load exported sheets from CSV files that contain a title line, a header line and data lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_long
from celeiro.operators.relational import shuffled
from celeiro.plans.sheets.exports import CELL_COLUMNS, HEADER_LINE
from celeiro.runtime import materialize
from celeiro.sources.csv_files import read_numbered_records
from celeiro.sources.delimited import DEFAULT_SEPARATOR
from celeiro.warehouse import Table, Warehouse, PendingWrite, new_load_id, write_all


def sheet_table(warehouse: Warehouse) -> Table:
    """Return the table of loaded sheet lines, in the schema that all sheet jobs expect."""
    return warehouse.table("rawdata", "sheet_rows")


def load_sheet_files(
    warehouse: Warehouse,
    input_dir: str,
    separator: str = DEFAULT_SEPARATOR,
    encoding: str = "utf-8",
    load_id: str | None = None,
) -> DataFrame:
    """Append the records of each ``<sheet_id>.csv`` as numbered lines and return per-file statuses.

    The status is ``loaded``, ``unnamed`` (the file name is not a valid id), ``unreadable`` (fails
    delimited file validation), ``headerless`` (only a title) or ``too_wide`` (too many columns).
    """
    files, records = read_numbered_records(
        warehouse.spark, input_dir, separator, encoding
    )
    records = materialize(records)
    headers = records.where(F.col("record_no") == HEADER_LINE)
    sheet_id = to_long(F.regexp_extract("file_name", r"/([^/.]*)[^/]*$", 1))
    status = (
        F.when(sheet_id.isNull(), "unnamed")
        .when(
            F.isnull("record_count") | (F.col("width") > F.size("values")), "unreadable"
        )
        .when(F.col("record_count") < HEADER_LINE, "headerless")
        .when(F.col("width") > len(CELL_COLUMNS), "too_wide")
        .otherwise("loaded")
    )
    file_statuses = files.join(shuffled(headers), "file_name", "left")
    file_statuses = materialize(
        file_statuses.select(
            "file_name", sheet_id.alias("sheet_id"), status.alias("status")
        )
    )
    lines = records.join(
        shuffled(file_statuses.where("status = 'loaded'")), "file_name"
    ).select(
        "sheet_id",
        F.col("record_no").alias("line_no"),
        F.lit("export").alias("sheet_kind"),
        *[
            F.get("values", index).alias(cell)
            for index, cell in enumerate(CELL_COLUMNS)
        ],
    )
    report = warehouse.table("reports", "sheet_files")
    load_id = load_id or new_load_id()
    write_all(
        [
            PendingWrite(report, file_statuses),
            PendingWrite(sheet_table(warehouse), lines),
        ],
        load_id,
    )
    return report.read([load_id])


def attach_titles_and_headers(sheets: DataFrame) -> DataFrame:
    """Return each data line's ``record_no`` and ``cells`` with its ``title`` and header ``names``."""
    line_no = F.col("line_no")
    cells = F.array(*CELL_COLUMNS)
    sheet_metadata = (
        sheets.where(line_no <= HEADER_LINE)
        .groupBy("sheet_id")
        .agg(
            F.max(F.when(line_no < HEADER_LINE, F.col("c1"))).alias("title"),
            F.max(F.when(line_no == HEADER_LINE, cells)).alias("names"),
        )
    )
    lines = sheets.where(line_no > HEADER_LINE).join(
        shuffled(materialize(sheet_metadata)), "sheet_id"
    )
    return lines.select(
        "sheet_id", line_no.alias("record_no"), "title", "names", cells.alias("cells")
    )
