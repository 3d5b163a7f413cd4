"""Transform exported sheets, where line 1 is the title, line 2 the header, and the rest is data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import marker_of, to_int, to_number
from celeiro.operators.ordered import forward_fill
from celeiro.operators.translation import translate_phrases, translate_values
from celeiro.sources.csv_files import write_csv

CELL_COLUMNS = ["c1", "c2", "c3", "c4", "c5", "c6"]
HEADER_LINE = 2
# Default header for the value column, which exports leave unnamed.
VALUE_HEADER = "Value"


def fill_merged_cells(sheets: DataFrame) -> DataFrame:
    """Return the data lines with each merged cell forward-filled across the lines it spans."""
    return forward_fill(
        _filter_data_lines(sheets), ["sheet_id"], "line_no", CELL_COLUMNS
    )


def translate_sheets(sheets: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate each data line's ``cells`` and header ``names`` into English.

    Markers are replaced with ``0``. Sheets without a header are dropped.
    """
    headers = _filter_export_sheets(sheets).where(F.col("line_no") == HEADER_LINE)
    names = F.array(
        *CELL_COLUMNS[:-1], F.coalesce(CELL_COLUMNS[-1], F.lit(VALUE_HEADER))
    )
    translated_headers = translate_phrases(headers, glossary, CELL_COLUMNS).select(
        "sheet_id", names.alias("names")
    )

    with_markers = _filter_data_lines(sheets).withColumns(
        {f"{c}_marker": marker_of(c) for c in CELL_COLUMNS}
    )
    cells = [
        F.when(F.isnotnull(f"{c}_marker"), "0").otherwise(F.col(c))
        for c in CELL_COLUMNS
    ]
    lines = translate_values(with_markers, glossary, CELL_COLUMNS).withColumn(
        "cells", F.array(*cells)
    )
    return lines.join(translated_headers, "sheet_id").select(
        "sheet_id", "line_no", "names", "cells"
    )


def read_observations(sheets: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return one typed, translated, self-contained row per value or marker in the sheets.

    Only the descriptive columns are forward-filled. An empty value must not inherit the previous
    one, so lines without a value are dropped. Footnotes, which only populate the first cell, are
    removed before the fill so that their text isn't propagated as the code of later lines.
    """
    lines = _filter_data_lines(sheets).where(F.coalesce(*CELL_COLUMNS[1:]).isNotNull())
    filled = forward_fill(lines, ["sheet_id"], "line_no", CELL_COLUMNS[:-1])
    observations = filled.where(F.col("c6").isNotNull()).select(
        "sheet_id",
        "line_no",
        F.col("c1").alias("code"),
        to_int("c3").alias("year"),
        F.trim("c4").alias("type_name"),
        F.trim("c5").alias("variable"),
        to_number("c6").alias("value"),
        marker_of("c6").alias("marker"),
    )
    return translate_values(observations, glossary, ["type_name", "variable"])


def write_sheets(lines: DataFrame, output_dir: str) -> None:
    """Write translated sheets as CSV, partitioned as ``sheet=<id>_EN`` and sorted by line number.

    A large sheet is written by multiple tasks. Its file names sort in line order, and only the
    first file contains the header.
    """
    named_lines = lines.withColumn("sheet", F.concat_ws("_", "sheet_id", F.lit("EN")))
    headers = named_lines.select("sheet", F.lit(HEADER_LINE), "names").distinct()
    # Small sheets produce many files from little data, so partitions must not be coalesced by size.
    num_partitions = lines.sparkSession.sparkContext.defaultParallelism
    sorted_lines = (
        named_lines.select("sheet", "line_no", "cells")
        .union(headers)
        .repartitionByRange(num_partitions, "sheet", "line_no")
        .sortWithinPartitions("sheet", "line_no")
        .select(
            "sheet",
            *[F.col("cells")[i].alias(cell) for i, cell in enumerate(CELL_COLUMNS)],
        )
    )
    write_csv(sorted_lines, output_dir, header=False, partition_by=["sheet"])


def _filter_export_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.where(F.col("sheet_kind") == "export").select(
        "sheet_id", "line_no", *CELL_COLUMNS
    )


def _filter_data_lines(sheets: DataFrame) -> DataFrame:
    return _filter_export_sheets(sheets).where(F.col("line_no") > HEADER_LINE)
