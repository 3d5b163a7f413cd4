"""Schema inference for delimited files.

A column is ``bigint`` if all its values are 64-bit integers, else ``double`` if all are numbers
without commas, else ``string``. Dates and decimal commas are deliberately left as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_double, to_long
from celeiro.operators.relational import splittable
from celeiro.runtime import checkpoint
from celeiro.sources.delimited import DelimitedFiles

# Ordered from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")


def infer_types(files: DelimitedFiles) -> dict[str, str]:
    """Infer the narrowest type that fits each column across all files, in header order."""
    column_stats = (
        _explode_cells(files)
        .groupBy("column_name")
        .agg(F.min("position"), F.max("width"))
    )
    sorted_stats = sorted(column_stats.collect(), key=lambda row: (row[1], row[0]))
    return {
        name: INFERRED_TYPES[type_index or 0] for name, _, type_index in sorted_stats
    }


def profile_columns(files: DelimitedFiles) -> DataFrame:
    """Return each file's inferred column types and the types pinned by its source's first file.

    A mismatch indicates schema drift: the file does not match a table created from the first file.
    An all-null column is inferred as ``double``, consistent with common analysis tools.
    """
    inferred_type = F.lit(list(INFERRED_TYPES))[
        F.coalesce(F.max("width"), F.lit(INFERRED_TYPES.index("double")))
    ]
    column_profiles = checkpoint(
        _explode_cells(files)
        .groupBy("source_name", "received_at", "file_id", "position", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count_if(F.isnull("width")).alias("null_count"),
        )
    )
    first_files = column_profiles.groupBy("source_name").agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("file_id")
    )
    pinned_types = (
        column_profiles.join(first_files, ["source_name", "file_id"])
        .groupBy("source_name", "column_name")
        .agg(F.min_by("inferred_type", "position").alias("pinned_type"))
    )
    return column_profiles.join(
        splittable(pinned_types), ["source_name", "column_name"], "left"
    ).select(
        "file_id",
        "position",
        "source_name",
        "column_name",
        "inferred_type",
        "null_count",
        "pinned_type",
    )


def try_cast_value(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value between two ``INFERRED_TYPES``, returning null if it doesn't fit the target."""
    if source_type == target_type:
        return value
    if source_type == "string":
        return {"bigint": to_long, "double": to_double}[target_type](value)
    if (source_type, target_type) == ("double", "bigint"):
        return F.when(value % 1 == 0, value.try_cast(target_type))
    return value.cast(target_type)


def _explode_cells(files: DelimitedFiles) -> DataFrame:
    """Explode the files into one row per record and column.

    ``width`` is the ``INFERRED_TYPES`` index of the value's narrowest type, or null for a null value.
    """
    value = F.col("value")
    type_index = (
        F.when(to_long(value).isNotNull(), 0)
        .when(to_double(value).isNotNull(), 1)
        .when(value.isNotNull(), 2)
    )
    return (
        files.records()
        .select(
            "*", F.posexplode(F.arrays_zip("header", "values")).alias("index", "cell")
        )
        .withColumns(
            {"column_name": F.col("cell.header"), "value": F.col("cell.values")}
        )
        .withColumns({"position": F.col("index") + 1, "width": type_index})
    )
