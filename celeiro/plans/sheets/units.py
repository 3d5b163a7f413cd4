"""Derive each animal product's unit of measure from the translated unit sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Excluded because it reports a product's monetary value and does not identify its unit.
MONETARY_VARIABLE = "Production value (Thousand Reais)"


def derive_units(sheets: DataFrame) -> DataFrame:
    """Return one ``unit`` per ``product``, choosing the unit with the latest first occurrence.

    Repeats of an earlier unit are ignored, so the sequence A, B, A yields B. A unit may be null.
    """
    lines = sheets.where(
        (F.col("sheet_kind") == "units")
        & F.col("c4").isNotNull()
        & ~F.col("c5").eqNullSafe(MONETARY_VARIABLE)
    )
    return (
        lines.groupBy(F.col("c4").alias("product"), F.col("c5").alias("unit"))
        .agg(F.min(F.struct("sheet_id", "line_no")).alias("first_mention"))
        .groupBy("product")
        .agg(F.max_by("unit", "first_mention").alias("unit"))
    )
