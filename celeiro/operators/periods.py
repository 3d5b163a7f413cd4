"""Row filtering with the statistics service's period expressions.

An expression is ``all``, ``first N``, ``last N``, or a comma-separated list of years and ranges
such as ``2000,2007:2020``. Ranges are inclusive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.names import quoted
from celeiro.functions.numbers import to_int
from celeiro.operators.relational import any_of, lookup_side

_RELATIVE_PATTERN = re.compile(r"(first|last) ([1-9][0-9]{0,8})")
_RANGE_PATTERN = re.compile(r" *([0-9]{1,9})(?::([0-9]{1,9}))? *")


def validate_period(period: str) -> None:
    """Raise ``ValueError`` for a malformed expression or a reversed range."""
    if period != "all" and not _RELATIVE_PATTERN.fullmatch(period):
        parse_year_ranges(period)


def parse_year_ranges(period: str) -> list[tuple[int, int]]:
    """Parse a comma-separated list of years and ranges into inclusive ``(start, end)`` pairs."""
    ranges = []
    for item in period.split(","):
        match = _RANGE_PATTERN.fullmatch(item)
        if not match:
            raise ValueError(f"malformed period {period!r}")
        start = int(match[1])
        end = int(match[2] or match[1])
        if start > end:
            raise ValueError(f"reversed range {item!r} in period {period!r}")
        ranges.append((start, end))
    return ranges


def select_periods(
    df: DataFrame,
    periods: Sequence[str],
    year: str,
    series: Sequence[str] = (),
    output_col: str = "period",
) -> DataFrame:
    """Return each row once per period expression it matches, with the expression in ``output_col``.

    ``year`` is a string column; rows where it is not an integer match only ``all``.
    ``first N`` and ``last N`` count the distinct years within each ``series`` group.
    All expressions are evaluated in a single pass over the data.
    """
    matched_periods = F.array(
        *[
            F.when(_period_predicate(period), period)
            for period in dict.fromkeys(periods)
        ]
    )
    with_year_df = df.withColumn("_year", to_int(year))
    if any(_RELATIVE_PATTERN.fullmatch(period) for period in periods):
        series_window = Window.partitionBy(*series)
        years_df = with_year_df.select(*series, "_year").distinct().dropna()
        ranked_years_df = years_df.select(
            "*",
            F.row_number().over(series_window.orderBy("_year")).alias("_first"),
            F.row_number().over(series_window.orderBy(F.desc("_year"))).alias("_last"),
        )
        with_year_df = with_year_df.join(
            lookup_side(ranked_years_df), [*series, "_year"], "left"
        )
    exploded_df = with_year_df.select(
        F.explode(matched_periods).alias(output_col), *map(quoted, df.columns)
    )
    return exploded_df.where(F.col(output_col).isNotNull())


def _period_predicate(period: str) -> Column:
    if period == "all":
        return F.lit(True)
    if match := _RELATIVE_PATTERN.fullmatch(period):
        return F.col(f"_{match[1]}") <= int(match[2])
    return any_of(
        F.col("_year").between(start, end) for start, end in parse_year_ranges(period)
    )
