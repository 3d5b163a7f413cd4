"""Iterative proportional fitting (raking): scale a table's cells to match target margins."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import safe_divide
from celeiro.operators.relational import lookup_side
from celeiro.runtime import checkpoint

# Partitions are sized explicitly because adaptive query execution doesn't resize a cached table.
CELLS_PER_TASK = 100_000


class Margin(NamedTuple):
    """A marginal constraint: cells grouped by ``keys`` should sum to their ``target`` column."""

    keys: Sequence[str]
    target: str


def rake(
    cells_df: DataFrame, value_col: str, fine: Margin, coarse: Margin, n_iterations: int
) -> DataFrame:
    """Add the ``weight`` that scales each positive value in ``value_col`` to fit the margins.

    Each iteration fits the ``fine`` margin and then the ``coarse`` one, so the coarse margin holds
    exactly at the end. Fine groups are small, as each has at most one cell per coarse group.

    A cell's weight is always the product of one factor per margin. The cells are therefore
    partitioned by fine group once, and each iteration shuffles only the coarse partial sums.
    """
    if n_iterations < 1:
        raise ValueError("raking takes at least one sweep")
    value = F.col(value_col).cast("double")
    fine_factor = F.col("fine")
    coarse_factor = F.col("coarse")
    fine_total = F.sum(value * coarse_factor).over(Window.partitionBy(*fine.keys))
    new_coarse_factor = safe_divide(
        F.max(coarse.target), F.sum(value * fine_factor)
    ).alias("coarse")

    cells_df = checkpoint(cells_df)
    n_partitions = 1 + cells_df.count() // CELLS_PER_TASK
    partitioned_df = (
        cells_df.repartition(n_partitions, *fine.keys)
        .sortWithinPartitions(*fine.keys)
        .persist()
    )
    try:
        weighted_df = partitioned_df.withColumn("coarse", F.lit(1.0))
        for _ in range(n_iterations):
            scaled_df = weighted_df.withColumn(
                "fine", safe_divide(fine.target, fine_total)
            ).drop("coarse")
            factors_df = lookup_side(
                scaled_df.groupBy(*coarse.keys).agg(new_coarse_factor)
            )
            weighted_df = partitioned_df.join(factors_df, list(coarse.keys))
        weight = (fine_factor * coarse_factor).alias("weight")
        return checkpoint(
            scaled_df.join(factors_df, list(coarse.keys)).select(
                *cells_df.columns, weight
            )
        )
    finally:
        partitioned_df.unpersist()
