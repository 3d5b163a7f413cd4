"""Connected components for graphs of any diameter.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the longest path, and the edge count
never grows. Each step is an aggregation and a join, so the neighbours of a high-degree node are
never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.relational import splittable
from celeiro.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input is a two-column undirected edge list. Roots and nodes with only self-loops are omitted
    from the result.
    """
    endpoints_df = pairs_df.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges_df = endpoints_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges_df = checkpoint(edges_df.distinct())
    while not _is_forest_of_stars(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).toDF("low", "least")
    return edges_df.join(min_neighbours_df, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = _min_neighbours(edges_df)
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges_df.join(min_neighbours_df, "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return splittable(edges_df.groupBy("high").agg(F.min("low").alias("least")))


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    is_unconverged = F.bool_or("has_lesser") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unfinished"))
        .where("unfinished")
        .isEmpty()
    )
