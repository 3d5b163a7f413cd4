"""Relational helpers that keep query plans efficient on large or skewed data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.names import quoted
from celeiro.runtime import checkpoint

BROADCAST_SETTING = "spark.celeiro.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in uncompressed bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_side(side: DataFrame, *, sort: bool = True) -> DataFrame:
    """Prepare a lookup table for a join with a large, possibly skewed DataFrame.

    The table is checkpointed and its size measured. Up to the broadcast threshold it is broadcast,
    which avoids a shuffle. Above it, adaptive query execution splits the skewed keys of the shuffle
    join. With ``sort=False`` that is a shuffled hash join: each task holds its partition of the
    table in memory and streams the other side, so wide rows are neither sorted nor spilled.
    """
    side = checkpoint(side)
    size_bytes = (
        side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= get_broadcast_threshold(side.sparkSession):
        return F.broadcast(side)
    return side if sort else side.hint("shuffle_hash")


def shuffled(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    Spark estimates a table from its compressed size, and a Python step's output from its input.
    Either can greatly underestimate the hash table that the driver would have to build.
    """
    return side.hint("merge")


def splittable(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate so that adaptive query execution can split skewed keys when joining it.

    Skew join optimization requires both sides to come directly from a shuffle, but Spark skips that
    shuffle for an aggregate already partitioned by the key. Regenerating the columns hides the
    partitioning. Unlike ``lookup_side``, this runs no job and uses Spark's own broadcast threshold.
    """
    return with_columns_no_pushdown(
        aggregate, {name: F.col(name) for name in aggregate.columns}
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` and block predicate pushdown, for expensive columns filtered on later.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parse
    would run once per reference. A single-row generator acts as a pushdown barrier.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    computed_cols_sql = ", ".join(map(quoted, columns))
    return df.withColumns(columns).selectExpr(
        *passthrough_cols, f"inline(array(struct({computed_cols_sql})))"
    )


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this emits one predicate per column. Each is pushed down to the scan on its
    own, and Catalyst doesn't infer a constraint for every subset of the columns aliased later.
    """
    return df.where(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. ``keys`` must be non-null.

    Unlike a window, this never moves a whole group into one task: groups are pre-aggregated, and
    adaptive query execution broadcasts the result if it is small or splits skewed keys otherwise.
    """
    return df.join(splittable(df.groupBy(*keys).agg(*agg_exprs)), list(keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(conditions[n], n) for n in sorted(conditions)])
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
