"""Order-dependent operators that scale to groups of any size.

A standard window sorts an entire group in one task. These operators split each group into bounded
chunks, apply the window within each chunk, and propagate one summary row per chunk to later chunks.
Group keys must be non-null unless documented otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side
from celeiro.runtime import checkpoint

CHUNK_ROWS = 1 << 13


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the same group.

    ``position_col`` must be an integer that is unique within a group, which bounds the chunk size.
    """
    chunked_df = df.withColumn("chunk", F.expr(f"{position_col} div {chunk_rows}"))
    chunk_keys = [*keys, "chunk"]
    last_values_df = chunked_df.groupBy(*chunk_keys).agg(
        *[
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col(position_col))).alias(c)
            for c in columns
        ]
    )
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = last_values_df.select(
        *chunk_keys,
        *[
            F.last(c, ignorenulls=True).over(prior_chunks_window).alias(f"{c}_carried")
            for c in columns
        ],
    )
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {
        c: F.coalesce(F.last(c, ignorenulls=True).over(running_window), f"{c}_carried")
        for c in columns
    }
    return (
        chunked_df.join(carryover_df, chunk_keys)
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``weight_col``.

    ``order_col`` must be unique within a group. Each chunk is a range partition. Range boundaries
    are sampled, so a checkpoint fixes them before two branches of the plan depend on them.
    """
    partitioned_df = df.repartitionByRange(*keys, order_col)
    chunked_df = checkpoint(partitioned_df.withColumn("chunk", F.spark_partition_id()))
    chunk_keys = [*keys, "chunk"]
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.sum(weight_col).alias("size"))
        .select(
            *chunk_keys,
            (F.sum("size").over(group_window.orderBy("chunk")) - F.col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("offset") + F.sum(weight_col).over(running_window)
    return chunked_df.join(offsets_df, chunk_keys).select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )


def with_rank(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add a 1-based ``rank`` per group by ``order_col``, which must be unique within a group."""
    counted_df = with_running_total(
        df.withColumn("one", F.lit(1)), keys, order_col, "one"
    )
    return counted_df.select(*df.columns, F.col("running_total").alias("rank"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows with their ``rank``. Tasks shuffle only a local top N."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def bottom_n_at_or_above(
    df: DataFrame, keys: Sequence[str], level_col: str, value_col: str, n: int
) -> DataFrame:
    """Return the ``n`` smallest values at or above each distinct level per group, as ``least``."""

    def n_smallest(values: Column) -> Column:
        return F.slice(F.sort_array(F.array_compact(values)), 1, n)

    candidates_df = top_n_per_group(
        df.select(*keys, level_col, value_col), [*keys, level_col], [value_col], n
    )
    partitioned_df = checkpoint(candidates_df).repartitionByRange(
        *keys, F.desc(level_col)
    )
    chunked_df = checkpoint(partitioned_df.withColumn("chunk", F.spark_partition_id()))
    chunk_keys = [*keys, "chunk"]
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        top_n_per_group(chunked_df, chunk_keys, [value_col], n)
        .groupBy(*chunk_keys)
        .agg(F.collect_list(value_col).alias("own"))
        .select(
            *chunk_keys,
            n_smallest(
                F.flatten(F.collect_list("own").over(prior_chunks_window))
            ).alias("carried"),
        )
    )
    # Cascade running minimums: each stage keeps the smaller value and passes the larger one to the
    # next, so stage k yields the k-th smallest value.
    level_window = Window.partitionBy(*chunk_keys).orderBy(F.desc(level_col))
    prior_rows_window = level_window.orderBy(F.desc(level_col), "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    result_df = chunked_df.join(carryover_df, chunk_keys)
    stage_inputs = [F.col(value_col)]
    for stage in range(1, n):
        stage_input, prior_min = stage_inputs[-1], F.min(stage_inputs[-1]).over(
            prior_rows_window
        )
        next_input = F.when(
            stage_input.isNotNull() & prior_min.isNotNull(),
            F.greatest(stage_input, prior_min),
        )
        result_df = result_df.withColumn(f"passed_{stage}", next_input)
        stage_inputs.append(F.col(f"passed_{stage}"))
    chunk_smallest = F.array(
        *[F.min(stage_input).over(level_window) for stage_input in stage_inputs]
    )
    result_df = result_df.withColumn(
        "least", n_smallest(F.concat("carried", chunk_smallest))
    )
    return result_df.where(F.col("rank") == 1).select(*keys, level_col, "least")


def lower_median(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's exact median, taking the lower middle value if the count is even.

    ``counts_df`` has one row per group and distinct value, with its frequency in ``weight_col``.
    """
    is_upper_half = F.col("running_total") * 2 >= F.col("group_total")
    upper_half_df = with_running_total(counts_df, keys, value_col, weight_col).where(
        is_upper_half
    )
    return upper_half_df.groupBy(*keys).agg(F.min(value_col).alias(value_col))


def build_scd2_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_col`` with ``version``, ``valid_from``, ``valid_to``.

    If a group has several values at the same time, the maximum is used. Comparisons are null-safe,
    including on the keys. Most groups are small and use a standard window. Groups with more than
    ``chunk_rows`` rows are detected first and use an equivalent but more expensive join that
    distributes them across tasks.
    """
    observations_df = df.groupBy(*keys, F.col(time_col).alias("valid_from")).agg(
        F.max(value_col).alias(value_col)
    )
    group_sizes_df = df.groupBy(F.xxhash64(*keys).alias("long_group")).count()
    large_groups_df = checkpoint(
        group_sizes_df.where(F.col("count") > chunk_rows).select("long_group")
    )
    if large_groups_df.isEmpty():
        history_df = _scd2_by_window(observations_df, keys, value_col)
    else:
        large_groups_df = lookup_side(large_groups_df)
        is_large = F.xxhash64(*keys) == F.col("long_group")
        history_df = _scd2_by_window(
            observations_df.join(large_groups_df, is_large, "left_anti"),
            keys,
            value_col,
        ).unionByName(
            _scd2_by_rank_join(
                observations_df.join(large_groups_df, is_large, "left_semi"),
                keys,
                value_col,
            )
        )
    return history_df.select(
        *keys, F.col("version").cast("int"), value_col, "valid_from", "valid_to"
    )


def _scd2_by_window(
    observations_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    history_window = Window.partitionBy(*keys).orderBy("valid_from")
    current_value = F.struct(value_col)
    return (
        observations_df.withColumn(
            "repeats",
            F.lag(current_value).over(history_window).eqNullSafe(current_value),
        )
        .where(~F.col("repeats"))
        .drop("repeats")
        .withColumn("version", F.row_number().over(history_window))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
    )


def _scd2_by_rank_join(
    observations_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Find adjacent rows with a self-join on rank, whose unique join keys avoid skew."""
    packed_df = observations_df.select(
        F.struct(*keys).alias("group"), F.struct(value_col).alias("held"), "valid_from"
    )
    rank, join_keys = F.col("rank"), ["group", "rank"]
    ranked_df = with_rank(packed_df, ["group"], "valid_from")
    changes_df = ranked_df.join(
        ranked_df.withColumn("rank", rank + 1), [*join_keys, "held"], "left_anti"
    )
    versions_df = with_rank(changes_df.drop("rank"), ["group"], "valid_from")
    valid_to_df = versions_df.select("group", rank - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    return versions_df.join(valid_to_df, join_keys, "left").select(
        "group.*", "held.*", rank.alias("version"), "valid_from", "valid_to"
    )
