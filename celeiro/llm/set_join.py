"""An exact Jaccard similarity join that connects components without enumerating all pairs.

With shingles ordered rarest first, the overlap of two sets is bounded by the number of shingles
either has remaining from their first common shingle on. So only sets that share one of their rarest
shingles can match (prefix filtering; Xiao et al., 2008). If few sets contain that shingle, they are
paired directly.

If many sets contain it, as with variants of one template, those that the bound doesn't prune form a
candidate group (the ``crowd`` column). Each group is split into blocks of bounded size. A task
compares two blocks with one matrix product and returns just enough pairs to connect them. The
group's largest component is never compared with itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.llm.arrays import find_runs
from celeiro.llm.corpus import checkpoint_and_release_shuffles
from celeiro.operators.relational import splittable, with_group_aggregates

_SMALL_GROUP_THRESHOLD = 32
# Target number of shingles per block, and approximate maximum number of sets per block.
_BLOCK_SHINGLES, _BLOCK_SETS = 1 << 18, 256
_COLUMN_BATCH_SIZE = 1 << 13


def find_connecting_pairs(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate id pairs whose matches connect the same components as all matches would.

    ``sets`` has a ``doc_id``, its current ``component``, and its ``set`` of 64-bit shingles.
    """
    sets = checkpoint_and_release_shuffles(
        sets.withColumn("size", F.size("set").cast("long"))
    )
    prefixes = _build_prefix_index(sets, threshold_pct)
    rare_prefixes = prefixes.where(F.col("n_sets") <= _SMALL_GROUP_THRESHOLD)
    pairs = _join_prefixes(rare_prefixes, rare_prefixes, threshold_pct, "inner")
    pairs = pairs.select(
        F.least("doc_id", "other.doc_id"), F.greatest("doc_id", "other.doc_id")
    )
    groups = _build_candidate_groups(
        prefixes.where(F.col("n_sets") > _SMALL_GROUP_THRESHOLD), threshold_pct
    )
    if groups.isEmpty():
        return pairs
    members = groups.join(splittable(_plan_block_layouts(groups)), "crowd")
    tiles = _replicate_to_tiles(members.join(sets.select("doc_id", "set"), "doc_id"))
    spanning_pairs = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_spanning_pairs(tile, threshold_pct), "a bigint, b bigint"
    )
    return pairs.union(checkpoint_and_release_shuffles(spanning_pairs))


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, threshold_pct: int
):
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return (100 + threshold_pct) * overlap >= threshold_pct * total_size


def _build_prefix_index(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the shared shingles in each set's prefix, with the remaining count in ``left``."""
    shingles = sets.select(
        "doc_id", "component", "size", F.explode("set").alias("shingle")
    )
    shingles = with_group_aggregates(
        shingles, ["shingle"], F.count("*").alias("n_sets")
    )
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("n_sets"), "shingle"
    )
    n_remaining = F.row_number().over(by_frequency_desc).cast("long")
    shingles = shingles.where("n_sets > 1").withColumn("left", n_remaining)
    return checkpoint_and_release_shuffles(
        shingles.where(100 * F.col("left") >= threshold_pct * F.col("size"))
    )


def _can_be_smaller_set(threshold_pct: int) -> Column:
    """Check whether a set has enough shingles remaining to be the smaller side of a match."""
    return meets_jaccard_threshold(F.col("left"), 2 * F.col("size"), threshold_pct)


def _join_prefixes(
    larger: DataFrame, smaller: DataFrame, threshold_pct: int, how: str
) -> DataFrame:
    """Join prefixes to each ``other`` prefix in a different component within the overlap bound."""
    others = smaller.where(_can_be_smaller_set(threshold_pct)).select(
        F.struct("*").alias("other")
    )
    join_condition = F.expr(
        "shingle = other.shingle AND component <> other.component AND size >= other.size"
    )
    may_match = meets_jaccard_threshold(
        F.least("left", "other.left"), F.expr("size + other.size"), threshold_pct
    )
    return larger.join(others, join_condition & may_match, how)


def _build_candidate_groups(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each candidate group's members. Shingles with the same minimum id share a group."""
    distinct_prefixes = splittable(
        prefixes.select("shingle", "component", "size", "left").distinct()
    )
    larger = _join_prefixes(
        prefixes, distinct_prefixes, threshold_pct, "left_semi"
    ).withColumn("may_link", F.lit(True))
    smaller = prefixes.where(_can_be_smaller_set(threshold_pct)).withColumn(
        "may_link", F.lit(False)
    )
    aggregates = F.min("doc_id").alias("crowd"), F.max("may_link").alias("is_open")
    members = with_group_aggregates(
        checkpoint_and_release_shuffles(larger.unionByName(smaller)),
        ["shingle"],
        *aggregates,
    )
    members = members.where("is_open").select("crowd", "doc_id", "component", "size")
    return checkpoint_and_release_shuffles(members.distinct())


def _plan_block_layouts(groups: DataFrame) -> DataFrame:
    """Return each group's largest (``core``) component and its non-core and total block counts."""
    block_fraction = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_SETS))
    components = groups.groupBy("crowd", "component").agg(
        F.sum(block_fraction).alias("blocks")
    )
    n_outer = F.greatest(F.ceil(F.sum("blocks") - F.max("blocks")), F.lit(1))
    return components.groupBy("crowd").agg(
        F.max(F.struct("blocks", "component"))["component"].alias("core"),
        n_outer.alias("n_outer"),
        (n_outer + F.ceil(F.max("blocks"))).alias("n_blocks"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` (pair of blocks) that includes its block."""
    in_core = F.col("component") == F.col("core")
    id_hash = F.xxhash64("doc_id")
    n_outer = F.col("n_outer")
    n_blocks = F.col("n_blocks")
    core_block = F.when(in_core, n_outer + F.pmod(id_hash, n_blocks - n_outer))
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_blocks) - 1
    )
    return (
        members.withColumn("block", core_block.otherwise(F.pmod(id_hash, n_outer)))
        .withColumn("partner", F.explode(partner_blocks))
        .withColumn(
            "tile", F.struct("crowd", F.sort_array(F.array("block", "partner")))
        )
        .select("tile", "doc_id", "component", "set")
    )


def _find_spanning_pairs(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return a spanning forest of the matches between the tile's components, as id pairs."""
    sets = tile["set"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(sets.flatten().to_numpy(), sizes)
    adjacency = meets_jaccard_threshold(overlaps, sizes[:, None] + sizes, threshold_pct)
    components = tile["component"].to_numpy().copy()
    pairs = []
    for member, is_match in enumerate(adjacency):
        neighbors = np.flatnonzero(is_match & (components != components[member]))
        merged_components, first_indices = np.unique(
            components[neighbors], return_index=True
        )
        pairs += [(member, neighbor) for neighbor in neighbors[first_indices]]
        components[np.isin(components, merged_components)] = components[member]
    a, b = tile["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    _, frequencies = find_runs(shingles[order])
    is_shared = frequencies > 1
    rows = np.arange(len(sizes)).repeat(sizes)[order][is_shared.repeat(frequencies)]
    columns = np.arange(is_shared.sum()).repeat(frequencies[is_shared])
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, count in zip(*find_runs(columns // _COLUMN_BATCH_SIZE)):
        batch_columns = columns[start : start + count] - columns[start]
        incidence = np.zeros((len(sizes), batch_columns[-1] + 1), np.float32)
        incidence[rows[start : start + count], batch_columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
