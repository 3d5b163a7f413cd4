"""Fuzzy join on edit distance without an all-pairs comparison.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment intact, shifted
by at most ``k`` positions. An equi-join on segments therefore generates candidates with no false
negatives, and the distance is computed only for those. See Li et al., "Pass-Join" (2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_by_edit_distance(
    probe_df: DataFrame,
    probe_col: str,
    target_df: DataFrame,
    target_col: str,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs with equal ``keys`` and strings within ``max_distance`` edits.

    An edit inserts, deletes or substitutes one code point. Adds the edit count as ``distance``.
    """
    n_segments = max_distance + 1
    target_segments_df = (
        target_df.withColumn("_segment", F.explode(F.lit(list(range(n_segments)))))
        .withColumn("_length", F.length(target_col))
        .withColumn("_text", _segment_text(F.col(target_col), n_segments, F.lit(0)))
    )
    alignments = F.array(
        *[
            F.lit([segment, length_diff, shift])
            for segment in range(n_segments)
            for length_diff in range(-max_distance, max_distance + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_distance - segment
        ]
    )
    alignment = F.col("_guess")
    probe_segments_df = (
        probe_df.withColumn("_guess", F.explode(alignments))
        .withColumns(
            {"_segment": alignment[0], "_length": F.length(probe_col) - alignment[1]}
        )
        .withColumn("_text", _segment_text(F.col(probe_col), n_segments, alignment[2]))
    )
    blocking_keys = ["_segment", "_length", "_text"]
    return (
        probe_segments_df.join(target_segments_df, [*keys, *blocking_keys])
        .drop("_guess", *blocking_keys)
        .withColumn("distance", F.levenshtein(probe_col, target_col, max_distance))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _segment_text(text: Column, n_segments: int, shift: Column) -> Column:
    """Extract segment ``_segment``, offset by ``shift``, using the bounds for ``_length`` chars."""
    start = F.expr(f"int(_segment * _length div {n_segments})")
    end = F.expr(f"int((_segment + 1) * _length div {n_segments})")
    return text.substr(start + shift + 1, end - start)
