"""Extract candidate duplicate passages and shard them so that identical windows are co-located.

A window is any ``length`` consecutive bytes of a text. Its anchor is the minimum hash of its
substrings of ``anchor_length`` bytes (a minimizer; Roberts et al., 2004). Identical windows have
the same anchor, and adjacent windows usually share one, so one small row represents dozens of them.
A window with a unique anchor cannot be a duplicate. Hashes are used only for routing: a collision
sends a passage to a shard unnecessarily, but never marks it as a duplicate.

A passage is the binary ``text`` starting at ``offset`` in document ``doc_id``. It represents the
windows it contains, and no window belongs to more than one passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.arrays import (
    BLOCK_BYTES,
    flatten_bytes,
    concat_ranges,
    split_batches,
    window_hashes,
)
from celeiro.llm.corpus import checkpoint_and_release_shuffles
from celeiro.operators.relational import shuffled, splittable

POSITION_COLUMNS = ["doc_id", "offset"]


@dataclass(frozen=True)
class ShardingStrategy:
    """Settings for assigning windows to shards, in passages of at most ``max_windows`` windows.

    If ``neighbourhood`` is set, anchors in the same range of that many bytes in one of the texts
    that share them go to one shard, which keeps long duplicates in few passages. Otherwise, each
    anchor gets its own shard.
    """

    length: int
    anchor_length: int
    max_windows: int
    neighbourhood: int | None = None

    @property
    def reach(self) -> int:
        """Number of windows that contain a given occurrence of an anchor."""
        return self.length - self.anchor_length + 1


def shard_candidate_passages(
    passages: DataFrame, sharding: ShardingStrategy
) -> DataFrame:
    """Return the parts of ``passages`` that may contain duplicate windows, each with its ``shard``."""
    segments = passages.mapInArrow(
        partial(_split_by_anchor, sharding),
        "doc_id bigint, offset int, start int, size int, anchor bigint, recurs boolean",
    )
    shard = F.col("anchor")
    if sharding.neighbourhood:
        shard = F.min(
            F.xxhash64(*POSITION_COLUMNS, F.expr(f"start div {sharding.neighbourhood}"))
        )
    occurrences = F.sum(F.when(F.col("recurs"), 2).otherwise(1))
    anchor_shards = segments.groupBy("anchor").agg(
        shard.alias("shard"), occurrences.alias("n")
    )
    candidate_segments = (
        shuffled(segments)
        .join(splittable(anchor_shards.where("n > 1").drop("n")), "anchor")
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "size", "shard"))).alias(
                "cuts"
            )
        )
    )
    candidates = passages.join(
        shuffled(checkpoint_and_release_shuffles(candidate_segments)), POSITION_COLUMNS
    ).mapInArrow(
        partial(_merge_shard_segments, sharding),
        "doc_id bigint, offset int, shard bigint, text binary",
    )
    return checkpoint_and_release_shuffles(candidates)


def _split_by_anchor(
    sharding: ShardingStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segments of ``size`` windows sharing an anchor, flagging if it ``recurs`` within them."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        n_windows = np.maximum(np.diff(offsets) - sharding.length + 1, 0)
        n_chunks = -(-n_windows // sharding.max_windows)
        chunk_starts = offsets[:-1].repeat(
            n_chunks
        ) + sharding.max_windows * concat_ranges(0, n_chunks)
        for block_start in range(0, len(data) - sharding.length + 1, BLOCK_BYTES):
            block = data[block_start : block_start + BLOCK_BYTES + sharding.length - 1]
            hashes = window_hashes(block, sharding.anchor_length)
            anchors = _sliding_minima(hashes, sharding.reach)
            block_end = block_start + len(anchors)
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            is_start[
                chunk_starts[
                    slice(*np.searchsorted(chunk_starts, [block_start, block_end]))
                ]
                - block_start
            ] = True
            starts = block_start + np.flatnonzero(is_start)
            # If the minimum is unchanged after the anchor leaves the window, the anchor occurs again.
            repeat_positions = np.flatnonzero(
                (hashes[: block_end - block_start - 1] == anchors[:-1]) & ~is_start[1:]
            )
            recurs = np.zeros(len(starts), bool)
            recurs[
                np.searchsorted(starts, block_start + repeat_positions, "right") - 1
            ] = True

            row_indices = np.searchsorted(offsets, starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], block_end),
                offsets[row_indices] + n_windows[row_indices],
            )
            columns = {
                **{name: batch[name].take(row_indices) for name in POSITION_COLUMNS},
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "anchor": anchors[starts - block_start].view(np.int64),
                "recurs": recurs,
            }
            yield pa.record_batch(columns).filter(stops > starts)


def _merge_shard_segments(
    sharding: ShardingStrategy, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent segments assigned to the same shard into one passage."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row_indices = np.arange(len(batch)).repeat(batch["cuts"].value_lengths())
        starts, sizes, shards = (
            field.to_numpy() for field in batch["cuts"].flatten().flatten()
        )
        stops = starts + sizes
        is_continuation = (row_indices[1:] == row_indices[:-1]) & (
            shards[1:] == shards[:-1]
        )
        is_continuation &= (starts[1:] == stops[:-1]) & (
            starts[1:] % sharding.max_windows != 0
        )
        is_first = np.append(True, ~is_continuation)
        is_last = np.append(~is_continuation, True)
        row_indices = row_indices[is_first]
        starts = starts[is_first]
        ends = stops[is_last] + sharding.length - 1
        content = data.tobytes()
        bounds = zip(
            (offsets[row_indices] + starts).tolist(),
            (offsets[row_indices] + ends).tolist(),
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "offset": batch["offset"].to_numpy()[row_indices] + starts,
            "shard": shards[is_first],
            "text": pa.array(
                [content[start:end] for start, end in bounds], pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
