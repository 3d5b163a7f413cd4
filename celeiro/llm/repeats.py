"""Exact substring deduplication with sharded suffix arrays (Lee et al., 2022).

A single suffix array would be eight times the size of the corpus. Instead, ``anchors`` partitions
candidate passages into small shards, such that all occurrences of a window land in the same shard.
Byte-identical passages are deduplicated within each shard. Equal windows are adjacent in the
shard's suffix array, and all but the earliest occurrence are duplicates.

Boilerplate and large groups of near-duplicates cause skew. Oversized shards are resharded with
longer anchors, and finally by individual window, where a shard holds only one distinct passage. No
data is dropped, and the load per task is independent of how often a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.anchors import (
    POSITION_COLUMNS,
    ShardingStrategy,
    shard_candidate_passages,
)
from celeiro.llm.arrays import flatten_bytes, concat_ranges, find_runs, split_batches
from celeiro.llm.corpus import (
    deduplicate_by_id,
    checkpoint_and_release_shuffles,
    text_or_empty,
)
from celeiro.llm.suffix_array import build_suffix_arrays
from celeiro.operators.relational import shuffled, union_all, with_group_aggregates

# Bytes of shard text a task suffix-sorts at once. Each input byte needs about 120 bytes of memory.
_SORT_BATCH_BYTES = 1 << 20
_COMPARISON_BATCH_SIZE = 1 << 14
_MAX_WINDOWS = 1 << 16
_NEIGHBOURHOOD_BYTES = 1024


def remove_duplicate_substrings(
    docs: DataFrame, *, min_length: int = 100, shard_bytes: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap, never span documents, and are all matched against the original input.
    Shards larger than ``shard_bytes`` are resharded; this setting does not affect the result.

    The result has ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and exclusive
    ``end`` offsets in the UTF-8 text, and the ``kept`` bytes. A span may split a multibyte character.

    A null text is treated as empty, and long texts are never truncated. Rows are deduplicated by
    id, keeping the greatest text. A row with a null id cannot be ordered, so it is returned intact
    and causes no removals from other rows. Empty input returns an empty DataFrame.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = texts.select("doc_id", text_or_empty().cast("binary").alias("text"))
    spans = _find_duplicate_spans(
        texts.where(F.col("doc_id").isNotNull()), min_length, shard_bytes
    )
    spans = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return texts.join(
        shuffled(checkpoint_and_release_shuffles(spans)), "doc_id", "left"
    ).mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def _find_duplicate_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of spans that cover all duplicate windows."""
    strategies = [
        ShardingStrategy(length, -(-length // 3), _MAX_WINDOWS, _NEIGHBOURHOOD_BYTES),
        ShardingStrategy(length, length - length // 6, _MAX_WINDOWS),
        ShardingStrategy(length, length, max_windows=1),
    ]
    passages = texts.select("doc_id", F.lit(0).alias("offset"), "text")
    duplicate_dfs, sortable_dfs = [], []
    for strategy in strategies:
        candidates = shard_candidate_passages(passages, strategy)
        deduplicated = candidates.groupBy("shard", "text").agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("first")
        )
        deduplicated = shuffled(
            checkpoint_and_release_shuffles(
                deduplicated.select("first.*", "shard", "text")
            )
        )
        duplicate_dfs.append(
            candidates.withColumn("size", F.length("text")).join(
                deduplicated, POSITION_COLUMNS, "left_anti"
            )
        )

        with_shard_size = with_group_aggregates(
            deduplicated, ["shard"], F.sum(F.length("text")).alias("shard_bytes")
        )
        is_sortable = F.lit(strategy is strategies[-1]) | (
            F.col("shard_bytes") <= shard_bytes
        )
        sortable_dfs.append(with_shard_size.where(is_sortable))
        passages = checkpoint_and_release_shuffles(
            with_shard_size.where(~is_sortable)
            .select(*POSITION_COLUMNS, "text")
            .hint("rebalance")
        )
        if passages.isEmpty():
            break

    # Skip single-window shards, which have nothing to compare.
    shards = (
        union_all(sortable_dfs)
        .where(F.col("shard_bytes") > length)
        .repartition("shard")
    )
    # Shards of similar size need a similar number of suffix sort passes, so batch them together.
    shards = shards.sortWithinPartitions("shard_bytes", "shard", *POSITION_COLUMNS)
    window_spans = shards.mapInArrow(
        partial(_find_duplicate_windows, length),
        "doc_id bigint, start bigint, end bigint",
    )
    return window_spans.union(
        union_all(duplicate_dfs).select(
            *POSITION_COLUMNS, F.col("offset") + F.col("size")
        )
    )


def _find_duplicate_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows. Each shard's passages must be sorted by position."""
    for batch in _rebatch_by_shard(batches):
        data, offsets = flatten_bytes(batch["text"])
        shard_offsets = np.append(
            offsets[find_runs(batch["shard"].to_numpy())[0]], len(data)
        )
        suffixes = build_suffix_arrays(data, np.diff(shard_offsets))

        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
            True
        )
        suffixes = suffixes[is_window_start[suffixes]]
        group_starts = np.flatnonzero(_differs_from_previous(data, suffixes, length))
        is_duplicate = is_window_start.copy()
        is_duplicate[np.minimum.reduceat(suffixes, group_starts)] = False

        starts, counts = find_runs(is_duplicate)
        starts, counts = starts[is_duplicate[starts]], counts[is_duplicate[starts]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - offsets[rows] + batch["offset"].to_numpy()[rows]
        ends = starts + counts + length - 1
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), "start": starts, "end": ends}
        )


def _rebatch_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup passages into batches of about ``_SORT_BATCH_BYTES`` without splitting a shard."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches(batches):
        pending.append(batch)
        if sum(part["text"].nbytes for part in pending) >= _SORT_BATCH_BYTES:
            combined = pa.concat_batches(pending)
            last_shard_start = find_runs(combined["shard"].to_numpy())[0][-1]
            pending = [combined.slice(last_shard_start)]
            if last_shard_start:
                yield combined.slice(0, last_shard_start)
    if pending:
        yield pa.concat_batches(pending)


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    differs = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _COMPARISON_BATCH_SIZE):
        chunk = windows[starts[offset - 1 : offset + _COMPARISON_BATCH_SIZE]]
        differs[offset : offset + _COMPARISON_BATCH_SIZE] = chunk[1:] != chunk[:-1]
    return differs


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches):
        texts, removed = batch["text"].to_pylist(), _merge_spans(batch["spans"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": [len(text) for text in texts],
            "removed": pa.array(removed, span_list_type),
            "kept": list(map(_remove_byte_ranges, texts, removed)),
        }
        yield pa.record_batch(columns)


def _merge_spans(spans: pa.ListArray) -> list[list[tuple[int, int]]]:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    rows = np.arange(len(spans)).repeat(spans.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(rows << 32 | field.to_numpy()) for field in spans.flatten().flatten()
    )
    # A merged span ends wherever all spans started so far end before the next one starts.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    merged = [[] for _ in range(len(spans))]
    for start, end in zip(
        starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()
    ):
        merged[start >> 32].append((start % (1 << 32), end % (1 << 32)))
    return merged


def _remove_byte_ranges(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
