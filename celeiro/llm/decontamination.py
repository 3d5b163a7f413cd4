"""Benchmark decontamination: find and drop documents that quote evaluation items.

The benchmark items are sent to the executors as a q-gram index, so documents are never shuffled. A
benchmark too large for one index is split into blocks, each requiring its own scan of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from celeiro.llm.arrays import split_batches
from celeiro.llm.corpus import (
    checkpoint_and_release_shuffles,
    text_hash,
    text_or_empty,
    exclude_documents,
)
from celeiro.llm.qgrams import ProbeIndex, MatchTolerance
from celeiro.operators.relational import splittable, union_all

_LEAKS_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, start bigint, end bigint, edits bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document passage that matches part of a ``benchmark`` item.

    Matching ignores case, punctuation and whitespace; ``tolerance`` sets the required match length
    and similarity. Each row has ``doc_id``, ``text_hash``, ``item_id``, the passage's ``start`` and
    exclusive ``end`` in code points, and ``edits``, the minimum edit distance of any probe in the
    passage. Each index covers about ``block_chars`` characters of benchmark text and uses roughly
    100 bytes per character.

    Null and empty texts and items never match, and long ones are not truncated. IDs are passed
    through unchanged and may be null. Duplicate documents and items each produce their own rows.
    If either input is empty, the result is empty.
    """
    texts = docs.select("doc_id", text_hash(), text_or_empty().alias("text"))
    block_leaks = []
    for items in _iter_benchmark_blocks(benchmark, block_chars, tolerance.probe_chars):
        item_ids = pa.array([item.item_id for item in items], pa.int64())
        index = ProbeIndex([item.text for item in items], tolerance)
        block_leaks.append(
            checkpoint_and_release_shuffles(
                texts.mapInArrow(
                    partial(_search_batches, index, item_ids), _LEAKS_SCHEMA
                )
            )
        )
    return union_all(block_leaks)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the matched ``item_ids``.

    ``n_passages``, ``longest_passage`` and ``fewest_edits`` summarize the document's ``leaks``;
    the last two are null for a clean document.
    """
    summary = leaks.groupBy(F.struct("doc_id", "text_hash").alias("name")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.size(F.collect_set(F.struct("start", "end"))).alias("n_passages"),
        F.max(F.col("end") - F.col("start")).alias("longest_passage"),
        F.min("edits").alias("fewest_edits"),
    )
    doc_keys = docs.select(F.struct("doc_id", text_hash()).alias("name"))
    return doc_keys.join(splittable(summary), "name", "left").select(
        "name.doc_id",
        F.col("n_passages").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_passages", F.lit(0)).cast("long").alias("n_passages"),
        "longest_passage",
        "fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: MatchTolerance | int
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` match, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int, padding_chars: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks. Always yields at least one block, which may be empty."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    total_chars = items.agg(F.sum(F.length("text") + padding_chars)).first()[0] or 0
    block, block_size = [], 0
    # toLocalIterator holds only one partition at a time in driver memory.
    for item in items.repartition(total_chars // block_chars + 1).toLocalIterator():
        if block and block_size + len(item.text) > block_chars:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += len(item.text) + padding_chars
    yield block


def _search_batches(
    index: ProbeIndex, item_ids: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_idx, item_idx, start, end, edits = index.search(
            batch["text"].to_pylist()
        ).T
        key_columns = {
            name: batch[name].take(text_idx) for name in ("doc_id", "text_hash")
        }
        match_columns = {
            "item_id": item_ids.take(item_idx),
            "start": start,
            "end": end,
            "edits": edits,
        }
        yield pa.record_batch(key_columns | match_columns)
