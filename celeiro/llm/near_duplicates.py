"""Near-duplicate detection with HyperMinHash LSH, sketch prefiltering and exact verification.

1. Texts are sketched map-side. Among texts with identical words, only the lowest ID proceeds.
2. Documents with a matching band share an LSH bucket. Each is compared only with the bucket's most
   central document, so a bucket of any size produces one candidate pair per member.
3. A bucket is resolved if all its non-center members are then in one component. Members of the
   remaining buckets go through the exact ``set_join``, which never pairs documents that share only
   boilerplate.

Buckets are never capped or collected into one task, and every edge is verified on the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.llm import hyperminhash
from celeiro.llm.arrays import map_text_batches
from celeiro.llm.corpus import deduplicate_by_id, checkpoint_and_release_shuffles
from celeiro.llm.set_join import find_connecting_pairs, meets_jaccard_threshold
from celeiro.operators.components import connected_components
from celeiro.operators.relational import (
    lookup_side,
    with_columns_no_pushdown,
    with_group_aggregates,
)

# Skip verifying pairs whose estimate is more than this many standard errors below the threshold.
_PREFILTER_MARGIN = 6


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``min_percent`` percent. Each connected component is identified by its
    lowest ID, and that document is kept. LSH misses a pair exactly at the threshold with
    probability ``miss_rate``, and more similar pairs less often.

    Null texts and texts without words have no shingles or links, and long texts are not truncated.
    Rows with the same ID are deduplicated, keeping the maximum text. Rows with a null ID have no
    links or component and are kept. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    sketch_fn = partial(hyperminhash.sketch, shingle_words=shingle_words)
    sketches = checkpoint_and_release_shuffles(
        map_text_batches(
            texts, sketch_fn, "n_shingles bigint, digest binary, sketch binary"
        )
    )

    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    exact_groups = sketches.where(is_linkable).select("doc_id", "n_shingles", "digest")
    exact_groups = with_group_aggregates(
        exact_groups, ["digest"], F.min("doc_id").alias("node")
    ).drop("digest")
    exact_groups = checkpoint_and_release_shuffles(exact_groups)
    representatives = sketches.join(
        exact_groups.where("doc_id = node"), "doc_id", "left_semi"
    )

    buckets = _find_candidate_buckets(
        representatives, hyperminhash.choose_band_width(min_percent / 100, miss_rate)
    )
    matcher = _PairMatcher(
        _build_candidate_features(texts, sketches, buckets), shingle_words, min_percent
    )
    roots = connected_components(matcher.links(buckets.select("center", "doc_id")))
    unresolved_sets = matcher.hashed_sets(_find_unresolved_candidates(buckets, roots))
    extra_edges = matcher.links(find_connecting_pairs(unresolved_sets, min_percent))
    if not extra_edges.isEmpty():
        roots = connected_components(roots.union(extra_edges))

    grouped = exact_groups.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
    )
    singletons = sketches.where(~is_linkable).select("doc_id", "n_shingles", "doc_id")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.union(singletons).withColumn("kept", is_canonical)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return one row per document kept by ``group_near_duplicates``, preserving all columns."""
    groups = group_near_duplicates(docs, **options)
    dropped_ids = lookup_side(
        groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped"))
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        dropped_ids, unique_docs["doc_id"] == dropped_ids["dropped"], "left_anti"
    )


def _find_candidate_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``center`` for each member of a multi-document LSH bucket.

    The center is the member with the most collisions across all its buckets. Among edited copies
    of a text, this is the least edited copy, which is linked to the most other copies.
    """

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.band_keys(
                hyperminhash.decode_registers(batch["sketch"]), band_width
            )
            doc_ids = batch["doc_id"].to_numpy().repeat(keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "doc_id": doc_ids})

    members = sketches.select("doc_id", "sketch").mapInArrow(
        assign_buckets, "bucket bigint, doc_id bigint"
    )
    members = with_group_aggregates(
        checkpoint_and_release_shuffles(members),
        ["bucket"],
        (F.count("*") - 1).alias("others"),
    )
    members = checkpoint_and_release_shuffles(members.where("others > 0"))
    members = with_group_aggregates(
        members, ["doc_id"], F.sum("others").alias("company")
    )
    center = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("center")
    members = with_group_aggregates(members, ["bucket"], center)
    return checkpoint_and_release_shuffles(members.select("bucket", "doc_id", "center"))


def _build_candidate_features(
    texts: DataFrame, sketches: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``n_shingles``, ``sketch`` and space-joined ``words``."""

    def normalize(texts: pa.Array) -> list[pa.Array]:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return [pa.array([b" ".join(text.lower().split()) for text in raw_texts])]

    candidate_ids = lookup_side(buckets.select("doc_id").distinct())
    words = map_text_batches(
        texts.join(candidate_ids, "doc_id", "left_semi"), normalize, "words binary"
    )
    sketches = sketches.join(candidate_ids, "doc_id", "left_semi").drop("digest")
    return checkpoint_and_release_shuffles(words.join(sketches, "doc_id"))


def _find_unresolved_candidates(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for candidates that need further comparison.

    These are non-center members that share a bucket with a non-center member of another component.
    """
    members = buckets.where("doc_id <> center").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    members = members.select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
    )
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    members = with_group_aggregates(members, ["bucket"], is_mixed).where("is_mixed")
    return members.select("doc_id", "component").distinct()


@dataclass(frozen=True)
class _PairMatcher:
    """Finds and verifies near-duplicate pairs among the documents in ``profiles``."""

    profiles: DataFrame
    shingle_words: int
    percent: int

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the ID pairs that pass both the sketch prefilter and the exact Jaccard check."""
        pairs = pairs.toDF("a", "b").where("a <> b").distinct()
        prefilter = partial(_prefilter_pairs, self.percent / 100)
        pairs = self._with(pairs, "n_shingles", "sketch").mapInArrow(
            prefilter, "a bigint, b bigint"
        )
        shingle_cols = {
            "left": self._shingles("a_words"),
            "right": self._shingles("b_words"),
        }
        shingle_sets = (
            self._with(pairs, "words")
            .withColumns(shingle_cols)
            .select("a", "b", *shingle_cols)
        )
        intersection_size = F.size(F.array_intersect("left", "right")).cast("long")
        total_size = F.size("left").cast("long") + F.size("right")
        evaluated = with_columns_no_pushdown(
            shingle_sets,
            {
                "linked": meets_jaccard_threshold(
                    intersection_size, total_size, self.percent
                )
            },
        )
        return checkpoint_and_release_shuffles(
            evaluated.where("linked").select("a", "b")
        )

    def hashed_sets(self, candidates: DataFrame) -> DataFrame:
        """Add a ``set`` column containing the shingle hashes of each ``doc_id``."""
        hashes = F.transform(
            self._shingles("words"), lambda shingle: F.xxhash64(shingle)
        )
        return self.profiles.join(candidates, "doc_id").select(
            *candidates.columns, hashes.alias("set")
        )

    def _with(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join the ``columns`` of both documents onto each pair, prefixed with ``a_`` and ``b_``."""
        for side in ("b", "a"):
            aliases = [side, *(f"{side}_{column}" for column in columns)]
            pairs = pairs.join(
                self.profiles.select("doc_id", *columns).toDF(*aliases), side
            )
        return pairs

    def _shingles(self, words_col: str) -> Column:
        """Extract the distinct shingles from a column of words separated by single spaces."""
        n_extra_words = self.shingle_words - 1
        shingle_or_whole_text = rf"[^ ]++(?: [^ ]++){{{n_extra_words}}}|\A.++"
        pattern = F.lit(f"(?s)(?=({shingle_or_whole_text}))[^ ]++ ?")
        return F.array_distinct(
            F.regexp_extract_all(F.col(words_col).cast("string"), pattern, 1)
        )


def _prefilter_pairs(
    similarity: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        registers = [
            hyperminhash.decode_registers(batch[f"{side}_sketch"]) for side in "ab"
        ]
        sizes = [batch[f"{side}_n_shingles"].to_numpy() for side in "ab"]
        estimates, n_buckets = hyperminhash.estimate_similarity(*registers, *sizes)
        std_error = np.sqrt(similarity * (1 - similarity) / n_buckets)
        yield batch.select(["a", "b"]).filter(
            estimates >= similarity - _PREFILTER_MARGIN * std_error
        )
