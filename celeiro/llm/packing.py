"""Sequence packing: batch sequences of similar length into buckets that minimize padding.

Every sequence is padded to the upper boundary of its bucket. The optimal boundaries are computed by
dynamic programming over the length histogram. Batches are planned from token counts alone, so no
text is shuffled until ``build_padded_sequences`` or ``build_padded_batches`` builds the token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from celeiro.llm.arrays import map_text_batches, split_batches
from celeiro.llm.corpus import checkpoint_and_release_shuffles, text_hash, text_or_empty
from celeiro.llm.tokenizer import Tokenizer
from celeiro.operators.relational import splittable, with_group_aggregates

# Number of salt values per bucket, so that its sequences can be numbered in parallel.
_N_SALTS = 1024


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Return one row per sequence with its batch assignment.

    Each document's tokens, followed by an end-of-text token, are split into sequences of
    ``max_length`` plus a remainder, so nothing is truncated. A row has ``doc_id``, ``text_hash``,
    the sequence's ``token_start`` and ``n_tokens``, its ``bucket`` and ``padded_length``, and its
    ``batch_id`` and ``slot``. A batch holds as many padded sequences from one bucket as fit in
    ``token_budget``; only a bucket's last batch can be partial. Batch ids are consecutive from 0.

    The order is pseudorandom, deterministic and independent of partitioning. A null or empty text
    yields only the end-of-text token. Duplicate rows and rows with a null id are packed like any
    other. Empty input returns an empty DataFrame.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "a batch must have room for max_length, and there must be a bucket"
        )

    def count_tokens(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([len(tokenizer.encode(text)) for text in texts.to_pylist()])]

    token_counts = checkpoint_and_release_shuffles(
        map_text_batches(
            docs.select("doc_id", text_hash(), "text"), count_tokens, "total bigint"
        )
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length)))
    sequences = token_counts.withColumn("token_start", starts).withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    )
    # Safe to collect: the histogram has at most max_length rows.
    boundaries = optimal_bucket_boundaries(
        dict(sequences.groupBy("n_tokens").count().collect()), n_buckets
    )
    upper_bounds = F.lit(boundaries or [max_length])
    exceeded_bounds = F.filter(upper_bounds, lambda bound: bound < F.col("n_tokens"))
    sequences = sequences.withColumn("bucket", F.size(exceeded_bounds))
    sequences = sequences.withColumn(
        "padded_length", F.get(upper_bounds, "bucket").cast("long")
    )
    return _assign_batches(sequences.drop("total"), token_budget)


def optimal_bucket_boundaries(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimize total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths.tolist())])
    # cost[j] is the minimum total padded size of the sequences with the j shortest lengths.
    cost = np.append(0, lengths * cum_counts[1:])
    splits = [np.zeros(len(cost), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost = cost.copy()
        split = np.zeros(len(cost), np.int64)
        for j, length in enumerate(lengths, 1):
            candidate_costs = prev_cost[:j] + (cum_counts[j] - cum_counts[:j]) * length
            split[j] = candidate_costs.argmin()
            cost[j] = candidate_costs[split[j]]
        splits.append(split)

    boundaries, j = [], len(lengths)
    while j:
        boundaries.append(int(lengths[j - 1]))
        j = splits.pop()[j]
    return boundaries[::-1]


def build_padded_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Add ``input_ids`` to each ``plan`` row, padded to ``padded_length`` with end-of-text tokens.

    Sequences are sliced in the task that tokenizes their document. Plan rows of a duplicated
    document are salted by its number of copies, so no single task collects them all. The job fails
    if the plan references a text that is missing from ``docs``.
    """

    def tokenize_and_pad(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            padded = []
            for text, plan_rows in zip(
                batch["text"].to_pylist(), batch["places"].to_pylist()
            ):
                if text is None:
                    raise ValueError(
                        f"no planned text for doc_id {plan_rows[0]['doc_id']}"
                    )
                token_ids = tokenizer.encode(text)
                for row in plan_rows:
                    sequence = token_ids[
                        row["token_start"] : row["token_start"] + row["n_tokens"]
                    ]
                    n_pads = row["padded_length"] - len(sequence)
                    padded.append(sequence + [tokenizer.end_of_text] * n_pads)
            plan_batch = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            yield plan_batch.append_column(
                "input_ids", pa.array(padded, pa.list_(pa.int32()))
            )

    keyed = plan.select(
        F.struct("doc_id", "text_hash").alias("name"), F.struct("*").alias("place")
    )
    n_copies = F.count_if(F.col("place.token_start") == 0).alias("n_copies")
    keyed = with_group_aggregates(keyed, ["name"], n_copies)
    salt = F.pmod(
        F.xxhash64("place.batch_id", "place.slot"), F.greatest("n_copies", F.lit(1))
    )
    salted_groups = keyed.groupBy("name", salt.alias("share"))
    grouped_plan = salted_groups.agg(F.collect_list("place").alias("places"))
    texts = docs.select(
        F.struct("doc_id", text_hash()).alias("name"), text_or_empty().alias("text")
    )
    plan_with_text = grouped_plan.join(
        splittable(texts.dropDuplicates(["name"])), "name", "left"
    )
    schema = StructType([*plan.schema, *StructType.fromDDL("input_ids array<int>")])
    return plan_with_text.mapInArrow(tokenize_and_pad, schema)


def build_padded_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per ``batch_id`` with its padded ``input_ids`` and ``n_tokens`` in slot order.

    Groups the output of ``build_padded_sequences`` by batch. The token budget bounds each group.
    """
    sequences = build_padded_sequences(docs, plan.drop("input_ids"), tokenizer)
    by_slot = F.sort_array(
        F.collect_list(F.struct("slot", "n_tokens", "input_ids"))
    ).alias("rows")
    batches = sequences.groupBy("batch_id").agg(by_slot)
    return batches.select("batch_id", "rows.input_ids", "rows.n_tokens")


def _assign_batches(sequences: DataFrame, token_budget: int) -> DataFrame:
    """Assign ``batch_id`` and ``slot``, salting to avoid a single window partition per bucket."""
    sort_keys = ["text_hash", "doc_id", "token_start"]
    salted = sequences.withColumn(
        "lane", F.pmod(F.xxhash64(*sort_keys), F.lit(_N_SALTS))
    )
    batch_size = f"({token_budget} div padded_length)"
    # At most _N_SALTS rows per bucket, regardless of corpus size.
    salt_counts = checkpoint_and_release_shuffles(
        salted.groupBy("padded_length", "lane").count()
    )
    bucket_sizes = sorted(salt_counts.groupBy("padded_length").sum("count").collect())
    n_batches = [-(-size // (token_budget // length)) for length, size in bucket_sizes]
    first_batch_id = F.get(F.lit(np.cumsum([0, *n_batches]).tolist()), "bucket")

    bucket_window = Window.partitionBy("padded_length").orderBy("lane")
    salt_offset = F.sum("count").over(bucket_window) - F.col("count")
    index_in_salt = (
        F.row_number().over(
            Window.partitionBy("padded_length", "lane").orderBy(*sort_keys)
        )
        - 1
    )
    return (
        salted.join(
            F.broadcast(salt_counts.withColumn("ahead", salt_offset)),
            ["padded_length", "lane"],
        )
        .withColumn("number", F.col("ahead") + index_in_salt)
        .select(
            *sequences.columns,
            (first_batch_id + F.expr(f"number div {batch_size}")).alias("batch_id"),
            F.expr(f"number % {batch_size}").alias("slot"),
        )
    )
