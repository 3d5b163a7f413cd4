import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from celeiro.llm.packing import (
    optimal_bucket_boundaries,
    build_padded_batches,
    plan_batches,
)
from celeiro.llm.tokenizer import Tokenizer
from tests.comparison import collect_sorted
from tests.llm.corpora import documents, random_text, with_conflicting_columns

BYTE_TOKENIZER = Tokenizer({bytes([byte]): byte for byte in range(256)})
SIZE_PARAMS = {"max_length": 200, "n_buckets": 4, "token_budget": 700}


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = optimal_bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*c, max_length]) for c in candidates
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base_rows = [(i, random_text(rng, rng.randint(1, 70))) for i in range(200)]
    base_rows += [(i, "all the same") for i in range(200, 300)]
    return [
        *base_rows,
        base_rows[0],
        (None, "no id é🙂"),
        (300, None),
        (301, ""),
        (302, "x" * 199),
        (303, "y " * 20_000),
    ]


def test_batches_are_full_within_budget_and_independent_of_partitioning(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_batches(docs, BYTE_TOKENIZER, **SIZE_PARAMS)
    sequences = plan.collect()
    batches = defaultdict(list)
    boundaries = optimal_bucket_boundaries(Counter(s.n_tokens for s in sequences), 4)
    for sequence in sequences:
        batches[sequence.batch_id].append(sequence)
        expected_length = min(b for b in boundaries if b >= sequence.n_tokens)
        assert sequence.padded_length == expected_length == boundaries[sequence.bucket]

    assert sorted(batches) == list(range(len(batches)))
    last_batch_by_bucket = {
        batches[batch_id][0].bucket: batch_id for batch_id in sorted(batches)
    }
    for batch_id, batch in batches.items():
        (length,) = {seq.padded_length for seq in batch}
        assert sorted(seq.slot for seq in batch) == list(range(len(batch)))
        assert len(batch) * length <= 700
        assert len(batch) == 700 // length or batch_id in last_batch_by_bucket.values()
    assert collect_sorted(
        plan_batches(docs.repartition(7), BYTE_TOKENIZER, **SIZE_PARAMS)
    ) == collect_sorted(plan)


def test_padded_batches_preserve_all_tokens(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_batches(docs, BYTE_TOKENIZER, **SIZE_PARAMS)
    batches = {
        batch.batch_id: batch
        for batch in build_padded_batches(docs, plan, BYTE_TOKENIZER).collect()
    }
    unpacked = Counter()
    for sequence in plan.collect():
        batch = batches[sequence.batch_id]
        ids, n_tokens = batch.input_ids[sequence.slot], batch.n_tokens[sequence.slot]
        assert ids[n_tokens:] == [256] * (sequence.padded_length - n_tokens)
        unpacked.update(
            (sequence.doc_id, *t)
            for t in enumerate(ids[:n_tokens], sequence.token_start)
        )
    expected_tokens = (
        (i, *t) for i, text in rows for t in enumerate([*(text or "").encode(), 256])
    )
    assert unpacked == Counter(expected_tokens)


def test_padded_batches_include_every_duplicate_row(spark):
    docs = documents(spark, [(None, "z" * 250)] * 1500)
    batches = build_padded_batches(
        docs, plan_batches(docs, BYTE_TOKENIZER, **SIZE_PARAMS), BYTE_TOKENIZER
    ).collect()
    sequences = Counter(tuple(ids) for batch in batches for ids in batch.input_ids)
    assert sequences == {tuple(b"z" * 200): 1500, (*b"z" * 50, 256): 1500}


def test_rejects_text_changed_after_planning(spark):
    plan = plan_batches(
        documents(spark, [(1, "same"), (2, "as planned")]),
        BYTE_TOKENIZER,
        **SIZE_PARAMS,
    )
    with pytest.raises(PythonException, match="no planned text for doc_id 2"):
        build_padded_batches(
            documents(spark, [(1, "same"), (2, "changed")]), plan, BYTE_TOKENIZER
        ).collect()


def test_tokenizer_loads_vocabulary_file(tmp_path):
    (tmp_path / "tiny").write_text("YQ== 0\nYg== 1\nYWI= 2\n")
    assert Tokenizer.load(str(tmp_path / "tiny")).encode("aab") == [0, 2, 3]


def test_tokenizer_handles_long_character_runs():
    assert (
        len(Tokenizer(BYTE_TOKENIZER.ranks).encode(" " * 1_200_000 + "x" * 300_000))
        == 1_500_001
    )


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="room"):
        plan_batches(
            documents(spark, []), BYTE_TOKENIZER, max_length=10, token_budget=9
        )
