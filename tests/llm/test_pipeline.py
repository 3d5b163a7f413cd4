import random

import pytest

import corpus_pipeline
from celeiro.llm.corpus import read_corpus, checkpoint_and_release_shuffles
from celeiro.llm.tokenizer import Tokenizer
from tests.comparison import collect_sorted
from tests.llm.corpora import documents, random_text, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)


def collect_doc_ids(docs):
    return [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]


def test_each_stage_removes_expected_content(spark, tiny_data):
    rng = random.Random(1)
    benchmark_text = read_corpus(spark, tiny_data, "benchmark").first().text
    clean = [(i, random_text(rng, rng.randint(200, 400))) for i in range(40)] + [
        (40, random_text(rng, 60_000))
    ]
    # The low-quality text and the password are synthetic.
    low_quality = [
        (50, None),
        (51, ""),
        (52, random_text(rng, 90).replace(" ", "### ")),
        (None, "too short"),
    ]
    duplicates = [clean[0], (60, clean[1][1]), (61, clean[2][1] + " One more line.")]
    leak_rows = [
        (70, f"{random_text(rng, 400)} {benchmark_text}"),
        (80, f"{random_text(rng, 200)} password=madeup123"),
    ]
    null_id_row = (None, random_text(rng, 200), None, None)
    docs = with_conflicting_columns(
        documents(spark, [*clean, *low_quality, *duplicates, *leak_rows, null_id_row])
    )

    expected = {
        "quality_rules": [None, 0, *range(41), 60, 61, 70, 80],
        "near_dedup": [None, *range(41), 70, 80],
        "decontamination": [None, *range(41), 80],
        "secret_scan": [None, *range(41), 80],
    }
    assert list(STAGES) == [*expected, "packing"]
    for name, expected_ids in expected.items():
        input_docs = docs
        docs = checkpoint_and_release_shuffles(STAGES[name](spark, docs, tiny_data))
        assert (
            collect_doc_ids(docs) == expected_ids and docs.dtypes == input_docs.dtypes
        )

    redacted_text = leak_rows[1][1].replace("madeup123", "[REDACTED]")
    expected_rows = [null_id_row[:2], *clean, (80, redacted_text)]
    assert collect_sorted(docs, "doc_id", "text", "n_chars") == [
        (i, t, len(t)) for i, t in expected_rows
    ]
    assert collect_doc_ids(
        STAGES["packing"](spark, docs, tiny_data).where("token_start = 0")
    ) == collect_doc_ids(docs)


def test_packed_sequences_contain_all_tokens_of_redacted_texts(spark, tiny_data):
    long_text = random_text(random.Random(2), 5000)
    tokenizer = Tokenizer.load()
    # The password is synthetic.
    rows = [
        (None, "no id"),
        (1, "use password=madeup123 here"),
        (2, long_text),
        *[(3, "twice")] * 2,
    ]
    redacted = STAGES["secret_scan"](spark, documents(spark, rows), tiny_data)
    packed = (
        STAGES["packing"](spark, redacted, tiny_data)
        .sort("doc_id", "token_start")
        .collect()
    )

    texts = [text.replace("madeup123", "[REDACTED]") for _, text in rows]
    unpadded = [token for row in packed for token in row.input_ids[: row.n_tokens]]
    assert unpadded == [token for text in texts for token in tokenizer.encode(text)]
    assert all(len(row.input_ids) == row.padded_length for row in packed)
    assert len({(row.batch_id, row.slot) for row in packed}) == len(packed) > len(rows)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_table_and_null_or_empty_texts(spark, tiny_data, name):
    assert STAGES[name](spark, documents(spark, []), tiny_data).collect() == []
    blank_docs = documents(
        spark, [(1, None), (2, ""), (2, ""), (None, None, None, None)]
    )
    expected_ids = {"quality_rules": [], "near_dedup": [None, 1, 2]}.get(
        name, [None, 1, 2, 2]
    )
    assert collect_doc_ids(STAGES[name](spark, blank_docs, tiny_data)) == expected_ids


def test_pipeline_keeps_most_high_quality_and_few_low_quality_documents(
    spark, tiny_data
):
    packed_ids = set(collect_doc_ids(corpus_pipeline.run(spark, tiny_data)))
    labels = collect_sorted(
        read_corpus(spark, tiny_data, "labels"), "doc_id", "quality"
    )
    good_retained, bad_retained = (
        [doc_id in packed_ids for doc_id, label in labels if label == q] for q in (1, 0)
    )
    assert sum(good_retained) >= 0.75 * len(good_retained) and sum(
        bad_retained
    ) <= 0.1 * len(bad_retained)
