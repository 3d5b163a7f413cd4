"""Tests for the corpus queries on the sample tables, using reference SQL where possible."""

import zlib

import pytest
from pyspark.sql import functions as F

from celeiro.llm import queries, sql
from celeiro.llm.corpus import read_corpus
from celeiro.llm.tokenizer import Tokenizer
from tests.comparison import assert_matches_sql, collect_sorted


@pytest.mark.parametrize(
    "query, statement, beyond_sql",
    [
        (queries.quality_outliers, sql.TEXT_STATISTICS, ["kept", "distance"]),
        (queries.secret_spans, sql.SECRET_COUNTS, ["base_sha256", "spans"]),
        (queries.repeated_passages, sql.TEXTS_WITHOUT_REPEATS, []),
        (queries.near_duplicate_groups, sql.SHINGLE_COMPONENTS, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, tiny_data, query, statement, beyond_sql):
    assert_matches_sql(query(spark, tiny_data).drop(*beyond_sql), statement, tiny_data)


def test_listed_urls_match_reference_sql(spark, small_data):
    verdicts = queries.url_verdicts(spark, small_data)
    listed = verdicts.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(
        listed.drop("mined_rule", "confidence"), sql.LISTED_URLS, small_data
    )
    unlisted = verdicts.where("rule IS NULL").select(
        "verdict", F.isnotnull("mined_rule")
    )
    assert set(collect_sorted(unlisted)) <= {("allow", False), ("block", True)}


def test_secret_digest_is_sha256_of_spans(spark, small_data):
    result = queries.secret_spans(spark, small_data)
    assert not result.where("spans <> ''").isEmpty()
    assert result.where("sha2(spans, 256) <> base_sha256").isEmpty()


@pytest.mark.parametrize(
    "query, table, truth, prediction, fold, accuracy",
    [
        (queries.language_predictions, "documents", "lang", "lang_pred", (3, 1), 0.98),
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0), 0.95),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (4, 2), 0.93),
    ],
)
def test_held_out_accuracy(
    spark, small_data, query, table, truth, prediction, fold, accuracy
):
    result, labels = query(spark, small_data).collect(), read_corpus(
        spark, small_data, table
    )
    labels = dict(collect_sorted(labels, "doc_id", truth))
    assert len(result) == read_corpus(spark, small_data).count()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % fold[0] == fold[1])
        for r in result
    )
    is_correct = [
        r[prediction] == labels[r.doc_id]
        for r in result
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


@pytest.mark.parametrize(
    "query, table, column, fold",
    [
        (queries.language_predictions, "documents", "lang", "% 3 = 1"),
        (queries.quality_scores, "labels", "quality", "% 5 = 0"),
        (queries.toxicity_scores, "labels", "toxic", "% 4 = 2"),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tiny_data, tmp_path, query, table, column, fold
):
    for name in ("documents", "labels"):
        df = read_corpus(spark, tiny_data, name)
        if name == table:
            wrong_label = "'xx'" if column == "lang" else f"1 - {column}"
            df = df.withColumn(
                column,
                F.expr(f"if(crc32(string(doc_id)) {fold}, {wrong_label}, {column})"),
            )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = [
        dict(collect_sorted(query(spark, d), "doc_id", "score"))
        for d in (tiny_data, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_flags_all_documents_containing_benchmark_items(spark, small_data):
    items = [
        text
        for (text,) in collect_sorted(
            read_corpus(spark, small_data, "benchmark"), "text"
        )
    ]
    texts = collect_sorted(read_corpus(spark, small_data), "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    flagged_ids = {
        i
        for (i,) in collect_sorted(
            queries.benchmark_leaks(spark, small_data).where("contaminated"), "doc_id"
        )
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(exact_match_ids)
    )


def test_packs_all_tokens_with_low_padding_overhead(spark, small_data):
    plan = queries.length_bucket_batches(spark, small_data)
    tokenizer = Tokenizer.load()
    texts = collect_sorted(read_corpus(spark, small_data), "doc_id", "text")
    assert collect_sorted(plan.groupBy("doc_id").sum("n_tokens")) == [
        (i, len(tokenizer.encode(t))) for i, t in texts
    ]
    assert plan.agg(F.sum("n_tokens") / F.sum("padded_length")).first()[0] > 0.9
