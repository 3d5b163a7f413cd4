"""Queries that run each corpus operator on a directory of input tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.llm import (
    credentials,
    decontamination,
    language,
    near_duplicates,
    outliers,
    packing,
    quality,
    repeats,
    toxicity,
    urls,
)
from celeiro.llm.corpus import in_fold, read_corpus
from celeiro.llm.tokenizer import Tokenizer

# Curated allowlist and blocklist of domains and path prefixes.
URL_LIST = (
    urls.UrlListEntry(urls.BLOCK, "net"),
    urls.UrlListEntry(urls.ALLOW, "example.net", "/en/"),
    urls.UrlListEntry(urls.BLOCK, "example.com", "/de/"),
    urls.UrlListEntry(urls.ALLOW, "org", "/fr/"),
)
# Minimum score at which a classifier predicts the positive class.
DECISION_THRESHOLD = 0.3


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    return outliers.evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(3, 1)
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the curated list, falling back to mined rules.

    Rules are mined from the list's verdicts. Pages with no list entry use the labels of the
    document whose id ends the URL path: toxic or low-quality documents count as blocked.
    """
    pages = read_corpus(spark, data_dir, "pages")
    url = F.col("url")
    doc_id = F.regexp_extract(
        urls.extract_path(url), r"/(\d+)(?:\.\w+|/)?$", 1
    ).try_cast("long")
    list_verdict = urls.match_list_entry(
        urls.extract_host(url), urls.extract_path(url), URL_LIST
    )["verdict"]
    is_toxic_or_low_quality = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled_urls = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(read_corpus(spark, data_dir, "labels"), "doc_id", "left")
        .select(
            "url",
            F.coalesce(list_verdict == urls.BLOCK, is_toxic_or_low_quality).alias(
                "blocked"
            ),
        )
    )
    return urls.classify_urls(pages, URL_LIST, urls.mine_rules(labelled_urls))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    model = quality.train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return _with_prediction(quality.score_quality(docs, model), held_out)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-matched ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.concat_ws(
            ",",
            F.transform(spans, lambda s: F.concat_ws(":", *map(s.getField, fields))),
        )

    return credentials.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.PATTERN_KINDS
        ],
        F.sha2(serialize_spans(filter_by_kind(*credentials.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 100+ bytes and hash the remainder."""
    return repeats.remove_duplicate_substrings(
        read_corpus(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage."""
    docs = read_corpus(spark, data_dir)
    leaks = decontamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every token sequence of every document to a length bucket, batch and slot."""
    return packing.plan_batches(read_corpus(spark, data_dir), Tokenizer.load())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 85% of their 3-word shingles."""
    docs = read_corpus(spark, data_dir)
    return near_duplicates.group_near_duplicates(docs, shingle_words=3, min_percent=85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the documents from training.

    Negative labels are used only to estimate the class prior over distinct texts.
    """
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    positives = labels.where(F.col("toxic") == 1)
    prior = toxicity.estimate_class_prior(
        toxicity.aggregate_labels_by_text(docs, labels)
    )
    model = toxicity.train_toxicity_model(docs.where(~held_out), positives, prior)
    return _with_prediction(toxicity.score_toxicity(docs, model), held_out)


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
