"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return documents and preserve the input columns. Every stage returns empty output
for empty input, and processes texts of any length without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.llm.corpus import read_corpus, checkpoint_and_release_shuffles
from celeiro.llm.credentials import redact_secrets
from celeiro.llm.decontamination import drop_contaminated
from celeiro.llm.near_duplicates import drop_near_duplicates
from celeiro.llm.outliers import drop_outliers
from celeiro.llm.packing import build_padded_sequences, plan_batches
from celeiro.llm.tokenizer import Tokenizer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source.

    Nulls in other columns are treated as regular values. Duplicate rows are either all kept or all
    dropped.
    """
    return drop_outliers(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each cluster linked by at least 80% 5-word shingle overlap.

    Rows with the same ID are deduplicated. Rows with a null ID or no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain benchmark text, even if their ID is null. Blank texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences, each with a batch, a slot and padded ``input_ids``.

    A null or empty text is encoded as a single end-of-sequence token.
    """
    tokenizer = Tokenizer.load()
    return build_padded_sequences(
        docs, checkpoint_and_release_shuffles(plan_batches(docs, tokenizer)), tokenizer
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training batches from ``documents``, checkpointing each stage to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
