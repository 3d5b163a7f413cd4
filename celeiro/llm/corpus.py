"""Corpus table schemas and DataFrame transformations shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side
from celeiro.runtime import materialize, with_bounded_batches
from celeiro.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its upstream shuffle files.

    The checkpoint survives executor loss, so those files would never be read again. A multi-step
    job then needs only the disk space of its largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(with_bounded_batches(df))
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping one row with the lexicographically greatest text.

    Rows with a null id are all kept. Ids are counted first so that texts are shuffled only if
    there are duplicates.
    """
    has_id = F.col("doc_id").isNotNull()
    if docs.where(has_id).groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), text_or_empty()).alias("row")
    return (
        docs.where(has_id)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
        .union(docs.where(~has_id))
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a null or duplicate id."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected``, keeping all columns of ``docs``.

    ``rejected`` identifies documents by ``doc_id`` and ``text_hash``.
    """
    rejected_keys = lookup_side(
        rejected.select(F.struct("doc_id", "text_hash").alias("name"))
    )
    join_key = F.struct(docs["doc_id"], text_hash())
    return docs.join(rejected_keys, join_key == rejected_keys["name"], "left_anti")
