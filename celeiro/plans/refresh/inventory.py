"""Inventory of delivered files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.plans.crops.load import CROP_SOURCES
from celeiro.plans.surveys.spec import SURVEYS
from celeiro.plans.territory.lists import LIST_SOURCE


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Summarize each source: whether any load reads it, its file count and its duplicate count.

    The loads report neither unknown sources nor duplicates: each reads only its own sources and
    treats a resent file as new.
    """
    file_count = F.count("*")
    content_hash = F.sha2("file_bytes", 256)
    return deliveries.groupBy("source_name").agg(
        F.col("source_name")
        .isin(*SURVEYS, *CROP_SOURCES, LIST_SOURCE)
        .alias("is_known"),
        file_count.alias("files"),
        (file_count - F.count_distinct(content_hash)).alias("resent_files"),
        F.sum(F.octet_length("file_bytes")).alias("total_bytes"),
        F.max("received_at").alias("last_received_at"),
    )
