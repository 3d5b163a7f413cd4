"""Fetch jobs that run against the recorded responses in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.text import fill_template
from celeiro.plans.crops.load import CROP_SOURCES
from celeiro.plans.service.feeds import RecordedFeed
from celeiro.plans.service.landing import (
    RETRY_BY_DATASET,
    download_all_sources,
    response_table,
)
from celeiro.plans.territory.lists import LIST_SOURCE
from celeiro.sources.service import REQUEST_KEY, LoggedService
from celeiro.sources.tables import read_table
from celeiro.sources.web import ReplayWebClient
from celeiro.warehouse import Warehouse

FILE_URL = "https://files.invalid/{file_name}"
# Recorded responses have no network latency, so batches are much larger than for a live download.
RECORDED_REQUESTS_PER_TASK = 50_000


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged request up to its attempt limit, and summarize each stored outcome."""
    service = LoggedService(read_table(spark, data_dir, "api_responses"))
    responses = response_table(Warehouse.scratch(spark)).append(
        service.fetch_logged(RETRY_BY_DATASET)
    )
    return responses.withColumn("body_length", F.length("body")).drop("body")


def live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full download against the recorded responses, and summarize each stored outcome.

    Requests all years of every cube, the latest livestock data, and every municipality list and
    crop file named in a delivery. File rows have a ``url`` instead of a municipality code.
    """
    feed = RecordedFeed(spark, data_dir)
    num_tasks = spark.sparkContext.defaultParallelism
    web_client = ReplayWebClient(
        connections=num_tasks,
        requests_per_load=num_tasks * RECORDED_REQUESTS_PER_TASK,
        replies=read_table(spark, data_dir, "service_replies"),
    )
    source_files = feed.crop_files([LIST_SOURCE, *CROP_SOURCES])
    urls = source_files.select(
        "source_name", fill_template(FILE_URL).alias("url")
    ).distinct()
    download_args = (feed.endpoints, feed.catalog(), feed.register(), "all")
    result = download_all_sources(
        Warehouse.scratch(spark), web_client, *download_args, files=urls
    )

    file_summary = result.files.select(
        F.col("source_name").alias("dataset"),
        F.when(F.isnull("error"), "ok").otherwise("failed").alias("status"),
        "attempts",
        F.when(F.isnull("error"), F.octet_length("file_bytes")).alias("body_bytes"),
        F.col("file_name").alias("url"),
    )
    responses = result.responses.withColumn("body_bytes", F.octet_length("body"))
    response_summary = responses.select(
        *REQUEST_KEY, "status", "attempts", "body_bytes"
    )
    return response_summary.unionByName(file_summary, allowMissingColumns=True)
