"""Store raw service responses in the landing zone so downstream jobs never need to refetch them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.relational import union_all
from celeiro.plans.cubes.load import CUBE_RETRY_POLICY, build_requests
from celeiro.plans.livestock.load import stored_requests
from celeiro.plans.livestock.progress import build_pending_requests
from celeiro.plans.livestock.spec import DATASETS, LIVESTOCK_RETRY
from celeiro.plans.service.published import Endpoints
from celeiro.plans.territory.lists import LIST_SOURCE
from celeiro.sources.service import RetryPolicy
from celeiro.sources.web import WebService
from celeiro.warehouse import Table, Warehouse, new_load_id

FILE_RETRY = RetryPolicy(attempts=1)
RETRY_BY_DATASET = replace(
    CUBE_RETRY_POLICY, by_dataset=dict.fromkeys(DATASETS, LIVESTOCK_RETRY)
)


class DownloadResult(NamedTuple):
    """The ``files`` and per-request ``responses`` written to the landing zone."""

    files: DataFrame
    responses: DataFrame


def response_table(warehouse: Warehouse) -> Table:
    """Return the landing table that stores the raw outcome of each download request."""
    return warehouse.table("landing", "responses")


def download_files(
    warehouse: Warehouse,
    web_client: WebService,
    urls: Mapping[str, str] | DataFrame,
    retry_policy: RetryPolicy = FILE_RETRY,
    load_id: str | None = None,
) -> DataFrame:
    """Download UTF-8 files, given by ``source_name`` and ``url``, and store each as a delivery.

    A failed download is stored as an empty file with its ``error``. The loaders then report it as
    unreadable and do not overwrite any existing data with it.
    """
    load_id = load_id or new_load_id()
    if isinstance(urls, Mapping):
        urls_pdf = pd.DataFrame(urls.items(), columns=["source_name", "url"])
        urls = warehouse.spark.createDataFrame(urls_pdf)
    deliveries = web_client.download(urls, retry_policy).select(
        F.xxhash64("url", F.lit(load_id)).alias("file_id"),
        "source_name",
        F.col("url").alias("file_name"),
        F.current_timestamp().alias("received_at"),
        F.lit(";").alias("field_sep"),
        F.lit("utf-8").alias("file_encoding"),
        F.coalesce("content", F.lit(b"")).alias("file_bytes"),
        "attempts",
        "error",
    )
    return warehouse.table("landing", "files").append(deliveries, load_id)


def download_all_sources(
    warehouse: Warehouse,
    web_client: WebService,
    endpoints: Endpoints,
    catalog: DataFrame,
    municipalities: DataFrame,
    period: str,
    retry_policy: RetryPolicy = RETRY_BY_DATASET,
    load_id: str | None = None,
    files: DataFrame | None = None,
) -> DownloadResult:
    """Download the municipality list, crop files, cubes and missing latest-year livestock data.

    If given, ``files`` (with columns ``source_name`` and ``url``) overrides the file URLs in
    ``endpoints``.
    """
    load_id = load_id or new_load_id()
    requests = [build_requests(catalog, municipalities, period, endpoints.cubes)]
    for dataset in DATASETS.values():
        stored = stored_requests(dataset, dataset.table(warehouse).read())
        years = [dataset.latest_year]
        requests.append(
            build_pending_requests(
                dataset, years, municipalities, stored, endpoints.livestock
            )
        )
    if files is None:
        files = {LIST_SOURCE: endpoints.municipalities, **endpoints.crop_files}
    return DownloadResult(
        download_files(warehouse, web_client, files, load_id=load_id),
        web_client.land(
            union_all(requests), retry_policy, response_table(warehouse), load_id
        ),
    )
