"""External inputs for the statistics loads, from either live services or recorded tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.names import resolve_names
from celeiro.plans.cubes.load import CUBE_URL_TEMPLATE
from celeiro.plans.livestock.spec import LIVESTOCK_URL
from celeiro.plans.service import published
from celeiro.plans.service.landing import download_files
from celeiro.plans.sheets.units import derive_units
from celeiro.plans.territory.lists import LIST_SOURCE, load_municipality_lists
from celeiro.sources.service import LoggedService
from celeiro.sources.tables import read_table
from celeiro.sources.web import WebService
from celeiro.warehouse import Warehouse


@dataclass(frozen=True)
class LiveFeed:
    """Feed backed by the public services or a mirror. Downloaded files are landed in ``warehouse``."""

    warehouse: Warehouse
    service: WebService = WebService()
    endpoints: published.Endpoints = published.PUBLIC_ENDPOINTS

    def catalog(self) -> DataFrame:
        """Return the catalog of available cubes."""
        return published.build_public_catalog(self.warehouse.spark)

    def glossary(self) -> DataFrame:
        """Return the translations of the livestock labels."""
        return published.build_public_glossary(self.warehouse.spark)

    def units(self) -> DataFrame:
        """Return the unit of each animal product."""
        return published.build_public_units(self.warehouse.spark)

    def register(self) -> DataFrame:
        """Download the current municipality list and return its codes.

        Raises ``LookupError`` if there are none, because a reset would then empty every table.
        """
        url = self.endpoints.municipalities
        downloaded_df = download_files(self.warehouse, self.service, {LIST_SOURCE: url})
        municipalities = load_municipality_lists(self.warehouse, downloaded_df).dropna()
        if municipalities.isEmpty():
            raise LookupError(f"no municipalities could be read from {url}")
        return municipalities.select(F.col("id").cast("string").alias("cd_mun"))

    def crop_files(self, sources: Sequence[str] | None = None) -> DataFrame:
        """Download the current files for the given crop sources (default: all)."""
        urls = self.endpoints.crop_files
        selected_urls = {
            source: urls[source] for source in resolve_names(sources, urls, "dataset")
        }
        return download_files(self.warehouse, self.service, selected_urls)


@dataclass(frozen=True)
class RecordedFeed:
    """Feed with the same interface as ``LiveFeed``, backed by a directory of input tables."""

    spark: SparkSession
    data_dir: str
    endpoints = published.Endpoints("", CUBE_URL_TEMPLATE, LIVESTOCK_URL, {})

    @property
    def service(self) -> LoggedService:
        """A service that replays the API response log."""
        return LoggedService(read_table(self.spark, self.data_dir, "api_responses"))

    def catalog(self) -> DataFrame:
        """Return the catalog of available cubes."""
        return read_table(self.spark, self.data_dir, "cube_catalog")

    def glossary(self) -> DataFrame:
        """Return the translations of the livestock labels."""
        return read_table(self.spark, self.data_dir, "glossary")

    def units(self) -> DataFrame:
        """Return the unit of each animal product."""
        return derive_units(read_table(self.spark, self.data_dir, "sheet_rows"))

    def register(self) -> DataFrame:
        """Return the municipality reference table."""
        return read_table(self.spark, self.data_dir, "municipalities")

    def crop_files(self, sources: Sequence[str] | None = None) -> DataFrame:
        """Return the delivered files for the given sources (default: all)."""
        deliveries = read_table(self.spark, self.data_dir, "source_files")
        return (
            deliveries.where(F.col("source_name").isin(*sources))
            if sources
            else deliveries
        )
