"""Specifications and table schemas for the three livestock datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from celeiro.functions.numbers import to_int
from celeiro.sources.service import RetryPolicy
from celeiro.warehouse import Table, Warehouse

FIRST_YEAR = 2000
LIVESTOCK_RETRY = RetryPolicy(attempts=10)
LIVESTOCK_URL = "https://stats.invalid/"


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration for requesting, parsing and storing one dataset.

    ``address`` is a URL template relative to the API base URL. ``series`` is the index of the
    municipality's series in a result. A dataset has a ``unit_per_product``, a ``fixed_unit`` or
    no unit.
    """

    name: str
    latest_year: int
    address: str
    type_column: str
    series: int = 0
    unit_per_product: bool = False
    fixed_unit: str | None = None

    @property
    def years(self) -> range:
        """The range of years with published data."""
        return range(FIRST_YEAR, self.latest_year + 1)

    @property
    def schema(self) -> StructType:
        """The schema of the dataset's table."""
        unit_columns = ["unit"] if self.unit_per_product or self.fixed_unit else []
        string_fields = [
            StructField(c, StringType())
            for c in ("code", "year", self.type_column, *unit_columns)
        ]
        return StructType([*string_fields, StructField("value", LongType())])

    def table(self, warehouse: Warehouse) -> Table:
        """Return the dataset's table, creating it if it doesn't exist."""
        return warehouse.table("livestock", self.name, [to_int("year")]).create(
            self.schema
        )

    def table_rows(self, results_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Map ``cd_mun``, ``ref_year``, ``type_name``, ``unit`` and ``value`` to the table schema."""
        column_mapping = {"cd_mun": "code", "type_name": self.type_column}
        with_year_df = results_df.withColumn("year", F.col("ref_year").cast("string"))
        return with_year_df.withColumnsRenamed(column_mapping).select(
            *extra_columns, *self.schema.names
        )


HERD = DatasetSpec(
    name="herd",
    latest_year=2021,
    address=(
        "3939/periodos/{ref_year}/variaveis/105"
        "?localidades=N1[all]|N6[{cd_mun}]&classificacao=79[all]"
    ),
    type_column="type_of_herd",
    series=1,
)
PRODUCT = DatasetSpec(
    name="product",
    latest_year=2022,
    address=(
        "74/periodos/{ref_year}/variaveis/106%7C215"
        "?localidades=N6[{cd_mun}]&classificacao=80[2682,2685,2686,2687,2683,2684]"
    ),
    type_column="type_of_product",
    unit_per_product=True,
)
VALUE = DatasetSpec(
    name="value",
    latest_year=2022,
    address="74/periodos/{ref_year}/variaveis/215?localidades=N6[{cd_mun}]&classificacao=80[all]",
    type_column="type_of_product",
    fixed_unit="Thousand Reais",
)

DATASETS = {dataset.name: dataset for dataset in (HERD, PRODUCT, VALUE)}
