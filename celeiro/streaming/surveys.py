"""Streaming loads for survey files and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celeiro.functions.numbers import to_number
from celeiro.operators.dimensions import DimensionLookup
from celeiro.plans.surveys.facts import fact_table, load_facts, malformed_table
from celeiro.plans.surveys.spec import MARKET, SURVEYS, SurveySpec, select_valid_rows
from celeiro.plans.surveys.upload import file_report_table, raw_table, upload_deliveries
from celeiro.streaming.runner import Runner
from celeiro.warehouse import ChangeLog, Warehouse

_TOTALS_KEY = ["safra", "cod_ibge", "cultura"]


def totals_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of running market totals, stored as partial aggregates."""

    def aggregate_subtotals(subtotals_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("row_count", "area", "value_rs")]
        last_uploaded_at = F.max("last_uploaded_at").alias("last_uploaded_at")
        return subtotals_df.groupBy(*_TOTALS_KEY).agg(*sums, last_uploaded_at)

    return ChangeLog(warehouse.table("marts", "market_totals"), aggregate_subtotals)


def upload_arrivals(
    deliveries: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Append each incoming survey file to its raw table. Rejected files are reported, not loaded."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        upload_deliveries(warehouse, batch_df, load_id=load_id)
        for table in (
            file_report_table(warehouse),
            *(raw_table(warehouse, name) for name in SURVEYS),
        ):
            table.compact()

    return runner.start(deliveries, load_batch)


def encode_arrivals(
    raw: DataFrame,
    dimensions: DimensionLookup,
    warehouse: Warehouse,
    runner: Runner,
    survey: SurveySpec = MARKET,
) -> StreamingQuery:
    """Encode each incoming raw row exactly once and append it to the fact table with its ``row_id``."""

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        load_facts(
            warehouse, survey, batch_df, dimensions, keep=["row_id"], load_id=load_id
        )
        for table in (
            fact_table(warehouse, survey),
            malformed_table(warehouse, survey),
        ):
            table.compact()

    return runner.start(raw, load_batch)


def total_arrivals(
    market: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Add each micro-batch, exactly once, to the totals per season, municipality and crop.

    Any past season can still receive data, so a streaming aggregation would duplicate the whole
    table in its state store. The target table holds the state instead.
    """
    keys = _TOTALS_KEY
    passthrough_cols = ["area", "valor_de_mercado_mi_rs", "uploaded_at"]
    subtotals_df = select_valid_rows(
        market, integers=keys[:2], texts=keys[2:], keep=passthrough_cols
    ).select(
        *keys,
        F.lit(1).cast("bigint").alias("row_count"),
        to_number("area").alias("area"),
        to_number("valor_de_mercado_mi_rs").alias("value_rs"),
        F.col("uploaded_at").alias("last_uploaded_at"),
    )
    table = totals_table(warehouse)
    table.changes.create(subtotals_df.schema)
    return runner.start(subtotals_df, table.merge)
