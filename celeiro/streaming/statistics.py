"""Streaming loads for official statistics and their fetch attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celeiro.plans.cubes.revisions import (
    current_cells_table,
    merge_extract,
    to_current_schema,
)
from celeiro.plans.livestock import responses
from celeiro.plans.livestock.spec import HERD, LIVESTOCK_RETRY
from celeiro.sources.service import (
    REQUEST_KEY,
    LoggedService,
    get_attempts_within_limit,
    is_successful_attempt,
)
from celeiro.streaming.runner import Runner
from celeiro.warehouse import ChangeLog, Table, Warehouse


def livestock_by_response_table(warehouse: Warehouse) -> ChangeLog:
    """Return the table of herd rows from successful requests, each with its ``response_id``."""

    def apply_retry_limit(attempts_df: DataFrame) -> DataFrame:
        return get_attempts_within_limit(attempts_df, LIVESTOCK_RETRY).select(
            attempts_df.columns
        )

    def select_herd_rows(attempts_df: DataFrame) -> DataFrame:
        earliest_herds = F.min_by("herds", F.struct("fetched_at", "response_id")).alias(
            "herds"
        )
        return (
            attempts_df.where("is_good")
            .groupBy(*REQUEST_KEY)
            .agg(earliest_herds)
            .select(F.inline("herds"))
        )

    return ChangeLog(
        warehouse.table("livestock", "answered_herds"),
        apply_retry_limit,
        select_herd_rows,
    )


def health_table(warehouse: Warehouse) -> Table:
    """Return the table of service health metrics per dataset and hour."""
    return warehouse.table("reports", "service_health")


def merge_arrivals(
    cells: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Merge incoming extracts into the current cells table. The stream keeps no other state."""
    current_cells_table(warehouse).changes.create(to_current_schema(cells).schema)
    return runner.start(
        cells, lambda batch_df, load_id: merge_extract(warehouse, batch_df, load_id)
    )


def load_herd_attempts(
    log: DataFrame, glossary: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Load the herd rows from each request's first successful attempt within the retry limit.

    A late-arriving row can change the result: it may be an earlier successful attempt, or push the
    successful one past the limit. All attempts that can still affect the result are therefore
    stored, with parsed herd rows replacing the bodies of successful ones, and the result is
    resolved at read time. A micro-batch never reads the output of earlier batches.
    """

    def parse_attempts(batch_df: DataFrame) -> DataFrame:
        # Only a request's first successful attempt in the batch can ever be selected.
        outcomes_df = LoggedService(batch_df).fetch_logged(LIVESTOCK_RETRY)
        results_df = responses.filter_valid_results(
            responses.parse_results(outcomes_df, glossary, units=None)
        )
        rows_by_response = HERD.table_rows(results_df, "response_id").groupBy(
            "response_id"
        )
        attempts_df = batch_df.select(
            *REQUEST_KEY,
            "fetched_at",
            "response_id",
            is_successful_attempt().alias("is_good"),
        )
        herds_df = rows_by_response.agg(F.collect_list(F.struct("*")).alias("herds"))
        return attempts_df.join(herds_df, "response_id", "left")

    table = livestock_by_response_table(warehouse)
    table.changes.create(
        parse_attempts(log.sparkSession.createDataFrame([], log.schema)).schema
    )
    is_herd = (F.col("dataset") == HERD.name) & F.col("ref_year").isNotNull()
    return runner.start(
        log.where(is_herd),
        lambda batch_df, load_id: table.merge(parse_attempts(batch_df), load_id),
    )


def monitor_attempts(
    log: DataFrame, warehouse: Warehouse, runner: Runner
) -> StreamingQuery:
    """Upsert attempt counts by outcome into ``health_table``, per dataset and UTC hour.

    The aggregation state is only one row per dataset and hour, so it can be retained indefinitely.
    """
    status = F.col("http_status")
    is_success = F.col("is_good")
    hourly_metrics_df = (
        log.withColumn("is_good", is_successful_attempt())
        .groupBy(
            "dataset", F.window("fetched_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status != 200).alias("http_errors"),
            F.count_if((status == 200) & ~is_success).alias("bad_bodies"),
            F.count_if(is_success).alias("good"),
            (F.count_if(~is_success) / F.count("*")).alias("failure_rate"),
        )
    )
    return runner.upsert(
        hourly_metrics_df, health_table(warehouse), ["dataset", "hour_start"]
    )
