"""Run a batch load on each micro-batch with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celeiro.runtime import checkpoint, is_dir, new_scratch_path
from celeiro.sources.tables import SCHEMAS, read_table, table_path
from celeiro.warehouse import Table

_REPLAY_FILES_PER_TRIGGER = 4


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, a query processes all available data and stops.
    """

    checkpoint_folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        load_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``load_batch(batch_df, load_id)`` for every micro-batch.

        On restart, Spark replays the unfinished batch with the same rows and batch ID. Its load ID
        is unchanged, so tables that already committed the batch skip it and the others apply it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            load_batch(batch_df, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def upsert(
        self, aggregated_df: DataFrame, table: Table, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into ``table`` by ``keys``."""
        table.create(aggregated_df.schema)

        def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
            # Compute the batch even if this load is already committed, so the state store advances.
            table.merge(checkpoint(batch_df), keys, load_id=load_id)

        return self.start(aggregated_df, upsert_batch, mode="update")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream existing and new files from an input table's directory."""
    path = table_path(data_dir, name)
    if not is_dir(spark, path):
        raise LookupError(f"{path} must be a folder in which Parquet files arrive")
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Stream an input table in about ``num_batches`` micro-batches.

    The file source reads whole files, so a table with too few is first copied into smaller files.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (num_batches * _REPLAY_FILES_PER_TRIGGER)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(num_files / num_batches) or 1
    ).parquet(path)
