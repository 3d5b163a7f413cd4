"""Registry of streaming jobs, mapping each name to its input table and load function."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from celeiro.plans.cubes.cells import CELL_KEYS
from celeiro.plans.surveys.queries import read_dimensions
from celeiro.sources.tables import read_table
from celeiro.streaming import statistics, surveys
from celeiro.streaming.runner import Runner
from celeiro.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A job that streams ``columns`` of ``table`` into ``load``, with an optional static input."""

    load: Callable[..., StreamingQuery]
    table: str
    columns: Sequence[str] = ("*",)
    fixed_input: Callable[[SparkSession, str], object] | None = None

    def start(
        self, stream_df: DataFrame, data_dir: str, warehouse: Warehouse, runner: Runner
    ) -> StreamingQuery:
        """Start loading ``stream_df``, reading any static input from ``data_dir``."""
        static_inputs = (
            [self.fixed_input(warehouse.spark, data_dir)] if self.fixed_input else []
        )
        return self.load(
            stream_df.select(*self.columns), *static_inputs, warehouse, runner
        )


STREAMS = {
    "survey_upload": StreamJob(surveys.upload_arrivals, "source_files"),
    "market_fact": StreamJob(
        surveys.encode_arrivals, "market_survey", fixed_input=read_dimensions
    ),
    "market_totals": StreamJob(
        surveys.total_arrivals,
        "market_survey",
        [
            "uploaded_at",
            "safra",
            "cod_ibge",
            "cultura",
            "area",
            "valor_de_mercado_mi_rs",
        ],
    ),
    "cube_current": StreamJob(
        statistics.merge_arrivals, "cube_cells", [*CELL_KEYS, "v", "extracted_at"]
    ),
    "herd_load": StreamJob(
        statistics.load_herd_attempts,
        "api_responses",
        fixed_input=partial(read_table, name="glossary"),
    ),
    "fetch_health": StreamJob(statistics.monitor_attempts, "api_responses"),
}
