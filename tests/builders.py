"""Builders for small test inputs. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celeiro.plans.surveys.spec import (
    DIMENSION_NAMES,
    SEASON_COLUMNS,
    SurveySpec,
    header_name,
)
from celeiro.sources.tables import SCHEMAS


def at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of 2023."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing columns are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def failing(rows: DataFrame) -> DataFrame:
    """Return a version of ``rows`` whose tasks raise an error when it is evaluated."""
    return rows.repartition(2).where(F.assert_true(F.rand() < 0).isNull())


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_of_writes() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write made inside the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def make_survey_row(survey: SurveySpec, **overrides) -> dict:
    """Build a raw row that loads cleanly against ``labels``, then apply ``overrides``."""
    row = dict.fromkeys(survey.columns, "A") | dict.fromkeys(SEASON_COLUMNS, "2021")
    row |= dict.fromkeys(survey.codes.values(), "7") | dict.fromkeys(
        survey.measures, "1,5"
    )
    return row | overrides


def make_survey_df(
    spark: SparkSession, survey: SurveySpec, *overrides: dict
) -> DataFrame:
    """Build one raw row per dict of overrides, with ``row_id`` starting at 1."""
    metadata = {"upload_id": 1, "uploaded_at": at(0)}
    rows = [
        {"row_id": n, **metadata, **make_survey_row(survey, **values)}
        for n, values in enumerate(overrides, 1)
    ]
    return make_df(spark, f"{survey.name}_survey", rows)


def labels(spark: SparkSession, *extra_rows: tuple) -> DataFrame:
    """Build one label per dimension with ID 1 (``A``, or ``2021`` for seasons), plus extra rows."""
    rows = [
        (name, 1, "2021" if name in SEASON_COLUMNS else "A") for name in DIMENSION_NAMES
    ]
    return make_df(spark, "dimension_labels", [*rows, *extra_rows])


def make_survey_csv(survey: SurveySpec, *crops: str, columns=None) -> bytes:
    """Build a Latin-1 encoded survey CSV with one record per crop."""
    columns = columns or survey.columns
    records = [
        [make_survey_row(survey, cultura=crop).get(c, "") for c in columns]
        for crop in crops
    ]
    return "\n".join(map(";".join, [map(header_name, columns), *records])).encode(
        "latin1"
    )


def make_source_files_df(
    spark: SparkSession, source: str, *files: bytes | dict
) -> DataFrame:
    """Build ``source_files`` rows for one source, with IDs and timestamps in argument order."""
    rows = [
        {
            "file_id": n,
            "source_name": source,
            "file_name": f"{n}.csv",
            "received_at": at(n),
        }
        | (file if isinstance(file, dict) else {"file_bytes": file})
        for n, file in enumerate(files, 1)
    ]
    return make_df(spark, "source_files", rows)


def make_response_log_row(
    response_id: int, dataset: str, code: str, year, body, status=200
) -> tuple:
    """Build a response log row with a fetch time of ``at(response_id)``."""
    return (response_id, dataset, code, year, at(response_id), status, body)


def log(spark: SparkSession, *attempts: tuple) -> DataFrame:
    """Build a response log from ``(dataset, code, year, body[, status])`` tuples in fetch order."""
    return make_df(
        spark,
        "api_responses",
        [make_response_log_row(n, *a) for n, a in enumerate(attempts, 1)],
    )


def make_livestock_body(*results: tuple) -> str:
    """Build a JSON response body with one result per ``(label, *series_values)`` tuple."""
    result_objects = [
        {
            "classificacoes": [{"categoria": {"9": label, "1": "not the first value"}}],
            "series": [
                {"serie": {"2021": value, "1999": "5"}} for value in series_values
            ],
        }
        for label, *series_values in results
    ]
    return json.dumps([{"id": "105", "resultados": result_objects}])


def register(spark: SparkSession, *codes) -> DataFrame:
    """Build a ``municipalities`` table containing only the given codes."""
    return make_df(spark, "municipalities", [(code,) for code in codes])


def glossary(spark: SparkSession, *pairs: tuple[str, str]) -> DataFrame:
    """Build a glossary from ``(term, english)`` pairs, numbered in argument order."""
    return make_df(spark, "glossary", [(n, *pair) for n, pair in enumerate(pairs, 1)])
