"""Load catalogued cubes from the API, with one request per dataset and municipality."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.documents import has_no_nulls, parse_json_array
from celeiro.functions.names import table_name
from celeiro.functions.text import fill_template
from celeiro.operators.periods import validate_period, select_periods
from celeiro.operators.relational import with_columns_no_pushdown
from celeiro.plans.cubes.catalog import (
    classifications,
    list_dataset_names,
    select_entries,
)
from celeiro.plans.cubes.cells import MUNICIPALITY_LEVEL, LABEL_COLUMNS, current_cells
from celeiro.plans.cubes.selection import filter_by_catalog
from celeiro.plans.territory.register import get_registered_codes
from celeiro.runtime import materialize
from celeiro.sources.service import RetryPolicy, Service
from celeiro.warehouse import Table, Warehouse, PendingWrite, new_load_id, write_all

CUBE_RETRY_POLICY = RetryPolicy(attempts=5, pause_seconds=60)
CUBE_URL_TEMPLATE = "https://stats.invalid/t/{table_code}/n6/{cd_mun}/v/{variable_list}/p/{period}{breakdown}"
# Salt buckets for cross joining municipalities with the catalog, so neither side has to be small.
_REGISTER_BLOCKS = 64

# Maps API field names to raw table column names.
FIELD_COLUMNS = {
    "NC": "cd_nv_territory",
    "NN": "nv_territory",
    "MC": "cd_unit",
    "MN": "unit",
    "V": "value",
    "D1C": "cod_ibge",
    "D1N": "nm_ibge",
    "D2C": "cd_year",
    "D2N": "year",
    "D3C": "cd_variable",
    "D3N": "nm_variable",
    "D4C": "cd_category",
    "D4N": "nm_category",
    "D5C": "cd_landuse",
    "D5N": "nm_landuse",
    "D6C": "cd_activity",
    "D6N": "nm_activity",
    "D7C": "cd_gender",
    "D7N": "nm_gender",
}
_REPORT_COLUMNS = [
    "dataset",
    "cd_mun",
    "status",
    "attempts",
    "http_status",
    "record_count",
]


class CubeLoadResult(NamedTuple):
    """Result of a load: the ``datasets`` requested, those ``written``, and each request's status."""

    datasets: list[str]
    written: list[str]
    requests: DataFrame


def cube_table(warehouse: Warehouse, dataset: str) -> Table:
    """Return the raw table for a cube."""
    return warehouse.table("rawdata", table_name(f"rawdata_{dataset}"))


def request_report_table(warehouse: Warehouse) -> Table:
    """Return the table that records the status of each request across all loads."""
    return warehouse.table("reports", "cube_requests")


def build_requests(
    entries: DataFrame,
    municipalities: DataFrame,
    period: str,
    url_template: str = CUBE_URL_TEMPLATE,
) -> DataFrame:
    """Build one request per catalog entry and municipality, with its ``url`` and ``target_table``.

    The template may reference ``{period}``, ``{cd_mun}``, any column of the catalog, and
    ``{breakdown}``, which expands to ``/c<classification>/<categories>`` for each classification.
    """
    validate_period(period)
    path_segments = F.transform(
        classifications(entries),
        lambda item: F.concat(
            F.lit("/c"), item["classification"], F.lit("/"), item["category_list"]
        ),
    )
    entries = entries.withColumn("breakdown", F.concat_ws("", path_segments))
    exploded_salt = F.explode(F.sequence(F.lit(0), F.lit(_REGISTER_BLOCKS - 1)))
    return (
        get_registered_codes(municipalities)
        .withColumn("block", F.pmod(F.hash("cd_mun"), F.lit(_REGISTER_BLOCKS)))
        .join(entries.withColumn("block", exploded_salt), "block")
        .select(
            "dataset",
            "cd_mun",
            F.lit(None).cast("int").alias("ref_year"),
            fill_template("rawdata_{dataset}").alias("target_table"),
            fill_template(url_template, period=F.lit(period)).alias("url"),
        )
    )


def load_cubes(
    warehouse: Warehouse,
    service: Service,
    catalog: DataFrame,
    municipalities: DataFrame,
    period: str,
    datasets: Sequence[str] | None = None,
    *,
    create: bool = True,
    reset: bool = False,
    debug: bool = False,
    url_template: str = CUBE_URL_TEMPLATE,
    retry: RetryPolicy = CUBE_RETRY_POLICY,
    load_id: str | None = None,
) -> CubeLoadResult:
    """Fetch the selected cubes for every municipality, and append their records as raw strings.

    Failed, malformed and empty requests are reported and don't abort the load. With ``reset``, a
    table is overwritten only if none of its requests were failed or malformed, and is otherwise
    left unchanged. ``debug`` fetches a single municipality. Without ``create``, a missing namespace
    is an error.

    Any fields not in ``FIELD_COLUMNS`` are stored under their original names in the map column
    ``other_fields``. Each response body is parsed once and reused for all tables and the
    report.
    """
    entries = select_entries(catalog, datasets)
    dataset_names = list_dataset_names(entries)
    if unknown := sorted(set(datasets or ()) - set(dataset_names)):
        raise ValueError(f"unknown dataset: {', '.join(unknown)}")
    if not create and not warehouse.has_namespace("rawdata"):
        raise LookupError("the rawdata namespace doesn't exist yet; load with create")
    if debug:
        municipalities = municipalities.agg(F.min("cd_mun").alias("cd_mun"))
    load_id = load_id or new_load_id()

    requests = build_requests(entries, municipalities, period, url_template)
    responses = service.land(
        requests, retry, warehouse.table("landing", "cube_responses"), load_id
    )
    staged = _stage_by_dataset(_explode_records(responses))
    report = staged.where(F.coalesce("record_no", F.lit(0)) == 0).select(
        *_REPORT_COLUMNS
    )
    failed_datasets = (
        report.where(F.col("status").isin("failed", "malformed"))
        .select("dataset")
        .distinct()
    )
    datasets_to_write = (
        sorted(set(dataset_names) - set(list_dataset_names(failed_datasets)))
        if reset
        else dataset_names
    )

    records = staged.where(F.col("record_no").isNotNull())
    rows = select_periods(records, [period], year="cd_year", series=["dataset"])
    columns = [*FIELD_COLUMNS.values(), "other_fields"]
    mode = "replace" if reset else "append"
    writes = _build_dataset_writes(warehouse, rows, datasets_to_write, columns, mode)
    write_all(
        [
            PendingWrite(request_report_table(warehouse), report, add_columns=True),
            *writes,
        ],
        load_id,
    )
    return CubeLoadResult(
        dataset_names,
        datasets_to_write,
        request_report_table(warehouse).read([load_id]),
    )


def load_extracted_cubes(
    warehouse: Warehouse,
    cells: DataFrame,
    catalog: DataFrame,
    municipalities: DataFrame,
    *,
    url_template: str = CUBE_URL_TEMPLATE,
    load_id: str | None = None,
) -> CubeLoadResult:
    """Load the catalog's cubes for all years from bulk extracts instead of the API.

    A request matches the latest row of each of its municipality's cells that has a listed variable,
    and a listed category in every classification. Stored rows include their request's ``url``.
    Requests with no matching cells are reported as empty.
    """
    municipal_cells = cells.where(F.col("nc") == MUNICIPALITY_LEVEL)
    latest_cells = current_cells(
        filter_by_catalog(municipal_cells, catalog), LABEL_COLUMNS
    )
    records = latest_cells.select(
        "dataset", F.col("d1c").alias("cd_mun"), *_renamed_cell_columns()
    )
    requests = build_requests(catalog, municipalities, "all", url_template).drop(
        "ref_year", "target_table"
    )
    staged = _stage_by_dataset(requests.join(records, ["dataset", "cd_mun"], "left"))

    record_count = F.count("cod_ibge")
    report = staged.groupBy("dataset", "cd_mun").agg(
        F.when(record_count > 0, "answered").otherwise("empty").alias("status"),
        record_count.cast("int").alias("record_count"),
    )
    dataset_names = list_dataset_names(catalog)
    load_id = load_id or new_load_id()
    rows = staged.where(F.isnotnull("cod_ibge"))
    columns = ["url", *FIELD_COLUMNS.values()]
    writes = _build_dataset_writes(warehouse, rows, dataset_names, columns, "append")
    write_all(
        [
            PendingWrite(request_report_table(warehouse), report, add_columns=True),
            *writes,
        ],
        load_id,
    )
    return CubeLoadResult(
        dataset_names, dataset_names, request_report_table(warehouse).read([load_id])
    )


def classify_outcomes(responses: DataFrame) -> DataFrame:
    """Classify requests as ``answered``, ``empty``, ``malformed`` or ``failed``; count records."""
    return _parse_responses(responses).drop("records")


def import_extracts(
    warehouse: Warehouse, cells: DataFrame, datasets: Sequence[str]
) -> None:
    """Append bulk-extracted rows to their datasets' tables, using the raw table column names."""
    staged = _stage_by_dataset(cells.select("dataset", *_renamed_cell_columns()))
    write_all(
        _build_dataset_writes(
            warehouse, staged, datasets, list(FIELD_COLUMNS.values()), "append"
        )
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Return the report columns and ``records``, null unless the body is an array of objects."""
    records = F.col("records")
    status = (
        F.when(F.col("status") != "ok", "failed")
        .when(records.isNull(), "malformed")
        .when(F.size(records) == 0, "empty")
        .otherwise("answered")
    )
    return (
        with_columns_no_pushdown(
            responses,
            {"records": parse_json_array(F.col("body"), "map<string, string>")},
        )
        .withColumn("records", F.when(has_no_nulls(records), records))
        .withColumns({"status": status, "record_count": F.array_size(records)})
        .select(*_REPORT_COLUMNS, "records")
    )


def _explode_records(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with the report and raw table columns.

    A request without records produces one row with a null ``record_no``.
    """
    record = F.col("record")
    other_fields = F.map_filter(record, lambda field, _: ~field.isin(*FIELD_COLUMNS))
    records = _parse_responses(responses).select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    )
    mapped_columns = [
        record[field].alias(column) for field, column in FIELD_COLUMNS.items()
    ]
    return records.select(
        *_REPORT_COLUMNS,
        "record_no",
        *mapped_columns,
        other_fields.alias("other_fields"),
    )


def _renamed_cell_columns() -> list[Column]:
    return [
        F.col(field.lower()).alias(column) for field, column in FIELD_COLUMNS.items()
    ]


def _stage_by_dataset(df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by dataset hash, as not every name is a valid directory name."""
    return materialize(
        df.withColumn("folder", F.xxhash64("dataset")), partition_by=["folder"]
    )


def _build_dataset_writes(
    warehouse: Warehouse,
    staged: DataFrame,
    datasets: Sequence[str],
    columns: list[str],
    mode: str,
) -> list[PendingWrite]:
    def select_dataset(name: str) -> DataFrame:
        matches_dataset = (F.col("folder") == F.xxhash64(F.lit(name))) & (
            F.col("dataset") == name
        )
        return staged.where(matches_dataset).select(*columns)

    return [
        PendingWrite(
            cube_table(warehouse, n), select_dataset(n), mode, add_columns=True
        )
        for n in datasets
    ]
