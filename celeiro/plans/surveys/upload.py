"""Validate survey CSV files against their raw table schemas and load them as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from celeiro.functions.names import resolve_names
from celeiro.plans.surveys.spec import SURVEYS, header_name, get_survey
from celeiro.sources.csv_files import read_csv_files
from celeiro.sources.delimited import (
    DEFAULT_ENCODING,
    DEFAULT_SEPARATOR,
    DelimitedFiles,
    stage_deliveries,
)
from celeiro.warehouse import Table, Warehouse, PendingWrite, new_load_id, write_all


class ResetRejectedError(ValueError):
    """Raised when a reset upload has no files or includes a file that fails validation."""


def raw_table(warehouse: Warehouse, source: str) -> Table:
    """Return the table that holds a survey's uploaded records."""
    return warehouse.table("rawdata", f"rawdata_{get_survey(source).name}")


def file_report_table(warehouse: Warehouse) -> Table:
    """Return the table that records each survey file's validation status and rejection reasons."""
    return warehouse.table("reports", "survey_files")


def create_raw_table(warehouse: Warehouse, source: str) -> Table:
    """Create a survey's raw table if it doesn't exist, with ``file_id`` and then string columns."""
    string_fields = [
        StructField(column, StringType()) for column in get_survey(source).columns
    ]
    schema = StructType([StructField("file_id", LongType()), *string_fields])
    return raw_table(warehouse, source).create(schema)


def validate_file_structure(files: DataFrame, tables: Mapping[str, Table]) -> DataFrame:
    """Add each file's validation ``status`` and its ``missing`` and ``extra`` header names.

    A file is ``accepted`` if its ``header`` has exactly the columns of its ``source_name``'s table,
    each once, in any order. Otherwise its status is ``mismatch`` or ``unreadable``. Duplicate names
    count as extra.
    """
    header = F.col("header")
    expected = F.col("expected")
    source = F.col("source_name")
    header_cases = [
        F.when(source == name, _get_expected_header(table))
        for name, table in tables.items()
    ]

    def is_extra(name: Column, index: Column) -> Column:
        return ~F.array_contains(expected, name) | (
            F.array_position(header, name) <= index
        )

    status = F.when(header.isNull(), "unreadable").when(
        _header_matches(expected), "accepted"
    )
    validation_columns = {
        "status": status.otherwise("mismatch"),
        "missing": F.array_except(expected, header),
        "extra": F.sort_array(F.array_distinct(F.filter(header, is_extra))),
    }
    with_expected = files.withColumn("expected", F.coalesce(*header_cases))
    return with_expected.withColumns(validation_columns).drop("expected")


def upload_csv(
    warehouse: Warehouse,
    paths: str | Sequence[str],
    source: str,
    *,
    create: bool = False,
    reset: bool = False,
    separator: str = DEFAULT_SEPARATOR,
    encoding: str = DEFAULT_ENCODING,
    load_id: str | None = None,
) -> DataFrame:
    """Append the accepted files in ``paths`` to a survey's raw table, and report on every file.

    With ``reset``, the files replace the table's rows. To avoid overwriting the table with a
    partial delivery, any rejected file then raises ``ResetRejectedError`` and nothing is loaded.
    """
    table = (
        create_raw_table(warehouse, source) if create else raw_table(warehouse, source)
    )
    if not table.exists():
        raise LookupError(f"{table.identifier} doesn't exist yet; upload with create")
    files = read_csv_files(warehouse.spark, paths, separator, encoding)
    summary = files.summary.withColumn("source_name", F.lit(source))
    validated = validate_file_structure(summary, {source: table})
    if reset:
        file_count, rejected_count = validated.agg(
            F.count("*"), F.count_if(~_is_accepted())
        ).first()
        if rejected_count or not file_count:
            _write_records_and_report(warehouse, validated, [], load_id=None)
            report_name = file_report_table(warehouse).identifier
            raise ResetRejectedError(
                f"{rejected_count} of {file_count} files were refused; see {report_name}"
            )
    write = PendingWrite(
        table, _select_accepted_records(files, table), "replace" if reset else "append"
    )
    return _write_records_and_report(warehouse, validated, [write], load_id)


def upload_deliveries(
    warehouse: Warehouse,
    deliveries: DataFrame,
    sources: Sequence[str] | None = None,
    *,
    honor_resets: bool = False,
    load_id: str | None = None,
) -> DataFrame:
    """Route delivered files to their surveys' raw tables by ``source_name``, and report on them.

    With ``honor_resets``, the result is equivalent to applying the files in arrival order, where an
    accepted file with ``reset_flag`` replaces the table. Only the last reset file and later files
    contribute rows, so each table needs a single write.
    """
    tables = {
        s: create_raw_table(warehouse, s)
        for s in resolve_names(sources, SURVEYS, "survey")
    }
    files = stage_deliveries(deliveries.where(F.col("source_name").isin(*tables)))
    validated = validate_file_structure(files.summary, tables)
    arrival_order = F.array(F.unix_micros("received_at"), "file_id")
    last_resets = {}
    if honor_resets:
        resets = validated.where(_is_accepted() & F.col("reset_flag"))
        last_resets = dict(
            resets.groupBy("source_name").agg(F.max(arrival_order)).collect()
        )

    writes = []
    for source, table in tables.items():
        source_files = files.where(F.col("source_name") == source)
        mode = "append"
        if source in last_resets:
            last_reset = F.lit(last_resets[source]).cast("array<bigint>")
            source_files = source_files.where(arrival_order >= last_reset)
            mode = "replace"
        writes.append(
            PendingWrite(table, _select_accepted_records(source_files, table), mode)
        )
    return _write_records_and_report(warehouse, validated, writes, load_id)


def _write_records_and_report(
    warehouse: Warehouse,
    validated: DataFrame,
    writes: Sequence[PendingWrite],
    load_id: str | None,
) -> DataFrame:
    file_columns = ["source_name", "file_id", "file_name"]
    report_df = validated.select(
        *file_columns, "status", "missing", "extra", "record_count"
    )
    report_table = file_report_table(warehouse)
    load_id = load_id or new_load_id()
    write_all([PendingWrite(report_table, report_df), *writes], load_id)
    return report_table.read([load_id])


def _select_accepted_records(files: DelimitedFiles, table: Table) -> DataFrame:
    columns = table.schema.names
    header_names = {
        column: header_name(column) for column in columns if column != "file_id"
    }
    return (
        files.where(_header_matches(_get_expected_header(table)))
        .select(header_names, "file_id")
        .select(*columns)
    )


def _get_expected_header(table: Table) -> Column:
    """Return the table's header names as a sorted array literal."""
    return F.lit(sorted(header_name(c) for c in table.schema.names if c != "file_id"))


def _header_matches(expected: Column) -> Column:
    return F.sort_array("header") == expected


def _is_accepted() -> Column:
    return F.col("status") == "accepted"
