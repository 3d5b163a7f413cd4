"""Parsing and validation of livestock API responses.

A response is a JSON array of variables, of which only the first is used. Each of its results has a
herd or product type and one series of values per territory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.documents import first_json_value, parse_json_array
from celeiro.functions.numbers import safe_divide, replace_markers, to_long
from celeiro.operators.relational import lookup_side, with_columns_no_pushdown
from celeiro.operators.translation import translate_values
from celeiro.plans.livestock.spec import DATASETS, HERD, DatasetSpec
from celeiro.sources.service import REQUEST_KEY

_RESPONSE_SCHEMA = """
    variables array<struct<resultados: array<struct<
        classificacoes: array<struct<categoria: map<string, string>>>,
        series: array<struct<serie: map<string, string>>>
    >>>>,
    misfit string
"""
_NATIONAL_SERIES_INDEX = 0


def parse_results(
    outcomes_df: DataFrame, glossary_df: DataFrame, units: DataFrame | None
) -> DataFrame:
    """Flatten fetch outcomes to rows of translated ``type_name``, ``unit`` and ``value``.

    Validation is all-or-nothing per request. Every row of a rejected request has a ``reason``:
    ``no_answer``, ``malformed``, ``empty`` or, if a product is missing from ``units``, ``no_unit``.
    Each request produces at least one row; use ``filter_valid_results`` or ``get_request_statuses``
    to filter the output. ``units`` may be None if no dataset in the input has per-product units.
    """
    series_index = _get_dataset_setting(lambda dataset: dataset.series)

    def extract_fields(result: Column) -> Column:
        series_values = F.get(result["series"], series_index)
        return F.struct(
            result["label"].alias("type_name"),
            (F.size(series_values) > 0).alias("has_figure"),
            replace_markers(first_json_value(series_values)).alias("figure"),
        )

    def is_valid(result: Column) -> Column:
        is_parseable = result["figure"].isNull() | to_long(result["figure"]).isNotNull()
        return result["type_name"].isNotNull() & result["has_figure"] & is_parseable

    results = F.col("results")
    reason = (
        F.when(F.col("body").isNull(), "no_answer")
        .when(~F.forall(results, is_valid).eqNullSafe(True), "malformed")
        .when(F.size(results) == 0, "empty")
    )
    parsed_df = _with_parsed_results(outcomes_df).withColumn(
        "results", F.transform(results, extract_fields)
    )
    metadata_columns = [
        column for column in outcomes_df.columns if column not in ("body", "status")
    ]
    flattened_df = (
        with_columns_no_pushdown(parsed_df, {"reason": reason})
        .select(
            *metadata_columns,
            "reason",
            F.posexplode_outer(results).alias("position", "result"),
        )
        .withColumns(
            {"type_name": F.col("result.type_name"), "value": to_long("result.figure")}
        )
        .drop("result")
    )
    return _join_units(
        translate_values(flattened_df, glossary_df, ["type_name"]), units
    )


def filter_valid_results(results_df: DataFrame) -> DataFrame:
    """Return the rows of the requests that passed validation and can be stored."""
    return results_df.where(F.col("reason").isNull())


def get_request_statuses(results_df: DataFrame) -> DataFrame:
    """Return one row per request, with a ``reason`` if it produced no valid rows."""
    is_first = F.coalesce("position", F.lit(0)) == 0
    return results_df.where(is_first).drop("position", "type_name", "unit", "value")


def compute_national_shares(
    outcomes_df: DataFrame, glossary_df: DataFrame
) -> DataFrame:
    """Compute each municipal herd's share of the national total in the same response.

    The output isn't stored, so a result without two numeric values is dropped individually instead
    of invalidating the whole request.
    """
    result = F.col("result")
    herd_columns = {
        "type_of_herd": result["label"],
        "municipal": to_long(first_json_value(F.get(result["series"], HERD.series))),
        "national": to_long(
            first_json_value(F.get(result["series"], _NATIONAL_SERIES_INDEX))
        ),
    }
    results_df = _with_parsed_results(outcomes_df).select(
        F.col("cd_mun").alias("code"),
        F.col("ref_year").alias("year"),
        F.explode_outer("results").alias("result"),
    )
    herds_df = (
        with_columns_no_pushdown(results_df, herd_columns).drop("result").dropna()
    )
    translated_df = translate_values(herds_df, glossary_df, ["type_of_herd"])
    return translated_df.withColumn("share", safe_divide("municipal", "national"))


def _join_units(results_df: DataFrame, units: DataFrame | None) -> DataFrame:
    fixed_unit = _get_dataset_setting(lambda dataset: dataset.fixed_unit)
    if units is None:
        return results_df.withColumn("unit", fixed_unit)
    needs_unit = _get_dataset_setting(lambda dataset: dataset.unit_per_product)
    # A request's rows all come from one response body, which bounds the window partition size.
    has_missing_unit = F.bool_or(needs_unit & F.isnull("product")).over(
        Window.partitionBy(*REQUEST_KEY)
    )
    join_condition = F.when(needs_unit, F.col("type_name")) == F.col("product")
    return (
        results_df.join(lookup_side(units), join_condition, "left")
        .withColumn("reason", F.coalesce("reason", F.when(has_missing_unit, "no_unit")))
        .withColumn("unit", F.coalesce("unit", fixed_unit))
        .drop("product")
    )


def _with_parsed_results(outcomes_df: DataFrame) -> DataFrame:
    """Add the first variable's ``results``, each with its ``label`` and its ``series`` of values.

    Nearly every body parses in a single pass with an explicit schema. One type mismatch, even in an
    unused field, marks the record as corrupt; those bodies fall back to slower JSON path extraction.
    """

    def parse_with_schema(result: Column) -> Column:
        label = first_json_value(F.get(result["classificacoes"], 0)["categoria"])
        return F.struct(label.alias("label"), result["series"]["serie"].alias("series"))

    def parse_with_json_path(result: Column) -> Column:
        category, *series = (
            F.from_json(F.get_json_object(result, f"$.{path}"), "map<string, string>")
            for path in (
                "classificacoes[0].categoria",
                "series[0].serie",
                "series[1].serie",
            )
        )
        return F.struct(
            first_json_value(category).alias("label"), F.array(*series).alias("series")
        )

    body, response = F.col("body"), F.col("response")
    wrapped_body = F.concat(F.lit('{"variables":'), body, F.lit("}"))
    parsed_body = F.from_json(
        wrapped_body, _RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "misfit"}
    )
    fast_path = F.transform(
        F.get(response["variables"], 0)["resultados"], parse_with_schema
    )
    fallback = F.transform(
        parse_json_array(F.get_json_object(body, "$[0].resultados"), "string"),
        parse_with_json_path,
    )
    results = F.when(response["misfit"].isNull(), fast_path).otherwise(fallback)
    return (
        outcomes_df.withColumn("response", parsed_body)
        .withColumn("results", results)
        .drop("response")
    )


def _get_dataset_setting(getter: Callable[[DatasetSpec], object]) -> Column:
    return F.coalesce(
        *[F.when(F.col("dataset") == d.name, getter(d)) for d in DATASETS.values()]
    )
