"""Star schema operations: read dimension tables, and load, aggregate and repair fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.names import quoted
from celeiro.functions.numbers import to_int
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import union_all, with_group_aggregates
from celeiro.plans.surveys.facts import fact_table, load_facts
from celeiro.plans.surveys.spec import (
    DEFAULT_IDS,
    DIMENSION_NAMES,
    SURVEYS,
    SurveySpec,
    build_survey_dimensions,
)
from celeiro.runtime import run_concurrently, materialize
from celeiro.warehouse import Table, Warehouse, PendingWrite, write_all

_VALUE_COLUMN = "valor_de_mercado_mi_rs"


class DimensionTable(NamedTuple):
    """A dimension's catalog table and the names of its label and id columns."""

    table: str
    key_column: str
    id_column: str = "id"


def label_table(warehouse: Warehouse) -> Table:
    """Return the combined dimension table of ``dim_name``, ``label_id`` and ``label_text``."""
    return warehouse.table("dimensions", "labels")


def retired_ids_table(warehouse: Warehouse) -> Table:
    """Return the table that maps each ``label_id`` retired by a repair to its ``survivor_id``."""
    return warehouse.table("dimensions", "retired_ids")


def read_dimension_tables(
    spark: SparkSession, tables: Mapping[str, DimensionTable]
) -> DimensionLookup:
    """Read each dimension from its own table. Raise ``LookupError`` on a missing table or column."""

    def read_labels(name: str) -> DataFrame:
        if name not in tables or not spark.catalog.tableExists(tables[name].table):
            raise LookupError(f"there is no table for the dimension {name}")
        table, key_column, id_column = tables[name]
        df = spark.table(table)
        if missing := {key_column, id_column} - set(df.columns):
            raise LookupError(f"{table} has no column {', '.join(sorted(missing))}")
        return df.select(
            F.lit(name).alias("dim_name"),
            F.col(quoted(id_column)).cast("bigint").alias("label_id"),
            F.col(quoted(key_column)).cast("string").alias("label_text"),
        )

    return build_survey_dimensions(
        materialize(union_all(map(read_labels, DIMENSION_NAMES)))
    )


def load_all_facts(
    warehouse: Warehouse, raw_dfs: Mapping[str, DataFrame], dimensions: DimensionLookup
) -> None:
    """Append the facts of several surveys concurrently. ``raw_dfs`` is keyed by survey name."""

    def load_survey(name: str) -> None:
        load_facts(warehouse, SURVEYS[name], raw_dfs[name], dimensions)

    run_concurrently(warehouse.spark, load_survey, raw_dfs)


def aggregate_by_label(warehouse: Warehouse) -> DataFrame:
    """Return the fact row count and total market value per survey, dimension and label id."""

    def aggregate_survey(survey: SurveySpec) -> DataFrame:
        unpivoted = (
            fact_table(warehouse, survey)
            .read()
            .unpivot(_VALUE_COLUMN, survey.labels, "dim_name", "label_id")
        )
        return unpivoted.groupBy(
            F.lit(survey.name).alias("survey"), "dim_name", "label_id"
        ).agg(F.count("*").alias("fact_rows"), F.sum(_VALUE_COLUMN).alias("value_rs"))

    return union_all(map(aggregate_survey, SURVEYS.values()))


def aggregate_by_season(warehouse: Warehouse, dimensions: DimensionLookup) -> DataFrame:
    """Return the fact row count and total market value per ``survey`` and ``safra`` year."""
    facts = union_all(
        fact_table(warehouse, survey)
        .read()
        .select(F.lit(name).alias("survey"), "safra", _VALUE_COLUMN)
        for name, survey in SURVEYS.items()
    )
    return (
        dimensions.decode(facts, ["safra"])
        .groupBy("survey", to_int("safra").alias("safra"))
        .agg(F.count("*").alias("fact_rows"), F.sum(_VALUE_COLUMN).alias("value_rs"))
    )


def repair_ambiguous_labels(warehouse: Warehouse) -> None:
    """Deduplicate ``label_table`` to one id per label and delete facts that reference retired ids.

    The smallest id is kept, unless the label has its dimension's default id. Each raw row produced
    one fact per combination of ids, so exactly one remains and the raw tables aren't needed. The
    label table is written last, so rerunning completes an interrupted repair. Once a repair has
    completed, further runs are no-ops.
    """
    labels = label_table(warehouse).read()
    join_keys = ["dim_name", "label_id"]
    retired = materialize(_find_duplicate_label_ids(build_survey_dimensions(labels)))
    if retired.isEmpty():
        return
    retired_survey_ids = retired.where(F.col("dim_name").isin(DIMENSION_NAMES))
    affected_dims = retired_survey_ids.agg(F.collect_set("dim_name")).first()[0]

    writes = []
    for survey in SURVEYS.values():
        table = fact_table(warehouse, survey)
        dim_names = [n for n in survey.labels if n in affected_dims]
        if dim_names and table.exists():
            facts = table.read()
            for name in dim_names:
                ids = retired.where(F.col("dim_name") == name).select(
                    F.col("label_id").alias(name)
                )
                facts = facts.join(ids, name, "left_anti")
            writes.append(PendingWrite(table, facts, "replace"))
    retired_table = retired_ids_table(warehouse).create(retired.schema)
    writes.append(
        PendingWrite(
            retired_table, retired.join(retired_table.read(), join_keys, "left_anti")
        )
    )
    writes.append(
        PendingWrite(
            label_table(warehouse),
            labels.join(retired, join_keys, "left_anti"),
            "replace",
        )
    )
    write_all(writes)


def _find_duplicate_label_ids(dimensions: DimensionLookup) -> DataFrame:
    dim_name = F.col("dim_name")
    label_id = F.col("label_id")
    default_id = F.coalesce(
        *[F.when(dim_name == dim, id_) for dim, id_ in DEFAULT_IDS.items()]
    )
    survivor_id = F.min_by(
        label_id, F.struct(~label_id.eqNullSafe(default_id), label_id)
    )
    keyed_df = dimensions.labels.withColumn(
        "key", dimensions.key(dim_name, F.col("label_text"))
    )
    id_mapping = with_group_aggregates(
        keyed_df.dropna(), ["dim_name", "key"], survivor_id.alias("survivor_id")
    )
    return id_mapping.where("label_id <> survivor_id").select(
        "dim_name", "label_id", "survivor_id"
    )
