"""Data mart of survey totals and official statistics, with one row per municipality and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import DECIMAL_TYPE, to_int
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import union_all
from celeiro.warehouse import Table, Warehouse

_KEY_COLUMNS = ["cod_ibge", "year"]
_SUM_COLUMNS = ["market_rs", "purchase_rs", "planted_ha", "animal_value"]


def mart_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of ``build_mart``."""
    return warehouse.table("marts", "municipality_years")


def build_mart(
    market_facts: DataFrame,
    purchase_facts: DataFrame,
    dimensions: DimensionLookup,
    planted: DataFrame,
    livestock: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Aggregate market, purchase, planted area and livestock metrics by municipality and year.

    The sources are unioned and aggregated together, which needs one shuffle instead of one per
    full outer join. Codes missing from the register are kept, with a null name.
    """

    def select_survey_values(facts: DataFrame, value_column: str) -> DataFrame:
        decoded = dimensions.decode(
            facts.select("cod_ibge", "safra", "valor_de_mercado_mi_rs"), ["safra"]
        )
        return (
            decoded.withColumn("safra", to_int("safra"))
            .toDF(*_KEY_COLUMNS, value_column)
            .dropna()
        )

    metric_dfs = [
        select_survey_values(market_facts, "market_rs"),
        select_survey_values(purchase_facts, "purchase_rs"),
        planted.select("cod_ibge", F.col("safra").alias("year"), "planted_ha"),
        _aggregate_livestock_metrics(livestock),
    ]
    municipality_names = register.groupBy(to_int("cd_mun").alias("cod_ibge")).agg(
        F.min("nm_mun").alias("nm_mun"), F.min("uf").alias("uf")
    )
    return (
        union_all(metric_dfs)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.min("herd").alias("herd"),
        )
        .join(municipality_names, "cod_ibge", "left")
        .select(
            *_KEY_COLUMNS,
            "nm_mun",
            "uf",
            *_SUM_COLUMNS,
            "herd.main_herd",
            "herd.main_herd_head",
        )
    )


def _aggregate_livestock_metrics(livestock: DataFrame) -> DataFrame:
    """Return each type's ``animal_value``, or a ``herd`` struct that sorts largest herd first."""
    amounts = (
        livestock.where(F.col("dataset").isin("herd", "value"))
        .select(to_int("cd_mun"), to_int("ref_year"), "dataset", "type_name", "amount")
        .toDF(*_KEY_COLUMNS, "dataset", "type_name", "amount")
        .dropna()
        .groupBy(*_KEY_COLUMNS, "dataset", "type_name")
        .agg(F.max("amount").alias("amount"))
    )
    amount = F.col("amount")
    is_herd = F.col("dataset") == "herd"
    herd = F.struct(
        -amount.cast(DECIMAL_TYPE),
        F.col("type_name").alias("main_herd"),
        amount.alias("main_herd_head"),
    )
    return amounts.select(
        *_KEY_COLUMNS,
        F.when(~is_herd, amount.cast(DECIMAL_TYPE)).alias("animal_value"),
        F.when(is_herd, herd).alias("herd"),
    )
