"""Aggregations over the encoded fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import safe_divide
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import any_of

ROLLUP_LEVELS = ["safra", "categoria", "cultura", "regiao"]
WEIGHTED_MEASURES = ["adocao", "aplicacoes", "custo_rs", "dose_ha"]
_SUM_COLUMNS = {
    "area": "area",
    "value_rs": "valor_de_mercado_mi_rs",
    "value_usd": "valor_de_mercado_mi_usd",
}


def roll_up_market(facts: DataFrame, dimensions: DimensionLookup) -> DataFrame:
    """Aggregate by label at every ``level``, from all of ``ROLLUP_LEVELS`` to the grand total.

    Facts are pre-aggregated to one row per municipality and finest-grained group, then decoded.
    Each municipality is flagged once per group it appears in, which makes the distinct count
    additive. The rollup therefore expands only the finest-grained totals to the five levels.
    """
    pre_aggregated = facts.groupBy(*ROLLUP_LEVELS, "cod_ibge").agg(
        F.count("*").alias("fact_rows"),
        *[F.sum(measure).alias(alias) for alias, measure in _SUM_COLUMNS.items()],
    )
    first_row_flags = _build_first_row_flags()
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("fact_rows", *first_row_flags, *_SUM_COLUMNS)
    ]
    group_totals = (
        dimensions.decode(pre_aggregated, ROLLUP_LEVELS)
        .withColumns(first_row_flags)
        .groupBy(*ROLLUP_LEVELS)
        .agg(*sum_exprs)
    )
    level = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    return (
        group_totals.rollup(*ROLLUP_LEVELS)
        .agg(level.alias("level"), *sum_exprs)
        .withColumn("municipalities", F.get(F.array(*first_row_flags), "level"))
        .select("level", *ROLLUP_LEVELS, "fact_rows", "municipalities", *_SUM_COLUMNS)
    )


def compute_weighted_indicators(facts: DataFrame) -> DataFrame:
    """Compute area-weighted means. A null measure contributes neither value nor weight to its mean."""
    area = F.col("area")
    weighted_means = [
        safe_divide(
            F.sum(F.col(measure).cast("double") * area.cast("double")),
            F.sum(F.when(F.isnotnull(measure), area)),
        ).alias(measure)
        for measure in WEIGHTED_MEASURES
    ]
    return (
        facts.where(area > 0)
        .groupBy("safra", "cultura", "regiao", "categoria")
        .agg(
            F.count("*").alias("fact_rows"), F.sum(area).alias("area"), *weighted_means
        )
    )


def _build_first_row_flags() -> dict[str, Column]:
    """Build a 0/1 flag per level, starting at level 0, for a municipality's first row in each group."""
    # A municipality has one row per label combination, which bounds the window partition size.
    window = Window.partitionBy("cod_ibge").orderBy(*ROLLUP_LEVELS)
    change_flags = [
        ~F.lag(name).over(window).eqNullSafe(F.col(name))
        for name in ("cod_ibge", *ROLLUP_LEVELS)
    ]
    return {
        f"first_at_{level}": (
            F.isnotnull("cod_ibge") & any_of(change_flags[: level + 1])
        ).cast("int")
        for level in range(len(change_flags))
    }
