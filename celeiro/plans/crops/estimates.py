"""Grain production estimates: revision tracking and downscaling to municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import subtract_decimals, safe_divide, to_int, to_number
from celeiro.operators.relational import (
    splittable,
    with_columns_no_pushdown,
    with_group_aggregates,
)
from celeiro.runtime import checkpoint
from celeiro.sources.delimited import read_deliveries

ESTIMATE_KEYS = ["ano", "cd_micro", "produto"]


def estimate_revisions(deliveries: DataFrame) -> DataFrame:
    """Return each estimate's value per ``rodada``, its change from the prior one, and ``is_final``.

    Later files supersede earlier ones, so each value comes from the latest file that contains it.
    """
    required_columns = [*ESTIMATE_KEYS, "rodada", "producao_mil_t"]
    files = read_deliveries(deliveries.where(F.col("source_name") == "crop_grain"))
    records = files.select(
        {name: name for name in required_columns}, "received_at", "file_id"
    )
    typed_columns = {
        "ano": to_int("ano"),
        "produto": F.trim("produto"),
        "rodada": to_int("rodada"),
        "producao_mil_t": to_number("producao_mil_t"),
    }
    latest_value = F.max(F.struct("received_at", "file_id", "producao_mil_t"))[
        "producao_mil_t"
    ]
    revision_window = Window.partitionBy(*ESTIMATE_KEYS).orderBy("rodada")
    return (
        with_columns_no_pushdown(records, typed_columns)
        .dropna(subset=required_columns)
        .groupBy(*ESTIMATE_KEYS, "rodada")
        .agg(latest_value.alias("producao_mil_t"))
        .withColumn(
            "change",
            subtract_decimals(
                "producao_mil_t", F.lag("producao_mil_t").over(revision_window)
            ),
        )
        .withColumn("is_final", F.lead("rodada").over(revision_window).isNull())
    )


def downscale(
    estimates: DataFrame, planted_areas: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Allocate micro-region estimates to municipalities, weighted by prior-year planted area.

    If no municipality has a planted area, the estimate is kept as one row with a null ``cod_ibge``,
    so the rows always sum to the published total.
    """
    region_lookup = municipalities.groupBy(to_int("cd_mun").alias("cod_ibge")).agg(
        F.min("cd_micro").alias("cd_micro")
    )
    areas = checkpoint(
        planted_areas.join(splittable(region_lookup), "cod_ibge").select(
            F.try_add("safra", F.lit(1)).alias("ano"),
            "cd_micro",
            F.col("cultura").alias("produto"),
            "cod_ibge",
            "planted_ha",
        )
    )
    areas_with_totals = with_group_aggregates(
        areas, ESTIMATE_KEYS, F.sum("planted_ha").alias("region_ha")
    )
    share = F.coalesce(safe_divide("planted_ha", "region_ha"), F.lit(1.0))
    return estimates.join(areas_with_totals, ESTIMATE_KEYS, "left").select(
        *ESTIMATE_KEYS,
        "cod_ibge",
        share.alias("share"),
        (F.col("producao_mil_t").cast("double") * share).alias("producao_mil_t"),
    )
