"""Approximate reports. Each runs in a single pass and shuffles only a bounded sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import safe_divide
from celeiro.plans.markets.structure import REAIS_PER_VALUE_UNIT, VALUE
from celeiro.plans.surveys.spec import select_valid_rows

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REACH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Bounds the error in an outlet's count to 0.035% of the season's rows.
MAX_TRACKED_OUTLETS = 10_000


def estimate_reach(market: DataFrame) -> DataFrame:
    """Estimate distinct municipalities per subsegment, by season and overall (null season)."""
    hll_sketch = F.hll_sketch_agg("cod_ibge", REACH_PRECISION)
    keys = ["subsegmento", "safra"]
    season_sketches = (
        select_valid_rows(market, integers=["safra", "cod_ibge"], texts=["subsegmento"])
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"), hll_sketch.alias("seen"))
    )
    return season_sketches.groupingSets([keys, ["subsegmento"]], *keys).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("municipalities"),
    )


def estimate_cost_quantiles(market: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of reais per treated hectare, by season, crop and category."""
    cost = safe_divide(VALUE, "area") * REAIS_PER_VALUE_UNIT
    percentiles = F.percentile_approx(cost, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    label_cols = ["cultura", "categoria"]
    return (
        select_valid_rows(
            market, integers=["safra"], texts=label_cols, numbers=["area", VALUE]
        )
        .where((F.col("area") > 0) & (F.col(VALUE) > 0))
        .groupBy("safra", *label_cols)
        .agg(
            F.count("*").alias("row_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
    )


def estimate_frequent_outlets(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every outlet that appears in at least ``share`` of a season's rows.

    The threshold is set to 75% of ``share`` so that sketch error can't cause false negatives. The
    result may therefore include outlets slightly below ``share``.
    """
    threshold = 0.75 * share
    top_outlets = F.expr(
        f"approx_top_k(idlocal_compra, {int(2 / threshold)}, {MAX_TRACKED_OUTLETS})"
    )
    return (
        select_valid_rows(purchases, integers=["safra", "idlocal_compra"])
        .groupBy("safra")
        .agg(F.count("*").alias("season_rows"), top_outlets.alias("leaders"))
        .select("safra", "season_rows", F.inline("leaders").alias("outlet", "mentions"))
        .where(F.col("mentions") >= threshold * F.col("season_rows"))
        .select("safra", "outlet", "season_rows", "mentions")
    )
