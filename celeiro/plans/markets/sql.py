"""DuckDB reference SQL for the exact market queries."""

from celeiro.plans.sql import PLANTED_CTE, integer, number
from celeiro.plans.surveys.sql import INDICATOR_FACTS, MARKET_FACTS


def typed(table: str, columns: str) -> str:
    """Build a subquery of typed survey rows with no nulls in ``columns``; ``rs`` is the market value."""
    return f"""(
        FROM (
            SELECT {columns} FROM (
                SELECT * REPLACE ({integer("safra")} AS safra, {integer("cod_ibge")} AS cod_ibge,
                    {number("area")} AS area), {number("valor_de_mercado_mi_rs")} AS rs
                FROM {table}
            )
        ) WHERE COLUMNS(*) IS NOT NULL)"""


def build_value_sum_sql(keys: str, table: str = "market_survey") -> str:
    """Build a subquery that sums the market value as ``value_rs``, grouped by ``keys``."""
    return f"(SELECT {keys}, sum(rs) AS value_rs FROM {typed(table, f'{keys}, rs')} GROUP BY ALL)"


def _label(name: str) -> str:
    return f"""(
        SELECT label_text FROM dimension_labels WHERE dim_name = '{name}' AND label_id = f.{name}
    ) AS {name}"""


def _build_weighted_avg_sql(measure: str) -> str:
    return f"weighted_avg({measure}::DOUBLE, area::DOUBLE) AS {measure}"


def _build_raking_sql(relation: str, sweeps: int) -> str:
    for margin, target in [
        ("cod_ibge", "municipal_ha"),
        ("cultura", "crop_ha"),
    ] * sweeps:
        scaled_expr = f"ha * {target} / sum(ha) OVER (PARTITION BY safra, {margin})"
        relation = f"(SELECT * REPLACE ({scaled_expr} AS ha) FROM {relation})"
    return relation


_CROP_VALUES = build_value_sum_sql("safra, cod_ibge, cultura")

MARKET_TOTALS_BY_LEVEL = f"""
WITH decoded AS (
    SELECT * REPLACE ({", ".join(map(_label, ["safra", "categoria", "cultura", "regiao"]))})
    FROM ({MARKET_FACTS}) f
)
SELECT (4 - bit_count(grouping(safra, categoria, cultura, regiao)))::INTEGER AS level,
    safra, categoria, cultura, regiao, count(*) AS fact_rows,
    count(DISTINCT cod_ibge) AS municipalities, sum(area) AS area,
    sum(valor_de_mercado_mi_rs) AS value_rs, sum(valor_de_mercado_mi_usd) AS value_usd
FROM decoded GROUP BY ROLLUP (safra, categoria, cultura, regiao) HAVING count(*) > 0
"""

WEIGHTED_INDICATORS = f"""
SELECT safra, cultura, regiao, categoria, count(*) AS fact_rows, sum(area) AS area,
    {", ".join(map(_build_weighted_avg_sql, ["adocao", "aplicacoes", "custo_rs", "dose_ha"]))}
FROM ({INDICATOR_FACTS}) WHERE area > 0 GROUP BY safra, cultura, regiao, categoria
"""

SEGMENT_SHARES = f"""
WITH segments AS {build_value_sum_sql("safra, regiao, cultura, segmento_agrupado")}
SELECT segments.*,
    value_rs::DOUBLE / nullif(sum(value_rs) OVER (PARTITION BY safra, regiao, cultura), 0) AS share,
    previous_rs, (value_rs - previous_rs)::DOUBLE / nullif(previous_rs, 0) AS growth
FROM segments
LEFT JOIN (
    SELECT safra::BIGINT + 1 AS safra, regiao, cultura, segmento_agrupado, value_rs AS previous_rs
    FROM segments
) USING (safra, regiao, cultura, segmento_agrupado)
"""

LARGEST_MARKETS = f"""
SELECT safra, cultura, (row_number() OVER ranked)::INTEGER AS rank, cod_ibge,
    (SELECT min(nm_mun) FROM municipalities WHERE {integer("cd_mun")} = cod_ibge) AS nm_mun,
    value_rs,
    (sum(value_rs) OVER ranked)::DOUBLE / nullif(sum(value_rs) OVER market, 0) AS cumulative_share
FROM {_CROP_VALUES}
WINDOW market AS (PARTITION BY safra, cultura),
    ranked AS (PARTITION BY safra, cultura ORDER BY value_rs DESC, cod_ibge)
QUALIFY rank <= 10
"""

_PURCHASES_SUBQUERY = (
    f"(SELECT *, {integer('idlocal_compra')} AS outlet FROM purchase_survey)"
)

OUTLET_CONCENTRATION = f"""
WITH sales AS (
    SELECT safra, cod_ibge, outlet, sum(rs) AS sold,
        sold::DOUBLE / sum(sum(rs)) OVER (PARTITION BY safra, cod_ibge) AS share
    FROM {typed(_PURCHASES_SUBQUERY, "safra, cod_ibge, outlet, rs")}
    WHERE rs > 0 GROUP BY safra, cod_ibge, outlet
)
SELECT safra, cod_ibge, sum(sold) AS value_rs, count(*) AS outlets,
    first(outlet ORDER BY sold DESC, outlet) AS top_outlet, max(share) AS top_share,
    sum(share * share) AS concentration
FROM sales GROUP BY ALL
"""

TOP_COMPETITORS = f"""
WITH sales AS (
    SELECT safra, cod_ibge, categoria, outlet, sum(rs) AS sold,
        sum(sum(rs)) OVER (PARTITION BY safra, outlet) AS total
    FROM {typed(_PURCHASES_SUBQUERY, "safra, cod_ibge, categoria, outlet, rs")}
    WHERE rs > 0 GROUP BY safra, cod_ibge, categoria, outlet
), pairs AS (
    SELECT safra, a.outlet, a.total, b.outlet AS rival, count(*) AS shared_markets,
        sum(least(a.sold, b.sold)) AS contested_rs
    FROM sales a JOIN sales b USING (safra, cod_ibge, categoria)
    WHERE a.outlet <> b.outlet GROUP BY ALL
)
SELECT safra, outlet,
    row_number() OVER (PARTITION BY safra, outlet ORDER BY contested_rs DESC, rival)::INT AS rank,
    rival, shared_markets, contested_rs, contested_rs::DOUBLE / total::DOUBLE AS overlap
FROM pairs QUALIFY rank <= 3
"""

SURVEY_GAPS = f"""
SELECT safra, cod_ibge, categoria, m.value_rs AS market_rs, p.value_rs AS purchase_rs,
    coalesce(market_rs, 0) - coalesce(purchase_rs, 0) AS gap_rs,
    CASE WHEN market_rs IS NULL THEN 'purchase' WHEN purchase_rs IS NULL THEN 'market'
        ELSE 'both' END AS found_in
FROM {build_value_sum_sql("safra, cod_ibge, categoria")} m
FULL JOIN {build_value_sum_sql("safra, cod_ibge, categoria", "purchase_survey")} p
    USING (safra, cod_ibge, categoria)
"""

SPENDING_PER_HECTARE = f"""
WITH {PLANTED_CTE}
SELECT m.*, p.safra AS area_year, planted_ha, value_rs::DOUBLE * 1e6 / planted_ha AS reais_per_ha
FROM {_CROP_VALUES} m
ASOF LEFT JOIN planted p ON p.cod_ibge = m.cod_ibge AND p.cultura = m.cultura AND m.safra >= p.safra
"""

UNSURVEYED_MARKETS = f"""
WITH {PLANTED_CTE}, surveyed AS {_CROP_VALUES},
rates AS (
    SELECT safra, cultura, sum(value_rs)::DOUBLE / sum(planted_ha) AS rate
    FROM planted JOIN surveyed USING (safra, cod_ibge, cultura) GROUP BY ALL
)
SELECT planted.*, planted_ha * rate AS estimated_rs
FROM planted ANTI JOIN surveyed USING (safra, cod_ibge, cultura)
LEFT JOIN rates USING (safra, cultura)
"""

CALIBRATED_AREAS = f"""
WITH {PLANTED_CTE},
start AS (
    SELECT safra, cod_ibge, cultura, municipal_ha, crop_ha, sum(area) AS survey_ha,
        sum(area)::DOUBLE AS ha
    FROM {typed("market_survey", "safra, cod_ibge, cultura, area")}
    JOIN (SELECT safra, cod_ibge, sum(planted_ha) AS municipal_ha FROM planted GROUP BY ALL)
        USING (safra, cod_ibge)
    JOIN (SELECT safra, cultura, sum(planted_ha) AS crop_ha FROM planted GROUP BY ALL)
        USING (safra, cultura)
    WHERE area > 0 GROUP BY ALL
)
SELECT safra, cod_ibge, cultura, survey_ha, ha AS calibrated_ha, ha / survey_ha AS weight
FROM {_build_raking_sql("start", sweeps=10)}
"""

# Exact baselines for the approximate queries.
EXACT_REACH = f"""
SELECT subsegmento, safra, count(*) AS row_count, count(DISTINCT cod_ibge) AS municipalities
FROM {typed("market_survey", "subsegmento, safra, cod_ibge")} GROUP BY subsegmento, ROLLUP (safra)
"""

SORTED_COSTS = f"""
SELECT safra, cultura, categoria, list_sort(list(rs::DOUBLE * 1e6 / area)) AS costs
FROM {typed("market_survey", "safra, cultura, categoria, area, rs")}
WHERE area > 0 AND rs > 0 GROUP BY ALL
"""

OUTLET_MENTIONS = f"""
SELECT safra, outlet, (sum(count(*)) OVER (PARTITION BY safra))::BIGINT AS season_rows,
    count(*) AS mentions
FROM {typed(_PURCHASES_SUBQUERY, "safra, outlet")} GROUP BY safra, outlet
"""
