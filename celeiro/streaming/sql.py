"""DuckDB SQL for the expected output of each streaming query after all input is processed."""

from celeiro.plans.livestock.sql import RESULTS_CTE
from celeiro.plans.sql import CELL_KEY, integer, number
from celeiro.plans.surveys.spec import MARKET
from celeiro.plans.surveys.sql import build_facts_sql

MARKET_FACTS_BY_ROW = build_facts_sql(MARKET, "row_id")

MARKET_TOTALS = f"""
SELECT safra, cod_ibge, cultura, count(*) AS row_count, sum({number("area")}) AS area,
    sum({number("valor_de_mercado_mi_rs")}) AS value_rs, max(uploaded_at) AS last_uploaded_at
FROM (
    SELECT * REPLACE ({integer("safra")} AS safra, {integer("cod_ibge")} AS cod_ibge)
    FROM market_survey
)
WHERE safra IS NOT NULL AND cod_ibge IS NOT NULL AND cultura IS NOT NULL
GROUP BY ALL
"""

CELLS_WITH_FIRST_SEEN = f"""
SELECT {CELL_KEY}, first(v ORDER BY extracted_at DESC, v DESC) AS v,
    max(extracted_at) AS extracted_at, min(extracted_at) AS first_extracted_at
FROM cube_cells GROUP BY ALL
"""

LIVESTOCK_BY_RESPONSE = f"""
WITH {RESULTS_CTE}
SELECT response_id, cd_mun AS code, ref_year::VARCHAR AS year, type_name AS type_of_herd, value
FROM usable WHERE dataset = 'herd' AND ref_year IS NOT NULL
"""

HOURLY_HEALTH = """
SELECT dataset, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS attempts, count(*) - count(http_status) AS timeouts,
    count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND json_valid(body_text) IS NOT TRUE) AS bad_bodies,
    count(*) FILTER (http_status = 200 AND json_valid(body_text)) AS good,
    (attempts - good) / attempts AS failure_rate
FROM api_responses GROUP BY dataset, hour_start
"""
