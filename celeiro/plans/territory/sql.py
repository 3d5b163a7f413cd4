"""DuckDB SQL equivalents of the municipality queries."""

from celeiro.plans.sql import CODES_CTE, PLANTED_CTE, integer
from celeiro.plans.surveys.spec import MARKET, PURCHASE, SurveySpec
from celeiro.plans.surveys.sql import build_facts_sql

LISTED_IDS = """
WITH documents AS MATERIALIZED (
    SELECT file_id, TRY(decode(file_bytes)) AS document
    FROM source_files WHERE source_name = 'municipality_list' AND json_valid(document)
),
entries AS (SELECT file_id, unnest(json_extract(document, '$[*]')) AS entry FROM documents)
SELECT file_id,
    if(json_type(entry, '$.id') LIKE '%BIGINT', TRY_CAST(entry ->> '$.id' AS BIGINT), NULL) AS id
FROM entries
QUALIFY bool_and(json_type(entry) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_id)
"""

COMPARABLE_AREAS = f"""
WITH RECURSIVE {CODES_CTE},
links(a, b) AS (
    SELECT cd_mun, parent_cd_mun FROM municipalities
    UNION SELECT parent_cd_mun, cd_mun FROM municipalities
),
reached(cd_mun, other) AS (
    SELECT cd_mun, cd_mun FROM codes
    UNION SELECT cd_mun, b FROM reached JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT cd_mun, min(other) AS area_code, count(*) OVER (PARTITION BY min(other)) AS members
FROM reached GROUP BY cd_mun
"""

PLANTED_BY_COMPARABLE_AREA = f"""
WITH {PLANTED_CTE}, areas AS ({COMPARABLE_AREAS})
SELECT coalesce(known, cod_ibge::VARCHAR) AS area_code, safra, cultura,
    count(*) AS municipalities, sum(planted_ha) AS planted_ha
FROM planted
LEFT JOIN (SELECT {integer("cd_mun")} AS cod_ibge, min(area_code) AS known FROM areas GROUP BY ALL)
    USING (cod_ibge)
GROUP BY ALL
"""

UNREGISTERED_CODES = f"""
WITH used(table_name, written) AS (
    SELECT 'market_survey', cod_ibge FROM market_survey
    UNION ALL SELECT 'purchase_survey', cod_ibge FROM purchase_survey
    UNION ALL SELECT 'indicator_survey', cod_ibge FROM indicator_survey
    UNION ALL SELECT 'stored_livestock', cd_mun FROM stored_livestock
    UNION ALL SELECT 'cube_cells', d1c FROM cube_cells WHERE nc = '6'
)
SELECT table_name, code, count(*) AS row_count
FROM (SELECT table_name, {integer("written")} AS code FROM used WHERE code IS NOT NULL)
ANTI JOIN municipalities ON code = {integer("cd_mun")}
GROUP BY ALL
"""


def _build_yearly_value_sql(survey: SurveySpec) -> str:
    return f"""(
        SELECT cod_ibge, year, sum(valor_de_mercado_mi_rs) AS {survey.name}_rs
        FROM ({build_facts_sql(survey, integer("safra") + " AS year")}) GROUP BY ALL)"""


METRICS_BY_MUNICIPALITY_AND_YEAR = f"""
WITH {PLANTED_CTE},
areas AS (SELECT cod_ibge, safra AS year, sum(planted_ha) AS planted_ha FROM planted GROUP BY ALL),
amounts AS (
    SELECT dataset, {integer("cd_mun")} AS cod_ibge, {integer("ref_year")} AS year, type_name,
        max(amount) AS amount
    FROM stored_livestock WHERE type_name IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
animals AS (
    SELECT cod_ibge, year, sum(amount::DECIMAL(38, 10)) FILTER (dataset = 'value') AS animal_value,
        first(type_name ORDER BY amount DESC, type_name) FILTER (dataset = 'herd') AS main_herd,
        max(amount) FILTER (dataset = 'herd') AS main_herd_head
    FROM amounts GROUP BY ALL
),
places AS (
    SELECT {integer("cd_mun")} AS cod_ibge, min(nm_mun) AS nm_mun, min(uf) AS uf
    FROM municipalities GROUP BY ALL
)
SELECT cod_ibge, year, nm_mun, uf, market_rs, purchase_rs, planted_ha, animal_value, main_herd,
    main_herd_head
FROM {_build_yearly_value_sql(MARKET)} FULL JOIN {_build_yearly_value_sql(PURCHASE)} USING (cod_ibge, year)
FULL JOIN areas USING (cod_ibge, year) FULL JOIN animals USING (cod_ibge, year)
LEFT JOIN places USING (cod_ibge)
WHERE cod_ibge IS NOT NULL AND year IS NOT NULL
    AND coalesce(market_rs, purchase_rs, planted_ha, animal_value, main_herd_head) IS NOT NULL
"""
