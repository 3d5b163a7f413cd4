"""DuckDB SQL reference implementations of the cube queries."""

from celeiro.plans.cubes.load import FIELD_COLUMNS
from celeiro.plans.service.sql import FETCH_OUTCOMES
from celeiro.plans.sql import (
    RESPONSES_CTE,
    CELL_KEY,
    CODES_CTE,
    CURRENT_CELLS_CTE,
    MARKER_LIST,
    TERMS_CTE,
    integer,
    number,
)

_CODED_ROW_COLUMNS = "dataset, extracted_at, nc, d1c, d2c, d3c, d4c, d5c, d6c, d7c, v"

_FETCHED_SQL = f"""{CODES_CTE}, {RESPONSES_CTE},
answered AS (
    SELECT dataset, cd_mun, json_extract(body_text, '$[*]') AS entries
    FROM answers SEMI JOIN codes USING (cd_mun) SEMI JOIN cube_catalog USING (dataset)
    WHERE ref_year IS NULL AND json_type(body_text) = 'ARRAY'
        AND len([e FOR e IN entries IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0
),
fetched AS (
    SELECT dataset, {", ".join(f"entry ->> '{f}' AS {c}" for f, c in FIELD_COLUMNS.items())}
    FROM (SELECT dataset, unnest(entries) AS entry FROM answered)
)"""

CUBE_REQUESTS = f"""
WITH {CODES_CTE}
SELECT dataset, cd_mun, 'rawdata_' || dataset AS target_table,
    concat('https://stats.invalid/t/', table_code, '/n6/', cd_mun, '/v/', variable_list,
        '/p/2016:2022/c', classification, '/', category_list) AS url
FROM (SELECT *, unnest(['cube_crops', 'cube_animals', 'cube_timber']) AS dataset FROM codes)
JOIN cube_catalog USING (dataset)
"""

LOADED_CUBES = (
    f"WITH {_FETCHED_SQL} FROM fetched WHERE {integer('cd_year')} BETWEEN 2016 AND 2022"
)

RELOADED_CUBES = f"""
WITH {_FETCHED_SQL},
complete AS (
    SELECT dataset FROM cube_catalog LEFT JOIN answered USING (dataset)
    GROUP BY dataset HAVING count(cd_mun) = (SELECT count(*) FROM codes)
)
SELECT *, true AS reloaded FROM fetched SEMI JOIN complete USING (dataset)
UNION ALL
SELECT dataset, {", ".join(FIELD_COLUMNS)}, false
FROM cube_cells SEMI JOIN cube_catalog USING (dataset) ANTI JOIN complete USING (dataset)
WHERE nc = '6'
"""

REQUEST_STATUSES = f"""
WITH {_FETCHED_SQL},
asked AS (SELECT dataset, unnest((SELECT list(cd_mun) FROM codes)) AS cd_mun FROM cube_catalog)
SELECT dataset, cd_mun,
    CASE WHEN len(entries) > 0 THEN 'answered' WHEN len(entries) = 0 THEN 'empty'
        WHEN o.status = 'ok' THEN 'malformed' ELSE 'failed' END AS status,
    coalesce(attempts, 0) AS attempts, http_status, len(entries)::INTEGER AS record_count
FROM asked LEFT JOIN answered USING (dataset, cd_mun)
LEFT JOIN (FROM ({FETCH_OUTCOMES}) WHERE ref_year IS NULL) o USING (dataset, cd_mun)
"""

REGISTERED_ROWS = f"""
SELECT {_CODED_ROW_COLUMNS} FROM cube_cells WHERE nc = '6' AND d1c IN (SELECT cd_mun FROM municipalities)
"""

CATALOGUED_ROWS = f"""
SELECT {_CODED_ROW_COLUMNS} FROM cube_cells JOIN cube_catalog USING (dataset)
WHERE list_contains(string_split(variable_list, ','), d3c)
    AND (category_list = 'all' OR list_contains(string_split(category_list, ','), d4c))
"""

ROWS_BY_PERIOD = f"""
WITH dated AS (SELECT {_CODED_ROW_COLUMNS}, {integer("d2c")} AS y FROM cube_cells)
SELECT '2022' AS period, {_CODED_ROW_COLUMNS} FROM dated WHERE y = 2022
UNION ALL SELECT '2017,2020,2022', {_CODED_ROW_COLUMNS} FROM dated WHERE y IN (2017, 2020, 2022)
UNION ALL SELECT '2016:2022', {_CODED_ROW_COLUMNS} FROM dated WHERE y BETWEEN 2016 AND 2022
UNION ALL SELECT '2000,2007:2020', {_CODED_ROW_COLUMNS} FROM dated WHERE y = 2000 OR y BETWEEN 2007 AND 2020
UNION ALL SELECT 'all', {_CODED_ROW_COLUMNS} FROM dated
"""

EARLIEST_AND_LATEST_ROWS = f"""
WITH dated AS (SELECT {_CODED_ROW_COLUMNS}, {integer("d2c")} AS y FROM cube_cells WHERE y IS NOT NULL)
SELECT 'first 2' AS period, {_CODED_ROW_COLUMNS} FROM dated
QUALIFY dense_rank() OVER (PARTITION BY dataset ORDER BY y) <= 2
UNION ALL
SELECT 'last 3', {_CODED_ROW_COLUMNS} FROM dated
QUALIFY dense_rank() OVER (PARTITION BY dataset ORDER BY y DESC) <= 3
"""

TRANSLATED_ROWS = f"""
WITH {TERMS_CTE}
SELECT dataset, extracted_at, d1c AS cod_ibge, d2c AS cd_year,
    coalesce((SELECT english FROM terms WHERE term = mn), mn) AS unit,
    coalesce((SELECT english FROM terms WHERE term = d3n), d3n) AS nm_variable,
    coalesce((SELECT english FROM terms WHERE term = d4n), d4n) AS nm_category,
    if(v IN {MARKER_LIST}, 0, {number("v")}) AS value, if(v IN {MARKER_LIST}, v, NULL) AS marker
FROM cube_cells
"""

LATEST_VALUES = (
    f"WITH {CURRENT_CELLS_CTE} SELECT {CELL_KEY}, v, extracted_at FROM current_cells"
)

VALUE_HISTORY = f"""
WITH changes AS (
    FROM (SELECT {CELL_KEY}, extracted_at, max(v) AS v FROM cube_cells GROUP BY ALL)
    WINDOW w AS (PARTITION BY {CELL_KEY} ORDER BY extracted_at)
    QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w
)
SELECT {CELL_KEY}, (row_number() OVER w)::INTEGER AS version, v, extracted_at AS valid_from,
    lead(extracted_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY {CELL_KEY} ORDER BY extracted_at)
"""

TOTALS_RECONCILIATION = f"""
WITH {CURRENT_CELLS_CTE},
figures AS (SELECT *, {number("v")} AS figure FROM current_cells),
regions AS (SELECT cd_mun, min(cd_micro) AS cd_micro FROM municipalities GROUP BY cd_mun),
municipal AS (FROM figures JOIN regions ON cd_mun = d1c WHERE nc = '6')
SELECT t.dataset, t.d1c, t.d2c, t.d3c, t.d4c, t.d5c, t.d6c, t.d7c, t.figure AS published,
    coalesce(sum(m.figure), 0) AS summed, max(t.figure) - coalesce(sum(m.figure), 0) AS gap,
    count(m.d1c) AS members, count(m.d1c) - count(m.figure) AS withheld
FROM figures t
LEFT JOIN municipal m ON m.cd_micro = t.d1c AND m.dataset = t.dataset
    AND {" AND ".join(f"m.d{n}c IS NOT DISTINCT FROM t.d{n}c" for n in range(2, 8))}
WHERE t.nc = '9'
GROUP BY ALL
"""

YEAR_GAPS = f"""
WITH present AS (
    SELECT DISTINCT dataset, d1c, {integer("d2c")} AS y
    FROM cube_cells WHERE nc = '6' AND d1c IS NOT NULL AND y IS NOT NULL
),
available AS (
    SELECT DISTINCT dataset, y, dense_rank() OVER (PARTITION BY dataset ORDER BY y) AS place
    FROM present
),
missing AS (
    SELECT *, place - row_number() OVER (PARTITION BY dataset, d1c ORDER BY y) AS run
    FROM (SELECT DISTINCT dataset, d1c FROM present) JOIN available USING (dataset)
    ANTI JOIN present USING (dataset, d1c, y)
)
SELECT dataset, d1c, min(y) AS first_year, max(y) AS last_year, count(*)::INTEGER AS missing_years
FROM missing GROUP BY dataset, d1c, run
"""

CROP_YIELDS = f"""
WITH {CURRENT_CELLS_CTE},
totals AS (
    SELECT d1c AS cod_ibge, d4c AS cd_category, {integer("d2c")} AS year,
        sum({number("v")}) FILTER (d3c = '701') AS planted_ha,
        sum({number("v")}) FILTER (d3c = '702') AS quantity_t
    FROM current_cells
    WHERE dataset = 'cube_crops' AND nc = '6' AND d3c IN ('701', '702')
        AND d1c IS NOT NULL AND d4c IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
yields AS (SELECT *, quantity_t::DOUBLE / nullif(planted_ha, 0)::DOUBLE AS yield_t_ha FROM totals)
SELECT a.*, a.yield_t_ha / nullif(b.yield_t_ha, 0) AS yield_ratio
FROM yields a
LEFT JOIN yields b
    ON b.cod_ibge = a.cod_ibge AND b.cd_category = a.cd_category AND b.year = a.year::BIGINT - 1
"""
