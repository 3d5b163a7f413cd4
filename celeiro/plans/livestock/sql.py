"""DuckDB SQL reference implementations of the livestock queries."""

from celeiro.plans.sheets.sql import PRODUCT_UNITS
from celeiro.plans.sql import (
    RESPONSES_CTE,
    CODES_CTE,
    CURRENT_CELLS_CTE,
    MARKER_LIST,
    TERMS_CTE,
    integer,
    number,
)


def _build_results_ctes(source_table: str) -> str:
    """Build the CTEs that parse and validate the response bodies in ``source_table``.

    The ``results`` CTE has one row per result, and the ``verdicts`` CTE has one row per response.
    """
    return f"""{TERMS_CTE}, units AS ({PRODUCT_UNITS}),
    pieces AS (
        SELECT *, (result ->> '$.classificacoes[0].categoria.*')[1] AS label,
            result ->> '$.series[0].serie.*' AS first_series,
            result ->> '$.series[1].serie.*' AS second_series,
            if(dataset = 'herd', second_series, first_series) AS own
        FROM (
            SELECT dataset, cd_mun, ref_year, response_id,
                unnest(json_extract(body_text, '$[0].resultados[*]')) AS result
            FROM {source_table}
        )
    ),
    results AS (
        SELECT * EXCLUDE (unit), coalesce(english, label) AS type_name,
            CASE dataset WHEN 'product' THEN unit WHEN 'value' THEN 'Thousand Reais' END AS unit,
            if(own[1] IN {MARKER_LIST}, 0, {integer("own[1]", "BIGINT")}) AS value
        FROM pieces LEFT JOIN terms ON term = label
        LEFT JOIN units ON product = coalesce(english, label)
    ),
    verdicts AS (
        SELECT response_id, CASE
            WHEN max(json_type(body_text, '$[0].resultados')) IS DISTINCT FROM 'ARRAY'
                THEN 'malformed'
            WHEN count(r.dataset) = 0 THEN 'empty'
            WHEN bool_or(label IS NULL OR len(own) = 0 OR own[1] IS NOT NULL AND value IS NULL)
                THEN 'malformed'
            WHEN bool_or(r.dataset = 'product' AND product IS NULL) THEN 'no_unit' END AS reason
        FROM {source_table} LEFT JOIN results r USING (response_id) GROUP BY response_id
    ),
    usable AS (FROM results JOIN verdicts USING (response_id) WHERE reason IS NULL)"""


RESULTS_CTE = f"{RESPONSES_CTE}, {_build_results_ctes('answers')}"

_STORED_CTE = f"""
stored_pairs AS (
    SELECT DISTINCT dataset, cd_mun, {integer("ref_year")} AS ref_year FROM stored_livestock
)"""

_GRID_CTE = f"""{CODES_CTE}, {_STORED_CTE},
wanted AS (
    SELECT dataset, unnest(range(2000, if(dataset = 'herd', 2022, 2023)))::INTEGER AS ref_year
    FROM (VALUES ('herd'), ('product'), ('value')) names(dataset)
),
cells AS (SELECT *, unnest((SELECT list(cd_mun) FROM codes)) AS cd_mun FROM wanted),
open_cells AS (FROM cells ANTI JOIN stored_pairs USING (dataset, cd_mun, ref_year))"""

_ADDED_CTE = f"""{RESULTS_CTE}, {_GRID_CTE},
added AS (FROM usable SEMI JOIN open_cells USING (dataset, cd_mun, ref_year))"""


def _build_loaded_table_sql(dataset: str, year: int, columns: str) -> str:
    return f"""
    WITH {_ADDED_CTE}
    SELECT cd_mun AS code, ref_year AS year, {columns}, value
    FROM (
        SELECT dataset, cd_mun, ref_year::VARCHAR AS ref_year, type_name, unit, value
        FROM added WHERE ref_year = {year}
        UNION ALL SELECT dataset, cd_mun, ref_year, type_name, unit_name, amount
        FROM stored_livestock
    ) WHERE dataset = '{dataset}'"""


LOADED_HERDS = _build_loaded_table_sql("herd", 2021, "type_name AS type_of_herd")
LOADED_PRODUCTS = _build_loaded_table_sql(
    "product", 2022, "type_name AS type_of_product, unit"
)
LOADED_VALUES = _build_loaded_table_sql(
    "value", 2022, "type_name AS type_of_product, unit"
)

BACKFILLED_ROWS = f"""
WITH {_ADDED_CTE}
SELECT dataset, cd_mun AS code, ref_year::VARCHAR AS year, type_name, unit, value FROM added
"""

PENDING_REQUESTS = f"""
WITH {_GRID_CTE}
SELECT dataset, ref_year AS year, cd_mun AS code, 'https://stats.invalid/' || CASE dataset
    WHEN 'herd' THEN concat('3939/periodos/', ref_year, '/variaveis/105?localidades=N1[all]|N6[',
        cd_mun, ']&classificacao=79[all]')
    WHEN 'product' THEN concat('74/periodos/', ref_year, '/variaveis/106%7C215?localidades=N6[',
        cd_mun, ']&classificacao=80[2682,2685,2686,2687,2683,2684]')
    ELSE concat('74/periodos/', ref_year, '/variaveis/215?localidades=N6[',
        cd_mun, ']&classificacao=80[all]') END AS url
FROM open_cells
"""

FAILED_REQUESTS = f"""
WITH {RESULTS_CTE}
SELECT dataset, cd_mun, ref_year,
    if(count(v.response_id) = 0, 'no_answer', max(v.reason)) AS reason,
    max(v.response_id) AS response_id
FROM tries t LEFT JOIN verdicts v ON v.response_id = t.response_id
WHERE dataset IN ('herd', 'product', 'value')
GROUP BY ALL HAVING count(v.response_id) = 0 OR count(v.reason) > 0
"""

GRID_PROGRESS = f"""
WITH {_GRID_CTE},
states AS (
    SELECT dataset, ref_year, CASE WHEN is_stored THEN 'stored' WHEN is_tried IS NULL THEN 'pending'
        WHEN reason = 'empty' THEN 'empty' WHEN reason IS NOT NULL THEN 'failed'
        ELSE 'loaded' END AS state
    FROM cells
    LEFT JOIN (SELECT *, true AS is_stored FROM stored_pairs) USING (dataset, cd_mun, ref_year)
    LEFT JOIN (SELECT DISTINCT dataset, cd_mun, ref_year, true AS is_tried FROM api_responses)
        USING (dataset, cd_mun, ref_year)
    LEFT JOIN ({FAILED_REQUESTS}) USING (dataset, cd_mun, ref_year)
)
SELECT dataset, ref_year AS year, count(state) AS grid,
    count(*) FILTER (state = 'stored') AS "stored", count(*) FILTER (state = 'loaded') AS loaded,
    count(*) FILTER (state = 'empty') AS empty, count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (state = 'pending') AS pending,
    ((grid - failed - pending) * 20000000 + grid) // nullif(2 * grid, 0) / 100000 AS percent_done
FROM wanted LEFT JOIN states USING (dataset, ref_year)
GROUP BY dataset, ref_year
"""

REFRESHED_HERDS = f"""
WITH newest AS MATERIALIZED (
    FROM api_responses
    WHERE dataset = 'herd' AND ref_year IS NOT NULL AND http_status = 200 AND json_valid(body_text)
    QUALIFY row_number() OVER (
        PARTITION BY cd_mun, ref_year ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), {_build_results_ctes("newest")}, {_STORED_CTE}
SELECT cd_mun AS code, ref_year AS year, type_name AS type_of_herd, amount AS value,
    'kept' AS origin
FROM stored_livestock s
ANTI JOIN usable u ON u.cd_mun = s.cd_mun AND u.ref_year = {integer("s.ref_year")}
WHERE dataset = 'herd'
UNION ALL
SELECT u.cd_mun, u.ref_year::VARCHAR, type_name, value, if(s.cd_mun IS NULL, 'inserted', 'replaced')
FROM usable u LEFT JOIN stored_pairs s USING (dataset, cd_mun, ref_year)
"""

NATIONAL_SHARES = f"""
WITH {RESULTS_CTE}
SELECT *, municipal / nullif("national", 0) AS share
FROM (
    SELECT cd_mun AS code, ref_year AS year, type_name AS type_of_herd,
        {integer("second_series[1]", "BIGINT")} AS municipal,
        {integer("first_series[1]", "BIGINT")} AS "national"
    FROM results WHERE dataset = 'herd'
) WHERE COLUMNS(*) IS NOT NULL
"""

_AMOUNTS_CTE = f"""
amounts AS (
    FROM (
        SELECT dataset, cd_mun AS code, {integer("ref_year")} AS year, type_name,
            max(amount) AS amount
        FROM stored_livestock WHERE amount > 0 GROUP BY ALL
    ) WHERE COLUMNS(*) IS NOT NULL
)"""

UNIT_PRICES = f"""
WITH {_AMOUNTS_CTE}
SELECT code, year, type_name AS type_of_product, q.amount AS quantity, v.amount AS value,
    v.amount::DOUBLE * 1000 / q.amount AS price,
    price / (1000 * sum(v.amount) OVER w / sum(q.amount) OVER w) AS price_index
FROM amounts q JOIN amounts v USING (code, year, type_name)
WHERE q.dataset = 'product' AND v.dataset = 'value'
WINDOW w AS (PARTITION BY year, type_name)
"""

HERD_TRENDS = f"""
WITH {_AMOUNTS_CTE},
centred AS (
    SELECT *, year::HUGEINT * count(*) OVER w - sum(year) OVER w AS spread
    FROM amounts WHERE dataset = 'herd' WINDOW w AS (PARTITION BY code, type_name)
)
SELECT code, type_name AS type_of_herd, count(*)::INTEGER AS points,
    TRY_CAST(max(year)::BIGINT + 1 AS INTEGER) AS forecast_year,
    points * sum(spread * amount) / sum(spread * spread) AS slope,
    greatest(avg(amount) + slope * (max(spread) / points + 1), 0) AS forecast
FROM centred GROUP BY code, type_name HAVING count(*) >= 3
"""

DUPLICATE_RECORDS = f"""
SELECT dataset, cd_mun AS code, {integer("ref_year")} AS year, type_name, count(*) AS copies,
    min(amount) AS least_amount, max(amount) AS greatest_amount
FROM stored_livestock WHERE code IS NOT NULL AND year IS NOT NULL AND type_name IS NOT NULL
GROUP BY ALL HAVING copies > 1
"""

HERDS_PUBLISHED_TWICE = """
WITH herds AS (
    SELECT cd_mun AS code, ref_year AS year, type_name AS type_of_herd, amount AS value
    FROM stored_livestock WHERE dataset = 'herd'
)
FROM herds UNION ALL FROM herds
"""

CONSOLIDATED_VALUES = f"""
WITH {TERMS_CTE}, {CURRENT_CELLS_CTE},
routes(route, dataset, d3c) AS (
    VALUES ('herd', 'cube_animals', '721'), ('product', 'cube_produce', '731'),
        ('value', 'cube_produce', '732')
),
cubes AS (
    SELECT route AS dataset, d1c AS code, {integer("d2c")} AS year,
        coalesce(english, d4n) AS type_name, max({number("v")}) AS cube_value
    FROM current_cells JOIN routes USING (dataset, d3c) LEFT JOIN terms ON term = d4n
    WHERE nc = '6' GROUP BY ALL
),
stored AS (
    SELECT dataset, cd_mun AS code, {integer("ref_year")} AS year, type_name,
        max(amount)::DECIMAL(38, 10) AS stored_value
    FROM stored_livestock WHERE dataset IN ('herd', 'product', 'value') GROUP BY ALL
)
SELECT *, coalesce(cube_value, stored_value) AS value,
    CASE WHEN cube_value = stored_value THEN 'equal' WHEN cube_value <> stored_value THEN 'differs'
        WHEN stored_value IS NULL THEN 'cube_only' ELSE 'stored_only' END AS status
FROM (FROM cubes WHERE COLUMNS(*) IS NOT NULL)
FULL JOIN (FROM stored WHERE COLUMNS(*) IS NOT NULL) USING (dataset, code, year, type_name)
"""
