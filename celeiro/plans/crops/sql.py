"""DuckDB SQL equivalents of the crop estimate queries."""

from celeiro.plans.sql import FILES_CTE, PLANTED_CTE, integer, number


def _field(name: str) -> str:
    return f"vals[list_position(header, '{name}')]"


def _to_long(expr: str) -> str:
    return integer(expr, "BIGINT")


def _to_double(expr: str) -> str:
    return f"if({number(expr)} IS NULL OR contains({expr}, ','), NULL, TRY_CAST({expr} AS DOUBLE))"


_IS_CROP = "source_name IN ('crop_grain', 'crop_cane')"
_IS_LATE = "received_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"

_CROP_COLUMNS = f"""
source_name, file_id, {_to_long(_field("ano"))} AS ano, {_field("uf")} AS uf,
{_to_long(_field("cd_micro"))} AS cd_micro, {_field("produto")} AS produto,
{_to_long(_field("rodada"))} AS rodada, {_to_double(_field("area_mil_ha"))} AS area_mil_ha,
{_to_double(_field("producao_mil_t"))} AS producao_mil_t, {_field("rendimento")} AS rendimento,
{_field("divulgacao")} AS divulgacao, {_to_long(_field("etanol_l"))} AS etanol_l,
{_field("observacao")} AS observacao"""

LOADED_ESTIMATES = (
    f"WITH {FILES_CTE} SELECT {_CROP_COLUMNS} FROM records WHERE {_IS_CROP}"
)

RELOADED_ESTIMATES = f"""
WITH {FILES_CTE},
replaced AS (
    SELECT source_name FROM (FROM source_files WHERE {_IS_LATE})
    LEFT JOIN readable USING (source_name, file_id)
    GROUP BY source_name HAVING count(header) = count(*)
)
SELECT {_CROP_COLUMNS}, {_IS_LATE} AS reloaded
FROM records WHERE {_IS_CROP} AND reloaded = (source_name IN (FROM replaced))
"""

COLUMN_TYPES = f"""
WITH {FILES_CTE},
cells AS (
    SELECT *, vals[position] AS cell
    FROM (SELECT *, generate_subscripts(header, 1)::INTEGER AS position FROM records)
    WHERE {_IS_CROP}
),
typed AS (
    SELECT file_id, position, source_name, received_at, header[position] AS column_name,
        CASE WHEN count(cell) > 0 AND count({_to_long("cell")}) = count(cell) THEN 'bigint'
            WHEN count({_to_double("cell")}) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) - count(cell) AS null_count
    FROM cells GROUP BY ALL
),
pinned AS (
    SELECT source_name, column_name, arg_min(inferred_type, position) AS pinned_type
    FROM (
        FROM typed QUALIFY rank() OVER (PARTITION BY source_name ORDER BY received_at, file_id) = 1
    ) GROUP BY ALL
)
SELECT * EXCLUDE (received_at) FROM typed LEFT JOIN pinned USING (source_name, column_name)
"""

ESTIMATE_REVISIONS = f"""
WITH {FILES_CTE},
figures AS (
    FROM (
        SELECT {integer(_field("ano"))} AS ano, {_field("cd_micro")} AS cd_micro,
            trim({_field("produto")}, ' ') AS produto, {integer(_field("rodada"))} AS rodada,
            {number(_field("producao_mil_t"))} AS producao_mil_t, received_at, file_id
        FROM records WHERE source_name = 'crop_grain'
    )
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, cd_micro, produto, rodada
        ORDER BY received_at DESC, file_id DESC, producao_mil_t DESC
    ) = 1
)
SELECT ano, cd_micro, produto, rodada, producao_mil_t,
    producao_mil_t - lag(producao_mil_t) OVER (w ORDER BY rodada) AS change,
    rodada = max(rodada) OVER w AS is_final
FROM figures WINDOW w AS (PARTITION BY ano, cd_micro, produto)
"""

MUNICIPAL_ESTIMATES = f"""
WITH {PLANTED_CTE},
regions AS (
    SELECT {integer("cd_mun")} AS cod_ibge, min(cd_micro) AS region FROM municipalities GROUP BY ALL
),
shares AS (
    SELECT *, coalesce(
        planted_ha::DOUBLE / sum(planted_ha) OVER (PARTITION BY ano, cd_micro, produto), 1
    ) AS share
    FROM ({ESTIMATE_REVISIONS})
    LEFT JOIN (FROM planted JOIN regions USING (cod_ibge))
        ON region = cd_micro AND cultura = produto AND safra = ano - 1
    WHERE is_final
)
SELECT ano, cd_micro, produto, cod_ibge, share, producao_mil_t * share AS producao_mil_t FROM shares
"""
