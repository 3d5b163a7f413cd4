"""DuckDB reference SQL for the spreadsheet queries."""

from celeiro.plans.sql import MARKER_LIST, TERMS_CTE, integer, number

_CELL_COLUMNS = ["c1", "c2", "c3", "c4", "c5", "c6"]


def _build_translated_header_sql(cell: str) -> str:
    return f"(SELECT done FROM scanned WHERE heading = h.{cell} AND rest = '')"


def _cell(cell: str) -> str:
    translated = (
        f"coalesce((SELECT english FROM terms WHERE term = l.{cell}), l.{cell})"
    )
    return f"if(l.{cell} IN {MARKER_LIST}, '0', {translated})"


TRANSLATED_LINES = f"""
WITH RECURSIVE {TERMS_CTE},
headers AS (FROM sheet_rows WHERE sheet_kind = 'export' AND line_no = 2),
scanned(heading, done, rest) AS (
    SELECT DISTINCT heading, '', heading
    FROM (SELECT unnest([c1, c2, c3, c4, c5, c6]) AS heading FROM headers)
    UNION ALL
    SELECT heading, done || coalesce(arg_max(english, length(term)), rest[1]),
        rest[coalesce(max(length(term)), 1) + 1:]
    FROM scanned LEFT JOIN terms ON term <> '' AND starts_with(rest, term)
    WHERE rest <> '' GROUP BY heading, done, rest
),
named AS (
    SELECT sheet_id,
        [{", ".join(map(_build_translated_header_sql, _CELL_COLUMNS[:5]))}, coalesce({_build_translated_header_sql("c6")}, 'Value')] AS names
    FROM headers h
)
SELECT sheet_id, line_no, names, [{", ".join(map(_cell, _CELL_COLUMNS))}] AS cells
FROM sheet_rows l JOIN named USING (sheet_id)
WHERE sheet_kind = 'export' AND line_no > 2
"""


def _build_forward_fill_sql(condition: str) -> str:
    cells = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _CELL_COLUMNS
    )
    return f"""
        SELECT sheet_id, line_no, {cells}
        FROM (FROM sheet_rows WHERE sheet_kind = 'export' AND line_no > 2 AND {condition})
        WINDOW w AS (PARTITION BY sheet_id ORDER BY line_no)"""


FILLED_LINES = _build_forward_fill_sql("true")

OBSERVATIONS = f"""
WITH {TERMS_CTE}
SELECT sheet_id, line_no, f.c1 AS code, {integer("f.c3")} AS year,
    coalesce(t.english, trim(f.c4, ' ')) AS type_name,
    coalesce(v.english, trim(f.c5, ' ')) AS variable,
    {number("s.c6")} AS value, if(s.c6 IN {MARKER_LIST}, s.c6, NULL) AS marker
FROM ({_build_forward_fill_sql("coalesce(c2, c3, c4, c5, c6) IS NOT NULL")}) f
JOIN sheet_rows s USING (sheet_id, line_no)
LEFT JOIN terms t ON t.term = trim(f.c4, ' ')
LEFT JOIN terms v ON v.term = trim(f.c5, ' ')
WHERE s.c6 IS NOT NULL
"""

PRODUCT_UNITS = """
SELECT c4 AS product, c5 AS unit
FROM (
    FROM sheet_rows
    WHERE sheet_kind = 'units' AND c4 IS NOT NULL
        AND c5 IS DISTINCT FROM 'Production value (Thousand Reais)'
    QUALIFY row_number() OVER (PARTITION BY c4, c5 ORDER BY sheet_id, line_no) = 1
)
QUALIFY row_number() OVER (PARTITION BY c4 ORDER BY sheet_id DESC, line_no DESC) = 1
"""
