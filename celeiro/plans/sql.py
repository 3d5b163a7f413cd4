"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

The SQL reads the input tables as views of the same name. It is a reference implementation for
validating the Spark jobs, so it favors readability over performance. The ``*_CTE`` constants are
common table expressions for use in a ``WITH`` clause.
"""

MARKER_LIST = "('-', '..', '...', 'X')"
CELL_KEY = "dataset, nc, d1c, d2c, d3c, d4c, d5c, d6c, d7c"


def integer(text: str, kind: str = "INTEGER") -> str:
    """Return SQL that parses a string expression as an integer, or yields null if invalid."""
    cast = f"TRY_CAST({text} AS {kind})"
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN {cast} END"


def number(text: str) -> str:
    """Return SQL that parses a number with a decimal comma or point, or yields null if invalid."""
    normalized = f"replace({text}, ',', '.')"
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    cast = f"TRY_CAST(trim({normalized}) AS DECIMAL(38, 10))"
    return f"CASE WHEN regexp_full_match({normalized}, {pattern}) THEN {cast} END"


def null_if_missing(text: str) -> str:
    """Return SQL that replaces empty strings and missing-value tokens with null."""
    return f"""CASE WHEN {text} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
        '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
        'nan', 'null') THEN {text} END"""


TERMS_CTE = "terms AS (SELECT term, arg_max(english, entry_no) AS english FROM glossary GROUP BY term)"

CODES_CTE = (
    "codes AS (SELECT DISTINCT cd_mun FROM municipalities WHERE cd_mun IS NOT NULL)"
)

CURRENT_CELLS_CTE = f"""
current_cells AS (
    FROM cube_cells
    QUALIFY row_number() OVER (
        PARTITION BY {CELL_KEY}
        ORDER BY extracted_at DESC, v DESC, nn DESC, mc DESC, mn DESC, d1n DESC, d2n DESC,
            d3n DESC, d4n DESC, d5n DESC, d6n DESC, d7n DESC
    ) = 1
)"""

PLANTED_CTE = f"""{CURRENT_CELLS_CTE},
planted AS (
    SELECT safra, cod_ibge, cultura, sum(ha) AS planted_ha
    FROM (
        SELECT {integer("d2c")} AS safra, {integer("d1c")} AS cod_ibge, upper(d4n) AS cultura,
            {number("v")} AS ha
        FROM current_cells WHERE dataset = 'cube_crops' AND nc = '6' AND d3c = '701'
    )
    WHERE COLUMNS(*) IS NOT NULL AND ha > 0
    GROUP BY ALL
)"""

# ``tries`` holds each request's attempts up to its limit; ``answers`` holds its first success.
RESPONSES_CTE = """
tries AS (
    SELECT *, coalesce(http_status = 200 AND json_valid(body_text), false) AS good,
        row_number() OVER (
            PARTITION BY dataset, cd_mun, ref_year ORDER BY fetched_at, response_id
        ) AS try_no
    FROM api_responses
    QUALIFY try_no <= CASE WHEN dataset IN ('herd', 'product', 'value') THEN 10 ELSE 5 END
),
answers AS MATERIALIZED (
    FROM tries WHERE good
    QUALIFY try_no = min(try_no) OVER (PARTITION BY dataset, cd_mun, ref_year)
)"""

# ``readable`` holds each parseable file and its ``header``; ``records`` adds each record's ``vals``.
FILES_CTE = rf"""
contents AS (
    SELECT file_id, coalesce(field_sep, ';') AS sep, coalesce(file_encoding, 'latin1') AS encoding,
        regexp_replace(hex(file_bytes), '^EFBBBF', '') AS digits
    FROM source_files WHERE source_name <> 'municipality_list'
),
texts AS (
    SELECT file_id, regexp_escape(sep) AS sep, CASE encoding
        WHEN 'utf-8' THEN TRY(decode(unhex(digits)))
        WHEN 'latin1' THEN array_to_string(
            [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(digits, '..')], '')
        END || chr(10) AS text
    FROM contents
),
tokens AS (
    SELECT file_id, generate_subscripts(ends, 1) AS token_no, unnest(ends) AS ending,
        unnest(regexp_extract_all(text, pattern, 1)) AS enclosed,
        unnest(regexp_extract_all(text, pattern, 2)) AS plain
    FROM (
        SELECT *, '("(?:[^"]|"")*")?([^\n]*?)(' || sep || '|\r?\n)' AS pattern,
            regexp_extract_all(text, pattern, 3) AS ends
        FROM texts
    )
),
lines AS (
    SELECT file_id, line_no, bool_or(plain LIKE '"%') AS left_open,
        list(concat(replace(enclosed[2:-2], '""', '"'), plain) ORDER BY token_no) AS fields
    FROM (
        SELECT *, sum(suffix(ending, chr(10))::INTEGER)
            OVER (PARTITION BY file_id ORDER BY token_no DESC) AS from_end, -from_end AS line_no
        FROM tokens
    )
    GROUP BY file_id, line_no
    HAVING count(*) > 1 OR max(concat(enclosed, plain)) <> ''
),
readable AS (
    SELECT file_id, source_name, received_at, reset_flag, arg_min(fields, line_no) AS header,
        min(line_no) AS header_line, count(*) - 1 AS record_count
    FROM lines JOIN source_files USING (file_id)
    GROUP BY ALL
    HAVING NOT bool_or(left_open) AND max(len(fields)) = len(header)
),
records AS (
    SELECT readable.*, [{null_if_missing("field")} FOR field IN fields] AS vals
    FROM readable JOIN lines USING (file_id)
    WHERE line_no > header_line
)"""
