"""Simple DuckDB SQL reference implementations of the corpus queries' exactly specified parts."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXTS_CTE = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"


def _lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


TEXT_STATISTICS = f"""
WITH {_TEXTS_CTE},
split AS (
    SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM texts
),
repeated AS (
    SELECT doc_id, i FROM split, unnest(range(1, len(words) - 1)) AS starts(i)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[i], words[i + 1], words[i + 2]) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, range(3) AS steps(k) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(text) - length(regexp_replace(text, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

LISTED_URLS = f"""
WITH entries(verdict, site, section) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id,
        {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || section AS rule, verdict
FROM parts LEFT JOIN entries ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || section) DESC) = 1
"""

_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    f"""'(?i)({_SECRET_NAMES})["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)'"""
)

SECRET_COUNTS = f"""
WITH {_TEXTS_CTE}
SELECT doc_id,
    len([v FOR v IN regexp_extract_all(text, {_ASSIGNMENT_PATTERN}, 2) IF length(v) >= 6]) AS n_assign,
    len([v FOR v IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(v) >= 20]) AS n_access,
    len([v FOR v IN regexp_extract_all(text, '[0-9a-f]+') IF length(v) >= 24]) AS n_hex
FROM texts
"""

# Bytes are represented as pairs of hex digits.
TEXTS_WITHOUT_REPEATS = f"""
WITH {_TEXTS_CTE},
digits AS (SELECT doc_id, strlen(text) AS n_bytes, hex(encode(text)) AS h FROM texts),
windows AS (
    SELECT doc_id, unnest(range(n_bytes)) AS i,
        unnest([encode(h)[2 * i + 1:2 * i + 200] FOR i IN range(n_bytes)]) AS w
    FROM digits
),
judged AS (
    SELECT doc_id, i, decode(w[1:2]) AS byte,
        octet_length(w) = 200 AND row_number() OVER (PARTITION BY w ORDER BY doc_id, i) > 1 AS again
    FROM windows
),
covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY i ROWS 99 PRECEDING) AS gone
    FROM judged
),
edges AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM digits) LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE {_TEXTS_CTE},
split AS (SELECT doc_id, regexp_extract_all({_lower_ascii("text")}, {_WORD_PATTERN}) AS words FROM texts),
sets AS (
    SELECT doc_id, list_distinct(
        [words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]
    ) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
