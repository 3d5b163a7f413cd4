"""DuckDB SQL equivalents of the survey queries."""

from celeiro.plans.sql import FILES_CTE, integer, number
from celeiro.plans.surveys.spec import (
    INDICATOR,
    MARKET,
    PURCHASE,
    SEASON_COLUMNS,
    SURVEYS,
    SurveySpec,
    header_name,
)


def _build_header_sql(survey: SurveySpec) -> str:
    return str([header_name(column) for column in survey.columns])


def _build_uploaded_records_sql(survey: SurveySpec) -> str:
    """Build a subquery for the records in accepted files, using the survey's column names."""
    columns = (
        f"vals[list_position(header, '{header_name(c)}')] AS {c}"
        for c in survey.columns
    )
    return f"""(
        SELECT file_id, {", ".join(columns)} FROM records
        WHERE source_name = '{survey.name}' AND list_sort(header) = list_sort({_build_header_sql(survey)}))"""


def _key(name: str, label: str) -> str:
    return f"CASE WHEN {name} IN {SEASON_COLUMNS} THEN ({integer(label)})::VARCHAR ELSE {label} END"


def _text(survey: SurveySpec, column: str) -> str:
    text = f"nullif({column}, ' ')" if column in survey.blank_means_none else column
    return (
        f"if(categoria = 'SEMENTES', '1', {text})"
        if column in survey.one_for_seeds
        else text
    )


def _build_value_sql(survey: SurveySpec, column: str) -> str:
    return (number if column in survey.measures else integer)(_text(survey, column))


def _build_validation_sql(survey: SurveySpec, raw: str | None = None) -> str:
    """Build a subquery that adds label id lists and unmatched and malformed columns to raw rows."""
    joins = (f"""LEFT JOIN (
            SELECT {_key("dim_name", "label_text")} AS {label}_key, list(label_id) AS {label}_ids
            FROM dimension_labels WHERE dim_name = '{label}' GROUP BY ALL
        ) ON {label}_key = {_key(repr(label), label)}""" for label in survey.labels)
    unmatched = (
        f"if({label}_ids IS NULL, '{label}', NULL)" for label in survey.required_labels
    )
    malformed = (
        f"if({_text(survey, c)} IS NOT NULL AND {_build_value_sql(survey, c)} IS NULL, '{c}', NULL)"
        for c in (*survey.codes.values(), *survey.measures)
    )
    return f"""(
        SELECT *, list_sort(list_distinct([{", ".join(unmatched)}])) AS unmatched,
            list_sort(list_distinct([{", ".join(malformed)}])) AS malformed
        FROM {raw or f"{survey.name}_survey"} {" ".join(joins)})"""


def build_facts_sql(survey: SurveySpec, *keep: str, raw: str | None = None) -> str:
    """Build a query that encodes raw rows as facts, selecting the ``keep`` expressions first."""
    columns = {label: f"{label}_id" for label in survey.labels}
    columns |= {
        target: _build_value_sql(survey, source)
        for target, source in survey.codes.items()
    }
    columns |= {
        measure: _build_value_sql(survey, measure) for measure in survey.measures
    }
    if survey.area_from:
        seed_area, non_seed_area = (columns[measure] for measure in survey.area_from)
        columns["area"] = f"if(categoria = 'SEMENTES', {seed_area}, {non_seed_area})"
    subquery = f"(FROM {_build_validation_sql(survey, raw)} WHERE len(unmatched) + len(malformed) = 0)"
    for label in survey.labels:
        subquery = f"(SELECT *, unnest(coalesce({label}_ids, [93])) AS {label}_id FROM {subquery})"
    select_exprs = [
        *keep,
        *(f"{columns[name]} AS {name}" for name in survey.fact_columns),
    ]
    return f"SELECT {', '.join(select_exprs)} FROM {subquery}"


def _build_unpivot_sql(columns_attr: str, name: str, value: str) -> str:
    """Build a subquery that unpivots the ``labels`` or ``measures`` columns of every survey."""
    selects = (
        f"""SELECT '{survey.name}' AS survey, upload_id, uploaded_at, '{column}' AS {name},
            {column} AS {value} FROM {survey.name}_survey"""
        for survey in SURVEYS.values()
        for column in getattr(survey, columns_attr)
    )
    return f"({' UNION ALL '.join(selects)})"


_LABELS_CTE = f"""
entries AS (SELECT *, {_key("dim_name", "label_text")} AS label_key FROM dimension_labels),
used AS (
    SELECT *, {_key("dim_name", "label_text")} AS label_key
    FROM {_build_unpivot_sql("labels", "dim_name", "label_text")}
),
unknown AS (FROM used ANTI JOIN entries USING (dim_name, label_key))"""

UPLOADED_RECORDS = f"WITH {FILES_CTE} " + " UNION ALL ".join(
    f"SELECT '{s.name}' AS source_name, file_id, [{', '.join(s.columns)}] AS fields "
    f"FROM {_build_uploaded_records_sql(s)}"
    for s in SURVEYS.values()
)

PURCHASES_AFTER_RESETS = f"""
WITH {FILES_CTE},
resets AS (
    FROM readable
    WHERE source_name = 'purchase' AND reset_flag
        AND list_sort(header) = list_sort({_build_header_sql(PURCHASE)})
)
SELECT NULL::BIGINT AS file_id, {", ".join(PURCHASE.columns)}
FROM purchase_survey WHERE NOT EXISTS (FROM resets)
UNION ALL
SELECT u.* FROM {_build_uploaded_records_sql(PURCHASE)} u JOIN source_files f USING (file_id)
WHERE NOT EXISTS (FROM resets r WHERE (r.received_at, r.file_id) > (f.received_at, f.file_id))
"""

FILE_STRUCTURE_STATUSES = f"""
WITH {FILES_CTE},
layouts(source_name, expected) AS (
    VALUES {", ".join(f"('{s.name}', {_build_header_sql(s)})" for s in SURVEYS.values())}
),
compared AS (
    SELECT file_id, source_name, header, record_count,
        if(header IS NULL, NULL, list_sort([n FOR n IN expected IF n NOT IN header])) AS missing,
        list_sort(list_distinct([
            n FOR n IN header IF n NOT IN expected OR len([m FOR m IN header IF m = n]) > 1
        ])) AS extra
    FROM source_files JOIN layouts USING (source_name)
    LEFT JOIN readable USING (file_id, source_name)
)
SELECT file_id, source_name,
    CASE WHEN header IS NULL THEN 'unreadable' WHEN len(missing || extra) = 0 THEN 'accepted'
        ELSE 'mismatch' END AS status,
    missing, extra, record_count
FROM compared
"""

MARKET_FACTS = build_facts_sql(MARKET)
PURCHASE_FACTS = build_facts_sql(PURCHASE)
INDICATOR_FACTS = build_facts_sql(INDICATOR)
UPLOADED_MARKET_FACTS = f"WITH {FILES_CTE} {build_facts_sql(MARKET, 'file_id', raw=_build_uploaded_records_sql(MARKET))}"

_BEFORE_2022 = (
    "(FROM purchase_survey WHERE uploaded_at < TIMESTAMPTZ '2022-01-01 00:00:00+00')"
)
PURCHASE_FACTS_AFTER_THREE_RUNS = (
    f"{build_facts_sql(PURCHASE, raw=_BEFORE_2022)} UNION ALL {PURCHASE_FACTS}"
)

ATOMIC_UPLOAD_OUTCOMES = f"""
WITH uploads AS (
    SELECT upload_id, count(*) AS raw_rows, count(*) FILTER (
        safra IS NOT NULL AND {integer("safra")} IS NULL
        OR safra_unificada IS NOT NULL AND {integer("safra_unificada")} IS NULL
        OR len(unmatched) = 0 AND len(malformed) > 0
    ) AS bad_rows
    FROM {_build_validation_sql(MARKET)} GROUP BY ALL
)
SELECT u.upload_id, if(bad_rows > 0, 'refused', 'loaded') AS status, raw_rows, bad_rows,
    count(f.upload_id) AS fact_rows, sum(valor_de_mercado_mi_rs) AS value_rs
FROM uploads u
LEFT JOIN ({build_facts_sql(MARKET, "upload_id")}) f ON f.upload_id = if(bad_rows = 0, u.upload_id, NULL)
GROUP BY ALL
"""

REJECTED_MARKET_ROWS = f"""
SELECT row_id, upload_id, unmatched, malformed
FROM {_build_validation_sql(MARKET)} WHERE len(unmatched) + len(malformed) > 0
"""

ROW_COUNTS_BY_STATUS = " UNION ALL ".join(f"""
    SELECT '{survey.name}' AS survey, upload_id, count(*) AS raw_rows,
        count(*) FILTER (len(unmatched) > 0) AS unmatched_rows,
        count(*) FILTER (len(unmatched) = 0 AND len(malformed) > 0) AS malformed_rows,
        count(facts) AS encoded_rows, coalesce(sum(facts), 0)::BIGINT AS fact_rows
    FROM {_build_validation_sql(survey)}
    LEFT JOIN (SELECT row_id, count(*) AS facts FROM ({build_facts_sql(survey, "row_id")}) GROUP BY ALL)
        USING (row_id)
    GROUP BY ALL""" for survey in SURVEYS.values())

NUMBER_PROFILE = f"""
SELECT survey, upload_id, measure, count(*) - count(written) AS "nulls",
    count(*) FILTER (written = ' ') AS blanks, count(figure) AS numbers,
    count(written) - blanks - numbers AS malformed,
    min(figure) AS minimum, max(figure) AS maximum, sum(figure) AS total
FROM (SELECT *, {number("written")} AS figure FROM {_build_unpivot_sql("measures", "measure", "written")})
GROUP BY survey, upload_id, measure
"""

DUPLICATE_UPLOADS = f"""
WITH uploads AS (
    SELECT upload_id, min(uploaded_at) AS began, list_sort(list(content)) AS contents,
        count(*) AS row_count, count(DISTINCT content) AS distinct_rows
    FROM (SELECT *, [{", ".join(MARKET.columns)}] AS content FROM market_survey)
    GROUP BY upload_id
)
SELECT upload_id, row_count, distinct_rows,
    nullif(first(upload_id) OVER (PARTITION BY contents ORDER BY began, upload_id), upload_id)
        AS duplicate_of
FROM uploads
"""

COST_OUTLIERS = f"""
WITH costs AS (
    FROM (
        SELECT row_id, {integer("safra")} AS safra, subsegmento, {number("custo_rs")} AS custo_rs
        FROM indicator_survey
    ) WHERE COLUMNS(*) IS NOT NULL
),
centred AS (
    SELECT *, quantile_disc(custo_rs, 0.5) OVER (PARTITION BY safra, subsegmento) AS median_cost
    FROM costs
)
SELECT *,
    quantile_disc(abs(custo_rs - median_cost), 0.5) OVER (PARTITION BY safra, subsegmento)
        AS deviation
FROM centred
QUALIFY deviation > 0 AND abs(custo_rs - median_cost) > 10 * deviation
"""

UNMATCHED_LABELS = f"""
WITH {_LABELS_CTE}
SELECT survey, dim_name, label_text, count(*) AS row_count, count(DISTINCT upload_id) AS uploads,
    min(uploaded_at) AS first_seen
FROM unknown GROUP BY ALL
"""

AMBIGUOUS_LABELS = f"""
WITH {_LABELS_CTE},
doubled AS (
    SELECT dim_name, label_key, list(label_id ORDER BY label_id) AS label_ids
    FROM entries WHERE label_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT dim_name, label_key AS label_text, label_ids,
    {", ".join(f"count(*) FILTER (survey = '{name}') AS {name}_rows" for name in SURVEYS)}
FROM doubled LEFT JOIN used USING (dim_name, label_key)
GROUP BY ALL
"""

EXTENDED_DIMENSIONS = f"""
WITH {_LABELS_CTE}
SELECT dim_name, label_id, label_text, false AS is_new FROM dimension_labels
UNION ALL
SELECT dim_name,
    (SELECT coalesce(max(label_id), 0) FROM entries WHERE dim_name = added.dim_name)
        + row_number() OVER (PARTITION BY dim_name ORDER BY label_key),
    label_key, true
FROM (SELECT DISTINCT dim_name, label_key FROM unknown WHERE label_key IS NOT NULL) added
"""

RESTATED_MARKET_ROWS = f"""
WITH placed AS (
    FROM (
        SELECT * REPLACE ({integer("safra")} AS safra, {integer("cod_ibge")} AS cod_ibge)
        FROM market_survey
    )
    SELECT *, upload_id = first(upload_id) OVER (
        PARTITION BY safra, cod_ibge, cultura ORDER BY uploaded_at DESC, upload_id DESC
    ) AS kept
    WHERE safra IS NOT NULL AND cod_ibge IS NOT NULL AND cultura IS NOT NULL
)
SELECT row_id, upload_id, safra, cod_ibge, cultura, area, valor_de_mercado_mi_rs,
    count(*) FILTER (NOT kept) OVER (PARTITION BY safra, cod_ibge, cultura) AS superseded_rows
FROM placed QUALIFY kept
"""

# After the repair, each encoded raw row has exactly one fact.
SEASONS_BEFORE_AND_AFTER_REPAIR = " UNION ALL ".join(
    f"""SELECT '{name}' AS survey, season AS safra, sum(n)::BIGINT AS rows_before,
        count(*) AS rows_after, sum(total) AS value_before, sum(once) AS value_after
    FROM (
        SELECT row_id, season, valor_de_mercado_mi_rs AS once, count(*) AS n,
            sum(valor_de_mercado_mi_rs) AS total
        FROM ({build_facts_sql(survey, "row_id", integer("safra") + " AS season")}) GROUP BY ALL
    ) GROUP BY ALL""" for name, survey in SURVEYS.items()
)
