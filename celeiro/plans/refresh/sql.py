"""DuckDB reference SQL for the refresh queries."""

from celeiro.plans.crops import sql as crops
from celeiro.plans.cubes import sql as cubes
from celeiro.plans.livestock import sql as livestock
from celeiro.plans.surveys import sql as surveys

_SQL_BY_JOB = {
    "survey_upload": surveys.UPLOADED_RECORDS,
    "market_fact": surveys.MARKET_FACTS,
    "purchase_place_fact": surveys.PURCHASE_FACTS,
    "indicator_fact": surveys.INDICATOR_FACTS,
    "cube_load": cubes.LOADED_CUBES,
    "crop_load": crops.LOADED_ESTIMATES,
    "herd_load": livestock.LOADED_HERDS,
    "product_load": livestock.LOADED_PRODUCTS,
    "value_load": livestock.LOADED_VALUES,
}

STORED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS row_count FROM ({query})"
    for job, query in _SQL_BY_JOB.items()
)

DELIVERIES_BY_SOURCE = """
SELECT source_name,
    source_name IN ('market', 'purchase', 'indicator', 'crop_grain', 'crop_cane',
        'municipality_list') AS is_known,
    count(*) AS files, count(*) - count(DISTINCT file_bytes) AS resent_files,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes, max(received_at) AS last_received_at
FROM source_files GROUP BY source_name
"""
