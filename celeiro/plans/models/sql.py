"""DuckDB reference SQL for the model queries' observed columns. Predictions are tested by accuracy."""

from celeiro.plans.markets.sql import build_value_sum_sql
from celeiro.plans.sql import PLANTED_CTE, integer, number

_HOLDOUT_EXPR = f"{integer('safra')} IS NOT DISTINCT FROM 2023 AS held_out"

OBSERVED_DOSES = f"""
SELECT row_id, {_HOLDOUT_EXPR}, if(dose > 0, dose::DOUBLE, NULL) AS observed_dose
FROM (SELECT *, {number("dose_ha")} AS dose FROM indicator_survey)
"""

KNOWN_SEQUENCES = f"""
SELECT row_id, {_HOLDOUT_EXPR}, label_text AS known_label
FROM market_survey
LEFT JOIN (SELECT DISTINCT label_text FROM dimension_labels WHERE dim_name = 'sequencia')
    ON label_text = sequencia
"""

OBSERVED_MARKETS = f"""
WITH {PLANTED_CTE}
SELECT safra, cod_ibge, sum(planted_ha) AS planted_ha,
    max(value_rs) FILTER (value_rs > 0) AS observed_rs
FROM planted LEFT JOIN {build_value_sum_sql("safra, cod_ibge")} USING (safra, cod_ibge)
GROUP BY ALL
"""
