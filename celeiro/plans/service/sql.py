"""DuckDB reference SQL for replaying the response log."""

from celeiro.plans.sql import RESPONSES_CTE

FETCH_OUTCOMES = f"""
WITH {RESPONSES_CTE}
SELECT dataset, cd_mun, ref_year, if(good, 'ok', 'failed') AS status, try_no::INTEGER AS attempts,
    response_id, http_status, if(good, length(body_text), NULL)::INTEGER AS body_length
FROM tries
WINDOW w AS (PARTITION BY dataset, cd_mun, ref_year)
QUALIFY try_no = coalesce(min(try_no) FILTER (good) OVER w, max(try_no) OVER w)
"""
