"""Run every query on full input tables.

Results of queries without reference SQL are verified in their domain's tests.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from celeiro.plans.crops import queries as crops
from celeiro.plans.crops import sql as crops_sql
from celeiro.plans.cubes import queries as cubes
from celeiro.plans.cubes import sql as cubes_sql
from celeiro.plans.livestock import queries as livestock
from celeiro.plans.livestock import sql as livestock_sql
from celeiro.plans.markets import queries as markets
from celeiro.plans.markets import sql as markets_sql
from celeiro.plans.models import queries as models
from celeiro.plans.refresh import queries as refresh
from celeiro.plans.refresh import sql as refresh_sql
from celeiro.plans.service import queries as service
from celeiro.plans.service import sql as service_sql
from celeiro.plans.sheets import queries as sheets
from celeiro.plans.sheets import sql as sheets_sql
from celeiro.plans.surveys import queries as surveys
from celeiro.plans.surveys import sql as surveys_sql
from celeiro.plans.territory import queries as territory
from celeiro.plans.territory import sql as territory_sql
from celeiro.sources.tables import SCHEMAS, table_path
from celeiro.streaming import queries as streaming
from celeiro.streaming import sql as streaming_sql
from tests.builders import make_df, get_physical_plan, plans_of_writes
from tests.comparison import assert_matches_sql
from tests.corruption import write_corrupted_copy

SQL_BY_QUERY = {
    surveys.survey_upload: surveys_sql.UPLOADED_RECORDS,
    surveys.survey_upload_reset: surveys_sql.PURCHASES_AFTER_RESETS,
    surveys.survey_schema_gate: surveys_sql.FILE_STRUCTURE_STATUSES,
    surveys.market_fact: surveys_sql.MARKET_FACTS,
    surveys.purchase_place_fact: surveys_sql.PURCHASE_FACTS,
    surveys.indicator_fact: surveys_sql.INDICATOR_FACTS,
    surveys.survey_files_to_fact: surveys_sql.UPLOADED_MARKET_FACTS,
    surveys.fact_append_replace: surveys_sql.PURCHASE_FACTS_AFTER_THREE_RUNS,
    surveys.fact_strict_load: surveys_sql.ATOMIC_UPLOAD_OUTCOMES,
    surveys.market_rejects: surveys_sql.REJECTED_MARKET_ROWS,
    surveys.fact_reconciliation: surveys_sql.ROW_COUNTS_BY_STATUS,
    surveys.survey_number_profile: surveys_sql.NUMBER_PROFILE,
    surveys.duplicate_uploads: surveys_sql.DUPLICATE_UPLOADS,
    surveys.indicator_outliers: surveys_sql.COST_OUTLIERS,
    surveys.unmatched_labels: surveys_sql.UNMATCHED_LABELS,
    surveys.ambiguous_labels: surveys_sql.AMBIGUOUS_LABELS,
    surveys.ambiguous_label_repair: surveys_sql.SEASONS_BEFORE_AND_AFTER_REPAIR,
    surveys.dimension_extend: surveys_sql.EXTENDED_DIMENSIONS,
    surveys.survey_restatement: surveys_sql.RESTATED_MARKET_ROWS,
    cubes.catalog_requests: cubes_sql.CUBE_REQUESTS,
    cubes.cube_load: cubes_sql.LOADED_CUBES,
    cubes.cube_reload: cubes_sql.RELOADED_CUBES,
    cubes.cube_request_report: cubes_sql.REQUEST_STATUSES,
    cubes.filter_territory: cubes_sql.REGISTERED_ROWS,
    cubes.filter_cube: cubes_sql.CATALOGUED_ROWS,
    cubes.filter_periods: cubes_sql.ROWS_BY_PERIOD,
    cubes.first_last_periods: cubes_sql.EARLIEST_AND_LATEST_ROWS,
    cubes.cube_translation: cubes_sql.TRANSLATED_ROWS,
    cubes.cube_upsert: cubes_sql.LATEST_VALUES,
    cubes.cube_revision_history: cubes_sql.VALUE_HISTORY,
    cubes.cube_total_check: cubes_sql.TOTALS_RECONCILIATION,
    cubes.cube_coverage_gaps: cubes_sql.YEAR_GAPS,
    cubes.crop_yield_trend: cubes_sql.CROP_YIELDS,
    crops.crop_load: crops_sql.LOADED_ESTIMATES,
    crops.crop_reload: crops_sql.RELOADED_ESTIMATES,
    crops.crop_schema_inference: crops_sql.COLUMN_TYPES,
    crops.crop_estimate_revisions: crops_sql.ESTIMATE_REVISIONS,
    crops.crop_estimate_downscale: crops_sql.MUNICIPAL_ESTIMATES,
    livestock.pending_work: livestock_sql.PENDING_REQUESTS,
    livestock.livestock_failures: livestock_sql.FAILED_REQUESTS,
    livestock.load_progress: livestock_sql.GRID_PROGRESS,
    livestock.herd_national_share: livestock_sql.NATIONAL_SHARES,
    livestock.livestock_unit_prices: livestock_sql.UNIT_PRICES,
    livestock.herd_forecast: livestock_sql.HERD_TRENDS,
    livestock.livestock_repeats: livestock_sql.DUPLICATE_RECORDS,
    livestock.livestock_consolidation: livestock_sql.CONSOLIDATED_VALUES,
    sheets.sheet_translation: sheets_sql.TRANSLATED_LINES,
    sheets.sheet_forward_fill: sheets_sql.FILLED_LINES,
    sheets.sheet_observations: sheets_sql.OBSERVATIONS,
    sheets.product_units: sheets_sql.PRODUCT_UNITS,
    territory.municipality_scan: territory_sql.LISTED_IDS,
    territory.comparable_areas: territory_sql.COMPARABLE_AREAS,
    territory.comparable_planted_area: territory_sql.PLANTED_BY_COMPARABLE_AREA,
    territory.municipality_mart: territory_sql.METRICS_BY_MUNICIPALITY_AND_YEAR,
    territory.unregistered_codes: territory_sql.UNREGISTERED_CODES,
    service.fetch_with_retry: service_sql.FETCH_OUTCOMES,
    refresh.warehouse_refresh: refresh_sql.STORED_ROW_COUNTS,
    refresh.delivery_inventory: refresh_sql.DELIVERIES_BY_SOURCE,
    streaming.stream_survey_upload: surveys_sql.UPLOADED_RECORDS,
    streaming.stream_market_fact: streaming_sql.MARKET_FACTS_BY_ROW,
    streaming.stream_market_totals: streaming_sql.MARKET_TOTALS,
    streaming.stream_cube_current: streaming_sql.CELLS_WITH_FIRST_SEEN,
    streaming.stream_herd_load: streaming_sql.LIVESTOCK_BY_RESPONSE,
    streaming.stream_fetch_health: streaming_sql.HOURLY_HEALTH,
    markets.market_rollup: markets_sql.MARKET_TOTALS_BY_LEVEL,
    markets.indicator_weighted_means: markets_sql.WEIGHTED_INDICATORS,
    markets.outlet_rivals: markets_sql.TOP_COMPETITORS,
    markets.market_enrichment: markets_sql.SPENDING_PER_HECTARE,
    markets.market_white_space: markets_sql.UNSURVEYED_MARKETS,
    markets.survey_calibration: markets_sql.CALIBRATED_AREAS,
}
QUERIES_WITHOUT_SQL = [
    surveys.label_suggestions,
    service.live_fetch,
    markets.market_reach_approx,
    markets.cost_quantiles_approx,
    markets.frequent_outlets_approx,
    models.dose_imputation,
    models.sequence_prediction,
    models.market_potential,
    models.municipality_segments,
]


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table_name in SCHEMAS:
        make_df(spark, table_name, []).write.parquet(table_path(data_dir, table_name))
    return data_dir


@pytest.fixture(scope="module")
def odd_data(tiny_data, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_corrupted_copy(tiny_data, data_dir)
    return data_dir


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Run a test's selected queries concurrently, since a single query leaves most cores idle."""
    futures = {}

    def get_result(test_func, query, data_dir):
        if (query, data_dir) not in futures:
            for item in request.session.items:
                if item.function is test_func:
                    case_query = item.callspec.params["query"]
                    futures[case_query, data_dir] = executor.submit(
                        case_query, spark, data_dir
                    )
        return futures[query, data_dir].result()

    executor = ThreadPoolExecutor(6)
    with plans_of_writes() as plans:
        yield get_result
        executor.shutdown(cancel_futures=True)
    assert not [plan for plan in plans if "Cartesian" in plan or "NestedLoop" in plan]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_result_matches_sql(result_of, small_data, query):
    result_df = result_of(test_result_matches_sql, query, small_data)
    assert not any(
        join in get_physical_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )
    assert_matches_sql(result_df, SQL_BY_QUERY[query], small_data)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_odd_rows_match_sql(result_of, odd_data, query):
    result_df = result_of(test_odd_rows_match_sql, query, odd_data)
    assert_matches_sql(result_df, SQL_BY_QUERY[query], odd_data)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_are_no_error(result_of, no_data, query):
    result_df = result_of(test_empty_tables_are_no_error, query, no_data)
    if query in SQL_BY_QUERY:
        assert_matches_sql(result_df, SQL_BY_QUERY[query], no_data)
    else:
        assert result_df.isEmpty()
