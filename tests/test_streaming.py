"""Test each stream with out-of-order input and a restart after a failure mid micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from celeiro.plans.cubes.revisions import current_cells_table
from celeiro.plans.surveys.facts import fact_table
from celeiro.plans.surveys.queries import read_dimensions, read_uploaded_records
from celeiro.plans.surveys.spec import MARKET
from celeiro.plans.surveys.sql import UPLOADED_RECORDS
from celeiro.sources.tables import SCHEMAS, read_table, table_path
from celeiro.streaming import sql, statistics, surveys
from celeiro.streaming.jobs import STREAMS
from celeiro.streaming.runner import Runner, replay
from tests.builders import make_response_log_row, make_df, glossary, make_livestock_body
from tests.comparison import assert_matches_sql, collect_sorted
from tests.interruption import stop_before_publishing


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "position"))


@pytest.fixture
def scrambled(spark, tiny_data, tmp_path):
    def make_stream(table_name):
        shuffled_df = read_table(spark, tiny_data, table_name).repartitionByRange(
            3, F.rand(11)
        )
        shuffled_df.write.parquet(table_path(str(tmp_path), table_name))
        return replay(spark, str(tmp_path), table_name)

    return make_stream


def stop_and_restart(start_query, table_name):
    with stop_before_publishing(table_name, after_loads=1):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]


def test_survey_upload_recovers_after_restart(warehouse, runner, scrambled, tiny_data):
    files_df = scrambled("source_files")
    stop_and_restart(
        lambda: surveys.upload_arrivals(files_df, warehouse, runner), "rawdata_market"
    )
    assert_matches_sql(read_uploaded_records(warehouse), UPLOADED_RECORDS, tiny_data)


def test_market_facts_recover_after_restart(
    spark, warehouse, runner, scrambled, tiny_data
):
    inputs = (scrambled("market_survey"), read_dimensions(spark, tiny_data))
    stop_and_restart(
        lambda: surveys.encode_arrivals(*inputs, warehouse, runner), "market"
    )
    assert_matches_sql(
        fact_table(warehouse, MARKET).read(), sql.MARKET_FACTS_BY_ROW, tiny_data
    )


def test_market_totals_recover_after_restart(warehouse, runner, scrambled, tiny_data):
    survey_df = scrambled("market_survey")
    stop_and_restart(
        lambda: surveys.total_arrivals(survey_df, warehouse, runner), "market_totals"
    )
    assert_matches_sql(
        surveys.totals_table(warehouse).read(), sql.MARKET_TOTALS, tiny_data
    )


def test_current_cells_recover_after_restart(warehouse, runner, scrambled, tiny_data):
    cells_df = scrambled("cube_cells")
    stop_and_restart(
        lambda: statistics.merge_arrivals(cells_df, warehouse, runner), "current_cells"
    )
    assert_matches_sql(
        current_cells_table(warehouse).read(), sql.CELLS_WITH_FIRST_SEEN, tiny_data
    )


def test_herd_load_recovers_after_restart(
    spark, warehouse, runner, scrambled, tiny_data
):
    inputs = (
        scrambled("api_responses"),
        read_table(spark, tiny_data, "glossary"),
        warehouse,
    )
    stop_and_restart(
        lambda: statistics.load_herd_attempts(*inputs, runner), "answered_herds"
    )
    herds_df = statistics.livestock_by_response_table(warehouse).read()
    assert_matches_sql(herds_df, sql.LIVESTOCK_BY_RESPONSE, tiny_data)


def test_service_health_aggregates_by_utc_hour(
    settings, warehouse, runner, scrambled, tiny_data
):
    settings("spark.sql.session.timeZone", "Asia/Kolkata")
    log_df = scrambled("api_responses")
    stop_and_restart(
        lambda: statistics.monitor_attempts(log_df, warehouse, runner), "service_health"
    )
    assert_matches_sql(
        statistics.health_table(warehouse).read(), sql.HOURLY_HEALTH, tiny_data
    )


@pytest.mark.parametrize(
    ("name", "table", "expected"),
    [
        ("market_totals", surveys.totals_table, sql.MARKET_TOTALS),
        ("fetch_health", statistics.health_table, sql.HOURLY_HEALTH),
    ],
    ids=["totals", "health"],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    warehouse, runner, scrambled, tiny_data, tmp_path, name, table, expected
):
    job = STREAMS[name]
    stream_df = scrambled(job.table)
    job.start(stream_df, tiny_data, warehouse, runner).awaitTermination()
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "position" / "commits" / commit_file).unlink()
    job.start(stream_df, tiny_data, warehouse, runner).awaitTermination()
    assert_matches_sql(table(warehouse).read(), expected, tiny_data)


def test_late_attempts_replace_or_retract_a_response(
    spark, warehouse, runner, tmp_path
):
    source_dir = str(tmp_path / "inbox")

    def ingest(*attempts):
        make_df(spark, "api_responses", attempts).write.mode("append").parquet(
            source_dir
        )
        log_df = spark.readStream.schema(SCHEMAS["api_responses"]).parquet(source_dir)
        statistics.load_herd_attempts(
            log_df, glossary(spark), warehouse, runner
        ).awaitTermination()
        return collect_sorted(
            statistics.livestock_by_response_table(warehouse).read(), "response_id"
        )

    def make_success(response_id, code="A"):
        return make_response_log_row(
            response_id, "herd", code, 2021, make_livestock_body(("Bovino", "9", "1"))
        )

    assert ingest(make_success(50), make_success(99, "B")) == [(50,), (99,)]
    assert ingest(make_success(60), make_success(40)) == [(40,), (99,)]
    assert ingest(
        *[make_response_log_row(n, "herd", "A", 2021, None, None) for n in range(10)]
    ) == [(99,)]
