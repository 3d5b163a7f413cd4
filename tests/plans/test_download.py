"""Tests for the live download, using a stub transport that returns synthetic responses."""

import json

import pytest
from celeiro.plans.cubes.load import cube_table, load_cubes
from celeiro.plans.service.feeds import LiveFeed
from celeiro.plans.service.landing import download_all_sources
from celeiro.plans.service.queries import live_fetch
from celeiro.sources.service import LoggedService, RetryPolicy
from celeiro.sources.tables import read_table
from celeiro.sources.web import ReplayWebClient, WebService
from tests.builders import make_df, make_livestock_body
from tests.comparison import collect_sorted
from tests.interruption import Stopped, stop_before_publishing

PAGES = {
    "/localidades/municipios": '[{"id": 11}, {"id": 12}, {"id": null}]',
    "/LevantamentoGraos.txt": "produto;área\nfeijão;1.5",
    "/t/839/n6/11/v/109,214/p/2022/c81/114253,114254/h/n": json.dumps(
        [{"D2C": "2022", "V": "7"}]
    ),
    "/h/n": "[]",
    "/74/periodos/2022/variaveis/106%7C215?localidades=N6[12]": make_livestock_body(
        ("Lã", "3")
    ),
}


def make_stub_client(pages):
    def transport(url, timeout):
        matches = [content for url_part, content in pages.items() if url_part in url]
        return (200, matches[0].encode()) if matches else (404, b"")

    return WebService(2, transport=transport)


@pytest.fixture
def feed(warehouse):
    return LiveFeed(warehouse, make_stub_client(PAGES))


def test_download_is_idempotent_for_same_load_id(warehouse, feed):
    download_args = (feed.endpoints, feed.catalog(), feed.register(), "2022")
    download_all_sources(warehouse, feed.service, *download_args, load_id="monday")
    rerun_result = download_all_sources(
        warehouse, make_stub_client({"": "[1]"}), *download_args, load_id="monday"
    )
    status_counts_df = rerun_result.responses.groupBy("status", "attempts").count()
    assert collect_sorted(status_counts_df) == [("failed", 10, 5), ("ok", 1, 15)]
    assert collect_sorted(rerun_result.files, "error") == [
        (None,),
        (None,),
        ("status 404",),
    ]


def test_missing_municipality_list_raises_lookup_error(warehouse):
    with pytest.raises(LookupError):
        LiveFeed(warehouse, make_stub_client({})).register()


def test_interrupted_download_resumes_after_last_committed_batch(spark, warehouse):
    request_rows = [("a", str(n), None, f"page {n}") for n in range(30)]
    requests_df = make_df(
        spark, "dataset string, cd_mun string, ref_year int, url string", request_rows
    )

    def run_download(response_body):
        client = WebService(
            2, transport=lambda url, timeout: (200, response_body), requests_per_load=10
        )
        return client.land(
            requests_df, RetryPolicy(1), warehouse.table("landing", "pages"), "monday"
        )

    with stop_before_publishing("pages", after_loads=2), pytest.raises(Stopped):
        run_download(b'"first run"')
    landed_df = run_download(b'"second run"')
    assert collect_sorted(landed_df, "cd_mun") == collect_sorted(requests_df, "cd_mun")
    assert 0 < landed_df.where("body LIKE '%second%'").count() < 20


def test_retry_loop_matches_log_replay_for_same_attempts(spark, tiny_data):
    log_df = read_table(spark, tiny_data, "api_responses")
    responses_df = log_df.selectExpr(
        "*",
        "concat_ws('/', dataset, cd_mun, ref_year) AS url",
        "response_id AS reply_id",
        "fetched_at AS replied_at",
        "binary(body_text) AS body_bytes",
    )
    requests_df = responses_df.select("dataset", "cd_mun", "ref_year", "url").distinct()
    retry = RetryPolicy(5, 60)
    downloaded = collect_sorted(
        ReplayWebClient(replies=responses_df)
        .fetch(requests_df, retry)
        .drop("response_id")
    )
    assert downloaded == collect_sorted(
        LoggedService(log_df).fetch_logged(retry).drop("response_id")
    )


def test_recorded_download_has_one_outcome_per_request(spark, tiny_data):
    landed_df = live_fetch(spark, tiny_data)
    codes_df = (
        read_table(spark, tiny_data, "municipalities")
        .select("cd_mun")
        .dropna()
        .distinct()
    )
    assert (
        landed_df.count()
        == landed_df.select("dataset", "cd_mun", "url").distinct().count()
    )
    assert landed_df.where("url IS NULL").count() == (7 + 3) * codes_df.count()
    assert landed_df.select("dataset").distinct().count() == 7 + 3 + 3
    successful_df = landed_df.where("status = 'ok'")
    assert (
        successful_df.where("url IS NULL").select("dataset").distinct().count() == 7 + 3
    )
    # API requests can succeed on a retry, but file downloads are attempted only once.
    retry_flags = collect_sorted(
        successful_df.selectExpr("url IS NOT NULL", "attempts > 1").distinct()
    )
    assert retry_flags == [(False, False), (False, True), (True, False)]
