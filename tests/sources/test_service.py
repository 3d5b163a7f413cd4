from pathlib import Path

import pytest

from celeiro.sources.service import LoggedService, RetryPolicy
from celeiro.sources.web import WebService
from tests.builders import make_df, log, get_physical_plan
from tests.comparison import collect_sorted

REQUESTS_SCHEMA = "dataset string, cd_mun string, ref_year int, url string"


def test_replay_stops_at_first_success_or_max_attempts(spark):
    attempts_df = log(
        spark,
        ("a", "fifth", None, None, None),
        ("a", "fifth", None, "[]", 500),
        ("a", "fifth", None, "[{"),
        ("a", "fifth", None, ""),
        ("a", "fifth", None, "[1]"),
        ("a", "twice", 2021, "[1]"),
        ("a", "twice", 2021, "[2]"),
        *[("a", "sixth", None, "", 503)] * 5,
        ("a", "sixth", None, "[1]"),
        *[("patient", "sixth", None, "", 503)] * 5,
        ("patient", "sixth", None, "[1]"),
        ("a", "unasked", None, "[1]"),
    )
    request_keys = [
        ("a", "fifth"),
        ("a", "twice", 2021),
        ("a", "twice"),
        ("a", "sixth"),
    ]
    requests_df = make_df(spark, REQUESTS_SCHEMA, [*request_keys, ("patient", "sixth")])
    outcomes_df = LoggedService(attempts_df).fetch(
        requests_df, RetryPolicy(5, 60, {"patient": RetryPolicy(10)})
    )
    assert collect_sorted(outcomes_df) == [
        ("a", "fifth", None, "ok", 5, 5, 200, "[1]"),
        ("a", "sixth", None, "failed", 5, 12, 503, None),
        ("a", "twice", None, "failed", 0, None, None, None),
        ("a", "twice", 2021, "ok", 1, 6, 200, "[1]"),
        ("patient", "sixth", None, "ok", 6, 19, 200, "[1]"),
    ]


def test_replay_drops_excess_attempts_before_shuffle(spark):
    outcomes_df = LoggedService(log(spark, *[("a", "1", None, "")] * 9)).fetch_logged(
        RetryPolicy(5)
    )
    assert "row_number(), 5, Partial" in get_physical_plan(outcomes_df)


def test_live_requests_are_retried_independently(spark, tmp_path):
    def flaky_transport(url, timeout):
        """Fail the first ``int(url)`` calls, each with a different failure mode."""
        counter_file = Path(tmp_path, url)
        counter_file.write_text(
            (counter_file.read_text() if counter_file.exists() else "") + "x"
        )
        call_count = len(counter_file.read_text())
        if call_count > int(url):
            return 200, '["ç"]'.encode()
        if call_count == 1:
            raise TimeoutError(timeout)
        return [(200, b"[NaN]"), (200, b"\xff"), (200, b"[{"), (503, b"{}")][
            call_count - 2
        ]

    requests_df = make_df(spark, REQUESTS_SCHEMA, [("a", n, None, n) for n in "045"])
    outcomes_df = WebService(2, transport=flaky_transport).fetch(
        requests_df, RetryPolicy(5, 0.01)
    )
    assert collect_sorted(
        outcomes_df, "cd_mun", "status", "attempts", "http_status", "body"
    ) == [
        ("0", "ok", 1, 200, '["ç"]'),
        ("4", "ok", 5, 200, '["ç"]'),
        ("5", "failed", 5, 503, None),
    ]
    assert outcomes_df.schema.simpleString() == (
        LoggedService(log(spark))
        .fetch(requests_df, RetryPolicy(1))
        .schema.simpleString()
    )


def test_default_transport_reads_file_urls(spark, tmp_path):
    (tmp_path / "last 2").write_bytes(b"a;b")
    urls = [
        ("here", f"{tmp_path.as_uri()}/last 2"),
        ("lost", f"{tmp_path.as_uri()}/absent"),
    ]
    downloads_df = WebService(1).download(
        make_df(spark, "name string, url string", urls), RetryPolicy(2)
    )
    succeeded, failed = collect_sorted(
        downloads_df, "name", "attempts", "content", "error"
    )
    assert succeeded == ("here", 1, b"a;b", None)
    assert failed[:3] == ("lost", 2, None) and "URLError" in failed[3]


def test_retry_policy_requires_at_least_one_attempt():
    with pytest.raises(ValueError):
        RetryPolicy(0)
