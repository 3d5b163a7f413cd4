import json

import pytest

from celeiro.plans.livestock import analysis, responses
from celeiro.plans.livestock.progress import build_pending_requests
from celeiro.plans.livestock.spec import HERD, PRODUCT
from tests.builders import make_df, glossary, make_livestock_body, log, register
from tests.comparison import collect_sorted

OUTCOMES_SCHEMA = "dataset string, cd_mun string, ref_year int, body string"
VALID_BODY = make_livestock_body(("Bovino", "900", "12"))
VALID_RESULT = json.loads(VALID_BODY)[0]["resultados"][0]


def make_response_body(*results):
    return json.dumps([{"resultados": results}])


def test_request_status_reports_reason_for_missing_results(spark):
    expected = {
        VALID_BODY: None,
        make_livestock_body(
            ("Bovino", "junk", "..."), ("Ovino", "1", None), ("Lã", "1", " 07")
        ): None,
        json.dumps([{"resultados": [VALID_RESULT]}, {"resultados": "second"}, 3]): None,
        make_response_body(
            VALID_RESULT | {"series": [[], *VALID_RESULT["series"][1:], "third"]}
        ): None,
        None: "no_answer",
        make_response_body(): "empty",
        "[]": "malformed",
        "[null]": "malformed",
        VALID_BODY[1:-1]: "malformed",
        json.dumps([{"resultados": VALID_RESULT}]): "malformed",
        json.dumps([[], {"resultados": [VALID_RESULT]}]): "malformed",
        make_response_body(VALID_RESULT, None): "malformed",
        make_response_body(VALID_RESULT, "text"): "malformed",
        make_response_body(VALID_RESULT | {"classificacoes": []}): "malformed",
        make_response_body(VALID_RESULT | {"series": [{}, {"serie": {}}]}): "malformed",
        make_livestock_body(("Bovino", "1", "2"), ("Ovino", "900")): "malformed",
        make_livestock_body(("Bovino", "1", "2.5")): "malformed",
        make_livestock_body(("Bovino", "1", str(2**63))): "malformed",
    }
    outcomes_df = make_df(
        spark, OUTCOMES_SCHEMA, [("herd", str(body), 2021, body) for body in expected]
    )
    statuses_df = responses.get_request_statuses(
        responses.parse_results(outcomes_df, glossary(spark), None)
    )
    assert dict(collect_sorted(statuses_df, "cd_mun", "reason")) == {
        str(b): r for b, r in expected.items()
    }


def test_request_is_rejected_if_any_product_has_no_unit_mapping(spark):
    results_by_code = {
        "A": [("Leite", "1"), ("Wool", "-")],
        "B": [("Leite", "1"), ("Mel", "2")],
    }
    rows = [
        ("product", code, 2022, make_livestock_body(*results))
        for code, results in results_by_code.items()
    ]
    units_df = make_df(
        spark, "product string, unit string", [("Milk", "liters"), ("Wool", None)]
    )
    glossary_df = glossary(spark, ("Leite", "Milk"))
    results_df = responses.parse_results(
        make_df(spark, OUTCOMES_SCHEMA, rows), glossary_df, units_df
    )
    assert collect_sorted(
        PRODUCT.table_rows(responses.filter_valid_results(results_df))
    ) == [
        ("A", "2022", "Milk", "liters", 1),
        ("A", "2022", "Wool", None, 0),
    ]
    assert collect_sorted(responses.get_request_statuses(results_df), "reason") == [
        (None,),
        ("no_unit",),
    ]


def test_national_shares_skip_only_invalid_results(spark):
    marker_result = json.loads(make_livestock_body(("Ovino", "5", "X")))[0][
        "resultados"
    ][0]
    outcomes_df = make_df(
        spark,
        OUTCOMES_SCHEMA,
        [("herd", "A", 2021, make_response_body(7, marker_result, VALID_RESULT))],
    )
    shares_df = responses.compute_national_shares(outcomes_df, glossary(spark))
    assert collect_sorted(shares_df) == [("A", 2021, "Bovino", 12, 900, 12 / 900)]


def test_pending_requests_exclude_only_stored_municipality_year_pairs(spark):
    stored_df = make_df(
        spark, "cd_mun string, ref_year int", [("A", 2021), ("B", 2022), (None, 2021)]
    )
    pending_df = build_pending_requests(
        HERD, [2021, 2022], register(spark, "A", "B", "B"), stored_df
    )
    assert collect_sorted(pending_df, "ref_year", "cd_mun") == [
        (2021, "B"),
        (2022, "A"),
    ]


def test_forecasts_are_exact_for_large_herds_and_never_negative(spark):
    series = {
        "large": [10**15, 10**15 + 1, 10**15 + 2],
        "dying": [90, 50, 10],
        "short": [5, 0, 7],
    }
    rows = [
        ("herd", code, str(2019 + offset), "Bovine", None, head_count)
        for code, head_counts in series.items()
        for offset, head_count in enumerate(head_counts)
    ]
    forecasts_df = analysis.forecast_herds(make_df(spark, "stored_livestock", rows * 2))
    assert collect_sorted(forecasts_df.drop("type_of_herd")) == [
        ("dying", 3, 2022, -40.0, 0.0),
        ("large", 3, 2022, 1.0, 10**15 + 3),
    ]
