import pytest

from celeiro.operators.periods import validate_period, select_periods
from tests.builders import make_df
from tests.comparison import collect_sorted

YEARS = [None, " 2017", "20/21", "2000", "2006", "2008", "2022", "2022"]


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        ("2017", [" 2017"]),
        ("2000,2007:2009", ["2000", "2008"]),
        ("2000:2006,2006,2003:2007", ["2000", "2006"]),
        ("all", YEARS),
        ("first 1", ["2000"]),
        ("last 2", [" 2017", "2022", "2022"]),
        ("last 99", [" 2017", *YEARS[3:]]),
    ],
)
def test_period_expression_selects_matching_rows(spark, period, expected):
    rows = [("a", year) for year in YEARS] + [("b", "1990"), ("b", "2030")]
    selected_df = select_periods(
        make_df(spark, "c string, y string", rows), [period], "y", ["c"]
    )
    assert collect_sorted(selected_df.where("c = 'a'")) == [
        (period, "a", year) for year in expected
    ]


@pytest.mark.parametrize(
    "period", ["", "2022:2020", "2020-2022", "2020,", "last 0", "ALL", "1:2:3"]
)
def test_rejects_malformed_periods(spark, period):
    with pytest.raises(ValueError):
        validate_period(period)
    with pytest.raises(ValueError):
        select_periods(make_df(spark, "y string", []), [period], "y")
