import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from celeiro.functions import numbers
from tests.builders import make_df


def apply(spark, func, texts):
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(df.select("text", func("text")).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_cast_mode(request, settings):
    settings("spark.sql.ansi.enabled", request.param)


@pytest.mark.usefixtures("any_cast_mode")
def test_parses_integers(spark):
    expected = {
        "007": 7,
        " 12 ": 12,
        "+3": 3,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
    }
    invalid = ["12.0", "2147483648", "", " ", "1 2", "\t1", "1\n", "\u0661", "1e3"]
    expected |= dict.fromkeys([*invalid, None])
    assert apply(spark, numbers.to_int, expected) == expected
    assert apply(spark, numbers.to_long, [str(2**63 - 1), str(2**63)]) == {
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }


@pytest.mark.usefixtures("any_cast_mode")
def test_parses_decimals(spark):
    valid_cases = {
        "1,5": "1.5",
        "-0,25": "-0.25",
        "1.234": "1.234",
        " 2,5E-03 ": "0.0025",
        ",5": "0.5",
        "5,": "5",
        "0,00000000005": "1e-10",
        "-0,00000000005": "-1e-10",
        "9" * 28: "9" * 28,
        "0e99": "0",
        "1e-999999999": "0",
    }
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    invalid = [
        "1.234,5",
        "NaN",
        "Infinity",
        " ",
        "",
        "1e28",
        "1e999999999",
        "1d",
        "5%",
        ",",
    ]
    expected |= dict.fromkeys([*invalid, None])
    assert apply(spark, numbers.to_number, expected) == expected


def test_to_number_matches_python_decimal(spark):
    def parse_decimal(text):
        normalized = text.replace(",", ".")
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", normalized
        ):
            return None
        value = Decimal(normalized)
        if value and value.adjusted() >= 28:
            return None
        return value.quantize(Decimal("1e-10"), ROUND_HALF_UP, Context(prec=60))

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("000159,.eE-+ ", k=rng.randint(1, 9)))
        for _ in range(20_000)
    }
    assert apply(spark, numbers.to_number, texts) == {
        text: parse_decimal(text) for text in texts
    }


def test_to_double_rejects_decimal_comma(spark):
    expected = {
        "1.5": 1.5,
        " 2e3": 2000.0,
        "1,5": None,
        "NaN": None,
        "1e28": None,
        "1f": None,
    }
    assert apply(spark, numbers.to_double, expected) == expected


def test_blank_to_null_matches_only_a_single_space(spark):
    expected = {" ": None, "  ": "  ", "": "", "1": "1"}
    assert apply(spark, numbers.blank_to_null, expected) == expected


def test_markers_require_exact_match(spark):
    texts = ["-", "..", "...", "X", "-5", "x", " -", None]
    assert apply(spark, numbers.replace_markers, texts) == dict(
        zip(texts, ["0"] * 4 + texts[4:])
    )
    assert apply(spark, numbers.marker_of, texts) == dict(
        zip(texts, texts[:4] + [None] * 4)
    )
    assert apply(spark, lambda c: numbers.replace_markers(c, None), ["X"]) == {
        "X": None
    }


def test_arithmetic_preserves_ten_decimal_places(spark):
    tiny, huge = Decimal("1e-10"), Decimal("5e27")
    pairs = [(3 * tiny, tiny), (huge, Decimal(0))]
    df = make_df(spark, "a decimal(38,10), b decimal(38,10)", pairs)
    result_df = df.select(
        numbers.subtract_decimals("a", "b"),
        numbers.multiply_decimal("a", 3),
        numbers.safe_divide("a", "b"),
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        numbers.DECIMAL_TYPE,
        numbers.DECIMAL_TYPE,
        "double",
    ]
    assert result_df.collect() == [
        (2 * tiny, 9 * tiny, pytest.approx(3.0)),
        (huge, None, None),
    ]
