import json
import random

from pyspark.sql import functions as F

from celeiro.functions.documents import (
    first_json_value,
    has_no_nulls,
    is_well_formed,
    parse_json_array,
)
from tests.builders import make_df


def apply(spark, func, texts):
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(df.select("text", func(F.col("text"))).collect())


def test_is_well_formed_requires_exactly_one_json_value(spark):
    valid = [
        "[]",
        " {} \n",
        "null",
        "12",
        '"text"',
        '{"a": 1, "a": 2}',
        '[{"a": "\\u00e7\\""}]',
    ]
    invalid = [
        None,
        "",
        " ",
        "<html>",
        "[",
        '[{"a": 1}',
        "[] x",
        "{}}",
        "[1,]",
        "{'a': 1}",
        "[NaN]",
    ]
    invalid += [
        "[01]",
        '["\\x"]',
        '["line\nbreak"]',
        "[] []",
        '[],"b":2',
        '1,"read_to_the_end":true}',
    ]
    assert apply(spark, is_well_formed, valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


def test_is_well_formed_matches_python_json_parser(spark):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng = random.Random(2)
    tokens = [*"[]{},: ", '"a"', '"a":', "1", "-", "0", ".5", "null", '"']
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(20_000)}
    assert apply(spark, is_well_formed, texts) == {
        text: is_valid_json(text) for text in texts
    }


def test_distinguishes_arrays_of_objects_from_other_json(spark):
    valid = ["[]", '\n [{"a": "1"}, {}]', '[{"a": {"b": 1}, "c": null}]']
    invalid = [
        '{"a": "1"}',
        "[1]",
        '[{"a": "1"}, null]',
        '[{"a": "1"}, "x"]',
        "[[]]",
        '["", {}]',
        None,
    ]
    for element_type in ("map<string, string>", "struct<a: variant>"):
        actual = apply(
            spark,
            lambda text, e=element_type: has_no_nulls(parse_json_array(text, e)),
            valid + invalid,
        )
        assert actual == {text: text in valid for text in valid + invalid}


def test_first_json_value_uses_document_order_not_key_order(spark):
    expected = {'{"9": "a", "1": "b"}': "a", '{"1": null, "2": "b"}': None, "{}": None}
    actual = apply(
        spark,
        lambda t: first_json_value(F.from_json(t, "map<string,string>")),
        expected,
    )
    assert actual == expected
