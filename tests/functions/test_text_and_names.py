import pytest
from pyspark.sql import functions as F

from celeiro.functions.names import resolve_names, sanitize_column_names, table_name
from celeiro.functions.text import decode, fill_template, normalize_text
from tests.builders import make_df


def test_decode_returns_null_for_invalid_bytes_or_unknown_encoding(spark):
    cases = [
        (b"S\xe3o", "latin1", "São"),
        (b"S\xc3\xa3o", "UTF-8", "São"),
        (b"S\xe3o", "utf-8", None),
        (b"\x80\x93\xe3", "cp1252", "€“ã"),
        (b"abc", "ebcdic", None),
    ]
    df = make_df(spark, "content binary, encoding string", cases)
    decoded = df.select(decode(F.col("content"), F.col("encoding"))).collect()
    assert [row[0] for row in decoded] == [case[2] for case in cases]


def test_normalize_text_strips_accents_uppercases_and_trims_spaces(spark):
    df = make_df(spark, "t string", [(" Feijão ",), ("feijão",), ("\tA b",), (None,)])
    normalized = [row[0] for row in df.select(normalize_text(F.col("t"))).collect()]
    assert normalized == ["FEIJAO", "FEIJAO", "\tA B", None]


def test_fill_template_substitutes_values_verbatim(spark):
    df = make_df(spark, "code string, year int", [("{year} %s", 2021)])
    url = fill_template("/{year}/106%7C215/{code}/{extra}", extra=F.lit("x"))
    assert df.select(url).first()[0] == "/2021/106%7C215/{year} %s/x"


def test_sanitize_column_names_preserves_valid_non_colliding_names():
    mapping = sanitize_column_names(
        ["ANO", "ano", "Área total", "", "a,b", "file_id"], reserved=["file_id"]
    )
    assert {name for name, column in mapping.items() if name == column} == {
        "ano",
        "Área total",
    }
    assert len({column.lower() for column in mapping.values()} - {"file_id"}) == 6
    assert sanitize_column_names(["ANO"], existing=list(mapping.values())) == {
        "ANO": mapping["ANO"]
    }


def test_table_name_avoids_collisions():
    assert table_name("rawdata_crops") == "rawdata_crops"
    assert len({table_name(name) for name in ["a_b", "a b", "A_B", "a.b"]}) == 4


def test_resolve_names_defaults_to_all_names():
    assert (
        resolve_names(None, ["a", "b"], "dataset")
        == resolve_names([], ["a", "b"], "dataset")
        == ["a", "b"]
    )
    assert resolve_names(["b", "b"], ["a", "b"], "dataset") == ["b"]
    with pytest.raises(ValueError, match="unknown dataset: c"):
        resolve_names(["a", "c"], ["a", "b"], "dataset")
