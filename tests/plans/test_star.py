import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from celeiro.plans.surveys import star
from celeiro.plans.surveys.encodings import (
    transcode_to_utf8,
    upload_with_encoding_detection,
)
from celeiro.plans.surveys.facts import encode, fact_table
from celeiro.plans.surveys.queries import read_dimensions, read_survey
from celeiro.plans.surveys.spec import DIMENSION_NAMES, MARKET, build_survey_dimensions
from celeiro.plans.surveys.sql import MARKET_FACTS
from celeiro.plans.surveys.upload import raw_table
from tests.builders import make_source_files_df, labels, make_survey_csv, make_survey_df
from tests.comparison import assert_matches_sql, collect_sorted
from tests.interruption import Stopped, stop_before_publishing


def test_separate_dimension_tables_produce_same_facts(spark, tiny_data):
    labels_df = read_dimensions(spark, tiny_data).labels
    tables = {}
    for name in DIMENSION_NAMES:
        dimension_df = labels_df.where(f"dim_name = '{name}'").select(
            "label_text", "label_id"
        )
        dimension_df.toDF(f"{name}.label", "number").createOrReplaceTempView(
            f"own_{name}"
        )
        tables[name] = star.DimensionTable(f"own_{name}", f"{name}.label", "number")
    dimensions = star.read_dimension_tables(spark, tables)
    facts_df = encode(read_survey(spark, tiny_data, MARKET), MARKET, dimensions)
    assert_matches_sql(facts_df, MARKET_FACTS, tiny_data)

    for invalid_args in (
        ("absent", "safra.label", "number"),
        ("own_safra", "safra.label"),
    ):
        with pytest.raises(LookupError, match="no table|no column id"):
            star.read_dimension_tables(
                spark, tables | {"safra": star.DimensionTable(*invalid_args)}
            )


def test_label_repair_resumes_after_interruption_and_is_idempotent(spark, warehouse):
    ambiguous_labels_df = labels(
        spark, ("cultura", 5, "A"), ("safra", 7, "02021"), ("sequencia", 93, "A")
    )
    raw_df = make_survey_df(spark, MARKET, {}, {}, {"sequencia": None})
    star.label_table(warehouse).append(ambiguous_labels_df)
    star.load_all_facts(
        warehouse, {"market": raw_df}, build_survey_dimensions(ambiguous_labels_df)
    )
    table = fact_table(warehouse, MARKET)
    assert table.read().count() == 8 + 8 + 4

    with stop_before_publishing("labels"), pytest.raises(Stopped):
        star.repair_ambiguous_labels(warehouse)
    star.repair_ambiguous_labels(warehouse)
    assert (
        collect_sorted(table.read(), "cultura", "safra", "sequencia")
        == [(1, 1, 93)] * 3
    )
    expected_retired_ids = [("cultura", 5, 1), ("safra", 7, 1), ("sequencia", 1, 93)]
    assert (
        collect_sorted(star.retired_ids_table(warehouse).read()) == expected_retired_ids
    )
    assert star.label_table(warehouse).read().count() == len(DIMENSION_NAMES)

    load_ids_before = table.load_ids()
    star.repair_ambiguous_labels(warehouse)
    assert table.load_ids() == load_ids_before


def test_encoding_is_detected_from_header(spark, warehouse):
    text = make_survey_csv(MARKET, "FEIJÃO").decode("latin1")
    source_encodings = [
        "utf-8-sig",
        "utf-16",
        "latin1",
        "cp850",
        "utf-16-le",
        "mac-roman",
    ]
    files = [
        {"file_bytes": text.encode(name), "file_encoding": "utf-8"}
        for name in source_encodings
    ]
    files = make_source_files_df(spark, "market", *files, f'{text}\n"open'.encode())
    report_df = upload_with_encoding_detection(warehouse, files)
    detected_encodings = [
        encoding for _, encoding in collect_sorted(report_df, "file_id", "encoding")
    ]
    assert detected_encodings == [
        "utf-8",
        "utf-16",
        "latin1",
        "cp850",
        None,
        None,
        None,
    ]
    upload_with_encoding_detection(warehouse, files, ["mac-roman"])
    stored_rows = collect_sorted(
        raw_table(warehouse, "market").read(), "file_id", "cultura"
    )
    assert stored_rows == [(file_id, "FEIJÃO") for file_id in (1, 2, 3, 4, 6)]


def test_transcoding_limits_arrow_batch_size(spark):
    def get_batch_bytes(contents: pa.Array) -> pa.Array:
        return pa.array([contents.nbytes] * len(contents))

    session = spark.newSession()
    single_file_df = make_source_files_df(
        session, "market", make_survey_csv(MARKET, "Ã" * 200_000)
    )
    files_df = single_file_df.withColumn(
        "file_id", F.explode(F.sequence(F.lit(1), F.lit(60)))
    ).coalesce(1)
    with_batch_size_df = files_df.withColumn(
        "batch", F.arrow_udf(get_batch_bytes, "bigint")("file_bytes")
    )
    rows = collect_sorted(transcode_to_utf8(with_batch_size_df), "encoding", "batch")
    assert [encoding for encoding, _ in rows] == ["latin1"] * 60
    assert max(size for _, size in rows) < 5 << 20
