import pytest

from celeiro.plans.surveys import upload
from celeiro.plans.surveys.spec import PURCHASE
from celeiro.sources.delimited import read_deliveries
from tests.builders import at, make_source_files_df, make_df, make_survey_csv
from tests.comparison import collect_sorted

REVERSED_COLUMNS = PURCHASE.columns[::-1]
COLUMNS_WITHOUT_AREA = [column for column in PURCHASE.columns if column != "area"]


def stored_crops(warehouse):
    return [
        crop
        for (crop,) in collect_sorted(
            upload.raw_table(warehouse, "purchase").read(), "cultura"
        )
    ]


def make_reset_file(content, **overrides):
    return {"file_bytes": content, "reset_flag": True, **overrides}


def test_loads_only_files_whose_columns_match_table_schema(spark, warehouse):
    files_df = make_source_files_df(
        spark,
        "purchase",
        make_survey_csv(PURCHASE, "FEIJÃO", "FEIJÃO", columns=REVERSED_COLUMNS),
        make_survey_csv(PURCHASE, "lacking", columns=COLUMNS_WITHOUT_AREA),
        make_survey_csv(PURCHASE, "doubled", columns=[*PURCHASE.columns, "area", "na"]),
        make_survey_csv(PURCHASE, "lower case").replace(b"CULTURA", b"Cultura"),
        make_survey_csv(PURCHASE, '"left open'),
    )
    report_df = upload.upload_deliveries(warehouse, files_df)
    assert stored_crops(warehouse) == ["FEIJÃO", "FEIJÃO"]
    assert collect_sorted(report_df.drop("file_name")) == [
        ("purchase", 1, "accepted", [], [], 2),
        ("purchase", 2, "mismatch", ["AREA"], [], 1),
        ("purchase", 3, "mismatch", [], ["AREA", "NA"], 1),
        ("purchase", 4, "mismatch", ["CULTURA"], ["Cultura"], 1),
        ("purchase", 5, "unreadable", None, None, None),
    ]


def test_file_validation_uses_target_table_schema(spark, warehouse):
    table = warehouse.table("rawdata", "own").create(
        make_df(spark, "regiao string", []).schema
    )
    parsed_files = read_deliveries(
        make_source_files_df(spark, "own", "REGIÃO".encode("latin1"), b"REGIAO")
    )
    validated_df = upload.validate_file_structure(parsed_files.summary, {"own": table})
    assert collect_sorted(validated_df, "status") == [("accepted",), ("mismatch",)]


@pytest.mark.parametrize(
    ("reset_file", "expected"),
    [
        (make_reset_file(make_survey_csv(PURCHASE, "reset")), ["after", "reset"]),
        (make_reset_file(make_survey_csv(PURCHASE)), ["after"]),
        (
            make_reset_file(make_survey_csv(PURCHASE, "reset"), received_at=at(3)),
            ["after", "reset"],
        ),
        (
            make_reset_file(make_survey_csv(PURCHASE, "reset"), received_at=at(9)),
            ["reset"],
        ),
        (
            make_reset_file(
                make_survey_csv(PURCHASE, "x", columns=COLUMNS_WITHOUT_AREA)
            ),
            ["after", "before", "old"],
        ),
    ],
    ids=["replaces", "header only", "same moment", "received last", "refused"],
)
def test_resets_apply_in_arrival_order(spark, warehouse, reset_file, expected):
    upload.upload_deliveries(
        warehouse,
        make_source_files_df(spark, "purchase", make_survey_csv(PURCHASE, "old")),
    )
    files = [
        make_survey_csv(PURCHASE, "before"),
        reset_file,
        make_survey_csv(PURCHASE, "after"),
    ]
    upload.upload_deliveries(
        warehouse, make_source_files_df(spark, "purchase", *files), honor_resets=True
    )
    assert stored_crops(warehouse) == expected


def test_upload_csv_from_file_paths(warehouse, tmp_path):
    first_path, second_path, bad_path = (
        tmp_path / name for name in ("first.csv", "second.csv", "bad.csv")
    )
    first_path.write_bytes(make_survey_csv(PURCHASE, "FEIJÃO"))
    second_path.write_text(
        make_survey_csv(PURCHASE, "CAFÉ").decode("latin1").replace(";", "|"),
        "utf-8-sig",
    )
    bad_path.write_bytes(make_survey_csv(PURCHASE, "bad", columns=COLUMNS_WITHOUT_AREA))

    with pytest.raises(ValueError, match="unknown survey"):
        upload.upload_csv(warehouse, str(first_path), "retail", create=True)
    with pytest.raises(LookupError):
        upload.upload_csv(warehouse, str(first_path), "purchase")
    report_df = upload.upload_csv(
        warehouse, [str(first_path), str(bad_path)], "purchase", create=True
    )
    assert collect_sorted(report_df, "status") == [("accepted",), ("mismatch",)]
    with pytest.raises(upload.ResetRejectedError):
        upload.upload_csv(
            warehouse, [str(first_path), str(bad_path)], "purchase", reset=True
        )
    assert stored_crops(warehouse) == ["FEIJÃO"]

    options = {"create": True, "reset": True, "separator": "|", "encoding": "utf8"}
    upload.upload_csv(warehouse, str(second_path), "purchase", **options)
    assert stored_crops(warehouse) == ["CAFÉ"]
