import pytest

from celeiro.plans.crops.inference import profile_columns
from celeiro.plans.crops.load import crop_table, load_crop_files
from celeiro.sources.delimited import read_deliveries
from tests.builders import make_source_files_df
from tests.comparison import collect_sorted


@pytest.fixture
def load(spark, warehouse):
    def run_load(*files, **options):
        files_df = make_source_files_df(spark, "crop_grain", *files)
        return load_crop_files(warehouse, files_df, ["crop_grain"], **options)

    return run_load


def stored(warehouse):
    return crop_table(warehouse, "crop_grain").read().drop("file_id")


def test_schema_is_inferred_from_all_files(warehouse, load):
    result = load(
        b"n;x;t;d\n5000000000;1;1,5;2020-01-01", b"x;n\n2.5;NA", b"n;other", b"n\n1;2"
    )
    assert stored(warehouse).dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("t", "string"),
        ("d", "string"),
    ]
    assert collect_sorted(stored(warehouse)) == [
        (None, 2.5, None, None),
        (5e9, 1.0, "1,5", "2020-01-01"),
    ]
    statuses = [
        status for _, status in collect_sorted(result.files, "file_id", "status")
    ]
    assert statuses == ["readable", "readable", "empty", "unreadable"]


def test_later_files_evolve_schema_without_data_loss(warehouse, load):
    load(b"a;b.c\n1;2")
    load(b"a;new\n3;4")
    load(b"a;b.c\n1.5;text")
    assert collect_sorted(stored(warehouse)) == [
        (1.0, "2", None),
        (1.5, "text", None),
        (3.0, None, 4),
    ]


def test_columns_with_duplicate_empty_or_reserved_headers_are_preserved(
    warehouse, load
):
    load(b"a;a;A;;file_id;load_id;values;a.1\n1;2;3;4;5;6;7;8")
    assert collect_sorted(stored(warehouse)) == [(1, 2, 3, 4, 5, 6, 7, 8)]


def test_very_wide_file_loads_with_other_files(warehouse, load):
    columns = [f"c{n}" for n in range(1001)]
    load(b"a\n1", f"{';'.join(columns)}\n{';'.join(columns)}".encode())
    assert collect_sorted(stored(warehouse), "a", *columns) == [
        (None, *columns),
        (1, *[None] * 1001),
    ]


def test_load_is_idempotent_after_type_widening(warehouse, load):
    for load_id, content in [("mon", b"a\n1"), ("tue", b"a\n1.5"), ("mon", b"a\n1")]:
        load(content, load_id=load_id)
    assert collect_sorted(stored(warehouse)) == [(1.0,), (1.5,)]


def test_reset_requires_all_files_readable_and_preserves_schema(warehouse, load):
    assert load(b"a;b\n1.5;x", reset=True).written == ["crop_grain"]
    assert load(b"a\n2", b'a\n"', reset=True).written == load(reset=True).written == []
    assert collect_sorted(stored(warehouse)) == [(1.5, "x")]
    load(b"a\n2", reset=True)
    assert stored(warehouse).dtypes == [("a", "double"), ("b", "string")]
    assert collect_sorted(stored(warehouse)) == [(2.0, None)]
    load(b"a\ntext", reset=True)
    assert collect_sorted(stored(warehouse)) == [("text", None)]
    load(b"a", reset=True)
    assert stored(warehouse).isEmpty()


def test_rejects_unknown_datasets(spark, warehouse):
    with pytest.raises(ValueError, match="unknown dataset"):
        load_crop_files(warehouse, make_source_files_df(spark, "crop_grain"), ["grain"])


def test_first_non_empty_file_pins_column_types(spark):
    files = read_deliveries(
        make_source_files_df(spark, "crop_cane", b"z", b"a;a;b\n1;x", b"b;z\n1;1,5")
    )
    assert collect_sorted(profile_columns(files).drop("source_name")) == [
        (2, 1, "a", "bigint", 0, "bigint"),
        (2, 2, "a", "string", 0, "bigint"),
        (2, 3, "b", "double", 1, "double"),
        (3, 1, "b", "bigint", 0, "double"),
        (3, 2, "z", "string", 0, None),
    ]
