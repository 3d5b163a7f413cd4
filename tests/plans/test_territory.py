from celeiro.plans.territory.lists import LIST_SOURCE, load_municipality_lists
from celeiro.plans.territory.register import group_comparable_areas
from tests.builders import make_source_files_df, make_df
from tests.comparison import collect_sorted


def test_only_top_level_integers_are_parsed_as_ids(spark, warehouse):
    invalid_ids = ['"7"', "7.5", "true", "null", "[7]", str(2**63), "1e400"]
    entries = [f'{{"id": {value}}}' for value in [2**63 - 1, 7, 7, *invalid_ids]]
    valid_json = f'[{", ".join(entries)},\n{{"micro": {{"id": 1}}}}]'.encode()
    # These documents are intentionally malformed.
    malformed_files = [
        b'[{"id": 1}, {"id"',
        b'{"id": 1}',
        b'[{"id": 1}, 2]',
        b"",
        b'[{"id": "\xff"}]',
    ]
    ids_df = load_municipality_lists(
        warehouse,
        make_source_files_df(spark, LIST_SOURCE, valid_json, b"[]", *malformed_files),
    )
    assert collect_sorted(ids_df) == [(1, None)] * 8 + [(1, 7), (1, 7), (1, 2**63 - 1)]
    report = collect_sorted(
        warehouse.table("reports", "municipality_lists").read(), "file_id", "status"
    )
    assert [status for _, status in report] == ["loaded", "empty"] + ["malformed"] * 5


def test_ids_are_parsed_from_literals_without_rounding(spark, warehouse):
    expected_ids = {
        "1e-19": None,
        "7.0000000000000000001": None,
        "9007199254740993e0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "12.0": 12,
        "0.0150E+4": 150,
        "1200e-2": 12,
        "-0.0e99": 0,
        "1e19": None,
    }
    files = [
        rf'[{{"nome": "\"id\": 5 \\", "n": -1, "id": {text}}}]'.encode()
        for text in expected_ids
    ]
    ids_df = load_municipality_lists(
        warehouse, make_source_files_df(spark, LIST_SOURCE, *files)
    )
    assert collect_sorted(ids_df) == list(enumerate(expected_ids.values(), 1))


def test_unlisted_parent_links_children_and_provides_area_id(spark):
    edges = [
        ("20", "100"),
        ("30", "100"),
        ("30", "100"),
        ("4", "4"),
        ("5", None),
        (None, "5"),
    ]
    areas_df = group_comparable_areas(
        make_df(spark, "cd_mun string, parent_cd_mun string", edges)
    )
    assert collect_sorted(areas_df) == [
        ("20", "100", 2),
        ("30", "100", 2),
        ("4", "4", 1),
        ("5", "5", 1),
    ]
