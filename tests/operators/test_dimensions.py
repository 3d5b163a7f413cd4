import pytest

from celeiro.operators.dimensions import MAX_INLINE_BYTES, DimensionLookup
from celeiro.operators.relational import BROADCAST_SETTING
from tests.builders import make_df, get_physical_plan
from tests.comparison import collect_sorted

DIMENSION_NAMES = ["crop", "season", "step"]


@pytest.fixture(params=["inline", "broadcast", "shuffle"])
def strategy(request, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    if request.param == "shuffle":
        settings(BROADCAST_SETTING, "0")
    return request.param


@pytest.fixture
def dimensions(spark, strategy):
    entries = [
        ("crop", 1, "SOJA"),
        ("crop", 2, "d'\"${água}\\"),
        ("crop", 3, "d'\"${água}\\"),
        ("crop", 4, None),
        ("season", 5, "02021"),
        ("season", 6, "20/21"),
        ("step", 7, "1ª"),
        ("step", 8, "1ª"),
    ]
    labels_df = make_df(spark, "dimension_labels", entries)
    inline_bytes = MAX_INLINE_BYTES if strategy == "inline" else 0
    return DimensionLookup(
        labels_df, [*DIMENSION_NAMES, "unfilled"], ["season"], inline_bytes
    )


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "n int, crop string, season string, step string",
        [
            (1, "SOJA", " 2021", None),
            (1, "SOJA", " 2021", "unknown"),
            (2, "d'\"${água}\\", "2021", "1ª"),
            (3, "soja", "2021", "1ª"),
            (4, None, "2021", "SOJA"),
            (5, "SOJA", "20/21", "1ª"),
        ],
    )


def test_encode_drops_or_defaults_unmatched_labels_and_fans_out_duplicates(
    dimensions, rows
):
    assert collect_sorted(dimensions.encode(rows, DIMENSION_NAMES, {"step": 93})) == [
        *[(1, 1, 5, 93)] * 2,
        *[(2, crop, 5, step) for crop in (2, 3) for step in (7, 8)],
    ]


def test_match_counts_preserve_all_rows(dimensions, rows):
    counts_df = dimensions.with_match_counts(rows, DIMENSION_NAMES).drop(
        *DIMENSION_NAMES
    )
    expected = [
        (1, 1, 1, 0),
        (1, 1, 1, 0),
        (2, 2, 1, 2),
        (3, 0, 1, 2),
        (4, 0, 1, 0),
        (5, 1, 0, 2),
    ]
    assert collect_sorted(counts_df) == expected


def test_decode_returns_labels_as_stored_in_dimension(dimensions, rows):
    decoded_df = dimensions.decode(
        dimensions.encode(rows.where("n = 1"), DIMENSION_NAMES[:2]), DIMENSION_NAMES[:2]
    )
    assert collect_sorted(decoded_df, "crop", "season") == [("SOJA", "02021")] * 2


def test_empty_dimension_matches_no_rows(dimensions, rows):
    assert dimensions.encode(
        rows.withColumnRenamed("crop", "unfilled"), ["unfilled"]
    ).isEmpty()


def test_dimension_size_determines_join_strategy(dimensions, rows, strategy):
    plan = get_physical_plan(dimensions.encode(rows, DIMENSION_NAMES))
    assert ("BroadcastHashJoin" in plan) == (strategy == "broadcast")
    assert ("Exchange hashpartitioning" in plan) == (strategy == "shuffle")
