import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from celeiro.plans.cubes import queries
from celeiro.plans.cubes.cells import planted_area, translate_cells
from celeiro.plans.cubes.load import (
    build_requests,
    cube_table,
    load_cubes,
    load_extracted_cubes,
)
from celeiro.plans.cubes.revisions import merge_extract
from celeiro.plans.cubes.selection import filter_by_territory
from celeiro.sources.service import LoggedService
from celeiro.sources.tables import read_table
from tests.builders import (
    at,
    failing,
    make_df,
    glossary,
    log,
    get_physical_plan,
    plans_of_writes,
    register,
)
from tests.comparison import collect_sorted


def body(*years, **extra_fields):
    return json.dumps([{"D2C": year, "V": "...", **extra_fields} for year in years])


def cells(spark, *rows):
    defaults = {
        "dataset": "cube_crops",
        "nc": "6",
        "d1c": "1",
        "d2c": "2020",
        "d3c": "701",
    }
    return make_df(
        spark,
        "cube_cells",
        [{**defaults, "extracted_at": at(0), **row} for row in rows],
    )


@pytest.fixture
def load(spark, warehouse):
    def run_load(attempts, period="all", datasets=None, **options):
        catalog_df = make_df(
            spark,
            "cube_catalog",
            [(name, "1", "2", "3", "all") for name in ("a", "B b")],
        )
        service = LoggedService(
            log(
                spark,
                *[(dataset, code, None, text) for dataset, code, text in attempts],
            )
        )
        municipalities_df = register(spark, "1", "2", "2", None)
        return load_cubes(
            warehouse,
            service,
            catalog_df,
            municipalities_df,
            period,
            datasets,
            **options,
        )

    return run_load


def test_load_reports_failed_requests_and_writes_valid_responses(warehouse, load):
    result = load(
        [
            ("a", "1", body("2015", "2016", "x")),
            ("a", "2", "[]"),
            ("B b", "1", '{"V": "1"}'),
        ],
        "2016:2022",
    )
    assert collect_sorted(cube_table(warehouse, "a").read(), "cd_year", "value") == [
        ("2016", "...")
    ]
    assert cube_table(warehouse, "B b").read().isEmpty()
    assert collect_sorted(result.requests, "dataset", "cd_mun", "status") == [
        ("B b", "1", "malformed"),
        ("B b", "2", "failed"),
        ("a", "1", "answered"),
        ("a", "2", "empty"),
    ]


def test_many_unknown_fields_are_preserved_with_original_names(warehouse, load):
    unknown_fields = {"D8C": "8", "value": "not V", "n.b.": "9"} | {
        f"F{n}": str(n) for n in range(1001)
    }
    load([("a", "1", body("2020"))])
    load(
        [
            ("a", "1", body("2020", "2021", **unknown_fields)),
            ("B b", "1", body("2019")),
        ],
        "last 1",
    )
    stored_df = cube_table(warehouse, "a").read()
    assert collect_sorted(stored_df, "cd_year", "value", "other_fields") == [
        ("2020", "...", {}),
        ("2021", "...", unknown_fields),
    ]
    assert collect_sorted(cube_table(warehouse, "B b").read(), "cd_year") == [("2019",)]


def test_supports_large_catalogs(spark, warehouse):
    catalog_df = make_df(
        spark, "cube_catalog", [(f"d{n}", "1", "2", "3", "all") for n in range(1001)]
    )
    municipalities_df = register(spark, "1", "2")
    assert (
        build_requests(catalog_df, municipalities_df, "all").distinct().count() == 2002
    )
    result = load_cubes(
        warehouse,
        LoggedService(log(spark)),
        catalog_df,
        municipalities_df,
        "all",
        ["d1000"],
    )
    assert result.datasets == ["d1000"] and result.requests.count() == 2


def test_landed_response_bodies_are_scanned_once_for_all_datasets(
    settings, warehouse, tiny_data
):
    settings("spark.sql.maxMetadataStringLength", "1000")
    with plans_of_writes() as plans:
        assert len(queries.load_cubes_from_log(warehouse, tiny_data).written) > 1
    assert "".join(plans).count(",body:string>") == 1


def test_cells_are_filtered_by_every_catalog_classification(spark, warehouse):
    schema = (
        "dataset string, table_code string, variable_list string, "
        "classifications array<struct<classification: string, category_list: string>>"
    )
    catalog_df = make_df(
        spark, schema, [("cube_crops", "9", "701", [("4", "all"), ("5", "50,51")])]
    )
    extracts_df = cells(
        spark,
        {"d5c": "50", "v": "old"},
        {"d5c": "50", "v": "new", "extracted_at": at(1)},
        {"d5c": "5", "v": "unlisted"},
        {"d5c": None, "v": "none"},
    )
    result = load_extracted_cubes(
        warehouse, extracts_df, catalog_df, register(spark, "1", "1", "2")
    )
    url = "https://stats.invalid/t/9/n6/1/v/701/p/all/c4/all/c5/50,51"
    assert collect_sorted(
        cube_table(warehouse, "cube_crops").read(), "url", "value"
    ) == [(url, "new")]
    assert collect_sorted(result.requests, "cd_mun", "status") == [
        ("1", "answered"),
        ("2", "empty"),
    ]


def test_merging_one_municipality_writes_only_its_cells(spark, warehouse, tiny_data):
    def count_rows_on_disk():
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(warehouse.root)
            .count()
        )

    extract_df = read_table(spark, tiny_data, "cube_cells")
    n_cells = merge_extract(warehouse, extract_df).read().count()
    (code,) = extract_df.where("nc = '6'").agg({"d1c": "max"}).first()
    municipality_filter = f"d1c = '{code}'"
    merged_df = merge_extract(warehouse, extract_df.where(municipality_filter)).read()
    assert merged_df.count() == n_cells
    assert (
        0
        < count_rows_on_disk() - n_cells
        == merged_df.where(municipality_filter).count()
        < n_cells / 10
    )


def test_reset_requires_complete_download(warehouse, load):
    load([("a", "1", body("2020")), ("B b", "1", body("2020"))])
    new_attempts = [
        ("a", "1", body("2021")),
        ("a", "2", "[]"),
        ("B b", "1", body("2021")),
    ]
    for _ in range(2):
        assert load(new_attempts, reset=True).written == ["a"]
    assert collect_sorted(cube_table(warehouse, "a").read(), "cd_year") == [("2021",)]
    assert collect_sorted(cube_table(warehouse, "B b").read(), "cd_year") == [("2020",)]


def test_load_options(load):
    with pytest.raises(ValueError, match="unknown dataset"):
        load([], datasets=["c"])
    with pytest.raises(ValueError, match="reversed"):
        load([], "2022:2020")
    with pytest.raises(LookupError):
        load([], create=False)
    assert collect_sorted(load([], datasets=["a"], debug=True).requests, "cd_mun") == [
        ("1",)
    ]


def test_catalog_requests_logs_unknown_datasets(spark, tiny_data, caplog):
    requests_df = queries.catalog_requests(
        spark, tiny_data, ["cube_crops", "crops"], "all", "{period}"
    )
    assert collect_sorted(requests_df.select("dataset", "url").distinct()) == [
        ("cube_crops", "all")
    ]
    assert "the catalog lacks crops" in caplog.text


@pytest.mark.parametrize("order", ["012", "2101"])
def test_merge_is_order_independent_and_idempotent(spark, warehouse, order):
    extracts = [
        [{"v": "9", "extracted_at": at(1)}, {"d1c": None, "v": "10"}],
        [{"v": None, "extracted_at": at(2)}, {"d1c": None, "v": "9"}],
        [{"d1c": None, "v": None}, {"d2c": None, "v": "X"}],
    ]
    for index in order:
        table = merge_extract(warehouse, cells(spark, *extracts[int(index)]))
    with pytest.raises(PySparkException):
        merge_extract(warehouse, failing(cells(spark, {})))
    expected = [(None, "2020", "9"), ("1", None, "X"), ("1", "2020", None)]
    assert collect_sorted(table.read(), "d1c", "d2c", "v") == expected


def test_planted_area_excludes_values_revised_to_a_marker(spark):
    cells_df = cells(
        spark,
        {"d4c": "1", "d4n": "Soja", "v": "5"},
        {"d4c": "1", "d4n": "Soja", "v": "X", "extracted_at": at(1)},
        {"d4c": "2", "d4n": "Feijão", "v": "1.5"},
        {"d4c": "3", "d4n": "feijão", "v": "2", "d1c": " 01"},
    )
    assert collect_sorted(planted_area(cells_df)) == [
        (2020, 1, "FEIJÃO", Decimal("3.5"))
    ]


def test_marker_value_and_territory_are_configurable(spark):
    cells_df = cells(spark, {"v": "X"}, {"v": "-5", "nc": "9"})
    translated_df = translate_cells(cells_df, glossary(spark), marker_value=None)
    assert collect_sorted(translated_df, "value", "marker") == [(None, "X"), (-5, None)]
    assert collect_sorted(filter_by_territory(cells_df, "1", level="9"), "v") == [
        ("-5",)
    ]


def test_crop_filters_are_pushed_down_to_scan(spark, settings, tiny_data):
    settings("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(queries.read_planted_area(spark, tiny_data))
    assert "EqualTo(dataset,cube_crops), EqualTo(nc,6), EqualTo(d3c,701)" in plan
