"""Test queries on small synthetic datasets against hand-calculated results."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from celeiro.plans.crops import queries as crops
from celeiro.plans.cubes import queries as cubes
from celeiro.plans.livestock import queries as livestock
from celeiro.plans.markets import queries as markets
from celeiro.plans.refresh import queries as refresh
from celeiro.plans.surveys import queries as surveys
from celeiro.plans.surveys.spec import DIMENSION_NAMES, SEASON_COLUMNS, SURVEYS
from celeiro.plans.territory import queries as territory
from celeiro.sources.tables import SCHEMAS, table_path
from tests.builders import at, make_survey_row
from tests.comparison import collect_sorted

MARKET_VALUE_COLUMN = "valor_de_mercado_mi_rs"
_UPLOAD_DEFAULTS = {"upload_id": 1, "uploaded_at": at(0)}
_CELL_DEFAULTS = {
    "dataset": "cube_crops",
    "nc": "6",
    "d1c": "7",
    "d2c": "2021",
    "d3c": "701",
    "d4c": "1",
}

# Default column values, unless a test overrides them: survey rows are valid, with labels "A",
# season 2021 and municipality 7, and a cube cell is that municipality's planted area of "A".
DEFAULTS = {
    **{
        f"{name}_survey": make_survey_row(survey) | _UPLOAD_DEFAULTS
        for name, survey in SURVEYS.items()
    },
    "cube_cells": _CELL_DEFAULTS | {"d4n": "a", "extracted_at": at(0)},
    "source_files": {
        "source_name": "crop_grain",
        "file_name": "f",
        "received_at": at(0),
    },
}
LABELS = [
    (name, 1, "2021" if name in SEASON_COLUMNS else "A") for name in DIMENSION_NAMES
]


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows and collect the selected columns (all by default)."""

    def run_query(query, columns="", extra_labels=(), **tables):
        tables["dimension_labels"] = [*LABELS, *extra_labels]
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            row_dicts = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(name, [])
            ]
            rows = [
                {"row_id": i, "file_id": i} | DEFAULTS.get(name, {}) | row
                for i, row in enumerate(row_dicts, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), table_path(str(tmp_path), name)
            )
        return collect_sorted(query(spark, str(tmp_path)), *columns.split())

    return run_query


def test_market_rollup(run):
    rows = table(
        f"regiao cod_ibge {MARKET_VALUE_COLUMN}",
        ("A", "7", "1"),
        ("B", "07", "2"),
        ("B", None, None),
        ("C", "8", "9"),
    )
    columns = "level cultura regiao fact_rows municipalities value_rs"
    duplicate_labels = [("regiao", 2, "B"), ("regiao", 3, "B")]
    assert run(
        markets.market_rollup, columns, duplicate_labels, market_survey=rows
    ) == [
        *[(level, None, None, 5, 1, 5) for level in range(3)],
        (3, "A", None, 5, 1, 5),
        (4, "A", "A", 1, 1, 1),
        (4, "A", "B", 4, 1, 4),
    ]


def test_indicator_weighted_means(run):
    rows = table(
        "categoria area_potencial_tratada_1000_ha area_cultivada_1000_ha "
        "aplicacoes custo_rs dose_ha",
        ("A", "1", "9", "2", "10", " "),
        ("A", "3", "9", "-2", " ", None),
        ("A", "0", "9", "50", "50", "50"),
        ("SEMENTES", " ", "5", "junk", "0", "2"),
    )
    columns = "categoria fact_rows area aplicacoes custo_rs dose_ha"
    means = run(
        markets.indicator_weighted_means,
        columns,
        [("categoria", 2, "SEMENTES")],
        indicator_survey=rows,
    )
    assert means == [(1, 2, 4, -1, 10, None), (2, 1, 5, 1, 0, 2)]


def test_market_enrichment(run):
    enriched = run(
        markets.market_enrichment,
        "safra value_rs area_year planted_ha reais_per_ha",
        market_survey=table(
            f"safra {MARKET_VALUE_COLUMN}",
            ("2017", "1"),
            ("2021", "1"),
            ("2021", "1"),
            ("2022", "1"),
        ),
        cube_cells=table(
            "d2c v", ("2018", "4"), ("2020", "0"), ("2021", "X"), ("2022", "10")
        ),
    )
    assert enriched == [
        (2017, 1, None, None, None),
        (2021, 2, 2018, 4, 5e5),
        (2022, 1, 2022, 10, 1e5),
    ]


def test_market_white_space(run):
    white_space = run(
        markets.market_white_space,
        "safra cod_ibge planted_ha estimated_rs",
        market_survey=table(
            f"cod_ibge {MARKET_VALUE_COLUMN}",
            ("1", "2"),
            ("2", "0"),
            ("3", None),
            ("9", "100"),
        ),
        cube_cells=table(
            "d1c v d2c", ("1", "1"), ("2", "3"), ("3", "10"), ("3", "10", "2020")
        ),
    )
    assert white_space == [(2020, 3, 10, None), (2021, 3, 10, 5)]


def test_market_rejects(run):
    rows = [
        {"sequencia": "?", "area": None},
        {"safra": "x", "genero": None, "volume": " "},
        {"cod_ibge": "7.0"},
    ]
    assert run(surveys.market_rejects, market_survey=rows) == [
        (2, 1, ["genero", "safra"], ["volume"]),
        (3, 1, [], ["cod_ibge"]),
    ]


def test_fact_reconciliation(run):
    reconciliation = run(
        surveys.fact_reconciliation,
        extra_labels=[("cultura", 2, "B"), ("cultura", 3, "B")],
        market_survey=[
            {},
            {"cultura": "B"},
            {"cultura": "C", "area": "x"},
            {"cultura": "B", "area": "x"},
        ],
        indicator_survey=[{"dose_ha": " "}, {"adocao": " ", "upload_id": 2}],
    )
    assert reconciliation == [
        ("indicator", 1, 1, 0, 0, 1, 1),
        ("indicator", 2, 1, 0, 1, 0, 0),
        ("market", 1, 4, 1, 1, 2, 3),
    ]


def test_survey_number_profile(run):
    rows = [
        {"area": text, MARKET_VALUE_COLUMN: None}
        for text in [None, " ", "  ", "1.234,5", "-0,1", "2E1"]
    ]
    assert run(surveys.survey_number_profile, purchase_survey=rows) == [
        ("purchase", 1, "area", 1, 1, 2, 2, Decimal("-0.1"), 20, Decimal("19.9")),
        ("purchase", 1, MARKET_VALUE_COLUMN, 6, 0, 0, 0, None, None, None),
    ]


def test_unmatched_labels(run):
    rows = table(
        "cultura safra upload_id uploaded_at",
        ("a", " 02021", 2, at(-5)),
        ("a",),
        ("A ",),
        (None,),
        (None,),
    )
    unmatched = run(
        surveys.unmatched_labels,
        "dim_name label_text row_count uploads first_seen",
        market_survey=rows,
    )
    assert [row[:4] for row in unmatched] == [
        ("cultura", None, 2, 1),
        ("cultura", "A ", 1, 1),
        ("cultura", "a", 2, 2),
    ]
    assert unmatched[2][4].timestamp() == at(-5).timestamp()


def test_ambiguous_labels(run):
    extra_labels = [
        ("safra", 9, "+2021"),
        ("safra", 2, "x"),
        ("safra", 3, "x"),
        ("genero", 0, "A"),
    ]
    extra_labels += [("cultura", 2, None), ("cultura", 3, None)]
    ambiguous = run(
        surveys.ambiguous_labels,
        "",
        extra_labels,
        market_survey=[{}, {"genero": "a"}],
        purchase_survey=[{}],
    )
    assert ambiguous == [
        ("genero", "A", [0, 1], 1, 0, 0),
        ("safra", "2021", [1, 9], 2, 1, 0),
    ]


def test_ambiguous_label_repair(run):
    rows = table(f"cultura {MARKET_VALUE_COLUMN}", ("A", "1"), ("B", "10"), ("B", "10"))
    duplicate_labels = [("cultura", 2, "B"), ("cultura", 3, "B")]
    repaired = run(
        surveys.ambiguous_label_repair,
        "",
        duplicate_labels,
        market_survey=rows,
        purchase_survey=[{MARKET_VALUE_COLUMN: None}],
    )
    assert repaired == [
        ("market", 2021, 5, 3, 41, 21),
        ("purchase", 2021, 1, 1, None, None),
    ]


def test_cube_total_check(run):
    totals = table("nc d1c v", ("9", "m", "10"), ("9", "n", "X"))
    result = run(
        cubes.cube_total_check,
        "d1c published summed gap members withheld",
        cube_cells=totals
        + table(
            "d1c v extracted_at", ("1", "9"), ("1", "6", at(1)), ("2", "X"), ("3", "50")
        ),
        municipalities=table(
            "cd_mun cd_micro",
            ("1", "m"),
            ("1", "m"),
            ("1", "n"),
            ("2", "m"),
            ("3", None),
        ),
    )
    assert result == [("m", 10, 6, 4, 2, 1), ("n", None, 0, None, 0, 0)]


def test_cube_coverage_gaps(run):
    complete_series = [("1", year) for year in ("2000", "2006", "2007", "2017")]
    cells = table(
        "d1c d2c",
        *complete_series,
        ("2", "2007"),
        ("2", "2007"),
        ("3", "x"),
        (None, "1990"),
    )
    gaps = run(cubes.cube_coverage_gaps, cube_cells=cells)
    assert gaps == [
        ("cube_crops", "2", 2000, 2006, 2),
        ("cube_crops", "2", 2017, 2017, 1),
    ]


def test_crop_yield_trend(run):
    values_by_year = {
        2016: "2 0",
        2017: "2 4",
        2018: "1 3",
        2020: "1 1",
        2021: "0 5",
        2022: "1 X",
    }
    rows = [
        (str(year), *cell)
        for year, pair in values_by_year.items()
        for cell in zip(("701", "702"), pair.split())
    ]
    cells = table("d2c d3c v", *rows)
    assert run(
        cubes.crop_yield_trend, "year yield_t_ha yield_ratio", cube_cells=cells
    ) == [
        (2016, 0, None),
        (2017, 2, None),
        (2018, 3, 1.5),
        (2020, 1, None),
        (2021, None, None),
        (2022, None, None),
    ]


def test_filter_cube(run):
    catalog = [("a", "1", "7,7", "1", "610,610"), ("b", "1", "7", "1", "all")]
    matching_rows = [("a", "7", "610"), ("a", "7", "610"), ("b", "7", None)]
    excluded_rows = [
        ("a", "7", "6100"),
        ("a", "7", " 610"),
        ("a", "7", None),
        ("b", None, "1"),
        ("c", "7", "610"),
    ]
    cells = table("dataset d3c d4c", *matching_rows, *excluded_rows)
    assert (
        run(
            cubes.filter_cube, "dataset d3c d4c", cube_cells=cells, cube_catalog=catalog
        )
        == matching_rows
    )


def make_grain_file(*records, minute=0):
    lines = ["ano;cd_micro;produto;rodada;producao_mil_t", *records]
    return {"file_bytes": "\n".join(lines).encode(), "received_at": at(minute)}


def test_crop_estimate_revisions(run):
    files = [
        make_grain_file("2022;m;A  ;1;5", "2022;m;A;1;4", "2022;m;A;9;NA", minute=1),
        make_grain_file("2022;m;A;1;50", "2022;m;A;4;9"),
        make_grain_file("2022;m; A;4;3.5"),
    ]
    revisions = run(crops.crop_estimate_revisions, source_files=files)
    assert revisions == [
        (2022, "m", "A", 1, 5, None, False),
        (2022, "m", "A", 4, 3.5, -1.5, True),
    ]


def test_crop_reload_preserves_stored_column_type(run):
    files = table(
        "file_bytes received_at",
        (b"rendimento\n2.5", at(0)),
        (b"rendimento\n3000", at(0).replace(year=2024)),
    )
    assert run(crops.crop_reload, "rendimento reloaded", source_files=files) == [
        ("3000.0", True)
    ]


def test_crop_estimate_downscale(run):
    shares = run(
        crops.crop_estimate_downscale,
        "produto cod_ibge share producao_mil_t",
        source_files=[make_grain_file("2022;m;A;1;99", "2022;m;A;2;8", "2022;m;B;1;5")],
        cube_cells=table(
            "d1c v d2c", ("1", "1"), ("2", "3"), ("3", "0"), ("3", "9", "2022")
        ),
        municipalities=table(
            "cd_mun cd_micro", ("01", "m"), ("2", "m"), ("2", "n"), ("3", "m")
        ),
    )
    assert shares == [("A", 1, 0.25, 2), ("A", 2, 0.75, 6), ("B", None, 1, 5)]


def test_livestock_unit_prices(run):
    amounts = [
        ("product", "1", 100),
        ("product", "1", 100),
        ("value", "1", 3),
        ("value", "1", 1),
    ]
    amounts += [
        ("product", "2", 300),
        ("value", "2", 3),
        ("product", "3", 0),
        ("value", "3", 9),
    ]
    stored_rows = [
        (dataset, code, "2021", "Milk", None, amount)
        for dataset, code, amount in amounts
    ]
    prices = run(
        livestock.livestock_unit_prices,
        "code price price_index",
        stored_livestock=stored_rows,
    )
    assert prices == [("1", 30, 2), ("2", 10, pytest.approx(2 / 3))]


def test_livestock_repeats(run):
    rows = [
        ("1", "2021", 5),
        ("1", " 2021", 7),
        ("1", "2021", None),
        ("1", "2020", 5),
        *[(None, "2021", 5)] * 2,
    ]
    stored_rows = [
        ("herd", code, year, "Goat", None, amount) for code, year, amount in rows
    ]
    assert run(livestock.livestock_repeats, stored_livestock=stored_rows) == [
        ("herd", "1", 2021, "Goat", 3, 5, 7)
    ]


def test_livestock_consolidation(run):
    cube_values = [("1", "5"), ("2", "5"), ("3", "X"), ("4", "1,5")]
    stored_amounts = [("1", 5), ("1", 5), ("2", 0), ("3", 0), ("4", None)]
    series = run(
        livestock.livestock_consolidation,
        "code value status",
        cube_cells=table(
            "dataset d3c d4n d1c v",
            *[("cube_animals", "721", "Cabra", *pair) for pair in cube_values],
        ),
        stored_livestock=[
            ("herd", code, "2021", "Goat", None, amount)
            for code, amount in stored_amounts
        ],
        glossary=[(1, "Cabra", "Goat")],
    )
    assert series == [
        ("1", 5, "equal"),
        ("2", 5, "differs"),
        ("3", 0, "stored_only"),
        ("4", 1.5, "cube_only"),
    ]


def test_municipality_mart(run):
    amounts = [
        ("herd", "Pig", 4),
        ("herd", "Goat", 4),
        ("value", "Milk", 2),
        ("value", "Milk", 3),
        ("value", "Egg", 1),
    ]
    mart = run(
        territory.municipality_mart,
        market_survey=table(
            f"cod_ibge {MARKET_VALUE_COLUMN}", ("7", "1"), ("7", "1"), ("8", None)
        ),
        cube_cells=table("d1c d4c v", ("9", "1", "2"), ("9", "2", "3")),
        stored_livestock=[
            (dataset, "07", "2021", name, None, amount)
            for dataset, name, amount in amounts
        ],
        municipalities=[("7", "Zed", "GO"), ("7", "Abe", None)],
    )
    assert mart == [
        (7, 2021, "Abe", "GO", 2, None, None, 4, "Goat", 4),
        (9, 2021, None, None, None, None, 5, None, None, None),
    ]


def test_comparable_planted_area(run):
    areas = run(
        territory.comparable_planted_area,
        cube_cells=table("d1c v", ("2", "1"), ("3", "2"), ("4", "X"), ("9", "5")),
        municipalities=table(
            "cd_mun parent_cd_mun", ("2", "1"), ("3", "2"), ("3", "2"), ("4", "1")
        ),
    )
    assert areas == [("1", 2021, "A", 2, 3), ("9", 2021, "A", 1, 5)]


def test_unregistered_codes(run):
    unregistered = run(
        territory.unregistered_codes,
        market_survey=table("cod_ibge", ("7",), ("8",), ("08",), ("x",), (None,)),
        cube_cells=table("d1c nc", ("9",), ("10", "9")),
        municipalities=[("07",), (None,)],
    )
    assert unregistered == [("cube_cells", 9, 1), ("market_survey", 8, 2)]


def test_delivery_inventory(run):
    files = table(
        "source_name file_bytes",
        ("market", b"ab"),
        ("market", b"ab"),
        ("market", b""),
        ("other", b"ab"),
    )
    inventory = run(
        refresh.delivery_inventory,
        "source_name is_known files resent_files total_bytes",
        source_files=files,
    )
    assert inventory == [("market", True, 3, 1, 4), ("other", False, 1, 0, 2)]
