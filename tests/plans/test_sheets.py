import csv
import random

from celeiro.plans.sheets.exports import (
    read_observations,
    translate_sheets,
    write_sheets,
)
from celeiro.plans.sheets.files import (
    load_sheet_files,
    sheet_table,
    attach_titles_and_headers,
)
from celeiro.plans.sheets.units import MONETARY_VARIABLE, derive_units
from tests.builders import make_df, glossary
from tests.comparison import collect_sorted


def test_derive_units_keeps_last_distinct_unit(spark):
    pairs = [("Milk", "A"), ("Milk", "B"), ("Milk", "A"), ("Milk", MONETARY_VARIABLE)]
    pairs += [("Wool", "A"), ("Wool", None), (None, "A"), ("Honey", MONETARY_VARIABLE)]
    rows = [
        (n // 2, n % 2, "units", None, None, None, *pair)
        for n, pair in enumerate(pairs)
    ]
    units_df = derive_units(make_df(spark, "sheet_rows", rows[::-1]))
    assert collect_sorted(units_df) == [("Milk", "B"), ("Wool", None)]


def test_write_sheets_preserves_row_order_and_per_sheet_headers(spark, tmp_path):
    rows = [(sheet, 1, "export", "title") for sheet in (1, 2, 3)]
    rows += [(1, 2, "export", "Ano", "Bovinos por Ano"), (2, 2, "export", "Bovino")]
    rows += [(1, n, "export", str(n), "Bovino", ' a;"b" ', "..") for n in range(3, 250)]
    rows += [(2, 2_000_000, "export"), (3, 3, "export", "no header")]
    random.Random(9).shuffle(rows)
    glossary_df = glossary(
        spark, ("Ano", "Year"), ("Bovino", "Bovine"), ("Bovinos", "Cattle")
    )
    translated_df = translate_sheets(make_df(spark, "sheet_rows", rows), glossary_df)
    write_sheets(translated_df, str(tmp_path / "out"))

    records_by_partition = {}
    for path in sorted(tmp_path.glob("out/*/*.csv")):
        records = csv.reader(path.read_text().splitlines(), delimiter=";")
        records_by_partition.setdefault(path.parent.name, []).extend(records)
    header = ["Year", "Cattle por Year", "", "", "", "Value"]
    data = [[str(n), "Bovine", ' a;"b" ', "0", "", ""] for n in range(3, 250)]
    assert records_by_partition == {
        "sheet=1_EN": [header, *data],
        "sheet=2_EN": [["Bovine", "", "", "", "", "Value"], [""] * 6],
    }
    assert len(list(tmp_path.glob("out/sheet=1_EN/*.csv"))) > 1


def test_mid_sheet_footnote_is_not_forward_filled(spark):
    rows = [
        (1, 3, "export", "11", "Town", "2020", " Bovino", "Head", "1,5"),
        (1, 4, "export", "Fonte: note"),
        (1, 5, "export", None, None, "2021", None, None, None),
        (1, 6, "export", None, None, None, "Ovino", None, "X"),
    ]
    observations_df = read_observations(
        make_df(spark, "sheet_rows", rows), glossary(spark, ("Bovino", "Bovine"))
    )
    assert collect_sorted(observations_df) == [
        (1, 3, "11", 2020, "Bovine", "Head", 1.5, None),
        (1, 6, "11", 2021, "Ovino", "Head", None, "X"),
    ]


def test_files_with_title_rows_load_as_translatable_sheet_rows(
    spark, warehouse, tmp_path
):
    # All files except the first are intentionally invalid.
    contents = {
        "1": '"A, title"\nAno,,Tipo\n\n2020,"two\nlines",NA\n,,\n',
        "2": "only a title\n",
        "3": 'title\na,b\n"open',
        "4": "title\na\n1,2\n",
        "5": "title\na,b,c,d,e,f,g\n",
        "6": "",
        "notes": "title\na\n1\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    report_df = load_sheet_files(warehouse, str(tmp_path / "in"), separator=",")
    statuses = " ".join(
        status for _, status in collect_sorted(report_df, "file_name", "status")
    )
    assert (
        statuses
        == "loaded headerless unreadable unreadable too_wide unreadable unnamed"
    )

    sheets_df = sheet_table(warehouse).read()
    header = ["Ano", None, "Tipo", None, None, None]
    assert collect_sorted(attach_titles_and_headers(sheets_df)) == [
        (1, 3, "A, title", header, ["2020", "two\nlines", None, None, None, None]),
        (1, 4, "A, title", header, [None] * 6),
    ]
    assert (
        translate_sheets(sheets_df, glossary(spark, ("Ano", "Year"))).first().names[0]
        == "Year"
    )
