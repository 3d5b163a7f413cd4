"""Test both file readers against a character-by-character reference parser on synthetic data."""

import os
import random
from collections import Counter

import pytest

from celeiro.sources.csv_files import read_csv_files, read_numbered_records, write_csv
from celeiro.sources.delimited import LINES_PER_BLOCK, MISSING_VALUES, read_deliveries
from tests.builders import make_source_files_df, make_df, plans_of_writes
from tests.comparison import sort_rows, collect_sorted


def reference_parse(content, separator, encoding):
    """Return the header and records, or None if the file cannot be decoded or parsed."""
    try:
        text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
    except UnicodeDecodeError:
        return None
    records, fields, state, is_blank = [], [""], "start", True
    for index, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == "\n":
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        elif text[index : index + 2] != "\r\n":
            is_blank = False
            if char == '"' and state != "plain":
                fields[-1] += '"' if state == "closed" else ""
                state = "quoted"
            elif char == separator:
                fields, state = [*fields, ""], "start"
            else:
                fields[-1], state = fields[-1] + char, "plain"
    records += [] if is_blank else [fields]
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    return records[0], [
        [None if f in MISSING_VALUES else f for f in r] for r in records[1:]
    ]


def random_files(count, separator, encoding):
    rng = random.Random(separator + encoding)
    tokens = [*'ab ç"\r\\', "NA", '""', f'{separator}"a\nb"', '\n"\n\n"', "\r\n"]
    tokens += [separator, "\n"] * 3
    for _ in range(count):
        header = rng.choice(
            ["", "\n\n\n", separator.join("abcdef") + "\n"] + [separator * 5] * 2
        )
        text = header + "".join(rng.choices(tokens, k=rng.randint(0, 25)))
        bom = rng.choice([b"", b"", b"\xef\xbb\xbf"])
        yield bom + text.encode(rng.choice([encoding] * 5 + ["latin1"]))


def assert_parsed_files_equal(files, key_col, expected):
    assert sum(parsed is not None for parsed in expected.values()) > len(expected) / 3
    summary = [
        (k, *((r[0], len(r[1])) if r else (None, None))) for k, r in expected.items()
    ]
    assert collect_sorted(
        files.summary, key_col, "header", "record_count"
    ) == sort_rows(summary)
    records = [
        (k, record) for k, parsed in expected.items() if parsed for record in parsed[1]
    ]
    assert collect_sorted(files.records(), key_col, "values") == sort_rows(records)


def test_deliveries_with_mixed_separators_and_encodings(spark):
    files = [
        {"file_bytes": content, "field_sep": separator, "file_encoding": encoding}
        for separator in [None, ",", "\t", "|", "^", "]", "-", "&", "$", "z", "§"]
        for encoding in [None, "utf-8"]
        for content in random_files(150, separator or ";", encoding or "latin1")
    ]
    expected = {
        file_id: reference_parse(
            f["file_bytes"], f["field_sep"] or ";", f["file_encoding"] or "latin1"
        )
        for file_id, f in enumerate(files, 1)
    }
    assert_parsed_files_equal(
        read_deliveries(make_source_files_df(spark, "any", *files)), "file_id", expected
    )


@pytest.mark.parametrize(
    ("separator", "encoding", "block_lines"), [(";", "latin1", 1), ("|", "utf-8", 3)]
)
def test_csv_files_parse_across_split_boundaries(
    spark, settings, tmp_path, separator, encoding, block_lines
):
    settings("spark.sql.files.maxPartitionBytes", "40")
    settings("spark.sql.files.maxPartitionNum", "16")
    expected = {}
    for index, content in enumerate([b"", *random_files(300, separator, encoding)]):
        path = tmp_path / f"file {index}.csv"
        path.write_bytes(content)
        file_name = path.as_uri().replace("///", "/")
        expected[file_name] = reference_parse(content + b"\n", separator, encoding)
    files = read_csv_files(spark, str(tmp_path), separator, encoding, block_lines)
    assert_parsed_files_equal(files, "file_name", expected)


def test_large_file_is_split_across_tasks(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "20000")
    remarks = [
        (str(n), f' first; "line"\n{n};looks;like;a;record\r\n\\ ção ')
        for n in range(5000)
    ]
    export_dir = str(tmp_path / "export")
    write_csv(
        make_df(spark, "n string, remark string", remarks).coalesce(1), export_dir
    )
    files = read_csv_files(spark, export_dir, encoding="utf-8")
    assert files.blocks.count() > 10
    assert collect_sorted(files.select({c: c for c in ["n", "remark"]})) == sorted(
        remarks
    )


def test_small_files_are_coalesced_into_few_tasks(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    numbers = [str(n) for n in range(5 * cores)]
    for number in numbers:
        (tmp_path / f"{number}.csv").write_text(f"n\n{number}\n")
    files = read_csv_files(spark, str(tmp_path))
    staged_files_per_dir = Counter(
        os.path.dirname(path) for path in files.blocks.inputFiles()
    )
    assert max(staged_files_per_dir.values()) <= cores
    assert collect_sorted(files.select({"n": "n"})) == [
        (number,) for number in sorted(numbers)
    ]


def test_quoted_field_spans_blocks_and_unterminated_quote_is_rejected(spark, tmp_path):
    (tmp_path / "closed.csv").write_text('a\n"' + "x\n" * 5000 + '"\nb')
    (tmp_path / "open.csv").write_text('a\n"y\n\n\n\n\n"\n"' + "x\n" * 5000)
    files = read_csv_files(spark, str(tmp_path), block_lines=4)
    assert [
        count for _, count in collect_sorted(files.summary, "file_name", "record_count")
    ] == [2, None]
    assert collect_sorted(files.records(), "values") == [(["b"],), (["x\n" * 5000],)]


def test_lines_are_grouped_into_blocks_without_shuffle(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a;b\n1;2\n")
    with plans_of_writes() as plans:
        read_csv_files(spark, str(tmp_path)).records().write.parquet(
            str(tmp_path / "out")
        )
    (scan_plan,) = [plan for plan in plans if "FileScan text" in plan]
    assert "Exchange" not in scan_plan and "hashpartitioning" not in plans[-1]


@pytest.mark.parametrize("encoding", ["cp850", "utf-16", "utf-32", "mac-roman"])
def test_reads_csv_files_in_other_encodings(spark, tmp_path, encoding):
    (tmp_path / "file.csv").write_text('REGIÃO\n"São\nJoão"\n', encoding=encoding)
    files = read_csv_files(spark, str(tmp_path), encoding=encoding)
    assert collect_sorted(files.select({"region": "REGIÃO"})) == [("São\nJoão",)]


def test_records_are_numbered_across_splits_and_quoted_newlines(
    spark, settings, tmp_path
):
    settings("spark.sql.files.maxPartitionBytes", "300")
    (tmp_path / "file.csv").write_text(
        "".join(f'{n};"a\n\nb"\n\n' for n in range(1, 201))
    )
    files_df, records_df = read_numbered_records(spark, str(tmp_path), block_lines=7)
    assert collect_sorted(files_df, "record_count", "width") == [(200, 2)]
    assert collect_sorted(records_df, "record_no", "values") == [
        (n, [str(n), "a\n\nb"]) for n in range(1, 201)
    ]


def test_large_delivery_is_split_into_blocks(spark):
    numbers = [str(n) for n in range(2 * LINES_PER_BLOCK + 1)]
    files = read_deliveries(
        make_source_files_df(spark, "any", "\n".join(["n", *numbers]).encode())
    )
    assert files.blocks.count() == 3
    assert collect_sorted(files.select({"n": "n"})) == sorted(zip(numbers))


def test_fields_are_selected_by_header_name(spark):
    content = b'b;a;a\n007; ;x\n"NA"\n"1;""2""";S\xe3o'
    files = read_deliveries(make_source_files_df(spark, "any", content))
    selected_df = files.select({name: name for name in "abc"})
    assert collect_sorted(selected_df) == [
        (None, None, None),
        (" ", "007", None),
        ("São", '1;"2"', None),
    ]


def test_invalid_separator_or_encoding_makes_file_unreadable(spark):
    invalid_options = [{"field_sep": s} for s in ["", ";;", '"', "\n"]] + [
        {"file_encoding": "unknown"}
    ]
    files_df = make_source_files_df(
        spark, "any", *[{"file_bytes": b"a\n1", **option} for option in invalid_options]
    )
    assert collect_sorted(read_deliveries(files_df).summary, "header") == [(None,)] * 5


def test_parses_very_long_quoted_field(spark):
    content = b'a\n"' + b'x""\n' * 200_000 + b'"'
    records_df = read_deliveries(
        make_source_files_df(spark, "any", content, content[:-1])
    ).records()
    assert collect_sorted(records_df, "file_id", "values") == [(1, ['x"\n' * 200_000])]


@pytest.mark.parametrize("option", [{"separator": ";;"}, {"encoding": "ebcdic"}])
def test_invalid_options_are_rejected(spark, tmp_path, option):
    with pytest.raises(ValueError):
        read_csv_files(spark, str(tmp_path), **option)
