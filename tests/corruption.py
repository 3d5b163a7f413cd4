"""Generate a copy of the input tables that is deliberately corrupted with edge-case values.

Identifiers and non-nullable columns are left unchanged.
"""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from celeiro.sources.tables import SCHEMAS, table_path

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "  ",
        "\t1",
        "1\n",
        "a\r\nb",
        "a;b",
        'a"b',
        "\\",
        "'",
        "{x}",
        "%s",
        "é",
        "🐄",
    ],
    *[
        "0",
        "-0",
        "+7",
        "-3",
        "1e3",
        "1,5e-11",
        "0,00000000015",
        "2147483647",
        "-2147483648",
    ],
    *[
        "2147483648",
        "X",
        "-",
        "..",
        "NA",
        "all",
        "2021",
        "2022",
        "6",
        "9",
        "701",
        "SEMENTES",
    ],
]
EDGE_CASE_INTEGERS = [0, -1, 200, 2021, 2022]
EDGE_CASE_JSON = [None, [], {}, "", " 7", "X", "1.5"]

_PROTECTED_COLUMNS = {
    *[
        "row_id",
        "upload_id",
        "dim_name",
        "label_id",
        "response_id",
        "dataset",
        "reply_id",
        "url",
    ],
    *["file_id", "source_name", "file_name", "field_sep", "file_encoding"],
    *["sheet_id", "line_no", "sheet_kind"],
}
_FIXED_TABLES = ("cube_catalog", "glossary")
_TABLES_WITH_DUPLICATES = ("municipalities", "cube_cells", "stored_livestock")


def write_corrupted_copy(data_dir: str, output_dir: str, rate: float = 0.02) -> None:
    """Corrupt about ``rate`` of all values, duplicate some rows and randomize the row order."""
    rng = random.Random(12)
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        rows = table.to_pylist()
        protected_columns = _PROTECTED_COLUMNS | (
            {"cd_mun"} if name == "api_responses" else set()
        )
        for field in [] if name in _FIXED_TABLES else table.schema:
            for row in [] if field.name in protected_columns else rows:
                if field.name == "body_text":
                    row["body_text"] = _corrupt_body(row["body_text"], rate, rng)
                elif rng.random() < rate:
                    sampled_value = rng.choice(rows)[field.name]
                    row[field.name] = _corrupt_value(
                        row[field.name], sampled_value, field.type, rng
                    )
        if name in _TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(output_dir, name)
        )


def _corrupt_value(
    value: object, sampled_value: object, data_type: pa.DataType, rng: random.Random
) -> object:
    if pa.types.is_integer(data_type):
        return rng.choice([None, sampled_value, *EDGE_CASE_INTEGERS])
    if pa.types.is_string(data_type):
        variant = value and rng.choice(
            [f" {value}", f"{value} ", f"0{value}", value.lower()]
        )
        return rng.choice(
            [None, sampled_value, variant, *rng.sample(EDGE_CASE_STRINGS, 2)]
        )
    return sampled_value


def _corrupt_body(body: str | None, rate: float, rng: random.Random) -> str | None:
    def corrupt(node: object) -> object:
        if rng.random() < rate / 2:
            return rng.choice(EDGE_CASE_JSON)
        if isinstance(node, dict):
            return {key: corrupt(value) for key, value in node.items()}
        return list(map(corrupt, node)) if isinstance(node, list) else node

    try:
        return json.dumps(corrupt(json.loads(body)))
    except (TypeError, ValueError):
        return rng.choice([body, body, "7", "[] x"])
