"""Load published municipality lists: JSON arrays of objects with a numeric ``id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.documents import has_no_nulls, is_well_formed, parse_json_array
from celeiro.functions.text import decode, strip_byte_order_mark
from celeiro.operators.relational import with_columns_no_pushdown
from celeiro.warehouse import Warehouse, PendingWrite, new_load_id, write_all

LIST_SOURCE = "municipality_list"

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_PARTS_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]?(.*)"


def load_municipality_lists(warehouse: Warehouse, source_files: DataFrame) -> DataFrame:
    """Append and return a ``file_id``, ``id`` row per list entry, and record each file's status.

    A truncated or otherwise malformed document produces no rows, because a partial list would
    silently drop municipalities from every download based on it.
    """
    text = decode(strip_byte_order_mark(F.col("file_bytes")), F.lit("utf-8"))
    document = F.col("document")
    entries = F.col("entries")
    # Spark's JSON parser rounds numbers, so quote them before parsing. A prefix derived from the
    # document's hash distinguishes quoted numbers from the original strings.
    prefix = F.concat(F.xxhash64(document), F.lit(":"))
    quoted = F.regexp_replace(
        document, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), prefix, F.lit('$2"'))
    )
    parsed = F.when(
        is_well_formed(document), parse_json_array(quoted, "struct<id: string>")
    )
    documents = with_columns_no_pushdown(
        source_files.where(F.col("source_name") == LIST_SOURCE).withColumn(
            "document", text
        ),
        {"entries": parsed, "mark": prefix},
    )
    status = F.when(~has_no_nulls(entries), "malformed").when(
        F.size(entries) == 0, "empty"
    )
    report = documents.select(
        "file_id", "file_name", status.otherwise("loaded").alias("status")
    )
    exploded = documents.where(has_no_nulls(entries)).select(
        "file_id", "mark", F.inline(entries)
    )
    number = F.when(F.startswith("id", "mark"), F.substring_index("id", ":", -1))
    ids = exploded.select("file_id", number.alias("id")).withColumn(
        "id", _parse_exact_integer(F.col("id"))
    )
    table = warehouse.table("rawdata", "rawdata_municipality_list")
    load_id = new_load_id()
    report_table = warehouse.table("reports", "municipality_lists")
    write_all([PendingWrite(report_table, report), PendingWrite(table, ids)], load_id)
    return table.read([load_id])


def _parse_exact_integer(text: Column) -> Column:
    """Parse a JSON number as a bigint if the conversion is exact (e.g. 12.0, 1e3), else null."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = F.concat(integer_part, fraction)
    significand = F.rtrim(digits, F.lit("0"))
    power = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    num_zeros = power + F.length(integer_part) - F.length(significand)
    expanded = F.concat(
        sign, significand, F.repeat(F.lit("0"), num_zeros.try_cast("int"))
    )
    return F.when(significand == "", 0).when(
        num_zeros.between(0, 18), expanded.try_cast("bigint")
    )
