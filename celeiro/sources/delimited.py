"""Parse delimited text files, each with its own header, separator and encoding.

The same parsing rules apply to every source:

* The first record is the header. A leading UTF-8 byte-order mark is ignored.
* Records are terminated by LF, CRLF or end of file. Empty lines are skipped.
* A field that starts with a double quote may contain separators, line breaks and doubled quotes.
* Whitespace is not trimmed. Empty fields, ``MISSING_VALUES`` and missing trailing fields are null.
* A file is unreadable if it can't be decoded as declared, has no header, has an unclosed quote or
  has a record with more fields than its header. An unreadable file yields no records.

Spark's CSV reader applies one set of options to all files and silently repairs these errors, so
the rules are implemented as regular expressions instead. They run in the JVM and never backtrack.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.names import quoted
from celeiro.functions.text import decode, strip_byte_order_mark
from celeiro.operators.relational import with_columns_no_pushdown
from celeiro.runtime import materialize

DEFAULT_SEPARATOR = ";"
DEFAULT_ENCODING = "latin1"
LINES_PER_BLOCK = 2048
BLOCKS_PER_ROW_GROUP = 32

# Null markers written by spreadsheets and statistics packages.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The patterns use ';' as a placeholder, which ``_build_pattern`` replaces with each file's separator.
_INSIDE_QUOTES_PATTERN = r'(?:[^"]+|"")*+'
# A quote opens a quoted section only at the start of a field. Anywhere else it is a literal.
_QUOTE_PATTERN = rf'(?<![^;\n])"{_INSIDE_QUOTES_PATTERN}"|(?<=[^;\n])"'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|{_QUOTE_PATTERN}|\r(?!\n))++'
_FIELD_PATTERN = rf'(?>(?:"{_INSIDE_QUOTES_PATTERN}"|(?!"))[^;\n]*)'
_VALID_SEPARATOR_PATTERN = r'\A[^"\r\n]\z'


@dataclass(frozen=True)
class DelimitedFiles:
    """A set of delimited files, split into records.

    ``summary`` has one row per file: its metadata columns, ``header`` and ``record_count``. The
    last two are null if the file is unreadable. ``blocks`` has one or more rows per file: the same
    metadata columns, ``header``, ``separator`` and the unparsed ``records``.
    """

    summary: DataFrame
    blocks: DataFrame

    def where(self, condition: Column) -> DelimitedFiles:
        """Filter the files by a condition on their metadata columns or header."""
        return DelimitedFiles(
            self.summary.where(condition), self.blocks.where(condition)
        )

    def records(self) -> DataFrame:
        """Return one row per record, with its file's columns and its fields in the array ``values``."""
        return _explode_records(self.blocks)

    def select(
        self, column_mapping: Mapping[str, str], *file_columns: str
    ) -> DataFrame:
        """Return one row per record, with ``file_columns`` followed by the mapped fields.

        ``column_mapping`` maps output column names to header names. A name missing from a header
        yields nulls, and a duplicated name resolves to its first occurrence.
        """
        header_names = F.lit(list(column_mapping.values())).cast("array<string>")
        positions = F.transform(
            header_names, lambda name: F.array_position("header", name) - 1
        )
        indexed_df = self.blocks.withColumn("positions", positions.cast("array<int>"))
        field_exprs = (
            f"get(values, positions[{i}]) AS {quoted(name)}"
            for i, name in enumerate(column_mapping)
        )
        return _explode_records(indexed_df).selectExpr(*file_columns, *field_exprs)


def read_deliveries(deliveries: DataFrame) -> DelimitedFiles:
    """Parse files delivered as rows of ``file_bytes``, ``field_sep`` and ``file_encoding``.

    A null separator or encoding falls back to the default. All other columns are file metadata.
    """
    metadata_cols = [
        c
        for c in deliveries.columns
        if c not in ("file_bytes", "field_sep", "file_encoding")
    ]
    encoding = F.coalesce("file_encoding", F.lit(DEFAULT_ENCODING))
    text = F.col("text")
    separator = F.col("separator")
    header_names = F.col("names")
    decoded_df = deliveries.select(
        *metadata_cols,
        get_declared_separator().alias("separator"),
        decode(strip_byte_order_mark(F.col("file_bytes")), encoding).alias("text"),
    ).withColumn(
        "names", split_fields(extract_first_record(text, separator), separator)
    )
    header = F.when(
        has_well_formed_records(text, separator, F.array_size(header_names)),
        header_names,
    )
    records = F.when(
        F.col("header").isNotNull(), drop_header(split_records(text, separator))
    )
    files_df = with_columns_no_pushdown(decoded_df, {"header": header}).select(
        *metadata_cols, "header", "separator", records.alias("records")
    )
    files_df = files_df.withColumn(
        "record_count", F.array_size("records").cast("bigint")
    )
    return DelimitedFiles(
        files_df.select(*metadata_cols, "header", "record_count"),
        _split_into_blocks(files_df, metadata_cols),
    )


def stage_deliveries(deliveries: DataFrame) -> DelimitedFiles:
    """Run ``read_deliveries`` and materialize the result for reuse, partitioned by ``source_name``.

    Files are scanned, decoded and validated once, and each reader scans only its source's blocks.
    """
    files = read_deliveries(deliveries)
    blocks = materialize(
        files.blocks, BLOCKS_PER_ROW_GROUP, partition_by=["source_name"]
    )
    return DelimitedFiles(
        blocks.where("block = 0").select(files.summary.columns), blocks
    )


def get_declared_separator() -> Column:
    """Return a delivery's separator, or null if ``field_sep`` is not a valid separator."""
    separator = F.coalesce("field_sep", F.lit(DEFAULT_SEPARATOR))
    return F.when(separator.rlike(_VALID_SEPARATOR_PATTERN), separator)


def extract_first_record(text: Column, separator: Column) -> Column:
    """Return the first record of the text, or null if it has only empty lines."""
    return F.regexp_substr(text, _build_pattern(_RECORD_PATTERN, separator))


def extract_leading_record(text: Column, separator: Column) -> Column:
    """Return the record at the start of the text with its line break, or null if unterminated."""
    return F.regexp_substr(
        text, _build_pattern(rf"\A{_RECORD_PATTERN}\r?\n", separator)
    )


def ends_inside_quotes(text: Column, separator: Column) -> Column:
    """Check whether the text has an unclosed quote."""
    return ~F.regexp_like(
        text, _build_pattern(rf'\A(?:[^"]+|{_QUOTE_PATTERN})*+\z', separator)
    )


def has_well_formed_records(
    text: Column, separator: Column, max_fields: Column
) -> Column:
    """Check that all quotes are closed and no record has more than ``max_fields`` fields."""
    pattern = F.concat(
        _build_pattern(rf"\A(?:{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{0,", separator),
        (max_fields - 1).cast("string"),
        F.lit(r"}+(?:\n|\z))*+\z"),
    )
    return F.regexp_like(text, pattern)


def split_records(text: Column, separator: Column) -> Column:
    """Split the text into an array of records."""
    return F.regexp_extract_all(text, _build_pattern(_RECORD_PATTERN, separator), 0)


def drop_header(records: Column) -> Column:
    """Remove the header from an array of records."""
    return F.filter(records, lambda _, index: index > 0)


def count_fields(record: Column, separator: Column) -> Column:
    """Count the fields in a record without splitting it."""
    without_quoted_text = F.regexp_replace(
        record, _build_pattern(_QUOTE_PATTERN, separator), F.lit("")
    )
    stripped = F.when(record.contains('"'), without_quoted_text).otherwise(record)
    separator_bytes = F.octet_length(stripped) - F.octet_length(
        F.replace(stripped, separator)
    )
    return (separator_bytes / F.octet_length(separator)).cast("int") + 1


def split_values(record: Column, separator: Column) -> Column:
    """Split a record into fields, replacing ``MISSING_VALUES`` with null."""
    fields = split_fields(record, separator)
    return F.transform(
        fields, lambda field: F.when(~field.isin(*MISSING_VALUES), field)
    )


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    field_pattern = _build_pattern(rf"\G({_FIELD_PATTERN});", separator)
    quote_aware_split = F.transform(
        F.regexp_extract_all(F.concat(record, separator), field_pattern), _unquote
    )
    simple_split = F.split(record, _escape_separator(separator))
    return F.when(record.contains('"'), quote_aware_split).otherwise(simple_split)


def _split_into_blocks(files_df: DataFrame, metadata_cols: list[str]) -> DataFrame:
    """Split each file's records into blocks and repartition, so large files parse in parallel."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("records"), F.lit(1)), F.lit(LINES_PER_BLOCK)
    )
    blocks = F.transform(
        starts, lambda start: F.slice("records", start, LINES_PER_BLOCK)
    )
    file_cols = [*metadata_cols, "header", "record_count", "separator"]
    blocks_df = files_df.select(
        *file_cols, F.posexplode_outer(blocks).alias("block", "records")
    )
    return blocks_df.repartition(*metadata_cols, "block")


def _explode_records(blocks_df: DataFrame) -> DataFrame:
    values = split_values(F.col("record"), F.col("separator"))
    # An inner explode would make Catalyst evaluate the array twice more to check that it is non-empty.
    records_df = blocks_df.withColumn("record", F.explode_outer("records")).where(
        "record IS NOT NULL"
    )
    return records_df.withColumn("values", values).drop(
        "records", "record", "separator"
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES_PATTERN})"(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _escape_separator(separator: Column) -> Column:
    is_special = F.lit(string.punctuation).contains(separator)
    return F.when(is_special, F.concat(F.lit("\\"), separator)).otherwise(separator)


def _build_pattern(template: str, separator: Column) -> Column:
    return F.replace(F.lit(template), F.lit(";"), _escape_separator(separator))
