"""Detect the encoding of survey files whose declared encoding is unreliable, and upload them.

Every survey header contains accented names, whose bytes differ between the common encodings. A
file's encoding is therefore the one that decodes its header to the expected names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celeiro.functions.text import decode_bytes, strip_byte_order_mark
from celeiro.operators.relational import with_columns_no_pushdown
from celeiro.plans.surveys.spec import SURVEYS, header_name
from celeiro.plans.surveys.upload import upload_deliveries
from celeiro.runtime import materialize, with_bounded_batches
from celeiro.sources import delimited
from celeiro.warehouse import Table, Warehouse, new_load_id

CANDIDATE_ENCODINGS = ("utf-8", "utf-16", "latin1", "cp850")


def encoding_report_table(warehouse: Warehouse) -> Table:
    """Return the table of each file's detected ``encoding``, which is null if detection failed."""
    return warehouse.table("reports", "survey_encodings")


def upload_with_encoding_detection(
    warehouse: Warehouse,
    deliveries: DataFrame,
    candidates: Sequence[str] = CANDIDATE_ENCODINGS,
    load_id: str | None = None,
) -> DataFrame:
    """Append the survey files that match a candidate encoding, and report on every survey file."""
    load_id = load_id or new_load_id()
    transcoded = materialize(
        transcode_to_utf8(deliveries, candidates), delimited.BLOCKS_PER_ROW_GROUP
    )
    upload_deliveries(
        warehouse, transcoded.where(F.isnotnull("encoding")), load_id=load_id
    )
    detected_encodings = transcoded.select(
        "source_name", "file_id", "file_name", "encoding"
    )
    return encoding_report_table(warehouse).append(detected_encodings, load_id)


def transcode_to_utf8(
    deliveries: DataFrame, candidates: Sequence[str] = CANDIDATE_ENCODINGS
) -> DataFrame:
    """Transcode the survey files to UTF-8 and add each file's detected source ``encoding``.

    Uses the first candidate for which the file parses and has exactly its survey's header names.
    If none matches, ``file_bytes`` and ``encoding`` are null. The declared encoding is ignored.
    """
    source = F.col("source_name")
    separator = delimited.get_declared_separator()
    headers = {name: sorted(map(header_name, s.columns)) for name, s in SURVEYS.items()}
    expected_header = F.coalesce(
        *[F.when(source == name, F.lit(names)) for name, names in headers.items()]
    )

    def is_valid_decoding(decoding: Column) -> Column:
        header = delimited.split_fields(
            delimited.extract_first_record(decoding["text"], separator), separator
        )
        is_well_formed = delimited.has_well_formed_records(
            decoding["text"], separator, F.size(expected_header)
        )
        return F.when(F.sort_array(header) == expected_header, is_well_formed)

    content = strip_byte_order_mark(F.col("file_bytes"))
    decodings = [
        F.struct(F.lit(c).alias("encoding"), decode_bytes(content, c).alias("text"))
        for c in candidates
    ]
    files = with_bounded_batches(deliveries).where(source.isin(*SURVEYS))
    files = with_columns_no_pushdown(
        files, {"reading": F.get(F.filter(F.array(*decodings), is_valid_decoding), 0)}
    )
    transcoded_columns = {
        "file_bytes": F.col("reading.text").cast("binary"),
        "file_encoding": F.lit("utf-8"),
        "encoding": F.col("reading.encoding"),
    }
    return files.withColumns(transcoded_columns).drop("reading")
