"""Read delimited files of any size from shared storage, using the parsing rules in ``delimited``.

Multiline quoted fields normally force a single task to read the whole file, because an input split
can't tell whether it starts inside quotes. Here, splits are read in parallel into blocks of lines.
Each block records its final quote state for both possible initial states. These two flags determine
each block's actual initial state, and the few records that span blocks are then merged.

Lines are grouped into blocks within the reading task, and only the record fragments that cross a
block boundary are shuffled. Merging is skipped for a file with an unclosed quote, so a stray quote
can't pull the rest of the file into one task. A complete record of any length is either read in
full or fails the job.

A final line without LF is treated as LF-terminated, so a file truncated mid-CRLF loses that CR.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.functions.text import normalize_encoding_name, decode_bytes
from celeiro.operators.relational import shuffled, union_all, with_columns_no_pushdown
from celeiro.runtime import list_input_files, materialize, with_bounded_batches
from celeiro.sources import delimited
from celeiro.sources.delimited import (
    DEFAULT_ENCODING,
    DEFAULT_SEPARATOR,
    DelimitedFiles,
)

_BLOCK_KEY = ["file_name", "block"]
# Spark's default file open cost of 4 MB would launch a Python task for every few small files.
_FILE_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_TASK = 32 << 20


class NumberedRecords(NamedTuple):
    """File summaries and numbered records for files read without a header.

    ``files`` has each ``file_name`` with its ``record_count`` and maximum field count (``width``).
    Both are null if the file can't be decoded, has an unclosed quote or has no records. ``records``
    has ``file_name``, a 1-based ``record_no`` and ``values`` for the valid files.
    """

    files: DataFrame
    records: DataFrame


def read_csv_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str = DEFAULT_SEPARATOR,
    encoding: str = DEFAULT_ENCODING,
    block_lines: int = delimited.LINES_PER_BLOCK,
) -> DelimitedFiles:
    """Read CSV files, directories or globs. Each ``file_id`` is the hash of the ``file_name``.

    All standard encodings are supported. If a line feed isn't encoded as the byte 0x0A, as in
    UTF-16, files aren't splittable and each is read by a single task.
    """
    file_names, blocks = _read_records(spark, paths, separator, encoding, block_lines)
    sep, records = F.lit(separator), F.col("records")
    first_record = F.when(
        F.size(records) > 0, F.struct("block", F.get(records, 0).alias("record"))
    )
    valid_files = materialize(
        _summarize_files(blocks, F.min(first_record).alias("first"))
        .withColumn("header", delimited.split_fields(F.col("first.record"), sep))
        .where(F.col("width") <= F.size("header"))
        .withColumn("record_count", F.col("record_count") - 1)
    )
    has_header = F.col("block") == F.col("first.block")
    data_records = F.when(has_header, delimited.drop_header(records)).otherwise(records)
    metadata_columns = [F.xxhash64("file_name").alias("file_id"), "file_name", "header"]
    return DelimitedFiles(
        file_names.join(valid_files, "file_name", "left").select(
            *metadata_columns, "record_count"
        ),
        blocks.join(valid_files, "file_name").select(
            *metadata_columns, sep.alias("separator"), data_records.alias("records")
        ),
    )


def read_numbered_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str = DEFAULT_SEPARATOR,
    encoding: str = DEFAULT_ENCODING,
    block_lines: int = delimited.LINES_PER_BLOCK,
) -> NumberedRecords:
    """Read files like ``read_csv_files``, but keep every record and number them in file order.

    Record numbers are offset by the cumulative record count of the preceding blocks.
    """
    file_names, blocks = _read_records(spark, paths, separator, encoding, block_lines)
    block_stats = materialize(blocks.drop("records"))
    valid_files = shuffled(materialize(_summarize_files(block_stats)))
    running_total = F.sum("n_records").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.join(valid_files, "file_name", "left_semi")
    offsets = materialize(
        offsets.select(
            *_BLOCK_KEY, (running_total - F.col("n_records")).alias("before")
        )
    )
    records = blocks.join(shuffled(offsets), _BLOCK_KEY).select(
        "file_name", "before", F.posexplode_outer("records").alias("place", "record")
    )
    numbered = records.where("record IS NOT NULL").select(
        "file_name",
        (F.col("before") + F.col("place") + 1).alias("record_no"),
        delimited.split_values(F.col("record"), F.lit(separator)).alias("values"),
    )
    return NumberedRecords(file_names.join(valid_files, "file_name", "left"), numbered)


def write_csv(
    df: DataFrame,
    output_dir: str,
    *,
    header: bool = True,
    separator: str = DEFAULT_SEPARATOR,
    encoding: str = "UTF-8",
    partition_by: Sequence[str] = (),
    records_per_file: int | None = None,
) -> None:
    """Write CSV files to a new directory, escaping quotes by doubling and preserving whitespace."""
    df.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", records_per_file or 0
    ).csv(
        output_dir,
        header=header,
        sep=separator,
        encoding=encoding,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_records(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str,
    encoding: str,
    block_lines: int,
) -> tuple[DataFrame, DataFrame]:
    """Return all file names, and blocks of complete ``records`` with count, width and validity."""
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"can't use {separator!r} as a separator")
    paths = [paths] if isinstance(paths, str) else list(paths)
    sep = F.lit(separator)
    if b"\n".decode(normalize_encoding_name(encoding), "ignore") == "\n":
        source = spark.read.text(paths, lineSep="\n")
        input_files = list_input_files(source)
        line = F.concat("value", F.lit("\n")).cast("binary").alias("line")
        lines = source.select("_metadata.file_path", "_metadata.file_block_start", line)
        raw_blocks = _group_lines_into_blocks(
            _coalesce_small_files(lines, source, len(input_files)), block_lines
        )
    else:
        source = spark.read.format("binaryFile").load(paths)
        input_files = list_input_files(source)
        whole_files = source.selectExpr(
            "_metadata.file_path AS path", "'' AS block", "content"
        )
        raw_blocks = _coalesce_small_files(whole_files, source, len(input_files))
    text_blocks = _merge_split_records(_stage_blocks(raw_blocks, sep, encoding))
    blocks = with_columns_no_pushdown(
        text_blocks, {"records": delimited.split_records(F.col("text"), sep)}
    )
    widths = F.transform("records", lambda record: delimited.count_fields(record, sep))
    stats = {"n_records": F.array_size("records"), "width": F.array_max(widths)}

    # Empty files produce no lines, so take the file names from the listing.
    listing = spark.createDataFrame(
        pa.table({"path": pa.array(input_files, pa.string())})
    )
    return listing.select(_normalize_file_path(F.col("path"))), blocks.drop(
        "text"
    ).withColumns(stats)


def _coalesce_small_files(
    df: DataFrame, source: DataFrame, num_files: int
) -> DataFrame:
    """Coalesce ``df`` based on the size of ``source``, so a task reads hundreds of small files."""
    total_bytes = int(
        str(source._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    num_partitions = -(
        -(total_bytes + num_files * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK
    )
    num_partitions = max(
        num_partitions, source.sparkSession.sparkContext.defaultParallelism
    )
    return df.coalesce(num_partitions) if num_files > num_partitions else df


def _summarize_files(blocks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``record_count`` and ``width`` for each non-empty file whose blocks are all valid."""
    files = blocks.groupBy("file_name").agg(
        F.bool_and("is_sound").alias("is_sound"),
        F.sum("n_records").alias("record_count"),
        F.max("width").alias("width"),
        *extra_aggs,
    )
    return files.where("is_sound AND record_count > 0").drop("is_sound")


def _group_lines_into_blocks(lines: DataFrame, block_lines: int) -> DataFrame:
    """Concatenate each split's lines into binary blocks whose ``block`` IDs sort in file order."""

    def concat_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = count()
        for batch in batches:
            paths, splits, contents = batch.columns
            key_changed = pc.or_(
                *[pc.not_equal(key[1:], key[:-1]) for key in (paths, splits)]
            )
            boundaries = [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            starts = [
                i
                for low, high in pairwise(boundaries)
                for i in range(low, high, block_lines)
            ]
            line_groups = pa.ListArray.from_arrays([*starts, len(batch)], contents)
            block_ids = [
                f"{split:020}-{next(counter):020}"
                for split in splits.take(starts).to_pylist()
            ]
            joined = pc.binary_join(line_groups, pa.scalar(b"", contents.type))
            yield pa.record_batch(
                {"path": paths.take(starts), "block": block_ids, "content": joined}
            )

    return lines.mapInArrow(concat_lines, "path string, block string, content binary")


def _stage_blocks(raw_blocks: DataFrame, sep: Column, encoding: str) -> DataFrame:
    """Decode and materialize blocks, with their final quote state for each initial state."""
    text = F.col("text")
    text_with_open_quote = F.concat(F.lit('"'), text)
    raw_blocks = with_bounded_batches(raw_blocks)
    return materialize(
        raw_blocks.withColumn("text", decode_bytes(F.col("content"), encoding)).select(
            _normalize_file_path(F.col("path")),
            "block",
            text,
            delimited.ends_inside_quotes(text, sep).alias("opens"),
            delimited.ends_inside_quotes(text_with_open_quote, sep).alias("stays_open"),
            (
                F.length(delimited.extract_leading_record(text_with_open_quote, sep))
                - 1
            ).alias("continuation_length"),
            F.length(text).alias("length"),
        ),
        delimited.BLOCKS_PER_ROW_GROUP,
    )


def _merge_split_records(blocks: DataFrame) -> DataFrame:
    """Merge records that span blocks by moving each continuation to the record's first block.

    ``is_sound`` is true if the block was decoded and has no unclosed quote after merging.
    """
    text, moved_length = F.col("text"), F.col("moved")
    continuations = materialize(
        _find_blocks_starting_inside_quotes(blocks.drop("text"))
    )
    if continuations.isEmpty():
        return blocks.select(
            *_BLOCK_KEY, text, F.col("opens").eqNullSafe(False).alias("is_sound")
        )
    suffixes = (
        blocks.join(continuations, _BLOCK_KEY)
        .groupBy("file_name", "owner")
        .agg(_concat_in_order("block", F.left(text, moved_length)))
        .toDF(*_BLOCK_KEY, "ending")
    )
    patches = union_all([continuations, suffixes]).groupBy(*_BLOCK_KEY)
    patches = materialize(
        patches.agg(F.max(moved_length).alias("moved"), F.max("ending").alias("ending"))
    )
    merged_text = F.concat_ws(
        "", F.substr(text, F.coalesce(moved_length, F.lit(0)) + 1), "ending"
    )
    is_closed = moved_length.isNotNull() | F.isnotnull("ending") | ~F.col("opens")
    return blocks.join(patches, _BLOCK_KEY, "left").select(
        *_BLOCK_KEY,
        merged_text.alias("text"),
        (text.isNotNull() & is_closed).alias("is_sound"),
    )


def _find_blocks_starting_inside_quotes(blocks: DataFrame) -> DataFrame:
    """Find blocks that start inside a quoted field and so continue an earlier record.

    ``owner`` is the block where that record starts, and ``moved`` is the continuation's length.
    Each block preserves, toggles or resets the quote state, so the state after a block is the value
    of the last reset, inverted once for each toggling block since then.
    """
    window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") - flips), ignorenulls=True
    )
    ends_inside = (
        F.pmod(F.coalesce(last_reset.over(window), F.lit(0)) + flips, F.lit(2)) == 1
    )
    has_record_start = (
        ~F.col("starts_inside") | F.col("continuation_length").isNotNull()
    )
    owner = F.last(F.when(has_record_start, F.col("block")), ignorenulls=True).over(
        preceding_window
    )
    return (
        blocks.withColumn("flips", F.count_if(opens & ~stays_open).over(window))
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(window))
        .withColumns(
            {"owner": owner, "left_open": F.last("ends_inside").over(file_window)}
        )
        .where("starts_inside AND NOT left_open")
        .select(
            *_BLOCK_KEY,
            "owner",
            F.coalesce("continuation_length", "length").alias("moved"),
        )
    )


def _concat_in_order(order_by: str, text: Column) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(order_by, text.alias("part"))))
    return F.array_join(parts["part"], "")


def _normalize_file_path(path: Column) -> Column:
    """Normalize the slashes after ``file:``, which differ between file listings and scans."""
    return F.regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file_name")
