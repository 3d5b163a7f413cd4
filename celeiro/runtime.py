"""Helpers for fault-tolerant intermediate results and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 9
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if directory is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="celeiro-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ensure_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory on any Hadoop-compatible file system if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def is_dir(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def resolve_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path for ``location``, or None if it is on remote storage."""
    file_system, path = _resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_input_files(df: DataFrame) -> list[str]:
    """Fetch ``df.inputFiles()`` in a single JVM call instead of two calls per file."""
    string_utils = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils
    joined = string_utils.join("\n", df._jdf.inputFiles())
    return joined.split("\n") if joined else []


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for narrow DataFrames read in full."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, rows_per_group: int | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, so later reads get column pruning and accurate size stats.

    Readers buffer thousands of rows at a time, so very large rows need a small ``rows_per_group``.
    Later filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def with_bounded_batches(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless already configured, and return ``rows``.

    Spark's default is 64 MB, and the JVM and Python worker each hold several copies of a batch.
    """
    if rows.sparkSession.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    return rows


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
