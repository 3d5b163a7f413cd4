"""Catalog tables that are loaded by staging the data first and publishing it atomically.

Spark's own overwrite truncates a Parquet table before it knows whether the new rows can be
computed, and its append is not idempotent. So every table here is an external Parquet table
partitioned by load. Rows are written to a new directory, and a single ``ALTER TABLE ... ADD
PARTITION`` makes them visible. That gives each job three guarantees:

* a failed load leaves the table unchanged;
* a load is skipped if the table has ever committed one with the same ``load_id``;
* no file is ever deleted, because replaced loads are only dropped from the catalog.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import dataclasses
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from celeiro.functions.names import quoted, sql_string_literal
from celeiro.operators.relational import lookup_side
from celeiro.runtime import run_concurrently, is_dir, ensure_dir, new_scratch_path

LOAD_MODES = ("append", "replace")
NUM_SLICES = 32
LOADS_PER_TIER = 16
_LEDGER_PROPERTY = "celeiro.ledger"
_PARTITION_COLUMNS = {"load_slice": "int", "load_version": "int", "load_id": "string"}

Transform = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when an input column is missing from the target table or has a different type."""


class _Partition(NamedTuple):
    """The partition for one load in one slice. Only a slice's latest version is visible."""

    slice: int
    version: int
    load_id: str

    def __str__(self) -> str:
        return (
            f"PARTITION (load_slice = {self.slice}, load_version = {self.version}, "
            f"load_id = '{self.load_id}')"
        )


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A collection of namespaces whose table files are stored under ``root``.

    ``prefix`` is prepended to every namespace name, so several warehouses can share one catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty, isolated warehouse in the cluster's shared directory."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def has_namespace(self, namespace: str) -> bool:
        """Return whether the namespace exists in the catalog."""
        return self.spark.catalog.databaseExists(self.prefix + namespace)

    def table(
        self, namespace: str, name: str, slice_by: Sequence[Column | str] = ()
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        root = self.root if urlparse(self.root).scheme else os.path.abspath(self.root)
        namespace_dir = f"{root.rstrip('/')}/{namespace}"
        return Table(
            self.spark, self.prefix + namespace, namespace_dir, name, tuple(slice_by)
        )


@dataclasses.dataclass(frozen=True, eq=False)
class Table:
    """A table in a warehouse.

    Tables that receive merges set ``slice_by`` columns, such as the year. Rows are hash-partitioned
    on them into ``NUM_SLICES`` slices, and a merge rewrites only the affected slices. In any other
    table, a load's slice is its compaction tier: the number of times its rows have been compacted.
    """

    spark: SparkSession
    namespace: str
    namespace_folder: str
    name: str
    slice_by: tuple[Column | str, ...] = ()

    @property
    def identifier(self) -> str:
        """The quoted, namespace-qualified table name for use in SQL."""
        return f"{quoted(self.namespace)}.{quoted(self.name)}"

    @property
    def schema(self) -> StructType:
        """The table schema, excluding the partition columns. Does not scan any data."""
        fields = self.spark.table(self.identifier).schema
        return StructType(
            [field for field in fields if field.name not in _PARTITION_COLUMNS]
        )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def create(self, schema: StructType, ledger_id: str | None = None) -> Table:
        """Create the namespace and an empty table if they don't exist.

        ``ledger_id`` identifies the ledger of loads whose partitions have been superseded. By
        default each table gets a new one, so a dropped and recreated table has no load history.
        """
        if not self.exists():
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.namespace)} "
                f"LOCATION {sql_string_literal(self.namespace_folder)}"
            )
            ensure_dir(self.spark, self._folder)
            partition_ddl = ", ".join(
                f"{name} {dtype}" for name, dtype in _PARTITION_COLUMNS.items()
            )
            ledger_id = ledger_id or uuid.uuid4().hex
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.identifier} ({_columns_ddl(schema)}) "
                f"USING parquet PARTITIONED BY ({partition_ddl}) LOCATION {sql_string_literal(self._folder)} "
                f"TBLPROPERTIES ('{_LEDGER_PROPERTY}' = {sql_string_literal(ledger_id)})"
            )
        return self

    def load_ids(self) -> set[str]:
        """Return the IDs of the loads that currently make up the table."""
        return {
            partition.load_id for partition in _latest_partitions(self._partitions())
        }

    def has_load(self, load_id: str | None) -> bool:
        """Return whether ``load_id`` was ever committed. Raises ``ValueError`` if it is invalid."""
        if load_id is None:
            return False
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
            raise ValueError(
                f"load id {load_id!r} may hold only letters, digits, '_', '.' and '-'"
            )
        if not self.exists():
            return False
        return load_id in self.load_ids() or is_dir(
            self.spark, *self._ledger_entries([load_id])
        )

    def read(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given loads. Later appends are not visible."""
        partitions = _latest_partitions(self._partitions())
        return self._scan(
            [p for p in partitions if load_ids is None or p.load_id in load_ids]
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``df`` by column name, creating the table if needed. Returns the written rows."""
        load_id = load_id or new_load_id()
        self.stage(df, "append", load_id)()
        return self.read([load_id])

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite all rows with ``df``, keeping the table definition. Returns the stored rows."""
        self.stage(df, "replace", load_id)()
        return self.read()

    def merge(
        self,
        changes_df: DataFrame,
        key_cols: Sequence[Column | str],
        resolve: Transform | None = None,
        load_id: str | None = None,
    ) -> None:
        """Upsert ``changes_df``, replacing the existing rows that match on ``key_cols``.

        If ``resolve`` is given, ``resolve(matched rows)`` is written instead of the changes. Key
        comparison is null-safe, and the key must determine the slice. Unmatched rows in the
        affected slices are copied, without a shuffle if the change set is small. This suits an
        occasional refresh; for frequent updates, use a ``ChangeLog``.
        """
        if self.has_load(load_id):
            return
        slices = set(changes_df.agg(F.collect_set(self._slice)).first()[0])
        if not slices:
            return
        partitions = _latest_partitions(self._partitions())
        partitions = [p for p in partitions if p.slice in slices or not self.slice_by]
        slices |= {partition.slice for partition in partitions}
        unmatched_df = matched_df = self._scan(partitions)
        if partitions:
            keys_df = lookup_side(
                changes_df.select(F.struct(*key_cols).alias("changed")).distinct()
            )
            join_cond = F.struct(*key_cols) == F.col("changed")
            unmatched_df, matched_df = (
                unmatched_df.join(keys_df, join_cond, how) for how in ("anti", "semi")
            )
        upserts_df = resolve(matched_df) if resolve else changes_df
        self._check_columns(upserts_df)
        staging_dir, written_slices = self._write(
            unmatched_df.unionByName(self._clustered(upserts_df))
        )
        if not written_slices <= slices:
            raise ValueError(
                f"a merge into {self.name} made rows outside the touched slices"
            )
        self._attach(staging_dir, slices, load_id or new_load_id(), superseded=slices)

    def compact(
        self, combine: Transform | None = None, max_loads: int = LOADS_PER_TIER
    ) -> None:
        """Compact each slice that has more than ``max_loads`` loads into a single load.

        Without ``slice_by``, compaction is tiered: the output moves up one slice, away from new
        loads. Both the partition count and the write amplification therefore grow logarithmically
        with the number of loads. ``combine`` can reduce the rows during the rewrite. The IDs of
        compacted loads are retained in the ledger.
        """
        if max_loads < 2:
            raise ValueError("a slice needs room for two loads")
        while self.exists() and (partitions := _latest_partitions(self._partitions())):
            ((source_slice, num_loads),) = Counter(
                p.slice for p in partitions
            ).most_common(1)
            if num_loads <= max_loads:
                return
            df = self._scan([p for p in partitions if p.slice == source_slice])
            df = (combine(df) if combine else df).hint("rebalance")
            staging_dir = self._fresh_folder()
            target_slice = source_slice if self.slice_by else source_slice + 1
            df.write.parquet(f"{staging_dir}/load_slice={target_slice}")
            self._attach(
                staging_dir,
                {source_slice, target_slice},
                new_load_id(),
                superseded={source_slice},
            )

    def stage_redefinition(
        self, df: DataFrame, load_id: str | None = None
    ) -> Callable[[], None]:
        """Build a successor table from ``df`` and return a callback that swaps it in.

        The catalog can't alter a Parquet column's type, so the swap is a non-atomic drop and
        rename. A job that redefines a table should therefore call ``finish_redefinition`` first.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self._successor.identifier}")
        self._successor.create(df.schema, self._ledger).stage(df, "append", load_id)()

        def publish() -> None:
            self._remember(self.load_ids())
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier}")
            self.finish_redefinition()

        return publish

    def finish_redefinition(self) -> None:
        """Rename the successor table, if any, to this name once the original has been dropped."""
        if not self.exists() and self._successor.exists():
            self.spark.sql(
                f"ALTER TABLE {self._successor.identifier} RENAME TO {self.identifier}"
            )

    def stage(
        self,
        df: DataFrame,
        mode: str,
        load_id: str | None = None,
        add_columns: bool = False,
    ) -> Callable[[], None]:
        """Write ``df`` to a staging directory and return a callback that publishes it.

        ``add_columns`` enables schema evolution: columns missing from the table are added on
        publish instead of raising an error, and are null in existing rows.
        """
        validate_load_mode(mode)
        if self.has_load(load_id):
            return lambda: None
        self.create(df.schema)
        new_columns = self._check_columns(df, add_columns)
        staging_dir, slices = self._write(self._clustered(df))
        if mode == "replace":
            slices |= {partition.slice for partition in self._partitions()}

        def publish() -> None:
            if new_columns:
                new_columns_ddl = _columns_ddl(new_columns)
                self.spark.sql(
                    f"ALTER TABLE {self.identifier} ADD COLUMNS ({new_columns_ddl})"
                )
            superseded = slices if mode == "replace" else set()
            self._attach(
                staging_dir, slices or {0}, load_id or new_load_id(), superseded
            )

        return publish

    @property
    def _folder(self) -> str:
        return f"{self.namespace_folder}/{self.name}"

    @property
    def _successor(self) -> Table:
        return dataclasses.replace(self, name=f"{self.name}__successor")

    @property
    def _slice(self) -> Column:
        return (
            F.pmod(F.hash(*self.slice_by), F.lit(NUM_SLICES))
            if self.slice_by
            else F.lit(0)
        )

    @property
    def _ledger(self) -> str:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        )
        return properties.get(_LEDGER_PROPERTY, self.name)

    def _ledger_entries(self, load_ids: Collection[str]) -> list[str]:
        """Return the paths of the empty marker directories that record committed loads."""
        ledger_id = self._ledger if load_ids else None
        return [
            f"{self.namespace_folder}/_ledgers/{ledger_id}/id={load_id}"
            for load_id in load_ids
        ]

    def _remember(self, load_ids: Collection[str]) -> None:
        """Record committed loads in the ledger. Call this before dropping their partitions."""
        for marker_dir in self._ledger_entries(load_ids):
            ensure_dir(self.spark, marker_dir)

    def _fresh_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def _partitions(self) -> list[_Partition]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        values = (re.findall(r"=([^/]*)", row[0]) for row in partition_rows)
        return [
            _Partition(int(slice_id), int(version), load_id)
            for slice_id, version, load_id in values
        ]

    def _scan(self, partitions: Iterable[_Partition]) -> DataFrame:
        partition_keys = (
            ", ".join(f"'{p.slice}/{p.version}/{p.load_id}'" for p in partitions)
            or "NULL"
        )
        condition = (
            f"concat_ws('/', {', '.join(_PARTITION_COLUMNS)}) IN ({partition_keys})"
        )
        return (
            self.spark.table(self.identifier).where(condition).drop(*_PARTITION_COLUMNS)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by slice, so a small slice gets one file and a skewed one spans many tasks."""
        if not self.slice_by:
            return df
        sliced_df = df.withColumn("load_slice", self._slice)
        return sliced_df.hint("rebalance", "load_slice").drop("load_slice")

    def _write(self, df: DataFrame) -> tuple[str, set[int]]:
        """Write ``df`` to a new staging directory. Returns its path and the slices written."""
        staging_dir = self._fresh_folder()
        if not self.slice_by:
            df.write.parquet(f"{staging_dir}/load_slice=0")
            return staging_dir, {0}
        sliced_df = df.withColumn("load_slice", self._slice)
        sliced_df.write.partitionBy("load_slice").parquet(staging_dir)
        files = (
            self.spark.read.schema(sliced_df.schema).parquet(staging_dir).inputFiles()
        )
        return staging_dir, {
            int(re.findall(r"load_slice=(\d+)", file)[-1]) for file in files
        }

    def _check_columns(
        self, df: DataFrame, allow_new: bool = False
    ) -> list[StructField]:
        """Validate ``df`` against the table schema and return any new columns.

        Parquet columns are resolved by name, so order is irrelevant and missing columns are null.
        """
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        mismatches = [
            f"{name} is {dtype} but the table has {expected_types.get(name, 'no such column')}"
            for name, dtype in df.dtypes
            if expected_types.get(name, dtype if allow_new else None) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"can't load {self.name}: {'; '.join(mismatches)}"
            )
        return [field for field in df.schema if field.name not in expected_types]

    def _attach(
        self, staging_dir: str, slices: set[int], load_id: str, superseded: set[int]
    ) -> None:
        existing = self._partitions()
        self._remember(
            {p.load_id for p in _latest_partitions(existing) if p.slice in superseded}
        )
        versions = {
            partition.slice: partition.version
            for partition in _latest_partitions(existing)
        }
        added = [
            _Partition(s, versions.get(s, 0) + (s in superseded), load_id)
            for s in slices
        ]
        clauses = (
            f"{p} LOCATION {sql_string_literal(f'{staging_dir}/load_slice={p.slice}')}"
            for p in added
        )
        self.spark.sql(f"ALTER TABLE {self.identifier} ADD {' '.join(clauses)}")
        outdated = set(existing) - set(_latest_partitions(existing + added))
        if outdated:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP {', '.join(map(str, outdated))}"
            )


@dataclasses.dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table for frequently updated keyed rows.

    A merge writes only the incoming changes, regardless of table size. ``combine`` reduces the rows
    for each key. It must preserve the schema and give the same result when applied to partially
    combined input. ``present`` transforms the combined rows into the output returned to readers.
    """

    changes: Table
    combine: Transform
    present: Transform = lambda df: df

    def merge(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append changes, at most once per ``load_id``, and compact the log if needed."""
        self.changes.stage(self.combine(df), "append", load_id)()
        self.changes.compact(self.combine)

    def read(self) -> DataFrame:
        """Return the current state, with all changes applied."""
        return self.present(self.combine(self.changes.read()))


class PendingWrite(NamedTuple):
    """A DataFrame to be written, with its target table and write options."""

    table: Table
    rows: DataFrame
    mode: str = "append"
    add_columns: bool = False


def write_all(writes: Sequence[PendingWrite], load_id: str | None = None) -> None:
    """Stage the writes concurrently, then publish them in order only if all succeeded."""

    def stage(write: PendingWrite) -> Callable[[], None]:
        return write.table.stage(write.rows, write.mode, load_id, write.add_columns)

    if writes:
        for publish in run_concurrently(writes[0].table.spark, stage, writes):
            publish()


def validate_load_mode(mode: str) -> None:
    """Raise ``ValueError`` for an unknown load mode, so a typo isn't treated as an append."""
    if mode not in LOAD_MODES:
        raise ValueError(
            f"unknown mode {mode!r}; expected one of {', '.join(LOAD_MODES)}"
        )


def new_load_id() -> str:
    """Generate a unique load ID."""
    return uuid.uuid4().hex[:16]


def _latest_partitions(partitions: Sequence[_Partition]) -> list[_Partition]:
    latest_versions = {
        partition.slice: partition.version for partition in sorted(partitions)
    }
    return [
        partition
        for partition in partitions
        if partition.version == latest_versions[partition.slice]
    ]


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )
