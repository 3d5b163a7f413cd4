"""Read and publish relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from celeiro.runtime import materialize
from celeiro.warehouse import SchemaMismatchError

JDBC_CONF_PREFIX = "spark.celeiro.jdbc."
MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A relational database identified by its JDBC ``url``.

    ``properties`` holds the user, password and other JDBC options, and is excluded from ``repr``.
    ``connections`` limits how many tasks access the database concurrently. Table names are
    interpolated into SQL unescaped, so they may be schema-qualified and must not come from data.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database in ``spark.celeiro.jdbc.url``, if set. Its siblings are the properties."""
        properties = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(spark, url, properties) if url else None

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Database:
        """Create an embedded in-memory Derby database for local experimentation.

        It opens no port and is only visible to this process, so it can't be used on a cluster.
        """
        # Stop Derby from writing a log file to the working directory.
        system_properties = spark._jvm.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def read(self, table: str, split_by: str | Sequence[str] = ()) -> DataFrame:
        """Read a table, optionally partitioned across connections by integer or string columns.

        A row's partition is derived from all ``split_by`` columns, using integer values and the
        last two digits of strings, so skew in one column is spread out by the others.
        """
        df = self.spark.read.jdbc(self.url, table, properties=self._options)
        if not split_by:
            return df
        columns = [split_by] if isinstance(split_by, str) else split_by
        dtypes = dict(df.dtypes)
        partition_expr = " + ".join(
            self._small_number(name, dtypes[name]) for name in columns
        )
        predicates = [
            f"MOD({partition_expr}, {self.connections}) = {n}"
            for n in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def create(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it doesn't exist."""
        template_df.limit(0).write.jdbc(self.url, table, "ignore", self._options)

    def publish(self, df: DataFrame, table: str, reset: bool = False) -> None:
        """Append by column name, creating the table if needed. ``reset`` deletes its rows first.

        Tasks commit independently, so a task retried after its commit writes duplicates. Rows are
        therefore written to a staging table and, once its row count is verified, copied over in a
        single transaction. Any failure leaves the target table's data and schema unchanged.
        """
        self.create(table, df)
        unknown_columns = set(df.columns) - set(self.read(table).columns)
        if unknown_columns:
            raise SchemaMismatchError(
                f"{table} has no column {', '.join(sorted(unknown_columns))}"
            )
        df = materialize(df)
        expected_count = df.count()
        columns = ", ".join(map(self._dialect.quoteIdentifier, df.columns))
        for _ in range(MAX_STAGING_ATTEMPTS):
            with self._staging_table(table, df) as staging:
                df.write.jdbc(self.url, staging, "append", self._options)
                if self._count(staging) == expected_count:
                    with self._transaction() as statement:
                        if reset:
                            statement.execute(f"DELETE FROM {table}")
                        statement.execute(
                            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
                        )
                    return
        raise RuntimeError(f"retried tasks kept repeating rows on their way to {table}")

    @property
    def _options(self) -> dict[str, str]:
        return {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _small_number(self, name: str, data_type: str) -> str:
        """Return portable SQL that maps a column to a non-null, non-negative bucket number."""
        column = self._dialect.quoteIdentifier(name)
        if data_type != "string":
            return f"ABS(MOD(COALESCE({column}, 0), {self.connections}))"
        tens = " ".join(
            f"WHEN {column} LIKE '%{digit}_' THEN {digit}0" for digit in range(1, 10)
        )
        units = " ".join(
            f"WHEN {column} LIKE '%{digit}' THEN {digit}" for digit in range(1, 10)
        )
        return f"(CASE {tens} ELSE 0 END + CASE {units} ELSE 0 END)"

    def _count(self, table: str) -> int:
        return self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    @contextmanager
    def _staging_table(
        self, target_table: str, template_df: DataFrame
    ) -> Iterator[str]:
        schema, dot, _ = target_table.rpartition(".")
        staging = f"{schema}{dot}staging_{uuid.uuid4().hex[:16]}"
        self.create(staging, template_df)
        try:
            yield staging
        finally:
            with self._transaction() as statement:
                statement.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction, using Spark's own connection factory."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", jvm.PythonUtils.toScalaMap(self._options)
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
