import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from celeiro.sources.database import Database
from celeiro.warehouse import SchemaMismatchError
from tests.builders import failing, make_df
from tests.comparison import sort_rows, collect_sorted

ROWS = [
    (None, None),
    ("", 0),
    (" ação 🐄 ", 2**63 - 1),
    ("a", -(2**63)),
    ("a", -3),
    ("a", -3),
]


@pytest.fixture
def database(spark):
    return Database.in_memory(spark)


@pytest.fixture
def rows(spark):
    return make_df(spark, "year string, value bigint", ROWS)


def test_values_round_trip_and_append_matches_columns_by_name(database, rows):
    database.publish(rows, "herd")
    database.publish(rows.select("value", "year"), "herd")
    assert collect_sorted(database.read("herd", split_by="value")) == sort_rows(
        ROWS * 2
    )
    assert database.read("sys.systables").where("tabletype = 'T'").count() == 1


def test_multi_column_split_avoids_partition_skew_from_nulls_and_zeros(spark, database):
    rows = [
        (str(1000 + n), str(2015 + n // 50), 0 if n % 3 else None) for n in range(400)
    ]
    rows += [(None, None, None), ("x", "", -7)]
    database.publish(
        make_df(spark, "code string, year string, value bigint", rows), "herd"
    )
    stored_df = database.read("herd", split_by=["code", "year", "value"])
    assert collect_sorted(stored_df) == sort_rows(rows)
    partition_sizes_df = (
        stored_df.selectExpr("spark_partition_id() AS share").groupBy("share").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 52


def test_reset_preserves_table_schema(database, rows):
    database.publish(rows, "herd")
    database.publish(rows.where("value = 0").select("value"), "herd", reset=True)
    assert collect_sorted(database.read("herd")) == [(None, 0)]


def test_failed_reset_preserves_existing_rows(database, rows):
    database.publish(rows, "herd")
    with database._transaction() as statement:
        statement.execute('ALTER TABLE herd ADD CHECK ("value" <> 13)')
    with pytest.raises(PySparkException):
        database.publish(failing(rows), "herd", reset=True)
    with pytest.raises(SchemaMismatchError):
        database.publish(rows.withColumnRenamed("year", "season"), "herd", reset=True)
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.publish(rows.selectExpr("13L AS value"), "herd", reset=True)
    assert collect_sorted(database.read("herd")) == sort_rows(ROWS)


def test_duplicate_rows_from_task_retry_are_not_published(database, rows, monkeypatch):
    original_count = Database._count
    pending_duplicates = [rows.limit(2)]

    def count_after_simulated_retry(self, table):
        if pending_duplicates:
            pending_duplicates.pop().write.jdbc(self.url, table, "append")
        return original_count(self, table)

    monkeypatch.setattr(Database, "_count", count_after_simulated_retry)
    database.publish(rows, "herd")
    assert collect_sorted(database.read("herd")) == sort_rows(ROWS)


def test_from_settings_reads_jdbc_config_and_repr_hides_password(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings("spark.celeiro.jdbc.url", "jdbc:postgresql://db.invalid/farm")
    settings("spark.celeiro.jdbc.password", "made-up")
    database = Database.from_settings(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
