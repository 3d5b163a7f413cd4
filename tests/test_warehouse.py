from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from celeiro.warehouse import (
    ChangeLog,
    SchemaMismatchError,
    Table,
    PendingWrite,
    write_all,
)
from tests.builders import failing, make_df
from tests.comparison import collect_sorted


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, "year int, name string", records)


@pytest.fixture(params=[(), ("year",)], ids=["whole", "sliced"])
def table(request, warehouse):
    return warehouse.table("farm", "animals", request.param)


def test_append_matches_columns_by_name_and_keeps_duplicates(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((1, "a")).select("name", "year"))
    assert collect_sorted(table.append(rows((2, "b")).select("year"))) == [(2, None)]
    assert collect_sorted(table.read()) == [(1, "a"), (1, "a"), (2, None)]


def test_append_is_idempotent_per_load_id(table, rows):
    table.append(rows((1, "a")), "Monday.1")
    assert collect_sorted(table.append(failing(rows((2, "b"))), "Monday.1")) == [
        (1, "a")
    ]
    assert collect_sorted(table.read()) == [(1, "a")]


def test_replace_preserves_schema_and_existing_files(spark, warehouse, table, rows):
    table.append(rows((1, "a"), (2, "b")))
    original_files = set(Path(warehouse.root).rglob("*.parquet"))
    for _ in range(2):
        table.replace(rows((3, "c")).select("year"))
    assert collect_sorted(spark.sql(f"SELECT year, name FROM {table.identifier}")) == [
        (3, None)
    ]
    assert collect_sorted(table.replace(rows())) == []
    assert original_files and original_files < set(
        Path(warehouse.root).rglob("*.parquet")
    )


def test_failed_write_leaves_all_tables_unchanged(warehouse, table, rows):
    other_table = warehouse.table("farm", "others")
    table.append(rows((1, "a")))
    with pytest.raises(PySparkException):
        write_all(
            [
                PendingWrite(other_table, rows((2, "b"))),
                PendingWrite(table, failing(rows((2, "b"))), "replace"),
            ]
        )
    with pytest.raises(PySparkException):
        table.merge(rows((1, "a")), ["year"], failing)
    assert (collect_sorted(table.read()), collect_sorted(other_table.read())) == (
        [(1, "a")],
        [],
    )


def test_replace_interrupted_before_cleanup_is_still_committed(
    spark, table, rows, monkeypatch
):
    table.append(rows((1, "a")))
    original_sql = spark.sql
    with monkeypatch.context() as patch:
        patch.setattr(
            spark,
            "sql",
            lambda query: None if " DROP " in query else original_sql(query),
        )
        table.replace(rows((2, "b")))
    assert collect_sorted(table.read()) == [(2, "b")]
    table.append(rows((3, "c")))
    assert collect_sorted(spark.table(table.identifier), "name") == [("b",), ("c",)]


@pytest.mark.parametrize(
    "column", ["string(year) AS year", "year AS season", "year AS YEAR"]
)
def test_append_rejects_schema_mismatch(table, rows, column):
    table.create(rows().schema).create(rows().select("name").schema)
    with pytest.raises(SchemaMismatchError):
        table.append(rows((1, "a")).selectExpr(column))


def test_new_columns_are_visible_only_after_publish(table, rows):
    table.append(rows((1, "a")).select("year"))
    publish = table.stage(rows((2, "b")), "append", add_columns=True)
    assert collect_sorted(table.read()) == [(1,)]
    publish()
    assert collect_sorted(table.read()) == [(1, None), (2, "b")]


def test_unknown_modes_and_unsafe_load_ids_are_rejected(table, rows):
    with pytest.raises(ValueError, match="unknown mode"):
        table.stage(rows(), "overwrite")
    with pytest.raises(ValueError, match="load id"):
        table.append(rows(), "it's")


def test_read_is_isolated_from_later_appends(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    table.append(rows((2, "b")))
    assert collect_sorted(snapshot_df) == [(1, "a")]


def test_merge_upserts_by_key(table, rows):
    table.append(rows((None, "a"), *[(year, "a") for year in range(50)] * 2))
    table.merge(rows((None, "b"), (7, "b"), (99, "b")), ["year"])
    assert collect_sorted(table.read().where("name = 'b'"), "year") == [
        (None,),
        (7,),
        (99,),
    ]
    assert table.read().where("name = 'a'").count() == 2 * 49


def test_merge_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table("farm", "animals", ["year"])
    table.append(rows((1, "a"), (2, "b"), (4, "c")), "first")
    changes_df = rows((2, None), (4, None))
    table.merge(
        changes_df,
        ["year"],
        lambda existing_df: existing_df.where("name <> 'c'"),
        "second",
    )
    table.merge(changes_df, ["year"], failing, "second")
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted(table.read(["first"])) == [(1, "a")]
    with pytest.raises(ValueError, match="outside the touched slices"):
        table.merge(changes_df, ["year"], lambda existing_df: rows((1, "stray")))


def test_redefinition_changes_column_types_and_is_resumable(table, rows, monkeypatch):
    table.append(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.stage_redefinition(failing(rows((1, "a"))))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "finish_redefinition", lambda self: None)
        table.stage_redefinition(
            table.read().selectExpr("string(year) AS year", "name")
        )()
    table.finish_redefinition()
    assert collect_sorted(table.read()) == [("1", "a")]


@pytest.mark.parametrize("step", ["merge", "replace", "redefine", "compact"])
def test_load_stays_idempotent_after_its_partition_is_dropped(table, rows, step):
    for load_id in ("mon", "tue", "wed"):
        table.append(rows((1, load_id)), load_id)
    {
        "merge": lambda: table.merge(
            rows((1, None)), ["year"], lambda existing_df: existing_df
        ),
        "replace": lambda: table.replace(table.read()),
        "redefine": lambda: table.stage_redefinition(table.read())(),
        "compact": lambda: table.compact(max_loads=2),
    }[step]()
    assert "mon" not in table.load_ids()
    table.append(rows((1, "again")), "mon")
    assert collect_sorted(table.read(), "name") == [("mon",), ("tue",), ("wed",)]


def test_recreated_table_has_no_load_history(spark, table, rows):
    table.append(rows((1, "a")), "mon")
    table.replace(rows())
    spark.sql(f"DROP TABLE {table.identifier}")
    assert not table.create(rows().schema).has_load("mon")


def test_compaction_bounds_partition_count_without_rewriting_old_rows(
    spark, warehouse, rows
):
    table = warehouse.table("farm", "animals")
    for year in range(12):
        table.append(rows((year, "a")))
        table.compact(max_loads=3)
    assert spark.sql(f"SHOW PARTITIONS {table.identifier}").count() <= 6
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(warehouse.root).count()
        <= 2 * 12
    )
    table.merge(rows((0, "b")), ["year"])
    assert collect_sorted(table.read()) == [
        (0, "b"),
        *[(year, "a") for year in range(1, 12)],
    ]


def test_change_log_aggregates_changes_before_and_after_compaction(warehouse, rows):
    def get_max_name_by_year(changes_df):
        return changes_df.groupBy("year").agg(F.max("name").alias("name"))

    log = ChangeLog(warehouse.table("farm", "animals"), get_max_name_by_year)
    for change in [(1, "a"), (2, "b"), (1, "c")]:
        log.merge(rows(change, change))
    assert log.changes.read().count() == 3 and collect_sorted(log.read()) == [
        (1, "c"),
        (2, "b"),
    ]
    log.changes.compact(get_max_name_by_year, max_loads=2)
    assert (
        collect_sorted(log.changes.read())
        == collect_sorted(log.read())
        == [(1, "c"), (2, "b")]
    )
