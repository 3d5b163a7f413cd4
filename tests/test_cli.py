import pytest

from celeiro.cli import DONE, INCOMPLETE, REFUSED, main
from celeiro.plans.surveys.spec import MARKET, PURCHASE
from celeiro.sources.database import Database
from tests.builders import labels, make_survey_csv, make_survey_df


@pytest.fixture
def run(spark, warehouse):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    return lambda *args: main([*map(str, args), *warehouse_args], spark)


def test_csv_to_database_end_to_end(spark, settings, run, tmp_path, capsys):
    (tmp_path / "a.csv").write_bytes(make_survey_csv(PURCHASE, "A", "A", "unknown"))
    labels(spark).write.parquet(str(tmp_path / "labels"))

    assert run("upload", "purchase", tmp_path / "a.csv") == REFUSED
    assert "upload with create" in capsys.readouterr().err
    assert run("upload", "market", tmp_path / "a.csv", "--create") == INCOMPLETE
    assert run("upload", "purchase", tmp_path / "a.csv", "--create") == DONE
    assert run("facts", "purchase", "--dimensions", tmp_path / "labels") == DONE

    assert run("publish", "facts", "purchase") == REFUSED
    database = Database.in_memory(spark)
    settings("spark.celeiro.jdbc.url", database.url)
    assert run("publish", "facts", "purchase", "--to", "purchases") == DONE
    assert database.read("purchases").count() == 2


def test_stream_processes_only_new_files_on_each_run(spark, warehouse, run, tmp_path):
    labels(spark).write.parquet(str(tmp_path / "dimension_labels.parquet"))
    source_dir = str(tmp_path / "market_survey.parquet")
    assert run("stream", "market_fact", "--inputs", tmp_path) == REFUSED
    for expected_count in (1, 2):
        make_survey_df(spark, MARKET, {}).write.parquet(source_dir, "append")
        assert run("stream", "market_fact", "--inputs", tmp_path) == DONE
        assert warehouse.table("facts", "market").read().count() == expected_count


def test_runs_query_by_name(spark, tiny_data, tmp_path):
    output_dir = str(tmp_path / "units")
    args = ["--inputs", tiny_data, "--output", output_dir]
    assert main(["query", "sheets", "product_units", *args], spark) == DONE
    assert spark.read.parquet(output_dir).columns == ["product", "unit"]
    assert main(["query", "sheets", "no_such_query", *args], spark) == REFUSED
