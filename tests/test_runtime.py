import os
from types import SimpleNamespace
from unittest import mock

import pytest

from celeiro.runtime import checkpoint, run_concurrently, materialize, get_shared_dir


def session(master, conf):
    spark_context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_uses_configured_shared_dir():
    assert (
        get_shared_dir(session("yarn", {"spark.checkpoint.dir": "hdfs:///s/"}))
        == "hdfs:///s"
    )


def test_shared_dir_config_is_optional_only_in_local_mode():
    assert os.path.isdir(get_shared_dir(session("local[2]", {})))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(session(master, {}))


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_materialized_rows_survive_source_deletion(spark, tmp_path, keep):
    source_path = tmp_path / "rows.txt"
    source_path.write_text("a\nb")
    materialized_df = keep(spark.read.text(str(source_path)))
    source_path.unlink()
    assert materialized_df.count() == 2


def test_failing_job_does_not_cancel_other_jobs(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: row_counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(row_counts) == [3, 6]
