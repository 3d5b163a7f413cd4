import pytest

from celeiro.plans.refresh.jobs import refresh
from celeiro.plans.refresh.sql import STORED_ROW_COUNTS
from tests.comparison import assert_matches_sql
from tests.interruption import Stopped, stop_before_publishing


def test_refresh_resumes_after_mid_job_interruption(warehouse, tiny_data):
    with (
        pytest.raises(Stopped),
        stop_before_publishing("rawdata_purchase"),
        stop_before_publishing("market"),
        stop_before_publishing("rawdata_cube_forest"),
        stop_before_publishing("rawdata_crop_cane"),
        stop_before_publishing("herd_progress"),
    ):
        refresh(warehouse, tiny_data, "monday")
    for _ in range(2):
        assert_matches_sql(
            refresh(warehouse, tiny_data, "monday"), STORED_ROW_COUNTS, tiny_data
        )


def test_refresh_rejects_unknown_jobs(warehouse, tiny_data):
    with pytest.raises(ValueError, match="unknown job"):
        refresh(warehouse, tiny_data, "monday", ["everything"])
