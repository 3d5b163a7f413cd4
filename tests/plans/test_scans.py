"""Tests that loads avoid redundant scans of large inputs."""

import re

import pytest
from celeiro.plans.crops.queries import crop_load
from celeiro.plans.surveys.queries import survey_upload
from celeiro.streaming.queries import (
    stream_cube_current,
    stream_herd_load,
    stream_market_totals,
)
from tests.builders import plans_of_writes


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings("spark.sql.maxMetadataStringLength", "1000")


@pytest.mark.parametrize("query", [survey_upload, crop_load])
def test_source_file_bytes_are_scanned_once(spark, tiny_data, query):
    with plans_of_writes() as plans:
        query(spark, tiny_data)
    assert "".join(plans).count("file_bytes:binary") == 1


@pytest.mark.parametrize(
    "query", [stream_cube_current, stream_herd_load, stream_market_totals]
)
def test_micro_batch_does_not_scan_output_of_earlier_batches(spark, tiny_data, query):
    with plans_of_writes() as plans:
        query(spark, tiny_data)
    assert len(plans) > 3 and not [plan for plan in plans if "load_version" in plan]
