"""Build a Spark session tuned for these jobs.

These settings only affect performance, so the jobs produce the same results in any session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    persistent_catalog: bool = False,
) -> SparkSession:
    """Get or create a Spark session.

    ``persistent_catalog`` stores table definitions in the Hive metastore, which is required for
    warehouse tables to be visible to later processes.
    """
    builder = SparkSession.builder.appName("celeiro").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
