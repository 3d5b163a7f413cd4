"""Restate survey data so newer uploads supersede older ones per season, municipality and crop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int
from celeiro.operators.relational import any_of, lookup_side
from celeiro.plans.surveys.spec import SurveySpec
from celeiro.warehouse import Table, Warehouse, PendingWrite, write_all

_RESTATEMENT_KEY = ["season", "municipality", "cultura"]


def restate(warehouse: Warehouse, survey: SurveySpec, raw_df: DataFrame) -> Table:
    """Store only the latest upload's rows for each season, municipality and crop.

    Uploads are ordered by ``uploaded_at`` and then ``upload_id``, not by write order. Each output
    row includes the number of ``superseded_rows`` for its key. Rows with a null in any key column
    can't be compared and are quarantined.
    """
    keyed_df = raw_df.withColumns(
        {"season": to_int("safra"), "municipality": to_int("cod_ibge")}
    )
    has_null_key = any_of(F.col(column).isNull() for column in _RESTATEMENT_KEY)
    latest = F.max(F.struct("uploaded_at", "upload_id", "rows"))
    latest_uploads = (
        keyed_df.groupBy(*_RESTATEMENT_KEY, "upload_id")
        .agg(F.max("uploaded_at").alias("uploaded_at"), F.count("*").alias("rows"))
        .groupBy(*_RESTATEMENT_KEY)
        .agg(latest.alias("latest"), F.sum("rows").alias("rows"))
        .select(
            *_RESTATEMENT_KEY,
            "latest.upload_id",
            (F.col("rows") - F.col("latest.rows")).alias("superseded_rows"),
        )
    )
    latest_df = keyed_df.join(
        lookup_side(latest_uploads, sort=False), [*_RESTATEMENT_KEY, "upload_id"]
    )
    restated = warehouse.table("rawdata", f"rawdata_{survey.name}_restated")
    quarantine = warehouse.table("quarantine", f"{survey.name}_unplaced")
    write_all(
        [
            PendingWrite(
                quarantine,
                keyed_df.where(has_null_key).select(*raw_df.columns),
                "replace",
            ),
            PendingWrite(
                restated,
                latest_df.select(*raw_df.columns, "superseded_rows"),
                "replace",
            ),
        ]
    )
    return restated
