"""Survey jobs that run on a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int
from celeiro.operators.dimensions import DimensionLookup
from celeiro.operators.relational import union_all
from celeiro.plans.surveys import audit, facts, labels, star, upload
from celeiro.plans.surveys.restatement import restate
from celeiro.plans.surveys.spec import (
    INDICATOR,
    MARKET,
    PURCHASE,
    SURVEYS,
    SurveySpec,
    build_survey_dimensions,
)
from celeiro.runtime import checkpoint
from celeiro.sources.delimited import read_deliveries
from celeiro.sources.tables import read_table
from celeiro.warehouse import Warehouse


def read_survey(spark: SparkSession, data_dir: str, survey: SurveySpec) -> DataFrame:
    """Read a survey's raw input table."""
    return read_table(spark, data_dir, f"{survey.name}_survey")


def read_dimensions(spark: SparkSession, data_dir: str) -> DimensionLookup:
    """Read the survey dimensions from the input directory."""
    return build_survey_dimensions(read_table(spark, data_dir, "dimension_labels"))


def read_uploaded_records(warehouse: Warehouse) -> DataFrame:
    """Union the three raw tables into rows of ``source_name``, ``file_id`` and ``fields``."""
    return union_all(
        upload.raw_table(warehouse, name)
        .read()
        .select(F.lit(name), "file_id", F.array(*survey.columns))
        .toDF("source_name", "file_id", "fields")
        for name, survey in SURVEYS.items()
    )


def survey_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each survey file that matches its raw table's schema, and return the stored records."""
    warehouse = Warehouse.scratch(spark)
    upload.upload_deliveries(warehouse, read_table(spark, data_dir, "source_files"))
    return read_uploaded_records(warehouse)


def survey_upload_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purchase deliveries, including resets, to a pre-populated raw table."""
    warehouse = Warehouse.scratch(spark)
    table = upload.create_raw_table(warehouse, PURCHASE.name)
    table.append(
        read_table(spark, data_dir, "purchase_survey").select(*PURCHASE.columns)
    )
    deliveries = read_table(spark, data_dir, "source_files")
    upload.upload_deliveries(warehouse, deliveries, [PURCHASE.name], honor_resets=True)
    return table.read()


def survey_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each survey file's schema, and report its status and missing or extra columns."""
    warehouse = Warehouse.scratch(spark)
    tables = {source: upload.create_raw_table(warehouse, source) for source in SURVEYS}
    deliveries = read_table(spark, data_dir, "source_files")
    files = read_deliveries(deliveries.where(F.col("source_name").isin(*tables)))
    validated = upload.validate_file_structure(files.summary, tables)
    return validated.select(
        "file_id", "source_name", "status", "missing", "extra", "record_count"
    )


def market_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market fact table, looking up ids in its 24 dimensions."""
    return _load_and_read_facts(spark, data_dir, MARKET)


def purchase_place_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase fact table, looking up ids in its 10 dimensions."""
    return _load_and_read_facts(spark, data_dir, PURCHASE)


def indicator_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the indicator fact table, looking up ids in 11 dimensions and applying seed rules."""
    return _load_and_read_facts(spark, data_dir, INDICATOR)


def survey_files_to_fact(
    spark: SparkSession, data_dir: str, source: str = "market"
) -> DataFrame:
    """Upload one survey's delivered files to its raw table, then load its fact table."""
    warehouse = Warehouse.scratch(spark)
    upload.upload_deliveries(
        warehouse, read_table(spark, data_dir, "source_files"), [source]
    )
    return facts.load_uploaded_facts(
        warehouse, source, read_dimensions(spark, data_dir)
    ).read()


def fact_append_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase fact table in three runs: append in 2019, replace in 2022, append now.

    Each run encodes the full raw table as of that date, so the last run duplicates earlier facts.
    """
    warehouse = Warehouse.scratch(spark)
    dimensions = read_dimensions(spark, data_dir)
    raw_df = read_survey(spark, data_dir, PURCHASE)
    runs = [
        (raw_df.where("uploaded_at < TIMESTAMP '2019-01-01 00:00:00Z'"), "append"),
        (raw_df.where("uploaded_at < TIMESTAMP '2022-01-01 00:00:00Z'"), "replace"),
        (raw_df, "append"),
    ]
    for snapshot_df, mode in runs:
        facts.load_facts(warehouse, PURCHASE, snapshot_df, dimensions, mode)
    return facts.fact_table(warehouse, PURCHASE).read()


def fact_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the market uploads with no malformed numbers, and report each upload's outcome."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_survey(spark, data_dir, MARKET)
    rejections = facts.load_uploads_atomically(
        warehouse, MARKET, raw_df, read_dimensions(spark, data_dir)
    )
    bad_row_counts = rejections.groupBy("upload_id").agg(
        F.count_distinct("row_id").alias("bad_rows")
    )
    fact_totals = (
        facts.fact_table(warehouse, MARKET)
        .read()
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("valor_de_mercado_mi_rs").alias("value_rs"),
        )
    )
    status = (
        F.when(F.col("bad_rows") > 0, "refused").otherwise("loaded").alias("status")
    )
    return (
        raw_df.groupBy("upload_id")
        .agg(F.count("*").alias("raw_rows"))
        .join(bad_row_counts, "upload_id", "left")
        .join(fact_totals, "upload_id", "left")
        .fillna(0, ["bad_rows", "fact_rows"])
        .select("upload_id", status, "raw_rows", "bad_rows", "fact_rows", "value_rs")
    )


def ambiguous_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all facts, retire duplicate label ids, and compare season totals before and after."""
    warehouse = Warehouse.scratch(spark)
    dimensions = read_dimensions(spark, data_dir)
    star.label_table(warehouse).append(dimensions.labels)
    raw_dfs = {
        name: read_survey(spark, data_dir, survey) for name, survey in SURVEYS.items()
    }
    star.load_all_facts(warehouse, raw_dfs, dimensions)

    def get_season_totals(suffix: str) -> DataFrame:
        by_season = star.aggregate_by_season(warehouse, dimensions)
        return by_season.toDF("survey", "safra", f"rows_{suffix}", f"value_{suffix}")

    totals_before = checkpoint(get_season_totals("before"))
    star.repair_ambiguous_labels(warehouse)
    return totals_before.join(get_season_totals("after"), ["survey", "safra"]).select(
        "survey", "safra", "rows_before", "rows_after", "value_before", "value_after"
    )


def market_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every market row that produces no fact, with all its rejection reasons."""
    raw_df = read_survey(spark, data_dir, MARKET)
    dimensions = read_dimensions(spark, data_dir)
    quarantine = Warehouse.scratch(spark).table("quarantine", "market_rejects")
    rejected_df = quarantine.replace(
        audit.find_rejected_rows(raw_df, MARKET, dimensions)
    )
    return rejected_df.select("row_id", "upload_id", "unmatched", "malformed")


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each upload's raw row count by outcome: dropped, quarantined or encoded."""
    dimensions = read_dimensions(spark, data_dir)
    return _union_survey_reports(
        spark, data_dir, lambda df, s: audit.reconcile_row_counts(df, s, dimensions)
    )


def survey_number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each upload's measures to detect bad deliveries before they are loaded."""
    return _union_survey_reports(spark, data_dir, audit.profile_numbers)


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate market upload to its original."""
    return audit.find_duplicate_uploads(read_survey(spark, data_dir, MARKET), MARKET)


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported costs that are outliers within their season and subsegment."""
    return audit.find_cost_outliers(read_table(spark, data_dir, "indicator_survey"))


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that cause survey rows to be dropped because they have no dimension entry."""
    return labels.summarize_unmatched(
        _read_all_surveys(spark, data_dir), read_dimensions(spark, data_dir)
    )


def ambiguous_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels that fan out fact rows because they have duplicate dimension entries."""
    return labels.summarize_ambiguous(
        _read_all_surveys(spark, data_dir), read_dimensions(spark, data_dir)
    )


def label_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest dimension entry for each misspelled market label."""
    raw_dfs = {MARKET.name: read_survey(spark, data_dir, MARKET)}
    return labels.suggest_labels(raw_dfs, read_dimensions(spark, data_dir))


def dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ids to the unmatched survey labels and store the extended dimensions."""
    raw_dfs = _read_all_surveys(spark, data_dir)
    dimensions = read_dimensions(spark, data_dir)
    table = Warehouse.scratch(spark).table("facts", "dimension_labels")
    return table.replace(labels.extend_dimensions(raw_dfs, dimensions))


def survey_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest upload's market rows for each season, municipality and crop."""
    restated = restate(
        Warehouse.scratch(spark), MARKET, read_survey(spark, data_dir, MARKET)
    )
    return restated.read().select(
        "row_id",
        "upload_id",
        to_int("safra").alias("safra"),
        to_int("cod_ibge").alias("cod_ibge"),
        "cultura",
        "area",
        "valor_de_mercado_mi_rs",
        "superseded_rows",
    )


def _load_and_read_facts(
    spark: SparkSession, data_dir: str, survey: SurveySpec
) -> DataFrame:
    raw_df = read_survey(spark, data_dir, survey)
    dimensions = read_dimensions(spark, data_dir)
    return facts.load_facts(Warehouse.scratch(spark), survey, raw_df, dimensions).read()


def _read_all_surveys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_survey(spark, data_dir, survey) for name, survey in SURVEYS.items()
    }


def _union_survey_reports(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, SurveySpec], DataFrame],
) -> DataFrame:
    return union_all(
        build_report(raw_df, SURVEYS[name]).select(F.lit(name).alias("survey"), "*")
        for name, raw_df in _read_all_surveys(spark, data_dir).items()
    )
