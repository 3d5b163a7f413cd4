"""Views of the municipality register, which has one row per municipality code and parent."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import to_int
from celeiro.operators.components import connected_components
from celeiro.operators.relational import lookup_side, union_all, with_group_aggregates


def get_registered_codes(register: DataFrame) -> DataFrame:
    """Return the distinct non-null ``cd_mun`` values."""
    return register.select("cd_mun").where(F.col("cd_mun").isNotNull()).distinct()


def group_comparable_areas(register: DataFrame) -> DataFrame:
    """Assign each code to a comparable area: its connected component in the parent-child graph.

    A split breaks a municipality's time series, but not that of its area. An area is identified by
    its smallest code, which may belong to a parent that is no longer registered.
    """
    components = connected_components(register.select("cd_mun", "parent_cd_mun"))
    areas = (
        get_registered_codes(register)
        .join(components, F.col("cd_mun") == F.col("node"), "left")
        .select("cd_mun", F.coalesce("root", "cd_mun").alias("area_code"))
    )
    with_counts = with_group_aggregates(
        areas, ["area_code"], F.count("*").alias("members")
    )
    return with_counts.select("cd_mun", "area_code", "members")


def sum_by_comparable_area(planted: DataFrame, register: DataFrame) -> DataFrame:
    """Sum planted area by comparable area, year and crop, so splits don't break the time series.

    An unregistered code is treated as its own area, so the overall total is preserved.
    """
    areas = (
        group_comparable_areas(register)
        .groupBy(to_int("cd_mun"))
        .agg(F.min("area_code"))
    )
    area_code = F.coalesce("area_code", F.col("cod_ibge").cast("string")).alias(
        "area_code"
    )
    return (
        planted.join(
            lookup_side(areas.toDF("cod_ibge", "area_code")), "cod_ibge", "left"
        )
        .groupBy(area_code, "safra", "cultura")
        .agg(
            F.count("*").alias("municipalities"),
            F.sum("planted_ha").alias("planted_ha"),
        )
    )


def find_unregistered(
    codes_by_table: Mapping[str, DataFrame], register: DataFrame
) -> DataFrame:
    """Return integer codes missing from the register, with their ``row_count`` per ``table_name``.

    ``codes_by_table`` maps each table name to a single-column DataFrame of codes. Downloads only
    request registered municipalities, so no official statistics will be fetched for these codes.
    """
    code_counts = union_all(
        df.groupBy(F.lit(table_name).alias("table_name"), to_int(df[0]).alias("code"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
        for table_name, df in codes_by_table.items()
    )
    return code_counts.join(
        get_registered_codes(register), F.col("code") == to_int("cd_mun"), "left_anti"
    )
