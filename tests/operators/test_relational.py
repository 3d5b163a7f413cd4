import pytest
from pyspark.sql import functions as F

from celeiro.operators.relational import (
    BROADCAST_SETTING,
    lookup_side,
    splittable,
    with_columns_no_pushdown,
)
from tests.builders import get_physical_plan


def test_filtered_column_is_computed_once(spark):
    df = with_columns_no_pushdown(
        spark.range(9), {"digest": F.md5(F.col("id").cast("string"))}
    )
    assert (
        get_physical_plan(df.where("digest > 'a' AND digest < 'd'")).count("md5(") == 1
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_side_is_broadcast_only_within_size_limit(
    spark, settings, limit, is_broadcast
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings(BROADCAST_SETTING, str(limit))
    joined_df = spark.range(1000).join(lookup_side(spark.range(100)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


@pytest.mark.parametrize("prepare", [lookup_side, splittable])
def test_skewed_partition_is_split_when_broadcast_is_disabled(spark, settings, prepare):
    settings(BROADCAST_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 4 = 0, id, 0) AS key"
    )
    joined_df = skewed_df.join(prepare(skewed_df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)
