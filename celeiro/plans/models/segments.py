"""Clustering municipalities by their crop mix: each crop's share of all the area they planted."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from celeiro.functions.numbers import safe_divide
from celeiro.operators.ordered import with_rank
from celeiro.operators.relational import splittable
from celeiro.runtime import checkpoint, new_scratch_path

NUM_SEGMENTS = 8
MAX_ITERATIONS = 15
SEED = 1


class Segmentation(NamedTuple):
    """Each municipality's segment, and each segment's size and mean share of every crop."""

    municipalities: DataFrame
    profiles: DataFrame


def segment_by_crop_mix(
    planted: DataFrame, segments: int = NUM_SEGMENTS
) -> Segmentation:
    """Cluster with k-means. Profiles and distances are then computed exactly, over all crops."""
    area = F.sum("planted_ha").alias("area")
    crops = checkpoint(planted.groupBy("cod_ibge", "cultura").agg(area))
    assigned = crops.join(_assign_segments(crops, segments), "cod_ibge")
    members = checkpoint(assigned.withColumn("share", safe_divide("area", "total")))
    sizes = members.groupBy("segment").agg(
        F.count_distinct("cod_ibge").alias("municipalities")
    )
    profiles = checkpoint(
        members.groupBy("segment", "cultura")
        .agg(F.sum("share").alias("mean_share"))
        .join(sizes, "segment")
        .withColumn("mean_share", F.col("mean_share") / F.col("municipalities"))
    )
    return Segmentation(_with_distances(members, profiles), profiles)


def _assign_segments(crops: DataFrame, segments: int) -> DataFrame:
    """Each ``cod_ibge`` with its ``total`` area and its ``segment``."""
    names = checkpoint(crops.select("cultura", F.lit(0).alias("everything")).distinct())
    n_crops = names.count()
    if not n_crops:
        return crops.select(
            "cod_ibge", F.col("area").alias("total"), F.lit(0).alias("segment")
        )
    axis = (F.col("rank") - 1).cast("int").alias("axis")
    axes = with_rank(names, ["everything"], "cultura").select("cultura", axis)
    grown = (
        crops.join(axes, "cultura")
        .groupBy("cod_ibge")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "area"))).alias("areas"),
            F.sum("area").alias("total"),
        )
    )
    shares = F.transform("areas.area", lambda area: safe_divide(area, "total"))
    mixes = _with_sparse_features(grown, n_crops, F.col("areas.axis"), shares)
    # The block solver fails if there are fewer different mixes than segments.
    model = KMeans(k=segments, maxIter=MAX_ITERATIONS, seed=SEED, solver="row").fit(
        mixes
    )
    return model.transform(mixes).select(
        "cod_ibge", "total", F.col("prediction").alias("segment")
    )


def _with_sparse_features(
    rows: DataFrame, size: int, indices: Column, values: Column
) -> DataFrame:
    """SQL can't build a sparse vector, but it can write the struct in which Parquet holds one."""
    stored = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    folder = new_scratch_path(rows.sparkSession, "vectors")
    rows.withColumn("features", stored).write.parquet(folder)
    schema = StructType([*rows.schema, StructField("features", VectorUDT())])
    return rows.sparkSession.read.schema(schema).parquet(folder)


def _with_distances(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distances from sparse mixes: the crops that a municipality lacks add their mean's square."""
    mean = F.col("mean_share")
    whole = profiles.groupBy("segment").agg(
        F.sum(mean**2).alias("all_squares"), F.count("*").alias("all_crops")
    )
    lacking = F.greatest(F.col("all_squares") - F.col("own_squares"), F.lit(0.0))
    rest = F.when(F.col("own_crops") < F.col("all_crops"), lacking).otherwise(0.0)
    return (
        members.join(profiles, ["segment", "cultura"])
        .groupBy("cod_ibge", "segment")
        .agg(
            F.min_by("cultura", F.struct(-F.col("area"), "cultura")).alias("main_crop"),
            F.sum((F.col("share") - mean) ** 2).alias("deviation"),
            F.sum(mean**2).alias("own_squares"),
            F.count("*").alias("own_crops"),
        )
        .join(splittable(whole), "segment")
        .withColumn("distance", F.sqrt(F.col("deviation") + rest))
        .select("cod_ibge", "main_crop", "segment", "distance")
    )
