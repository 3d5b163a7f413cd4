"""Pending requests and load progress across all combinations of year and municipality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.text import fill_template
from celeiro.operators.relational import shuffled
from celeiro.plans.livestock.spec import LIVESTOCK_URL, DatasetSpec
from celeiro.plans.territory.register import get_registered_codes
from celeiro.sources.service import REQUEST_KEY

# In priority order: a request takes the first state that applies, or is pending if none does.
STATES = ("stored", "loaded", "empty", "failed")


def build_pending_requests(
    dataset: DatasetSpec,
    years: Sequence[int],
    register_df: DataFrame,
    stored_df: DataFrame,
    base_url: str = LIVESTOCK_URL,
) -> DataFrame:
    """Build a request for each year and registered municipality missing from ``stored_df``.

    ``stored_df`` must have ``cd_mun`` and an integer ``ref_year``, which form a composite join key:
    having 2021 for one municipality and 2022 for another leaves the other two combinations pending.
    """
    join_keys = ["cd_mun", "ref_year"]
    target_years = sorted(set(years))
    existing_df = (
        stored_df.where(F.col("ref_year").isin(target_years))
        .select(*join_keys)
        .distinct()
    )
    return (
        get_registered_codes(register_df)
        .withColumn("ref_year", F.explode(F.lit(target_years).cast("array<int>")))
        .join(shuffled(existing_df), join_keys, "left_anti")
        .select(
            F.lit(dataset.name).alias("dataset"),
            *join_keys,
            F.concat(F.lit(base_url), fill_template(dataset.address)).alias("url"),
        )
    )


def measure_progress(
    years: Mapping[str, Sequence[int]],
    register_df: DataFrame,
    stored_df: DataFrame,
    attempted_df: DataFrame,
) -> DataFrame:
    """Count registered municipalities by load state, with the percent done, per dataset and year.

    ``stored_df`` holds the requests stored by previous runs. ``attempted_df`` holds the attempted
    requests, with a ``reason`` for any that produced no rows. An empty response counts as done.
    """
    codes_df = get_registered_codes(register_df)
    reason = F.col("reason")
    attempt_state = (
        F.when(reason.isNull(), STATES.index("loaded"))
        .when(reason == "empty", STATES.index("empty"))
        .otherwise(STATES.index("failed"))
    )
    state_counts_df = (
        stored_df.where(F.col("ref_year").isin(sorted(set().union(*years.values()))))
        .select(*REQUEST_KEY, F.lit(STATES.index("stored")).alias("state"))
        .union(attempted_df.select(*REQUEST_KEY, attempt_state))
        .groupBy(*REQUEST_KEY)
        .agg(F.min("state").alias("state"))
        .join(shuffled(codes_df), "cd_mun", "left_semi")
        .groupBy("dataset", F.col("ref_year").alias("year"))
        .agg(
            *[
                F.count_if(F.col("state") == i).alias(state)
                for i, state in enumerate(STATES)
            ]
        )
    )
    years_map = F.map_from_arrays(
        F.lit(list(years)), F.lit([list(v) for v in years.values()])
    )
    expected_counts_df = (
        codes_df.agg(F.count("*").alias("grid"))
        .select(F.explode(years_map).alias("dataset", "years"), "grid")
        .select("dataset", F.explode("years").alias("year"), "grid")
    )
    done_count = F.col("stored") + F.col("loaded") + F.col("empty")
    percent_done = F.round(
        F.try_divide((done_count * 100).cast("decimal(18,0)"), F.col("grid")), 5
    )
    return (
        expected_counts_df.join(state_counts_df, ["dataset", "year"], "left")
        .fillna(0, list(STATES))
        .withColumn("pending", F.col("grid") - done_count - F.col("failed"))
        .withColumn("percent_done", percent_done.cast("double"))
    )
