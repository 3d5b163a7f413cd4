"""Exact top-k competitors per outlet, computed without materializing every pair in a market.

1. Within one local market, an outlet overlaps most with outlets that sell at least as much, then
   with the largest sellers. A few of these per market seed each outlet's top k, and no other
   outlet that shares only one market with it can displace them.
2. With markets sorted by ascending seller count, the first market shared by two outlets that share
   several is not the last market of either. Each outlet's most crowded market is therefore skipped.
   Elsewhere, a pair is generated only if the upper bound on its overlap could change the ranking.
3. Candidates are processed in batches (waves) of growing size, each of which tightens the pruning
   threshold for the next.

Outlets that share several crowded markets still check that bound pairwise, which takes quadratic
time. The checks are split into blocks to spread them across tasks, and pruned pairs are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.numbers import subtract_decimals, safe_divide
from celeiro.operators.ordered import top_n_per_group, bottom_n_at_or_above
from celeiro.operators.relational import splittable, with_group_aggregates
from celeiro.plans.markets.structure import VALUE
from celeiro.plans.surveys.spec import select_valid_rows
from celeiro.runtime import checkpoint

_MARKET_KEY = ["safra", "cod_ibge", "categoria"]
_OUTLET_KEY = ["safra", "outlet"]


def find_top_competitors(
    purchases: DataFrame,
    places: int = 3,
    *,
    wave_growth: int = 16,
    block_outlets: int = 2048,
) -> DataFrame:
    """Return the top ``places`` competitors per season and outlet, ranked by overlapping sales.

    A local market is one season, municipality and product category. For two outlets,
    ``contested_rs`` sums the smaller of their sales in each shared market, and ``overlap`` is that
    sum as a fraction of the outlet's total sales. Ties are broken by the lowest competitor code.
    Only positive values are counted, and duplicate rows are included. ``wave_growth`` and
    ``block_outlets`` affect only the execution plan, not the result.
    """
    sales = _aggregate_local_sales(purchases)
    top_k = _select_top_k(
        _contested(_find_single_market_competitors(sales, places), sales), places
    )

    candidate_sales = sales.where(F.col("later").isNotNull())
    candidate_sales = with_group_aggregates(
        candidate_sales, _MARKET_KEY, F.count("*").alias("crowd")
    )
    hash_bucket = F.pmod(F.xxhash64("outlet"), F.col("crowd")) + 1
    candidate_sales = checkpoint(
        candidate_sales.withColumn(
            "wave", F.floor(F.log(float(wave_growth), hash_bucket))
        )
    )
    for (wave,) in sorted(candidate_sales.select("wave").distinct().collect()):
        scored_pairs = _contested(
            _find_candidate_pairs(candidate_sales, wave, top_k, places, block_outlets),
            sales,
        )
        top_k = _select_top_k(
            top_k.drop("rank").unionByName(scored_pairs).distinct(), places
        )

    totals = sales.groupBy(*_OUTLET_KEY).agg(F.sum("sold").alias("total"))
    overlap = safe_divide("contested_rs", "total").alias("overlap")
    return top_k.join(totals, _OUTLET_KEY).select(
        *_OUTLET_KEY, "rank", "rival", "shared_markets", "contested_rs", overlap
    )


def _aggregate_local_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate each outlet's sales per local market into ``sold``.

    ``later`` sums the outlet's sales in its more crowded markets, and is null if there are none.
    ``reach`` is the outlet's number of markets in the season.
    """
    valid_df = select_valid_rows(
        purchases,
        integers=["safra", "cod_ibge", "idlocal_compra"],
        texts=["categoria"],
        numbers=[VALUE],
    )
    sales = checkpoint(
        valid_df.where(F.col(VALUE) > 0)
        .groupBy(*_MARKET_KEY, F.col("idlocal_compra").alias("outlet"))
        .agg(F.sum(VALUE).alias("sold"))
    )
    outlet_window = Window.partitionBy(*_OUTLET_KEY)
    ordered_window = outlet_window.orderBy(F.desc("sellers"), "cod_ibge", "categoria")
    remaining_sales = F.sum("sold").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    counted_df = with_group_aggregates(
        sales, _MARKET_KEY, F.count("*").alias("sellers")
    )
    market_count = F.count("*").over(outlet_window)
    return checkpoint(
        counted_df.select(
            *sales.columns, remaining_sales.alias("later"), market_count.alias("reach")
        )
    )


def _find_single_market_competitors(sales: DataFrame, places: int) -> DataFrame:
    """Return candidate pairs that include each outlet's top competitors in each individual market."""
    limit = places + 1
    top_sellers = top_n_per_group(sales, _MARKET_KEY, [F.desc("sold"), "outlet"], limit)
    top_sellers = top_sellers.groupBy(*_MARKET_KEY).agg(
        F.collect_list("outlet").alias("largest")
    )
    sellers_at_or_above = bottom_n_at_or_above(
        sales, _MARKET_KEY, "sold", "outlet", limit
    )
    return (
        sales.join(splittable(top_sellers), _MARKET_KEY)
        .join(splittable(sellers_at_or_above), [*_MARKET_KEY, "sold"])
        .select(
            *_OUTLET_KEY, F.explode(F.array_union("largest", "least")).alias("rival")
        )
    )


def _find_candidate_pairs(
    candidate_sales: DataFrame,
    wave: int,
    top_k: DataFrame,
    places: int,
    block_outlets: int,
) -> DataFrame:
    """Return the pairs in which a competitor from this wave could enter the outlet's ``top_k``."""
    thresholds = top_k.where(F.col("rank") == places).select(
        *_OUTLET_KEY, "contested_rs", "rival"
    )
    n_blocks = F.ceil(F.col("crowd") / block_outlets)
    outlets = candidate_sales.join(
        thresholds.toDF(*_OUTLET_KEY, "bar", "holder"), _OUTLET_KEY, "left"
    )
    outlets = outlets.withColumn("block", F.pmod(F.xxhash64("outlet"), n_blocks))
    competitors = candidate_sales.where(F.col("wave") == wave).select(
        *_MARKET_KEY,
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"),
        F.struct("outlet", "sold", "later").alias("other"),
    )
    threshold = F.col("bar")
    competitor = F.col("other.outlet")
    upper_bound = subtract_decimals(
        F.least("sold", "other.sold"), -F.least("later", "other.later")
    )
    is_candidate = (
        threshold.isNull()
        | (upper_bound > threshold)
        | ((upper_bound == threshold) & (competitor < F.col("holder")))
    )
    pairs = outlets.join(competitors, [*_MARKET_KEY, "block"]).where(is_candidate)
    return pairs.select(*_OUTLET_KEY, competitor.alias("rival"))


def _contested(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the shared market count and overlapping sales of each pair.

    The join starts from the outlet with fewer markets, so large retail chains add no extra cost.
    """
    market_counts = splittable(sales.select(*_OUTLET_KEY, "reach").distinct())
    has_fewer_markets = F.col("reach") <= F.col("rival_reach")
    outlet = F.col("outlet")
    competitor = F.col("rival")
    amounts = sales.select(*_MARKET_KEY, "outlet", "sold")
    return (
        pairs.where(outlet != competitor)
        .distinct()
        .join(market_counts, _OUTLET_KEY)
        .join(market_counts.toDF("safra", "rival", "rival_reach"), ["safra", "rival"])
        .withColumn("narrow", F.when(has_fewer_markets, outlet).otherwise(competitor))
        .withColumn("wide", F.when(has_fewer_markets, competitor).otherwise(outlet))
        .join(amounts.toDF(*_MARKET_KEY, "narrow", "narrow_sold"), ["safra", "narrow"])
        .join(amounts.toDF(*_MARKET_KEY, "wide", "wide_sold"), [*_MARKET_KEY, "wide"])
        .groupBy(*_OUTLET_KEY, "rival")
        .agg(
            F.count("*").alias("shared_markets"),
            F.sum(F.least("narrow_sold", "wide_sold")).alias("contested_rs"),
        )
    )


def _select_top_k(scored_pairs: DataFrame, places: int) -> DataFrame:
    return checkpoint(
        top_n_per_group(
            scored_pairs, _OUTLET_KEY, [F.desc("contested_rs"), "rival"], places
        )
    )
