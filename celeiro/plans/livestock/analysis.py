"""Unit prices, herd forecasts and duplicate detection for the stored livestock data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.numbers import safe_divide, to_int
from celeiro.operators.relational import with_group_aggregates
from celeiro.plans.livestock.spec import HERD, PRODUCT, VALUE

REAIS_PER_VALUE_UNIT = 1000
MIN_TREND_POINTS = 3


def compute_unit_prices(stored_df: DataFrame) -> DataFrame:
    """Compute the unit price in reais for each municipality, year and product.

    ``price_index`` is the ratio of that price to the overall price for the same year and product.
    """
    dataset = F.col("dataset")
    amount = F.col("amount")
    pivoted_df = (
        _filter_valid_amounts(stored_df, "type_of_product", PRODUCT.name, VALUE.name)
        .groupBy("code", "year", "type_of_product")
        .agg(
            F.max(F.when(dataset == PRODUCT.name, amount)).alias("quantity"),
            F.max(F.when(dataset == VALUE.name, amount)).alias("value"),
        )
        .dropna(subset=["quantity", "value"])
    )
    totals = [F.sum(F.col(name).cast("double")) for name in ("value", "quantity")]
    price = safe_divide("value", "quantity")
    overall_price = safe_divide(*totals).alias("overall")
    return with_group_aggregates(
        pivoted_df, ["year", "type_of_product"], overall_price
    ).select(
        *pivoted_df.columns,
        (price * REAIS_PER_VALUE_UNIT).alias("price"),
        (price / F.col("overall")).alias("price_index"),
    )


def forecast_herds(stored_df: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each municipal herd and forecast one year past its latest data.

    The sums use exact integer arithmetic. Doubles would lose precision when a large herd has a
    small slope.
    """
    year = F.col("year").cast("decimal(10,0)")
    head = F.col("head")
    sum_terms = {
        "x": year,
        "y": head.cast("decimal(19,0)"),
        "xx": year * year,
        "xy": year * head,
    }
    n, sum_x, sum_y, sum_xx, sum_xy = map(F.col, ["points", *sum_terms])
    prediction = (sum_y + F.col("slope") * (n * F.col("forecast_year") - sum_x)) / n
    return (
        _filter_valid_amounts(stored_df, "type_of_herd", HERD.name)
        .groupBy("code", "type_of_herd", "year")
        .agg(F.max("amount").alias("head"))
        .groupBy("code", "type_of_herd")
        .agg(
            F.count("*").cast("int").alias("points"),
            (F.max("year").cast("bigint") + 1).alias("forecast_year"),
            *[F.sum(term).alias(name) for name, term in sum_terms.items()],
        )
        .where(n >= MIN_TREND_POINTS)
        .withColumn(
            "slope", safe_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)
        )
        .withColumn("forecast", F.greatest(prediction, F.lit(0.0)))
        .withColumn("forecast_year", F.col("forecast_year").try_cast("int"))
        .drop(*sum_terms)
    )


def find_duplicates(stored_df: DataFrame) -> DataFrame:
    """Return the duplicated keys with their row count and minimum and maximum amounts.

    The tables have no primary key, so a batch appended twice is double-counted in every sum. Equal
    amounts suggest a duplicate batch, while different amounts suggest an appended revision.
    """
    key_columns = ["dataset", "code", "year", "type_name"]
    return (
        stored_df.withColumns({"code": F.col("cd_mun"), "year": to_int("ref_year")})
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
        )
        .where(F.col("copies") > 1)
    )


def _filter_valid_amounts(
    stored_df: DataFrame, type_column: str, *datasets: str
) -> DataFrame:
    """Return the rows of ``datasets`` with non-null keys and a positive amount.

    Zeros are excluded because a stored 0 may have replaced a missing-value marker.
    """
    return (
        stored_df.where(F.col("dataset").isin(*datasets) & (F.col("amount") > 0))
        .select("dataset", "cd_mun", to_int("ref_year"), "type_name", "amount")
        .toDF("dataset", "code", "year", type_column, "amount")
        .dropna()
    )
