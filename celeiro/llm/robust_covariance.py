"""Minimum covariance determinant (MCD) estimation for any number of groups, in pure Spark SQL.

The estimator searches for the fraction of a group's points whose covariance has the smallest
determinant (Rousseeuw and Van Driessen, 1999). It iterates the concentration step (C-step): compute
each point's distance under the current estimate, then re-estimate from the nearest points.

A step never sorts or collects a group. Each task sums its points' moments per narrow distance bin,
and the bins are accumulated in ascending order until the target coverage is reached, with the last
bin weighted fractionally. The identity is added to every covariance, as in the regularized
estimator of Boudt et al. (2020), so a coordinate that is constant in most of a group doesn't make
the matrix singular.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.operators.relational import lookup_side

# Bins per unit of log(1 + squared distance): adjacent bins differ by about 1% in distance.
_N_DISTANCE_BINS = 48
# Iteration stops once no log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.01

# In-place Gauss-Jordan elimination. The pivots of a positive definite matrix are positive, and
# their product is its determinant.
_MATRIX_INVERSE_SQL = """
aggregate(
  sequence(0, size(covariance) - 1),
  named_struct('inverse', covariance, 'log_det', 0D),
  (so_far, k) -> named_struct(
    'inverse', transform(so_far.inverse, (cells, i) -> transform(cells, (cell, j) ->
      CASE WHEN i = k AND j = k THEN 1 / cell
           WHEN i = k THEN cell / cells[k]
           WHEN j = k THEN -cell / so_far.inverse[k][k]
           ELSE cell - cells[k] * so_far.inverse[k][j] / so_far.inverse[k][k] END)),
    'log_det', so_far.log_det + ln(so_far.inverse[k][k])))
"""


def fit_mcd(
    points: DataFrame, n_dims: int, coverage: float, max_steps: int = 30
) -> DataFrame:
    """Estimate the ``center``, ``inverse`` covariance and ``log_det`` of each ``peers`` group.

    ``point`` is an array of ``n_dims`` doubles, and ``coverage`` is the fraction of points to fit.
    Two initializations are refined in parallel, one from the median and one from the sample mean
    and covariance. The result with the smaller determinant is returned.
    """
    if not 0.5 <= coverage < 1:
        raise ValueError("coverage must be at least 0.5 and below 1")
    estimates = lookup_side(_starts(points, n_dims))
    for _ in range(max_steps):
        estimates = lookup_side(
            _concentration_step(points, estimates, n_dims, coverage)
        )
        if (
            estimates.where(
                F.col("log_det_before") - F.col("log_det") > _CONVERGENCE_TOLERANCE
            ).count()
            == 0
        ):
            break
    best = F.min(F.struct("log_det", "start", "center", "inverse")).alias("best")
    return estimates.groupBy("peers").agg(best).select("peers", "best.*").drop("start")


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center``, given ``inverse``."""
    terms = [
        f"{1 if i == j else 2} * inverse[{i}][{j}]"
        f" * (point[{i}] - center[{i}]) * (point[{j}] - center[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    ]
    return F.abs(F.expr(" + ".join(terms)))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable is below a positive ``value``."""
    powers = (dof / 2 + k for k in range(500))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _starts(points: DataFrame, n_dims: int) -> DataFrame:
    medians = F.array(
        *[F.percentile_approx(F.col("point")[i], 0.5, 1000) for i in range(n_dims)]
    )
    means = [
        F.expr(f"avg({term}) AS {name}")
        for name, term in _moment_expressions(n_dims).items()
    ]
    empirical = _estimate_covariance(
        points.groupBy("peers").agg(medians.alias("median"), *means), n_dims
    )
    identity = "transform(center, (a, i) -> transform(center, (b, j) -> double(i = j)))"
    mean_init = "struct('mean' AS start, center, inverse)"
    median_init = f"struct('median' AS start, median AS center, {identity} AS inverse)"
    init_expr = f"inline(array({mean_init}, {median_init}))"
    return empirical.selectExpr("peers", init_expr, "double('infinity') AS log_det")


def _concentration_step(
    points: DataFrame, estimates: DataFrame, n_dims: int, coverage: float
) -> DataFrame:
    keys = ["peers", "start", "log_det_before"]
    moments = _moment_expressions(n_dims)
    bins = (
        points.join(estimates.withColumn("log_det_before", F.col("log_det")), "peers")
        .groupBy(
            *keys,
            F.floor(
                _N_DISTANCE_BINS * F.log1p(squared_mahalanobis_distance(n_dims))
            ).alias("ring"),
        )
        .agg(
            F.count("*").alias("n"),
            *[F.expr(f"sum({t}) AS {m}") for m, t in moments.items()],
        )
    )
    window = Window.partitionBy(*keys)
    support_size = F.ceil(coverage * F.sum("n").over(window))
    n_closer = F.sum("n").over(window.orderBy("ring")) - F.col("n")
    bins = bins.withColumn(
        "share", F.least(F.lit(1.0), (support_size - n_closer) / F.col("n"))
    )
    means = [
        F.expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in moments
    ]
    # Consistency correction: truncating a normal sample scales its variance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(coverage, n_dims), n_dims + 2) / coverage
    )
    updated = _estimate_covariance(
        bins.where("share > 0").groupBy(*keys).agg(*means), n_dims, shrinkage
    )
    return updated.select(*keys, "center", "inverse", "log_det")


def _moment_expressions(n_dims: int) -> dict[str, str]:
    """Return SQL for the coordinates and their pairwise products, keyed by column name."""
    pairs = combinations_with_replacement(range(n_dims), 2)
    products = {f"m{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    return {f"m{i}": f"point[{i}]" for i in range(n_dims)} | products


def _estimate_covariance(
    moments: DataFrame, n_dims: int, shrinkage: float = 1.0
) -> DataFrame:
    """Add ``center``, ``inverse`` and ``log_det`` columns computed from the averaged moments."""

    def covariance_sql(i: int, j: int) -> str:
        return (
            f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) / {shrinkage}D + {int(i == j)}"
        )

    dims = range(n_dims)
    rows = [
        F.expr(f"array({', '.join(covariance_sql(i, j) for j in dims)})") for i in dims
    ]
    array_columns = {
        "center": F.array(*[f"m{i}" for i in dims]),
        "covariance": F.array(*rows),
    }
    return moments.withColumns(array_columns).select(
        "*", F.inline(F.array(F.expr(_MATRIX_INVERSE_SQL)))
    )
