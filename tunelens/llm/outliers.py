"""Robust Mahalanobis distances within groups, using only DataFrame operations.

The minimum covariance determinant (MCD) estimate is the mean and covariance of a group's support,
its most concentrated subset of rows. It is approximated by concentration steps (Rousseeuw and Van
Driessen, 1999): compute each row's distance from the estimate, then refit on the nearest rows. Each
step is one scan for all groups. Moments are pre-aggregated by distance bin before the shuffle, so
no task has to collect a whole group, and the Cholesky factors are computed as column expressions.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import stored
from tunelens.operators.joins import skew_aware_join

_RINGS_PER_DOUBLING = 16
_GROUPS_PER_TASK = 2000
# Stop iterating once no group's log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.02


def add_robust_distances(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    *,
    fit_on: str = "true",
    support: float = 0.75,
    prior_rows: int = 50,
    max_steps: int = 12,
) -> DataFrame:
    """Add `distance`, each row's Mahalanobis distance from its group's MCD estimate.

    The input is scanned several times. Null is treated as a regular group value. If there are no
    rows to fit on, all distances are null.

    Args:
        features: SQL expressions with finite values, scaled so that 1 is the smallest meaningful
            difference. Every variance is regularized by adding 1, so constant features are safe.
        fit_on: SQL predicate selecting the rows used for fitting.
        support: Fraction of those rows in the MCD support; the rest may be arbitrary outliers.
        prior_rows: Number of pseudo-observations added to each group, distributed like the global
            support. This stabilizes small groups and has little effect on large ones.
    """
    dims = range(len(features))
    feature_exprs = [f"double({feature}) AS x{i}" for i, feature in enumerate(features)]
    group_key = f"to_json(struct({', '.join(group_cols)})) AS pool"
    zero_covariance = (f"0D AS c{i}_{j}" for i, j in _lower_triangle(dims))
    points = df.filter(fit_on).selectExpr(
        group_key, "1L AS copies", *feature_exprs, *zero_covariance
    )

    global_fit = _fit_robust_covariance(
        points.withColumn("pool", F.lit("all")), dims, support, max_steps
    ).first()
    if global_fit is None:
        return df.withColumn("distance", F.lit(None).cast("double"))
    mean = [global_fit[f"m{i}"] for i in dims]
    covariance = [
        global_fit[f"p{i}_{j}"] - mean[i] * mean[j] for i, j in _lower_triangle(dims)
    ]
    group_counts = stored(df.selectExpr(group_key).groupBy("pool").count())
    priors = group_counts.select("pool", *map(F.lit, [prior_rows, *mean, *covariance]))
    estimates = _fit_robust_covariance(points.union(priors), dims, support, max_steps)

    keyed = df.selectExpr("struct(*) AS row", group_key, *feature_exprs)
    joined = skew_aware_join(
        keyed, estimates, ["pool"], salt_by=["x0"], load=group_counts
    )
    row = F.col("row").withField("distance", F.sqrt("squared"))
    return _with_squared_distance(joined, dims).select(row.alias("row")).select("row.*")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom, using its power series."""
    x, shape = value / 2, dof / 2
    if x <= 0:
        return 0.0
    exponents = (shape + n for n in range(200 + 2 * int(x)))
    return math.fsum(
        math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` to four decimal places, capping the result at 1,000."""
    return (
        bisect_left(
            range(10**7), probability, key=lambda n: chi_square_cdf(n / 1e4, dof)
        )
        / 1e4
    )


def _lower_triangle(dims: range) -> list[tuple[int, int]]:
    return [(i, j) for i in dims for j in range(i + 1)]


def _fit_robust_covariance(
    points: DataFrame, dims: range, support: float, max_steps: int
) -> DataFrame:
    """Fit each group's MCD estimate: means m, raw second moments p and covariance Cholesky factor l.

    Each point represents `copies` rows with mean x and covariance c.
    """
    points = stored(points.filter("copies > 0"))
    # Rounding keeps exact medians cheap, as each group only needs a small histogram.
    medians = alias_expressions(
        **{f"m{i}": f"percentile(round(x{i}, 1), 0.5, copies)" for i in dims}
    )
    stddevs = alias_expressions(**{f"s{i}": f"sqrt(var_pop(x{i}) + 1)" for i in dims})
    group_stats = stored(
        points.groupBy("pool").agg(
            *alias_expressions(count="count(*)"), *medians, *stddevs
        )
    )
    n_partitions = max(1, math.ceil(group_stats.count() / _GROUPS_PER_TASK))

    estimates = stored(_initial_estimates(group_stats, dims).coalesce(n_partitions))
    for _ in range(max_steps):
        joined = skew_aware_join(
            points, estimates, ["pool"], salt_by=["x0"], load=group_stats
        )
        refitted = _run_concentration_step(
            _with_squared_distance(joined, dims), dims, support
        )
        estimates = stored(refitted.coalesce(n_partitions))
        if estimates.filter(f"nvl(gain > {_CONVERGENCE_TOLERANCE}, true)").isEmpty():
            break
    min_det_estimate = F.min_by(F.struct("*"), F.struct(F.round("log_det", 9), "start"))
    best = (
        estimates.groupBy("pool").agg(min_det_estimate.alias("best")).select("best.*")
    )
    return stored(best.coalesce(n_partitions))


def _initial_estimates(group_stats: DataFrame, dims: range) -> DataFrame:
    """Build two median-centred estimates per group, with unit and with per-feature variances."""
    return group_stats.selectExpr(
        "*", "explode(array('ball', 'ellipsoid')) AS start"
    ).selectExpr(
        "pool",
        "start",
        "double(NULL) AS log_det",
        *(f"m{i}" for i in dims),
        *(
            f"if(start = 'ball', 1D, s{i}) AS l{i}_{j}" if i == j else f"0D AS l{i}_{j}"
            for i, j in _lower_triangle(dims)
        ),
    )


def _with_squared_distance(points: DataFrame, dims: range) -> DataFrame:
    """Solve L z = x - m by forward substitution and add the squared norm of z as `squared`."""
    for i in dims:
        cross_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
        points = points.withColumn(
            f"z{i}", F.expr(f"(x{i} - m{i}{cross_terms}) / l{i}_{i}")
        )
    return points.withColumn(
        "squared", F.expr(" + ".join(f"z{i} * z{i}" for i in dims))
    )


def _run_concentration_step(
    points: DataFrame, dims: range, support: float
) -> DataFrame:
    """Refit each estimate on its nearest rows, partially weighting the boundary distance bin."""
    pairs = _lower_triangle(dims)
    moments = {f"m{i}": f"sum(copies * x{i})" for i in dims}
    moments |= {
        f"p{i}_{j}": f"sum(copies * (x{i} * x{j} + c{i}_{j}))" for i, j in pairs
    }
    window = "PARTITION BY pool, start"
    remaining_support = f"{support}D * sum(n) OVER ({window}) - sum(n) OVER ({window} ORDER BY ring) + n"
    fitted = (
        points.withColumn(
            "ring", F.expr(f"floor(log2(1 + squared) * {_RINGS_PER_DOUBLING})")
        )
        .groupBy("pool", "start", "log_det", "ring")
        .agg(*alias_expressions(n="sum(copies)", **moments))
        .withColumn(
            "part", F.expr(f"greatest(0D, least(1D, ({remaining_support}) / n))")
        )
        .groupBy("pool", "start")
        .agg(
            *alias_expressions(before="max(log_det)"),
            *alias_expressions(
                **{name: f"sum(part * {name}) / sum(part * n)" for name in moments}
            ),
        )
    )
    # Consistency correction: trimming a normal distribution shrinks its covariance by this factor.
    correction = support / chi_square_cdf(
        chi_square_quantile(support, len(dims)), len(dims) + 2
    )
    cholesky_exprs = []
    for i, j in pairs:
        cross_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        residual = f"{correction}D * (p{i}_{j} - m{i} * m{j}){cross_terms}"
        entry = (
            f"sqrt(greatest({residual}, 0) + 1)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        cholesky_exprs.append(f"{entry} AS l{i}_{j}")
    log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in dims)
    return (
        fitted.selectExpr("*", *cholesky_exprs, f"{log_det} AS log_det")
        .withColumn("gain", F.expr("before - log_det"))
        .drop("before")
    )
