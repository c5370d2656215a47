"""Robust linear regression: fit a Huber regression for all keys at once.

Each iteration runs one aggregation over the points of the active keys. It evaluates a few
candidate lines per key, keeps the best, and derives the next candidates from the same aggregates.
Those aggregates also give a dual objective value, which is a lower bound on the loss, so a key is
finished as soon as its duality gap is within tolerance. Whenever more than half of the materialized
points belong to finished keys, the rest are rematerialized to keep later iterations cheap.

Internally, time is standardised per key to `x` with mean 0 and variance 1, and a line is
`level + tilt * x`, where `level` is the intercept and `tilt` is the slope.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    minutes_between,
)
from gridgauge.operators.joins import attach_by_key, estimate_row_bytes
from gridgauge.sinks.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Weight of the outliers in the Hessian: 1 gives the reweighted least-squares step, which always
# lowers the loss, and values near 0 approach Newton's step, which is faster but may not converge.
_DAMPING_FACTORS = (1.0, 0.4, 0.12, 0.03, 1e-5)
_NEGLIGIBLE_LOSS = 1e-10
_PER_KEY_CONSTANT_COLUMNS = ("n_points", "first_at", "minutes_mean", "minutes_sd")


def fit_huber_lines(
    points_df: DataFrame,
    key_columns: Sequence[str],
    time: str,
    value: str,
    delta: float,
    min_points: int = 2,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Return each key's `n_points`, `first_at`, `intercept`, `slope` per minute and `mean_loss`.

    The Huber loss is half the squared residual up to `delta` and linear beyond it. A key is marked
    `converged` once its loss is provably within relative `tolerance` of the minimum. If the loss
    stops decreasing before then because of floating-point precision, `converged` is false.
    """
    points_df = materialize(points_df.select(*key_columns, time, value), "points")
    initial_df = _initialize_state(
        points_df, key_columns, time, value, min_points
    ).withColumn("done", lit(False))
    initial_df, (n_stored_points, n_bytes) = _materialize_state(initial_df)
    day_bucket = bucket_start(time, DAY)
    state_df = initial_df
    finished_dfs = []
    n_active_points = n_stored_points
    while n_active_points or not finished_dfs:
        active_keys_df = state_df.where("NOT done").select(
            initial_df.drop("done").columns
        )
        if 2 * n_active_points < n_stored_points:
            active_points_df = attach_by_key(
                points_df,
                active_keys_df.select(*key_columns),
                key_columns,
                day_bucket,
                n_bytes,
            )
            points_df, n_stored_points, previous_df = (
                materialize(active_points_df, "points"),
                n_active_points,
                points_df,
            )
            drop_materialized(previous_df)
        joined_df = attach_by_key(
            points_df, active_keys_df, key_columns, day_bucket, n_bytes
        )
        best_df = _select_best_candidates(joined_df, key_columns, time, value, delta)
        state_df, (n_active_points, n_bytes) = _materialize_state(
            _compute_next_state(best_df, key_columns, delta, tolerance)
        )
        finished_dfs.append(state_df.where("done"))
    drop_materialized(initial_df)
    drop_materialized(points_df)

    return reduce(DataFrame.unionByName, finished_dfs).select(
        *key_columns,
        "n_points",
        "first_at",
        expr("level - tilt * minutes_mean / minutes_sd AS intercept"),
        expr("tilt / minutes_sd AS slope"),
        col("loss").alias("mean_loss"),
        "converged",
    )


def _materialize_state(state_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Materialize the state and return it with the active keys' point count and estimated bytes."""
    metrics = (
        F.sum(when(~col("done"), size))
        for size in (col("n_points"), estimate_row_bytes(state_df))
    )
    materialized_df, totals = materialize_with_metrics(state_df, "huber", *metrics)
    return materialized_df, [total or 0 for total in totals]


def _initialize_state(
    points_df: DataFrame,
    key_columns: Sequence[str],
    time: str,
    value: str,
    min_points: int,
) -> DataFrame:
    """Initialize each key with the least-squares line and, in case outliers dominate it, the median."""
    seconds, first_seconds = (
        unix_micros(timestamp) / MICROS_PER_SECOND for timestamp in (time, F.min(time))
    )
    slope = try_divide(covar_pop(value, seconds), stddev_pop(seconds))
    candidates = array(
        struct(avg(value).alias("level"), slope.alias("tilt")),
        struct(
            percentile_approx(value, 0.5, 100).alias("level"), lit(0.0).alias("tilt")
        ),
    )
    return (
        points_df.groupBy(*key_columns)
        .agg(
            count("*").alias("n_points"),
            F.min(time).alias("first_at"),
            ((avg(seconds) - first_seconds) / MINUTE).alias("minutes_mean"),
            (stddev_pop(seconds) / MINUTE).alias("minutes_sd"),
            candidates.alias("candidates"),
            lit(float("inf")).alias("loss"),
            lit(0.0).alias("lower_bound"),
        )
        .where((col("n_points") >= min_points) & (col("minutes_sd") > 0))
    )


def _select_best_candidates(
    joined_df: DataFrame,
    key_columns: Sequence[str],
    time: str,
    value: str,
    delta: float,
) -> DataFrame:
    """Return the lowest-loss candidate for each key, with its gradient and Hessian terms."""
    x = (minutes_between("first_at", time) - col("minutes_mean")) / col("minutes_sd")
    residual = col(value) - col("line.level") - col("line.tilt") * x
    residuals_df = (
        joined_df.select("*", posexplode("candidates").alias("candidate", "line"))
        .withColumns({"x": x, "r": residual})
        .withColumns(
            {
                "pull": greatest(least("r", lit(delta)), lit(-delta)),
                "near": (F.abs("r") <= delta).cast("double"),
                "far": when(F.abs("r") > delta, delta / F.abs("r")).otherwise(0.0),
            }
        )
    )
    mean_terms = {
        "new_loss": "pull * (r - pull / 2)",
        "pull_0": "pull",
        "pull_1": "pull * x",
        "pull_squared": "pull * pull",
        "r_0": "r",
        "r_1": "r * x",
        "near_0": "near",
        "near_1": "near * x",
        "near_2": "near * x * x",
        "far_0": "far",
        "far_1": "far * x",
        "far_2": "far * x * x",
    }
    stats_df = residuals_df.groupBy(*key_columns, "candidate").agg(
        *(
            expr(f"sum({term}) / count(*) AS {name}")
            for name, term in mean_terms.items()
        ),
        *(
            first(name).alias(name)
            for name in (*_PER_KEY_CONSTANT_COLUMNS, "loss", "lower_bound")
        ),
        expr("first(line.level) AS level"),
        expr("first(line.tilt) AS tilt"),
        expr("max(abs(pull)) AS pull_max"),
        expr("min(x) AS x_min"),
        expr("max(x) AS x_max"),
    )
    stats_struct = struct(*stats_df.drop(*key_columns).columns)
    best_candidate = min_by(stats_struct, struct("new_loss", "candidate"))
    return (
        stats_df.groupBy(*key_columns)
        .agg(best_candidate.alias("best"))
        .select(*key_columns, "best.*")
    )


def _compute_next_state(
    best_df: DataFrame, key_columns: Sequence[str], delta: float, tolerance: float
) -> DataFrame:
    # The clipped residuals (`pull`), minus their least-squares fit and rescaled to within delta, are
    # feasible for the dual problem; `dual_objective` is evaluated at that point.
    max_correction = expr(
        "greatest(abs(pull_0 + pull_1 * x_min), abs(pull_0 + pull_1 * x_max))"
    )
    scale = delta / greatest(lit(delta), col("pull_max") + max_correction)
    linear_term = expr("new_loss + pull_squared / 2 - pull_0 * r_0 - pull_1 * r_1")
    quadratic_term = expr("pull_squared - pull_0 * pull_0 - pull_1 * pull_1")
    dual_objective = scale * linear_term - scale * scale * quadratic_term / 2

    bounded_df = best_df.withColumn(
        "lower_bound", greatest("lower_bound", dual_objective)
    )
    has_converged = (
        col("new_loss") <= col("lower_bound") * (1 + tolerance) + _NEGLIGIBLE_LOSS
    )
    has_converged &= is_finite("lower_bound")
    at_precision_limit = col("new_loss") >= col("loss")
    return bounded_df.select(
        *key_columns,
        *_PER_KEY_CONSTANT_COLUMNS,
        "level",
        "tilt",
        "lower_bound",
        has_converged.alias("converged"),
        (has_converged | at_precision_limit).alias("done"),
        array(*map(_damped_newton_step, _DAMPING_FACTORS)).alias("candidates"),
        col("new_loss").alias("loss"),
    )


def _damped_newton_step(damping: float) -> Column:
    """Return the next candidate line by solving the damped 2x2 Newton system."""
    h0, h1, h2 = (f"(near_{power} + {damping} * far_{power})" for power in range(3))

    def divide_by_determinant(numerator: str) -> str:
        return f"zeroifnull(try_divide({numerator}, {h0} * {h2} - {h1} * {h1}))"

    return struct(
        expr(
            f"level + {divide_by_determinant(f'{h2} * pull_0 - {h1} * pull_1')} AS level"
        ),
        expr(
            f"tilt + {divide_by_determinant(f'{h0} * pull_1 - {h1} * pull_0')} AS tilt"
        ),
    )
