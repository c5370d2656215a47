"""Per-key least-squares regression of a value over time.

Points are first aggregated into moments per time block, with time relative to the block's start.
This distributes a long series across many tasks and avoids squaring epoch timestamps, which would
lose half of a double's precision. Slopes are per minute; intercepts are the values at `first_at`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    max_by,
    regr_sxx,
    regr_sxy,
    sqrt,
    try_divide,
    zeroifnull,
)

from gridgauge.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    minutes_between,
    seconds_between,
)
from gridgauge.schemas import LONG, REAL, TIME

# Non-key columns of `compute_block_moments`: `x` is the mean time in seconds from the block's start,
# `y` is the mean value, and `xx` and `xy` are sums of products of the deviations from those means.
MOMENT_COLUMN_TYPES = {
    "block": TIME,
    "n": LONG,
    "first_at": TIME,
    "last_at": TIME,
    "last_value": REAL,
    "x": REAL,
    "y": REAL,
    "xx": REAL,
    "xy": REAL,
}


def fit_lines(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Fit a least-squares line per key; see `fit_lines_from_moments` for the output columns."""
    with_block = points.withColumn("block", bucket_start(time_col, HOUR))
    return fit_lines_from_moments(
        compute_block_moments(with_block, keys, time_col, value_col, sums), keys, sums
    )


def predict_at(time_col: Column | str) -> Column:
    """Evaluate a fitted line at the time in `time_col`."""
    return col("intercept") + col("slope") * minutes_between("first_at", time_col)


def compute_block_moments(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate points into moments per key and block. The `block` column must hold the block's start."""
    x = seconds_between("block", time_col)
    return points.groupBy(*keys, "block").agg(
        count("*").alias("n"),
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        max_by(value_col, time_col).alias("last_value"),
        avg(x).alias("x"),
        avg(value_col).alias("y"),
        regr_sxx(value_col, x).alias("xx"),
        regr_sxy(value_col, x).alias("xy"),
        *(F.sum(name).alias(name) for name in sums),
    )


def fit_lines_from_moments(
    moments: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Combine block moments into `n_points`, `first_at`, `last_at`, `slope` and `intercept`.

    `minutes_mean` and `minutes_sd` are the mean and standard deviation of the minutes since `first_at`.
    The columns in `sums` are summed. A key with a single timestamp has a null slope and intercept.
    """
    key_window = Window.partitionBy(*keys)
    n, x, y = map(col, "nxy")
    centred = _rebase_to_first_point(moments, keys).withColumns(
        {
            "dx": x - F.sum(n * x).over(key_window) / F.sum(n).over(key_window),
            "dy": y - F.sum(n * y).over(key_window) / F.sum(n).over(key_window),
        }
    )
    sum_of_squares = expr("sum(xx + n * dx * dx)")
    slope = try_divide(expr("sum(xy + n * dx * dy)"), sum_of_squares) * MINUTE
    minutes_mean = F.sum(n * x) / F.sum(n) / MINUTE
    return centred.groupBy(*keys).agg(
        F.sum(n).alias("n_points"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        slope.alias("slope"),
        (F.sum(n * y) / F.sum(n) - slope * minutes_mean).alias("intercept"),
        minutes_mean.alias("minutes_mean"),
        (sqrt(sum_of_squares / F.sum(n)) / MINUTE).alias("minutes_sd"),
        *(F.sum(name).alias(name) for name in sums),
    )


def fit_expanding_lines(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key and block, fit a line to all points in the preceding blocks.

    Returns `n_points`, `first_at`, `slope`, `intercept` and `last_value`, the latest preceding value.
    Each block adds its own centred moments plus a correction for its offset from the running means
    (the pairwise update of Chan, Golub and LeVeque), so all fits come from two running sums.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    n, x, y = map(col, "nxy")
    n_before = F.sum(n).over(preceding_window)
    running_stats = _rebase_to_first_point(moments, keys).withColumns(
        {
            "n_points": n_before,
            "x_before": F.sum(n * x).over(preceding_window) / n_before,
            "y_before": F.sum(n * y).over(preceding_window) / n_before,
        }
    )
    dx = x - col("x_before")
    dy = y - col("y_before")
    weight = expr("n * (n_points / (n + n_points))")
    slope_per_second = try_divide(
        F.sum(col("xy") + zeroifnull(weight * dx * dy)).over(preceding_window),
        F.sum(col("xx") + zeroifnull(weight * dx * dx)).over(preceding_window),
    )
    return running_stats.select(
        *keys,
        "block",
        zeroifnull("n_points").alias("n_points"),
        "first_at",
        (slope_per_second * MINUTE).alias("slope"),
        (col("y_before") - slope_per_second * col("x_before")).alias("intercept"),
        lag("last_value").over(ordered_window).alias("last_value"),
    )


def _rebase_to_first_point(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make each block's mean time `x` relative to the key's first point instead of the block's start."""
    with_first_at = moments.withColumn(
        "first_at", F.min("first_at").over(Window.partitionBy(*keys))
    )
    return with_first_at.withColumn(
        "x", col("x") + seconds_between("first_at", "block")
    )
