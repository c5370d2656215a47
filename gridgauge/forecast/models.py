"""CPU models for patterns a single linear fit handles poorly: spikes, trend changes and level shifts."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, unix_micros

from gridgauge.forecast.linear import MIN_SAMPLES, Horizon
from gridgauge.functions.numbers import clip_at_zero
from gridgauge.functions.times import (
    HOUR,
    MINUTE,
    TimestampLike,
    timestamp_lit,
    add_seconds,
)
from gridgauge.history.points import get_metric_points, compute_minute_means
from gridgauge.operators.huber import fit_huber_lines
from gridgauge.operators.joins import overlapping_chunk_starts
from gridgauge.operators.segmentation import segment_by_level_shift
from gridgauge.operators.smoothing import smooth_level_and_trend
from gridgauge.schemas import CPU
from gridgauge.sinks.workspace import materialize

log = logging.getLogger(__name__)

_SERVICE_KEY = ("contenedor",)
_LAG_COLUMNS = tuple(f"mean_{minutes}_before" for minutes in range(1, 6))
# Lower bound on the error, in percentage points, which caps the inverse-error weights.
_ERROR_FLOOR = 0.1


def fit_robust_trend(
    history: DataFrame, delta: float = 5.0, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Fit each service's CPU trend with Huber loss, downweighting residuals larger than `delta`.

    Logs a warning with the number of services whose values are too extreme to confirm convergence.
    """
    points = get_metric_points(history, CPU)
    trends = fit_huber_lines(
        points, _SERVICE_KEY, "instante", "valor", delta, min_samples
    )
    if n_unconverged := trends.where("NOT converged").count():
        log.warning(
            "the fits of %d service(s) stalled before they converged", n_unconverged
        )
    return trends.drop("first_at", "converged").withColumn(
        "mean_loss", F.round("mean_loss", 9)
    )


def forecast_with_smoothing(
    history: DataFrame,
    alpha: float = 0.3,
    beta: float = 0.1,
    horizon_minutes: int = 15,
    min_minutes: int = MIN_SAMPLES,
) -> DataFrame:
    """Extrapolate each service's smoothed level and trend from its last minute, clipped at zero."""
    means = _cpu_minute_means(history)
    states = smooth_level_and_trend(
        means, _SERVICE_KEY, "minute_start", "mean", alpha, beta
    )
    return (
        states.where(col("n_steps") >= min_minutes)
        .withColumn("step", Horizon(horizon_minutes).step_numbers())
        .select(
            "contenedor",
            add_seconds("last_at", col("step") * MINUTE).alias("instante_prediccion"),
            F.round(clip_at_zero(expr("level + step * trend")), 6).alias(
                "valor_predicho"
            ),
        )
    )


def detect_level_shifts(
    history: DataFrame,
    max_depth: int = 4,
    min_minutes: int = 5,
    min_shift: float = 10.0,
) -> DataFrame:
    """Segment each service's per-minute CPU means at level shifts over `min_shift` percentage points."""
    segments = segment_by_level_shift(
        _cpu_minute_means(history),
        _SERVICE_KEY,
        "minute_start",
        "mean",
        max_depth,
        min_minutes,
        min_shift,
    )
    return segments.withColumnsRenamed(
        {
            "first_at": "first_minute",
            "last_at": "last_minute",
            "n_values": "n_minutes",
            "mean": "cpu_mean",
        }
    )


def build_next_minute_examples(history: DataFrame) -> DataFrame:
    """Build lagged-mean and last-point features where all five preceding minutes have CPU data."""
    # Hourly chunks include the preceding minutes, so lags can be computed within each partition.
    chunks = overlapping_chunk_starts(
        unix_micros("minute_start"), (len(_LAG_COLUMNS) + 1) * MINUTE, HOUR
    )
    lag_window = Window.partitionBy("chunk", "contenedor").orderBy("minute_start")
    earliest_minute = F.lag("minute_start", len(_LAG_COLUMNS)).over(lag_window)
    is_contiguous = add_seconds(earliest_minute, len(_LAG_COLUMNS) * MINUTE) == col(
        "minute_start"
    )
    return (
        _cpu_minute_means(history)
        .withColumn("chunk", explode(chunks))
        .select(
            "contenedor",
            "minute_start",
            col("mean").alias("cpu_actual"),
            F.lag("closing").over(lag_window).alias("last_point"),
            *(
                F.lag("mean", lag).over(lag_window).alias(name)
                for lag, name in enumerate(_LAG_COLUMNS, 1)
            ),
            is_contiguous.alias("unbroken"),
        )
        .where("unbroken")
        .drop("unbroken")
    )


def fit_next_minute_model(examples: DataFrame, tolerance: float = 1e-3) -> list[float]:
    """Regress next-minute CPU on the lagged means, all taken relative to the last point.

    Minimises absolute error by iteratively reweighted least squares, starting from zero coefficients,
    until the relative improvement falls below `tolerance`. Each iteration runs one aggregation to
    build the 5x5 normal equations. On overflow, logs a warning and returns the best fit so far.
    """
    deltas = [f"({name} - last_point)" for name in (*_LAG_COLUMNS, "cpu_actual")]
    sum_exprs = [
        f"sum(weight * {row} * {column})" for row in deltas[:-1] for column in deltas
    ]
    best_coefficients = coefficients = [0.0] * len(_LAG_COLUMNS)
    best_loss = np.inf
    while True:
        error = F.abs(col("cpu_actual") - predict_next_minute(coefficients))
        weighted = examples.withColumns(
            {"error": error, "weight": 1 / greatest(error, lit(_ERROR_FLOOR))}
        )
        loss, *totals = weighted.selectExpr("sum(error)", *sum_exprs).first()
        if loss is None:
            return best_coefficients
        if not np.isfinite([loss, *totals]).all():
            log.warning("the next-minute fit did not converge: its sums overflow")
            return best_coefficients
        if loss >= best_loss * (1 - tolerance):
            return coefficients if loss < best_loss else best_coefficients
        normal_equations = np.reshape(totals, (len(_LAG_COLUMNS), -1))
        best_coefficients, best_loss = coefficients, loss
        coefficients = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-9
        )[0].tolist()


def predict_next_minute(coefficients: list[float]) -> Column:
    """Predict next-minute CPU for an example using coefficients from `fit_next_minute_model`."""
    last_point = col("last_point")
    terms = (
        coef * (col(name) - last_point)
        for coef, name in zip(coefficients, _LAG_COLUMNS, strict=True)
    )
    return clip_at_zero(sum(terms, last_point))


def predict_holdout_next_minute(history: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Train one model for all services on the minutes before `cutoff` and predict the rest."""
    examples = materialize(build_next_minute_examples(history), "examples")
    is_training = col("minute_start") < timestamp_lit(cutoff)
    coefficients = fit_next_minute_model(examples.where(is_training))
    return examples.where(~is_training).select(
        "contenedor",
        "minute_start",
        "cpu_actual",
        expr(f"({' + '.join(_LAG_COLUMNS)}) / {len(_LAG_COLUMNS)} AS cpu_baseline"),
        predict_next_minute(coefficients).alias("cpu_predicted"),
    )


def _cpu_minute_means(history: DataFrame) -> DataFrame:
    return compute_minute_means(get_metric_points(history, CPU))
