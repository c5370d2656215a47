"""Evaluate forecasts against observed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gridgauge.forecast.linear import MIN_SAMPLES, eligible
from gridgauge.functions.numbers import is_finite, clip_at_zero
from gridgauge.functions.times import MINUTE, bucket_start
from gridgauge.history.points import get_metric_points
from gridgauge.operators.joins import asof_join, repartition_for_self_join
from gridgauge.operators.regression import (
    compute_block_moments,
    predict_at,
    fit_expanding_lines,
)
from gridgauge.schemas import CPU


def compute_accuracy(
    forecasts: DataFrame, history: DataFrame, lookback_seconds: int = MINUTE
) -> DataFrame:
    """Compute the mean error and mean absolute error of stored predictions per run and service.

    Each prediction is scored against the latest observation, if any, in the lookback window before
    its target time. If a target time has several predictions, the maximum is used.
    """
    group_keys = ["generado_en", "contenedor"]
    predictions = (
        forecasts.where(is_finite("valor_predicho"))
        .dropna(subset=[*group_keys, "instante_prediccion"])
        .groupBy(*group_keys, col("instante_prediccion").alias("instante"))
        .agg(F.max("valor_predicho").alias("predicted"))
    )
    observed = get_metric_points(history, CPU)
    error = col("predicted") - col("valor")
    return (
        asof_join(
            predictions, observed, ["contenedor"], "instante", "valor", lookback_seconds
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_predictions"),
            count(error).alias("n_scored"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def run_backtest(
    history: DataFrame,
    interval_seconds: int = 15 * MINUTE,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Run an expanding-window backtest of the linear CPU forecast.

    At each cutoff, fit on all earlier points and evaluate on the points up to the next cutoff.
    `last_value_mae` is the error of a naive baseline that repeats the last training value. All
    fits are derived from running sums, so the cost does not grow with the number of cutoffs.
    """
    block_keys = ["contenedor", "block"]
    block = bucket_start("instante", interval_seconds).alias("block")
    points = get_metric_points(history, CPU).select(
        "contenedor", "instante", "valor", block
    )
    points = repartition_for_self_join(points, block_keys)
    moments = compute_block_moments(points, ["contenedor"], "instante", "valor")
    models = fit_expanding_lines(moments, ["contenedor"]).where(eligible(min_samples))

    def mean_absolute_error(prediction: Column) -> Column:
        return F.round(avg(F.abs(prediction - col("valor"))), 6)

    return (
        points.join(models, block_keys)
        .groupBy(*block_keys, "n_points")
        .agg(
            count("*").alias("n_test"),
            mean_absolute_error(clip_at_zero(predict_at("instante"))).alias("line_mae"),
            mean_absolute_error(col("last_value")).alias("last_value_mae"),
        )
        .withColumnsRenamed({"block": "cut_at", "n_points": "n_train"})
    )
