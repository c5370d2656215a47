"""Linear forecasting: fit a trend to each service's full history, extrapolate it and store the run."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from gridgauge.functions.numbers import clip_at_zero
from gridgauge.functions.times import MINUTE, TimestampLike, timestamp_lit, add_seconds
from gridgauge.history.points import is_valid_point, get_metric_points
from gridgauge.operators.regression import fit_lines, predict_at
from gridgauge.schemas import CPU, CPU_UNIT, MEMORY
from gridgauge.sinks.run_store import RunStore
from gridgauge.sinks.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

log = logging.getLogger(__name__)

# Existing reports identify these forecasts by this `modelo` value.
MODEL_NAME = "regresion_lineal_r"
MIN_SAMPLES = 5


class NothingToForecast(RuntimeError):
    """Raised when there is too little history to forecast. No run is written."""


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon of `steps` predictions, spaced `step_seconds` apart."""

    steps: int = 15
    step_seconds: int = MINUTE

    def __post_init__(self) -> None:
        if self.steps < 1 or self.step_seconds < 1:
            raise ValueError("a horizon needs at least one step of at least one second")

    def step_numbers(self) -> Column:
        """Return a generator column that emits one row per step, numbered 1 to `steps`."""
        return explode(sequence(lit(1), lit(self.steps)))


DEFAULT_HORIZON = Horizon()


@dataclass(frozen=True)
class RunReport:
    """Input and output metrics for a forecast run. `skipped` lists services with too few points."""

    folder: str
    samples_read: int
    services_fitted: int
    services_skipped: int
    rows_written: int
    skipped: DataFrame = field(repr=False, compare=False)


def fit_cpu_trends(history: DataFrame) -> DataFrame:
    """Fit a linear trend per service with CPU points. `n_samples` counts its valid input rows."""
    points = get_metric_points(history, CPU, count_as="n_samples")
    return fit_lines(points, ["contenedor"], "instante", "valor", sums=["n_samples"])


def eligible(min_samples: int) -> Column:
    """Return whether a fitted trend has at least `min_samples` points and a non-null slope."""
    return (col("n_points") >= min_samples) & col("slope").isNotNull()


def predict(
    trends: DataFrame, run_time: TimestampLike, horizon: Horizon = DEFAULT_HORIZON
) -> DataFrame:
    """Extrapolate each trend from the later of the run time and its last point, clipped at zero."""
    offset_seconds = col("step").cast("long") * horizon.step_seconds
    target_time = add_seconds(
        greatest("last_at", timestamp_lit(run_time)), offset_seconds
    )
    return trends.withColumn("step", horizon.step_numbers()).select(
        timestamp_lit(run_time).alias("generado_en"),
        target_time.alias("instante_prediccion"),
        "contenedor",
        lit(CPU).alias("metrica"),
        F.round(clip_at_zero(predict_at(target_time)), 6).alias("valor_predicho"),
        lit(CPU_UNIT).alias("unidad"),
        lit(MODEL_NAME).alias("modelo"),
        F.round("slope", 8).alias("pendiente_pct_min"),
    )


def run_forecast(
    history: DataFrame,
    store: RunStore,
    run_time: TimestampLike,
    horizon: Horizon = DEFAULT_HORIZON,
    min_samples: int = MIN_SAMPLES,
) -> RunReport:
    """Forecast every service with enough CPU history and store the run.

    Raises `NothingToForecast`, leaving the store untouched, if no service qualifies.
    """
    is_eligible = eligible(min_samples)
    trends, (n_samples, n_fitted, n_skipped) = materialize_with_metrics(
        fit_cpu_trends(history),
        "lines",
        F.sum("n_samples"),
        count_if(is_eligible),
        count_if(~is_eligible),
    )
    if not n_samples:
        raise NothingToForecast("the history has no usable CPU samples")
    if not n_fitted:
        raise NothingToForecast(
            f"none of {n_skipped} services has {min_samples} CPU points"
        )

    folder = store_run(trends, store, run_time, horizon, min_samples)
    drop_materialized(trends)
    skipped = store.skipped(run_time)
    report = RunReport(
        folder, n_samples, n_fitted, n_skipped, n_fitted * horizon.steps, skipped
    )
    log.info("%s", report)
    if n_skipped:
        log.warning(
            "%d service(s) have too few points; all are listed with the run", n_skipped
        )
    return report


def store_run(
    trends: DataFrame,
    store: RunStore,
    run_time: TimestampLike,
    horizon: Horizon,
    min_samples: int,
) -> str:
    """Store predictions for the eligible `fit_cpu_trends` rows and record the rest as skipped."""
    is_eligible = eligible(min_samples)
    predictions = predict(trends.where(is_eligible), run_time, horizon)
    return store.put(predictions, run_time, skipped=trends.where(~is_eligible))


def recompute_latest_run(
    history: DataFrame,
    store: RunStore,
    horizon: Horizon = DEFAULT_HORIZON,
    min_samples: int = MIN_SAMPLES,
) -> None:
    """Overwrite the latest run, if any, using the current history and the original run time."""
    if run_time := store.latest_time():
        trends = materialize(fit_cpu_trends(history), "lines")
        store_run(trends, store, run_time, horizon, min_samples)
        drop_materialized(trends)


def check_eligibility(
    history: DataFrame,
    horizon: Horizon = DEFAULT_HORIZON,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Count each service's total, valid and deduplicated CPU rows, and flag forecast eligibility."""
    valid_timestamp = when(is_valid_point(), col("instante"))
    counts = (
        history.where((col("metrica") == CPU) & col("contenedor").isNotNull())
        .groupBy("contenedor")
        .agg(
            count("*").alias("n_rows"),
            count(valid_timestamp).alias("n_valid"),
            count_distinct(valid_timestamp).alias("n_points"),
        )
    )
    is_eligible = col("n_points") >= max(min_samples, 2)
    return counts.withColumns(
        {
            "eligible": is_eligible,
            "n_forecast_rows": when(is_eligible, horizon.steps).otherwise(0),
        }
    )


def fit_cpu_models(history: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Return each eligible service's CPU intercept (at its first point) and slope per minute."""
    return (
        fit_cpu_trends(history)
        .where(eligible(min_samples))
        .select(
            "contenedor",
            "n_points",
            "first_at",
            "last_at",
            F.round("intercept", 6).alias("intercept"),
            F.round("slope", 8).alias("slope"),
        )
    )


def forecast_memory_growth(
    history: DataFrame,
    limit_mib: float = 2048.0,
    min_slope: float = 0.01,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Fit each service's memory trend and estimate the minutes from its last point to `limit_mib`.

    The estimate is 0 at or above the limit, else null unless growth exceeds `min_slope` MiB/minute.
    """
    trends = fit_lines(
        get_metric_points(history, MEMORY), ["contenedor"], "instante", "valor"
    )
    fitted_mib = clip_at_zero(predict_at("last_at"))
    slope = col("slope")
    headroom = limit_mib - fitted_mib
    minutes_to_limit = when(headroom <= 0, 0.0).when(
        slope > min_slope, headroom / slope
    )
    return trends.where(eligible(min_samples)).select(
        "contenedor",
        "n_points",
        "last_at",
        F.round(slope, 8).alias("slope_mib_min"),
        fitted_mib.alias("fitted_mib"),
        minutes_to_limit.alias("minutes_to_limit"),
    )
