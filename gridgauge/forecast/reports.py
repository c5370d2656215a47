"""Reports on the stored forecast runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, when

from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import DAY
from gridgauge.operators.ordering import sort_with_salt
from gridgauge.operators.sequences import with_previous

# Trend classes, and the largest absolute slope (percentage points per minute) considered stable.
RISING = "tendencia_ascendente"
FALLING = "tendencia_descendente"
STABLE = "tendencia_estable"
TREND_THRESHOLD = 0.01


def classify_trend(slope: Column, threshold: float = TREND_THRESHOLD) -> Column:
    """Classify a slope as rising, falling or stable. Nulls and boundary values are stable."""
    return (
        when(slope > threshold, RISING)
        .when(slope < -threshold, FALLING)
        .otherwise(STABLE)
    )


def get_latest_run(forecasts: DataFrame) -> DataFrame:
    """Return the rows of the latest run. Services that appear only in earlier runs are excluded."""
    return forecasts.where(
        col("generado_en") == forecasts.agg(F.max("generado_en")).scalar()
    )


def prediction_range_aggs() -> list[Column]:
    """Return aggregate expressions for a run's minimum, mean and maximum prediction."""
    agg_funcs = {"min": F.min, "media": avg, "max": F.max}
    return [
        F.round(agg_func("valor_predicho"), 3).alias(f"cpu_{name}_predicha")
        for name, agg_func in agg_funcs.items()
    ]


def prediction_trend_aggs(threshold: float = TREND_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for a run's rounded slope and its trend, classified before rounding."""
    slope = F.max("pendiente_pct_min")
    return [
        F.round(slope, 5).alias("variacion_cpu_por_minuto"),
        classify_trend(slope, threshold).alias("tendencia_futura"),
    ]


def summary(forecasts: DataFrame) -> DataFrame:
    """Return each service's predicted CPU range in the latest run, sorted by descending peak."""
    by_service = (
        get_latest_run(forecasts).groupBy("contenedor").agg(*prediction_range_aggs())
    )
    return by_service.orderBy(desc("cpu_max_predicha"))


def trends(forecasts: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Return each service's CPU trend in the latest run, sorted by descending slope."""
    by_service = (
        get_latest_run(forecasts)
        .groupBy("contenedor")
        .agg(*prediction_trend_aggs(threshold))
    )
    return by_service.orderBy(desc("variacion_cpu_por_minuto"))


def series(forecasts: DataFrame) -> DataFrame:
    """Return the latest run's predictions, sorted by target time and then service."""
    predicted_cpu = F.round("valor_predicho", 3).alias("cpu_predicha_percent")
    sort_keys = ["instante_prediccion", "contenedor"]
    return sort_with_salt(get_latest_run(forecasts), *sort_keys).select(
        *sort_keys, predicted_cpu
    )


def find_trend_changes(
    forecasts: DataFrame, threshold: float = TREND_THRESHOLD
) -> DataFrame:
    """Find the runs in which a service's trend class changed from its previous run."""
    finite_slope = when(is_finite("pendiente_pct_min"), col("pendiente_pct_min"))
    runs = (
        forecasts.dropna(subset=["contenedor", "generado_en"])
        .groupBy("contenedor", "generado_en")
        .agg(F.max(finite_slope).alias("slope"))
    )
    return (
        with_previous(runs, ["contenedor"], "generado_en", ["slope"], DAY)
        .select(
            "contenedor",
            "generado_en",
            "slope",
            classify_trend(col("slope"), threshold).alias("tendencia"),
            col("previous_generado_en").alias("previous_run"),
            "previous_slope",
            classify_trend(col("previous_slope"), threshold).alias(
                "previous_tendencia"
            ),
        )
        .where("previous_run IS NOT NULL AND tendencia != previous_tendencia")
    )
