"""Reports on the raw history. Duplicate and corrected rows are all included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, percentile_approx, when

from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import TimestampLike, timestamp_lit
from gridgauge.operators.ordering import sort_with_salt
from gridgauge.schemas import CPU, MEMORY

# Labels for the periods before and after a load starts.
BEFORE, AFTER = "antes", "despues"


def memory_mean(history: DataFrame) -> DataFrame:
    """Return mean memory usage per service, highest first."""
    mean = F.round(avg("valor"), 3).alias("memoria_media_mib")
    by_service = _filter_by_metric(history, MEMORY).groupBy("contenedor").agg(mean)
    return by_service.orderBy(desc("memoria_media_mib"))


def cpu_peak(history: DataFrame) -> DataFrame:
    """Return peak CPU usage per service, highest first."""
    peak = F.round(F.max("valor"), 3).alias("cpu_max_percent")
    by_service = _filter_by_metric(history, CPU).groupBy("contenedor").agg(peak)
    return by_service.orderBy(desc("cpu_max_percent"))


def memory_over_time(history: DataFrame) -> DataFrame:
    """Return all memory readings, sorted by timestamp and service."""
    sort_cols = ["instante", "contenedor"]
    value = F.round("valor", 3).alias("memoria_mib")
    return sort_with_salt(_filter_by_metric(history, MEMORY), *sort_cols).select(
        *sort_cols, value
    )


def compare_before_after(history: DataFrame, load_started: TimestampLike) -> DataFrame:
    """Return the mean and peak per service and metric, before and after `load_started`.

    Rows whose timestamp is null or equal to `load_started` count as after.
    """
    period = when(col("instante") < timestamp_lit(load_started), BEFORE).otherwise(
        AFTER
    )
    return (
        history.groupBy(period.alias("periodo"), "contenedor", "metrica")
        .agg(
            F.round(avg("valor"), 3).alias("valor_medio"),
            F.round(F.max("valor"), 3).alias("valor_maximo"),
        )
        .orderBy("metrica", "contenedor", "periodo")
    )


def compute_usage_percentiles(
    history: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Compute approximate p50, p95 and p99 per service and metric using mergeable sketches."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    percentiles = percentile_approx(
        "valor", list(quantiles.values()), int(4 / rank_error)
    )
    return (
        history.where(is_finite("valor"))
        .dropna(subset=["contenedor", "metrica"])
        .groupBy("contenedor", "metrica")
        .agg(
            count("*").alias("n_values"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _filter_by_metric(history: DataFrame, metric: str) -> DataFrame:
    return history.where(col("metrica") == metric)
