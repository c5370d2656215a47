"""Capacity and incident analysis on the metric history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    expr,
    floor,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from gridgauge.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to_multiple,
    seconds_between,
)
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.history.points import (
    READ_ORDER,
    deduplicate_points,
    is_valid_point,
    get_metric_points,
    compute_minute_means,
)
from gridgauge.history.reports import AFTER, BEFORE
from gridgauge.operators.joins import overlapping_chunk_starts, broadcast_or_salted_join
from gridgauge.operators.ordering import top_k_per_key
from gridgauge.operators.sequences import (
    trailing_statistics,
    unbroken_runs,
    with_previous,
)
from gridgauge.schemas import CPU, MEMORY


def compute_cluster_usage(history: DataFrame) -> DataFrame:
    """Compute per-minute cluster CPU and memory as the sum and maximum of the per-service means."""
    points = deduplicate_points(history.where(col("metrica").isin(CPU, MEMORY)))
    return (
        compute_minute_means(points, ["contenedor", "metrica"])
        .groupBy("minute_start", "metrica")
        .agg(
            count("*").alias("n_containers"),
            F.sum("mean").alias("valor_total"),
            F.max("mean").alias("valor_mayor"),
        )
    )


def compute_load_impact(
    history: DataFrame, loads: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Compare metrics in the windows before and after each load's `momento_carga`.

    The range join is keyed on time chunks. History far from any load is filtered out without a shuffle.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    load_micros = unix_micros("momento_carga")
    point_micros = unix_micros("instante")
    chunks = overlapping_chunk_starts(
        load_micros - window_micros, 2 * window_seconds, window_seconds
    )
    load_chunks = loads.select(
        "load_id", "momento_carga", explode(chunks).alias("chunk")
    )

    def join_load_chunks(df: DataFrame, how: str) -> DataFrame:
        chunked = df.withColumn("chunk", floor_to_multiple(point_micros, window_micros))
        return broadcast_or_salted_join(
            chunked, load_chunks, ["chunk"], ["contenedor", "instante"], how
        )

    values_by_period = {
        BEFORE: when(point_micros < load_micros, col("valor")),
        AFTER: when(point_micros >= load_micros, col("valor")),
    }
    agg_exprs = [
        agg_func(value).alias(f"{name}_{period}")
        for name, agg_func in {"n": count, "medio": avg, "maximo": F.max}.items()
        for period, value in values_by_period.items()
    ]
    return (
        join_load_chunks(deduplicate_points(join_load_chunks(history, "semi")), "inner")
        .where((point_micros - load_micros).between(-window_micros, window_micros - 1))
        .groupBy("load_id", "contenedor", "metrica")
        .agg(*agg_exprs)
        .withColumn("cambio", col(f"medio_{AFTER}") - col(f"medio_{BEFORE}"))
    )


def find_busy_episodes(
    history: DataFrame, threshold: float = 100.0, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Find the contiguous intervals in which a service's CPU stayed at or above `threshold`."""
    intervals = get_metric_points(history, CPU).select(
        "contenedor",
        col("instante").alias("started_at"),
        col("instante").alias("ended_at"),
        (col("valor") >= threshold).alias("busy"),
        lit(1).alias("n_points"),
        col("valor").alias("cpu_sum"),
        col("valor").alias("cpu_max"),
    )
    agg_funcs = {"n_points": F.sum, "cpu_sum": F.sum, "cpu_max": F.max}
    episodes = unbroken_runs(
        intervals, ["contenedor"], max_gap_seconds, agg_funcs, same=["busy"]
    )
    return episodes.where("busy").selectExpr(
        "contenedor",
        "started_at",
        "ended_at",
        "n_points",
        "cpu_sum / n_points cpu_mean",
        "cpu_max",
    )


def find_top_cpu_services(
    history: DataFrame, k: int = 3, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the top `k` services by peak CPU in each window, breaking ties by ascending name."""
    peaks = (
        get_metric_points(history, CPU)
        .groupBy(
            bucket_start("instante", window_seconds).alias("window_start"), "contenedor"
        )
        .agg(F.max("valor").alias("cpu_max"), avg("valor").alias("cpu_mean"))
    )
    ranked = top_k_per_key(
        peaks, ["window_start"], [desc("cpu_max"), asc("contenedor")], k
    )
    return ranked.select("window_start", "place", "contenedor", "cpu_max", "cpu_mean")


def compute_cpu_memory_correlation(history: DataFrame) -> DataFrame:
    """Compute each service's Pearson correlation of time-aligned CPU and memory; null if either is constant.

    A single aggregation deduplicates and pairs the two metrics, avoiding a join.
    """

    def get_latest_value(metric: str) -> Column:
        version = when(col("metrica") == metric, struct(*READ_ORDER, "valor"))
        return F.max(version)["valor"]

    pairs = (
        history.where(is_valid_point() & col("metrica").isin(CPU, MEMORY))
        .groupBy("instante", "contenedor")
        .agg(get_latest_value(CPU).alias("cpu"), get_latest_value(MEMORY).alias("mib"))
        .dropna()
    )
    both_vary = (F.min("cpu") < F.max("cpu")) & (F.min("mib") < F.max("mib"))
    # `corr` raises on a constant series in ANSI mode.
    pearson = try_divide(covar_pop("cpu", "mib"), stddev_pop("cpu") * stddev_pop("mib"))
    clipped_pearson = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return pairs.groupBy("contenedor").agg(
        count("*").alias("n_pairs"),
        avg("cpu").alias("cpu_mean"),
        avg("mib").alias("mib_mean"),
        when(both_vary, clipped_pearson).alias("correlation"),
    )


def detect_rolling_anomalies(
    history: DataFrame,
    window_seconds: int = 5 * MINUTE,
    min_points: int = 10,
    max_z_score: float = 4.0,
) -> DataFrame:
    """Find CPU points more than `max_z_score` standard deviations from the service's rolling mean."""
    rolling_stats = trailing_statistics(
        get_metric_points(history, CPU),
        ["contenedor"],
        "instante",
        "valor",
        window_seconds,
    )
    return (
        rolling_stats.withColumn(
            "score", expr("try_divide(valor - base_mean, base_sd)")
        )
        .where((col("base_n") >= min_points) & (F.abs("score") > max_z_score))
        .drop("base_n")
    )


def find_gaps(history: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Find gaps longer than `max_gap_seconds` between valid points for each service and metric."""
    keys = ["contenedor", "metrica"]
    # These gaps are longer than a bucket, so only each bucket's first and last timestamps are needed.
    buckets = (
        history.where(is_valid_point())
        .groupBy(*keys, bucket_start("instante", max_gap_seconds))
        .agg(F.min("instante").alias("first_at"), F.max("instante").alias("last_at"))
    )
    gap_seconds = seconds_between("previous_last_at", "first_at")
    return (
        with_previous(buckets, keys, "first_at", ["last_at"])
        .where(gap_seconds > max_gap_seconds)
        .select(
            *keys,
            col("previous_last_at").alias("gap_start"),
            col("first_at").alias("gap_end"),
            floor(gap_seconds).alias("gap_seconds"),
        )
    )
