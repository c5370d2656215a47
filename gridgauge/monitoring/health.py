"""Profiling and data quality checks for raw samples before export."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from gridgauge.functions.labels import (
    SERIES_ID_COLUMNS,
    get_label_or_unknown,
    series_id,
    format_series_labels,
    service,
)
from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import bucket_start, add_seconds, seconds_between
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.monitoring.usage import select_samples
from gridgauge.operators.resample import RATE_RANGE_SECONDS

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def list_series(
    samples: DataFrame, metric_names: Iterable[str], service_pattern: str
) -> DataFrame:
    """List the series matching a service pattern, with their sample counts and time ranges."""
    return (
        select_samples(samples, metric_names, service_pattern)
        .select("metric_name", format_series_labels(), service(), "ts")
        .groupBy("metric_name", "series", "contenedor")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("ts").alias("n_times"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def scrape_health(
    samples: DataFrame, gap_seconds: int = RATE_RANGE_SECONDS
) -> DataFrame:
    """Count rows, series, samples, unusable and conflicting samples, and gaps per scraped host.

    A gap is `gap_seconds` or more between a series' usable samples: too long to compute a rate.
    Gaps and islands are found without sorting. Samples are grouped into buckets of `gap_seconds`,
    and the first in a bucket starts an island unless it is less than `gap_seconds` after the last
    in the previous bucket. A series has one fewer gap than it has islands.
    """
    series_key = ["scraped_host", *SERIES_ID_COLUMNS]
    finite_value = when(is_finite("sample_value"), col("sample_value"))
    timestamp_stats = (
        samples.select(
            "*", get_label_or_unknown("instance").alias("scraped_host"), *series_id()
        )
        .groupBy(*series_key, "ts")
        .agg(
            count("*").alias("n_rows"),
            F.min(finite_value).alias("low"),
            F.max(finite_value).alias("high"),
        )
    )
    is_unshifted = col("shift") == 0
    is_usable = col("low").isNotNull()
    bucket = add_seconds(bucket_start("ts", gap_seconds), col("shift"))
    bucket_stats = (
        timestamp_stats.withColumn("shift", explode(lit([0, gap_seconds])))
        .groupBy(*series_key, bucket)
        .agg(
            F.sum(when(is_unshifted, col("n_rows"))).alias("n_rows"),
            count_if(is_unshifted).alias("n_samples"),
            count_if(is_unshifted & ~is_usable).alias("n_unusable"),
            count_if(is_unshifted & (col("low") < col("high"))).alias("n_conflicts"),
            F.min(when(is_unshifted & is_usable, col("ts"))).alias("opening"),
            F.max(when(~is_unshifted & is_usable, col("ts"))).alias("preceding"),
        )
    )
    count_columns = ("n_rows", "n_samples", "n_unusable", "n_conflicts")
    sums = [F.sum(name).alias(name) for name in count_columns]
    continues_island = seconds_between("preceding", "opening") < gap_seconds
    n_islands = count("opening") - count_if(continues_island)
    return (
        bucket_stats.groupBy(*series_key)
        .agg(*sums, greatest(n_islands - 1, lit(0)).alias("n_gaps"))
        .groupBy("scraped_host")
        .agg(
            sums[0],
            count("*").alias("n_series"),
            *sums[1:],
            F.sum("n_gaps").alias("n_gaps")
        )
    )


def estimate_active_series(
    samples: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Estimate each metric's series cardinality per window and overall (null `window_start`).

    The overall estimate is the union of the per-window HLL sketches, so the samples are read once.
    """
    window_start = bucket_start("ts", window_seconds).alias("window_start")
    window_sketches = (
        samples.select("metric_name", window_start, *series_id())
        .groupBy("metric_name", "window_start")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(SERIES_ID_COLUMNS[0], _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        window_sketches.withColumn(
            "window_start", explode(array("window_start", lit(None)))
        )
        .groupBy("metric_name", "window_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_series"),
        )
    )
