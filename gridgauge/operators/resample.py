"""Resample irregular gauges and counters onto a regular grid.

The operators take samples with the key columns, `ts` and a finite `value`. Duplicate timestamps in
a series are resolved by keeping the maximum value. Instead of joining ticks to samples, the
operators find the time spans over which a series' state is constant and expand them into ticks, so
the cost is one sort of the samples plus the size of the output. The samples are counted first to
choose the number of partitions for that sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, least, row_number, struct, when

from gridgauge.functions.times import MICROS_PER_SECOND
from gridgauge.operators.grids import Grid
from gridgauge.operators.sizing import repartition_by_key

LOOKBACK_SECONDS = 300
RATE_RANGE_SECONDS = 60

# A counter's increase since its previous sample. A decrease is treated as a reset to zero.
COUNTER_INCREASE_SQL = "IF(value < previous_value, value, value - previous_value)"


def resample_last(
    samples: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Return each series' latest `ts` and `value` within the lookback at each grid time `instante`.

    A sample is valid from its own timestamp and expires when it is exactly `lookback_seconds` old.
    """
    deduplicated = _deduplicate_samples(
        grid.place(samples, keys, lookback_seconds), keys
    )
    return _forward_fill(deduplicated, keys, grid, lookback_seconds)


def counter_rate(
    samples: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    range_seconds: int = RATE_RANGE_SECONDS,
) -> DataFrame:
    """Compute each counter's per-second rate as `value` at each grid time `instante`.

    The rate uses the samples in `(instante - range, instante]` and requires at least two. As in
    PromQL, the increase is corrected for resets and extrapolated to the range boundaries, but
    only half a scrape interval past a series' end and never below zero.
    """
    deduplicated = _deduplicate_samples(grid.place(samples, keys, range_seconds), keys)
    return _compute_rates(deduplicated, keys, grid, range_seconds)


def compute_gauges_and_rates(
    samples: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    is_counter: Column,
    lookback_seconds: int = LOOKBACK_SECONDS,
    range_seconds: int = RATE_RANGE_SECONDS,
) -> DataFrame:
    """Compute `counter_rate` where `is_counter` is true and `resample_last` elsewhere, from a single scan."""
    lookback_micros = when(is_counter, range_seconds * MICROS_PER_SECOND).otherwise(
        lookback_seconds * MICROS_PER_SECOND
    )
    chunked = grid.place(samples, keys, max(lookback_seconds, range_seconds))
    chunked = chunked.where(expr("chunk - unix_micros(ts)") < lookback_micros)
    # Filters on an aggregated column are not pushed down, so both branches reuse the same shuffle.
    deduplicated = _deduplicate_samples(
        chunked, keys, F.max(is_counter).alias("is_counter")
    )
    gauges = _forward_fill(
        deduplicated.where("NOT is_counter"), keys, grid, lookback_seconds
    )
    rates = _compute_rates(deduplicated.where("is_counter"), keys, grid, range_seconds)
    return gauges.drop("ts").unionByName(rates)


def _deduplicate_samples(
    chunked: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    partitioned = repartition_by_key(chunked, [*keys, "chunk"], chunked.count())
    grouped = partitioned.groupBy(*keys, "chunk", expr("unix_micros(ts) AS micros"))
    return grouped.agg(expr("max(value) AS value"), *extra_aggs)


def _forward_fill(
    samples: DataFrame, keys: Sequence[str], grid: Grid, lookback_seconds: int
) -> DataFrame:
    next_sample_micros = lead("micros").over(
        Window.partitionBy(*keys, "chunk").orderBy("micros")
    )
    expiry_micros = col("micros") + lookback_seconds * MICROS_PER_SECOND
    spans = samples.withColumns(
        {
            "span_start": col("micros"),
            "span_end": least(next_sample_micros, expiry_micros),
        }
    )
    sample_time = expr("timestamp_micros(micros) AS ts")
    return grid.ticks(spans, keys).select(
        *keys, *grid.labels, "instante", sample_time, "value"
    )


def _compute_rates(
    samples: DataFrame, keys: Sequence[str], grid: Grid, range_seconds: int
) -> DataFrame:
    range_micros = range_seconds * MICROS_PER_SECOND
    series_window = Window.partitionBy(*keys, "chunk")

    # Store running totals in each sample so any range can be evaluated from its first and last samples.
    time_window = series_window.orderBy("micros")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    sample_struct = struct(
        "micros",
        "value",
        row_number().over(time_window).alias("position"),
        expr(f"sum(zeroifnull({COUNTER_INCREASE_SQL}))")
        .over(running_window)
        .alias("gained"),
        expr("count_if(value < previous_value)").over(running_window).alias("resets"),
    )
    with_running_totals = samples.withColumn(
        "previous_value", lag("value").over(time_window)
    ).select(*keys, "chunk", sample_struct.alias("sample"))

    # The contents of the sliding range change only when a sample enters or leaves it.
    events = with_running_totals.selectExpr(
        "*",
        f"stack(2, sample.micros, true, sample.micros + {range_micros}, false) AS (span_start, enters)",
    )
    event_window = series_window.orderBy("span_start", "enters")
    spans = events.withColumns(
        {
            "newest": expr("last(IF(enters, sample, NULL)) IGNORE NULLS").over(
                event_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "oldest": expr("lead(IF(enters, NULL, sample)) IGNORE NULLS").over(
                event_window
            ),
            "span_end": lead("span_start").over(event_window),
        }
    )
    range_stats = spans.where("newest.position > oldest.position").selectExpr(
        "* EXCEPT (sample, enters, newest, oldest)",
        "oldest.micros AS opened",
        "oldest.value AS opening",
        "newest.micros - oldest.micros AS sampled",
        "newest.position - oldest.position AS intervals",
        """IF(newest.resets = oldest.resets,
              newest.value - oldest.value, newest.gained - oldest.gained) AS increase""",
    )

    duration_to_zero = (
        "IF(increase > 0 AND opening >= 0, sampled * opening / increase, NULL)"
    )
    duration_to_start = f"least({_extrapolation_sql(f'opened - (tick - {range_micros})')}, {duration_to_zero})"
    duration_to_end = _extrapolation_sql("tick - (opened + sampled)")
    rate = expr(
        f"increase * ((sampled + {duration_to_start} + {duration_to_end}) / sampled) / {range_seconds} AS value"
    )
    return grid.ticks(range_stats, keys).select(*keys, *grid.labels, "instante", rate)


def _extrapolation_sql(gap: str) -> str:
    """Build SQL for the duration to extrapolate towards a range boundary.

    A gap of at least 1.1 scrape intervals marks an end of the series, so only half an interval is used.
    """
    return (
        f"IF(10 * ({gap}) * intervals >= 11 * sampled, sampled / intervals / 2, {gap})"
    )
