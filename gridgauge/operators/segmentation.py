"""Detect level shifts (change points) in a time series using binary segmentation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from gridgauge.functions.times import DAY, bucket_start
from gridgauge.operators.joins import attach_by_key, estimate_row_bytes
from gridgauge.operators.ordering import add_running_sums
from gridgauge.sinks.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)


def segment_by_level_shift(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_depth: int,
    min_size: int,
    min_shift: float,
) -> DataFrame:
    """Split each key's series into segments with `first_at`, `last_at`, `n_values` and `mean`.

    For up to `max_depth` levels, each segment is split at the earliest point that minimizes squared
    error with at least `min_size` values on each side, provided that the two means differ by more
    than `min_shift`. Running sums let each row score its own split, so no series is collected into
    one task. The sums restart in each segment, so a huge value cannot cause precision loss across
    a split. Only the rows of segments that were split proceed to the next level.
    """
    day = bucket_start(time_col, DAY)
    segment_keys = [*keys, "segment"]
    summary_aggs = [
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("n_values"),
        avg(value_col).alias("mean"),
    ]
    rows = materialize(
        series.select(*keys, time_col, value_col, expr("1L AS segment")), "series"
    )
    final_segments = []
    for _ in range(max_depth):
        sums = {"position": lit(1), "running": col(value_col)}
        with_sums = add_running_sums(rows, segment_keys, day, time_col, sums)
        segments = with_sums.groupBy(*segment_keys).agg(
            *summary_aggs, _best_split_time(time_col, min_size, min_shift)
        )
        is_split = col("cut_at").isNotNull()
        split_bytes = F.sum(when(is_split, estimate_row_bytes(segments)))
        segments, (n_bytes,) = materialize_with_metrics(
            segments, "segments", split_bytes
        )
        final_segments.append(segments.where(~is_split).drop("cut_at"))
        if not n_bytes:
            break
        splits = segments.where(is_split).select(*segment_keys, "cut_at")
        child_segment_id = 2 * col("segment") + (col(time_col) > col("cut_at")).cast(
            "long"
        )
        child_rows = attach_by_key(rows, splits, segment_keys, day, n_bytes).withColumn(
            "segment", child_segment_id
        )
        rows, previous_rows = materialize(child_rows.drop("cut_at"), "series"), rows
        drop_materialized(previous_rows)
    else:
        final_segments.append(
            materialize(rows.groupBy(*segment_keys).agg(*summary_aggs), "segments")
        )
    drop_materialized(rows)
    return reduce(DataFrame.unionByName, final_segments).drop("segment")


def _best_split_time(time_col: str, min_size: int, min_shift: float) -> Column:
    """Build an aggregate for the last timestamp before a segment's best split, or null if none qualifies."""
    n_left = col("position")
    n_right = expr("position_total - position")
    right_mean = try_divide(expr("running_total - running"), n_right)
    shift = F.abs(col("running") / n_left - right_mean)
    # Treat gains that agree to ten digits as ties, so rounding error cannot favour the later split.
    gain = floor((2 * log(shift) + log(n_left * n_right)) * 1e10)
    candidate = struct(
        gain.alias("gain"), (-n_left).alias("earliness"), shift.alias("shift"), time_col
    )
    best_split = F.max(when(least(n_left, n_right) >= min_size, candidate))
    return when(best_split["shift"] > min_shift, best_split[time_col]).alias("cut_at")
