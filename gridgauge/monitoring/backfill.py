"""Backfill the archive from manual requests or saved query responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    isnull,
    lit,
    nullif,
    some,
    when,
)

from gridgauge.functions.times import (
    MICROS_PER_SECOND,
    bucket_start,
    parse_iso,
    add_seconds,
    to_micros,
)
from gridgauge.functions.windows import window_name
from gridgauge.monitoring.export import (
    MAX_LOOKBACK_SECONDS,
    Exporter,
    get_sample_time_range,
)
from gridgauge.operators.grids import RangeGrid
from gridgauge.operators.joins import attach_by_key
from gridgauge.schemas import CPU, MEMORY
from gridgauge.sinks.archive import EMPTY, SKIPPED, WRITTEN, ExportReport, WindowArchive
from gridgauge.sinks.workspace import materialize, drop_materialized
from gridgauge.sources import responses as answers

REJECTED, SUPERSEDED = "rejected", "superseded"


def validate_requests(
    requests: DataFrame, window_seconds: int, step_seconds: int
) -> DataFrame:
    """Resolve ad hoc requests to named time ranges, setting `reason` for invalid requests.

    A request specifies both bounds, or neither to get the last window closed at `requested_at`.
    `window_seconds` and `step_seconds` are the defaults for requests that omit them.
    """
    start_text, end_text = (
        nullif(name, lit("")) for name in ("start_text", "end_text")
    )
    is_unbounded = start_text.isNull() & end_text.isNull()
    duration = coalesce("window_seconds", lit(window_seconds)).cast("long")
    default_end = when(duration > 0, bucket_start("requested_at", duration))
    default_start = add_seconds(default_end, -duration)
    resolved = requests.withColumns(
        {
            "range_start": when(is_unbounded, default_start).otherwise(
                parse_iso(start_text)
            ),
            "range_end": when(is_unbounded, default_end).otherwise(parse_iso(end_text)),
            "step_seconds": coalesce("step_seconds", lit(step_seconds)),
        }
    )
    start = col("range_start")
    end = col("range_end")
    reason = (
        when(is_unbounded & (duration <= 0), "window_not_positive")
        .when(start_text.isNull() != end_text.isNull(), "one_bound_only")
        .when(start.isNull() | end.isNull(), "unreadable_bound")
        .when(end <= start, "end_not_after_start")
        .when(col("step_seconds") <= 0, "step_not_positive")
    )
    validated = resolved.select(
        "request_id", start, end, "step_seconds", reason.alias("reason")
    )
    return validated.withColumn(
        "window_name", when(isnull("reason"), window_name(start, end))
    )


def export_requests(
    requests: DataFrame, samples: DataFrame, exporter: Exporter
) -> DataFrame:
    """Export the ranges of all valid requests in one pass over the samples, each at its own step.

    Returns each request's `window_name`, `n_rows` written and `outcome`: `rejected` (with its
    `reason`), `skipped` if already archived, `empty`, `superseded` by an earlier request with the
    same bounds, or `written`.
    """
    archive = exporter.archive
    validated = validate_requests(
        requests, exporter.window_seconds, exporter.step_seconds
    )
    validated = materialize(archive.mark_archived(validated), "requests")

    pending = validated.where("reason IS NULL AND NOT archived").drop(
        "reason", "archived"
    )
    min_ts, max_ts = map(to_micros, get_sample_time_range(samples))
    grid = RangeGrid(
        pending.drop("window_name"),
        horizon=(min_ts, max_ts + MAX_LOOKBACK_SECONDS * MICROS_PER_SECOND),
    )
    history = materialize(exporter.history(samples, grid), "requested")

    nonempty_id = when(col("count") > 0, col("request_id"))
    is_first = nonempty_id == F.min(nonempty_id).over(Window.partitionBy("window_name"))
    outcome = (
        when(col("reason").isNotNull(), REJECTED)
        .when(col("archived"), SKIPPED)
        .when(nonempty_id.isNull(), EMPTY)
        .when(is_first, WRITTEN)
        .otherwise(SUPERSEDED)
    )
    outcomes = validated.join(
        history.groupBy("request_id").count(), "request_id", "left"
    ).select(
        "request_id",
        "window_name",
        outcome.alias("outcome"),
        "reason",
        when(is_first, col("count")).otherwise(0).alias("n_rows"),
    )
    outcomes = materialize(outcomes, "outcomes")

    def build_rows(missing_windows: DataFrame) -> DataFrame:
        return attach_by_key(history, missing_windows, ["request_id"], col("instante"))

    to_write = outcomes.where(col("outcome") == WRITTEN).select(
        "request_id", "window_name"
    )
    archive.fill(to_write, build_rows)
    drop_materialized(history)
    drop_materialized(validated)
    return outcomes


def export_responses(
    responses: DataFrame,
    archive: WindowArchive,
    required_metrics: Sequence[str] = (MEMORY, CPU),
) -> ExportReport:
    """Backfill a per-exporter archive from the responses of each window's first valid attempt.

    An attempt is valid if it queried all `required_metrics`, all its responses succeeded and at
    least one contains a data point. Windows without a valid attempt are reported as empty.
    """
    window_key = ["exporter_id", "window_name"]
    attempt_key = [*window_key, "attempt_no"]
    response_id = col("response_id")
    truncated_bounds = bucket_start("range_start", 1), bucket_start("range_end", 1)
    windowed = responses.withColumn("window_name", window_name(*truncated_bounds))

    def build_rows(missing_windows: DataFrame) -> DataFrame:
        pending = attach_by_key(windowed, missing_windows, window_key, response_id)
        points = answers.flatten_responses(pending.drop("range_start", "range_end"))
        points = materialize(points.drop("series_no", "pair_no"), "answers")

        is_valid = every(col("outcome").isin(answers.OK, answers.EMPTY)) & (
            count("instante") > 0
        )
        for metric in required_metrics:
            is_valid &= some(col("metrica") == metric)
        valid_attempts = (
            points.groupBy(*attempt_key).agg(is_valid.alias("good")).where("good")
        )
        selected_attempts = valid_attempts.groupBy(*window_key).agg(
            F.min("attempt_no").alias("attempt_no")
        )
        selected_attempts = materialize(selected_attempts, "tries")
        timestamped_points = points.where(col("instante").isNotNull())
        return attach_by_key(
            timestamped_points, selected_attempts, attempt_key, response_id
        )

    # Window names are so small that Spark would otherwise run all their lookups in one task.
    n_cores = responses.sparkSession.sparkContext.defaultParallelism
    return archive.fill(
        windowed.select(window_key).distinct().repartition(n_cores), build_rows
    )
