"""Export per-service memory and CPU usage from raw samples to the window archive."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from gridgauge.functions.evaluation import evaluate_constant
from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import (
    EPOCH,
    MICROS_PER_SECOND,
    TimestampLike,
    timestamp_lit,
    bucket_start,
    from_micros,
    add_seconds,
    to_micros,
    to_utc,
)
from gridgauge.functions.windows import WINDOW_SECONDS, window_name
from gridgauge.monitoring.usage import (
    CPU,
    DEFAULT_SERVICES,
    MEMORY,
    MetricSpec,
    build_history,
    select_samples,
)
from gridgauge.operators.grids import Grid, RangeGrid, RegularGrid, TumblingGrid
from gridgauge.operators.joins import overlapping_chunk_starts
from gridgauge.operators.resample import LOOKBACK_SECONDS, RATE_RANGE_SECONDS
from gridgauge.sinks.archive import ExportReport, WindowArchive
from gridgauge.sinks.workspace import cleaned_up, materialize_with_metrics

log = logging.getLogger(__name__)

# How long after its timestamp a sample can still affect an exported value.
MAX_LOOKBACK_SECONDS = max(LOOKBACK_SECONDS, RATE_RANGE_SECONDS)


@dataclass(frozen=True)
class Exporter:
    """Writes windows of the configured services and metrics to an archive, each at most once."""

    archive: WindowArchive
    window_seconds: int = WINDOW_SECONDS
    step_seconds: int = 1
    services: str = DEFAULT_SERVICES
    specs: Sequence[MetricSpec] = (MEMORY, CPU)

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.step_seconds < 1:
            raise ValueError("the window and the step must be at least one second")

    def closed_until(self, clock: TimestampLike) -> datetime:
        """Return the end of the last epoch-aligned window closed as of `clock`."""
        micros = to_micros(clock)
        return from_micros(micros - micros % (self.window_seconds * MICROS_PER_SECOND))

    def export_last_window(
        self, samples: DataFrame, clock: TimestampLike
    ) -> ExportReport:
        """Export the last window closed as of `clock`."""
        end = self.closed_until(clock)
        start = from_micros(to_micros(end) - self.window_seconds * MICROS_PER_SECOND)
        return self.export_range(samples, start, end)

    def export_range(
        self, samples: DataFrame, start: TimestampLike, end: TimestampLike
    ) -> ExportReport:
        """Export an arbitrary time range as one window, truncating its bounds to whole seconds."""
        start, end = (to_utc(bound).replace(microsecond=0) for bound in (start, end))
        grid = RegularGrid(self.step_seconds, start, end)
        name = evaluate_constant(
            samples.sparkSession, window_name(timestamp_lit(start), timestamp_lit(end))
        )
        return self.archive.fill_one(
            name,
            lambda: self.history(samples, grid).withColumn("window_name", lit(name)),
        )

    def export_pending(
        self,
        samples: DataFrame,
        clock: TimestampLike,
        archived_elsewhere: DataFrame | None = None,
        since: TimestampLike | None = None,
    ) -> ExportReport:
        """Export every window that is closed as of `clock`, has samples and is not yet archived.

        Names in the `file_name` column of `archived_elsewhere` also count as archived. If `since`
        is set, windows that start earlier are ignored and their samples are not read.
        """
        condition = col("range_end") <= timestamp_lit(clock)
        if since is not None:
            samples = samples.where(
                col("ts") > add_seconds(timestamp_lit(since), -MAX_LOOKBACK_SECONDS)
            )
            condition &= col("range_start") >= timestamp_lit(since)
        windows = self.windows_reached(samples, condition).withColumn(
            "window_name", window_name("range_start", "range_end")
        )
        if archived_elsewhere is not None:
            archived = archived_elsewhere.select(
                col("file_name").alias("window_name")
            ).distinct()
            windows = windows.join(archived, "window_name", "anti")
        return self.archive.fill(
            windows,
            lambda missing: self._named(
                samples, RangeGrid(missing.drop("window_name"))
            ),
        )

    def export_timely(
        self,
        samples: DataFrame,
        start: TimestampLike | None,
        end: TimestampLike,
        grace_seconds: int,
    ) -> None:
        """Export the windows between two window boundaries, using only their on-time samples."""
        is_on_time = self.is_in_time(timestamp_micros("chunk"), grace_seconds)
        bounds = None if start is None else to_micros(start), to_micros(end)
        grid = TumblingGrid(self.window_seconds, self.step_seconds, *bounds, is_on_time)
        with cleaned_up(samples.sparkSession):
            # Materialize to get a row count for the sort and avoid re-aggregating when it samples.
            history = self._named(samples, grid)
            rows, (n_rows,) = materialize_with_metrics(history, "timely", count("*"))
            _, n_written = self.archive.add(rows, n_rows=n_rows or 0)
        log.info("%s: %d window(s) written", self.archive.path, n_written)

    def is_in_time(self, window_start: Column, grace_seconds: int) -> Column:
        """Check whether a sample was received less than `grace_seconds` after the window's end."""
        deadline = add_seconds(window_start, self.window_seconds + grace_seconds)
        return col("received_at") < deadline

    def select(self, samples: DataFrame) -> DataFrame:
        """Filter to finite samples of this exporter's metrics and services."""
        metric_names = (spec.metric_name for spec in self.specs)
        return select_samples(samples, metric_names, self.services).where(
            is_finite("sample_value")
        )

    def windows_reached(self, samples: DataFrame, condition: Column) -> DataFrame:
        """Return the windows that the samples can affect, as `RangeGrid` ranges.

        `condition` may reference sample columns and the window's `range_start` and `range_end`.
        """
        window_starts = overlapping_chunk_starts(
            unix_micros("ts"), MAX_LOOKBACK_SECONDS, self.window_seconds
        )
        return (
            self.select(samples)
            .withColumn("start", explode(window_starts))
            .withColumn("range_start", timestamp_micros("start"))
            .withColumn("range_end", add_seconds("range_start", self.window_seconds))
            .where(condition)
            .select(
                "range_start", "range_end", lit(self.step_seconds).alias("step_seconds")
            )
            .distinct()
        )

    def history(self, samples: DataFrame, grid: Grid) -> DataFrame:
        """Compute the rows that this exporter would archive for the grid's timestamps."""
        return build_history(samples, self.specs, grid, self.services)

    def _named(self, samples: DataFrame, grid: Grid) -> DataFrame:
        """Compute history rows with a `window_name` column.

        The name is long and can be derived from the row's timestamp, so it is added last.
        """
        start = bucket_start("instante", self.window_seconds)
        name = window_name(start, add_seconds(start, self.window_seconds))
        return self.history(samples, grid).withColumn("window_name", name)


def get_sample_time_range(samples: DataFrame) -> tuple[datetime, datetime]:
    """Return the earliest and latest scrape times, or `(EPOCH, EPOCH)` if there are no samples."""
    min_ts, max_ts = samples.agg(
        unix_micros(F.min("ts")), unix_micros(F.max("ts"))
    ).first()
    return (
        (EPOCH, EPOCH) if min_ts is None else (from_micros(min_ts), from_micros(max_ts))
    )
