"""Pipeline that turns raw metric samples into per-service CPU forecasts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from gridgauge.forecast.linear import (
    MIN_SAMPLES,
    DEFAULT_HORIZON,
    Horizon,
    fit_cpu_trends,
    eligible,
    store_run,
)
from gridgauge.forecast.reports import prediction_range_aggs, prediction_trend_aggs
from gridgauge.functions.times import TimestampLike, timestamp_lit
from gridgauge.monitoring.export import Exporter
from gridgauge.sinks.catalog import FORECAST_TABLE, HISTORY_TABLE
from gridgauge.sinks.run_store import RunStore
from gridgauge.sinks.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


def run_monitoring(
    samples_df: DataFrame,
    exporter: Exporter,
    store: RunStore,
    as_of: TimestampLike,
    database: str = HISTORY_TABLE.database,
    horizon: Horizon = DEFAULT_HORIZON,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Export pending windows, forecast from the archive, register both tables and return a report.

    The run time is the end of the last window closed at `as_of`; only points before it are used.
    Rerunning after an interruption skips completed windows and replaces that forecast run. The
    report contains each forecast service's point count, predicted range and trend. If no service
    has enough history, the report is empty and no run is stored.
    """
    spark = samples_df.sparkSession
    run_time = exporter.closed_until(as_of)
    exporter.export_pending(samples_df, run_time)

    # Points are unique within an exported window, so only the order of the windows matters.
    history_df = exporter.archive.read().withColumns(
        {"file_name": col("window_name"), "line_id": lit(0)}
    )
    trends_df = fit_cpu_trends(
        history_df.where(col("instante") < timestamp_lit(run_time))
    )
    trends_df, (n_eligible,) = materialize_with_metrics(
        trends_df, "lines", count_if(eligible(min_samples))
    )
    if n_eligible:
        log.info(
            "stored %s", store_run(trends_df, store, run_time, horizon, min_samples)
        )

    for table, folder in (
        (HISTORY_TABLE, exporter.archive.path),
        (FORECAST_TABLE, store.path),
    ):
        table.in_database(database).register(spark, folder, with_view=True)
    summary_df = (
        store.read(run_time)
        .groupBy("contenedor")
        .agg(*prediction_range_aggs(), *prediction_trend_aggs())
    )
    return trends_df.select("contenedor", "n_points").join(summary_df, "contenedor")
