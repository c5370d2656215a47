"""Forecast job entry points that read from a data directory. Runs are written to a new, empty store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from gridgauge.forecast import evaluation, linear, models, reports
from gridgauge.sinks.run_store import RunStore
from gridgauge.sinks.workspace import create_working_folder
from gridgauge.sources.history_csv import parse_history_files
from gridgauge.sources.tables import load

RUN_TIME = "2026-05-24 00:10:00"
TRAINING_CUTOFF = "2026-05-24 00:00:00"


def cpu_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 15 minutes of CPU per service from the history table and store the run."""
    return _run_and_read_forecast(_load_history(spark, data_dir))


def cpu_forecast_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 15 minutes of CPU per service from raw archive files and store the run."""
    return _run_and_read_forecast(
        parse_history_files(load(spark, data_dir, "history_files"))
    )


def forecast_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CPU forecast and report samples read, services skipped or forecast, and rows written."""
    store = _create_run_store(spark)
    report = linear.run_forecast(_load_history(spark, data_dir), store, RUN_TIME)
    return (
        store.read(RUN_TIME)
        .groupBy("generado_en")
        .agg(
            lit(report.samples_read).cast("long").alias("n_cpu_samples"),
            lit(report.services_skipped).cast("long").alias("n_services_skipped"),
            count_distinct("contenedor").alias("n_services_forecast"),
            count("*").alias("n_forecast_rows"),
        )
    )


def forecast_run_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the latest run in a copy of the store, leaving other runs unchanged."""
    store = _create_run_store(spark)
    store.put_all(_load_forecasts(spark, data_dir))
    linear.recompute_latest_run(_load_history(spark, data_dir), store)
    return store.read()


def forecast_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which services have enough CPU history to be forecast."""
    return linear.check_eligibility(_load_history(spark, data_dir))


def cpu_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares CPU trend for each service."""
    return linear.fit_cpu_models(_load_history(spark, data_dir))


def memory_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's memory growth and time to reach 2 GiB, to help detect leaks."""
    return linear.forecast_memory_growth(_load_history(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's predicted CPU range in the latest run."""
    return reports.summary(_load_forecasts(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service's CPU trend in the latest run as rising, falling or stable."""
    return reports.trends(_load_forecasts(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest run's predictions in time order."""
    return reports.series(_load_forecasts(spark, data_dir))


def forecast_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs in which a service's trend class changed."""
    return reports.find_trend_changes(_load_forecasts(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored run against actual CPU usage."""
    return evaluation.compute_accuracy(
        _load_forecasts(spark, data_dir), _load_history(spark, data_dir)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast at 15-minute intervals against a naive last-value baseline."""
    return evaluation.run_backtest(_load_history(spark, data_dir))


def cpu_robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust CPU trend for each service."""
    return models.fit_robust_trend(_load_history(spark, data_dir))


def cpu_smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 15 minutes of CPU with exponential smoothing, weighting recent minutes most."""
    return models.forecast_with_smoothing(_load_history(spark, data_dir))


def cpu_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each service's history at CPU level shifts."""
    return models.detect_level_shifts(_load_history(spark, data_dir))


def cpu_next_minute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-minute CPU model and predict on the holdout period."""
    return models.predict_holdout_next_minute(
        _load_history(spark, data_dir), TRAINING_CUTOFF
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_history")


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_forecasts")


def _create_run_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, f"{create_working_folder(spark, 'forecast')}/runs")


def _run_and_read_forecast(history: DataFrame) -> DataFrame:
    store = _create_run_store(history.sparkSession)
    linear.run_forecast(history, store, RUN_TIME)
    return store.read(RUN_TIME)
