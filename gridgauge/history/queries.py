"""History job entry points that read from a data directory. Any writes go to a new working folder."""

from pyspark.sql import DataFrame, SparkSession

from gridgauge.functions.times import TimestampLike
from gridgauge.history import analysis, reports, upkeep
from gridgauge.sinks.workspace import create_working_folder
from gridgauge.sources.history_csv import parse_history_files
from gridgauge.sources.tables import load


def memory_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the services by mean memory."""
    return reports.memory_mean(_load_history(spark, data_dir))


def cpu_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the services by peak CPU."""
    return reports.cpu_peak(_load_history(spark, data_dir))


def memory_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all memory readings in time order."""
    return reports.memory_over_time(_load_history(spark, data_dir))


def load_before_after(
    spark: SparkSession,
    data_dir: str,
    load_start_time: TimestampLike = "2026-05-24 00:00:00",
) -> DataFrame:
    """Compare each service's mean and peak usage before and after a load starts."""
    return reports.compare_before_after(_load_history(spark, data_dir), load_start_time)


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate usage percentiles per service, for sizing resource limits."""
    return reports.compute_usage_percentiles(_load_history(spark, data_dir))


def cluster_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and memory across all services per minute."""
    return analysis.compute_cluster_usage(_load_history(spark, data_dir))


def load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare usage in the 15 minutes before and after each recorded load."""
    return analysis.compute_load_impact(
        _load_history(spark, data_dir), load(spark, data_dir, "load_moments")
    )


def cpu_busy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a service used at least one full CPU core."""
    return analysis.find_busy_episodes(_load_history(spark, data_dir))


def top_cpu_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three services by peak CPU in each five-minute window."""
    return analysis.find_top_cpu_services(_load_history(spark, data_dir))


def cpu_memory_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each service's memory with its CPU."""
    return analysis.compute_cpu_memory_correlation(_load_history(spark, data_dir))


def cpu_rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CPU outliers relative to each service's trailing five-minute window."""
    return analysis.detect_rolling_anomalies(_load_history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in each service's time series."""
    return analysis.find_gaps(_load_history(spark, data_dir))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each archive file's declared time range and actual contents."""
    return upkeep.build_manifest(_load_history(spark, data_dir))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which time ranges are covered by zero, one or multiple archive files."""
    return upkeep.coverage(_load_history(spark, data_dir))


def history_folder_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files in the incoming archive folder into typed rows, one per line."""
    parsed_rows = parse_history_files(load(spark, data_dir, "history_files")).drop(
        "line_text"
    )
    return parsed_rows.withColumnsRenamed(
        {"file_name": "file_path", "line_id": "line_no"}
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the overlapping archive files into one deduplicated table partitioned by day."""
    folder = create_working_folder(spark, "history")
    return upkeep.compact_history(
        _load_history(spark, data_dir), f"{folder}/points", f"{folder}/quarantine"
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming archive folder into the deduplicated history."""
    folder = create_working_folder(spark, "history")
    incoming = parse_history_files(
        load(spark, data_dir, "history_files"), required=False
    )
    table = upkeep.create_keyed_history(
        _load_history(spark, data_dir), f"{folder}/points"
    )
    return upkeep.merge(incoming, table, f"{folder}/quarantine", "history_files")


def history_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute, hour and day rollups for charts over long time ranges."""
    table_path = f"{create_working_folder(spark, 'history')}/summaries"
    return upkeep.write_downsampled(_load_history(spark, data_dir), table_path)


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_history")
