"""Entry points for the raw-sample jobs on a data directory. Each export writes to a new, empty archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridgauge.monitoring import health, usage
from gridgauge.monitoring.backfill import export_requests, export_responses
from gridgauge.monitoring.export import Exporter, get_sample_time_range
from gridgauge.operators.joins import attach_by_key
from gridgauge.sinks.archive import WRITTEN, WindowArchive
from gridgauge.sinks.tables import append_batch
from gridgauge.sinks.workspace import create_working_folder
from gridgauge.sources.responses import flatten_responses
from gridgauge.sources.tables import load


def series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the memory and CPU series of the monitored services."""
    metric_names = [usage.MEMORY.metric_name, usage.CPU.metric_name]
    return health.list_series(
        _load_samples(spark, data_dir), metric_names, usage.DEFAULT_SERVICES
    )


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, invalid values and gaps per scraped host."""
    return health.scrape_health(_load_samples(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each metric's series cardinality, per five-minute window and overall."""
    return health.estimate_active_series(_load_samples(spark, data_dir))


def gauge_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each memory series onto a one-second grid."""
    return usage.resample_gauge_series(
        _load_samples(spark, data_dir), usage.MEMORY.metric_name
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CPU counter's one-minute rate on a one-second grid."""
    return usage.compute_series_rates(
        _load_samples(spark, data_dir), usage.CPU.metric_name
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in CPU seconds and network bytes per service and five-minute window."""
    return usage.counter_increase(_load_samples(spark, data_dir))


def service_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the memory panel: MiB per monitored service and second."""
    return usage.build_panel(_load_samples(spark, data_dir), memoria_mib=usage.MEMORY)


def service_cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CPU panel: percent of one core per monitored service and second."""
    return usage.build_panel(_load_samples(spark, data_dir), cpu_percent=usage.CPU)


def service_network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network panels: bytes received and sent per monitored service and second."""
    samples = _load_samples(spark, data_dir)
    return usage.build_panel(
        samples,
        received_bytes_s=usage.NETWORK_RECEIVED,
        sent_bytes_s=usage.NETWORK_SENT,
    )


def range_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten saved range-query responses into rows, flagging responses with no data."""
    responses = load(spark, data_dir, "range_responses")
    return flatten_responses(responses.select("response_id", "response_text"))


def export_last_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the last five-minute window that closed before the latest sample."""
    samples = _load_samples(spark, data_dir)
    archive = _create_archive(spark)
    Exporter(archive).export_last_window(
        samples, clock=get_sample_time_range(samples)[1]
    )
    return archive.read()


def export_pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every closed window that has no file in the metric history."""
    samples = _load_samples(spark, data_dir)
    archive = _create_archive(spark)
    history = load(spark, data_dir, "metric_history")
    Exporter(archive).export_pending(
        samples, get_sample_time_range(samples)[1], archived_elsewhere=history
    )
    return archive.read()


def export_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the range of each valid export request, and log the outcome of every request."""
    archive = _create_archive(spark)
    written_requests = _process_export_requests(spark, data_dir, archive).where(
        col("outcome") == WRITTEN
    )
    archived_rows = archive.read()
    with_request = attach_by_key(
        archived_rows, written_requests, ["window_name"], col("instante")
    )
    return with_request.select("request_id", *archived_rows.columns)


def export_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the export requests and return each one's outcome, row count and rejection reason."""
    return _process_export_requests(spark, data_dir, _create_archive(spark))


def export_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each exporter's windows from the first attempt whose saved responses all succeeded."""
    archive = _create_archive(spark, per_exporter=True)
    export_responses(load(spark, data_dir, "range_responses"), archive)
    return archive.read()


def export_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the saved responses and report which windows had no successful attempt and need a retry."""
    archive = _create_archive(spark, per_exporter=True)
    return archive.outcomes(
        export_responses(load(spark, data_dir, "range_responses"), archive)
    )


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "container_samples")


def _create_archive(spark: SparkSession, per_exporter: bool = False) -> WindowArchive:
    return WindowArchive(
        spark, f"{create_working_folder(spark, 'export')}/archive", per_exporter
    )


def _process_export_requests(
    spark: SparkSession, data_dir: str, archive: WindowArchive
) -> DataFrame:
    requests = load(spark, data_dir, "export_requests")
    outcomes = export_requests(
        requests, _load_samples(spark, data_dir), Exporter(archive)
    )
    return append_batch(outcomes, f"{archive.path}_requests")
