"""Streaming queries that replay a data directory as a series of micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, xxhash64

from gridgauge.monitoring.export import Exporter
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.workspace import create_working_folder
from gridgauge.sources.tables import load
from gridgauge.streaming.energy import EnergyLoadStream
from gridgauge.streaming.history import CpuTrendStream, WindowStatsStream
from gridgauge.streaming.job import StreamJob, replay
from gridgauge.streaming.samples import (
    ContainerSessionsStream,
    CurrentMemoryStream,
    ExportStream,
    LateSamplesStream,
)


def export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each five-minute window as soon as incoming samples show that it has closed."""
    folder = create_working_folder(spark, "stream")
    exporter = Exporter(WindowArchive(spark, f"{folder}/archive"))
    return _replay_samples(ExportStream(spark, folder, exporter), data_dir)


def stream_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that arrive after their window was archived, and store them for backfill."""
    return _replay_samples(
        LateSamplesStream(spark, create_working_folder(spark, "stream")), data_dir
    )


def stream_current_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track current memory usage per service."""
    return _replay_samples(
        CurrentMemoryStream(spark, create_working_folder(spark, "stream")), data_dir
    )


def stream_container_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each container's uptime by sessionizing its samples."""
    return _replay_samples(
        ContainerSessionsStream(spark, create_working_folder(spark, "stream")), data_dir
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track mean and peak usage per service and five-minute window."""
    return _replay_history(
        WindowStatsStream(spark, create_working_folder(spark, "stream")), data_dir
    )


def stream_cpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each service's CPU trend as new and corrected history records arrive."""
    return _replay_history(
        CpuTrendStream(spark, create_working_folder(spark, "stream")), data_dir
    )


def stream_energy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines incrementally and maintain the hour-of-day profile of all loaded readings."""
    job = EnergyLoadStream(spark, create_working_folder(spark, "stream"))
    return replay(
        load(spark, data_dir, "energy_lines"), xxhash64("file_name", "line_no"), job
    )


def _replay_samples(job: StreamJob, data_dir: str) -> DataFrame:
    samples = load(job.spark, data_dir, "container_samples")
    return replay(samples, unix_micros("received_at"), job)


def _replay_history(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(load(job.spark, data_dir, "metric_history"), col("line_id"), job)
