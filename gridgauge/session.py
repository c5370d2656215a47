"""Spark session configuration tuned for these jobs.

These settings only affect performance; the library returns the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no usable statistics for the default INT96, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # List external table files on every query, so new files are visible without a refresh.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Recording a Python call site for every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Samples explode into many ticks and text into many rows, so small inputs can be expensive.
    # These settings let small inputs and shuffles still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
    # Streams and iterative fits reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Use RocksDB on clusters, where streaming state outgrows the JVM heap.
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on `local_cores` threads, or on the spark-submit master if unset."""
    builder = SparkSession.builder.appName("gridgauge").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(
                "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
            )
        )
    else:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
