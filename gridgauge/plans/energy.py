"""ETL pipeline that loads zipped energy deliveries into a catalog table."""

from pyspark.sql import DataFrame

from gridgauge.energy.loading import append_zips, require_count
from gridgauge.schemas import READINGS
from gridgauge.sinks.catalog import READINGS_TABLE, ExternalTable
from gridgauge.sinks.snapshot import refresh_snapshot
from gridgauge.sinks.tables import read_batches


def run_energy_etl(
    zips_df: DataFrame,
    root: str,
    table: ExternalTable = READINGS_TABLE,
    batch: str | None = None,
) -> DataFrame:
    """Load the ZIP archives, then publish and return the full readings table.

    Writes the `readings`, `quarantine` and `snapshot` folders under `root`. Passing a `batch` name
    makes the load idempotent, so a failed job can be retried without loading the archives twice.
    """
    append_zips(zips_df, f"{root}/readings", f"{root}/quarantine", batch)
    readings_df = read_batches(zips_df.sparkSession, f"{root}/readings", READINGS)
    return publish_readings(readings_df, f"{root}/snapshot", table)


def publish_readings(
    readings_df: DataFrame, snapshot_path: str, table: ExternalTable = READINGS_TABLE
) -> DataFrame:
    """Replace the snapshot, register its table if absent, and validate the published row count."""
    spark = readings_df.sparkSession
    refresh_snapshot(readings_df, snapshot_path)
    table.register(spark, snapshot_path)
    published_df = table.read(spark)
    require_count(published_df, readings_df.count(), table.full_name)
    return published_df
