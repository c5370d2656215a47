"""Input tables, each stored as a Parquet file or folder under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridgauge import schemas

TABLE_SCHEMAS = {
    "container_samples": schemas.SAMPLES,
    "energy_lines": schemas.LINES,
    "energy_readings": schemas.READINGS,
    "energy_snapshot": schemas.READINGS,
    "energy_zips": schemas.ZIPS,
    "export_requests": schemas.EXPORT_REQUESTS,
    "history_files": schemas.FILES,
    "load_moments": schemas.LOAD_MOMENTS,
    "metric_history": schemas.HISTORY_LINES,
    "metric_specs": schemas.METRIC_SPECS,
    "range_responses": schemas.RESPONSES,
    "stored_forecasts": schemas.FORECASTS,
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with that table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
