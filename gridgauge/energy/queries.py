"""Built-in energy jobs that run on a data directory. Jobs that write use a new working directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridgauge.energy import cleaning, models, reports, synthetic
from gridgauge.sinks.tables import append_batch, replace_table
from gridgauge.sinks.workspace import create_working_folder
from gridgauge.sources.database import session_database
from gridgauge.sources.tables import load

DEFAULT_JITTER = synthetic.Jitter(undated="2025-07-01 00:00:00")


def energy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first ten readings."""
    return reports.preview_readings(_load_readings(spark, data_dir))


def energy_total_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and sum the energy generated."""
    return reports.compute_total_generation(_load_readings(spark, data_dir))


def energy_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings from 2024, sorted by timestamp."""
    readings = _load_readings(spark, data_dir)
    return reports.filter_readings_between(
        readings, "2024-01-01 00:00:00", "2024-12-31 23:59:59"
    )


def energy_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average consumption and generation by hour of the day."""
    return reports.compute_hourly_profile(_load_readings(spark, data_dir))


def energy_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy balance per plant and month, with subtotals."""
    return reports.compute_balance_rollup(_load_readings(spark, data_dir))


def energy_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's top three days by consumption."""
    return reports.find_peak_days(_load_readings(spark, data_dir))


def approx_energy_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of consumption and generation per year."""
    return reports.compute_duration_curve(_load_readings(spark, data_dir))


def energy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, negative values, invalid hours and duplicate readings per plant."""
    return cleaning.build_quality_report(_load_readings(spark, data_dir))


def energy_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated readings table, keeping the latest version of each reading."""
    deduplicated = cleaning.deduplicate_readings(_load_readings(spark, data_dir))
    return replace_table(
        deduplicated, f"{create_working_folder(spark, 'energy')}/readings"
    )


def energy_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly consumption series per plant, interpolating gaps of up to a day."""
    return cleaning.build_hourly_series(_load_readings(spark, data_dir))


def energy_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 200 complete readings."""
    return synthetic.sample(_load_readings(spark, data_dir))


def energy_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every complete reading to a later day, adding noise to its measures."""
    return synthetic.generate_jittered_copies(
        _load_readings(spark, data_dir), DEFAULT_JITTER
    )


def energy_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a million resampled readings to a copy of the readings table."""
    return synthetic.augment_table(
        spark, _copy_readings_table(spark, data_dir), DEFAULT_JITTER
    )


def energy_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each plant's next day from its last two weeks."""
    return models.forecast_day_ahead(_load_readings(spark, data_dir))


def energy_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calendar-based consumption model per plant and predict its latest readings."""
    return models.predict_holdout_consumption(_load_readings(spark, data_dir))


def energy_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the plants into four clusters by daily load profile."""
    return models.cluster_daily_profiles(_load_readings(spark, data_dir))


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "energy_readings")


def _copy_readings_table(spark: SparkSession, data_dir: str) -> str:
    table_path = f"{create_working_folder(spark, 'energy')}/readings"
    append_batch(_load_readings(spark, data_dir), table_path)
    return table_path
