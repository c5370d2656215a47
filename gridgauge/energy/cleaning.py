"""Data quality checks, deduplication and gap filling for repeated loads and meter outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from gridgauge.functions.times import (
    HOUR,
    bucket_start,
    add_seconds,
    seconds_between,
    utc_hour,
)
from gridgauge.operators.sequences import with_previous
from gridgauge.operators.versions import get_latest_records
from gridgauge.schemas import READINGS

READING_KEY = ("fecha", "idexcel")
READING_VALUES = ("consumo", "generacion", "hora_dia")

# Most plants report hourly, so their time series are processed in 30-day blocks.
BLOCK_SECONDS = 720 * HOUR


def has_reading_key() -> Column:
    """Return a predicate that is true when both the plant id and timestamp are non-null."""
    return col("idexcel").isNotNull() & col("fecha").isNotNull()


def unrounded_mean(measure: str) -> Column:
    """Return the mean of a decimal column as a double; `avg` would round it to seven places."""
    return try_divide(F.sum(measure).cast("double"), count(measure))


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently loaded reading for each plant and timestamp."""
    return get_latest_records(
        readings.where(has_reading_key()), READING_KEY, ["id"], READING_VALUES
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the latest reading per key and all null-key rows; `n_versions` counts their versions."""
    keyed = readings.withColumn("unmatched_id", when(~has_reading_key(), col("id")))
    latest = get_latest_records(
        keyed, [*READING_KEY, "unmatched_id"], ["id"], READING_VALUES, "n_versions"
    )
    return latest.select(*READINGS.names, "n_versions")


def build_quality_report(readings: DataFrame) -> DataFrame:
    """Count data quality issues by type for each plant. A row may count toward several types."""
    consumo, generacion, hour = map(col, READING_VALUES)
    is_invalid_hour = hour.isNull() | ~hour.between(0, 23) | (hour != utc_hour("fecha"))
    return readings.groupBy("idexcel").agg(
        count("*").alias("n_rows"),
        count_if(col("fecha").isNull()).alias("n_no_time"),
        count_if(consumo.isNull() | generacion.isNull()).alias("n_incomplete"),
        count_if((consumo < 0) | (generacion < 0)).alias("n_negative"),
        count_if(is_invalid_hour).alias("n_bad_hour"),
        (count("fecha") - count_distinct("fecha")).alias("n_repeats"),
        F.min("fecha").alias("first_at"),
        F.max("fecha").alias("last_at"),
    )


def build_hourly_series(readings: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Compute each plant's hourly mean consumption, filling short gaps by linear interpolation.

    Interpolated hours have `n_readings` set to 0. Gaps between measured hours more than
    `max_gap_hours` apart are not filled.
    """
    hourly = (
        get_latest_readings(readings)
        .dropna(subset="consumo")
        .groupBy("idexcel", bucket_start("fecha", HOUR).alias("hour"))
        .agg(unrounded_mean("consumo").alias("mean"), count("*").alias("n_readings"))
    )
    lagged = with_previous(
        hourly, ["idexcel"], "hour", ["mean", "n_readings"], BLOCK_SECONDS
    )
    gap_hours = (seconds_between("previous_hour", "hour") / HOUR).cast("int")
    offsets = sequence(
        lit(0), when(gap_hours <= max_gap_hours, gap_hours - 1).otherwise(0)
    )
    offset, mean = col("back"), col("mean")
    interpolated = mean + (col("previous_mean") - mean) * offset / gap_hours
    return lagged.withColumn("back", explode(offsets)).select(
        "idexcel",
        add_seconds("hour", -offset * HOUR).alias("hour_start"),
        when(offset == 0, mean).otherwise(interpolated).alias("consumo_medio"),
        when(offset == 0, col("n_readings")).otherwise(0).alias("n_readings"),
    )
