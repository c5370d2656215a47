"""Augment the readings table with jittered copies of real rows for load testing.

Every random value is a hash of the seed and the row id, so the output for a given seed is
deterministic regardless of partitioning or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, raise_error
from pyspark.sql.types import DecimalType

from gridgauge.energy.loading import last_id
from gridgauge.energy.reports import MEASURES
from gridgauge.functions.numbers import random_below, random_bits
from gridgauge.functions.times import (
    DAY,
    TimestampLike,
    timestamp_lit,
    add_seconds,
    utc_hour,
)
from gridgauge.operators.joins import broadcast_if_small, estimate_row_bytes
from gridgauge.operators.ordering import add_row_numbers
from gridgauge.schemas import ENERGY_DECIMAL, READINGS
from gridgauge.sinks.tables import append_batch, read_batches
from gridgauge.sinks.workspace import cleaned_up

_BILLION = 10**9


@dataclass(frozen=True)
class Jitter:
    """Settings for the random perturbation applied to a copy of a source row.

    The timestamp is shifted forward by 1 to `max_days` whole days, starting from `undated` if it
    is null. Each measure is scaled by an independent factor between `1 - noise` and `1 + noise`.
    """

    undated: TimestampLike
    seed: int = 0
    max_days: int = 365
    noise: float = 0.15

    def __post_init__(self) -> None:
        if self.max_days < 1 or not 0 <= self.noise < 1:
            raise ValueError("max_days must be at least 1, and noise from 0 up to 1")

    def apply(self, readings: DataFrame, measure_type: DecimalType) -> DataFrame:
        """Shift timestamps and scale measures, seeded by row `id`. Measure overflow fails the job."""
        shift_days = random_below(self.max_days, "id", self.seed, "days") + 1
        shifted_ts = add_seconds(
            coalesce("fecha", timestamp_lit(self.undated)), shift_days * DAY
        )
        scaled = {measure: self._scaled(measure, measure_type) for measure in MEASURES}
        return readings.withColumns(
            {"fecha": shifted_ts, "hora_dia": utc_hour(shifted_ts), **scaled}
        )

    def _scaled(self, measure: str, measure_type: DecimalType) -> Column:
        noise_ppb = round(self.noise * _BILLION)
        factor_ppb = random_below(2 * noise_ppb + 1, "id", self.seed, measure) + (
            _BILLION - noise_ppb
        )
        factor = factor_ppb.cast("decimal(10,0)") * expr("0.000000001BD")
        overflow_error = raise_error(
            f"a scaled {measure} does not fit {measure_type.simpleString()}"
        )
        return coalesce((col(measure) * factor).try_cast(measure_type), overflow_error)


def sample(readings: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample `size` complete readings uniformly without replacement, or all if there are fewer."""
    return (
        _filter_complete_readings(readings)
        .orderBy(random_bits("id", seed, "sample"), "id")
        .limit(size)
    )


def generate_jittered_copies(readings: DataFrame, jitter: Jitter) -> DataFrame:
    """Return one jittered copy of each complete reading.

    Measures get one extra digit of precision to prevent overflow.
    """
    copies = jitter.apply(
        _filter_complete_readings(readings),
        DecimalType(ENERGY_DECIMAL.precision + 1, ENERGY_DECIMAL.scale),
    )
    return copies.select(READINGS.names).withColumnRenamed("id", "parent_id")


def resample_readings(
    readings: DataFrame, jitter: Jitter, n_rows: int = 1_000_000, pool_size: int = 200
) -> DataFrame:
    """Generate `n_rows` readings by sampling with replacement from a random pool of complete ones.

    New ids start after the table's maximum id, and `parent_id` identifies each source row.
    """
    pool = add_row_numbers(
        sample(readings, pool_size, jitter.seed), ["id"], "slot", start_after=-1
    )
    n_parents, n_bytes = pool.agg(count("*"), F.sum(estimate_row_bytes(pool))).first()
    first_id = last_id(readings) + 1
    new_ids = readings.sparkSession.range(
        first_id, first_id + (n_rows if n_parents else 0)
    )
    assignments = new_ids.withColumn(
        "slot", random_below(max(n_parents, 1), "id", jitter.seed, "parent")
    )
    parents = broadcast_if_small(pool.withColumnRenamed("id", "parent_id"), n_bytes)
    copies = jitter.apply(assignments.join(parents, "slot"), ENERGY_DECIMAL)
    return copies.select("id", "parent_id", *READINGS.names[1:])


def augment_table(
    spark: SparkSession,
    table: str,
    jitter: Jitter,
    n_rows: int = 1_000_000,
    pool_size: int = 200,
) -> DataFrame:
    """Atomically append rows from `resample_readings` to a table and return them as stored."""
    readings = read_batches(spark, table, READINGS)
    with cleaned_up(spark):
        return append_batch(
            resample_readings(readings, jitter, n_rows, pool_size), table
        )


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return readings.where(col("consumo").isNotNull() & col("generacion").isNotNull())
