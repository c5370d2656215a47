"""Reports on the readings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    get,
    grouping_id,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    year,
)

from gridgauge.energy.cleaning import get_latest_readings
from gridgauge.functions.times import TimestampLike, timestamp_lit, utc_date, utc_month
from gridgauge.operators.ordering import sort_with_salt, top_k_per_key

MEASURES = ("consumo", "generacion")


def preview_readings(readings: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` readings in load order."""
    return readings.orderBy("id").limit(n_rows)


def compute_total_generation(readings: DataFrame) -> DataFrame:
    """Return a single row with the reading count and the exact total generation."""
    return readings.agg(
        count("*").alias("total_registres"),
        F.sum("generacion").alias("total_generacion"),
    )


def filter_readings_between(
    readings: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the readings from `start` to `end` inclusive, sorted by timestamp."""
    return sort_with_salt(
        readings.where(col("fecha").between(timestamp_lit(start), timestamp_lit(end))),
        "fecha",
    )


def compute_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean consumption and generation per stored `hora_dia`, to seven decimal places."""

    def exact_mean(measure: str) -> Column:
        # `avg` on a low-precision decimal uses doubles internally, which can round ties incorrectly.
        return try_divide(F.sum(measure), count(measure)).cast("decimal(14,7)")

    return (
        readings.groupBy("hora_dia")
        .agg(
            exact_mean("consumo").alias("consumo_medio"),
            exact_mean("generacion").alias("generacion_media"),
        )
        .orderBy("hora_dia")
    )


def compute_balance_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate consumption, generation, surplus and deficit by plant and month, with all subtotals.

    `grain` is the row's aggregation level: `plant_month`, `plant`, `month` or `total`. Only the
    latest version of each reading is included, and only if both measures are non-null.
    """
    balance = col("generacion") - col("consumo")
    monthly = (
        get_latest_readings(readings)
        .dropna(subset=MEASURES)
        .groupBy("idexcel", utc_month("fecha").alias("month_start"))
        .agg(
            count("*").alias("n_readings"),
            F.sum("consumo").alias("consumo_total"),
            F.sum("generacion").alias("generacion_total"),
            F.sum(when(balance > 0, balance).otherwise(0)).alias("surplus"),
            F.sum(when(balance < 0, -balance).otherwise(0)).alias("deficit"),
        )
    )
    output_types = {
        "n_readings": "bigint",
        "consumo_total": "decimal(20,3)",
        "generacion_total": "decimal(20,3)",
        "surplus": "decimal(21,3)",
        "deficit": "decimal(21,3)",
    }
    grain = get(
        lit(["plant_month", "plant", "month", "total"]), grouping_id().cast("int")
    )
    totals = (
        F.sum(name).cast(dtype).alias(name) for name, dtype in output_types.items()
    )
    cubed = monthly.cube("idexcel", "month_start").agg(grain.alias("grain"), *totals)
    return cubed.select("grain", *monthly.columns)


def find_peak_days(readings: DataFrame, n_days: int = 3) -> DataFrame:
    """Return each plant's top `n_days` days by consumption, with the time of each day's peak."""
    daily = (
        get_latest_readings(readings)
        .dropna(subset="consumo")
        .groupBy("idexcel", utc_date("fecha").alias("dia"))
        .agg(
            F.sum("consumo").alias("consumo_total"),
            count("*").alias("n_readings"),
            F.max("consumo").alias("consumo_max"),
            F.min(struct(-col("consumo"), "fecha"))["fecha"].alias("peak_at"),
        )
    )
    ranked = top_k_per_key(
        daily, ["idexcel"], [desc("consumo_total"), asc("dia")], n_days
    )
    return ranked.select("idexcel", "place", *daily.columns[1:])


def compute_duration_curve(readings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute the approximate 1st to 99th percentiles of the readings per year and measure.

    Uses mergeable quantile sketches to avoid sorting a full year of data.
    """
    percentiles = percentile_approx(
        "level", [pct / 100 for pct in range(1, 100)], int(4 / rank_error)
    )
    return (
        readings.select(year(utc_date("fecha")).alias("anio"), *MEASURES)
        .unpivot("anio", list(MEASURES), "medida", "level")
        .dropna()
        .groupBy("anio", "medida")
        .agg(count("*").alias("n_values"), percentiles.alias("levels"))
        .select("*", posexplode("levels").alias("index", "nivel"))
        .select("anio", "medida", (col("index") + 1).alias("pct"), "n_values", "nivel")
    )
