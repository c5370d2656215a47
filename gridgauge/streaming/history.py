"""Streaming jobs that process metric archive lines."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros

from gridgauge.forecast.linear import MIN_SAMPLES, eligible
from gridgauge.forecast.reports import classify_trend
from gridgauge.functions.times import HOUR, bucket_start, utc_date
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.history.points import READ_ORDER, is_valid_point, get_metric_points
from gridgauge.operators.joins import broadcast_if_small, estimate_row_bytes
from gridgauge.operators.regression import (
    MOMENT_COLUMN_TYPES,
    compute_block_moments,
    fit_lines_from_moments,
)
from gridgauge.operators.sizing import repartition_by_key, range_partition_and_sort
from gridgauge.operators.versions import get_latest_records
from gridgauge.schemas import CPU, INT, LONG, REAL, TEXT, TIME, make_schema
from gridgauge.sinks.workspace import materialize
from gridgauge.streaming.job import (
    MicroBatchTable,
    StreamJob,
    make_upsert_combiner,
    make_aggregate_combiner,
)


@dataclass
class WindowStatsStream(StreamJob):
    """Maintain the count, mean and max per window, service and metric. Duplicates are counted.

    Each batch stores only its own partial aggregates. Because these are mergeable, no state store
    or watermark is needed, and a backfill can update any window.
    """

    window_seconds: int = WINDOW_SECONDS
    _stats: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        key_types = {"window_start": TIME, "contenedor": TEXT, "metrica": TEXT}
        self._stats = MicroBatchTable(
            self.spark,
            f"{self.folder}/stats",
            make_schema(**key_types, n_rows=LONG, total=REAL, valor_maximo=REAL),
            make_aggregate_combiner(
                list(key_types),
                {"n_rows": F.sum, "total": F.sum, "valor_maximo": F.max},
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = bucket_start("instante", self.window_seconds).alias(
            "window_start"
        )
        partial_aggs_df = (
            batch_df.where(is_valid_point())
            .groupBy(window_start, "contenedor", "metrica")
            .agg(
                count("*").alias("n_rows"),
                F.sum("valor").alias("total"),
                F.max("valor").alias("valor_maximo"),
            )
        )
        self._stats.put(partial_aggs_df, batch_id)

    def result(self) -> DataFrame:
        stats_df = self._stats.read().withColumn("total", col("total") / col("n_rows"))
        return stats_df.withColumnRenamed("total", "valor_medio")


@dataclass
class CpuTrendStream(StreamJob):
    """Maintain each service's CPU trend as lines and corrections arrive in any order.

    Any past point may be corrected, so all points must be retained. That is too much data for a
    state store, so they are written to a table partitioned by day. Each batch recomputes the
    regression moments for only the affected service hours, then refits those services' trends
    from the hourly moments. The moments are partitioned by a hash of the service, so a batch
    reads only the buckets containing its services.
    """

    min_samples: int = MIN_SAMPLES
    n_buckets: int = 16
    _moments: MicroBatchTable = field(init=False, repr=False)
    _trends: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._moments = MicroBatchTable(
            self.spark,
            f"{self.folder}/moments",
            make_schema(contenedor=TEXT, **MOMENT_COLUMN_TYPES, bucket=INT),
            make_upsert_combiner("bucket", "contenedor", "block"),
            divided_by=["bucket"],
        )
        self._trends = MicroBatchTable(
            self.spark,
            f"{self.folder}/trends",
            make_schema(
                contenedor=TEXT, n_points=LONG, last_at=TIME, slope=REAL, tendencia=TEXT
            ),
            make_upsert_combiner("contenedor"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_cols = {
            "block": bucket_start("instante", HOUR),
            "day": utc_date("instante"),
        }
        incoming_df = materialize(
            get_metric_points(batch_df, CPU).withColumns(time_cols), "arrived"
        )
        bucket = pmod(F.hash("contenedor"), lit(self.n_buckets))
        service_hours_df = materialize(
            incoming_df.select("contenedor", *time_cols).distinct(), "hours"
        )
        # Safe to collect: one row per calendar day and bucket, regardless of the point count.
        partition_stats = (
            service_hours_df.groupBy("day", bucket.alias("bucket"))
            .agg(
                unix_micros(F.min("block")).alias("first_hour"),
                F.sum(estimate_row_bytes(service_hours_df)).alias("n_bytes"),
            )
            .collect()
        )
        service_hours_df = broadcast_if_small(
            service_hours_df, sum(row.n_bytes for row in partition_stats)
        )

        latest_df = (
            self._current_points(incoming_df, service_hours_df, partition_stats)
            if partition_stats
            else incoming_df
        )
        moments_df = compute_block_moments(
            latest_df, ["contenedor"], "instante", "valor"
        )
        self._moments.put(moments_df.withColumn("bucket", bucket), batch_id)

        affected_moments_df = self.moments_of(
            service_hours_df, {row.bucket for row in partition_stats}
        )
        fits_df = fit_lines_from_moments(affected_moments_df, ["contenedor"]).where(
            eligible(self.min_samples)
        )
        slope = F.round("slope", 8)
        trends_df = fits_df.withColumns(
            {"slope": slope, "tendencia": classify_trend(slope)}
        )
        self._trends.put(trends_df, batch_id)

    def result(self) -> DataFrame:
        return self._trends.read()

    def moments_of(self, services_df: DataFrame, buckets: set[int]) -> DataFrame:
        """Return the hourly moments for the given services, which must all be in `buckets`."""
        in_buckets = col("bucket").isin(buckets)
        return self._moments.read(
            lambda df: df.where(in_buckets).join(services_df, "contenedor", "semi")
        )

    def _current_points(
        self,
        incoming_df: DataFrame,
        service_hours_df: DataFrame,
        partition_stats: list[Row],
    ) -> DataFrame:
        """Append `incoming_df` and return the latest version of each point in its service hours."""
        path = f"{self.folder}/points"
        # A plain append is enough: points written twice by a retry are deduplicated on read.
        sort_cols = ["day", "instante", "contenedor"]
        points_df = incoming_df.withColumn("hour", unix_micros("block"))
        sorted_df = range_partition_and_sort(points_df, sort_cols, incoming_df.count())
        sorted_df.write.parquet(path, mode="append", partitionBy="day")

        # The day filter prunes partitions, and the hour filter skips earlier files within them.
        in_days = col("day").isin({row.day for row in partition_stats})
        is_recent = col("hour") >= min(row.first_hour for row in partition_stats)
        stored_df = (
            self.spark.read.schema(points_df.schema)
            .parquet(path)
            .where(in_days & is_recent)
        )
        versions_df = stored_df.join(service_hours_df, ["contenedor", "block"], "semi")
        key_cols = ["instante", "contenedor", "block"]
        return get_latest_records(
            repartition_by_key(versions_df, key_cols, stored_df.count()),
            key_cols,
            READ_ORDER,
            ["valor"],
        )
