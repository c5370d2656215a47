"""Streaming jobs on raw samples."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, struct, unix_micros

from gridgauge.functions.labels import (
    SERIES_ID_COLUMNS,
    get_label,
    series_id,
    format_series_labels,
    service,
)
from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    timestamp_lit,
    bucket_start,
    from_micros,
    add_seconds,
    to_micros,
)
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.monitoring.export import MAX_LOOKBACK_SECONDS, Exporter
from gridgauge.monitoring.usage import MEMORY, select_samples
from gridgauge.operators.resample import LOOKBACK_SECONDS
from gridgauge.operators.sequences import unbroken_runs
from gridgauge.operators.versions import drop_superseded
from gridgauge.schemas import LONG, REAL, SAMPLES, TEXT, TIME, make_schema
from gridgauge.sinks import folders, publish
from gridgauge.sinks.tables import append_batch, read_batches
from gridgauge.streaming.job import (
    MicroBatchTable,
    StreamJob,
    make_upsert_combiner,
    make_aggregate_combiner,
)

GRACE_SECONDS = 30

_CLOSED_UNTIL = "closed-until-"
_NOTHING_CLOSED = "nothing-closed"


@dataclass
class ExportStream(StreamJob):
    """Archive each window once, when a sample arrives `grace_seconds` or more after its end.

    Samples must be ordered by `received_at`, which drives window closing. A window is computed from
    the samples received before its deadline; late ones are still used in the next window's lookback.

    Spark's watermark cannot express this: it would track scrape time, not arrival time, and decide
    lateness per batch. Instead, each batch is read once into a table of the samples needed by open
    windows, and newly closed windows are exported from that table. The archive is never listed.
    """

    exporter: Exporter
    grace_seconds: int = GRACE_SECONDS

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_samples, prev_closed_until = self._open_samples(batch_id - 1)
        observation = Observation()
        max_received_at = unix_micros(F.max("received_at")).alias("newest")
        pending_samples = self.exporter.select(
            batch_df.select(SAMPLES.names).observe(observation, max_received_at)
        )
        if prev_closed_until:
            within_lookback = col("ts") > add_seconds(
                timestamp_lit(prev_closed_until), -MAX_LOOKBACK_SECONDS
            )
            pending_samples = pending_samples.unionByName(
                prev_samples.where(within_lookback)
            )

        def write_state(folder: str) -> None:
            pending_samples.write.parquet(f"{folder}/{_NOTHING_CLOSED}")
            window_ends = [prev_closed_until] if prev_closed_until else []
            if (max_received_micros := observation.get.get("newest")) is not None:
                cutoff = from_micros(
                    max_received_micros - self.grace_seconds * MICROS_PER_SECOND
                )
                window_ends.append(self.exporter.closed_until(cutoff))
            if window_ends:
                name = f"{_CLOSED_UNTIL}{to_micros(max(window_ends))}"
                folders.move(
                    self.spark, f"{folder}/{_NOTHING_CLOSED}", f"{folder}/{name}"
                )

        publish.write_once(self.spark, self._batch_folder(batch_id), write_state)
        samples, closed_until = self._open_samples(batch_id)
        if closed_until != prev_closed_until:
            self.exporter.export_timely(
                samples, prev_closed_until, closed_until, self.grace_seconds
            )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/open_samples/batch-{batch_id}"

    def _open_samples(self, batch_id: int) -> tuple[DataFrame | None, datetime | None]:
        """Return a stored batch's samples and its last closed window's end, parsed from the folder name."""
        folder = self._batch_folder(batch_id)
        for name in folders.list_names(self.spark, folder):
            if name.startswith(_CLOSED_UNTIL):
                samples = self.spark.read.schema(SAMPLES).parquet(f"{folder}/{name}")
                return samples, from_micros(int(name.removeprefix(_CLOSED_UNTIL)))
        return None, None

    def result(self) -> DataFrame:
        return self.exporter.archive.read()


@dataclass
class LateSamplesStream(StreamJob):
    """Count samples that arrive too late to archive, per window and service; store them for backfill."""

    window_seconds: int = WINDOW_SECONDS
    grace_seconds: int = GRACE_SECONDS
    _counts: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._counts = MicroBatchTable(
            self.spark,
            f"{self.folder}/counts",
            make_schema(
                window_start=TIME,
                contenedor=TEXT,
                n_rows=LONG,
                n_late=LONG,
                max_delay_ms=LONG,
            ),
            make_aggregate_combiner(
                ["window_start", "contenedor"],
                {"n_rows": F.sum, "n_late": F.sum, "max_delay_ms": F.max},
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = bucket_start("ts", self.window_seconds)
        is_late = col("received_at") >= add_seconds(
            window_start, self.window_seconds + self.grace_seconds
        )
        append_batch(batch_df.where(is_late), f"{self.folder}/late", str(batch_id))
        counts = batch_df.groupBy(window_start.alias("window_start"), service()).agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            F.max(_arrival_delay_ms()).alias("max_delay_ms"),
        )
        self._counts.put(counts, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def late_rows(self) -> DataFrame:
        """Return the stored late samples."""
        return read_batches(self.spark, f"{self.folder}/late", SAMPLES)


@dataclass
class CurrentMemoryStream(StreamJob):
    """Upsert the latest sample of each memory series, and sum the non-stale series per service."""

    lookback_seconds: int = LOOKBACK_SECONDS
    _latest: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        id_fields = dict.fromkeys(SERIES_ID_COLUMNS, LONG)
        schema = make_schema(
            **id_fields, series=TEXT, contenedor=TEXT, ts=TIME, sample_value=REAL
        )
        path = f"{self.folder}/latest"
        self._latest = MicroBatchTable(
            self.spark, path, schema, make_upsert_combiner(*SERIES_ID_COLUMNS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        key_columns = [*SERIES_ID_COLUMNS, "series", "contenedor"]
        order_columns = ["ts", "sample_value"]
        samples = (
            select_samples(stream, [MEMORY.metric_name])
            .where(is_finite("sample_value"))
            .select(
                *series_id(), format_series_labels(), service(), "ts", "sample_value"
            )
        )
        return (
            drop_superseded(samples, key_columns, order_columns)
            .groupBy(*key_columns)
            .agg(F.max(struct(*order_columns)).alias("newest"))
            .select(*key_columns, "newest.*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._latest.put(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest = self._latest.read()
        max_ts = latest.agg(F.max("ts")).scalar()
        return (
            latest.where(add_seconds("ts", self.lookback_seconds) > max_ts)
            .groupBy("contenedor")
            .agg(
                count("*").alias("n_series"),
                (F.sum("sample_value") * MEMORY.factor).alias("memoria_mib"),
                F.max("ts").alias("last_ts"),
            )
        )


@dataclass
class ContainerSessionsStream(StreamJob):
    """Track each container's uptime sessions: runs of samples at most `max_gap_seconds` apart.

    Each batch is aggregated to one row per container and time bucket of that length. A bucket cannot
    contain a session gap, so no state store is needed. Buckets are merged into sessions on read, so a
    late sample can still merge two sessions. Unlike with `session_window`, a high-volume container
    is not processed by a single task.
    """

    max_gap_seconds: int = MINUTE
    _buckets: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._buckets = MicroBatchTable(
            self.spark,
            f"{self.folder}/buckets",
            make_schema(
                container_id=TEXT,
                bucket=TIME,
                started_at=TIME,
                ended_at=TIME,
                n_rows=LONG,
            ),
            make_aggregate_combiner(
                ["container_id", "bucket"],
                {"started_at": F.min, "ended_at": F.max, "n_rows": F.sum},
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = (
            batch_df.select(get_label("id").alias("container_id"), "ts")
            .dropna()
            .groupBy(
                "container_id", bucket_start("ts", self.max_gap_seconds).alias("bucket")
            )
            .agg(
                F.min("ts").alias("started_at"),
                F.max("ts").alias("ended_at"),
                count("*").alias("n_rows"),
            )
        )
        self._buckets.put(buckets, batch_id)

    def result(self) -> DataFrame:
        buckets = self._buckets.read()
        return unbroken_runs(
            buckets, ["container_id"], self.max_gap_seconds, {"n_rows": F.sum}
        )


def _arrival_delay_ms() -> Column:
    return floor((unix_micros("received_at") - unix_micros("ts")) / 1_000)
