"""Shared streaming components: job lifecycle, result tables and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, width_bucket
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridgauge.operators.versions import get_latest_records
from gridgauge.schemas import LONG, make_schema
from gridgauge.sinks import folders, publish
from gridgauge.sinks.tables import empty
from gridgauge.sinks.workspace import cleaned_up, create_working_folder

Trigger = Mapping[str, object] | None


@dataclass
class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables under one `folder`.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str

    def start(self, stream_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start consuming `stream_df`. `trigger` holds kwargs for `DataStreamWriter.trigger`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cleaned_up(self.spark):
                self.write_batch(batch_df, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Aggregations emit only changed rows (update mode)."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark retries the batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last written batch."""


@dataclass(frozen=True)
class MicroBatchTable:
    """An incrementally updated table in which each micro-batch writes only its own rows.

    Each batch is published atomically and exactly once as the folder `batch=<id>`, and `combine`
    merges the batches on read. Every `checkpoint_every` batches a full snapshot is written
    instead, so readers need only that snapshot and later batches. `divided_by` lists partition
    columns, which enable partition pruning; `combine` must not merge rows across partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    checkpoint_every: int = 25
    divided_by: Sequence[str] = ()

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch IDs must be written in order, with no gaps."""
        df = df.select([col(field.name).cast(field.dataType) for field in self.schema])
        if batch_id and batch_id % self.checkpoint_every == 0:
            batch_df = df.withColumn("batch", lit(batch_id))
            df = self.combine(batch_df.unionByName(self._recent())).select(
                self.schema.names
            )
        if self.divided_by:
            df = df.hint("rebalance", *self.divided_by)
        write_fn = df.write.partitionBy(*self.divided_by).parquet
        if not publish.write_once(
            self.spark, f"{self.path}/batch={batch_id}", write_fn
        ):
            # Spark commits aggregation state only when the output is consumed.
            df.write.format("noop").mode("append").save()

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current table. `filter_fn` can filter stored rows by key before `combine`."""
        return self.combine(filter_fn(self._recent())).select(self.schema.names)

    def _recent(self) -> DataFrame:
        schema = StructType([*self.schema, *make_schema(batch=LONG)])
        names = folders.list_names(self.spark, self.path)
        batch_ids = [int(name.removeprefix("batch=")) for name in names]
        if not batch_ids:
            return empty(self.spark, schema)
        snapshot_id = max(batch_ids) - max(batch_ids) % self.checkpoint_every
        paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in range(snapshot_id, max(batch_ids) + 1)
        ]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


def make_upsert_combiner(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `MicroBatchTable` combiner that keeps the latest record per key by batch ID."""
    return lambda df: get_latest_records(
        df, key_cols, ["batch"], df.drop("batch", *key_cols).columns
    )


def make_aggregate_combiner(
    key_cols: Sequence[str], agg_fns: Mapping[str, Callable[[str], Column]]
) -> Callable[[DataFrame], DataFrame]:
    """Return a `MicroBatchTable` combiner that merges partial aggregates by key."""

    def combine(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        agg_exprs = (
            agg_fn(name).cast(dtypes[name]).alias(name)
            for name, agg_fn in agg_fns.items()
        )
        return df.groupBy(*key_cols).agg(*agg_exprs)

    return combine


def replay(
    df: DataFrame, arrival_order: Column, job: StreamJob, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table through a new job as a file stream and return the job's result.

    Rows are split into `n_batches` equal-width ranges of the numeric `arrival_order`. Each range
    is moved into the stream's input folder once the job has processed the previous one.
    """
    spark = df.sparkSession
    position = arrival_order.cast("double")
    min_position, max_position = df.agg(F.min(position), F.max(position)).first()
    bucket = width_bucket(position, lit(min_position), lit(max_position), n_batches)
    assigned_batch = least(bucket, lit(n_batches))
    staging_path = f"{create_working_folder(spark, 'replay')}/batches"
    input_path = create_working_folder(spark, "inbox")

    # Write each range separately to avoid a sort. A partitioned write would sort every split.
    def stage_batch(batch_no: int) -> int:
        observation = Observation()
        batch_df = df.where(assigned_batch == batch_no).observe(
            observation, count("*").alias("rows")
        )
        batch_df.write.parquet(f"{staging_path}/{batch_no}")
        return observation.get.get("rows", 0)

    non_empty_batches = [
        batch_no for batch_no in range(1, n_batches + 1) if stage_batch(batch_no)
    ]

    stream_df = spark.readStream.schema(df.schema).parquet(
        input_path, recursiveFileLookup=True
    )
    query = job.start(stream_df)
    try:
        for batch_no in non_empty_batches:
            folders.move(
                spark, f"{staging_path}/{batch_no}", f"{input_path}/{batch_no:06d}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
