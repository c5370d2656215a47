"""Parquet table sinks for atomic batch appends, full overwrites and upserts by key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DateType, StructType

from gridgauge.operators.sizing import range_partition_and_sort
from gridgauge.operators.versions import KEPT, UNCHANGED, upsert_rows
from gridgauge.schemas import TEXT, make_schema
from gridgauge.sinks import folders, publish


def append_batch(
    df: DataFrame, table_path: str, batch_id: str | None = None
) -> DataFrame:
    """Atomically append `df` to a table, creating it if needed, and return the stored batch.

    A given `batch_id` is written only once, which makes repeated loads idempotent.
    """
    spark = df.sparkSession
    path = f"{table_path}/batch-{batch_id or uuid.uuid4().hex}"
    publish.write_once(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(path)


def read_batches(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    batch_id: str | None = None,
) -> DataFrame:
    """Read all batches of a table, or only `batch_id`. A missing path yields an empty DataFrame."""
    path = f"{table_path}/batch-{batch_id}" if batch_id else table_path
    if not folders.exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def replace_table(
    df: DataFrame, table_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with `df` and return the stored table."""
    spark = df.sparkSession
    publish.replace(spark, table_path, df.write.partitionBy(*partition_by).parquet)
    return spark.read.schema(df.schema).parquet(table_path).select(df.columns)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by a date (`period`) derived from the key.

    A merge reads and rewrites only the affected partitions. Each row records the last delivery
    that contained its key and the outcome of that merge. This makes rerunning a delivery
    idempotent, even if it was interrupted between two partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    period: Column

    def create(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Create the table from `df` if absent. Pass an upper bound `n_rows` to avoid a count."""
        if folders.exists(self.spark, self.path):
            return
        n_rows = df.count() if n_rows is None else n_rows
        null_string = lit(None).cast("string")
        initial_df = df.select(self.schema.names).withColumns(
            {"delivery": null_string, "outcome": null_string}
        )
        publish.write_once(self.spark, self.path, self._writer(initial_df, n_rows))

    def merge(self, updates_df: DataFrame, delivery_id: str) -> None:
        """Upsert `updates_df`, which must have unique, non-null keys and is evaluated twice."""
        key_cols = list(self.keys)
        value_cols = [name for name in self.schema.names if name not in key_cols]
        period_counts = self._rows_per_period(updates_df)
        existing_df = self._stored_in(list(period_counts)).withColumnRenamed(
            "outcome", "earlier"
        )
        n_rows = existing_df.count() + sum(period_counts.values())
        merged_df = upsert_rows(existing_df, updates_df, key_cols, value_cols, n_rows)

        is_kept = col("outcome") == KEPT
        is_replay = (col("outcome") == UNCHANGED) & (col("delivery") == delivery_id)
        output_df = merged_df.select(
            *self.schema.names,
            when(is_kept, col("delivery")).otherwise(delivery_id).alias("delivery"),
            when(is_kept | is_replay, col("earlier"))
            .otherwise(col("outcome"))
            .alias("outcome"),
        )
        publish.replace_subfolders(
            self.spark, self.path, self._writer(output_df, n_rows)
        )

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._stored().select(self.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the periods present in `df`."""
        return self._stored_in(list(self._rows_per_period(df))).select(
            self.schema.names
        )

    def outcomes(self, delivery_id: str) -> DataFrame:
        """Return the current rows with their merge `outcome` for the latest delivery."""
        outcome = when(col("delivery") == delivery_id, col("outcome")).otherwise(KEPT)
        return self._stored().select(*self.schema.names, outcome.alias("outcome"))

    def _rows_per_period(self, df: DataFrame) -> dict[date, int]:
        # Safe to collect: one row per calendar period, regardless of input size.
        return dict(df.groupBy(self.period).count().collect())

    def _stored_in(self, periods: list[date]) -> DataFrame:
        return self._stored().where(col("period").isin(periods)).drop("period")

    def _stored(self) -> DataFrame:
        schema = StructType(
            [*self.schema, *make_schema(delivery=TEXT, outcome=TEXT, period=DateType())]
        )
        if not folders.exists(self.spark, self.path):
            return empty(self.spark, schema)
        publish.recover_pending_replacements(self.spark, self.path)
        return self.spark.read.schema(schema).parquet(self.path)

    def _writer(self, df: DataFrame, n_rows: int) -> publish.Writer:
        # Range partitioning by key spreads a skewed period across tasks and limits the file count.
        sorted_df = range_partition_and_sort(
            df.withColumn("period", self.period), ["period", *self.keys], n_rows
        )
        return sorted_df.write.partitionBy("period").parquet
