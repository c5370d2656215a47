"""Archive retention: move expired windows to cold storage to keep the archive small."""

import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from gridgauge.functions.times import TimestampLike, timestamp_lit, utc_month
from gridgauge.functions.windows import parse_window_range
from gridgauge.operators.joins import broadcast_or_salted_join
from gridgauge.schemas import HISTORY, TEXT, make_schema
from gridgauge.sinks import folders, publish
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.tables import empty

COLD_SCHEMA = StructType(
    [*make_schema(window_name=TEXT), *HISTORY, *make_schema(cold_month=DateType())]
)

_PLANS_DIR = "_expiring"


@dataclass(frozen=True)
class ColdStore:
    """A Parquet table of expired archive rows, partitioned by month.

    Each move writes a plan listing its windows, publishes their rows atomically, and only then
    removes the windows from the archive. An interrupted move is resumed on the next run, so no rows
    are lost or duplicated. Windows are soft-deleted and kept in the archive's `_retired` directory.
    """

    archive: WindowArchive
    path: str

    def take_expired(self, cutoff: TimestampLike) -> int:
        """Move windows whose declared range ends at or before `cutoff`, and return the count."""
        spark = self.archive.spark
        plans_path = f"{self.archive.path}/{_PLANS_DIR}"
        n_moved = sum(map(self._carry_out, folders.list_names(spark, plans_path)))

        # There is one name per window, so the listing is bounded by the archive's time span.
        entries = self.archive.entries()
        name_arrays = [
            pa.array(list(names), pa.string()) for names in (entries, entries.values())
        ]
        expired_df = (
            spark.createDataFrame(pa.table(name_arrays, ["entry", "window_name"]))
            .select("*", parse_window_range("window_name"))
            .where(col("range_end") <= timestamp_lit(cutoff))
            .select(
                "entry", "window_name", utc_month("range_start").alias("cold_month")
            )
        )
        if expired_df.isEmpty():
            return n_moved
        move_id = uuid.uuid4().hex
        publish.write_once(spark, f"{plans_path}/{move_id}", expired_df.write.parquet)
        return n_moved + self._carry_out(move_id)

    def read(self) -> DataFrame:
        """Read the cold table. Filtering on `cold_month` enables partition pruning."""
        spark = self.archive.spark
        if not folders.exists(spark, self.path):
            return empty(spark, COLD_SCHEMA)
        read_schema = StructType([*COLD_SCHEMA, *make_schema(move=TEXT)])
        return (
            spark.read.schema(read_schema).parquet(self.path).select(COLD_SCHEMA.names)
        )

    def _carry_out(self, move_id: str) -> int:
        spark = self.archive.spark
        archive_path = self.archive.path
        plan_df = spark.read.parquet(f"{archive_path}/{_PLANS_DIR}/{move_id}")
        entries = [entry for (entry,) in plan_df.select("entry").collect()]

        def write_cold_rows(staging_path: str) -> None:
            rows_df = self.archive.read_entries(entries)
            months_df = plan_df.drop("entry").distinct()
            cold_df = broadcast_or_salted_join(
                rows_df, months_df, ["window_name"], HISTORY.names
            )
            cold_df.write.parquet(staging_path, partitionBy="cold_month")

        publish.write_once(spark, f"{self.path}/move={move_id}", write_cold_rows)
        publish.soft_delete_all(
            spark, archive_path, self.archive.entries().keys() & entries
        )
        publish.soft_delete(spark, archive_path, f"{_PLANS_DIR}/{move_id}")
        return len(entries)
