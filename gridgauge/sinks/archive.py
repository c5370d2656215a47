"""The write-once archive of metric windows."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from gridgauge.functions.evaluation import expand_struct_once
from gridgauge.operators.sizing import estimate_partition_count
from gridgauge.schemas import HISTORY, LONG, TEXT, make_schema
from gridgauge.session import get_shuffle_partitions
from gridgauge.sinks import bulk, folders, publish
from gridgauge.sinks.tables import empty
from gridgauge.sinks.text import csv_reader, csv_writer
from gridgauge.sinks.workspace import cleaned_up, materialize_with_metrics

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
EMPTY = "empty"

_ROW_SORT_COLUMNS = ("instante", "metrica", "contenedor")
_WINDOW_PARTITION_PREFIX = "window_name="
_WINDOW_PATH_PATTERN = (
    r"(?:/exporter_id=(-?\d+))?/(?:window_name=)?(metricas_[^/]+\.csv)(?:/[^/]+)?\z"
)


@dataclass(frozen=True)
class ExportReport:
    """Summary counts for an export. See `WindowArchive.outcomes` for per-window results."""

    rows_written: int
    windows_written: int
    windows_skipped: int
    windows_empty: int
    asked: DataFrame = field(repr=False, compare=False)


@dataclass(frozen=True)
class WindowArchive:
    """A folder with one subfolder of headerless CSV per window, `window_name=<name>`.

    A window may be far too big for one task, so it is written as part files which, in name
    order, are sorted by time, metric and service. With `per_exporter`, each `exporter_id` has
    its own set of windows. One export may run at a time.
    """

    spark: SparkSession
    path: str
    per_exporter: bool = False

    def fill(
        self, windows_df: DataFrame, compute: Callable[[DataFrame], DataFrame]
    ) -> ExportReport:
        """Archive the windows in `windows_df` (one row per window) that are not yet archived.

        `compute` maps the missing windows to history rows tagged with their window name. It is
        not called if none are missing. A window that yields no rows is not written, so a later
        export retries it.
        """
        flagged_df = self.mark_archived(windows_df)
        requested_df, (n_requested, n_skipped) = materialize_with_metrics(
            flagged_df, "windows", count("*"), count_if("archived")
        )
        missing_df = requested_df.where("NOT archived").drop("archived")
        return self._filled(
            requested_df, n_requested or 0, n_skipped or 0, lambda: compute(missing_df)
        )

    def fill_one(
        self, window_name: str, compute: Callable[[], DataFrame]
    ) -> ExportReport:
        """Archive a single window if it is missing. See `fill`."""
        paths = (
            f"{self.path}/{prefix}{window_name}"
            for prefix in ("", _WINDOW_PARTITION_PREFIX)
        )
        is_archived = any(folders.exists(self.spark, path) for path in paths)
        requested_df = self.spark.sql(
            "SELECT ? AS window_name, ? AS archived", [window_name, is_archived]
        )
        return self._filled(requested_df, 1, int(is_archived), compute)

    def _filled(
        self,
        requested_df: DataFrame,
        n_requested: int,
        n_skipped: int,
        compute: Callable[[], DataFrame],
    ) -> ExportReport:
        n_missing = n_requested - n_skipped
        with cleaned_up(self.spark):
            n_rows, n_written = self.add(compute(), n_missing) if n_missing else (0, 0)
        report = ExportReport(
            n_rows, n_written, n_skipped, n_missing - n_written, requested_df
        )
        log.info("%s: %s", self.path, report)
        if report.windows_empty:
            log.warning(
                "%d window(s) had no rows and stay pending", report.windows_empty
            )
        return report

    def outcomes(self, report: ExportReport) -> DataFrame:
        """Return each requested window with its `outcome`: `written`, `skipped` or `empty`."""
        outcome = (
            when(col("before"), SKIPPED).when(col("archived"), WRITTEN).otherwise(EMPTY)
        )
        flagged_df = self.mark_archived(
            report.asked.withColumnRenamed("archived", "before")
        )
        return flagged_df.withColumn("outcome", outcome).drop("before", "archived")

    def mark_archived(self, windows_df: DataFrame) -> DataFrame:
        """Add an `archived` flag: whether the window's folder or plain file exists, even if empty.

        Executors check only these paths, so the cost does not depend on the archive's size.
        """
        exporter_prefix = (
            [format_string("exporter_id=%d/", "exporter_id")]
            if self.per_exporter
            else []
        )
        file_exists, folder_exists = (
            self._holds(concat(*exporter_prefix, lit(prefix), "window_name"))
            for prefix in ("", _WINDOW_PARTITION_PREFIX)
        )
        return windows_df.withColumn(
            "archived", isnotnull("window_name") & (file_exists | folder_exists)
        )

    def _holds(self, relative_path: Column) -> Column:
        root_uri = bulk.to_arrow_uri(self.spark, self.path)

        @arrow_udf("boolean")
        def exists(paths: pa.Array) -> pa.Array:
            fs, root = FileSystem.from_uri(root_uri)
            file_infos = fs.get_file_info(
                [f"{root}/{path}" for path in paths.to_pylist()]
            )
            return pa.array(
                [info.type != FileType.NotFound for info in file_infos], pa.bool_()
            )

        return exists.asNondeterministic()(relative_path)

    def entries(self) -> dict[str, str]:
        """Map each top-level file and folder in the archive to its window name."""
        entry_names = folders.list_names(self.spark, self.path)
        return {
            entry: entry.removeprefix(_WINDOW_PARTITION_PREFIX) for entry in entry_names
        }

    def read_entries(self, entries: Sequence[str]) -> DataFrame:
        """Read the windows stored in the given archive files and folders."""
        paths = [f"{self.path}/{entry}" for entry in entries]
        df = csv_reader(self.spark, HISTORY).load(paths, recursiveFileLookup=True)
        return _with_window_identity(df, self._identity.names)

    def read(self) -> DataFrame:
        """Read all archived windows."""
        schema = StructType([*self._identity, *HISTORY])
        if not folders.exists(self.spark, self.path):
            return empty(self.spark, schema)
        if folders.glob_exists(self.spark, f"{self.path}/metricas_*.csv"):
            # Partition discovery enables partition pruning, but would miss plain files.
            return self.read_entries([""])
        return csv_reader(self.spark, schema).load(self.path).select(schema.names)

    def add(
        self, df: DataFrame, n_windows: int = 1, n_rows: int = 0
    ) -> tuple[int, int]:
        """Archive about `n_windows` windows; return the row count and the number of windows added.

        Each window is staged in a hidden folder and renamed atomically, unless it already exists.
        With many windows, both steps run on executors. `n_rows`, if known, is used to limit the
        number of rows each task sorts.
        """
        partition_cols = self._identity.names
        sort_cols = [*partition_cols, *_ROW_SORT_COLUMNS]
        # AQE coalesces partitions by size, which would leave one task to create the files of
        # many small windows. An explicit partition count prevents that.
        n_partitions = get_shuffle_partitions(self.spark)
        use_bulk_write = n_windows >= n_partitions
        n_tasks = max(
            n_partitions if use_bulk_write else 0,
            estimate_partition_count(df, n_rows) or 0,
        )
        partition_count_args = [n_tasks] if n_tasks else []
        partitioned_df = (
            # Salt with the source partition ID so duplicates of one point can span several tasks.
            df.select(
                *partition_cols, *HISTORY.names, spark_partition_id().alias("origin")
            )
            .repartitionByRange(*partition_count_args, *sort_cols, "origin")
            .drop("origin")
        )
        if use_bulk_write:
            return self._add_in_tasks(partitioned_df.sortWithinPartitions(*sort_cols))
        observation = Observation()
        sorted_df = partitioned_df.observe(
            observation, count("*").alias("rows")
        ).sortWithinPartitions(*sort_cols)
        writer = csv_writer(sorted_df).partitionBy(*partition_cols)
        with publish.staged(self.spark, self.path, writer.save) as staging_path:
            n_added = sum(
                self._publish(staging_path, *entry)
                for entry in self._staged(staging_path)
            )
        return observation.get["rows"], n_added

    def _add_in_tasks(self, sorted_df: DataFrame) -> tuple[int, int]:
        name = col("name")
        n_cores = self.spark.sparkContext.defaultParallelism
        with publish.staging_folder(self.spark, self.path) as staging_path, cleaned_up(
            self.spark
        ):
            files_df = bulk.write_partitioned_csv(
                sorted_df, staging_path, self._identity.names
            )
            # Materializing the file list completes all writes, so no partial window is published.
            files_df, (n_rows,) = materialize_with_metrics(
                files_df, "staged", F.sum("n_rows")
            )
            folders_df = files_df.select(col("folder").alias("name"))
            windows_df = folders_df.repartition(n_cores, name).distinct()
            publishable_df = windows_df.where(
                ~self._holds(replace(name, lit(_WINDOW_PARTITION_PREFIX)))
            )
            return n_rows or 0, bulk.move_all(
                publishable_df, staging_path, self.path, name
            )

    @property
    def _identity(self) -> StructType:
        exporter_field = {"exporter_id": LONG} if self.per_exporter else {}
        return make_schema(**exporter_field, window_name=TEXT)

    def _staged(self, staging_path: str) -> Iterator[tuple[str, str]]:
        for exporter_folder in (
            folders.list_names(self.spark, staging_path) if self.per_exporter else ["."]
        ):
            for entry in folders.list_names(
                self.spark, f"{staging_path}/{exporter_folder}"
            ):
                yield exporter_folder, entry

    def _publish(self, staging_path: str, exporter_folder: str, entry: str) -> bool:
        target = f"{self.path}/{exporter_folder}"
        if folders.exists(
            self.spark, f"{target}/{entry.removeprefix(_WINDOW_PARTITION_PREFIX)}"
        ):
            return False
        try:
            folders.move(
                self.spark,
                f"{staging_path}/{exporter_folder}/{entry}",
                f"{target}/{entry}",
            )
        except FileExistsError:
            return False
        return True


def _with_window_identity(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Parse `partition_cols` from each row's file path, dropping rows from non-window files."""
    path = col("_metadata.file_path")
    partition_exprs = {
        "exporter_id": regexp_extract(path, _WINDOW_PATH_PATTERN, 1).try_cast("long"),
        "window_name": regexp_extract(path, _WINDOW_PATH_PATTERN, 2),
    }
    partition_values = expand_struct_once(
        struct(*(partition_exprs[name].alias(name) for name in partition_cols))
    )
    return df.select(partition_values, *HISTORY.names).where(col("window_name") != "")
