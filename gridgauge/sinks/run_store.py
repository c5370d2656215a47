"""Forecast run storage, with one folder of headerless CSV files per run."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from gridgauge.functions.evaluation import evaluate_constant
from gridgauge.functions.times import (
    TimestampLike,
    timestamp_lit,
    to_utc,
    format_file_timestamp,
)
from gridgauge.schemas import FORECASTS, LONG, TEXT, make_schema
from gridgauge.sinks import folders, publish
from gridgauge.sinks.tables import empty
from gridgauge.sinks.text import csv_reader, csv_writer

RUN_NAME_PATTERN = r"prediccion_cpu_(\d{8}T\d{6}(?:\.\d+)?Z)(?:\.csv)?"

# Forecast readers ignore folders that start with an underscore.
_SKIPPED_FOLDER = "_skipped/services"
_SKIPPED = make_schema(contenedor=TEXT, n_points=LONG)


@dataclass(frozen=True)
class RunStore:
    """A store of forecast runs, each named `prediccion_cpu_<run time>` and replaced atomically.

    A run may also be a single file with a `.csv` suffix, in which case its replacement keeps
    that name.
    """

    spark: SparkSession
    path: str

    def put(
        self,
        run_df: DataFrame,
        run_time: TimestampLike,
        skipped: DataFrame | None = None,
    ) -> str:
        """Write a run and return its folder, overwriting only a run with the same run time.

        The `skipped` services and their `n_points` are published together with the run.
        """

        def write_run(staging_path: str) -> None:
            csv_writer(run_df.select(FORECASTS.names)).save(staging_path)
            if skipped is not None:
                skipped.select(_SKIPPED.names).write.parquet(
                    f"{staging_path}/{_SKIPPED_FOLDER}"
                )

        folder = self._folder(run_time)
        publish.replace(self.spark, folder, write_run)
        return folder

    def put_all(self, forecasts_df: DataFrame) -> None:
        """Bulk load runs into a new store. Rows with a null run time go to an `undated` run."""
        runs_df = forecasts_df.select(
            *FORECASTS.names, _run_name(col("generado_en")).alias("run")
        )
        writer = csv_writer(runs_df.hint("rebalance", "run")).partitionBy("run")
        publish.replace_subfolders(
            self.spark, self.path, writer.save, strip_prefix="run="
        )

    def read(self, run_time: TimestampLike | None = None) -> DataFrame:
        """Read all stored runs, or only the run at `run_time` if given."""
        publish.recover_pending_replacements(self.spark, self.path)
        folder = self.path if run_time is None else self._folder(run_time)
        if not folders.exists(self.spark, folder):
            return empty(self.spark, FORECASTS)
        return csv_reader(self.spark, FORECASTS).load(folder, recursiveFileLookup=True)

    def latest_time(self) -> datetime | None:
        """Return the run time of the latest non-empty run, or None if there is none.

        Run times are parsed from the run names, so older runs are never opened.
        """
        publish.recover_pending_replacements(self.spark, self.path)
        names = folders.list_names(self.spark, self.path)
        run_times = sorted(filter(None, map(_parse_run_time, names)), reverse=True)
        return next(
            (run_time for run_time in run_times if not self.read(run_time).isEmpty()),
            None,
        )

    def read_latest(self) -> DataFrame:
        """Read the latest non-empty run."""
        latest_run_time = self.latest_time()
        return (
            self.read(latest_run_time)
            if latest_run_time
            else empty(self.spark, FORECASTS)
        )

    def skipped(self, run_time: TimestampLike) -> DataFrame:
        """Return the services skipped by a run, with their point counts."""
        folder = f"{self._folder(run_time)}/{_SKIPPED_FOLDER}"
        if not folders.exists(self.spark, folder):
            return empty(self.spark, _SKIPPED)
        return self.spark.read.schema(_SKIPPED).parquet(folder)

    def _folder(self, run_time: TimestampLike) -> str:
        publish.recover_pending_replacements(self.spark, self.path)
        folder = f"{self.path}/{evaluate_constant(self.spark, _run_name(timestamp_lit(run_time)))}"
        return (
            f"{folder}.csv" if folders.exists(self.spark, f"{folder}.csv") else folder
        )


def _parse_run_time(name: str) -> datetime | None:
    match = re.fullmatch(RUN_NAME_PATTERN, name)
    try:
        return match and to_utc(match[1])
    except ValueError:
        return None


def _run_name(run_time: Column) -> Column:
    return concat(
        lit("prediccion_cpu_"),
        coalesce(format_file_timestamp(run_time), lit("undated")),
    )
