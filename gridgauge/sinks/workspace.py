"""Working folders in the shared storage that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gridgauge.session import is_local_mode
from gridgauge.sinks import folders

_cleanup_folders: ContextVar[list[str]] = ContextVar("folders_to_clean_up")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridgauge-"))
    return sc.getCheckpointDir()


def create_working_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty working folder and return its path."""
    path = folders.create_temp_folder(spark, _get_working_root(spark), purpose)
    _cleanup_folders.get([]).append(path)
    return path


def is_working_path(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is inside a working folder."""
    root = folders.qualify_path(spark, _get_working_root(spark))
    return folders.qualify_path(spark, path).startswith(f"{root}/")


def _get_working_root(spark: SparkSession) -> str:
    return f"{get_checkpoint_root(spark).rstrip('/')}/gridgauge"


def materialize(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `df` to a temporary Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the optimizer the table's
    actual size. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = create_working_folder(spark, purpose)
    df.write.options(**options).parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, purpose: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the values of `aggregates` observed during the write.

    The values may be None if `df` is empty.
    """
    metrics = {f"measure_{index}": expr for index, expr in enumerate(aggregates)}
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df, purpose), [
        observation.get.get(name) for name in metrics
    ]


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete the files behind a result of `materialize`. It must not be read afterwards."""
    folder = _materialized_paths.pop(materialized_df)
    folders.delete_temp_folder(materialized_df.sparkSession, folder)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Call `build_fn` and delete its intermediate working folders, keeping only the result's.

    `build_fn` must return a materialized DataFrame.
    """
    with cleaned_up(spark):
        materialized_df = build_fn()
        _cleanup_folders.get().remove(_materialized_paths[materialized_df])
    _cleanup_folders.get([]).append(_materialized_paths[materialized_df])
    return materialized_df


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Delete working folders created in the block on exit. Consume results inside the block."""
    created_folders: list[str] = []
    token = _cleanup_folders.set(created_folders)
    try:
        yield
    finally:
        _cleanup_folders.reset(token)
        for path in filter(folders.is_own, created_folders):
            folders.delete_temp_folder(spark, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
