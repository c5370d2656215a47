"""Tables and files in the storage that all executors share."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from gridgauge.sinks.workspace import materialize_with_cleanup, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def resolve_filesystem(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and inner path by which a task reaches a fully qualified Spark path."""
    return pyarrow.fs.FileSystem.from_uri(quote(qualified_path, safe="/:@"))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark free a write's shuffle files when it ends, not at a later garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute `df` into a compact working table that outlives any executor, and read that."""
    with shuffles_released(df.sparkSession):
        return materialize(df, purpose, compression="zstd")


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store its result and remove the working tables that it made on the way."""

    @wraps(step)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        purpose = step.__name__.lstrip("_")
        return materialize_with_cleanup(
            rows.sparkSession, lambda: stored(step(rows, *args, **options), purpose)
        )

    return run
