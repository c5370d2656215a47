"""Atomic publishing: write to a hidden staging folder, then rename it into place.

Existing data is never permanently deleted. A replaced folder is moved under `_retired` in the
same parent, where it is hidden from readers and can be restored. Each folder must have a single
writer at a time, on a file system that supports atomic folder renames.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, lit

from gridgauge.sinks import bulk, folders

Writer = Callable[[str], None]

_READY, _RETIRED = "_ready", "_retired"

# Up to this many renames are faster on the driver than launching a Spark job.
_MAX_DRIVER_RENAMES = 32


def write_once(spark: SparkSession, path: str, write: Writer) -> bool:
    """Publish the output of `write` at `path`. Skip the write and return False if `path` exists."""
    if folders.exists(spark, path):
        return False
    with staged(spark, folders.split_path(spark, path)[0], write) as output_path:
        folders.move(spark, output_path, path)
    return True


def replace(spark: SparkSession, path: str, write: Writer) -> None:
    """Publish the output of `write` at `path`, soft-deleting any previous version."""
    parent, name = folders.split_path(spark, path)
    recover_pending_replacements(spark, parent)
    with staged(spark, parent, write) as output_path:
        _swap_in_output(spark, output_path, parent, name)


def replace_subfolders(
    spark: SparkSession, parent: str, write: Writer, strip_prefix: str = ""
) -> None:
    """Publish each subfolder that `write` produces under `parent`, leaving the others unchanged."""
    recover_pending_replacements(spark, parent)
    with staged(spark, parent, write) as output_path:
        for name in folders.list_names(spark, output_path):
            _swap_in_output(
                spark, f"{output_path}/{name}", parent, name.removeprefix(strip_prefix)
            )


def recover_pending_replacements(spark: SparkSession, parent: str) -> None:
    """Complete any replacement in `parent` interrupted after soft-deleting the old version."""
    for name in folders.list_names(spark, f"{parent}/{_READY}"):
        if not folders.exists(spark, f"{parent}/{name}"):
            _promote_staged(spark, parent, name)


@contextmanager
def staged(spark: SparkSession, parent: str, write: Writer) -> Iterator[str]:
    """Stage the output of `write` and yield its path. Anything not moved is deleted on exit."""
    with staging_folder(spark, parent) as staging_path:
        write(f"{staging_path}/output")
        yield f"{staging_path}/output"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder in `parent` and delete it on exit."""
    staging_path = folders.create_temp_folder(spark, parent, "_staging")
    try:
        yield staging_path
    finally:
        folders.delete_temp_folder(spark, staging_path)


def _swap_in_output(
    spark: SparkSession, output_path: str, parent: str, name: str
) -> None:
    target_path = f"{parent}/{name}"
    ready_path = f"{parent}/{_READY}/{name}"
    if not folders.exists(spark, target_path):
        folders.move(spark, output_path, target_path)
        return
    if folders.exists(spark, ready_path):
        folders.move(
            spark, ready_path, f"{_soft_delete_path(parent, name)}-unpublished"
        )
    folders.move(spark, output_path, ready_path)
    soft_delete(spark, parent, name)
    _promote_staged(spark, parent, name)


def soft_delete(spark: SparkSession, parent: str, name: str) -> None:
    """Hide an entry from readers by moving it under `_retired`."""
    folders.move(spark, f"{parent}/{name}", _soft_delete_path(parent, name))


def soft_delete_all(spark: SparkSession, parent: str, names: Collection[str]) -> None:
    """Soft-delete multiple entries, distributing large batches of renames across executors."""
    if len(names) <= _MAX_DRIVER_RENAMES:
        for name in names:
            soft_delete(spark, parent, name)
        return
    names_df = spark.createDataFrame(pa.table({"name": list(names)}))
    new_name = concat("name", lit(f"/{_new_version_id()}"))
    bulk.move_all(names_df, parent, f"{parent}/{_RETIRED}", new_name)


def _soft_delete_path(parent: str, name: str) -> str:
    return f"{parent}/{_RETIRED}/{name}/{_new_version_id()}"


def _new_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"


def _promote_staged(spark: SparkSession, parent: str, name: str) -> None:
    ready_path = f"{parent}/{_READY}/{name}"
    try:
        folders.move(spark, ready_path, f"{parent}/{name}")
    except OSError:
        # A concurrent reader may have already moved it via `recover_pending_replacements`.
        if folders.exists(spark, ready_path):
            raise
