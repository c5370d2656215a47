"""Bulk writes and renames of many small folders on executors, using `pyarrow.fs`.

Renames on the Spark driver are sequential, and without its native library Hadoop spawns a
process for every file and folder that it creates. Both cost milliseconds per folder.
"""

import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from gridgauge.sinks import folders, text

# Match Spark's escaping of partition values in folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_SEPARATOR = "\0"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI accepted by `FileSystem.from_uri`."""
    return quote(folders.qualify_path(spark, path), safe="/:@")


def write_partitioned_csv(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Lazily write the same output as `csv_writer(df).partitionBy(*partition_cols)`.

    Input partitions must be sorted by `partition_cols`. Evaluating the result writes the files and
    returns each file's relative `folder` and `n_rows`. Files are committed atomically under
    deterministic names, so task retries do not duplicate rows.
    """
    uri = to_arrow_uri(df.sparkSession, path)
    rows_per_file = text.ROWS_PER_FILE

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        written_files = []
        for (key, file_index), chunks in groupby(
            _pieces(batches, rows_per_file), itemgetter(0)
        ):
            folder = _partition_path(partition_cols, key)
            n_rows = 0
            fs.create_dir(f"{root}/{folder}")
            with fs.open_output_stream(temp_path) as output:
                for _, lines in chunks:
                    output.write(b"".join(lines.to_numpy(zero_copy_only=False)))
                    n_rows += len(lines)
            fs.move(
                temp_path,
                f"{root}/{folder}/part-{partition_id:05d}-c{file_index:03d}.csv",
            )
            written_files.append({"folder": folder, "n_rows": n_rows})
        if written_files:
            yield pa.RecordBatch.from_pylist(written_files)

    partition_values = (
        coalesce(col(name).cast("string"), lit("")) for name in partition_cols
    )
    key = concat_ws(_PARTITION_VALUE_SEPARATOR, *partition_values)
    line = text.csv_line(df.drop(*partition_cols).schema)
    keyed_lines_df = df.select(key.alias("key"), line.cast("binary").alias("line"))
    return keyed_lines_df.mapInArrow(write_partition, "folder string, n_rows long")


def move_all(names_df: DataFrame, source: str, target: str, new_name: Column) -> int:
    """Move each `name` under `source` to `new_name` under `target`, skipping existing targets.

    Returns the number of entries moved, including earlier moves, so task retries count the same.
    """
    spark = names_df.sparkSession
    source_uri = to_arrow_uri(spark, source)
    target_uri = to_arrow_uri(spark, target)

    def move_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, source_root = FileSystem.from_uri(source_uri)
        _, target_root = FileSystem.from_uri(target_uri)
        for batch in batches:
            pairs = zip(
                batch["name"].to_pylist(), batch["new_name"].to_pylist(), strict=True
            )
            moved = [
                _move(fs, f"{source_root}/{old}", f"{target_root}/{new}")
                for old, new in pairs
            ]
            yield pa.record_batch({"n_moved": [sum(moved)]})

    moves_df = names_df.select("name", new_name.alias("new_name"))
    partitioned_df = moves_df.repartition(spark.sparkContext.defaultParallelism, "name")
    return (
        partitioned_df.mapInArrow(move_entries, "n_moved long")
        .agg(F.sum("n_moved"))
        .first()[0]
        or 0
    )


def _pieces(
    batches: Iterator[pa.RecordBatch], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield chunks of lines, each tagged with its partition key and output file index."""
    current_key, n_seen = None, 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch["key"]), 0
        for key, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if key != current_key:
                current_key, n_seen = key, 0
            while start < end:
                file_index, rows_in_file = divmod(n_seen, rows_per_file)
                length = min(end - start, rows_per_file - rows_in_file)
                yield (key, file_index), batch["line"].slice(start, length)
                start, n_seen = start + length, n_seen + length


def _partition_path(partition_cols: Sequence[str], key: str) -> str:
    def escape_value(value: str) -> str:
        return (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _HIVE_DEFAULT_PARTITION
        )

    values = key.split(_PARTITION_VALUE_SEPARATOR, len(partition_cols) - 1)
    return "/".join(
        f"{name}={escape_value(value)}"
        for name, value in zip(partition_cols, values, strict=True)
    )


def _move(fs: FileSystem, source: str, target: str) -> bool:
    file_infos = fs.get_file_info([source, target, _checksum_path(source)])
    source_exists, target_exists, has_checksum = (
        info.type != FileType.NotFound for info in file_infos
    )
    if target_exists or not source_exists:
        return target_exists and not source_exists
    fs.create_dir(dirname(target))
    fs.move(source, target)
    if has_checksum:
        fs.move(_checksum_path(source), _checksum_path(target))
    return True


def _checksum_path(path: str) -> str:
    """Return the path of Hadoop's `.crc` checksum for a plain file on mounted storage."""
    return f"{dirname(path)}/.{basename(path)}.crc"
