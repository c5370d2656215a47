"""Helpers for running NumPy and Arrow code over a DataFrame in size-bounded chunks of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgauge.llm.arrays import lengths_to_offsets, run_offsets

# Intermediate arrays take roughly 20 times as much memory as the input text.
CHUNK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 32

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]
Batches = Iterable[pa.RecordBatch]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def text_bytes() -> Column:
    """Return the byte size of `text`, plus a per-row overhead so that empty rows also count."""
    return octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES


def total_bytes(docs: DataFrame) -> int:
    """Return the sum of `text_bytes` over all rows."""
    return docs.agg(F.sum(text_bytes())).first()[0] or 0


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' PYTHONPATH, as it may not be installed."""
    environment = spark.sparkContext.environment
    source_root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, source_root]))


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds record batches for a DDL schema. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))))
        arrays = [
            to_arrow_array(columns.get(field.name, nulls), field.type)
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split a column into chunks of about `chunk_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return list(map(slice, boundaries, boundaries[1:]))


def iter_chunks(batches: Batches, col_name: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into chunks bounded by the byte size of column `col_name`."""
    for batch in batches:
        for row_slice in chunk_slices(batch[col_name]):
            yield batch[row_slice]


def iter_rows(batches: Batches, *col_names: str) -> Iterator[tuple]:
    """Yield the selected columns of each row as a tuple of Python values."""
    for batch in batches:
        for start in range(0, len(batch), 512):
            yield from zip(
                *(batch[name].slice(start, 512).to_pylist() for name in col_names)
            )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to values."""
    add_package_to_worker_path(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def apply(batches):
        return map(build_batch, func(batches))

    return df.mapInArrow(apply, schema)


def transform_column(
    df: DataFrame, col_name: str, transform: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace `col_name` with the columns from `transform`, overwriting any with the same names.

    Results are streamed from Python one chunk at a time, so they can be much larger than the input.
    """
    build_batch = make_batch_builder(schema)
    new_fields = StructType.fromDDL(schema)
    input_df = df.drop(*new_fields.names)
    passthrough_fields = input_df.drop(col_name).schema
    add_package_to_worker_path(df.sparkSession)

    def apply(batches):
        for chunk in iter_chunks(batches, col_name):
            columns = (
                chunk.drop_columns(col_name).columns
                + build_batch(transform(chunk[col_name])).columns
            )
            yield pa.record_batch(columns, passthrough_fields.names + new_fields.names)

    return input_df.mapInArrow(apply, StructType([*passthrough_fields, *new_fields]))


def build_text_metric_columns(
    spark: SparkSession,
    metric_fn: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Build the columns that `metric_fn` computes from `text`, using a single Arrow UDF."""
    add_package_to_worker_path(spark)
    build_batch = make_batch_builder(schema)
    return_type = StructType.fromDDL(schema)

    @arrow_udf(return_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        row_slices = chunk_slices(texts, chunk_bytes) or [slice(0)]
        return pa.concat_arrays(
            [
                build_batch(metric_fn(texts[row_slice])).to_struct_array()
                for row_slice in row_slices
            ]
        )

    metrics = measure_texts(text_or_empty())
    return {name: metrics[name] for name in return_type.names}


def with_text_metrics(
    docs: DataFrame, metric_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns from `build_text_metric_columns`, overwriting any with the same names."""
    return docs.withColumns(
        build_text_metric_columns(docs.sparkSession, metric_fn, schema)
    )
