"""Deterministic range partitioning of documents by id, balanced by text size.

Spark's built-in range partitioning balances row counts, not bytes, and resamples for every job.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from gridgauge.llm.arrays import lengths_to_offsets, run_offsets
from gridgauge.llm.tasks import text_bytes
from gridgauge.session import get_shuffle_partitions
from gridgauge.sinks.workspace import cleaned_up, materialize_with_metrics

# The sample contains no text and only affects partition balance.
_SAMPLES_PER_RANGE, _MOST_SAMPLES = 256, 1_000_000


def _sample_range_boundaries(keyed_df: DataFrame, least_bytes: int) -> list[list]:
    """Return the starting `place` of each range after the first, from a size-weighted hash sample."""
    spark = keyed_df.sparkSession
    sizes_df = keyed_df.groupBy("place").agg(F.sum(text_bytes()).alias("n_bytes"))
    with cleaned_up(spark):
        sizes_df, (total_bytes,) = materialize_with_metrics(
            sizes_df, "sizes", F.sum("n_bytes")
        )
        n_partitions = min(
            get_shuffle_partitions(spark), (total_bytes or 0) // least_bytes + 1
        )
        if n_partitions == 1:
            return []
        bytes_per_sample = lit(
            total_bytes // min(n_partitions * _SAMPLES_PER_RANGE, _MOST_SAMPLES) + 1
        )
        sampled_df = sizes_df.where(
            pmod(xxhash64(F.slice("place", 1, 2)), bytes_per_sample) < col("n_bytes")
        )
        sample = sampled_df.select(
            "place", greatest("n_bytes", bytes_per_sample).alias("weight")
        ).collect()

    sample.sort(key=lambda row: (row.place[0] is not None, row.place))
    offsets = lengths_to_offsets([row.weight for row in sample])
    partition_ids = (offsets[:-1] / offsets[-1] * n_partitions).astype(np.int64)
    return [sample[start].place for start in run_offsets(partition_ids)[1:-1]]


def _search_sorted(boundaries: list[list], sort_key: Column) -> Column:
    """Count the ascending `boundaries` less than or equal to `sort_key` using binary search."""
    boundaries_col = from_json(lit(json.dumps(boundaries)), "array<array<long>>")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(boundaries_col, count + stride - 1) <= sort_key, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def range_partition_and_sort(df: DataFrame, least_bytes: int) -> DataFrame:
    """Range-partition `doc_id` and `text` rows in one shuffle, sorting by id and then text hash.

    Null ids sort first. The number of ranges is the shuffle partition count, capped at
    `total_bytes // least_bytes + 1`, where `total_bytes` is the total text size.
    """
    sort_cols = ["doc_id", xxhash64("text")]
    # Include the source partition id so that a heavily duplicated row can span several ranges.
    keyed_df = df.withColumn("place", array(*sort_cols, spark_partition_id()))
    boundaries = _sample_range_boundaries(keyed_df, least_bytes)
    assigned_df = keyed_df.select(
        "doc_id", "text", _search_sorted(boundaries, col("place")).alias("range")
    )
    return assigned_df.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions(*sort_cols)
