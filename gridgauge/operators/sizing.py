"""Size shuffle partitions by row count.

Spark sizes partitions by compressed bytes. Metric rows compress so well that such a partition holds
millions of them, and sorting them takes many times their stored size in memory. Each function takes
`n_rows`, an approximate upper bound on the row count, and defers to Spark for small inputs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition a large input so later aggregations, windows and joins on `keys` need no shuffle."""
    n_partitions = estimate_partition_count(df, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    """Range-partition and sort so a large output directory gets many writers and each file a narrow range."""
    n_partitions = estimate_partition_count(df, n_rows)
    partitioned = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned.sortWithinPartitions(*order_by)


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Join two DataFrames that have few rows per key and `n_rows` rows in total."""
    return repartition_by_key(left, keys, n_rows).join(
        repartition_by_key(right, keys, n_rows), list(keys), how
    )


def estimate_partition_count(df: DataFrame, n_rows: int) -> int | None:
    """Return the partition count for `n_rows` rows, or None if the input is small enough to defer to Spark."""
    if n_rows <= ROWS_PER_TASK:
        return None
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_rows / ROWS_PER_TASK))
