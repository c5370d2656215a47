"""Sorts, running sums, row numbers and top-k that never process a whole table or key in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, spark_partition_id, zeroifnull

from gridgauge.operators.joins import repartition_for_self_join
from gridgauge.sinks.workspace import materialize


def sort_with_salt(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort like `orderBy`, salting with the source partition ID to split large groups of tied rows."""
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each key, with a 1-based row number in `place`.

    Spark applies the limit within each task before the shuffle, so hot keys stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def add_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add each key's running sums as `<name>`, and its totals as `<name>_total`.

    `block` splits a key's rows into consecutive blocks of bounded size. Rows are summed within
    their block, so the per-key window sorts only one row per block. Keys must be non-null.
    """
    block_keys = [*keys, "_block"]
    rows = repartition_for_self_join(df.withColumn("_block", block), block_keys)
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    block_totals = rows.groupBy(*block_keys).agg(
        *(F.sum(term).alias(name) for name, term in sums.items())
    )
    offsets = block_totals.select(
        *block_keys,
        *(F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in sums),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sums),
    )
    return (
        rows.withColumns(
            {name: F.sum(term).over(running_window) for name, term in sums.items()}
        )
        .join(offsets, block_keys)
        .withColumns({name: col(name) + zeroifnull(f"_before_{name}") for name in sums})
        .drop("_block", *(f"_before_{name}" for name in sums))
    )


def running_total(
    df: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the global running sum of an integer `amount`, ordered by `order_by`.

    The rows are range-partitioned and materialized to keep the partition boundaries stable. Each
    partition is then summed by its own task, offset by the total of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    # Collects only one total per shuffle partition.
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    n_partitions = max(totals, default=0) + 1
    ordered_totals = (totals.get(index, 0) for index in range(n_partitions - 1))
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(ordered_totals, initial=0))})"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = get(offsets, "_range") + F.sum(amount).over(running_window)
    return (
        partitioned.repartitionById(n_partitions, "_range")
        .withColumn(output_col, running_sum)
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start_after: int = 0
) -> DataFrame:
    """Add consecutive row numbers, ordered by `order_by` and starting at `start_after + 1`."""
    numbered = running_total(df, order_by, lit(1), output_col)
    return numbered.withColumn(output_col, col(output_col) + start_after)
