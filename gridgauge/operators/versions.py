"""Deduplication and upserts for versioned rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from gridgauge.operators.sizing import join_by_key

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"

MAX_HELD_BYTES = 64 << 20


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the `order_by` and `values` columns of each key's latest record by `order_by`.

    `order_by` must be non-null and unique within a key. This uses an aggregate instead of a window,
    so a key with millions of versions is reduced to one row per task before the shuffle.
    """
    output_cols = [*order_by, *values]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    if len(order_by) == 1:
        # Without a struct in the buffer, numeric columns stay in Spark's fast hash aggregate.
        latest_aggs = [max_by(name, order_by[0]).alias(name) for name in output_cols]
        return df.groupBy(*keys).agg(*latest_aggs, *count_aggs)
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*output_cols)).alias("_winner"), *count_aggs
    )
    return latest_df.select(*keys, "_winner.*", *([count_as] if count_as else []))


def drop_superseded(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Partially deduplicate each partition, keeping each key's latest row by `order_by`.

    Works on batch and streaming DataFrames. Apply it before a max-of-struct aggregate, for which
    Spark sorts entire input splits. Each task buffers about `MAX_HELD_BYTES` and flushes when the
    deduplicated rows exceed half of that, so a key may be emitted more than once. The `order_by`
    columns must not contain NaN.
    """
    keys, sort_keys, max_bytes = (
        list(keys),
        [(name, "ascending") for name in order_by],
        MAX_HELD_BYTES,
    )

    def deduplicate_batches(batches: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(batches)
        sorted_indices = pc.sort_indices(table, sort_keys, null_placement="at_start")
        ranks = table.select(keys).append_column(
            "_rank", pc.sort_indices(sorted_indices)
        )
        max_ranks = ranks.group_by(keys, use_threads=False).aggregate(
            [("_rank", "max")]
        )
        return table.take(sorted_indices.take(max_ranks["_rank_max"]))

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes > max_bytes:
                deduplicated = deduplicate_batches(buffer)
                buffer = deduplicated.to_batches()
                n_bytes = deduplicated.nbytes
                if n_bytes > max_bytes // 2:
                    yield from buffer
                    buffer, n_bytes = [], 0
        if buffer:
            yield from deduplicate_batches(buffer).to_batches()

    return df.mapInArrow(deduplicate_partition, df.schema)


def upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    n_rows: int = 0,
) -> DataFrame:
    """Upsert the source's `values` into the target, including nulls, and add an `outcome` column.

    Keys must be unique and non-null on each side. `outcome` is `inserted`, `updated`, `unchanged`
    or, for a key found only in `target_df`, `kept`. Other columns of `target_df` pass through.
    `n_rows`, the combined row count of both sides, sets the number of tasks if it is known.
    """
    values_struct = struct(*values)
    join_inputs = target_df.withColumn("_old", values_struct), source_df.select(
        *keys, values_struct.alias("_new")
    )
    joined_df = join_by_key(*join_inputs, keys, "full", n_rows)
    old, new = col("_old"), col("_new")
    outcome = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), KEPT)
        .when(old.eqNullSafe(new), UNCHANGED)
        .otherwise(UPDATED)
    )
    merged_values = {name: coalesce(new, old)[name] for name in values}
    return joined_df.withColumns({**merged_values, "outcome": outcome}).drop(
        "_old", "_new"
    )
