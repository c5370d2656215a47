"""Skew-resistant joins that check a side's size before broadcasting it and split hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    unix_micros,
    when,
)

from gridgauge.functions.times import MICROS_PER_SECOND, floor_to_multiple
from gridgauge.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_MAX_SALT_BUCKETS = 256


def estimate_row_bytes(df: DataFrame) -> Column:
    """Conservatively estimate the size of a row of `df` in a join's hash table, including nested values."""
    return octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES


def is_broadcastable(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Return whether `df` is small enough to broadcast. Scans `df` unless `n_bytes` gives a known bound."""
    if n_bytes is None:
        n_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` passes `is_broadcastable`; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_broadcastable(df, n_bytes) else df


def attach_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Column,
    n_bytes: int | None = None,
) -> DataFrame:
    """Inner-join a large, possibly skewed `rows` table to a `lookup` with few rows per key.

    A small lookup is broadcast. A large one is replicated once per distinct value of `salt`, an
    expression over `rows`, within each key, so only large keys incur the cost of salting.
    """
    if is_broadcastable(lookup, n_bytes):
        return rows.join(broadcast(lookup), list(keys))
    salted_rows = rows.withColumn("_salt", salt)
    replicated_lookup = (
        salted_rows.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    n_bytes: int | None = None,
) -> DataFrame:
    """Join on keys, such as time chunks or metrics, that each have too many `rows` for one task.

    A small lookup is broadcast. Otherwise the join key is salted with a hash bucket of `salt_cols`,
    and the lookup is replicated to every bucket.
    """
    if is_broadcastable(lookup, n_bytes):
        return rows.join(broadcast(lookup), list(keys), how)
    n_buckets = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALT_BUCKETS)
    salted_rows = rows.withColumn("_bucket", pmod(F.hash(*salt_cols), lit(n_buckets)))
    replicated_lookup = lookup.withColumn(
        "_bucket", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_bucket"], how).drop("_bucket")


def repartition_for_self_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop null keys and repartition so an aggregation by `keys` and the join back to it share a shuffle.

    The join would add not-null filters to only one of its two branches, which prevents exchange
    reuse. Applying the filters up front keeps the branches identical.
    """
    for key in keys:
        df = df.where(col(key).isNotNull())
    return df.repartition(*keys)


def overlapping_chunk_starts(
    micros: Column, lookback_seconds: int, chunk_seconds: int
) -> Column:
    """Return the start times, in microseconds, of the chunks that overlap `[micros, micros + lookback)`.

    Replicating a row to each of them lets every chunk evaluate lookbacks of that length independently.
    """
    width = chunk_seconds * MICROS_PER_SECOND
    return sequence(
        floor_to_multiple(micros, width),
        micros + (lookback_seconds * MICROS_PER_SECOND - 1),
        lit(width),
    )


def asof_join(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    lookback_seconds: int,
    chunk_seconds: int = 900,
) -> DataFrame:
    """As-of join each probe row to the latest `value` for its key in `(time - lookback, time]`.

    The value is null if no point matches. Points must be unique per key and time, with non-null
    values. Both sides are unioned and sorted within each time chunk, which avoids a range join
    and distributes a long series across many tasks.
    """
    micros = unix_micros(time)
    chunked_probes = probes.withColumn(
        "_chunk", floor_to_multiple(micros, chunk_seconds * MICROS_PER_SECOND)
    )
    chunked_points = points.select(
        *keys,
        time,
        struct(micros.alias("micros"), col(value).alias("value")).alias("_point"),
        explode(
            overlapping_chunk_starts(micros, lookback_seconds, chunk_seconds)
        ).alias("_chunk"),
    )
    is_probe = col("_point").isNull()
    latest = col("_latest")
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(time, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_lookback = (
        micros - latest["micros"] < lookback_seconds * MICROS_PER_SECOND
    )
    return (
        chunked_probes.unionByName(chunked_points, allowMissingColumns=True)
        .withColumn("_latest", last("_point", ignorenulls=True).over(running_window))
        .where(is_probe)
        .select(*probes.columns, when(is_within_lookback, latest["value"]).alias(value))
    )
