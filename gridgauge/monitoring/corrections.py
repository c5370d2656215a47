"""Correct the history for late samples that arrived after their windows were archived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when

from gridgauge.functions.times import TimestampLike, timestamp_lit
from gridgauge.functions.windows import window_name
from gridgauge.history.points import POINT_KEY
from gridgauge.monitoring.export import Exporter
from gridgauge.operators.grids import RangeGrid
from gridgauge.operators.joins import is_broadcastable, broadcast_or_salted_join
from gridgauge.operators.sizing import join_by_key
from gridgauge.operators.versions import INSERTED, KEPT, UPDATED
from gridgauge.schemas import HISTORY
from gridgauge.sinks.tables import KeyedTable, append_batch
from gridgauge.sinks.workspace import cleaned_up, materialize

# Relative tolerance, well above the floating-point error from summing in a different order.
_VALUE_TOLERANCE = 1e-6


def compute_late_corrections(
    samples: DataFrame,
    exporter: Exporter,
    closed_until: TimestampLike,
    grace_seconds: int,
) -> DataFrame:
    """Return corrected history rows for points that late samples left missing or stale.

    Only closed windows affected by a late sample, directly or via lookback, are recomputed and read.
    """
    is_late = ~exporter.is_in_time(col("range_start"), grace_seconds)
    affected = exporter.windows_reached(
        samples, is_late & (col("range_end") <= timestamp_lit(closed_until))
    )
    windows = materialize(affected, "late_windows")
    window_names = windows.select(
        window_name("range_start", "range_end").alias("window_name")
    )
    # Filtering on the window name enables dynamic partition pruning in the join.
    window_names = window_names.where(col("window_name") > "")
    archived = exporter.archive.read()
    published = broadcast_or_salted_join(
        archived, window_names, ["window_name"], POINT_KEY, "semi"
    )

    value = col("valor")
    old_value = col("published")
    exceeds_tolerance = F.abs(value - old_value) > _VALUE_TOLERANCE * greatest(
        F.abs(value), lit(1.0)
    )
    recomputed = exporter.history(samples, RangeGrid(windows))
    published = published.select(*POINT_KEY, value.alias("published"))
    # Both sides cover the same windows, so they are roughly the same size.
    return (
        join_by_key(recomputed, published, POINT_KEY, "left", 2 * published.count())
        .where(old_value.isNull() | ((value != old_value) & exceeds_tolerance))
        .select(HISTORY.names)
    )


def backfill_late_samples(
    samples: DataFrame,
    exporter: Exporter,
    history: KeyedTable,
    closed_until: TimestampLike,
    grace_seconds: int,
    batch_id: str,
) -> DataFrame:
    """Upsert late corrections into `history` and return it with `outcome` and `previous_valor`.

    The archive is never modified. Corrections and the values they replace are first appended to a
    change log next to the table, once per `batch_id`, so rerunning a batch is idempotent.
    """
    keys = list(POINT_KEY)
    with cleaned_up(samples.sparkSession):
        corrections = compute_late_corrections(
            samples, exporter, closed_until, grace_seconds
        )
        corrections = materialize(corrections, "corrections")
        previous_value = col("valor").alias("previous_valor")
        existing = history.read_near(corrections).select(*keys, previous_value)
        n_rows = corrections.count() + existing.count()
        with_previous = join_by_key(corrections, existing, keys, "left", n_rows)
        change_log = append_batch(
            with_previous, f"{history.path}_corrections", batch_id
        )
    history.merge(change_log.select(HISTORY.names), batch_id)

    outcome = when(col("previous_valor").isNull(), INSERTED).otherwise(UPDATED)
    changes = change_log.select(*keys, outcome.alias("outcome"), "previous_valor")
    current = history.read()
    if is_broadcastable(changes):
        annotated = current.join(broadcast(changes), keys, "left")
    else:
        annotated = join_by_key(
            current, changes, keys, "left", current.count() + changes.count()
        )
    return annotated.fillna({"outcome": KEPT})
