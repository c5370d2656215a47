"""Holt's linear exponential smoothing, computed in parallel.

Each observation updates the (level, trend) state by an affine transform. Composition is
associative, so the transforms are aggregated in two stages: per key and day, then per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct

from gridgauge.functions.times import DAY, bucket_start

# A transform maps (level, trend) to (ll * level + lt * trend + l, tl * level + tt * trend + t).
_IDENTITY_TRANSFORM_SQL = (
    "struct(1D AS ll, 0D AS lt, 0D AS l, 0D AS tl, 1D AS tt, 0D AS t)"
)
_COMPOSE_TRANSFORMS_SQL = """struct(
    b.ll * a.ll + b.lt * a.tl AS ll, b.ll * a.lt + b.lt * a.tt AS lt,
    b.ll * a.l + b.lt * a.t + b.l AS l,
    b.tl * a.ll + b.tt * a.tl AS tl, b.tl * a.lt + b.tt * a.tt AS tt,
    b.tl * a.l + b.tt * a.t + b.t AS t)"""


def smooth_level_and_trend(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    alpha: float,
    beta: float,
) -> DataFrame:
    """Return each key's final `level` and per-step `trend`, with `n_steps` and `last_at`.

    Input granularity must be one minute or coarser, so a key has at most 1,440 rows per day. Each
    row counts as one step, regardless of time gaps. The level is initialized to the first value
    and the trend to zero; `alpha` and `beta` are their respective smoothing factors.
    """
    if not (0 < alpha <= 1 and 0 <= beta <= 1):
        raise ValueError("alpha must lie in (0, 1] and beta in [0, 1]")
    observed = col(value_col)
    step_transform = struct(
        lit(1.0 - alpha).alias("ll"),
        lit(1.0 - alpha).alias("lt"),
        (alpha * observed).alias("l"),
        lit(-1.0 * alpha * beta).alias("tl"),
        lit(1.0 - alpha * beta).alias("tt"),
        (alpha * beta * observed).alias("t"),
    )
    steps_df = df.select(
        *keys,
        col(time_col).alias("last_at"),
        lit(1).alias("n_steps"),
        observed.alias("opening"),
        step_transform.alias("step"),
    )
    daily_df = steps_df.groupBy(*keys, bucket_start("last_at", DAY).alias("day")).agg(
        *_composition_aggregates()
    )
    return (
        daily_df.groupBy(*keys)
        .agg(*_composition_aggregates())
        .select(
            *keys,
            "n_steps",
            "last_at",
            expr("step.ll * opening + step.l AS level"),
            expr("step.tl * opening + step.t AS trend"),
        )
    )


def _composition_aggregates() -> list[Column]:
    sorted_steps_sql = "sort_array(collect_list(struct(last_at, step))).step"
    return [
        expr(
            f"aggregate({sorted_steps_sql}, {_IDENTITY_TRANSFORM_SQL}, (a, b) -> {_COMPOSE_TRANSFORMS_SQL})"
        ).alias("step"),
        min_by("opening", "last_at").alias("opening"),
        F.sum("n_steps").alias("n_steps"),
        F.max("last_at").alias("last_at"),
    ]
