"""Validation and deduplication of the metric history.

Manual exports overlap the regular windows, so the archive may contain several values per timestamp,
service and metric. A point is the last valid value, ordered by file and line. Invalid rows are
filtered out first, so a later missing value never replaces an earlier valid one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, max_by

from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import MINUTE, bucket_start
from gridgauge.operators.sizing import repartition_by_key
from gridgauge.operators.versions import get_latest_records

POINT_KEY = ("instante", "contenedor", "metrica")
READ_ORDER = ("file_name", "line_id")


def is_valid_point() -> Column:
    """Return whether a history row has a timestamp, service, metric and finite value; never null."""
    not_null_checks = [col(name).isNotNull() for name in (*POINT_KEY, "valor")]
    return reduce(and_, [*not_null_checks, is_finite("valor")])


def deduplicate_points(
    history: DataFrame,
    value_columns: Sequence[str] = ("valor",),
    count_as: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the latest valid record per `POINT_KEY`, with its file, line and `value_columns`.

    Most points have no duplicates, so sorting whole input splits would barely reduce the shuffle.
    Large inputs are repartitioned first. Triggers a count unless `n_rows` gives a known bound.
    """
    n_rows = history.count() if n_rows is None else n_rows
    valid_rows = repartition_by_key(history.where(is_valid_point()), POINT_KEY, n_rows)
    return get_latest_records(
        valid_rows, POINT_KEY, READ_ORDER, value_columns, count_as
    )


def get_metric_points(
    history: DataFrame, metric: str, count_as: str | None = None
) -> DataFrame:
    """Return one metric's deduplicated points: `instante`, `contenedor`, `valor`, file and line."""
    valid_rows = history.where(is_valid_point() & (col("metrica") == metric))
    return get_latest_records(
        valid_rows, ["instante", "contenedor"], READ_ORDER, ["valor"], count_as
    )


def compute_minute_means(
    points: DataFrame, keys: Sequence[str] = ("contenedor",)
) -> DataFrame:
    """Compute the `mean` and last value (`closing`) per key and `minute_start`."""
    return points.groupBy(
        *keys, bucket_start("instante", MINUTE).alias("minute_start")
    ).agg(avg("valor").alias("mean"), max_by("valor", "instante").alias("closing"))
