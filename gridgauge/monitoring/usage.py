"""Resample and aggregate raw gauges and counters into regular per-service time series."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from gridgauge import schemas
from gridgauge.functions.labels import (
    SERIES_ID_COLUMNS,
    series_id,
    format_series_labels,
    service,
    service_matches,
)
from gridgauge.functions.numbers import is_finite
from gridgauge.functions.times import bucket_start
from gridgauge.functions.windows import WINDOW_SECONDS
from gridgauge.operators.grids import CHUNK_SECONDS, EVERY_SECOND, Grid
from gridgauge.operators.joins import broadcast_or_salted_join
from gridgauge.operators.resample import (
    COUNTER_INCREASE_SQL,
    counter_rate,
    compute_gauges_and_rates,
    resample_last,
)
from gridgauge.operators.sequences import with_previous

DEFAULT_SERVICES = r"(core|db|query|store|worker)(-[0-9]+)?"

GAUGE, COUNTER = "gauge", "counter"

MetricSource = tuple[str, str]


@dataclass(frozen=True)
class MetricSpec:
    """Definition of a history metric: the sum of a service's `metric_name` series, scaled by `factor`.

    A gauge contributes its latest value and a counter its per-second rate.
    """

    metrica: str
    unidad: str
    metric_name: str
    metric_kind: str
    factor: float = 1.0

    @property
    def source(self) -> MetricSource:
        """The name and kind of the raw metric to evaluate. Several specs may share a source."""
        return self.metric_name, self.metric_kind


MEMORY = MetricSpec(
    schemas.MEMORY,
    schemas.MEMORY_UNIT,
    "container_memory_usage_bytes",
    GAUGE,
    1 / 1_048_576,
)
CPU = MetricSpec(
    schemas.CPU, schemas.CPU_UNIT, "container_cpu_usage_seconds_total", COUNTER, 100.0
)
NETWORK_RECEIVED = MetricSpec(
    "network_received", "bytes/s", "container_network_receive_bytes_total", COUNTER
)
NETWORK_SENT = MetricSpec(
    "network_sent", "bytes/s", "container_network_transmit_bytes_total", COUNTER
)


def select_samples(
    samples: DataFrame, metric_names: Iterable[str], service_pattern: str | None = None
) -> DataFrame:
    """Filter samples by metric name and service pattern. A pattern of None keeps all services."""
    selected = samples.where(col("metric_name").isin(sorted(set(metric_names))))
    return (
        selected
        if service_pattern is None
        else selected.where(service_matches(service_pattern))
    )


def build_history(
    samples: DataFrame,
    specs: Sequence[MetricSpec],
    grid: Grid = EVERY_SECOND,
    service_pattern: str | None = None,
) -> DataFrame:
    """Evaluate metrics on a grid, returning the grid's labels followed by the five history columns.

    Rates are computed per series before summing, because summing counters would hide resets.
    Specs that share a source are evaluated once, and specs of unknown kinds produce no rows.
    """
    sources = _get_distinct_sources(specs)
    if not sources:
        return build_history(samples, [MEMORY], grid).limit(0)

    def spec_to_struct(spec: MetricSpec) -> Column:
        fields = {
            "metrica": spec.metrica,
            "unidad": spec.unidad,
            "factor": float(spec.factor),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    spec_arrays = [
        array(*(spec_to_struct(spec) for spec in specs if spec.source == source))
        for source in sources
    ]
    return (
        _evaluate_sources(samples, sources, grid, service_pattern)
        .groupBy(*grid.labels, "instante", "contenedor", "source")
        .agg(F.sum("value").alias("total"))
        .select("*", inline(get(array(*spec_arrays), "source")))
        .withColumn("valor", expr("total * factor"))
        .select(*grid.labels, *schemas.HISTORY.names)
    )


def build_history_from_definitions(
    samples: DataFrame, definitions: DataFrame, grid: Grid = EVERY_SECOND
) -> DataFrame:
    """Like `build_history`, but for all services and an arbitrarily large table of `MetricSpec` rows.

    Only the distinct sources are joined to the samples; the definitions are joined after aggregation.
    """
    source_keys = ["metric_name", "counts_up"]
    specs = definitions.where(col("metric_kind").isin(GAUGE, COUNTER)).select(
        *schemas.METRIC_SPECS.names, (col("metric_kind") == COUNTER).alias("counts_up")
    )
    series = _with_series_id(samples).select(
        *SERIES_ID_COLUMNS, "contenedor", "metric_name", "ts", "value"
    )
    sources = specs.select(source_keys).distinct()
    matched = broadcast_or_salted_join(
        series, sources, ["metric_name"], [*SERIES_ID_COLUMNS, "ts"]
    )
    totals = (
        compute_gauges_and_rates(
            matched,
            [*SERIES_ID_COLUMNS, "contenedor", *source_keys],
            grid,
            col("counts_up"),
        )
        .groupBy(*grid.labels, "instante", "contenedor", *source_keys)
        .agg(F.sum("value").alias("total"))
    )
    return (
        broadcast_or_salted_join(totals, specs, source_keys, ["instante", "contenedor"])
        .withColumn("valor", expr("total * factor"))
        .select(*grid.labels, *schemas.HISTORY.names)
    )


def build_panel(
    samples: DataFrame,
    grid: Grid = EVERY_SECOND,
    service_pattern: str | None = DEFAULT_SERVICES,
    **column_specs: MetricSpec,
) -> DataFrame:
    """Build a dashboard panel with one row per time and service and one column per named metric."""
    sources = _get_distinct_sources(column_specs.values())

    def aggregate_metric(spec: MetricSpec) -> Column:
        return (
            expr(f"sum(IF(source = {sources.index(spec.source)}, value, NULL))")
            * spec.factor
        )

    return (
        _evaluate_sources(samples, sources, grid, service_pattern)
        .groupBy(*grid.labels, "instante", "contenedor")
        .agg(
            *(aggregate_metric(spec).alias(name) for name, spec in column_specs.items())
        )
    )


def resample_gauge_series(
    samples: DataFrame, metric_name: str, grid: Grid = EVERY_SECOND
) -> DataFrame:
    """Forward-fill each series of a gauge onto a grid, keeping the source sample's timestamp and value."""
    resampled = resample_last(
        _select_with_series_text(samples, metric_name), ["series"], grid
    )
    return resampled.withColumnsRenamed({"ts": "sample_ts", "value": "sample_value"})


def compute_series_rates(
    samples: DataFrame, metric_name: str, grid: Grid = EVERY_SECOND
) -> DataFrame:
    """Compute the trailing one-minute rate of each series of a counter on a grid."""
    rates = counter_rate(
        _select_with_series_text(samples, metric_name), ["series"], grid
    )
    return rates.withColumnRenamed("value", "rate")


def counter_increase(
    samples: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute the increase and reset count of each service's `_total` counters per window.

    Nothing is extrapolated: each delta between consecutive samples is counted once, in the window
    of the later sample, so the windows sum to the true total.
    """
    keys = [*SERIES_ID_COLUMNS, "contenedor", "metric_name"]
    counters = _with_series_id(samples.where(col("metric_name").endswith("_total")))
    deduplicated = counters.groupBy(*keys, "ts").agg(F.max("value").alias("value"))
    value = col("value")
    previous = col("previous_value")
    return (
        with_previous(deduplicated, keys, "ts", ["value"], CHUNK_SECONDS)
        .where(previous.isNotNull())
        .withColumn("window_start", bucket_start("ts", window_seconds))
        .groupBy("window_start", "contenedor", "metric_name")
        .agg(
            F.sum(expr(COUNTER_INCREASE_SQL)).alias("increase"),
            count("*").alias("n_pairs"),
            count_if(value < previous).alias("n_resets"),
        )
    )


def _filter_finite_samples(samples: DataFrame) -> DataFrame:
    return samples.where(is_finite("sample_value")).withColumnRenamed(
        "sample_value", "value"
    )


def _with_series_id(samples: DataFrame) -> DataFrame:
    return _filter_finite_samples(samples).select("*", *series_id(), service())


def _select_with_series_text(samples: DataFrame, metric_name: str) -> DataFrame:
    return _filter_finite_samples(select_samples(samples, [metric_name])).select(
        "*", format_series_labels()
    )


def _get_distinct_sources(specs: Iterable[MetricSpec]) -> list[MetricSource]:
    return sorted(
        {spec.source for spec in specs if spec.metric_kind in (GAUGE, COUNTER)}
    )


def _evaluate_sources(
    samples: DataFrame,
    sources: Sequence[MetricSource],
    grid: Grid,
    service_pattern: str | None,
) -> DataFrame:
    """Return each series' `value` at each tick, with its service and `source`, an index into `sources`."""
    metric_names = sorted({name for name, _ in sources})
    source_indices = [
        [i for i, (source_name, _) in enumerate(sources) if source_name == name]
        for name in metric_names
    ]
    source_index = explode(
        map_from_arrays(lit(metric_names), lit(source_indices))[col("metric_name")]
    )
    series = _with_series_id(
        select_samples(samples, metric_names, service_pattern)
    ).withColumn("source", source_index)

    keys = [*SERIES_ID_COLUMNS, "contenedor", "source"]
    counter_indices = [
        index for index, (_, kind) in enumerate(sources) if kind == COUNTER
    ]
    if not counter_indices:
        return resample_last(series, keys, grid)
    if len(counter_indices) == len(sources):
        return counter_rate(series, keys, grid)
    return compute_gauges_and_rates(
        series, keys, grid, col("source").isin(counter_indices)
    )
