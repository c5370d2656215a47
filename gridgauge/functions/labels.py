"""Expressions over the `metric_name` and `label_map` columns of raw samples."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_entries,
    nullif,
    sort_array,
    transform,
    try_element_at,
    xxhash64,
)

# The label key for a container's service name, and the fallback value for missing labels.
SERVICE_LABEL = "container_label_com_docker_compose_service"
UNKNOWN_LABEL = "desconocido"

SERIES_ID_COLUMNS = ("series_high", "series_low")


def get_label(name: str) -> Column:
    """Return a label's value, or null if it is missing or empty."""
    return nullif(try_element_at("label_map", lit(name)), lit(""))


def get_label_or_unknown(name: str) -> Column:
    """Return a label's value, or `UNKNOWN_LABEL` if it is missing or empty."""
    return coalesce(get_label(name), lit(UNKNOWN_LABEL))


def service() -> Column:
    """Return the sample's service name as the `contenedor` column."""
    return get_label_or_unknown(SERVICE_LABEL).alias("contenedor")


def service_matches(pattern: str) -> Column:
    """Return whether the service label fully matches a case-sensitive regular expression."""
    return get_label(SERVICE_LABEL).rlike(rf"\A(?:{pattern})\z")


def format_series_labels() -> Column:
    """Format the labels as a `series` column of comma-separated `key=value` pairs, sorted by key."""

    def format_entry(entry: Column) -> Column:
        return concat(entry.key, lit("="), coalesce(entry.value, lit("")))

    return array_join(transform(_sorted_labels(), format_entry), ",").alias("series")


def series_id() -> list[Column]:
    """Return a 128-bit fingerprint of the metric name and label set as the two `SERIES_ID_COLUMNS`.

    Label sets can be hundreds of bytes, so shuffles and sorts use the fingerprint instead.
    With a billion series, the probability of any hash collision is about 1e-21.
    """
    labels = _sorted_labels()
    # Nulls are treated as empty strings. The separator is a Unicode noncharacter.
    hash_inputs = (
        "metric_name",
        labels["key"],
        array_join(labels["value"], "\uffff", ""),
    )
    return [xxhash64(lit(name), *hash_inputs).alias(name) for name in SERIES_ID_COLUMNS]


def _sorted_labels() -> Column:
    return sort_array(map_entries("label_map"))
