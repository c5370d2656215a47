"""Numeric expressions: finiteness, strict parsing, metric-style formatting and seeded random values."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

_NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]Inf)\z"


def is_finite(column_name: str) -> Column:
    """Return whether a value is finite (null if null). Plain comparisons allow Parquet filter pushdown."""
    return (col(column_name) > -math.inf) & (col(column_name) < math.inf)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def parse_number(text: Column) -> Column:
    """Parse a decimal number, `NaN`, `+Inf` or `-Inf` as a double; return null otherwise."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def format_number(value: Column) -> Column:
    """Format a double as a string that round-trips through `parse_number`."""
    infinity_text = when(value == math.inf, "+Inf").when(value == -math.inf, "-Inf")
    return infinity_text.otherwise(value.cast("string"))


def random_bits(key: Column | str, seed: int, namespace: str) -> Column:
    """Return 64 pseudo-random bits that depend only on the arguments.

    Unlike `rand`, the result is deterministic across repartitioning and task retries.
    Different namespaces give independent values for the same key.
    """
    return xxhash64(lit(f"{seed}:{namespace}"), key)


def random_below(
    upper_bound: int, key: Column | str, seed: int, namespace: str
) -> Column:
    """Return a uniformly distributed integer in `[0, upper_bound)`; see `random_bits`."""
    return pmod(random_bits(key, seed, namespace), lit(upper_bound))
