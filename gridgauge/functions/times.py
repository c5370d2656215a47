"""UTC time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
TIME_PATTERN = f"{DATE_PATTERN} {CLOCK_PATTERN}"

TimestampLike = datetime | str


def to_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO 8601 string to a UTC datetime. Naive values are treated as UTC."""
    parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_micros(moment: TimestampLike) -> int:
    """Convert a timestamp to epoch microseconds."""
    return (to_utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_lit(moment: TimestampLike) -> Column:
    """Create a timestamp literal."""
    return timestamp_micros(lit(to_micros(moment)))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def bucket_start(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned bucket of `bucket_seconds` that contains `timestamp`."""
    return timestamp_seconds(floor_to_multiple(unix_seconds(timestamp), bucket_seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to `timestamp`."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional minutes."""
    return seconds_between(start, end) / MINUTE


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(unix_seconds(timestamp), lit(DAY)) / HOUR).cast("int")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: Column | str) -> Column:
    """Convert a `TIMESTAMP_NTZ` in UTC to a timestamp. Inverse of `to_utc_ntz`."""
    return timestamp_micros(timestamp_diff("MICROSECOND", _epoch_ntz(), timestamp_ntz))


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, with fractional seconds if nonzero."""
    return to_utc_ntz(timestamp).cast("string")


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyyMMddTHHmmssZ` for use in file names."""
    digits = replace(replace(format_utc(timestamp), lit("-")), lit(":"))
    return concat(replace(digits, lit(" "), lit("T")), lit("Z"))


def cast_utc(text: Column) -> Column:
    """Cast a string known to match `TIME_PATTERN` to a UTC timestamp; return null if invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_utc(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as UTC, truncating fractional seconds; return null if invalid."""
    return when(
        text.rlike(rf"\A{TIME_PATTERN}(\.\d+)?\z"), cast_utc(substring(text, 1, 19))
    )


def parse_iso(text: Column) -> Column:
    """Parse ISO 8601 with `Z`, an offset or no zone (UTC) to second precision; return null if invalid."""
    zone_pattern = r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?"
    pattern = rf"\A{DATE_PATTERN}[T ]{CLOCK_PATTERN}(?:\.\d+)?{zone_pattern}\z"
    sign, hours, minutes = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    offset_seconds = coalesce(
        hours.try_cast("int") * HOUR + minutes.try_cast("int") * MINUTE, lit(0)
    )
    utc_adjustment = when(sign == "+", -offset_seconds).otherwise(offset_seconds)
    return when(
        text.rlike(pattern),
        add_seconds(cast_utc(substring(text, 1, 19)), utc_adjustment),
    )


def parse_file_timestamp(text: Column) -> Column:
    """Parse `yyyyMMddTHHmmssZ`; return null if invalid."""
    pattern = r"\A(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"
    return when(
        text.rlike(pattern),
        cast_utc(regexp_replace(text, pattern, "$1-$2-$3 $4:$5:$6")),
    )
