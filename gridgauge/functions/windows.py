"""Format and parse archive window file names: `metricas_<start>_<end>.csv`."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, struct, when

from gridgauge.functions.evaluation import expand_struct_once
from gridgauge.functions.times import parse_file_timestamp, format_file_timestamp

WINDOW_SECONDS = 300
WINDOW_NAME_PATTERN = r"metricas_(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)\.csv"


def window_name(start: Column | str, end: Column | str) -> Column:
    """Build the archive file name for the range from `start` up to `end`."""
    return concat(
        lit("metricas_"),
        format_file_timestamp(start),
        lit("_"),
        format_file_timestamp(end),
        lit(".csv"),
    )


def parse_window_range(file_name: Column | str) -> Column:
    """Parse a file name into `range_start` and `range_end` columns; both are null if it is malformed."""
    start, end = (
        parse_file_timestamp(
            regexp_extract(file_name, rf"\A{WINDOW_NAME_PATTERN}\z", group)
        )
        for group in (1, 2)
    )
    bounds = struct(start.alias("range_start"), end.alias("range_end"))
    return expand_struct_once(when(start < end, bounds))
