"""The headerless CSV dialect used for snapshots, archive windows and forecast runs.

Timestamps are UTC, strings are never trimmed, and fields are quoted only when needed, so every
value round-trips exactly.
"""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, concat, lit, struct, to_csv
from pyspark.sql.types import StructField, StructType

from gridgauge.functions.numbers import format_number
from gridgauge.functions.times import format_utc
from gridgauge.schemas import REAL, TEXT, TIME

# Multiline CSV is not splittable (each file is read by one task), so cap the file size.
ROWS_PER_FILE = 2_000_000

_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_options(schema: StructType, null: str = "") -> dict[str, str]:
    """Return the options for reading files written by `csv_writer` with the same `null` marker."""
    return {
        "escape": '"',
        "lineSep": "\n",
        "multiLine": str(any(field.dataType == TEXT for field in schema)).lower(),
        "timeZone": "UTC",
        "positiveInf": "+Inf",
        # Unquoted empty fields are always null. A sentinel keeps a quoted "" as an empty string.
        "nullValue": null or "\ufdd0",
    }


def csv_reader(
    spark: SparkSession, schema: StructType, null: str = ""
) -> DataFrameReader:
    """Return a reader configured for this dialect."""
    return spark.read.format("csv").schema(schema).options(**read_options(schema, null))


def csv_writer(df: DataFrame, null: str = "") -> DataFrameWriter:
    """Return a writer for `df` configured for this dialect."""
    formatted_df = df.select(
        [_format_field(field).alias(field.name) for field in df.schema]
    )
    return formatted_df.write.format("csv").options(
        **_WRITE_OPTIONS, nullValue=null, maxRecordsPerFile=ROWS_PER_FILE
    )


def csv_line(schema: StructType) -> Column:
    """Serialize the columns in `schema` as `csv_writer` would, including the trailing newline."""
    fields = struct([_format_field(field).alias(field.name) for field in schema])
    return concat(to_csv(fields, {**_WRITE_OPTIONS, "nullValue": ""}), lit("\n"))


def _format_field(field: StructField) -> Column:
    column = col(field.name)
    if field.dataType == TIME:
        return format_utc(column)
    return format_number(column) if field.dataType == REAL else column
