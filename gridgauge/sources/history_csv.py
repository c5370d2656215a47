"""Lenient parsing of the headerless CSV files in a metric archive folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    substring_index,
    when,
)

from gridgauge.functions.evaluation import expand_struct_once
from gridgauge.functions.numbers import parse_number
from gridgauge.functions.times import parse_utc
from gridgauge.schemas import HISTORY
from gridgauge.sources.lines import (
    scan_csv_lines,
    split_csv_files,
    without_carriage_return,
)

_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,)|[^,]*+)'


def read_history_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read metric history from a folder of CSV files or exported windows; see `parse_history`.

    Jobs need only the order of lines in a file, so `line_id` is a position, not a line number.
    """
    lines_df = scan_csv_lines(spark, folder).withColumnRenamed("position", "line_id")
    unprefixed_name = substring_index("file_name", "window_name=", -1)
    return parse_history(lines_df.withColumn("file_name", unprefixed_name))


def parse_history_files(files_df: DataFrame, required: bool = True) -> DataFrame:
    """Parse metric history from rows of `file_path` and `file_text`; see `parse_history`."""
    return parse_history(
        split_csv_files(files_df, required).withColumnRenamed("line_no", "line_id")
    )


def parse_history(lines_df: DataFrame) -> DataFrame:
    """Parse non-empty lines into typed history rows with `file_name`, `line_id` and `line_text`.

    Fields are mapped by position and never trimmed. Missing, empty and malformed fields become
    null and extra fields are ignored, so a corrupt line never fails the job.
    """
    fields = _split_leading_fields(
        without_carriage_return(col("line_text")), len(HISTORY)
    )
    values = {
        name: _unquote_field(get("fields", index))
        for index, name in enumerate(HISTORY.names)
    }
    string_struct = struct(*(value.alias(name) for name, value in values.items()))
    typed_struct = struct(
        parse_utc(col("time_text")).alias("instante"),
        parse_number(col("value_text")).alias("valor"),
    )
    return (
        lines_df.where(~col("line_text").isin("", "\r"))
        .select("*", expand_struct_once(struct(fields.alias("fields"))))
        .select("*", expand_struct_once(string_struct))
        .withColumnsRenamed({"instante": "time_text", "valor": "value_text"})
        .select("*", expand_struct_once(typed_struct))
        .select("file_name", "line_id", *HISTORY.names, "line_text")
    )


def _split_leading_fields(line: Column, n_fields: int) -> Column:
    """Return an array starting with the first `n_fields` raw fields. The rest is not parsed."""
    head = regexp_extract(
        concat(line, lit(",")), rf"\A(?:{_CSV_FIELD_PATTERN},){{1,{n_fields}}}", 0
    )
    quote_aware_fields = regexp_extract_all(head, lit(f"({_CSV_FIELD_PATTERN}),"), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, ",", n_fields + 1)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
