"""Helpers for building small test inputs and comparing results."""

import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from gridgauge import schemas
from gridgauge.functions.labels import SERVICE_LABEL
from gridgauge.sinks import folders

START = datetime(2024, 1, 1, tzinfo=UTC)


def second(offset: float | None) -> datetime | None:
    """Return the timestamp `offset` seconds after `START`, which is midnight on a Monday."""
    return None if offset is None else START + timedelta(seconds=offset)


def window_file_name(start: datetime, end: datetime) -> str:
    """Return the archive file name for a time range."""
    return f"metricas_{start:%Y%m%dT%H%M%SZ}_{end:%Y%m%dT%H%M%SZ}.csv"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in DataFrame order, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(_normalize_to_utc, row.values())) for row in table.to_pylist()]


def assert_same_rows(
    actual: Iterable[tuple],
    expected: Iterable[tuple],
    slack: Mapping[int, float] | None = None,
) -> None:
    """Assert that the rows are equal, ignoring order.

    Floats must match to nine digits, or within the absolute tolerance in `slack` for their column index.
    """
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for index, (left, right) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            assert _values_match(left, right, (slack or {}).get(index, 1e-9)), (
                actual_row,
                expected_row,
            )


def run_duckdb_sql(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in data_dir.glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, [
            tuple(map(_normalize_to_utc, row)) for row in result.fetchall()
        ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def count_files_read(df: DataFrame) -> int:
    """Run a query and return the number of files read. The query must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Make call `number` (1-based) to `folders.move` raise `SimulatedCrash` instead of renaming."""
    original_move = folders.move
    call_counter = count(1)

    def move_or_crash(*args):
        if next(call_counter) == number:
            raise SimulatedCrash
        original_move(*args)

    with patch.object(folders, "move", move_or_crash):
        yield


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) members. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a readings DataFrame from (plant ID, offset in seconds, consumo, generacion) tuples.

    Reading IDs start at 1, and the hour is derived from the timestamp.
    """
    records = [
        (
            reading_id,
            second(offset),
            _to_decimal(consumo),
            _to_decimal(generacion),
            _hour_of_day(offset),
            plant_id,
        )
        for reading_id, (plant_id, offset, consumo, generacion) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(records, schemas.READINGS)


def make_history(
    spark: SparkSession, rows: Iterable[tuple], metric: str = schemas.CPU
) -> DataFrame:
    """Build the history lines of one archive file from (service, offset in seconds, value) tuples."""
    unit = schemas.CPU_UNIT if metric == schemas.CPU else schemas.MEMORY_UNIT
    records = [
        (line_id, "a.csv", second(offset), service, metric, _to_float(value), unit)
        for line_id, (service, offset, value) in enumerate(rows)
    ]
    return spark.createDataFrame(records, schemas.HISTORY_LINES)


def sample(
    metric: str,
    offset: float,
    value: float | None,
    service="core",
    received=None,
    **labels,
) -> tuple:
    """Build one raw sample row. The arrival offset `received` defaults to the event `offset`."""
    label_map = labels if service is None else {SERVICE_LABEL: service, **labels}
    arrival_offset = offset if received is None else received
    return second(offset), metric, label_map, _to_float(value), second(arrival_offset)


def make_samples(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `sample` rows."""
    return spark.createDataFrame(list(rows), schemas.SAMPLES)


def make_lines(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Build a DataFrame of raw CSV lines, prepending the header to each file's data lines."""
    records = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate([",".join(schemas.DELIVERY.names), *lines], 1)
    ]
    return spark.createDataFrame(records, schemas.LINES)


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under `folder` that is visible to a Spark reader."""
    relative_paths = (
        path.relative_to(folder) for path in sorted(folder.rglob("*")) if path.is_file()
    )
    return {
        str(path): (folder / path).read_bytes()
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def _to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.3f}")


def _to_float(value) -> float | None:
    return None if value is None else float(value)


def _hour_of_day(offset) -> int | None:
    return None if offset is None else second(offset).hour


def _normalize_to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(left, right, slack: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=slack)
    return left == right
