"""Archive maintenance: manifests, coverage, compaction, upserts and downsampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    when,
)

from gridgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    add_seconds,
    utc_date,
)
from gridgauge.functions.windows import WINDOW_SECONDS, parse_window_range
from gridgauge.history.points import POINT_KEY, deduplicate_points, is_valid_point
from gridgauge.operators.ordering import add_row_numbers, running_total
from gridgauge.operators.sizing import range_partition_and_sort
from gridgauge.schemas import HISTORY
from gridgauge.sinks import folders
from gridgauge.sinks.tables import KeyedTable, append_batch, replace_table
from gridgauge.sinks.workspace import cached

_VALUE_COLUMNS = ("valor", "unidad")


def build_manifest(
    history: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each archive file's declared range and stats. `is_regular` flags aligned windows."""
    file_stats = history.groupBy("file_name").agg(
        count("*").alias("n_rows"),
        count_distinct("contenedor").alias("n_containers"),
        F.min("instante").alias("first_at"),
        F.max("instante").alias("last_at"),
    )
    start = col("range_start")
    end = col("range_end")
    is_aligned = start == bucket_start(start, window_seconds)
    is_regular = coalesce(
        is_aligned & (end == add_seconds(start, window_seconds)), lit(False)
    )
    return file_stats.select("*", parse_window_range("file_name")).select(
        "file_name", start, end, is_regular.alias("is_regular"), *file_stats.columns[1:]
    )


def coverage(history: DataFrame) -> DataFrame:
    """Split the archive's time span into intervals labelled `missing`, `single` or `overlap`.

    Uses a sweep line over the file boundaries, keeping a running count of the active files.
    """

    def classify(n_files: Column) -> Column:
        return (
            when(n_files == 0, "missing")
            .when(n_files == 1, "single")
            .otherwise("overlap")
        )

    ranges = (
        history.select("file_name").distinct().select(parse_window_range("file_name"))
    )
    boundaries = (
        ranges.dropna()
        .selectExpr("stack(2, range_start, 1, range_end, -1) AS (moment, change)")
        .groupBy("moment")
        .agg(F.sum("change").alias("change"))
    )
    change, n_open = col("change"), col("n_open")
    transitions = running_total(boundaries, ["moment"], change, "n_open").where(
        classify(n_open) != classify(n_open - change)
    )
    # Each transition starts one interval and ends the previous one.
    return (
        add_row_numbers(
            transitions.withColumn("coverage", classify(n_open)), ["moment"], "turn"
        )
        .selectExpr(
            "moment", "stack(2, turn, coverage, turn - 1, NULL) AS (stretch, coverage)"
        )
        .groupBy("stretch")
        .agg(
            F.min("moment").alias("from_at"),
            F.max("moment").alias("until_at"),
            F.max("coverage").alias("coverage"),
        )
        .where("from_at < until_at")
        .drop("stretch")
    )


def compact_history(
    history: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the table with deduplicated points and the quarantine with invalid rows.

    The table is partitioned by day.
    """
    replace_table(history.where(~is_valid_point()), quarantine_path)
    n_rows = history.count()
    points = deduplicate_points(history, _VALUE_COLUMNS, "n_versions", n_rows).select(
        utc_date("instante").alias("dia"), *HISTORY.names, "file_name", "n_versions"
    )
    return replace_table(
        range_partition_and_sort(points, ["dia", *POINT_KEY], n_rows),
        table_path,
        ["dia"],
    )


def open_keyed_history(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed history table, which has one row per point and is partitioned by day."""
    return KeyedTable(spark, path, HISTORY, POINT_KEY, utc_date("instante"))


def create_keyed_history(history: DataFrame, path: str) -> KeyedTable:
    """Create the keyed history table from archive rows if it does not exist."""
    table = open_keyed_history(history.sparkSession, path)
    if not folders.exists(history.sparkSession, path):
        n_rows = history.count()
        table.create(deduplicate_points(history, _VALUE_COLUMNS, n_rows=n_rows), n_rows)
    return table


def merge(
    incoming_df: DataFrame, table: KeyedTable, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Upsert archive rows into the keyed history table and return it with each row's `outcome`.

    Invalid rows are quarantined and never remove a stored value.
    """
    with cached(incoming_df) as batch_df:
        append_batch(batch_df.where(~is_valid_point()), quarantine_path, batch_id)
        table.merge(deduplicate_points(batch_df, _VALUE_COLUMNS), batch_id)
    return table.outcomes(batch_id)


def downsample(
    history: DataFrame, bucket_sizes: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Aggregate points into time buckets of each size, rolling up from the smallest size."""
    min_size = min(bucket_sizes)
    if any(size % min_size for size in bucket_sizes):
        raise ValueError("every bucket size must be a multiple of the smallest")
    keys = ["contenedor", "metrica"]
    base_buckets = (
        deduplicate_points(history)
        .groupBy(*keys, bucket_start("instante", min_size).alias("start"))
        .agg(
            count("*").alias("n"),
            F.sum("valor").alias("total"),
            F.min("valor").alias("least"),
            F.max("valor").alias("greatest"),
            max_by("valor", "instante").alias("latest"),
        )
    )
    start = bucket_start("start", col("bucket_seconds")).alias("bucket_start")
    return (
        base_buckets.withColumn(
            "bucket_seconds", explode(lit(sorted(set(bucket_sizes))))
        )
        .groupBy("bucket_seconds", start, *keys)
        .agg(
            F.sum("n").alias("n_points"),
            F.min("least").alias("valor_minimo"),
            (F.sum("total") / F.sum("n")).alias("valor_medio"),
            F.max("greatest").alias("valor_maximo"),
            max_by("latest", "start").alias("valor_ultimo"),
        )
    )


def write_downsampled(history: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with minute, hour and day rollups, partitioned by bucket size."""
    sort_cols = ["bucket_seconds", "bucket_start", "contenedor"]
    rollups = (
        downsample(history)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return replace_table(rollups, table_path, ["bucket_seconds"])
