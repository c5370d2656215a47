"""Expose readings, history and forecasts as SQL tables."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gridgauge.sinks import publish
from gridgauge.sinks.catalog import ExternalTable, list_tables
from gridgauge.sinks.text import csv_writer

log = logging.getLogger(__name__)


def write_and_register_table(df: DataFrame, table: ExternalTable, folder: str) -> None:
    """Write `df` as CSV and register the table. An existing folder or table is left unchanged."""
    spark = df.sparkSession
    publish.write_once(
        spark, folder, csv_writer(df.select(table.schema.names), table.null).save
    )
    table.register(spark, folder)


def describe_tables(
    spark: SparkSession, tables: Iterable[ExternalTable], preview_rows: int = 10
) -> DataFrame:
    """Return each table's columns, row count and latest timestamp; log listings and previews."""
    summaries = []
    for table in tables:
        df = table.read(spark)
        log.info("tables in %s: %s", table.database, list_tables(spark, table.database))
        log.info("first rows of %s: %s", table.full_name, df.take(preview_rows))
        summaries.append(
            df.agg(
                lit(table.database).alias("database_name"),
                lit(table.name).alias("table_name"),
                lit(",".join(df.columns)).alias("column_names"),
                count("*").alias("n_rows"),
                F.max(table.time_column).alias("latest"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)
