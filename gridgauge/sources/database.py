"""Atomic appends to and parallel reads from a relational database over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType, TimestampNTZType

from gridgauge.functions.times import from_utc_ntz, to_utc_ntz
from gridgauge.schemas import TIME
from gridgauge.session import is_local_mode
from gridgauge.sinks.workspace import create_working_folder

log = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.gridgauge.jdbc"


@dataclass(frozen=True)
class Database:
    """A database reachable from every executor. Timestamps without a time zone are treated as UTC.

    `options` are Spark JDBC options such as `user` and `password`.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build a `Database` from `spark.gridgauge.jdbc.url`, `.user` and `.password`."""
        keys = ("url", "user", "password")
        settings = {
            key: spark.conf.get(f"{JDBC_CONF_PREFIX}.{key}", None) for key in keys
        }
        options = {key: value for key, value in settings.items() if value is not None}
        if "url" not in options:
            raise ValueError(
                f"set {JDBC_CONF_PREFIX}.url to a database that all executors can reach"
            )
        return cls(options.pop("url"), options)

    def create_if_absent(
        self, df: DataFrame, table: str, primary_key: str | None = None
    ) -> None:
        """Create an empty table, if absent, with `df`'s schema and an integer `primary_key`."""
        spark = df.sparkSession
        non_null_cols = (
            {primary_key: coalesce(primary_key, lit(0))} if primary_key else {}
        )
        try:
            self._write(df.limit(0).withColumns(non_null_cols), table, "errorifexists")
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
            return
        if primary_key:
            quoted_key = self._quoted(spark, primary_key)
            self._execute(spark, f"ALTER TABLE {table} ADD PRIMARY KEY ({quoted_key})")

    def append(self, df: DataFrame, table: str, connections: int = 8) -> None:
        """Append `df` atomically. Its rows must be distinct, for example by having a unique ID.

        Spark commits each task separately and retries a task lost just after its commit, which
        can create duplicates. Tasks therefore write to a staging table, and a single statement
        inserts the deduplicated rows into the target.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        self._write(df.limit(0), staging_table, "errorifexists")
        try:
            self._write(df.coalesce(connections), staging_table, "append")
            dedup_query = f"SELECT DISTINCT {columns} FROM {staging_table}"
            self._execute(spark, f"INSERT INTO {table} ({columns}) {dedup_query}")
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def extent(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int, int, int]:
        """Query the database for the row count and the min and max of an integer column."""
        quoted_col = self._quoted(spark, column)
        query = f"SELECT COUNT(*) AS n_rows, MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM {table}"
        return tuple(
            int(value or 0) for value in self._reader(spark).load(query=query).first()
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        partition_col: str,
        n_partitions: int = 2,
        high_water_mark: int | None = None,
    ) -> DataFrame:
        """Read a table as `n_partitions` disjoint ranges of the integer column `partition_col`.

        If `high_water_mark` is given, the filter `partition_col > high_water_mark` is pushed down
        to the database, and the partition bounds cover only the matching rows.
        """
        if high_water_mark is not None:
            predicate = f"{self._quoted(spark, partition_col)} > {int(high_water_mark)}"
            table = f"(SELECT * FROM {table} WHERE {predicate}) newer_rows"
        _, lower_bound, upper_bound = self.extent(spark, table, partition_col)
        df = self._reader(spark).load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=n_partitions,
        )
        ntz_cols = [
            column.name for column in df.schema if column.dataType == TimestampNTZType()
        ]
        df = df.withColumns({name: from_utc_ntz(name) for name in ntz_cols})
        return df.select([col(column.name).cast(column.dataType) for column in schema])

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.format("jdbc").options(url=self.url, **options)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        timestamp_cols = [
            column.name for column in df.schema if column.dataType == TIME
        ]
        ntz_df = df.withColumns({name: to_utc_ntz(name) for name in timestamp_cols})
        options = {"batchsize": "10000", **self.options}
        ntz_df.write.format("jdbc").mode(mode).save(
            url=self.url, dbtable=table, **options
        )


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured for the session.

    If none is configured, local mode falls back to an empty in-memory Derby database for the
    duration of the block. It is not visible to other processes, so use it only for testing.
    """
    if spark.conf.get(f"{JDBC_CONF_PREFIX}.url", None) or not is_local_mode(spark):
        yield Database.from_settings(spark)
        return

    log.warning(
        "%s.url is not set; using a database inside this process", JDBC_CONF_PREFIX
    )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.file", f"{create_working_folder(spark, 'derby')}/log"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
