"""Streaming ingestion of plant readings delivered as CSV lines."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType

from gridgauge.energy.loading import load_lines
from gridgauge.schemas import INT, LONG, make_schema
from gridgauge.streaming.job import MicroBatchTable, StreamJob, make_aggregate_combiner

_TOTAL_COLUMN_TYPES = {
    "n_rows": LONG,
    "consumo_total": DecimalType(20, 3),
    "generacion_total": DecimalType(20, 3),
    "n_consumo": LONG,
    "n_generacion": LONG,
}


@dataclass
class EnergyLoadStream(StreamJob):
    """Load each line exactly once to `delivered` or `quarantine` and update the hourly profile."""

    _profile: MicroBatchTable = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._profile = MicroBatchTable(
            self.spark,
            f"{self.folder}/profile",
            make_schema(hora_dia=INT, **_TOTAL_COLUMN_TYPES),
            make_aggregate_combiner(
                ["hora_dia"], dict.fromkeys(_TOTAL_COLUMN_TYPES, F.sum)
            ),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table_path = f"{self.folder}/delivered"
        quarantine_path = f"{self.folder}/quarantine"
        accepted_df = load_lines(
            batch_df, table_path, quarantine_path, str(batch_id)
        ).where("accepted")
        totals_df = accepted_df.groupBy("hora_dia").agg(
            count("*").alias("n_rows"),
            F.sum("consumo").alias("consumo_total"),
            F.sum("generacion").alias("generacion_total"),
            count("consumo").alias("n_consumo"),
            count("generacion").alias("n_generacion"),
        )
        self._profile.put(totals_df, batch_id)

    def result(self) -> DataFrame:
        return self._profile.read().selectExpr(
            "hora_dia",
            "n_rows",
            "consumo_total",
            "generacion_total",
            "try_divide(double(consumo_total), n_consumo) AS consumo_medio",
            "try_divide(double(generacion_total), n_generacion) AS generacion_media",
        )
