"""End-to-end job entry points. Each reads a data folder and uses a new working folder."""

from collections.abc import Iterable, Mapping
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridgauge.monitoring.export import Exporter, get_sample_time_range
from gridgauge.plans.energy import run_energy_etl
from gridgauge.plans.monitoring import run_monitoring
from gridgauge.plans.warehouse import describe_tables, write_and_register_table
from gridgauge.schemas import CPU, REAL, TEXT, TIME, make_schema
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.run_store import RunStore
from gridgauge.sinks.workspace import is_working_path, create_working_folder
from gridgauge.sources.tables import load

SCRATCH_DATABASE = "gridgauge_trials"

_CONTENTS = {}

# The result sets of the two report scripts, in order, and the common schema used to union them.
_REPORTS = (
    "memory_mean",
    "cpu_peak",
    "memory_over_time",
    "load_before_after",
    "forecast_summary",
    "forecast_trend",
    "forecast_series",
)
_REPORT_SCHEMA = make_schema(
    report=TEXT,
    instante=TIME,
    periodo=TEXT,
    contenedor=TEXT,
    metrica=TEXT,
    value_1=REAL,
    value_2=REAL,
    value_3=REAL,
    tendencia_futura=TEXT,
)


def _to_report_schema(report_name: str, result_df: DataFrame) -> DataFrame:
    measure_cols = [
        column.name for column in result_df.schema if column.dataType == REAL
    ]
    measure_aliases = {
        name: f"value_{index}" for index, name in enumerate(measure_cols, 1)
    }
    renamed_df = result_df.withColumnsRenamed(
        {"instante_prediccion": "instante", **measure_aliases}
    )
    return renamed_df.withColumn("report", lit(report_name)).to(_REPORT_SCHEMA)


def _read_packaged_script(script_name: str) -> str:
    return resources.files(__package__).joinpath(script_name).read_text("utf-8")
