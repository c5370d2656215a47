"""Schemas of the stored tables.

Column names match the existing files and dashboards. In English: fecha and instante are
timestamps, consumo is consumption, generacion is generation, hora_dia is the hour of the day,
idexcel is the plant, contenedor is the service, metrica, valor and unidad are metric, value and
unit, generado_en is the time of a forecast run and pendiente is a slope.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
REAL = DoubleType()
INT = IntegerType()
LONG = LongType()
ENERGY_DECIMAL = DecimalType(10, 3)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


READINGS = make_schema(
    id=LONG,
    fecha=TIME,
    consumo=ENERGY_DECIMAL,
    generacion=ENERGY_DECIMAL,
    hora_dia=INT,
    idexcel=LONG,
)
DELIVERY = select_fields(
    READINGS, "fecha", "consumo", "generacion", "hora_dia", "idexcel"
)
SNAPSHOT = select_fields(
    READINGS, "consumo", "fecha", "generacion", "hora_dia", "id", "idexcel"
)
LINES = make_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
ZIPS = make_schema(zip_id=LONG, zip_bytes=BinaryType())

SAMPLES = make_schema(
    ts=TIME,
    metric_name=TEXT,
    label_map=MapType(TEXT, TEXT),
    sample_value=REAL,
    received_at=TIME,
)
RESPONSES = make_schema(
    response_id=LONG,
    exporter_id=LONG,
    range_start=TIME,
    range_end=TIME,
    attempt_no=INT,
    metrica=TEXT,
    unidad=TEXT,
    response_text=TEXT,
)
METRIC_SPECS = make_schema(
    metrica=TEXT, unidad=TEXT, metric_name=TEXT, metric_kind=TEXT, factor=REAL
)
EXPORT_REQUESTS = make_schema(
    request_id=LONG,
    requested_at=TIME,
    start_text=TEXT,
    end_text=TEXT,
    window_seconds=INT,
    step_seconds=INT,
)

HISTORY_LINES = make_schema(
    line_id=LONG,
    file_name=TEXT,
    instante=TIME,
    contenedor=TEXT,
    metrica=TEXT,
    valor=REAL,
    unidad=TEXT,
)
HISTORY = select_fields(
    HISTORY_LINES, "instante", "contenedor", "metrica", "valor", "unidad"
)
FILES = make_schema(file_path=TEXT, file_text=TEXT)
LOAD_MOMENTS = make_schema(load_id=LONG, momento_carga=TIME, load_name=TEXT)

FORECASTS = make_schema(
    generado_en=TIME,
    instante_prediccion=TIME,
    contenedor=TEXT,
    metrica=TEXT,
    valor_predicho=REAL,
    unidad=TEXT,
    modelo=TEXT,
    pendiente_pct_min=REAL,
)

# The values of `metrica` and `unidad` for the two archived metrics.
CPU, CPU_UNIT = "cpu_usage", "percent"
MEMORY, MEMORY_UNIT = "memory_usage", "MiB"
