"""A small synthetic dataset of the edge cases that the table schemas allow.

It covers what the sample data lacks: sub-second and outlier timestamps, negative time intervals,
empty and multi-line names, null labels, malformed file names and many ties.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridgauge.functions.labels import SERVICE_LABEL
from gridgauge.monitoring.usage import CPU, MEMORY, NETWORK_RECEIVED, NETWORK_SENT
from gridgauge.sources.tables import TABLE_SCHEMAS
from tests.helpers import window_file_name

MIDNIGHT = datetime(2026, 5, 24, tzinfo=UTC)
SERVICE_NAMES = [
    "core",
    "core",
    "core",
    "db-1",
    "Core",
    "core ",
    "",
    'a,"b"',
    "x\ny",
    "～",
    "😀",
    None,
]
METRICS = ["cpu_usage"] * 5 + ["memory_usage"] * 4 + ["", None]
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    """Write each table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    tables = _generate_independent_tables(rng)
    upserts = [_random_reading(rng, reading_id) for reading_id in range(-99, 300)]
    snapshot = {row[0]: row for row in [*tables["energy_readings"][:1_200:2], *upserts]}
    return {**tables, "energy_snapshot": list(snapshot.values())}


def _generate_independent_tables(rng: random.Random) -> dict[str, list[tuple]]:
    return {
        "metric_history": [
            _random_history_line(rng, line_id) for line_id in range(6_000)
        ],
        "history_files": [
            (path, _random_history_file(rng)) for path in ("b.csv", "😀.csv", "～.csv")
        ],
        "stored_forecasts": [_random_prediction(rng) for _ in range(600)],
        "container_samples": [_random_sample(rng) for _ in range(2_500)],
        "range_responses": [
            _random_response(rng, response_id) for response_id in range(90)
        ],
        "energy_readings": [_random_reading(rng, 3 * i - 50) for i in range(1_500)],
        "energy_lines": [
            (name, n, _random_delivery_line(rng))
            for name in "aZé"
            for n in range(1, 150)
        ],
        "metric_specs": [
            ("level", "B", MEMORY.metric_name, "gauge", -0.5),
            ("churn", "B/s", MEMORY.metric_name, "counter", 1.0),
            ("cores", "", CPU.metric_name, "counter", 0.0),
            ("other", "x", CPU.metric_name, "Gauge", 1.0),
        ],
        "export_requests": [
            (9, _timestamp_at(601.5), None, "", 7, 3),
            (
                8,
                _timestamp_at(0),
                "2026-05-24T00:00:07",
                "2026-05-24 03:20:00.5+03:00",
                -1,
                13,
            ),
            (
                7,
                _timestamp_at(0),
                "2026-05-23T00:00:00Z",
                "2026-05-24T00:10:00Z",
                None,
                60,
            ),
            (
                -1,
                _timestamp_at(0),
                "2026-05-23T00:00:00Z",
                "2026-05-24T00:10:00Z",
                None,
                2**31 - 1,
            ),
            (5, _timestamp_at(0), "", "", -300, None),
            (
                4,
                _timestamp_at(0),
                " 2026-05-24T00:00:00",
                "2026-05-24T00:10:00",
                None,
                -1,
            ),
        ],
        "load_moments": [
            (1, _timestamp_at(0.5), None),
            (2, _timestamp_at(0), ""),
            (3, _timestamp_at(0), ""),
            (4, None, ""),
        ],
    }


def _timestamp_at(offset_seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=offset_seconds)


def _pick_usual_or_rare(rng: random.Random, usual, *rare):
    return rng.choice(rare) if rng.random() < 0.08 else usual


def _random_history_time(rng: random.Random) -> datetime:
    offset = rng.choice([rng.randrange(-240, 240, 3), rng.randrange(-7_200, 1_800, 60)])
    return _timestamp_at(
        _pick_usual_or_rare(
            rng, offset, offset + 0.5, offset + 0.000001, offset - 40 * 86_400
        )
    )


def _random_history_line(rng: random.Random, line_id: int) -> tuple:
    start = rng.randrange(-40, 40) * 1_500
    end = start + _pick_usual_or_rare(rng, 300, 0, -300, 301)
    name = window_file_name(
        _timestamp_at(start), _timestamp_at(end + (start % 7 == 0) * 1_500)
    )
    name = _pick_usual_or_rare(
        rng, name, "", "😀", "～", f"{name}\n", name.replace("202605", "202613")
    )
    value = _pick_usual_or_rare(
        rng,
        rng.choice([100.0, rng.uniform(70, 130)]),
        900.0,
        -5.0,
        0.0,
        *INVALID_VALUES,
    )
    ts = _pick_usual_or_rare(rng, _random_history_time(rng), None)
    unit = rng.choice(["u", "", None])
    return (
        line_id,
        name,
        ts,
        rng.choice(SERVICE_NAMES),
        rng.choice(METRICS),
        value,
        unit,
    )


def _random_history_file(rng: random.Random) -> str:
    def random_csv_line() -> str:
        fields = [
            f"{_random_history_time(rng):%Y-%m-%d %H:%M:%S}"
            + _pick_usual_or_rare(rng, "", ".75", ".", "Z"),
            rng.choice(["core", '"core"', "core ", '"a,""b"""', '""', "😀"]),
            rng.choice(METRICS) or "",
            _pick_usual_or_rare(
                rng,
                rng.choice(["100", "+1.e2", ".5", '"7"']),
                "",
                "NaN",
                "-Inf",
                "inf",
                " 1",
            ),
            rng.choice(["u", "", "u,extra"]),
        ]
        return ",".join(fields[: _pick_usual_or_rare(rng, 5, 0, 1, 4)]) + rng.choice(
            ["", "\r"]
        )

    return "\n".join(random_csv_line() for _ in range(300))


def _random_prediction(rng: random.Random) -> tuple:
    run_ts = rng.choice(
        [
            None,
            _timestamp_at(-200_000),
            _timestamp_at(-86_400),
            _timestamp_at(-60),
            _timestamp_at(0),
            _timestamp_at(0.25),
        ]
    )
    value = _pick_usual_or_rare(
        rng, rng.uniform(0, 200), 0.5005, None, None, None, None, *INVALID_VALUES
    )
    slope = _pick_usual_or_rare(
        rng, rng.choice([-1.0, -0.02]), -0.01, 0.01, 0.01000001, *INVALID_VALUES
    )
    target_ts = _pick_usual_or_rare(rng, _random_history_time(rng), None)
    return (
        run_ts,
        target_ts,
        rng.choice(SERVICE_NAMES),
        rng.choice(METRICS),
        value,
        "",
        None,
        slope,
    )


def _random_sample(rng: random.Random) -> tuple:
    labels = rng.choice(
        [
            [(SERVICE_LABEL, "core"), ("id", "a"), ("instance", "h")],
            [(SERVICE_LABEL, "core"), ("id", "a"), ("id2", "x=y"), ("instance", "")],
            [(SERVICE_LABEL, "db-1"), ("id", None), ("😀", ""), ("～", "1")],
            [(SERVICE_LABEL, "db-1\n"), ("id", "")],
            [(SERVICE_LABEL, None), ("id", "b")],
            [],
        ]
    )
    base_offset = rng.choice(
        [rng.randrange(-100, 400, 5), rng.randrange(900, 1_500, 30)]
    )
    offset = _pick_usual_or_rare(
        rng,
        base_offset,
        base_offset + 0.001,
        base_offset + 0.999999,
        base_offset - 400 * 86_400,
    )
    delay = _pick_usual_or_rare(rng, 0.0105, 30, 29.999, 330, -40, -0.0005)
    value = _pick_usual_or_rare(
        rng, 500.0 + base_offset, 0.0, -3.0, rng.uniform(0, 1e4), *INVALID_VALUES
    )
    metric = rng.choice(
        [CPU, CPU, MEMORY, MEMORY, NETWORK_RECEIVED, NETWORK_SENT]
    ).metric_name
    return (
        _timestamp_at(offset),
        metric,
        rng.sample(labels, len(labels)),
        value,
        _timestamp_at(offset + delay),
    )


def _random_response(rng: random.Random, response_id: int) -> tuple:
    def random_point() -> list:
        ts = _pick_usual_or_rare(
            rng, _timestamp_at(rng.randrange(9)).timestamp() + 0.9, None, "soon"
        )
        return [
            ts,
            _pick_usual_or_rare(
                rng, str(rng.random()), "NaN", "+Inf", "-Inf", "", "many", None
            ),
        ]

    result = [
        {
            "metric": {SERVICE_LABEL: rng.choice(SERVICE_NAMES)},
            "values": [random_point() for _ in range(n_points)],
        }
        for n_points in range(rng.randrange(4))
    ]
    status = _pick_usual_or_rare(rng, "success", "error", None)
    body = json.dumps({"status": status, "data": {"result": result}})
    start = rng.choice([0, 300])
    metric = rng.choice(METRICS) or ""
    request_fields = (
        rng.choice([-1, 2**40]),
        _timestamp_at(start),
        _timestamp_at(start + 300),
        rng.randrange(1, 7),
        metric,
        "",
    )
    return (
        response_id,
        *request_fields,
        _pick_usual_or_rare(rng, body, None, body[:-1], f"[{body}]"),
    )


def _random_reading_time(rng: random.Random) -> datetime:
    offset = rng.randrange(-900, 300) * 3_600
    return _timestamp_at(
        _pick_usual_or_rare(
            rng, offset, offset + 1, offset + 3_599.5, offset - 60 * 365 * 86_400
        )
    )


def _random_reading(rng: random.Random, reading_id: int) -> tuple:
    def random_measurement() -> Decimal | None:
        return _pick_usual_or_rare(
            rng, Decimal(rng.randrange(-2, 9)) / 8, None, Decimal("9999999.999")
        )

    ts = _pick_usual_or_rare(rng, _random_reading_time(rng), None)
    plant_id = _pick_usual_or_rare(rng, 1, None, 0, -(2**62))
    return (
        reading_id,
        ts,
        random_measurement(),
        random_measurement(),
        rng.choice([None, -1, 0, 23, 24]),
        plant_id,
    )


def _random_delivery_line(rng: random.Random) -> str:
    base_fields = [
        f"{_random_reading_time(rng):%Y-%m-%d %H:%M:%S}",
        "0.1245",
        "-7",
        str(rng.randrange(25)),
        "1",
    ]
    fields = [
        _pick_usual_or_rare(rng, field, "", "\\N", "x", "1.5", "1,5", "9" * 12)
        for field in base_fields
    ]
    csv_fields = [rng.choice([field, f'"{field}"']) for field in fields]
    return ",".join(csv_fields) + _pick_usual_or_rare(rng, "", "\r", " ")
