"""Tests for the window archive and its export jobs. Failed responses are synthetic."""

import json
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from gridgauge import schemas
from gridgauge.history.upkeep import open_keyed_history
from gridgauge.monitoring.backfill import export_requests, export_responses
from gridgauge.monitoring.corrections import (
    backfill_late_samples,
    compute_late_corrections,
)
from gridgauge.monitoring.export import Exporter
from gridgauge.monitoring.usage import CPU, MEMORY
from gridgauge.sinks import folders
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sources.history_csv import read_history_folder
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_samples,
    collect_rows,
    sample,
    second,
    settings,
    stopping_at_move,
    read_visible_files,
    window_file_name,
)


def name(start, end):
    return window_file_name(second(start), second(end))


def counts(report):
    return (
        report.rows_written,
        report.windows_written,
        report.windows_skipped,
        report.windows_empty,
    )


@pytest.fixture(scope="module")
def samples(spark):
    """16 minutes of samples for three services (two monitored), from a minute before `START`."""
    return make_samples(
        spark,
        (
            sample(spec.metric_name, t, 1_000 + t, service)
            for spec in (CPU, MEMORY)
            for service in ("db-1", "core", "unmonitored")
            for t in range(-60, 901, 15)
        ),
    ).coalesce(1)


@pytest.fixture
def exporter(spark, tmp_path):
    return Exporter(WindowArchive(spark, str(tmp_path)))


def test_last_closed_window_is_written_sorted_and_only_once(
    spark, samples, exporter, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert counts(exporter.export_last_window(samples, second(599))) == (
            1_200,
            1,
            0,
            0,
        )
    written_files = read_visible_files(tmp_path)
    assert len(written_files) > 1
    assert all(
        path.startswith(f"window_name={name(0, 300)}/") for path in written_files
    )
    lines = [
        line.split(",")
        for line in b"".join(written_files.values()).decode().splitlines()
    ]
    assert lines[0] == ["2024-01-01 00:00:00", "core", "cpu_usage", "100.0", "percent"]
    assert lines[-1][:3] == ["2024-01-01 00:04:59", "db-1", "memory_usage"]
    assert lines == sorted(lines, key=lambda line: (line[0], line[2], line[1]))

    modified_df = samples.withColumn("sample_value", col("sample_value") * 2)
    assert counts(exporter.export_last_window(modified_df, second(300))) == (0, 0, 1, 0)
    assert read_visible_files(tmp_path) == written_files


def test_empty_window_is_reported_and_stays_pending(samples, exporter, tmp_path):
    report = replace(exporter, services="nothing").export_last_window(
        samples, second(300)
    )
    assert counts(report) == (0, 0, 0, 1)
    assert collect_rows(exporter.archive.outcomes(report)) == [(name(0, 300), "empty")]
    assert read_visible_files(tmp_path) == {}
    assert exporter.export_last_window(samples, second(300)).windows_written == 1


def test_adjacent_windows_match_single_range_export(spark, samples, exporter, tmp_path):
    assert exporter.export_pending(samples, second(900)).windows_written == 4
    assert counts(exporter.export_pending(samples, second(900))) == (0, 0, 4, 0)
    exporter.export_range(samples, second(-300), second(900))

    archive_df = exporter.archive.read()
    is_range = col("window_name") == name(-300, 900)
    range_rows, window_rows = (
        collect_rows(archive_df.where(predicate).drop("window_name"))
        for predicate in (is_range, ~is_range)
    )
    assert_same_rows(window_rows, range_rows)
    folder_df = read_history_folder(spark, str(tmp_path)).drop("line_id", "line_text")
    assert_same_rows(collect_rows(folder_df), collect_rows(archive_df))


def test_skips_windows_archived_externally_or_as_plain_files(
    spark, samples, exporter, tmp_path
):
    (tmp_path / name(0, 300)).write_text(
        "2024-01-01 00:00:00,core,cpu_usage,1,percent\n"
    )
    external_df = spark.createDataFrame(
        [(name(300, 600),), (name(601, 900),)], "file_name string"
    )
    report = exporter.export_pending(samples, second(900), external_df, since=second(0))
    assert counts(report) == (1_200, 1, 1, 0)
    row_counts = dict(
        collect_rows(exporter.archive.read().groupBy("window_name").count())
    )
    assert row_counts == {name(0, 300): 1, name(600, 900): 1_200}


def test_empty_plain_file_counts_as_archived(samples, exporter, tmp_path):
    (tmp_path / name(0, 300)).touch()
    assert counts(exporter.export_last_window(samples, second(300))) == (0, 0, 1, 0)
    assert counts(exporter.export_pending(samples, second(300), since=second(0))) == (
        0,
        0,
        1,
        0,
    )


def test_unselected_services_have_no_pending_windows(samples, exporter):
    report = replace(exporter, services="nothing").export_pending(samples, second(900))
    assert counts(report) == (0, 0, 0, 0)


def test_late_samples_update_history_but_not_archive(spark, tmp_path):
    def make_memory_sample(offset, mib, **kwargs):
        return sample(MEMORY.metric_name, offset, mib * 2**20, **kwargs)

    on_time_rows = [make_memory_sample(0, 1), make_memory_sample(0, 5, service="db")]
    late_rows = [
        make_memory_sample(150, 2, received=640),
        make_memory_sample(0, 5, service="db", received=640),
    ]
    samples = make_samples(spark, on_time_rows + late_rows)
    exporter = Exporter(WindowArchive(spark, f"{tmp_path}/archive"), step_seconds=100)
    exporter.export_timely(samples, None, second(600), grace_seconds=30)
    archived_files = read_visible_files(tmp_path / "archive")
    history = open_keyed_history(spark, f"{tmp_path}/points")
    history.create(exporter.archive.read())

    corrections = compute_late_corrections(samples, exporter, second(600), 30)
    assert (
        "dynamicpruning" in corrections._jdf.queryExecution().executedPlan().toString()
    )
    with stopping_at_move(3), pytest.raises(SimulatedCrash):
        backfill_late_samples(samples, exporter, history, second(600), 30, "monday")
    for _ in range(2):
        merged_df = backfill_late_samples(
            samples, exporter, history, second(600), 30, "monday"
        )
        changed_df = merged_df.where("outcome != 'kept'").drop("metrica", "unidad")
        assert sorted(collect_rows(changed_df)) == [
            (second(200), "core", 2.0, "updated", 1.0),
            (second(300), "core", 2.0, "inserted", None),
            (second(400), "core", 2.0, "inserted", None),
        ]
    assert (
        merged_df.count() == 8
        and read_visible_files(tmp_path / "archive") == archived_files
    )


def test_ticks_restart_per_window_when_step_does_not_divide_window(samples, exporter):
    exporter = replace(exporter, window_seconds=100, step_seconds=45)
    exporter.export_pending(samples, second(250), since=second(0))
    timestamps = {ts for (ts,) in collect_rows(exporter.archive.read(), "instante")}
    assert timestamps == {second(t) for t in (0, 45, 90, 100, 145, 190)}


def test_partially_written_window_is_ignored_and_rewritten(
    spark, samples, exporter, tmp_path
):
    staging_dir = tmp_path / ".spark-staging-stopped" / f"window_name={name(0, 300)}"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-00000.csv").write_text("2024-01-01 00:00:00,core,cpu_us")
    assert exporter.archive.read().count() == 0
    assert counts(exporter.export_last_window(samples, second(300))) == (1_200, 1, 0, 0)
    assert exporter.archive.read().count() == 1_200


def test_reports_outcome_for_every_request(spark, samples, exporter):
    early = "2023-12-31 23:00:00"
    start = "2024-01-01T00:00:00Z"
    end = "2024-01-01T01:01:00+01:00"
    expected_by_request = {
        (early, end, None, 7_200): ("empty", None, 0),
        (early, end, None, 3_600): ("written", None, 4),
        (early, end, 0, 1): ("superseded", None, 0),
        ("", None, 60, 30): ("written", None, 8),
        ("0001-01-01 00:00:00", "9999-01-01 00:00:00", None, 86_400): (
            "written",
            None,
            4,
        ),
        (None, None, 0, 1): ("rejected", "window_not_positive", 0),
        (start, "", None, 1): ("rejected", "one_bound_only", 0),
        (start, "soon", None, 1): ("rejected", "unreadable_bound", 0),
        (start, "2024-01-01 00:00:00.9", None, 1): (
            "rejected",
            "end_not_after_start",
            0,
        ),
        (start, end, None, 0): ("rejected", "step_not_positive", 0),
    }
    requests_df = spark.createDataFrame(
        [
            (request_id, second(130), *request)
            for request_id, request in enumerate(expected_by_request)
        ],
        schemas.EXPORT_REQUESTS,
    )
    outcomes = sorted(collect_rows(export_requests(requests_df, samples, exporter)))
    assert [row[2:] for row in outcomes] == list(expected_by_request.values())
    assert outcomes[3][1] == name(60, 120)

    rerun_df = export_requests(requests_df, samples, exporter)
    assert set(collect_rows(rerun_df, "outcome", "n_rows")) == {
        ("skipped", 0),
        ("rejected", 0),
    }
    assert exporter.archive.read().count() == 16


def test_archives_first_complete_successful_attempt(spark, tmp_path):
    def make_response(*values, timestamp=second(0).timestamp()):
        result = [{"values": [[timestamp, value] for value in values]}]
        return json.dumps({"status": "success", "data": {"result": result}})

    attempts = {
        (1, 1): {"memory_usage": make_response("1"), "cpu_usage": '{"status":"error"}'},
        (1, 2): {"memory_usage": make_response("2")},
        (1, 3): {
            "memory_usage": make_response(),
            "cpu_usage": make_response("3", timestamp="never"),
        },
        (1, 4): {
            "memory_usage": make_response(),
            "cpu_usage": make_response("4", "4", "many"),
        },
        (1, 5): {"memory_usage": make_response("5"), "cpu_usage": make_response("5")},
        (2, 1): {
            "memory_usage": make_response("6"),
            "cpu_usage": make_response("6"),
            "other": None,
        },
    }
    rows = [
        (0, exporter_id, second(0), second(300), attempt, metric, "u", body)
        for (exporter_id, attempt), bodies in attempts.items()
        for metric, body in bodies.items()
    ]
    responses = spark.createDataFrame(rows, schemas.RESPONSES)
    archive = WindowArchive(spark, str(tmp_path), per_exporter=True)
    report = export_responses(responses, archive)
    archived_rows = collect_rows(archive.read(), "exporter_id", "valor")
    assert_same_rows(archived_rows, [(1, 4.0), (1, 4.0), (1, None)])
    outcomes = collect_rows(archive.outcomes(report), "exporter_id", "outcome")
    assert dict(outcomes) == {1: "written", 2: "empty"}
    assert counts(export_responses(responses, archive)) == (0, 0, 1, 1)


def make_saved_responses(spark, windows, failed_windows=()):
    """Build one attempt per (exporter_id, start), with two points per metric, latest first."""

    def make_response(exporter_id, start):
        points = [
            [second(start + offset).timestamp(), str(exporter_id)] for offset in (1, 0)
        ]
        status = "error" if (exporter_id, start) in failed_windows else "success"
        return json.dumps({"status": status, "data": {"result": [{"values": points}]}})

    rows = [
        (
            exporter_id,
            second(start),
            second(start + 300),
            1,
            metric,
            "u",
            make_response(exporter_id, start),
        )
        for exporter_id, start in windows
        for metric in (schemas.MEMORY, schemas.CPU)
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], schemas.RESPONSES
    )


def test_many_windows_are_written_sorted_and_published_on_executors(spark, tmp_path):
    windows = [(exporter_id, start) for exporter_id in range(6) for start in (0, 300)]
    archive = WindowArchive(spark, f"{tmp_path}/first", per_exporter=True)
    with patch.object(folders, "move") as mock_move:
        assert counts(
            export_responses(make_saved_responses(spark, windows), archive)
        ) == (48, 12, 0, 0)
    mock_move.assert_not_called()
    for exporter_id, start in windows:
        partition_dir = (
            f"first/exporter_id={exporter_id}/window_name={name(start, start + 300)}"
        )
        assert b"".join(
            read_visible_files(tmp_path / partition_dir).values()
        ).decode().splitlines() == [
            f"{second(start + offset):%Y-%m-%d %H:%M:%S},desconocido,{metric},{exporter_id}.0,u"
            for offset in (0, 1)
            for metric in (schemas.CPU, schemas.MEMORY)
        ]

    existing_files = dict.fromkeys(
        [name(0, 300), f"window_name={name(300, 600)}/part-0.csv"], b""
    )
    for path in (tmp_path / "second/exporter_id=0" / entry for entry in existing_files):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    assert replace(archive, path=f"{tmp_path}/second").add(archive.read(), 12) == (
        48,
        10,
    )
    assert read_visible_files(tmp_path / "second/exporter_id=0") == existing_files


def test_outcomes_for_many_windows_avoid_sequential_existence_checks(spark, tmp_path):
    windows = [(exporter_id, 0) for exporter_id in range(8)]
    archive = WindowArchive(spark, str(tmp_path), per_exporter=True)
    for failed_windows, expected in (
        (windows, ["empty"] * 8),
        (windows[3:], ["written"] * 3 + ["empty"] * 5),
        (windows[7:], ["skipped"] * 3 + ["written"] * 4 + ["empty"]),
    ):
        with patch.object(folders, "exists", wraps=folders.exists) as mock_exists:
            report = export_responses(
                make_saved_responses(spark, windows, failed_windows), archive
            )
            outcomes = collect_rows(archive.outcomes(report), "exporter_id", "outcome")
        mock_exists.assert_not_called()
        assert sorted(outcomes) == list(enumerate(expected))
        assert report.windows_written == expected.count("written")


def test_response_window_lookups_use_default_parallelism(spark, tmp_path):
    archive = WindowArchive(spark, str(tmp_path), per_exporter=True)
    report = export_responses(
        make_saved_responses(spark, [(n, 0) for n in range(12)]), archive
    )
    outcomes = collect_rows(
        archive.outcomes(report).selectExpr("outcome", "spark_partition_id()")
    )
    assert [outcome for outcome, _ in outcomes] == ["written"] * 12
    assert (
        len({partition_id for _, partition_id in outcomes})
        == spark.sparkContext.defaultParallelism
    )
