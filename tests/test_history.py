"""Example-based tests for history reports and table maintenance."""

import math
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import explode, lit

from gridgauge import schemas
from gridgauge.history import analysis, reports, upkeep
from gridgauge.history.retention import ColdStore
from gridgauge.sinks import folders
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.tables import read_batches
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    make_history,
    collect_rows,
    second,
    stopping_at_move,
    read_visible_files,
    window_file_name,
)


def test_rankings_put_nan_first_and_null_last(spark):
    rows = [("low", 0, 2.0625), ("nan", 0, "nan"), ("nan", 1, 1)]
    rows += [("none", 0, None), (None, None, 9)]
    for ranking in (
        reports.memory_mean(make_history(spark, rows, schemas.MEMORY)),
        reports.cpu_peak(make_history(spark, rows)),
    ):
        (service, value), *rest = collect_rows(ranking)
        assert (service, math.isnan(value)) == ("nan", True)
        assert rest == [(None, 9.0), ("low", 2.063), ("none", None)]


def test_memory_over_time_is_ordered_with_nulls_first(spark):
    rows = [
        ("b", 1, 0.5005),
        ("a", 1, -0.5005),
        (None, 1, None),
        ("Z", 1, "inf"),
        ("z", None, 1),
    ]
    series = reports.memory_over_time(make_history(spark, rows, schemas.MEMORY))
    assert collect_rows(series, "memoria_mib") == [
        (1.0,),
        (None,),
        (math.inf,),
        (-0.501,),
        (0.501,),
    ]


def test_load_timestamp_and_null_timestamps_count_as_after(spark):
    history = make_history(
        spark, [("a", 9, 1), ("a", 10, 2), ("a", 10, 4), ("a", None, 9)]
    )
    assert collect_rows(reports.compare_before_after(history, second(10))) == [
        ("antes", "a", "cpu_usage", 1.0, 1.0),
        ("despues", "a", "cpu_usage", 5.0, 9.0),
    ]


def test_load_impact_covers_15_minutes_before_and_after(spark):
    history = make_history(
        spark, [("a", 7 + lag, lag) for lag in (-901, -900, -1, 0, 899, 900)]
    )
    loads = spark.createDataFrame(
        [(1, second(7), None), (2, None, "x")], schemas.LOAD_MOMENTS
    )
    assert collect_rows(analysis.compute_load_impact(history, loads)) == [
        (1, "a", "cpu_usage", 2, 2, -450.5, 449.5, -1.0, 899.0, 900.0)
    ]


def test_busy_episode_is_split_by_correction_but_not_by_null(spark):
    points = [
        (3_540, 100),
        (3_600, 300),
        (3_600, None),
        (3_661, 100),
        (3_662, 100),
        (3_663, 100),
    ]
    history = make_history(spark, [("a", t, v) for t, v in [*points, (3_662, 99)]])
    episodes = analysis.find_busy_episodes(history)
    assert sorted(collect_rows(episodes, "started_at", "n_points", "cpu_mean")) == [
        (second(3_540), 2, 200.0),
        (second(3_661), 1, 100.0),
        (second(3_663), 1, 100.0),
    ]


def test_coverage_merges_adjacent_file_intervals(spark):
    ranges = [(0, 10), (10, 20), (30, 60), (35, 45), (40, 50), (99, 70)]
    file_names = [
        (window_file_name(second(start), second(end)),) for start, end in ranges
    ]
    intervals = [(0, 20, "single"), (20, 30, "missing"), (30, 35, "single")]
    intervals += [(35, 50, "overlap"), (50, 60, "single")]
    assert_same_rows(
        collect_rows(
            upkeep.coverage(spark.createDataFrame(file_names * 2, "file_name string"))
        ),
        [(second(start), second(end), label) for start, end, label in intervals],
    )


def test_compaction_is_idempotent_for_daily_partitions_and_quarantine(spark, tmp_path):
    valid_rows = [("a", 0, 1), ("a", 0, 2), ("a", 86_399, 3), ("a", 86_400, 4)]
    invalid_rows = [("a", 0, "nan"), ("a", 0, None), (None, 0, 1), ("a", None, 1)]
    history = make_history(spark, valid_rows + invalid_rows)
    for _ in range(2):
        table = upkeep.compact_history(
            history, str(tmp_path / "points"), str(tmp_path / "bad")
        )
        assert sorted(collect_rows(table, "valor", "n_versions")) == [
            (2.0, 2),
            (3.0, 1),
            (4.0, 1),
        ]
        assert spark.read.parquet(str(tmp_path / "bad")).count() == 4
    partitions = {
        path.split("/")[0] for path in read_visible_files(tmp_path / "points")
    }
    assert partitions == {"dia=2024-01-01", "dia=2024-01-02"}


def test_cluster_usage_sums_per_service_minute_means(spark):
    rows = [("a", 0, 10), ("a", 59, 30), ("b", 1, 9), ("b", 1, 5), ("b", 60, 7)]
    history = make_history(spark, rows)
    assert sorted(collect_rows(analysis.compute_cluster_usage(history))) == [
        (second(0), "cpu_usage", 2, 25.0, 20.0),
        (second(60), "cpu_usage", 1, 7.0, 7.0),
    ]


def test_correlation_uses_only_matching_timestamps(spark):
    cpu = [(service, t, v) for service in "ab" for t, v in enumerate([1, 2, 3, 99])]
    memory = [("a", 0, 10), ("a", 1, 30), ("a", 2, 20), ("b", 0, 7), ("b", 2, 7)]
    history = make_history(spark, cpu).union(
        make_history(spark, memory, schemas.MEMORY)
    )
    assert_same_rows(
        collect_rows(analysis.compute_cpu_memory_correlation(history)),
        [("a", 3, 2.0, 20.0, 0.5), ("b", 2, 2.0, 7.0, None)],
    )


def test_detects_gaps_over_one_minute_between_valid_values(spark):
    rows = [("a", 0, 1), ("a", 60, 1), ("a", 90, None), ("b", 90, 1), ("a", 121, 1)]
    gaps = collect_rows(analysis.find_gaps(make_history(spark, rows)))
    assert gaps == [("a", "cpu_usage", second(60), second(121), 61)]


def test_manifest_reports_window_bounds_and_content_stats_per_file(spark):
    history = make_history(
        spark, [("a", 5, 1), ("a", 400, 1), ("b", None, 1), (None, 7, 1)]
    )
    ranges = {(0, 300): True, (1, 301): False, (0, 600): False}
    files = [
        (second(start), second(end), is_regular)
        for (start, end), is_regular in ranges.items()
    ]
    files = [(window_file_name(*file[:2]), *file) for file in files]
    files.append(("notes.csv", None, None, False))
    per_file_df = history.withColumn(
        "file_name", explode(lit([name for name, *_ in files]))
    )
    expected = [(*file, 4, 2, second(5), second(400)) for file in files]
    assert_same_rows(collect_rows(upkeep.build_manifest(per_file_df)), expected)


def test_downsampling_weights_points_equally_and_partitions_by_bucket_size(
    spark, tmp_path
):
    history = make_history(spark, [("a", 0, 1), ("a", 1, 8), ("a", 60, 3)])
    table = upkeep.write_downsampled(history, str(tmp_path / "t")).drop(
        "contenedor", "metrica"
    )
    assert sorted(collect_rows(table)) == [
        (60, second(0), 2, 1.0, 4.5, 8.0, 8.0),
        (60, second(60), 1, 3.0, 3.0, 3.0, 3.0),
        (3_600, second(0), 3, 1.0, 4.0, 8.0, 3.0),
        (86_400, second(0), 3, 1.0, 4.0, 8.0, 3.0),
    ]
    partitions = {path.split("/")[0] for path in read_visible_files(tmp_path / "t")}
    assert partitions == {f"bucket_seconds={size}" for size in (60, 3_600, 86_400)}


def test_merge_quarantines_invalid_rows_without_overwriting_existing_values(
    spark, tmp_path
):
    table = upkeep.create_keyed_history(
        make_history(spark, [("a", 0, 1)]), f"{tmp_path}/points"
    )
    incoming_df = make_history(spark, [("a", 0, None), (None, 1, 2), ("a", 1, 3)])
    merged_df = upkeep.merge(incoming_df, table, f"{tmp_path}/bad", "monday")
    assert sorted(collect_rows(merged_df, "valor", "outcome")) == [
        (1.0, "kept"),
        (3.0, "inserted"),
    ]
    quarantined_df = read_batches(spark, f"{tmp_path}/bad", schemas.HISTORY_LINES)
    assert_same_rows(collect_rows(quarantined_df), collect_rows(incoming_df)[:2])


@pytest.mark.parametrize("move", [2, 3, 4, 5])
def test_expired_windows_move_exactly_once_after_crash(spark, tmp_path, move):
    ranges = [(-300, 0), (0, 300), (100, 301)]
    expired_file, expired_dir, unexpired_file = (
        window_file_name(second(start), second(end)) for start, end in ranges
    )
    for path in (
        expired_file,
        f"window_name={expired_dir}/part-0.csv",
        unexpired_file,
        "notes.csv",
    ):
        (tmp_path / "live" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "live" / path).write_text("2030-01-01 00:00:00, a ,,-Inf,u\n" * 2)
    cold_store = ColdStore(WindowArchive(spark, f"{tmp_path}/live"), f"{tmp_path}/cold")
    with stopping_at_move(move), pytest.raises(SimulatedCrash):
        cold_store.take_expired(second(300))
    assert [cold_store.take_expired(second(300)) for _ in range(2)] == [2, 0]

    window_months = [
        (expired_file, date(2023, 12, 1)),
        (expired_dir, date(2024, 1, 1)),
    ] * 2
    expected = [
        (name, " a ", None, -math.inf, "u", month) for name, month in window_months
    ]
    assert_same_rows(collect_rows(cold_store.read().drop("instante")), expected)
    assert set(read_visible_files(tmp_path / "live")) == {unexpired_file, "notes.csv"}


def test_many_expired_windows_are_moved_on_executors(spark, tmp_path):
    names = [
        window_file_name(second(300 * n), second(300 * n + 300)) for n in range(41)
    ]
    live_dir = tmp_path / "live archive"
    for index, name in enumerate(names):
        file = live_dir / (name if index % 2 == 0 else f"window_name={name}/part-0.csv")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"2024-01-01 00:00:00,a,m,{index},u\n")
    cold_store = ColdStore(WindowArchive(spark, str(live_dir)), f"{tmp_path}/cold")
    with patch.object(folders, "move", wraps=folders.move) as mock_move:
        assert [cold_store.take_expired(second(300 * 40)) for _ in range(2)] == [40, 0]
    assert mock_move.call_count == 3
    assert sorted(collect_rows(cold_store.read(), "window_name", "valor")) == list(
        zip(names, range(40))
    )
    assert list(read_visible_files(live_dir)) == names[40:]
    assert len(list(live_dir.glob("_retired/*.csv/*"))) == 40
