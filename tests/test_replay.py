"""Tests that replay delivers every row in arrival-ordered batches without sorting the input."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from gridgauge.monitoring.usage import MEMORY
from gridgauge.operators import sizing
from gridgauge.streaming import queries
from gridgauge.streaming.job import StreamJob, replay
from tests.helpers import (
    make_history,
    make_samples,
    collect_rows,
    sample,
    second,
    window_file_name,
)


def replay_and_assert_no_sort(query, df, path) -> list[tuple]:
    """Return the query's rows, asserting that replay avoids partitioned writes, which sort."""
    df.coalesce(1).write.parquet(f"{path}.parquet")
    original = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original
    ) as write_spy:
        result = query(df.sparkSession, str(path.parent))
    write_kwargs = [
        call.kwargs for call in write_spy.call_args_list if "/replay-" in call.args[1]
    ]
    assert write_kwargs == [{}] * 3
    return sorted(collect_rows(result))


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        ([9, 0, 4, 1], [[1, 3], [2], [0]]),
        ([0, None, 9], [[0], [1, 2]]),
        ([5], [[0]]),
        ([], []),
    ],
)
def test_replay_emits_one_batch_per_non_empty_range(
    spark, tmp_path, arrivals, expected
):
    batches = []

    class BatchRecorder(StreamJob):
        def write_batch(self, batch_df, batch_id):
            batches.append(sorted(n for (n,) in collect_rows(batch_df, "n")))

        def result(self):
            return batches

    df = spark.createDataFrame(list(enumerate(arrivals)), "n int, arrival int")
    assert replay(df, col("arrival"), BatchRecorder(spark, str(tmp_path))) == expected


def test_window_stats_do_not_sort_input(spark, tmp_path):
    history = make_history(spark, [("a", 0, 1), ("a", 1, 5), ("a", 1, 3)])
    actual = replay_and_assert_no_sort(
        queries.stream_window_stats, history, tmp_path / "metric_history"
    )
    assert actual == [(second(0), "a", "cpu_usage", 3, 3.0, 5.0)]


def test_cpu_trends_do_not_sort_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    history = make_history(
        spark, [("a", 240, 99), *(("a", 60 * n, 2 * n) for n in range(5))]
    )
    actual = replay_and_assert_no_sort(
        queries.stream_cpu_trend, history, tmp_path / "metric_history"
    )
    assert actual == [("a", 5, second(240), 2.0, "tendencia_ascendente")]


@pytest.fixture
def samples(spark):
    """Return memory samples for one container in three batches, the last of which is late."""
    rows = [
        sample(MEMORY.metric_name, offset, mib * 2**20, received=received, id="c")
        for offset, mib, received in [(0, 1, 0), (330, 2, 330), (30, 3, 660)]
    ]
    return make_samples(spark, rows)


def test_export_stream_does_not_sort_input(samples, tmp_path):
    actual = replay_and_assert_no_sort(
        queries.export_stream, samples, tmp_path / "container_samples"
    )
    file_name = window_file_name(second(0), second(300))
    assert actual[:300] == [
        (file_name, second(t), "core", "memory_usage", 1.0, "MiB") for t in range(300)
    ]
    assert [row[4] for row in actual[300:]] == [2.0] * 270


def test_container_sessions_do_not_sort_input(samples, tmp_path):
    query = queries.stream_container_sessions
    path = tmp_path / "container_samples"
    expected = [("c", second(0), second(30), 2), ("c", second(330), second(330), 1)]
    assert replay_and_assert_no_sort(query, samples, path) == expected


def test_current_memory_does_not_sort_input(samples, tmp_path):
    query = queries.stream_current_memory
    path = tmp_path / "container_samples"
    assert replay_and_assert_no_sort(query, samples, path) == [
        ("core", 1, 2.0, second(330))
    ]


def test_late_sample_counts_do_not_sort_input(samples, tmp_path):
    query = queries.stream_late_samples
    path = tmp_path / "container_samples"
    expected = [(second(0), "core", 2, 1, 630_000), (second(300), "core", 1, 0, 0)]
    assert replay_and_assert_no_sort(query, samples, path) == expected
