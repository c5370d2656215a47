"""Tests that rows sorted per task stay bounded and that task size does not affect results."""

import pyarrow.parquet as pq
import pytest
from gridgauge.history import upkeep
from gridgauge.monitoring import usage
from gridgauge.monitoring.corrections import backfill_late_samples
from gridgauge.monitoring.export import Exporter
from gridgauge.operators import joins, sizing
from gridgauge.sinks.archive import WindowArchive
from gridgauge.streaming.samples import ExportStream
from tests.helpers import (
    make_history,
    make_samples,
    collect_rows,
    sample,
    second,
    read_visible_files,
)


def max_rows_per_file(table_path) -> int:
    """Return the largest file row count. Each file in a day partition is one task's sort output."""
    return max(
        pq.read_metadata(file).num_rows for file in table_path.glob("*=*/*.parquet")
    )


def test_backfill_joins_and_rewrites_large_partition_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    metric = usage.MEMORY.metric_name
    rows = [sample(metric, 0, 2**20), sample(metric, 200, 2**21, received=640)]
    samples = make_samples(spark, rows)
    exporter = Exporter(
        WindowArchive(spark, f"{tmp_path}/archive"), specs=[usage.MEMORY]
    )
    exporter.export_timely(samples, None, second(300), grace_seconds=30)
    history = upkeep.open_keyed_history(spark, f"{tmp_path}/points")
    history.create(exporter.archive.read())
    merged_df = backfill_late_samples(
        samples, exporter, history, second(300), 30, "monday"
    )
    assert sorted(
        collect_rows(merged_df, "instante", "valor", "outcome", "previous_valor")
    ) == [
        (second(t), 1.0, "kept", None) if t < 200 else (second(t), 2.0, "updated", 1.0)
        for t in range(300)
    ]
    assert max_rows_per_file(tmp_path / "points") <= 75
    assert merged_df.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("n_points", [200, 600])
def test_compaction_sorts_large_partition_in_small_tasks(
    spark, tmp_path, monkeypatch, n_points
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    history = make_history(
        spark, [("a", 0, -1), *(("a", t, t) for t in range(n_points))]
    )
    compacted_df = upkeep.compact_history(
        history, f"{tmp_path}/points", f"{tmp_path}/bad"
    )
    expected = [(t, 1 if t else 2) for t in range(n_points)]
    assert sorted(collect_rows(compacted_df, "valor", "n_versions")) == expected
    assert max_rows_per_file(tmp_path / "points") <= 75


def test_merge_sorts_large_partition_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    existing_df = make_history(spark, [("a", t, 1) for t in range(200)])
    table = upkeep.create_keyed_history(existing_df, f"{tmp_path}/points")
    assert max_rows_per_file(tmp_path / "points") <= 75

    updates_df = make_history(spark, [("a", t, 2) for t in range(100, 300)])
    merged_df = upkeep.merge(updates_df, table, f"{tmp_path}/bad", "monday")
    outcomes = [(1.0, "kept"), (2.0, "updated"), (2.0, "inserted")]
    expected = [(second(t), *outcomes[t // 100]) for t in range(300)]
    assert sorted(collect_rows(merged_df, "instante", "valor", "outcome")) == expected
    assert max_rows_per_file(tmp_path / "points") <= 75


@pytest.mark.parametrize("n_services", [1, 3])
def test_export_stream_sorts_window_in_small_tasks(
    spark, tmp_path, monkeypatch, n_services
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    services = [f"db-{n}" for n in range(n_services)]
    rows = [
        sample(usage.MEMORY.metric_name, t, 2**20, name)
        for name in services
        for t in (0, 330)
    ]
    exporter = Exporter(WindowArchive(spark, f"{tmp_path}/archive"))
    ExportStream(spark, str(tmp_path), exporter).write_batch(
        make_samples(spark, rows), 0
    )
    parts = [
        data.decode().splitlines()
        for data in read_visible_files(tmp_path / "archive").values()
    ]
    assert [line for part in parts for line in part] == [
        f"{second(t):%Y-%m-%d %H:%M:%S},{name},memory_usage,1.0,MiB"
        for t in range(300)
        for name in services
    ]
    assert max(map(len, parts)) <= 75
