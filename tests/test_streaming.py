"""Tests that streams are consistent across restarts, replayed batches and out-of-order data."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridgauge import schemas
from gridgauge.monitoring.export import Exporter
from gridgauge.monitoring.usage import MEMORY
from gridgauge.operators import versions
from gridgauge.registry import load_reference_sql
from gridgauge.sinks import folders
from gridgauge.sinks.archive import WindowArchive
from gridgauge.sinks.tables import read_batches
from gridgauge.sources.tables import load
from gridgauge.streaming.energy import EnergyLoadStream
from gridgauge.streaming.history import CpuTrendStream, WindowStatsStream
from gridgauge.streaming.job import (
    MicroBatchTable,
    make_upsert_combiner,
    make_aggregate_combiner,
)
from gridgauge.streaming.samples import (
    ContainerSessionsStream,
    CurrentMemoryStream,
    ExportStream,
    LateSamplesStream,
)
from tests.helpers import (
    assert_same_rows,
    make_history,
    make_lines,
    make_samples,
    collect_rows,
    run_duckdb_sql,
    sample,
    second,
    settings,
    read_visible_files,
    window_file_name,
)

MIB = 1_048_576


def export_stream(spark, folder):
    return ExportStream(
        spark, folder, Exporter(WindowArchive(spark, f"{folder}/archive"))
    )


def memory(offset, mib, **kwargs):
    return sample(MEMORY.metric_name, offset, mib * MIB, **kwargs)


def append_input_and_run(make_job, df, tmp_path):
    """Append `df` to the input, then run a new job instance on all available data."""
    spark = df.sparkSession
    input_dir = str(tmp_path / "inbox")
    df.coalesce(1).write.mode("append").parquet(input_dir)
    job = make_job(spark, str(tmp_path / "job"))
    stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
    job.start(stream_df, {"availableNow": True}).awaitTermination()
    return job


@pytest.mark.parametrize(
    ("name", "make_job", "table", "comes_first"),
    [
        (
            "export_stream",
            export_stream,
            "container_samples",
            "received_at < '2026-05-24 00:35:20Z'",
        ),
        ("stream_late_samples", LateSamplesStream, "container_samples", "hash(ts) > 0"),
        (
            "stream_current_memory",
            CurrentMemoryStream,
            "container_samples",
            "hash(ts) > 0",
        ),
        (
            "stream_container_sessions",
            ContainerSessionsStream,
            "container_samples",
            "hash(ts) > 0",
        ),
        (
            "stream_window_stats",
            WindowStatsStream,
            "metric_history",
            "hash(line_id) > 0",
        ),
        ("stream_cpu_trend", CpuTrendStream, "metric_history", "hash(line_id) > 0"),
        ("stream_energy_load", EnergyLoadStream, "energy_lines", "hash(line_no) > 0"),
    ],
)
def test_job_output_is_exactly_once_after_failure_before_commit(
    spark, data_root, tmp_path, name, make_job, table, comes_first
):
    def make_failing_job(*args):
        job = make_job(*args)
        write_batch = job.write_batch

        def write_then_fail(*batch_args):
            write_batch(*batch_args)
            raise RuntimeError("stopped before the commit")

        job.write_batch = write_then_fail
        return job

    df = load(spark, str(data_root / "sf0.001"), table)
    with pytest.raises(Exception, match="stopped before the commit"):
        append_input_and_run(make_failing_job, df.where(comes_first), tmp_path)
    job = append_input_and_run(make_job, df.where(f"NOT ({comes_first})"), tmp_path)
    assert len(read_visible_files(tmp_path / "job/checkpoint/commits")) == 2
    assert_same_rows(
        collect_rows(job.result()),
        run_duckdb_sql(load_reference_sql()[name], data_root / "sf0.001")[1],
    )


def test_window_closes_at_deadline_and_late_samples_apply_to_next_window(
    spark, tmp_path
):
    def run_export(*rows):
        job = append_input_and_run(export_stream, make_samples(spark, rows), tmp_path)
        return dict(collect_rows(job.result(), "instante", "valor"))

    assert run_export(memory(290, 1), memory(295, 2, received=329.999)) == {}
    first_window = {second(t): 1.0 if t < 295 else 2.0 for t in range(290, 300)}
    assert run_export(memory(298, 3, received=330)) == first_window
    next_window = {second(t): 3.0 for t in range(300, 598)}
    assert (
        run_export(sample("unrelated", 630, None, "other"))
        == first_window | next_window
    )


def test_backfill_updates_old_window_without_state_store(spark, tmp_path):
    for offset, value in ((0, 1), (86_400, 5), (1, 2)):
        job = append_input_and_run(
            WindowStatsStream, make_history(spark, [("a", offset, value)]), tmp_path
        )
    actual = collect_rows(
        job.result(), "window_start", "n_rows", "valor_medio", "valor_maximo"
    )
    assert sorted(actual) == [(second(0), 2, 1.5, 2.0), (second(86_400), 1, 5.0, 5.0)]
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_export_stream_preserves_existing_window_file_without_listing_archive(
    spark, tmp_path
):
    archive = tmp_path / "job/archive"
    archive.mkdir(parents=True)
    (archive / window_file_name(second(0), second(300))).touch()
    with patch.object(folders, "list_names", wraps=folders.list_names) as list_spy:
        job = append_input_and_run(
            export_stream,
            make_samples(spark, [memory(10, 1), memory(700, 2)]),
            tmp_path,
        )
    assert str(archive) not in {call.args[1] for call in list_spy.call_args_list}
    assert sorted(collect_rows(job.result(), "instante")) == [
        (second(t),) for t in range(300, 310)
    ]


def test_trend_batch_reads_only_moment_buckets_for_its_services(spark, tmp_path):
    job = append_input_and_run(
        CpuTrendStream,
        make_history(spark, [(f"s{n}", 0, 1) for n in range(40)]),
        tmp_path,
    )
    bucket_df = spark.sql("SELECT 's7' AS contenedor, pmod(hash('s7'), 16) AS own")
    for file in (tmp_path / "job/moments").glob("*/*/*.parquet"):
        if file.parent.name != f"bucket={bucket_df.first().own}":
            # Corrupt the file so that any attempt to read it fails.
            file.write_text("not Parquet")
    batch_df = make_history(
        spark, [("s7", 60 * minute, 1 + minute) for minute in range(1, 5)]
    )
    job = append_input_and_run(CpuTrendStream, batch_df, tmp_path)
    assert collect_rows(job.result(), "contenedor", "n_points", "slope") == [
        ("s7", 5, 1.0)
    ]


def test_energy_stream_quarantines_malformed_lines(spark, tmp_path):
    # The second line is intentionally truncated.
    lines = make_lines(spark, day=["2024-01-01 05:00:00,1,2,5,1", "2024-01-01 06:00"])
    assert collect_rows(
        append_input_and_run(EnergyLoadStream, lines, tmp_path).result(),
        "hora_dia",
        "n_rows",
    ) == [(5, 1)]
    quarantined_df = read_batches(
        spark, str(tmp_path / "job/quarantine"), schemas.LINES
    )
    assert collect_rows(quarantined_df) == [("day", 3, "2024-01-01 06:00")]


def test_late_rows_are_kept_for_backfill(spark, tmp_path):
    rows = [memory(0, 1, received=329.9999), memory(299, 2, received=330)]
    job = append_input_and_run(LateSamplesStream, make_samples(spark, rows), tmp_path)
    assert collect_rows(job.result()) == [(second(0), "core", 2, 1, 329_999)]
    assert collect_rows(job.late_rows(), "ts") == [(second(299),)]


def test_late_sample_merges_two_sessions(spark, tmp_path):
    def sessionize(*offsets):
        df = make_samples(spark, [memory(t, 1, id="c") for t in offsets])
        return sorted(
            collect_rows(
                append_input_and_run(ContainerSessionsStream, df, tmp_path).result()
            )
        )

    assert len(sessionize(3_540, 3_660)) == 2
    assert sessionize(3_600) == [("c", second(3_540), second(3_660), 3)]


def test_correction_replaces_point_only_if_file_name_sorts_later(spark, tmp_path):
    def run_trend(file_name, values):
        df = make_history(spark, [("a", hour * 3_600, v) for hour, v in values.items()])
        job = append_input_and_run(
            CpuTrendStream, df.withColumn("file_name", lit(file_name)), tmp_path
        )
        return collect_rows(job.result(), "n_points", "slope")

    assert run_trend("b.csv", {0: None}) == []
    assert run_trend("b.csv", {0: 0, 1: 0, 2: 0, 3: 0, 4: 300}) == [(5, 1.0)]
    assert run_trend("a.csv", {4: 9_000}) == [(5, 1.0)]
    assert run_trend("c.csv", {4: 0}) == [(5, 0.0)]


@pytest.mark.parametrize(
    ("combine", "expected"),
    [
        (make_upsert_combiner("k"), {0: 3, 1: 4, 2: 2}),
        (make_aggregate_combiner(["k"], {"v": F.sum}), {0: 3, 1: 5, 2: 2}),
    ],
)
def test_micro_batch_table_reads_from_latest_checkpoint_onward(
    spark, tmp_path, combine, expected
):
    schema = schemas.make_schema(k=schemas.LONG, v=schemas.LONG)
    table = MicroBatchTable(spark, str(tmp_path), schema, combine, checkpoint_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.put(spark.sql(f"SELECT {batch_id % 3} AS k, {batch_id} AS v"), batch_id)
    assert dict(collect_rows(table.read())) == expected
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def count_first_sort_rows(df) -> int:
    """Return the input row count of the sort nearest the source. `df` must have been executed."""
    node = df._jdf.queryExecution().executedPlan()
    n_rows = 0
    below_sort = False
    while True:
        below_sort |= node.nodeName() == "Sort"
        for name in ("pythonNumRowsReceived", "numOutputRows"):
            if below_sort and node.metrics().contains(name):
                n_rows = node.metrics().apply(name).value()
                below_sort = False
        if node.children().isEmpty():
            return n_rows
        node = node.children().head()


@pytest.mark.parametrize("n_scrapes", [10, 100])
def test_current_memory_sorts_one_sample_per_series(spark, tmp_path, n_scrapes):
    rows = [
        memory(-t, t + delta, id=c)
        for t in range(n_scrapes)
        for c in "ab"
        for delta in (1, 0)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        latest_df = CurrentMemoryStream(spark, str(tmp_path)).prepare(
            make_samples(spark, rows).coalesce(1)
        )
        assert [row.sample_value for row in latest_df.collect()] == [MIB, MIB]
        assert count_first_sort_rows(latest_df) == 2


@pytest.mark.parametrize(
    ("limit", "once_per_key"), [(100, False), (1_000, True), (10**6, True)]
)
def test_drop_superseded_keeps_latest_records_at_any_memory_limit(
    spark, monkeypatch, limit, once_per_key
):
    monkeypatch.setattr(versions, "MAX_HELD_BYTES", limit)
    rows = [(n % 7 or None, n % 5 or None, n % 11 or None) for n in range(200)] + [
        (9, None, 1)
    ]
    df = spark.createDataFrame(rows, "k long, t long, v long").coalesce(1)
    key_and_order_cols = ["k"], ["t", "v"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        pruned_df = versions.drop_superseded(df, *key_and_order_cols)
        assert (pruned_df.count() == 8) == once_per_key
        actual = collect_rows(
            versions.get_latest_records(pruned_df, *key_and_order_cols, [])
        )
    assert_same_rows(
        actual, collect_rows(versions.get_latest_records(df, *key_and_order_cols, []))
    )
