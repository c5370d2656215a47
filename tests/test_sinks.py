"""Tests for publishing, the CSV dialect, tables and the catalog, including crash recovery."""

import math
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from gridgauge import schemas
from gridgauge.functions.times import utc_date
from gridgauge.sinks import bulk, folders, publish, text, workspace
from gridgauge.sinks.tables import KeyedTable, append_batch, read_batches
from gridgauge.sinks.text import csv_reader, csv_writer
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_rows,
    second,
    settings,
    stopping_at_move,
    read_visible_files,
)

DAY_SECONDS = 86_400


def make_writer(content):
    def write(path):
        folder = Path(path.removeprefix("file:"))
        folder.mkdir()
        (folder / content).write_text(content)

    return write


def test_delete_temp_folder_rejects_folders_not_created_by_this_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        folders.delete_temp_folder(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_working_folders_use_checkpoint_root_and_scoped_cleanup(spark):
    outer = workspace.create_working_folder(spark, "outer")
    with workspace.cleaned_up(spark):
        inner = workspace.create_working_folder(spark, "inner")
        assert inner.startswith(workspace.get_checkpoint_root(spark))
    assert folders.exists(spark, outer)
    assert not folders.exists(spark, inner)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediates = []

    def build():
        intermediates.append(workspace.materialize(spark.range(3), "first"))
        return workspace.materialize(intermediates[0].where("id > 0"), "second")

    result = workspace.materialize_with_cleanup(spark, build)
    assert result.count() == 2 and not folders.exists(
        spark, intermediates[0].inputFiles()[0]
    )
    workspace.drop_materialized(result)
    assert not folders.exists(spark, result.inputFiles()[0])


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock(conf={"spark.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert workspace.get_checkpoint_root(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_write_once_does_not_overwrite_existing_output(spark, tmp_path):
    assert publish.write_once(spark, str(tmp_path / "t"), make_writer("old"))
    assert not publish.write_once(spark, str(tmp_path / "t"), make_writer("new"))
    assert list(read_visible_files(tmp_path)) == ["t/old"]


@pytest.mark.parametrize(("move", "survivor"), [(1, "old"), (2, "old"), (3, "new")])
def test_interrupted_replace_recovers_one_complete_version(
    spark, tmp_path, move, survivor
):
    target = str(tmp_path / "t")
    publish.replace(spark, target, make_writer("old"))
    with stopping_at_move(move), pytest.raises(SimulatedCrash):
        publish.replace(spark, target, make_writer("new"))
    publish.recover_pending_replacements(spark, str(tmp_path))
    assert list(read_visible_files(tmp_path)) == [f"t/{survivor}"]

    publish.replace(spark, target, make_writer("newest"))
    assert list(read_visible_files(tmp_path)) == ["t/newest"]
    assert list(tmp_path.glob("_retired/t/*/old"))


def test_append_batch_is_atomic_and_named_batches_are_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "t")
    df = spark.range(8, numPartitions=4)
    with pytest.raises(Exception, match="bad row"):
        append_batch(
            df.selectExpr("IF(id = 7, raise_error('bad row'), id) AS id"),
            table_path,
            "a",
        )
    assert read_batches(spark, table_path, df.schema).count() == 0
    for batch_id in ("a", "a", None):
        append_batch(df, table_path, batch_id)
    assert read_batches(spark, table_path, df.schema).count() == 16


def test_csv_dialect_round_trips_edge_case_values(spark, tmp_path):
    names = [None, "", " a ", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf"]
    names += ["\\N", "null", "ñ\\", "#"]
    values = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, -1e22]
    times = [None, second(0), second(0.000001), second(-3e9)]
    rows = [
        (times[i % 4], name, "m", values[i % 7], name)
        for i, name in enumerate(names * 7)
    ]
    rows.append((None,) * 5)
    csv_writer(spark.createDataFrame(rows, schemas.HISTORY)).save(str(tmp_path / "t"))
    actual = collect_rows(csv_reader(spark, schemas.HISTORY).load(str(tmp_path / "t")))
    assert sorted(map(repr, actual)) == sorted(map(repr, rows))


@pytest.mark.parametrize("move", [3, 4])
def test_interrupted_merge_can_be_retried_and_preserves_other_partitions(
    spark, tmp_path, move
):
    schema = schemas.make_schema(t=schemas.TIME, v=schemas.INT)

    def make_df(values):
        return spark.createDataFrame(
            [(second(t), v) for t, v in values.items()], schema
        )

    table = KeyedTable(spark, str(tmp_path / "t"), schema, ["t"], utc_date("t"))
    table.create(
        make_df({0: 0, DAY_SECONDS: 1, DAY_SECONDS + 1: 2, 2 * DAY_SECONDS: 3})
    )
    files_before = read_visible_files(tmp_path / "t" / "period=2024-01-01")
    updates_df = make_df({DAY_SECONDS: 10, 2 * DAY_SECONDS: 3, 3 * DAY_SECONDS: 4})
    with stopping_at_move(move), pytest.raises(SimulatedCrash):
        table.merge(updates_df, "first")
    for _ in range(2):
        table.merge(updates_df, "first")
        assert_same_rows(
            collect_rows(table.outcomes("first"), "v", "outcome"),
            [
                (0, "kept"),
                (10, "updated"),
                (2, "kept"),
                (3, "unchanged"),
                (4, "inserted"),
            ],
        )
    assert (
        files_before == read_visible_files(tmp_path / "t" / "period=2024-01-01") != {}
    )

    table.merge(updates_df, "second")
    assert set(collect_rows(table.outcomes("second"), "outcome")) == {
        ("kept",),
        ("unchanged",),
    }


def test_write_partitioned_csv_matches_spark_csv_writer(spark, tmp_path, monkeypatch):
    def read_contents(folder):
        return [
            (Path(path).parent, data)
            for path, data in read_visible_files(folder).items()
        ]

    names = [
        None,
        "",
        " a ",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "ñ\\",
        "#",
        "../x=%41",
    ]
    values = [None, math.nan, math.inf, -math.inf, 1e-300, 0.1 + 0.2, -1e22]
    times = [None, second(0), second(0.000001)]
    rows = [
        (
            i % 2 or None,
            name or None,
            times[i % 3],
            names[i % 9],
            None,
            values[i % 7],
            name,
        )
        for i, name in enumerate(names * 7)
    ]
    partition_schema = schemas.make_schema(owner=schemas.LONG, name=schemas.TEXT)
    schema = schemas.make_schema(
        **{
            field.name: field.dataType
            for field in [*partition_schema, *schemas.HISTORY]
        }
    )
    df = (
        spark.createDataFrame(rows, schema)
        .coalesce(1)
        .sortWithinPartitions(*schema.names)
    )
    monkeypatch.setattr(text, "ROWS_PER_FILE", 5)
    csv_writer(df).partitionBy(*partition_schema.names).save(str(tmp_path / "spark"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        for _ in range(2):
            files = bulk.write_partitioned_csv(
                df, str(tmp_path / "by tasks"), partition_schema.names
            )
            assert sum(n_rows for _, n_rows in collect_rows(files)) == len(rows)
    assert read_contents(tmp_path / "by tasks") == read_contents(tmp_path / "spark")


def test_move_all_is_idempotent_and_does_not_overwrite(spark, tmp_path):
    for path in ("from/new", "from/.new.crc", "from/taken", "to/taken", "to/done"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(path)
    names_df = spark.createDataFrame([("new",), ("taken",), ("done",)], "name string")
    for _ in range(2):
        assert (
            bulk.move_all(names_df, f"{tmp_path}/from", f"{tmp_path}/to", col("name"))
            == 2
        )
    expected = {"new": b"from/new", "taken": b"to/taken", "done": b"to/done"}
    assert read_visible_files(tmp_path / "to") == expected
    assert [path.name for path in (tmp_path / "from").iterdir()] == ["taken"]
