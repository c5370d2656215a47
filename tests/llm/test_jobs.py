"""Tests for the built-in corpus jobs and the corpus pipeline, using sample and synthetic data."""

import random

import duckdb
import pytest

import corpus_pipeline
from gridgauge.llm import queries
from gridgauge.llm.__main__ import main
from gridgauge.llm.rows import row_key, deduplicate_excluding_keys
from gridgauge.llm.storage import stored
from gridgauge.llm.tables import TABLE_SCHEMAS
from tests.helpers import settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sorted_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
)


@pytest.mark.parametrize(
    ("job", "sql", "table"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL, "documents"),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
    ],
    ids=["exact_copies", "archived_pages"],
)
def test_job_matches_reference_sql(spark, data_root, job, sql, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.01/{table}.parquet").create_view(table)
        assert sorted_rows(job(spark, f"{data_root}/sf0.01").collect()) == sorted_rows(
            conn.sql(sql).fetchall()
        )


def test_cli_writes_complete_output(spark, data_root, tmp_path):
    main(["word_piece_counts", f"{data_root}/sf0.001", f"{tmp_path}/counts"], spark)
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == docs_df.count()


def write_table(spark, data_dir, table_name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TABLE_SCHEMAS[table_name]).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = {
        doc_id: random_text(rng, rng.randint(50, 300)) for doc_id in range(20)
    }
    noisy_texts = {
        doc_id: random_text(rng, 90).replace(" ", "### ") for doc_id in range(20, 40)
    }
    write_table(
        spark,
        tmp_path,
        "labels",
        [(n, int(n in clean_texts), None) for n in range(5, 35)],
    )
    passage = " ".join(random_text(rng, 60).split())
    prefix = " ".join(random_text(rng, 80).split())
    duplicates = {
        50: clean_texts[0],
        51: clean_texts[1] + " more",
        52: passage,
        53: f"{prefix} {passage} end",
    }
    docs_df = make_documents_df(
        spark,
        [*(clean_texts | noisy_texts | duplicates).items(), *make_edge_case_rows()],
        [*CONFLICTING_COLUMNS, "n_chars"],
    )

    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == input_df.columns
        dropped_ids.append(
            sorted_rows(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id")).collect()
            )
        )
    assert dropped_ids == [
        sorted_rows(zip([*noisy_texts, 9001, 9002, 9003, 9006, 9007, None, -5])),
        sorted_rows(zip([0, 9008, None])),
        sorted_rows(zip([51, 9005])),
        [],
    ]
    trimmed_doc = docs_df.where("doc_id = 53").first()
    assert (trimmed_doc.text, trimmed_doc.n_chars, trimmed_doc.row) == (
        f"{prefix} end",
        len(prefix) + 4,
        "extra",
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    packed_ids_df = pieces_df.where("start = 0").select("doc_id")
    assert sorted_rows(packed_ids_df.collect()) == sorted_rows(
        docs_df.select("doc_id").collect()
    )


@pytest.mark.parametrize(
    ("name", "lost"),
    [
        ("exact_dedup", [9001, 9004, 9008, None, None]),
        ("near_dedup", [9002, 9003, 9005, 9008, None, None]),
        ("substring_dedup", [9005, None]),
        ("packing", []),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, lost):
    rows = [
        (doc_id, text and text.removesuffix(" and a little more"))
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = make_documents_df(
        spark, rows, [*CONFLICTING_COLUMNS, "kept", "changed", "text_sha256", "ids"]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert name == "packing" or result_df.columns == docs_df.columns
    assert sorted_rows(
        docs_df.select("doc_id").exceptAll(result_df.select("doc_id")).collect()
    ) == sorted_rows(zip(lost))


def test_deduplicate_excluding_keys_shuffles_text_once(spark):
    docs_df = stored(make_documents_df(spark, make_edge_case_rows()), "docs")
    excluded_keys_df = stored(docs_df.select(row_key()), "dropped")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            deduplicate_excluding_keys(docs_df, row_key(), excluded_keys_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning") == 2


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for table_name in ("documents", "labels"):
        write_table(spark, tmp_path, table_name, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
