"""Test induced suffix sorting against a naive sort, and byte deduplication against a sliding-window reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgauge.llm.induced_sorting import sort_suffixes
from gridgauge.llm.spill import PriorityQueue, Scratch
from gridgauge.llm.suffix_dedup import MatchConfig, remove_repeated_bytes
from tests.llm.corpora import (
    sorted_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    rank,
)


def assert_suffix_array_and_lcp(text: bytes, max_lcp: int, scratch: Scratch):
    text_buffer = scratch.zeros(len(text), np.uint8)
    text_buffer[:] = np.frombuffer(text, np.uint8)
    batches = sort_suffixes(text_buffer, 256, max_lcp, scratch)
    actual = [pair for batch in batches for pair in zip(*batch)]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    lcps = [len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert actual == list(zip(suffix_array, lcps))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"a b \x00 \xff abab aaaa cabbab".split()), max_size=40),
    st.sampled_from([1, 3, 50]),
    st.sampled_from([3, 16, 10_000]),
)
def test_suffix_array_and_lcp_match_naive_sort(
    tmp_path_factory, parts, max_lcp, memory_items
):
    with Scratch(tmp_path_factory.getbasetemp().as_uri(), memory_items) as scratch:
        assert_suffix_array_and_lcp(b"".join(parts), max_lcp, scratch)


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory(tmp_path):
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 1500:
        previous, fibonacci = fibonacci, fibonacci + previous
    with Scratch(tmp_path.as_uri(), memory_items=100) as scratch:
        text = random_text(random.Random(1), 400).encode()
        assert_suffix_array_and_lcp(text + fibonacci + text + b"z" * 300, 400, scratch)
        assert scratch.n_files > 100
    assert not list(tmp_path.iterdir())


def test_priority_queue_pops_by_key_then_insertion_order(tmp_path):
    keys = np.random.default_rng(0).zipf(1.5, 2000) % 50
    with Scratch(tmp_path.as_uri(), memory_items=64) as scratch:
        queue = PriorityQueue(np.bincount(keys), scratch)
        for batch in np.split(np.arange(2000), 20):
            batch = batch[np.argsort(keys[batch], kind="stable")]
            queue.push(keys[batch], batch)
        popped = np.concatenate([values for _, values in queue])
    assert popped.tolist() == np.argsort(keys, kind="stable").tolist()


def reference_suffix_dedup(rows, match_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_rank_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(text) - match_length + 1):
            min_rank_by_window.setdefault(
                text[start : start + match_length], rank(doc_id)
            )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - match_length + 1):
            if min_rank_by_window[text[start : start + match_length]] < rank(doc_id):
                duplicate_mask[start : start + match_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), kept_bytes


def assert_matches_reference(spark, rows, config):
    actual = remove_repeated_bytes(make_documents_df(spark, rows), config).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept_bytes))
        for r in actual
    ]
    assert sorted_rows(actual) == sorted_rows(
        reference_suffix_dedup(rows, config.length)
    )


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(most_per_anchor=3, memory_items=500),
        MatchConfig(length=9),
    ],
)
def test_deduplicates_overlapping_substrings(spark, matching):
    rng = random.Random(2)
    source = random_text(rng, 300) + "a" * 200 + "xy" * 90
    substrings = [
        source[start:][: rng.randint(30, 220)]
        for start in rng.choices(range(2600), k=240)
    ]
    rows = [(rng.randrange(-50, 500), "".join(substrings[n::80])) for n in range(80)]
    assert_matches_reference(spark, rows, matching)


def test_match_requires_minimum_length_within_one_document(spark):
    text = "".join(map(chr, range(48, 123)))
    rows = [
        (1, text[:25]),
        (2, text[25:50]),
        (3, text[:49]),
        (4, text[:50]),
        (5, text[:51]),
    ]
    actual = dict(
        remove_repeated_bytes(make_documents_df(spark, rows))
        .select("doc_id", "kept_bytes")
        .collect()
    )
    assert actual == {
        **{doc_id: text.encode() for doc_id, text in rows},
        5: text[50].encode(),
    }


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_edge_cases_match_reference(spark, rows):
    assert_matches_reference(spark, rows, MatchConfig())


def test_both_passes_reuse_one_text_shuffle(spark, data_root):
    result_df = remove_repeated_bytes(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange [doc_id") == 1
    assert "hashpartitioning" not in plan
