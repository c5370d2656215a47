"""Tests for the extendible hash table and exact deduplication against dict-based reference results."""

import hashlib
import random
from collections import defaultdict

import pytest

from gridgauge.llm import extendible_hash
from gridgauge.llm.exact_dedup import TextIndex, exact_copies
from gridgauge.llm.extendible_hash import HashTable
from tests.llm.corpora import sorted_rows, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize("n_keys", [1, 7, 10**9])
def test_hash_table_handles_splits_chaining_eviction_and_reopening(
    tmp_path, monkeypatch, n_keys
):
    monkeypatch.setattr(extendible_hash, "_SEGMENT_BYTES", 20_000)
    rng = random.Random(10)
    folder = f"file:{tmp_path}/with space"
    key_by_text = {b"text %d" % i: rng.randrange(n_keys) * -7919 for i in range(120)}
    table = HashTable(folder, page_entries=4, cached_pages=2)
    ids_by_text = defaultdict(list)
    for doc_id, text in zip(
        rng.sample(range(999), 300), rng.choices(list(key_by_text), k=300)
    ):
        table.add(key_by_text[text], text, 1, doc_id)
        ids_by_text[text].append(doc_id)
    table.close()

    table = HashTable.open(folder)
    assert len(table.directory) >= min(n_keys, 32)
    assert sorted(map(table.text_of, table.entries())) == sorted(ids_by_text)
    for text, key in key_by_text.items():
        entry = table.find(key, text)
        expected = (
            (len(ids_by_text[text]), max(ids_by_text[text]))
            if text in ids_by_text
            else None
        )
        assert (entry and (entry.n_rows, entry.top_id)) == expected


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_id, text in rows:
        group = ids_by_text[text or ""]
        max_id = max(
            (member_id for member_id in group if member_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, max_id, len(group), doc_id == max_id, digest


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [(n, ["same", "Same", "same ", f"own {n}"][n % 4]) for n in range(400)],
        [],
    ],
    ids=["odd", "copies", "none"],
)
def test_duplicate_groups_match_reference(spark, rows):
    assert sorted_rows(
        exact_copies(make_documents_df(spark, rows)).collect()
    ) == sorted_rows(reference_exact_dedup(rows))


def test_persisted_index_finds_duplicates_despite_hash_collisions(spark, tmp_path):
    corpus = make_documents_df(
        spark, [(n, f"text {n % 50}") for n in range(100)] + [(None, None)]
    )
    TextIndex.build(corpus, f"{tmp_path}/index", key_bits=2)
    new_docs = make_documents_df(spark, [(1, "text 7"), (2, "text 77"), (3, "")])
    actual = TextIndex(spark, f"{tmp_path}/index").look_up(new_docs).collect()
    assert sorted_rows(actual) == [(1, 57, 2), (2, None, 0), (3, None, 1)]
