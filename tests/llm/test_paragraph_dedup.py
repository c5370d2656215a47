"""Test paragraph and passage deduplication against a brute-force reference."""

import random

import pytest

from gridgauge.llm.paragraph_dedup import MinHashBands, remove_repeats
from tests.llm import corpora
from tests.llm.corpora import (
    sorted_rows,
    apply_random_edits,
    make_documents_df,
    random_words,
    rank,
    split_words,
)


@pytest.mark.parametrize("jaccard", [0.5, 0.8, 0.95, 1.0])
def test_tuned_bands_meet_target_recall_within_hash_budget(jaccard):
    bands = MinHashBands.tuned(jaccard, recall=0.9999, max_hashes=64)
    assert (1 - jaccard**bands.n_rows) ** bands.n_bands <= 0.0001
    assert bands.n_bands * bands.n_rows <= 64


def reference_paragraph_dedup(rows):
    words = [split_words(text) for _, text in rows]
    removed_positions = set()
    paragraphs = []
    min_rank_by_window = {}
    for row_index, (doc_id, text) in sorted(
        enumerate(rows), key=lambda row: rank(row[1][0])
    ):
        start = 0
        for line in (text or "").split("\n"):
            if len(split_words(line)) >= 20:
                paragraphs.append((rank(doc_id), row_index, start, line))
            start += len(split_words(line))
        for start in range(len(words[row_index]) - 49):
            window = tuple(words[row_index][start : start + 50])
            if min_rank_by_window.setdefault(window, rank(doc_id)) < rank(doc_id):
                removed_positions.update(
                    (row_index, pos) for pos in range(start, start + 50)
                )

    pairs = corpora.find_similar_pairs([line for *_, line in paragraphs])
    clusters = corpora.find_connected_components(len(paragraphs), pairs)
    for (doc_rank, row_index, start, line), cluster in zip(paragraphs, clusters):
        if min(paragraphs[member][0] for member in cluster) < doc_rank:
            removed_positions.update(
                (row_index, start + pos) for pos in range(len(split_words(line)))
            )
    for row_index, (doc_id, _) in enumerate(rows):
        remaining_words = [
            word
            for pos, word in enumerate(words[row_index])
            if (row_index, pos) not in removed_positions
        ]
        yield doc_id, remaining_words, len(remaining_words) < len(words[row_index])


def assert_matches_reference(spark, rows):
    actual = remove_repeats(
        make_documents_df(spark, rows, [*corpora.CONFLICTING_COLUMNS, "changed"])
    ).collect()
    assert sorted_rows(
        (r.doc_id, split_words(r.text), r.changed) for r in actual
    ) == sorted_rows(reference_paragraph_dedup(rows))
    assert all(r.row_key == r.row == "extra" for r in actual)
    assert all((r.doc_id, r.text) in rows for r in actual if not r.changed)


def test_removes_near_duplicate_paragraphs_and_repeated_passages(spark):
    rng = random.Random(6)
    sources = [random_words(rng, count) for count in (12, 25, 49, 50, 51, 90, 90, 140)]

    def make_paragraph() -> list[str]:
        source = rng.choice(sources + sources[-1:] * 8)
        draw = rng.random()
        if draw < 0.5:
            return apply_random_edits(rng, source, rng.randint(0, 3))
        passage = source[rng.choice([0, 0, 20]) :] if draw < 0.8 else []
        return random_words(rng, rng.randint(0, 40)) + passage + random_words(rng, 30)

    texts = [
        "\n".join(" ".join(make_paragraph()) for _ in range(3)) for _ in range(110)
    ]
    assert_matches_reference(spark, list(zip(rng.sample(range(999), 110), texts)))


def test_handles_whitespace_around_removed_spans(spark):
    rng = random.Random(7)
    line = " ".join(random_words(rng, 20))
    passage = " ".join(random_words(rng, 50))
    rows = [
        (1, f"{line}\n{line}\n{passage} {line[:99]}"),
        (2, f" head\r\n{line}\n\ntail \n"),
        (3, f"{line}\nmiddle\n{line}"),
        (4, f"{'a b c d e f ' * 3}{passage}  {'u v w x y z ' * 3}"),
        (5, line),
    ]
    actual = remove_repeats(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    joined_text = "a b c d e f " * 3 + "u v w x y z " * 3
    assert [r.text for r in actual] == [
        rows[0][1],
        " head\ntail \n",
        "middle",
        joined_text,
        "",
    ]
    counts = [(r.n_removed_paragraphs, r.n_removed_passages) for r in actual]
    assert counts == [(0, 0), (1, 0), (2, 0), (0, 1), (1, 0)]
    assert actual[4].n_removed_bytes == len(line.encode())


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "none"]
)
def test_edge_cases_match_reference(spark, rows):
    assert_matches_reference(spark, rows)
