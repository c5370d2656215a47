"""Test Order MinHash, alignment, connected components and clustering against brute-force references."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridgauge.llm.alignment import within_edit_distance
from gridgauge.llm.components import connected_components
from gridgauge.llm.order_minhash import NEAR_DUPLICATE_LINKER, OrderMinHash, near_copies
from gridgauge.llm.similarity import ShingleBatch
from tests.llm import corpora
from tests.llm.corpora import (
    sorted_rows,
    edit_distance,
    apply_random_edits,
    make_documents_df,
    find_connected_components,
    random_words,
    rank,
)

sequences = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=400, deadline=None, database=None)
@given(sequences, sequences, st.sampled_from([0, 70, 1500]))
def test_banded_edit_distance_matches_full_dp(left, right, prefix_length):
    distance = edit_distance(left, right)
    prefix = list(range(prefix_length))
    left = np.array(prefix + left)
    right = np.array(prefix + right)
    for limit in range(max(distance - 2, 0), distance + 3):
        assert within_edit_distance(left, right, limit) == (distance <= limit)


def shared_key_fraction(left: list[str], right: list[str]) -> float:
    batch = ShingleBatch(pa.array([" ".join(left), " ".join(right)]), 5)
    keys = OrderMinHash(n_keys=600)(batch)[0].reshape(2, -1)
    return (keys[0] == keys[1]).mean()


def test_keys_depend_on_overlap_order_and_repetition():
    words = random_words(random.Random(3), 2004)
    blocks = [words[start : start + 200] for start in range(0, 2000, 200)]
    assert shared_key_fraction(words, words) == 1
    assert shared_key_fraction(words, words[:1604]) == pytest.approx(0.8**3, abs=0.07)
    assert shared_key_fraction(words, sum(reversed(blocks), [])) < 0.05
    assert shared_key_fraction(blocks[0] * 2, blocks[0] * 8) < 0.05


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:250]),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, other long")
    )
    roots = enumerate(map(min, find_connected_components(300, edges)))
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (node, root) for node, root in roots if node != root
    )


def reference_near_dedup(rows):
    words = [corpora.split_words((text or "").lower()) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in corpora.find_similar_pairs([text for _, text in rows])
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    for (doc_id, _), cluster in zip(rows, find_connected_components(len(rows), pairs)):
        canonical_id = min((rows[member][0] for member in cluster), key=rank)
        yield doc_id, canonical_id, len(cluster), doc_id == canonical_id


def families(rng: random.Random) -> list[tuple]:
    """Generate near duplicates, an edit chain, exact duplicates, shared boilerplate and reordered text."""
    base, boilerplate, words_to_rotate = (random_words(rng, 90) for _ in range(3))
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(70)] + [
        base
    ] * 30
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, rng.choice(texts[:70]), 1) for _ in range(30)]
    texts += [boilerplate + random_words(rng, rng.randint(8, 30)) for _ in range(70)]
    texts += [
        words_to_rotate,
        words_to_rotate[45:] + words_to_rotate[:45],
        [word.capitalize() for word in texts[0]],
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "sizes", [{}, {"largest_plain_bucket": 2, "tile_size": 7}], ids=str
)
def test_clusters_match_all_pairs_reference(spark, sizes):
    rows = families(random.Random(5))
    result_df = near_copies(
        make_documents_df(spark, rows), replace(NEAR_DUPLICATE_LINKER, **sizes)
    )
    assert sorted_rows(result_df.drop("row_key").collect()) == sorted_rows(
        reference_near_dedup(rows)
    )


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "none"]
)
def test_edge_cases_match_reference(spark, rows):
    assert sorted_rows(
        near_copies(make_documents_df(spark, rows)).drop("row_key").collect()
    ) == sorted_rows(reference_near_dedup(rows))
