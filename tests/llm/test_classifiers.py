"""Tests for quality rules and language identification: features, constraints and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridgauge.llm import language_id, quality, queries
from gridgauge.llm.boosted_trees import fit_forest
from gridgauge.llm.tables import load
from tests.llm.corpora import (
    sorted_rows,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_by_hand(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


parts = st.sampled_from(
    ["a ", "é# ", "a b a b a ", "\n", "\r\n", "\x0b", " ", "a\n", "<|>"]
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(parts, max_size=20).map("".join), min_size=1, max_size=5))
def test_text_stats_match_reference(texts):
    actual = quality.compute_text_stats(pa.array(texts))
    assert list(zip(*(actual[name] for name in COUNT_COLUMNS))) == list(
        map(counted_by_hand, texts)
    )


def test_trees_enforce_monotonic_constraints_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 3
    targets = (signal + rng.normal(0, 0.1, 3000) > 0).astype(float)

    def compute_score_deltas(feature_index: int, constraints: list[int]) -> np.ndarray:
        grid = np.repeat(features[:40, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        scores = fit_forest(features, targets, constraints).probability(
            grid.reshape(-1, 3)
        )
        return np.diff(scores.reshape(40, 100))

    assert compute_score_deltas(0, [0, 0, 0]).min() < -0.01
    assert compute_score_deltas(0, [1, -1, 0]).min() >= -1e-12
    assert compute_score_deltas(1, [1, -1, 0]).max() <= 1e-12
    assert np.ptp(np.sign(compute_score_deltas(2, [1, -1, 0]))) == 2


def test_quality_model_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (
        load(spark, f"{data_root}/sf0.01", name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out = labels.where("doc_id % 3 = 0")
    predictions = quality.with_quality(docs, model).join(held_out, "doc_id").collect()
    assert np.mean([row.kept == bool(row.quality) for row in predictions]) > 0.93
    assert any(not row.kept and not row.base_failed for row in predictions)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_quality_filter_handles_edge_cases(spark, rows):
    docs = make_documents_df(spark, rows, ["kept", "features", "target", "n_words"])
    unusable_labels = [(9004, 1), (9004, 1), (9008, None), (None, 0), (77, 0)]
    labels = spark.createDataFrame(unusable_labels, "doc_id long, quality int")
    model = quality.fit_quality_model(docs, labels)
    actual = (
        quality.with_quality(docs, model)
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    expected_counts = [(doc_id, *counted_by_hand(text)) for doc_id, text in rows]
    assert sorted_rows(actual) == sorted_rows(
        (*row, row[1] >= 10 and 5 * row[5] <= row[1]) for row in expected_counts
    )
    filtered_rows = quality.filter_by_quality(docs, model).collect()
    assert [row.kept for row in filtered_rows] == ["extra"] * sum(
        row.kept for row in actual
    )


def test_kernel_matches_ngram_cosine_similarity():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[n : n + k] for k in (1, 2, 3) for n in range(len(text) + 3 - k)
        }

    texts = ["banana", "bandana ana", "çá"]
    feature_indices = [
        np.flatnonzero(language_id.hash_ngram_features(text, 3)) for text in texts
    ]
    landmarks = language_id.Landmarks(feature_indices, 3)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert landmarks.own_kernel() == pytest.approx(np.array(expected), abs=1e-6)
    unnormalized_texts = pa.array(["BANANA", "Bandana,ana", "ÇÁ"])
    assert landmarks.kernel(unnormalized_texts) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions = queries.predicted_languages(spark, data_dir).join(
        load(spark, data_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions.where("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert len(held_out) > 300 and all(0 <= row.score <= 1 for row in held_out)
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.97


def test_language_id_handles_edge_cases(spark):
    rng = random.Random(9)
    alphabets = {"latin": "abcdefghik", "greek": "αβγδεζηθικ", None: "xyz"}
    examples = [
        (lang, random_text(rng, 40, letters=letters))
        for lang, letters in [*alphabets.items()] * 9
    ]
    examples += [("greek", None), ("digits", "123"), examples[0]]
    model = language_id.fit_language_model(
        spark.createDataFrame(examples, ["lang", "text"])
    )
    assert model.languages == ["greek", "latin"]

    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = ½"),
        (2, "0 " * 50_000 + "αβγ δεζ ηθικ"),
    ]
    actual = language_id.with_language(
        make_documents_df(spark, rows, ["score", "values"]), model
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in actual) == sorted_rows(rows)
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score > 0) for row in actual}
    assert {predictions_by_id[doc_id] for doc_id in (1, 9001, 9002, 9003)} == {
        ("und", False)
    }
    assert (predictions_by_id[2], predictions_by_id[9004]) == (
        ("greek", True),
        ("latin", True),
    )


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.fit_language_model(
        make_documents_df(spark, []).withColumn("lang", lit("en"))
    )
    assert (
        language_id.with_language(make_documents_df(spark, []), model).collect() == []
    )
    assert (
        language_id.with_language(make_documents_df(spark, [(1, "word")]), model)
        .first()
        .lang_pred
        == "und"
    )
