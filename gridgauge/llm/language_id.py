"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct character n-grams of
length up to `longest_ngram` that two texts share, divided by the geometric mean of their individual
n-gram counts. It is approximated from a small set of landmark texts (the Nyström method).
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gridgauge.llm.arrays import to_list_array
from gridgauge.llm.hashing import odd_multipliers
from gridgauge.llm.storage import stored
from gridgauge.llm.tasks import Columns, with_text_metrics
from gridgauge.operators.ordering import top_k_per_key
from gridgauge.sinks.workspace import cleaned_up

UNDETERMINED = "und"

# N-grams are hashed into 2^16 feature slots, so a model takes at most 256 KiB per landmark.
_SLOT_BITS = 16
_LETTER_PATTERN = r"\p{L}"
_MATMUL_BATCH_SIZE = 256


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    folded = (
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
        for c in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.uint32)


def hash_ngram_features(text: str, longest_ngram: int) -> np.ndarray:
    """Return a binary feature vector of the hashed character n-grams in the full text."""
    code_points = _build_case_fold_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    features = np.zeros(1 << _SLOT_BITS, bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset, multiplier in enumerate(_ngram_multipliers(longest_ngram)):
        hashes = (hashes[:-1] + code_points[offset:]) * multiplier
        features[(hashes >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)] = True
    return features


@cache
def _ngram_multipliers(longest_ngram: int) -> np.ndarray:
    return odd_multipliers(longest_ngram, np.uint32)


class Landmarks:
    """Reference texts for the kernel approximation, represented by their nonzero feature indices."""

    def __init__(self, feature_indices: Sequence[np.ndarray], longest_ngram: int):
        self._longest_ngram = longest_ngram
        self._slots = np.unique(np.concatenate(feature_indices))
        self._unit_columns = np.zeros(
            (len(self._slots), len(feature_indices)), np.float32
        )
        for column, indices in enumerate(feature_indices):
            self._unit_columns[np.searchsorted(self._slots, indices), column] = (
                len(indices) ** -0.5
            )

    def own_kernel(self) -> np.ndarray:
        """Return the Gram matrix of the landmarks."""
        return self._unit_columns.T @ self._unit_columns

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix with one row per text and one column per landmark."""
        kernel = np.empty((len(texts), self._unit_columns.shape[1]), np.float32)
        for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
            batch = texts.slice(start, _MATMUL_BATCH_SIZE).to_pylist()
            feature_matrix = np.empty((len(batch), len(self._slots)), np.float32)
            feature_counts = []
            for row, text in zip(feature_matrix, batch):
                features = hash_ngram_features(text, self._longest_ngram)
                row[:] = features.take(self._slots)
                feature_counts.append([np.count_nonzero(features)])
            kernel[start : start + len(batch)] = (
                feature_matrix @ self._unit_columns / np.sqrt(feature_counts)
            )
        return kernel


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest classifier with one regression per language, trained on +1/-1 targets."""

    languages: list[str]
    landmarks: Landmarks | None
    weights: np.ndarray | None

    def predict(self, texts: pa.Array) -> Columns:
        """Return the highest-scoring language for each text and its score scaled to [0, 1]."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        raw_scores = self.landmarks.kernel(texts) @ self.weights
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN)
        predictions = pa.array(self.languages).take(raw_scores.argmax(axis=1))
        score = np.clip((raw_scores.max(axis=1) + 1) / 2, 0, 1).round(4)
        return {
            "lang_pred": pc.if_else(has_letters, predictions, UNDETERMINED),
            "score": pc.if_else(has_letters, score, 0.0),
        }


def _sample_examples(labelled_df: DataFrame, max_per_language: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, ranked from 1 in `place`."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text"))
    sample_keys_df = top_k_per_key(
        hashed_df.select("lang", "draw").distinct(),
        ["lang"],
        [col("draw")],
        max_per_language,
    )
    return hashed_df.join(broadcast(sample_keys_df), ["lang", "draw"]).dropDuplicates(
        ["lang", "place"]
    )


def _collect_examples(
    examples_df: DataFrame, feature_fn, element_type: str
) -> pa.Table:
    table = (
        with_text_metrics(examples_df, feature_fn, f"values array<{element_type}>")
        .drop("text")
        .toArrow()
    )
    return table.sort_by([("lang", "ascending"), ("place", "ascending")])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    n_landmarks: int = 256,
    longest_ngram: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, splitting `max_examples` evenly by language.

    Rows with a null language or no letters are ignored, and texts are deduplicated within each
    language. If no rows remain, the model predicts `und` (undetermined) for every text.
    """
    labelled_df = (
        docs.select("lang", "text").dropna().where(col("text").rlike(_LETTER_PATTERN))
    )
    language_rows = (
        labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .limit(n_landmarks + 1)
        .collect()
    )
    languages = [row.lang for row in language_rows]
    if len(languages) > min(n_landmarks, max_examples):
        raise ValueError("every language needs at least one landmark and one example")
    if not languages:
        return LanguageModel([], None, None)

    def extract_feature_indices(texts: pa.Array) -> Columns:
        return {
            "values": [
                np.flatnonzero(hash_ngram_features(t, longest_ngram))
                for t in texts.to_pylist()
            ]
        }

    def compute_kernel_rows(texts: pa.Array) -> Columns:
        kernel = landmarks.kernel(texts)
        return {
            "values": to_list_array(
                kernel.ravel(), kernel.shape[1] * np.arange(len(texts) + 1)
            )
        }

    with cleaned_up(docs.sparkSession):
        examples_df = stored(
            _sample_examples(labelled_df, max_examples // len(languages)), "examples"
        )
        landmarks_df = examples_df.where(col("place") <= n_landmarks // len(languages))
        feature_indices = _collect_examples(
            landmarks_df, extract_feature_indices, "long"
        )["values"].to_numpy()
        landmarks = Landmarks(feature_indices, longest_ngram)
        table = _collect_examples(examples_df, compute_kernel_rows, "float")

    kernel = (
        pc.list_flatten(table["values"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )
    label_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    targets = np.where(label_indices[:, None] == np.arange(len(languages)), 1.0, -1.0)
    normal_matrix = kernel.T @ kernel + ridge * landmarks.own_kernel()
    weights = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[0]
    return LanguageModel(languages, landmarks, weights)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` columns based only on each row's full `text`, without a shuffle.

    Texts that are null or have no letters get `und` with score 0. Ties are broken by language name
    in ascending order. Rows are scored independently, so duplicates are preserved and empty input
    yields empty output. Existing `lang_pred` and `score` columns are overwritten; all other columns
    pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_metrics(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )
