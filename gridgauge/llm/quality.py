"""Document quality filtering with fixed base rules and boosted trees over text statistics."""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from gridgauge.llm.arrays import (
    to_list_array,
    offsets_to_parent_indices,
    duplicate_indices,
    sorted_distinct,
    segment_sums,
)
from gridgauge.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from gridgauge.llm.hashing import mix_hash
from gridgauge.llm.tasks import Columns, build_text_metric_columns
from gridgauge.llm.words import WordOffsets, windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Feature name: (numerator, denominator, monotonic constraint). A constraint of -1 means that
# increasing the feature never increases the score.
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "distinct_words": ("n_distinct_words", "n_words", 0),
    "symbols": ("n_symbols", "word_chars", -1),
    "capitals": ("n_capitals", "word_chars", -1),
    "digits": ("n_digits", "word_chars", 0),
    "punctuation": ("n_punctuation", "word_chars", 0),
    "repeated_lines": ("n_dup_lines", "n_lines", -1),
    "repeated_words": ("n_repeat_words", "n_words", -1),
}

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)

# All statistics are per document, so small chunks reduce memory use without affecting results.
_CHUNK_BYTES = 1 << 20

# Byte values counted by each metric. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}


def _count_distinct(
    value_ids: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = sorted_distinct(text_indices.astype(np.int64) << 32 | value_ids)
    return np.bincount(pairs >> 32, minlength=n_texts)


def _count_lines(texts: pa.Array) -> Columns:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines_by_text).filter(is_non_blank).to_numpy()
    line_ids = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = _count_distinct(line_ids, text_indices, len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _has_equal_neighbour(sorted_columns: np.ndarray) -> np.ndarray:
    equal = np.zeros(sorted_columns.shape[1] + 1, bool)
    equal[1:-1] = (sorted_columns[:, 1:] == sorted_columns[:, :-1]).all(axis=0)
    return equal[1:] | equal[:-1]


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated windows in each text.

    Candidate windows are found by hash, then compared word by word to rule out collisions.
    """
    hashes, starts, window_offsets = windows(
        mix_hash(word_ids), offsets[:-1], offsets[1:], REPEAT_WINDOW
    )
    text_indices = offsets_to_parent_indices(window_offsets)
    candidates = duplicate_indices(hashes + text_indices.astype(np.uint64))

    positions = starts[candidates] + np.arange(REPEAT_WINDOW)[:, None]
    window_keys = np.vstack([word_ids[positions], text_indices[candidates]])
    order = np.lexsort(window_keys)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[positions[:, order[_has_equal_neighbour(window_keys[:, order])]]] = True
    return segment_sums(is_repeated, offsets)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the base rules and model features."""
    words = WordOffsets(texts)
    word_ids, _ = words.numbered()
    bin_indices = offsets_to_parent_indices(words.byte_bounds) << 8 | words.data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        "n_words": np.diff(words.bounds),
        "n_distinct_words": _count_distinct(
            word_ids, offsets_to_parent_indices(words.bounds), len(texts)
        ),
        "n_repeat_words": _count_repeated_words(word_ids, words.bounds),
        **_count_lines(texts),
        **{
            name: byte_counts[:, list(values)].sum(axis=1)
            for name, values in _COUNTED_BYTES.items()
        },
    }


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[numerator] / np.maximum(counts[denominator] if denominator else 1, 1)
        for numerator, denominator, _ in FEATURES.values()
    ]
    return np.stack(ratios, axis=1)


def _extract_features(texts: pa.Array) -> Columns:
    features = _features(compute_text_stats(texts))
    return {
        "features": to_list_array(
            features.ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a `quality` (0 or 1) classifier on up to `max_examples` documents, sampled by id hash.

    Null labels and labels with no matching document are ignored. Multiple labels for an id are
    averaged, and rows sharing an id count as one example. With fewer than two distinct target
    values, returns a constant model that accepts every document.
    """
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    schema = "features array<double>"
    features = build_text_metric_columns(
        docs.sparkSession, _extract_features, schema, _CHUNK_BYTES
    )["features"]
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "target", features.alias("features"))
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["target"].to_numpy()
    if len(set(targets)) < 2:
        return Forest.constant(math.inf)
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(feature_matrix, targets, monotonic_constraints, config)


def _build_verdict_columns(
    docs: DataFrame, model: Forest, min_score: float
) -> dict[str, Column]:
    def score_texts(texts: pa.Array) -> Columns:
        counts = compute_text_stats(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        score = model.probability(_features(counts))
        is_kept = ~base_failed & (score >= min_score)
        return {
            **counts,
            "base_failed": base_failed,
            "kept": is_kept,
            "quality_score": score,
        }

    return build_text_metric_columns(
        docs.sparkSession, score_texts, VERDICT_SCHEMA, _CHUNK_BYTES
    )


def with_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the `VERDICT_SCHEMA` columns, computed from each row's full `text` without a shuffle.

    A text fails the base rules if it has fewer than ten words, or if more than 20% of its words
    are in five-word windows repeated within that text. `kept` is true if the text passes the base
    rules and scores at least `min_score`.

    Null text is treated as empty and therefore fails. Rows are scored independently, so duplicates
    are preserved and empty input produces empty output. Existing columns pass through unless an
    output column of the same name overwrites them.
    """
    return docs.withColumns(_build_verdict_columns(docs, model, min_score))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `with_quality` marks as `kept`, with their columns unchanged."""
    return docs.where(_build_verdict_columns(docs, model, min_score)["kept"])
