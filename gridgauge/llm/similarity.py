"""Near-duplicate thresholds and connected-component search over a bounded set of texts."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridgauge.llm.alignment import within_edit_distance
from gridgauge.llm.arrays import lengths_to_offsets, sorted_distinct
from gridgauge.llm.words import WordOffsets, windows

# Floating-point tolerance, so a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


class TextFingerprints(NamedTuple):
    """A text's word hashes in document order, and its sorted, distinct shingle hashes."""

    words: np.ndarray
    shingles: np.ndarray


class ShingleBatch:
    """Shingle hashes for a batch of lowercased texts, in text order, with offsets in `bounds`.

    Texts shorter than the shingle size, including empty texts, are padded to one shingle.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = WordOffsets(pc.utf8_lower(texts))
        self.n_words = np.diff(words.bounds)
        pad_lengths = np.maximum(shingle_size - self.n_words, 0)
        self._words = np.insert(
            words.hashes, np.repeat(words.bounds[1:], pad_lengths), 0
        )
        self._word_bounds = offsets = lengths_to_offsets(self.n_words + pad_lengths)
        self.hashes, _, self.bounds = windows(
            self._words, offsets[:-1], offsets[1:], shingle_size
        )

    def __iter__(self) -> Iterator[TextFingerprints]:
        word_offsets = self._word_bounds.tolist()
        shingle_offsets = self.bounds.tolist()
        for i in range(len(self.n_words)):
            shingles = self.hashes[shingle_offsets[i] : shingle_offsets[i + 1]]
            yield TextFingerprints(
                self._words[word_offsets[i] : word_offsets[i + 1]],
                sorted_distinct(shingles),
            )


@dataclass(frozen=True)
class SimilarityThresholds:
    """Thresholds for near-duplicate detection. A pair of texts must meet both to match.

    `min_jaccard` applies to the Jaccard similarity of their word shingle sets.
    `min_edit_similarity` applies to 1 - (word-level edit distance / length of the longer text).
    """

    shingle_words: int = 5
    min_jaccard: float = 0.8
    min_edit_similarity: float = 0.0

    def __post_init__(self):
        if not 0 < self.min_jaccard <= 1:
            raise ValueError("min_jaccard must be above 0 and at most 1")

    def overlap_needed(self, size, other_size):
        """Return the minimum shingle overlap for two set sizes (scalars, arrays or columns)."""
        return (size + other_size) * (
            self.min_jaccard / (1 + self.min_jaccard)
        ) - _EPSILON

    def prefix_length(self, size: int) -> int:
        """Return the prefix filtering length for a shingle set of the given size.

        Under any global shingle ordering, the prefixes of matching texts share a shingle.
        """
        return size - math.ceil(self.min_jaccard * size - _EPSILON) + 1

    def _aligned(self, left: TextFingerprints, right: TextFingerprints) -> bool:
        max_length = max(len(left.words), len(right.words))
        max_edits = int((1 - self.min_edit_similarity) * max_length + _EPSILON)
        return max_edits >= max_length or within_edit_distance(
            left.words, right.words, max_edits
        )

    def groups(
        self, texts: Sequence[TextFingerprints], n_connected: int = 0
    ) -> Iterator[list[int]]:
        """Yield connected components, assuming the first `n_connected` texts are connected.

        A breadth-first search compares each member with the unassigned texts. Texts already
        connected are never compared, so a near-duplicate cluster needs one comparison per member.
        """
        sizes = np.array([len(text.shingles) for text in texts])
        unassigned, n_seeds = np.arange(len(texts)), max(n_connected, 1)
        candidate_shingles = np.concatenate([text.shingles for text in texts])
        while len(unassigned):
            component, unassigned, n_seeds = (
                unassigned[:n_seeds].tolist(),
                unassigned[n_seeds:],
                1,
            )
            candidate_shingles = candidate_shingles[sizes[component].sum() :]
            for member in component:
                if not len(unassigned):
                    break
                shingles = texts[member].shingles
                is_shared = (
                    shingles.take(
                        np.searchsorted(shingles, candidate_shingles), mode="clip"
                    )
                    == candidate_shingles
                )
                overlaps = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[unassigned])[:-1],
                    dtype=np.int64,
                )
                is_match = overlaps >= self.overlap_needed(
                    len(shingles), sizes[unassigned]
                )
                is_match[is_match] = [
                    self._aligned(texts[member], texts[i]) for i in unassigned[is_match]
                ]
                if is_match.any():
                    component += unassigned[is_match].tolist()
                    unassigned, candidate_shingles = (
                        unassigned[~is_match],
                        candidate_shingles[np.repeat(~is_match, sizes[unassigned])],
                    )
            yield component
