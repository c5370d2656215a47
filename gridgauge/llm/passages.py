"""Find long passages duplicated verbatim from an earlier document, at any word offset.

Each sliding window of words has an anchor (minimizer): the minimum fingerprint of its subwindows.
Identical windows have the same anchor and adjacent windows usually share one, so counting anchors
is cheap and prunes most windows. The remaining candidates are compared by 64-bit fingerprint.
"""

import numpy as np
from pyspark.sql import DataFrame

from gridgauge.llm.arrays import (
    merge_spans,
    offsets_to_parent_indices,
    run_offsets,
    sliding_min,
)
from gridgauge.llm.blocks import Arrays, BlockPartitioner, GlobalKeyStats
from gridgauge.llm.hashing import mix_hash, rolling_hashes
from gridgauge.llm.rows import ROW_KEY_SCHEMA
from gridgauge.llm.tasks import Columns
from gridgauge.llm.words import WordOffsets, windows


class _WordWindows:
    """All sliding windows of `width` words in a block's texts."""

    def __init__(self, block: Arrays, width: int):
        self.words = WordOffsets(block["text"])
        self._width = width
        text_starts = self.words.bounds[:-1]
        text_ends = self.words.bounds[1:]
        self.hashes, self.starts, offsets = windows(
            self.words.hashes, text_starts, text_ends, width
        )
        self.owners = offsets_to_parent_indices(offsets)
        self.ranks = block["row_key"].field("rank").to_numpy()[self.owners]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' anchors, run-length encoded as (anchors, run lengths)."""
        n_subwindows = self._width // 3 + 1
        subwindow_hashes = rolling_hashes(
            self.words.hashes, self._width - n_subwindows + 1
        )
        min_hashes = sliding_min(subwindow_hashes, n_subwindows)[self.starts]
        offsets = run_offsets(min_hashes + self.owners.astype(np.uint64))
        return mix_hash(min_hashes[offsets[:-1]]), np.diff(offsets)


def find_duplicate_passages(
    texts_df: DataFrame, n_bytes: int, min_words: int
) -> DataFrame:
    """Find the maximal spans covered by windows of `min_words` that also occur in a lower-rank row.

    Expects `row_key` and `text` columns. Returns `row_key` and the byte offsets `start` and `end`.
    """

    def get_anchors(block: Arrays) -> tuple:
        return _WordWindows(block, min_words).anchors()[0], None

    def find_candidates(block: Arrays, anchor_counts: Arrays) -> tuple:
        word_windows = _WordWindows(block, min_words)
        keys, n_windows = word_windows.anchors()
        is_candidate = np.repeat(
            GlobalKeyStats(anchor_counts, keys).counts > 1, n_windows
        )
        return word_windows.hashes[is_candidate], word_windows.ranks[is_candidate]

    def find_duplicate_spans(block: Arrays, min_ranks: Arrays) -> Columns:
        word_windows = _WordWindows(block, min_words)
        is_duplicate = (
            GlobalKeyStats(min_ranks, word_windows.hashes).least < word_windows.ranks
        )
        starts = word_windows.starts[is_duplicate]
        span_starts, span_ends, text_indices = merge_spans(
            starts, starts + min_words, word_windows.owners[is_duplicate]
        )
        return {
            "row_key": block["row_key"].take(text_indices),
            "start": word_windows.words.starts[span_starts]
            - word_windows.words.byte_bounds[text_indices],
            "end": word_windows.words.ends[span_ends - 1]
            - word_windows.words.byte_bounds[text_indices],
        }

    partitioner = BlockPartitioner(texts_df.select("row_key", "text"), n_bytes)
    min_ranks = partitioner.census(find_candidates, partitioner.census(get_anchors))
    return partitioner.map(
        find_duplicate_spans, f"{ROW_KEY_SCHEMA}, start long, end long", min_ranks
    )
