"""Exact substring deduplication: use suffix arrays to remove substrings seen in earlier documents.

A corpus-wide suffix array cannot be split across machines, so the search is sharded instead. Each
byte window has an anchor (its minimizer), the smallest hash among its subwindows, and identical
windows have the same anchor. Texts are split into *fragments*, runs of windows sharing an anchor,
and partitioned by anchor. Each shard sorts its fragments and sees every occurrence of its windows.

Fragments whose anchor occurs only once are never sent to a shard, and identical fragments are
deduplicated before sorting. To limit skew, windows with a very frequent anchor are partitioned
individually by their own hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridgauge.llm import arrays
from gridgauge.llm.blocks import Arrays, BlockPartitioner, GlobalKeyStats
from gridgauge.llm.hashing import ByteSpans, mix_hash, odd_multipliers
from gridgauge.llm.induced_sorting import MAX_LCP, sort_suffixes
from gridgauge.llm.rows import ROW_KEY_SCHEMA, DistinctRows
from gridgauge.llm.spill import Scratch
from gridgauge.llm.tasks import Columns
from gridgauge.sinks import folders
from gridgauge.sinks.workspace import create_working_folder

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"

# A fragment's duplicate flags are stored in a 64-bit mask, one bit per window.
_MAX_WINDOWS = 64
_CACHE_CHUNK_BYTES = 1 << 15
_NO_RANK = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MatchConfig:
    """Matching options. `length` is the minimum match in bytes; the rest only tune performance."""

    length: int = 50
    most_per_anchor: int = 65_536
    memory_items: int = 1 << 19

    def __post_init__(self):
        if not 8 <= self.length <= MAX_LCP:
            raise ValueError(f"the length must be between 8 and {MAX_LCP}")


class _Fragments(NamedTuple):
    """Runs of consecutive windows in a block's byte buffer, with their shard keys."""

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    def where(self, selector: np.ndarray) -> "_Fragments":
        return _Fragments(*(field[selector] for field in self))

    def windows(self) -> np.ndarray:
        return arrays.ranges(self.starts, self.n_windows)


def _compute_anchors(spans: ByteSpans, length: int, share: float) -> np.ndarray:
    """Compute the anchor of every window, using subwindows of about `share * length` bytes."""
    multipliers = odd_multipliers(max(1, int(share * length) // 8))
    n_subwindows = length - 8 * len(multipliers) + 1
    anchors = np.empty(max(len(spans.eights) - length, 0), np.uint64)
    for start in range(0, len(anchors), _CACHE_CHUNK_BYTES):
        anchor_chunk = anchors[start : start + _CACHE_CHUNK_BYTES]
        mixed = (
            spans.eights[start : start + len(anchor_chunk) + length - 8]
            * multipliers[0]
        )
        mixed ^= mixed >> np.uint64(32)
        n_hashes = len(anchor_chunk) + n_subwindows - 1
        hashes = sum(
            mixed[8 * i :][:n_hashes] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
        anchor_chunk[:] = arrays.sliding_min(hashes, n_subwindows)
    return anchors


class _TextBlock:
    """A block's texts concatenated into one byte buffer in row key order."""

    def __init__(self, block: Arrays, matching: MatchConfig):
        rank, digest = (
            block["row_key"].field(name).to_numpy() for name in ("rank", "digest")
        )
        order = np.lexsort([digest, rank])
        self._identity = {
            name: block[name].take(order) for name in ("doc_id", "row_key")
        }
        self._ranks = rank[order]
        self._data, self._bounds = arrays.get_byte_buffer(block["text"].take(order))
        self._spans = ByteSpans(self._data)
        self._matching = matching
        self._length = matching.length

    def _documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def fragments(self) -> _Fragments:
        """Return fragments covering all windows that do not cross a document boundary."""
        anchors = _compute_anchors(self._spans, self._length, share=0.5)
        window_ends = np.maximum(self._bounds[1:] - self._length + 1, self._bounds[:-1])
        boundaries = arrays.sorted_distinct(
            np.r_[arrays.run_offsets(anchors), self._bounds, window_ends]
        )
        in_document = boundaries[:-1] < window_ends[self._documents_at(boundaries[:-1])]
        run_starts = boundaries[:-1][in_document]
        run_ends = boundaries[1:][in_document]
        n_fragments = (run_ends - run_starts - 1) // _MAX_WINDOWS + 1
        starts = np.repeat(run_starts, n_fragments) + _MAX_WINDOWS * arrays.ranges(
            0, n_fragments
        )
        n_windows = np.minimum(np.repeat(run_ends, n_fragments) - starts, _MAX_WINDOWS)
        return _Fragments(starts, n_windows, mix_hash(anchors[starts]))

    def _without_copies(self, fragments: _Fragments) -> tuple[np.ndarray, tuple]:
        """Return a mask of first occurrences in the block and a (duplicates, originals) pair."""
        lengths = fragments.n_windows + self._length - 1
        hashes = self._spans.hashes(fragments.starts, lengths)
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        originals = fragments.where(first_indices[inverse])
        is_duplicate = originals.starts < fragments.starts
        is_duplicate &= originals.n_windows == fragments.n_windows
        is_duplicate &= self._spans.equal(fragments.starts, originals.starts, lengths)
        return ~is_duplicate, (
            fragments.where(is_duplicate),
            originals.where(is_duplicate),
        )

    def _to_send(self, anchor_counts: Arrays) -> tuple[_Fragments, list[tuple]]:
        """Return the fragments to send to shards and the duplicates that reuse their results."""
        fragments = self.fragments()
        counts = GlobalKeyStats(anchor_counts, fragments.keys).counts
        fragments = fragments.where(counts > 1)
        skewed = counts[counts > 1]
        skewed = skewed > self._matching.most_per_anchor
        is_first, fragment_duplicates = self._without_copies(fragments)

        starts = fragments.where(is_first & skewed).windows()
        ones = np.ones_like(starts)
        single_windows = _Fragments(
            starts, ones, self._spans.hashes(starts, self._length * ones)
        )
        is_first_window, window_duplicates = self._without_copies(single_windows)
        parts = fragments.where(is_first & ~skewed), single_windows.where(
            is_first_window
        )
        return _Fragments(*map(np.concatenate, zip(*parts))), [
            window_duplicates,
            fragment_duplicates,
        ]

    def question(self, anchor_counts: Arrays) -> Columns:
        """Return the fragments to check for duplicates, each with its document's rank."""
        fragments, _ = self._to_send(anchor_counts)
        lengths = fragments.n_windows + self._length - 1
        step = _CACHE_CHUNK_BYTES
        chunks = (
            slice(start, start + step) for start in range(0, len(lengths) + 1, step)
        )
        content = [
            self._data[arrays.ranges(fragments.starts[chunk], lengths[chunk])]
            for chunk in chunks
        ]
        return {
            "key": fragments.keys.view(np.int64),
            "start": fragments.starts,
            "rank": self._ranks[self._documents_at(fragments.starts)],
            "content": arrays.to_binary_array(
                np.concatenate(content), arrays.lengths_to_offsets(lengths)
            ),
        }

    def result(self, anchor_counts: Arrays, duplicate_flags: Arrays) -> Columns:
        """Propagate shard results to local duplicates and remove repeated windows from the texts."""
        is_repeated = np.zeros(len(self._data), bool)
        masks = duplicate_flags["repeated"].to_numpy().astype("<i8")
        bits = np.flatnonzero(
            np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
        )
        is_repeated[
            duplicate_flags["start"].to_numpy()[bits // _MAX_WINDOWS]
            + bits % _MAX_WINDOWS
        ] = True
        for duplicates, originals in self._to_send(anchor_counts)[1]:
            duplicate_ranks, original_ranks = (
                self._ranks[self._documents_at(f.starts)]
                for f in (duplicates, originals)
            )
            is_later = np.repeat(duplicate_ranks > original_ranks, duplicates.n_windows)
            is_repeated[duplicates.windows()] = (
                is_later | is_repeated[originals.windows()]
            )

        runs = arrays.run_offsets(is_repeated)
        starts, last_starts = (
            runs[:-1][is_repeated[runs[:-1]]],
            runs[1:][is_repeated[runs[:-1]]] - 1,
        )
        starts, ends, doc_indices = arrays.merge_spans(
            starts, last_starts + self._length, self._documents_at(starts)
        )
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self._bounds)))
        segment_lengths = np.diff(
            np.r_[0, np.column_stack([starts, ends]).ravel(), len(self._data)]
        )
        kept_bytes = self._data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_offsets = (
            self._bounds - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        relative_offsets = [
            positions - self._bounds[doc_indices] for positions in (starts, ends)
        ]
        return {
            **self._identity,
            "n_bytes": np.diff(self._bounds),
            "removed": arrays.to_list_array(
                pa.StructArray.from_arrays(relative_offsets, ["start", "end"]),
                span_offsets,
            ),
            "kept_bytes": arrays.to_binary_array(kept_bytes, kept_offsets),
        }


def _flag_duplicate_windows(
    contents: pa.Array, ranks: np.ndarray, length: int, scratch: Scratch
):
    """Return a bitmask per fragment marking windows that also occur in a lower-ranked fragment.

    Identical windows are found as adjacent sorted suffixes with a common prefix of at least
    `length` bytes.
    """
    text, offsets = arrays.get_byte_buffer(contents)
    masks = np.zeros(len(contents), np.uint64)

    def flag_duplicates(positions: np.ndarray, is_group_start: np.ndarray) -> None:
        has_match = ~is_group_start | ~np.append(is_group_start[1:], True)
        positions = positions[has_match]
        group_starts = np.flatnonzero(is_group_start[has_match])
        fragment_ids = np.searchsorted(offsets, positions, "right") - 1
        is_window = positions + length <= offsets[fragment_ids + 1]
        window_ranks = np.where(is_window, ranks[fragment_ids], _NO_RANK)
        min_ranks = np.repeat(
            np.minimum.reduceat(window_ranks, group_starts),
            np.diff(group_starts, append=len(window_ranks)),
        )
        is_duplicate = is_window & (window_ranks > min_ranks)
        bit_indices = (positions - offsets[fragment_ids])[is_duplicate].astype(
            np.uint64
        )
        np.add.at(masks, fragment_ids[is_duplicate], np.uint64(1) << bit_indices)

    pending_group = np.empty(0, np.int64)
    for positions, lcps in sort_suffixes(text, 256, length, scratch):
        is_group_start = np.concatenate(
            [np.arange(len(pending_group)) == 0, lcps < length]
        )
        positions, last_start = (
            np.concatenate([pending_group, positions]),
            np.flatnonzero(is_group_start)[-1],
        )
        flag_duplicates(positions[:last_start], is_group_start[:last_start])
        pending_group = positions[last_start:]
    flag_duplicates(pending_group, np.arange(len(pending_group)) == 0)
    return masks


def _find_candidate_fragments(
    contents: pa.Array, keys: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of fragments that share anchors, and so may share a window.

    Short anchors often match by chance in a large corpus, so longer ones are checked as well.
    """
    candidates = arrays.duplicate_indices(keys)
    text, offsets = arrays.get_byte_buffer(contents.take(candidates))
    n_windows = np.diff(offsets) - length + 1
    anchors = _compute_anchors(ByteSpans(text), length, share=0.8)[
        arrays.ranges(offsets[:-1], n_windows)
    ]
    fragment_ids = np.repeat(candidates, n_windows)
    run_starts = arrays.run_offsets(anchors + fragment_ids.astype(np.uint64))[:-1]
    return arrays.sorted_distinct(
        fragment_ids[run_starts[arrays.duplicate_indices(anchors[run_starts])]]
    )


def _find_shard_duplicates(
    entries: Arrays, length: int, scratch: Scratch
) -> tuple[np.ndarray, Columns]:
    encoded = entries["content"].dictionary_encode()
    ranks = entries["rank"].to_numpy()
    content_ids = encoded.indices.to_numpy()
    contents = encoded.dictionary
    min_ranks = np.full(len(contents), _NO_RANK)
    keys = np.empty(len(contents), np.int64)
    np.minimum.at(min_ranks, content_ids, ranks)
    keys[content_ids] = entries["key"].to_numpy()

    candidates = _find_candidate_fragments(contents, keys, length)
    masks = np.zeros(len(contents), np.uint64)
    masks[candidates] = _flag_duplicate_windows(
        contents.take(candidates), min_ranks[candidates], length, scratch
    )

    n_windows = np.diff(arrays.get_byte_buffer(contents)[1]) - length + 1
    full_masks = ~np.uint64(0) >> (_MAX_WINDOWS - n_windows).astype(np.uint64)
    duplicate_masks = np.where(
        ranks > min_ranks[content_ids], full_masks[content_ids], masks[content_ids]
    )
    indices = np.flatnonzero(duplicate_masks)
    starts = entries["start"].take(indices)
    return indices, {
        "start": starts,
        "repeated": duplicate_masks[indices].view(np.int64),
    }


def remove_repeated_bytes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove each window of `matching.length` UTF-8 bytes also found under a smaller `doc_id`.

    Matches are exact, may overlap, never cross document boundaries and are evaluated against the
    original input. Returns one `RESULT_SCHEMA` row per document, with the maximal `removed` spans.
    Spans may split a multi-byte character.

    Null text is treated as empty and null ids sort last. Rows with the same id, including duplicate
    rows, are not deduplicated against each other. Empty input produces empty output. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    spill_dir = folders.qualify_path(
        spark, create_working_folder(spark, "suffix_spill")
    )

    def process_shard(entries: Arrays) -> tuple[np.ndarray, Columns]:
        with Scratch(spill_dir, matching.memory_items) as scratch:
            return _find_shard_duplicates(entries, matching.length, scratch)

    distinct = DistinctRows(docs)
    blocks = BlockPartitioner(distinct.rows.drop("n_copies"), distinct.n_bytes)
    anchor_counts = blocks.census(
        lambda block: (_TextBlock(block, matching).fragments().keys, None)
    )
    anchor_counts = anchor_counts.stored()
    duplicate_flags = blocks.ask(
        lambda block, counts: _TextBlock(block, matching).question(counts),
        "key long, start int, rank long, content binary",
        process_shard,
        "start int, repeated long",
        anchor_counts,
    )
    results = blocks.map(
        lambda block, *responses: _TextBlock(block, matching).result(*responses),
        f"{ROW_KEY_SCHEMA}, {RESULT_SCHEMA}",
        anchor_counts,
        duplicate_flags,
    )
    return distinct.for_every_copy(results).drop("row_key")
