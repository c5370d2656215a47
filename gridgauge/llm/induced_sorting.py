"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Based on eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix is *S-type* if it sorts before the
next suffix in the text, and *L-type* otherwise. An S-type suffix preceded by an L-type suffix is
*LMS* (leftmost S-type); these seed the induction. Given the sorted LMS suffixes, an ascending pass
over a priority queue sorts all L-type suffixes, and a descending pass sorts all S-type suffixes.
The LMS order comes from recursively sorting a reduced text of LMS substring ranks, which is at
most half as long.

The disk-backed queues store each suffix as one integer that packs its position and its LCP with
its predecessor. Symbols are read directly from the text, which, like every other large array, may
be memory-mapped.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from gridgauge.llm.arrays import ranges, run_offsets
from gridgauge.llm.spill import PriorityQueue, Scratch, SpillBuffer

_LCP_BITS = 15
MAX_LCP = (1 << _LCP_BITS) - 1
_LOOKBACK_OFFSETS = np.arange(1, 17)

# Batches of suffix positions and the LCP of each suffix with its predecessor.
SuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray, n_symbols: int, max_lcp: int, scratch: Scratch
) -> SuffixBatches:
    """Return the sorted suffixes of a text over `range(n_symbols)`, with LCPs capped at `max_lcp`."""
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(f"max_lcp must be between 1 and {MAX_LCP}")
    if not len(text):
        return iter(())
    level = _RecursionLevel(text, n_symbols, scratch)
    descending_buffer = SpillBuffer(scratch)
    for _, positions, lcps in level.induce_all(level.sorted_seeds(max_lcp), max_lcp):
        descending_buffer.append(positions << _LCP_BITS | lcps)
    return _reverse_suffixes(descending_buffer)


def _reverse_suffixes(buffer: SpillBuffer) -> SuffixBatches:
    """Yield buffered suffixes in reverse, shifting each LCP to refer to the new predecessor."""
    last_lcp = 0
    for (packed,) in buffer.drain_backwards():
        lcps = packed & MAX_LCP
        yield packed >> _LCP_BITS, _shift_right(lcps, last_lcp)
        last_lcp = lcps[-1]


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]])


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each `values[start:end]` using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


class _LcpInducer:
    """Computes the LCP values of induced suffixes.

    The LCP of two suffixes induced consecutively into a bucket is one more than that of their
    inducers, which is the minimum LCP scanned between them. Earlier batches are retained only as a
    monotonic stack of minima, with at most one entry per LCP value.
    """

    def __init__(self, n_symbols: int, max_lcp: int, scratch: Scratch):
        # Suffixes are numbered from 1 in scan order; 0 marks an empty bucket.
        self.after_last_inducer = scratch.zeros(n_symbols)
        self._max_lcp, self._next_number = max_lcp, 1
        self._numbers = np.empty(0, np.int64)
        self._minima = np.empty(0, np.uint16)

    def scan(
        self, lcps: np.ndarray, inducers: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes that a batch's `inducers` add to the sorted `buckets`."""
        stack_size = len(self._minima)
        values = np.concatenate([self._minima, lcps.astype(np.uint16)])
        runs = run_offsets(buckets)
        bucket_heads = runs[:-1]
        bucket_tails = runs[1:] - 1
        scan_starts = self.after_last_inducer[buckets[bucket_heads]]
        self.after_last_inducer[buckets[bucket_heads]] = (
            self._next_number + inducers[bucket_tails] + 1
        )

        ends = stack_size + inducers + 1
        starts = np.empty_like(ends)
        starts[1:] = ends[:-1]
        starts[bucket_heads] = np.searchsorted(self._numbers, scan_starts)
        induced_lcps = np.minimum(_range_min(values, starts, ends) + 1, self._max_lcp)
        induced_lcps[bucket_heads[scan_starts == 0]] = 0

        min_indices = run_offsets(np.minimum.accumulate(values[::-1])[::-1])[1:] - 1
        n_retained = np.searchsorted(min_indices, stack_size)
        new_numbers = min_indices[n_retained:] + (self._next_number - stack_size)
        self._numbers = np.concatenate(
            [self._numbers[min_indices[:n_retained]], new_numbers]
        )
        self._minima = values[min_indices]
        self._next_number += len(lcps)
        return induced_lcps


class _RecursionLevel:
    """Induced sorting state for the text at one recursion level.

    In both passes, a queue key is twice the symbol's rank in the scan direction, plus one for
    input suffixes, which sort after induced suffixes that start with the same symbol.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, scratch: Scratch):
        self._text = text
        self._n_symbols = n_symbols
        self._scratch = scratch
        self._ascending_sizes = scratch.zeros(2 * n_symbols)
        self._descending_sizes = scratch.zeros(2 * n_symbols)
        s_type_mask = self._small_suffixes()
        lms_positions = scratch.zeros(len(text) // 2 + 1)
        n_lms = 0
        for chunk in scratch.pieces(len(text)):
            symbols = text[chunk].astype(np.int64)
            is_s_type = s_type_mask[chunk]
            is_lms = is_s_type & ~_shift_right(
                is_s_type, s_type_mask[chunk.start - 1] | (chunk.start == 0)
            )
            np.add.at(
                self._ascending_sizes, (2 * symbols + is_lms)[is_lms | ~is_s_type], 1
            )
            np.add.at(
                self._descending_sizes, 2 * (n_symbols - 1 - symbols) + ~is_s_type, 1
            )
            positions = chunk.start + np.flatnonzero(is_lms)
            lms_positions[n_lms : n_lms + len(positions)] = positions
            n_lms += len(positions)
        lms_positions[n_lms] = len(text)
        self._seeds = lms_positions[:n_lms]
        self._next_seeds = lms_positions[1 : n_lms + 1]

    def _small_suffixes(self) -> np.ndarray:
        """Return the S-type mask. A suffix whose first symbol repeats has the next suffix's type."""
        s_type_mask = self._scratch.zeros(len(self._text), bool)
        for chunk in reversed(self._scratch.pieces(len(self._text) - 1)):
            symbols = self._text[chunk.start : chunk.stop + 1]
            runs = run_offsets(symbols)
            run_symbols = symbols[runs[:-1]]
            run_types = np.append(
                run_symbols[:-1] < run_symbols[1:], s_type_mask[chunk.stop]
            )
            s_type_mask[chunk] = np.repeat(run_types, np.diff(runs))[:-1]
        return s_type_mask

    def _shared(
        self, left: np.ndarray, right: np.ndarray, known_lcps, limit
    ) -> np.ndarray:
        """Return the LCP of each suffix pair, comparing from `known_lcps` up to `limit`."""
        limit = np.minimum(limit, len(self._text) - np.maximum(left, right))
        lcps = np.minimum(known_lcps, limit)
        active = np.flatnonzero(lcps < limit)
        while len(active):
            offsets = lcps[active]
            active = active[
                self._text[left[active] + offsets]
                == self._text[right[active] + offsets]
            ]
            lcps[active] += 1
            active = active[lcps[active] < limit[active]]
        return lcps

    def _induce(
        self, input_batches: Iterable, descending: bool, max_lcp: int
    ) -> Iterator[tuple]:
        """Merge input and induced suffixes, yielding batches of (is_induced, positions, lcps)."""
        text_length = len(self._text)
        max_symbol = self._n_symbols - 1
        bucket_sizes = self._descending_sizes if descending else self._ascending_sizes
        queue = PriorityQueue(bucket_sizes, self._scratch)
        lcp_inducer = _LcpInducer(self._n_symbols, max_lcp, self._scratch)

        def get_buckets(positions: np.ndarray) -> np.ndarray:
            return (
                max_symbol - self._text[positions]
                if descending
                else self._text[positions]
            )

        for positions, lcps in input_batches:
            keys = 2 * get_buckets(positions).astype(np.int64) + 1
            queue.push(keys, positions << _LCP_BITS | lcps)
        if not descending:
            # The empty suffix sorts first and induces the last suffix of the text.
            queue.push(
                np.array([2 * int(self._text[-1])]),
                np.array([(text_length - 1) << _LCP_BITS]),
            )
            lcp_inducer.after_last_inducer[self._text[-1]] = 1

        last_key = -1
        last_position = text_length
        finished_bucket = -1
        for keys, packed in queue:
            positions, lcps = packed >> _LCP_BITS, packed & MAX_LCP
            buckets = get_buckets(positions - 1)
            min_buckets = np.maximum((keys + 1) >> 1, finished_bucket + 1)
            inducers = np.flatnonzero((buckets >= min_buckets) & (positions > 0))
            inducers = inducers[np.argsort(buckets[inducers], kind="stable")]
            buckets = buckets[inducers].astype(np.int64)
            induced = (positions[inducers] - 1) << _LCP_BITS
            is_induced = (keys & 1) == 0
            if max_lcp:
                # Recompute the LCP of each bucket's first input suffix, as it has a new predecessor.
                boundaries = np.flatnonzero(
                    ~is_induced & (keys != _shift_right(keys, last_key))
                )
                predecessors = _shift_right(positions, last_position)[boundaries]
                lcps[boundaries] = self._shared(
                    positions[boundaries], predecessors, 0, max_lcp
                )
                induced |= lcp_inducer.scan(lcps, inducers, buckets)
            queue.push(2 * buckets, induced)

            last_key = int(keys[-1])
            last_position = positions[-1]
            if (
                len(buckets)
                and 2 * buckets[0] == last_key
                and queue.pops_whole(last_key)
            ):
                finished_bucket = int(buckets[0])
                remaining = self._rest_of_bucket(
                    induced[buckets == finished_bucket], max_lcp
                )
                if len(remaining):
                    queue.push(np.full(len(remaining), last_key), remaining)
            yield is_induced, positions, lcps

    def _rest_of_bucket(self, pending: np.ndarray, max_lcp: int) -> np.ndarray:
        """Induce the rest of the current bucket from `pending`, its only queued suffixes.

        Each suffix keeps inducing into the bucket while its first symbol repeats to the left. Using
        run lengths gives the same order in one step, instead of one queue batch per repeat.
        """
        starts = pending >> _LCP_BITS
        run_lengths = self._repeats_before(starts)
        if not run_lengths.any():
            return pending[:0]
        depths = ranges(1, run_lengths)
        order = np.argsort(depths, kind="stable")
        source_indices = np.repeat(np.arange(len(starts)), run_lengths)[order]
        depths = depths[order]
        positions = starts[source_indices] - depths
        if not max_lcp:
            return positions << _LCP_BITS
        known_lcps = depths.copy()
        same_depth_indices = np.flatnonzero(depths[1:] == depths[:-1]) + 1
        query_bounds = (
            source_indices[same_depth_indices - 1] + 1,
            source_indices[same_depth_indices] + 1,
        )
        known_lcps[same_depth_indices] += _range_min(pending & MAX_LCP, *query_bounds)
        lcps = self._shared(
            positions, _shift_right(positions, starts[-1]), known_lcps, max_lcp
        )
        return positions << _LCP_BITS | lcps

    def _repeats_before(self, starts: np.ndarray) -> np.ndarray:
        """Count consecutive repeats, just before each start, of the symbol shared by all `starts`."""
        symbol = self._text[starts[0]]
        run_lengths = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(self._text[starts - 1] == symbol)
        while len(active):
            positions = (starts[active] - run_lengths[active])[
                :, None
            ] - _LOOKBACK_OFFSETS
            is_match = (positions >= 0) & (
                self._text.take(positions, mode="clip") == symbol
            )
            in_run = np.logical_and.accumulate(is_match, axis=1)
            run_lengths[active] += in_run.sum(axis=1)
            active = active[in_run[:, -1]]
        return run_lengths

    def induce_all(self, lms_batches: Iterable, max_lcp: int = 0) -> Iterator[tuple]:
        """Run both passes to induce all suffixes in descending order from ascending LMS suffixes."""
        l_type_buffer = SpillBuffer(self._scratch)
        for is_l_type, positions, lcps in self._induce(lms_batches, False, max_lcp):
            l_type_buffer.append((positions << _LCP_BITS | lcps)[is_l_type])
        return self._induce(_reverse_suffixes(l_type_buffer), True, max_lcp)

    def _reduced_text(self) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks.

        Inducing from LMS suffixes ordered only by their first symbol sorts the LMS substrings.
        """
        chunks = self._scratch.pieces(len(self._seeds))
        unsorted = (self._seeds[chunk] for chunk in chunks)
        by_symbol = (
            (batch[np.argsort(self._text[batch], kind="stable")], 0)
            for batch in unsorted
        )
        descending_buffer = SpillBuffer(self._scratch)
        for is_s_type, positions, _ in self.induce_all(by_symbol):
            s_positions = positions[is_s_type & (positions > 0)]
            descending_buffer.append(
                s_positions[self._text[s_positions - 1] > self._text[s_positions]]
            )

        # LMS positions are at least two apart, so `position // 2` is a unique slot. Each slot holds
        # the LMS substring's length until it is overwritten with its rank.
        slots = self._scratch.zeros(len(self._text) // 2 + 1)
        for chunk in chunks:
            slots[self._seeds[chunk] // 2] = (
                self._next_seeds[chunk] - self._seeds[chunk] + 1
            )
        n_ranks = 0
        last_lms = len(self._text)
        last_length = 0
        for (lms_positions,) in descending_buffer.drain_backwards():
            lengths = slots[lms_positions // 2]
            lcps = self._shared(
                lms_positions, _shift_right(lms_positions, last_lms), 0, lengths
            )
            is_new = (lcps < lengths) | (lengths != _shift_right(lengths, last_length))
            slots[lms_positions // 2] = n_ranks - 1 + np.cumsum(is_new)
            n_ranks = n_ranks + int(is_new.sum())
            last_lms = lms_positions[-1]
            last_length = lengths[-1]

        reduced = self._scratch.zeros(len(self._seeds), np.min_scalar_type(n_ranks))
        for chunk in chunks:
            reduced[chunk] = slots[self._seeds[chunk] // 2]
        return reduced, n_ranks

    def sorted_seeds(self, max_lcp: int) -> SuffixBatches:
        """Yield sorted LMS suffixes and LCPs without re-comparing substrings matched by recursion."""
        reduced, n_ranks = self._reduced_text()
        if n_ranks < len(reduced):
            sorted_batches = sort_suffixes(reduced, n_ranks, max_lcp, self._scratch)
        else:
            inverse = self._scratch.zeros(n_ranks)
            chunks = self._scratch.pieces(n_ranks)
            for chunk in chunks:
                inverse[reduced[chunk]] = np.arange(chunk.start, chunk.stop)
            sorted_batches = ((inverse[chunk], 0) for chunk in chunks)

        last_lms = len(self._text)
        for lms_indices, reduced_lcps in sorted_batches:
            lms_positions = self._seeds[lms_indices]
            known_lcps = self._seeds[lms_indices + reduced_lcps] - lms_positions
            yield lms_positions, self._shared(
                lms_positions,
                _shift_right(lms_positions, last_lms),
                known_lcps,
                max_lcp,
            )
            last_lms = lms_positions[-1]
