"""Vectorised 64-bit hash functions that are deterministic across processes."""

import numpy as np
import xxhash

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_SPAN = 128


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_HASH_BASE)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int, dtype=np.uint64) -> np.ndarray:
    """Return `count` odd multipliers, each defining a permutation of the hash space."""
    return (mix_hash(np.arange(count)) | np.uint64(1)).astype(dtype)


def range_partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map uniformly distributed hash keys to `n_partitions` contiguous, equal-width ranges."""
    high_bits = keys.view(np.uint64) >> np.uint64(32)
    return (high_bits * np.uint64(n_partitions) >> np.uint64(32)).astype(np.int32)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of pre-hashed values, in time independent of `window_size`."""
    n_windows = len(values) - window_size + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    return mix_hash(
        (prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers
    )


class ByteSpans:
    """Hashes and compares many short spans of one buffer, eight bytes at a time."""

    def __init__(self, data: np.ndarray):
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eights = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))

    def _head(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's content."""
        hashes = mix_hash(
            self._head(starts, lengths) + lengths.astype(np.uint64) * _MIX_1
        )
        active = np.flatnonzero((lengths > 8) & (lengths <= _MAX_VECTORISED_SPAN))
        offset = 8
        while len(active):
            remaining = lengths[active] - offset
            words = self._head(starts[active] + offset, remaining)
            hashes[active] = mix_hash(hashes[active] ^ words)
            active, offset = active[remaining > 8], offset + 8
        for index in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN):
            span = self._data[starts[index] : starts[index] + lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(span)
        return hashes

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of spans at `starts` and `other_starts` is byte-identical."""
        is_equal = np.ones(len(starts), bool)
        active = np.flatnonzero(starts != other_starts)
        offset = 0
        while len(active):
            remaining = lengths[active] - offset
            words = self._head(starts[active] + offset, remaining)
            is_equal[active] &= words == self._head(
                other_starts[active] + offset, remaining
            )
            active, offset = active[remaining > 8], offset + 8
        return is_equal
