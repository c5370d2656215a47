"""Split a batch of texts into words without allocating Python strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from gridgauge.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_byte_buffer,
    ranges,
)
from gridgauge.llm.hashing import ByteSpans, rolling_hashes


class WordOffsets:
    """Byte offsets of the words in a batch of texts, split on ASCII whitespace.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans words `bounds[t]:bounds[t + 1]` and
    bytes `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = get_byte_buffer(texts)
        self._in_word = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.string())

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return ByteSpans(self.data).hashes(self.starts, self.ends - self.starts)


def windows(
    values: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every sliding window of `width` values within each span.

    Returns the window hashes, their start indices and each span's offsets into those two arrays.
    """
    counts = np.maximum(span_ends - span_starts - width + 1, 0)
    window_starts = ranges(span_starts, counts)
    return (
        rolling_hashes(values, width)[window_starts],
        window_starts,
        lengths_to_offsets(counts),
    )
