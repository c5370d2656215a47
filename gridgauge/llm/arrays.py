"""Numpy and Arrow helpers for the work inside tasks.

Many short lists are held as one flat array plus `bounds`: list `i` is `bounds[i]:bounds[i + 1]`.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """The bounds of consecutive lists with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element of the flat array, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list of whole numbers or flags; 0 for an empty list."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=np.int64)
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of `range(start, start + length)`, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    opens = np.ones(len(values) + 1, bool)
    opens[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fuse the spans of one owner that touch or overlap. They must come in order of `starts`."""
    reach = np.maximum.accumulate(ends)
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = (starts[1:] > reach[:-1]) | (owners[1:] != owners[:-1])
    return starts[opens[:-1]], reach[opens[1:]], owners[opens[:-1]]


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries, not copied, and each value's bounds in them."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column with the raw bytes of each list."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow column with one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but quick for short arrays too."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones directly precede it."""
    bounds = run_offsets(values)
    return np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))


def duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Where the values lie that occur more than once, in rising order."""
    order = np.argsort(values)
    sizes = np.diff(run_offsets(values[order]))
    return np.sort(order[np.repeat(sizes > 1, sizes)])
