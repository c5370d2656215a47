"""Task-local queues and arrays that spill to shared storage when they exceed a memory limit."""

import posixpath
import uuid
from collections import deque
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow.fs

from gridgauge.llm.arrays import lengths_to_offsets, ranges, run_offsets
from gridgauge.llm.storage import resolve_filesystem


class Scratch:
    """A per-task scratch directory under `folder`, created lazily and deleted on context exit.

    `memory_items` is the maximum number of items each data structure may hold in memory.
    """

    def __init__(self, folder: str, memory_items: int):
        self.files, parent = resolve_filesystem(folder)
        self.memory_items, self.n_files = memory_items, 0
        self._folder = posixpath.join(parent, f"spill-{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        if self.n_files:
            self.files.delete_dir(self._folder)

    def new_path(self) -> str:
        """Return a unique path for a new spill file."""
        if not self.n_files:
            self.files.create_dir(self._folder)
        self.n_files += 1
        return posixpath.join(self._folder, str(self.n_files))

    def zeros(self, length: int, dtype=np.int64) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it is large and storage is mounted locally."""
        if length <= self.memory_items or not isinstance(
            self.files, pyarrow.fs.LocalFileSystem
        ):
            return np.zeros(length, dtype)
        return np.asarray(np.memmap(self.new_path(), dtype, "w+", shape=length))

    def pieces(self, length: int) -> list[slice]:
        """Split `range(length)` into slices that fit in memory."""
        step = self.memory_items
        return [
            slice(start, min(start + step, length)) for start in range(0, length, step)
        ]


class SpillBuffer:
    """A spillable buffer of records with `n_fields` integers each, appended and read in batches."""

    def __init__(
        self, scratch: Scratch, n_fields: int = 1, buffer_size: int | None = None
    ):
        self._scratch, self._width = scratch, n_fields
        self._capacity = buffer_size or scratch.memory_items
        self._paths: deque[str] = deque()
        self._unwritten: list[np.ndarray] = []
        self._n_unwritten = 0

    def append(self, *fields: np.ndarray) -> None:
        """Append a batch of records, passed as one array per field."""
        self._unwritten.append(np.array(fields, np.int64))
        self._n_unwritten += len(fields[0])
        if self._n_unwritten >= self._capacity:
            self._paths.append(self._scratch.new_path())
            with self._scratch.files.open_output_stream(self._paths[-1]) as file:
                file.write(self._take_unwritten().tobytes())

    def _take_unwritten(self) -> np.ndarray:
        batch = np.concatenate(self._unwritten, axis=1)
        self._unwritten, self._n_unwritten = [], 0
        return batch

    def _take_file(self, path: str) -> np.ndarray:
        with self._scratch.files.open_input_stream(path) as file:
            batch = np.frombuffer(file.read(), np.int64).reshape(self._width, -1)
        self._scratch.files.delete_file(path)
        return batch

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield batches in FIFO order, including any appended during iteration."""
        while self._paths or self._n_unwritten:
            yield (
                self._take_file(self._paths.popleft())
                if self._paths
                else self._take_unwritten()
            )

    def drain_backwards(self) -> Iterator[np.ndarray]:
        """Remove and yield batches with their records in reverse insertion order."""
        if self._n_unwritten:
            yield self._take_unwritten()[:, ::-1]
        while self._paths:
            yield self._take_file(self._paths.pop())[:, ::-1]


class PriorityQueue:
    """A stable monotone priority queue: pushed keys must not be less than the last popped key.

    `key_counts[key]` is the total number of values that will be pushed for a key. Keys are
    partitioned into ranges whose values fit in memory, each with its own spill buffer. Only the
    range being popped is loaded, with a slot preallocated for each value, so everything before the
    first empty slot is final and is emitted as one batch. A single key whose values exceed the
    memory limit is streamed from its spill buffer.
    """

    def __init__(self, key_counts: np.ndarray, scratch: Scratch):
        self._sizes = key_counts
        self._room = scratch.memory_items
        range_starts = [0]
        while (start := range_starts[-1]) < len(key_counts):
            totals = np.cumsum(key_counts[start : start + self._room])
            range_starts.append(
                start + max(1, int(np.searchsorted(totals, self._room, "right")))
            )
        self._firsts = np.array(range_starts)
        buffer_size = max(self._room // len(range_starts), self._room // 64, 1)
        self._tapes = [SpillBuffer(scratch, 2, buffer_size) for _ in range_starts[1:]]
        self._loaded = None

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Push a batch of values. `keys` must be sorted in ascending order."""
        offsets = np.searchsorted(keys, self._firsts)
        for range_id in np.flatnonzero(offsets[1:] > offsets[:-1]):
            range_slice = slice(offsets[range_id], offsets[range_id + 1])
            insert = (
                self._place
                if range_id == self._loaded
                else self._tapes[range_id].append
            )
            insert(keys[range_slice], values[range_slice])

    def pops_whole(self, key: int) -> bool:
        """Return whether a batch ending with `key` leaves none of its values in the queue."""
        return self._sizes[key] <= self._room

    def _place(self, keys: np.ndarray, values: np.ndarray) -> None:
        runs = run_offsets(keys)
        key_indices = keys[runs[:-1]] - self._firsts[self._loaded]
        counts = runs[1:] - runs[:-1]
        slots = ranges(self._next_slot[key_indices], counts)
        self._next_slot[key_indices] += counts
        self._values[slots], self._filled[slots] = values, True

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop batches of keys and values in key order. Pushing between batches is allowed."""
        for range_id, buffer, start, end in zip(
            count(), self._tapes, self._firsts, self._firsts[1:]
        ):
            offsets = lengths_to_offsets(self._sizes[start:end])
            if offsets[-1] > self._room:
                yield from buffer.drain()
                continue
            keys = np.repeat(np.arange(start, end), self._sizes[start:end])
            self._loaded, self._next_slot = range_id, offsets[:-1]
            self._values, self._filled = np.empty_like(keys), np.zeros(
                len(keys) + 1, bool
            )
            for batch in buffer.drain():
                self._place(*batch[:, np.argsort(batch[0], kind="stable")])
            n_popped = 0
            while n_ready := int(self._filled[n_popped:].argmin()):
                yield keys[n_popped : n_popped + n_ready], self._values[
                    n_popped : n_popped + n_ready
                ]
                n_popped += n_ready
