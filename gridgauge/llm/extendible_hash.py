"""File-backed extendible hash table that stores one key range of the distinct-text index.

Texts and bucket pages are appended to numbered segment files. A final file stores the directory,
which maps the low bits of a key to a page, and the address of each page's latest version. Files
are immutable, so any file system or object store is supported.
"""

import io
import posixpath
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields

import numpy as np
import zstandard

from gridgauge.llm.storage import resolve_filesystem

_SEGMENT_BYTES = 8 << 20
_OFFSET_BITS = 32
_MAX_DEPTH = 24


@dataclass(slots=True)
class IndexEntry:
    """Hash key, storage location, row count and maximum document id of a distinct text."""

    key: int
    address: int
    size: int
    n_rows: int
    top_id: int


class _SegmentStore:
    """Append-only byte store. An address encodes a segment number and an offset within it."""

    def __init__(self, folder: str, n_written: int = 0):
        self._files, self._folder = resolve_filesystem(folder)
        self._unwritten = bytearray()
        self.n_written = n_written

    def write_file(self, name: str, content: bytes) -> None:
        self._files.create_dir(self._folder)
        with self._files.open_output_stream(posixpath.join(self._folder, name)) as file:
            file.write(content)

    def open_file(self, name: str):
        return self._files.open_input_file(posixpath.join(self._folder, name))

    def append(self, content: bytes) -> tuple[int, int]:
        address = self.n_written << _OFFSET_BITS | len(self._unwritten)
        self._unwritten += content
        if len(self._unwritten) >= _SEGMENT_BYTES:
            self.flush()
        return address, len(content)

    def flush(self) -> None:
        self.write_file(f"segment-{self.n_written}", bytes(self._unwritten))
        self._unwritten, self.n_written = bytearray(), self.n_written + 1

    def read(self, address: int, size: int) -> bytes:
        segment, offset = divmod(address, 1 << _OFFSET_BITS)
        if segment == self.n_written:
            return bytes(self._unwritten[offset : offset + size])
        with self.open_file(f"segment-{segment}") as file:
            return file.read_at(size, offset)


class HashTable:
    """Hash table that matches texts by key, then by content, caching up to `cached_pages` pages.

    An overflowing page is split on the next key bit, doubling the directory if the page's local
    depth equals the global depth. Entries with colliding keys stay chained in one oversized page.
    """

    def __init__(self, folder: str, page_entries: int = 64, cached_pages: int = 8192):
        self._segments = _SegmentStore(folder)
        self._page_entries = page_entries
        self._cached_pages = cached_pages
        self._packer = zstandard.ZstdCompressor(1)
        self._unpacker = zstandard.ZstdDecompressor()
        self.directory = np.zeros(1, np.int32)
        self._depths, self._places = [0], [(0, 0)]
        self._cache: OrderedDict[int, list[IndexEntry]] = OrderedDict()
        self._changed: set[int] = set()

    @classmethod
    def open(cls, folder: str) -> "HashTable":
        """Open a table persisted by `close` for reading."""
        table = cls(folder)
        with table._segments.open_file("directory") as file:
            metadata = np.load(io.BytesIO(file.read()))
        table.directory, table._places = (
            metadata["directory"],
            metadata["places"].tolist(),
        )
        table._segments.n_written = int(metadata["n_segments"])
        return table

    def close(self) -> None:
        """Flush dirty pages and write the directory."""
        for number in sorted(self._changed):
            self._write_page(number, self._cache[number])
        self._segments.flush()
        buffer = io.BytesIO()
        n_segments = self._segments.n_written
        np.savez(
            buffer, directory=self.directory, places=self._places, n_segments=n_segments
        )
        self._segments.write_file("directory", buffer.getvalue())

    def text_of(self, entry: IndexEntry) -> bytes:
        """Read and decompress the text for an entry."""
        return self._unpacker.decompress(self._segments.read(entry.address, entry.size))

    def entries(self) -> Iterator[IndexEntry]:
        """Yield all entries, loading one page at a time."""
        for number in range(len(self._places)):
            yield from self._page(number)

    def find(self, key: int, text: bytes) -> IndexEntry | None:
        """Return the entry that exactly matches `key` and `text`, or None."""
        for entry in self._page(self._page_number(key)):
            if entry.key == key and self.text_of(entry) == text:
                return entry
        return None

    def add(self, key: int, text: bytes, n_rows: int, top_id: int) -> None:
        """Upsert the entry for `text`, summing row counts and keeping the maximum id."""
        number = self._page_number(key)
        entry = self.find(key, text)
        self._changed.add(number)
        if entry:
            entry.n_rows, entry.top_id = entry.n_rows + n_rows, max(
                entry.top_id, top_id
            )
            return
        location = self._segments.append(self._packer.compress(text))
        self._page(number).append(IndexEntry(key, *location, n_rows, top_id))
        while self._needs_split(number):
            self._split(number, key)
            number = self._page_number(key)

    def _page_number(self, key: int) -> int:
        return int(self.directory[key & (len(self.directory) - 1)])

    def _needs_split(self, number: int) -> bool:
        page = self._page(number)
        return len(page) > self._page_entries and any(
            (entry.key ^ page[0].key) % (1 << _MAX_DEPTH) for entry in page
        )

    def _split(self, number: int, key: int) -> None:
        split_bit = 1 << self._depths[number]
        sibling = len(self._depths)
        if split_bit == len(self.directory):
            self.directory = np.tile(self.directory, 2)
        self.directory[key % split_bit + split_bit :: 2 * split_bit] = sibling
        self._depths[number] += 1
        self._depths.append(self._depths[number])
        self._places.append((0, 0))

        page = self._page(number)
        sibling_entries = [entry for entry in page if entry.key & split_bit]
        page[:] = [entry for entry in page if not entry.key & split_bit]
        self._changed |= {number, sibling}
        self._page(sibling).extend(sibling_entries)

    def _page(self, number: int) -> list[IndexEntry]:
        if number not in self._cache:
            if len(self._cache) >= self._cached_pages:
                self._write_page(*self._cache.popitem(last=False))
            address, size = self._places[number]
            values = np.frombuffer(self._segments.read(address, size), "<i8")
            rows = values.reshape(-1, len(fields(IndexEntry))).tolist()
            self._cache[number] = [IndexEntry(*row) for row in rows]
        self._cache.move_to_end(number)
        return self._cache[number]

    def _write_page(self, number: int, page: list[IndexEntry]) -> None:
        if number in self._changed:
            content = np.array([astuple(entry) for entry in page], "<i8").tobytes()
            self._places[number] = self._segments.append(content)
            self._changed.remove(number)
