"""Arrays and a priority queue that spill to disk when they exceed a memory budget, for use within a single task."""

from __future__ import annotations

import uuid
import weakref
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
from pyarrow import fs

from cellmill.llm.batches import sizes_to_offsets

MAX_ROW_WIDTH = 32
_FAN_OUT = 64
# Estimated cost of one random read, in bytes of sequential I/O.
_SEEK_BYTES = 1024


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, using one counting sort pass per 16 bits of key range.

    Keys within a block usually span a narrow range, so this beats comparison sorts, especially without wide SIMD.
    """
    if not keys.size:
        return np.empty(0, np.int64)
    keys = keys - keys.min()
    n_bits = int(keys.max()).bit_length()

    def extract_digits(shift: int) -> np.ndarray:
        return (keys >> shift if shift else keys).astype(
            np.uint8 if n_bits - shift <= 8 else np.uint16
        )

    order = extract_digits(0).argsort(kind="stable")
    for shift in range(16, n_bits, 16):
        order = order.take(extract_digits(shift).take(order).argsort(kind="stable"))
    return order


def _gather_rows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather `width` consecutive values from each start index.

    Viewing each row as a single void-typed element is several times faster than slicing.
    """
    if width == 1:
        return values.take(starts)[:, None]
    row_view = np.ndarray(
        len(values) - width + 1,
        f"V{width * values.itemsize}",
        values,
        strides=values.itemsize,
    )
    return row_view[starts].view(values.dtype).reshape(-1, width)


class _SpillFile:
    """A spill file that is deleted as soon as no chunk references it."""

    def __init__(self, filesystem: fs.FileSystem, path: str):
        self.system, self.path = filesystem, path
        self.delete = weakref.finalize(self, filesystem.delete_file, path)

    def read(
        self, offsets: list[int], shape: tuple[int, ...], dtype: np.dtype
    ) -> np.ndarray:
        """Read one array of the given shape and dtype at each byte offset."""
        arrays = np.empty((len(offsets), *shape), dtype)
        with self.system.open_input_file(self.path) as source:
            for offset, array in zip(offsets, arrays):
                source.seek(offset)
                source.readinto(array)
        return arrays


class Chunk:
    """An array stored either in memory or in a spill file."""

    def __init__(self, array: np.ndarray):
        self.array = array
        self.shape = array.shape
        self.dtype = array.dtype
        self.n_bytes = array.nbytes
        self.file, self.offset = None, 0

    def read(self) -> np.ndarray:
        if self.file is None:
            return self.array
        return self.file.read([self.offset], self.shape, self.dtype)[0]

    def read_rows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Read `width` consecutive values from each of `starts` in a 1-D array, without loading the rest."""
        if self.file is None:
            return _gather_rows(self.array, starts, width)
        return self.file.read(
            (self.offset + starts * self.dtype.itemsize).tolist(), (width,), self.dtype
        )


class SpillStore:
    """Keeps up to `memory_bytes` of chunks in memory and spills the rest to a private directory under `parent_dir`.

    Only the task attempt that created the store reads from it, so a retried task simply creates a new one.
    `block_size` is the number of tuples that can be processed at once.
    """

    def __init__(self, parent_dir: str, memory_bytes: int):
        self.parent = parent_dir
        self.memory_bytes = memory_bytes
        self.block_size = max(4, min(memory_bytes // 512, 2**16))
        self.spilled_bytes = 0
        self._resident: weakref.WeakSet[Chunk] = weakref.WeakSet()
        self._files: weakref.WeakSet[_SpillFile] = weakref.WeakSet()
        self._charged = 0
        self._system, self._folder = None, None
        self._open_page, self._open_values = None, None

    def __enter__(self) -> SpillStore:
        return self

    def __exit__(self, *error) -> None:
        for file in list(self._files):
            file.delete()
        if self._folder:
            self._system.delete_dir(self._folder)

    def put(self, array: np.ndarray) -> Chunk:
        """Store a copy of `array`."""
        chunk = Chunk(array.copy())
        if not chunk.n_bytes:
            return chunk
        self._resident.add(chunk)
        self._charged += chunk.n_bytes
        if self._charged > self.memory_bytes:
            self._charged = sum(resident.n_bytes for resident in self._resident)
            if 4 * self._charged > 3 * self.memory_bytes:
                self._spill()
        return chunk

    def page_rows(self, page: Chunk, starts: np.ndarray, width: int) -> np.ndarray:
        """Like `Chunk.read_rows`, but large requests load the whole page and cache it until another is loaded."""
        if page is not self._open_page:
            if len(starts) * _SEEK_BYTES < page.n_bytes:
                return page.read_rows(starts, width)
            self._open_page, self._open_values = page, page.read()
        return _gather_rows(self._open_values, starts, width)

    def _spill(self) -> None:
        if self._folder is None:
            self._system, parent_dir = fs.FileSystem.from_uri(self.parent)
            self._folder = f"{parent_dir}/spill-{uuid.uuid4().hex}"
            self._system.create_dir(self._folder)
        path = f"{self._folder}/{self.spilled_bytes}"
        with self._system.open_output_stream(path) as sink:
            file = _SpillFile(self._system, path)
            self._files.add(file)
            for chunk in list(self._resident):
                chunk.file, chunk.offset = file, sink.tell()
                sink.write(chunk.array)
                chunk.array = None
        self.spilled_bytes += self._charged
        self._resident.clear()
        self._charged = 0


class PagedArray:
    """A read-only array, zero-padded at both ends, that is loaded into memory one page at a time.

    Use `rows` for small or sequential reads and `joined` for bulk random access.
    """

    def __init__(
        self, store: SpillStore, blocks: Iterable[np.ndarray], dtype: np.dtype
    ):
        self._store, self.dtype = store, np.dtype(dtype)
        self._page_size = max(
            8 * MAX_ROW_WIDTH, store.memory_bytes // 4 // self.dtype.itemsize
        )
        self._pages: list[Chunk] = []
        buffer, n_buffered = [], 0
        for block in chain(
            [np.zeros(MAX_ROW_WIDTH)], blocks, [np.zeros(2 * MAX_ROW_WIDTH)]
        ):
            buffer.append(block.astype(dtype))
            n_buffered += len(block)
            if n_buffered >= self._page_size + MAX_ROW_WIDTH:
                remaining = np.concatenate(buffer)
                while len(remaining) >= self._page_size + MAX_ROW_WIDTH:
                    self._pages.append(
                        store.put(remaining[: self._page_size + MAX_ROW_WIDTH])
                    )
                    remaining = remaining[self._page_size :]
                buffer, n_buffered = [remaining], len(remaining)
        self.length = (
            len(self._pages) * self._page_size + n_buffered - 3 * MAX_ROW_WIDTH
        )
        self._pages.append(Chunk(np.concatenate(buffer)))
        self.is_one_page = len(self._pages) == 1

    def rows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return `width` consecutive values from each of `starts`. `width` must not exceed `MAX_ROW_WIDTH`."""
        if self.is_one_page:
            return self._pages[0].read_rows(starts + MAX_ROW_WIDTH, width)
        page_ids, offsets = np.divmod(starts + MAX_ROW_WIDTH, self._page_size)
        result = np.empty((len(starts), width), self.dtype)
        order = radix_argsort(page_ids)
        for indices in np.split(
            order, np.flatnonzero(np.diff(page_ids[order], prepend=-1))
        )[1:]:
            result[indices] = self._store.page_rows(
                self._pages[page_ids[indices[0]]], offsets[indices], width
            )
        return result

    def joined(
        self,
        blocks: Iterable[np.ndarray],
        get_starts: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each block with its `rows` at `get_starts(block)`, reading every page once across all blocks.

        One priority queue sorts the requests by page, and another restores the responses to request order.
        """
        if self.is_one_page:
            yield from (
                (block, self.rows(get_starts(block), width)) for block in blocks
            )
            return
        store = self._store
        pending_blocks = deque()
        sizes = []
        n_requests = 0
        requests = PriorityQueue(
            store, np.arange(len(self._pages) + 1) * self._page_size
        )
        for block in blocks:
            starts = get_starts(block)
            requests.push(
                np.stack([starts + MAX_ROW_WIDTH, n_requests + np.arange(len(starts))])
            )
            pending_blocks.append(store.put(block))
            sizes.append(len(starts))
            n_requests += len(starts)
        if not pending_blocks:
            return

        responses = PriorityQueue(store, sizes_to_offsets(sizes))
        padded_width = width + -width % (8 // self.dtype.itemsize)
        for page, (low, _) in zip(self._pages, requests.ranges()):
            for starts, request_ids in requests.pop(max(sizes)):
                responses.push(
                    np.vstack(
                        [
                            request_ids,
                            store.page_rows(page, starts - low, padded_width)
                            .view(np.int64)
                            .T,
                        ]
                    )
                )
        for low, high in responses.ranges():
            result = np.empty((high - low, padded_width), self.dtype)
            for batch in responses.pop(high - low):
                result.view(np.int64)[batch[0] - low] = batch[1:].T
            yield pending_blocks.popleft().read(), result[:, :width]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self.rows(positions, 1)[:, 0].astype(np.int64)


class PriorityQueue:
    """A monotone radix heap of tuples, stored as the columns of int64 arrays with the keys in row 0.

    `bounds` partitions the keys into ranges, which are processed in ascending order; equal keys are
    popped in insertion order. Later ranges share a bucket, which is split when it reaches the front.
    """

    def __init__(self, store: SpillStore, bounds: np.ndarray):
        self._store, self._bounds = store, bounds
        self._edges = [0, len(bounds) - 1]
        self._slots: list[deque[Chunk]] = [deque()]
        self._spread_first_slot()

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples. Their keys must not be below the current range."""
        self.push_sorted(tuples.take(radix_argsort(tuples[0]), axis=1))

    def push_sorted(self, tuples: np.ndarray) -> None:
        """Like `push`, for tuples that are already sorted by key."""
        offsets = np.searchsorted(tuples[0], self._bounds[self._edges])
        for bucket in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            self._slots[bucket].append(
                self._store.put(tuples[:, offsets[bucket] : offsets[bucket + 1]])
            )

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Yield each half-open key range in order. The caller must empty it with `pop` before advancing."""
        while self._slots:
            self._spread_first_slot()
            yield int(self._bounds[self._edges[0]]), int(self._bounds[self._edges[1]])
            del self._edges[0], self._slots[0]

    def pop(self, block_size: int) -> Iterator[np.ndarray]:
        """Yield the current range's tuples in arrival order, including any pushed during iteration."""
        return _drain_in_blocks(self._slots[0], block_size)

    def drain(self, block_size: int) -> Iterator[np.ndarray]:
        """Yield all tuples in key order. Every range that spans more than one key must fit in memory."""
        for low, high in self.ranges():
            if high - low == 1:
                yield from self.pop(block_size)
            elif parts := list(self.pop(block_size)):
                tuples = np.concatenate(parts, axis=1)
                # Each push added a sorted run, so the stable sort only has to merge the runs.
                yield tuples.take(tuples[0].argsort(kind="stable"), axis=1)

    def _spread_first_slot(self) -> None:
        while (width := self._edges[1] - self._edges[0]) > 1:
            edges = range(self._edges[0], self._edges[1], -(-width // _FAN_OUT))
            pending_chunks = self._slots[0]
            self._edges[:1], self._slots[:1] = edges, [deque() for _ in edges]
            for tuples in _drain_in_blocks(pending_chunks, self._store.block_size):
                self.push(tuples)


def _drain_in_blocks(chunks: deque[Chunk], block_size: int) -> Iterator[np.ndarray]:
    """Drain a bucket, concatenating its chunks until each block reaches `block_size` tuples."""
    while chunks:
        parts, size = [], 0
        while chunks and size < block_size:
            parts.append(chunks.popleft().read())
            size += parts[-1].shape[1]
        yield parts[0] if len(parts) == 1 else np.concatenate(parts, axis=1)
