"""Size-bounded Arrow batches, and flat numpy views for processing them inside Spark tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 4 * 2**20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def get_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def batch_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded batches of strings or lists.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice when a filter follows.
    """

    def apply_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for batch_slice in slice_by_size(get_sizes(values), batch_size):
                yield func(values[batch_slice])

    return arrow_udf(apply_in_batches, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into an Arrow list array at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Packing keys with their index sorts several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. This is many times faster than `np.unique`."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch: text `i` consists of `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    distinct: pa.LargeBinaryArray

    @classmethod
    def cut(
        cls, data: bytes | np.ndarray, word_offsets: np.ndarray, offsets: np.ndarray
    ) -> WordBatch:
        """Build a batch by splitting `data` at `word_offsets` and dictionary-encoding the words."""
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(encoded.indices.to_numpy(), offsets, encoded.dictionary)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct word, over the words of each text."""
        sums = np.zeros(len(self.offsets) - 1, values.dtype)
        non_empty = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty] = np.add.reduceat(values[self.ids], self.offsets[non_empty])
        return sums


def split_words(texts: pa.Array, char_class: bytes, lower: bool = True) -> WordBatch:
    """Split texts into maximal runs of bytes that match the regex `char_class`, optionally lowercasing A-Z."""
    all_bytes = bytes(range(256))
    separators = re.sub(char_class, b"", all_bytes)
    data, text_offsets = flatten_text_bytes(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in all_bytes)), bool
    )
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = raw_bytes.translate(all_bytes.lower() if lower else None, separators)
    return WordBatch.cut(
        word_bytes,
        sizes_to_offsets(ends - starts + 1),
        np.searchsorted(starts, text_offsets),
    )
